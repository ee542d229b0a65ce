"""Ordinal toxicity severity grading using cumulative-link (proportional odds) regression.

All grades share one weight per feature and differ only in their thresholds (McCullagh, "Regression Models
for Ordinal Data", 1980):  P(grade > k) = sigmoid(weights . features - threshold k).

Features are words and word stems, each with the value log(1 + occurrences). Values are not normalized by
text length and weights are non-negative, so abusive content is not diluted in a long document. An L1 penalty
zeroes most weights, but the rest would still accumulate over a long non-toxic text. Each text is therefore
split into overlapping passages and assigned the maximum passage score. The model is fitted on a bounded
sample and then applied to every full text in a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tuneloom.llm import ragged
from tuneloom.llm.training_sample import build_training_sample

STEM_BYTES = 5
# Sliding window stride in words. Each passage is two strides long.
PASSAGE_STEP = 256


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def only_columns(self, mask: np.ndarray) -> "SparseRows":
        entry_mask = mask[self.columns]
        columns = (np.cumsum(mask) - 1)[self.columns[entry_mask]]
        return SparseRows(
            self.rows[entry_mask],
            columns,
            self.values[entry_mask],
            (self.shape[0], int(mask.sum())),
        )


def _iter_feature_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes for each slice: all words in order, followed by their stems."""
    row_offset = 0
    for chunk in ragged.iter_text_slices(texts):
        # Replace non-ASCII punctuation, such as curly quotes, so it is not tokenized as part of a word.
        words = ragged.Words.of(
            pc.replace_substring_regex(
                pc.utf8_lower(chunk), r"[^\x00-\x7F\pL\pM\pN]", " "
            )
        )
        rows = ragged.segment_ids(words.counts) + row_offset
        yield np.tile(rows, 2), np.concatenate(
            (words.hashes(), ~words.hashes(STEM_BYTES))
        )
        row_offset += len(chunk)


def _feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build the sparse feature matrix for ``texts``. ``features`` must be a sorted array of hashes."""
    chunks = []
    for rows, hashes in _iter_feature_hashes(texts):
        known = pc.is_in(pa.array(hashes), pa.array(features)).to_numpy(
            zero_copy_only=False
        )
        cells, counts = np.unique(
            rows[known] << 32 | np.searchsorted(features, hashes[known]),
            return_counts=True,
        )
        chunks.append(
            (
                (cells >> 32).astype(np.int32),
                cells.astype(np.int32),
                np.log1p(counts, dtype=np.float32),
            )
        )
    return SparseRows(*map(np.concatenate, zip(*chunks)), (len(texts), len(features)))


def _max_passage_scores(
    texts: pa.Array, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each text's maximum passage score, where a score is the weighted sum of feature values."""
    scores = np.zeros(len(texts))
    for rows, hashes in _iter_feature_hashes(texts):
        known = np.flatnonzero(pc.is_in(pa.array(hashes), pa.array(features)))
        word_rows = rows[: len(rows) // 2]
        stride_ids = (
            known % len(word_rows) - np.searchsorted(word_rows, rows[known])
        ) // PASSAGE_STEP
        # Each word belongs to two passages: one that ends with its stride and one that starts with it.
        passages, inverse = np.unique(
            (rows[known] << 32 | stride_ids) + [[0], [1]], return_inverse=True
        )
        cells, counts = np.unique(
            inverse << 32 | np.searchsorted(features, hashes[known]), return_counts=True
        )
        passage_scores = np.bincount(
            cells >> 32, np.log1p(counts) * weights[cells.astype(np.int32)]
        )
        np.maximum.at(scores, passages >> 32, passage_scores)
    return scores


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: ascending grades and thresholds, plus the selected features' hashes and weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade (columns) for each text (rows)."""
        scores = _max_passage_scores(texts, self.features, self.weights)
        return np.diff(_sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def _threshold_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's negative log-likelihood gradients for the thresholds below and above its level."""
    bounds = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower_cdf = _sigmoid(bounds[levels] - scores)
    upper_cdf = _sigmoid(bounds[levels + 1] - scores)
    gap_term = 1 / np.expm1(np.diff(bounds))[levels]
    return lower_cdf + gap_term, upper_cdf - 1 - gap_term


def _fit_adagrad(
    matrix: SparseRows,
    levels: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with proximal AdaGrad. Gaps are learned in log space to keep thresholds ordered."""

    def gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:]))))

    cumulative_probs = (
        np.cumsum(np.bincount(levels, sample_weights))[:-1] / sample_weights.sum()
    )
    gaps = np.diff(np.log(cumulative_probs / (1 - cumulative_probs)), prepend=0)
    gaps[1:] = np.log(gaps[1:])
    weights = np.zeros(len(penalties))
    weight_grad_sq_sum = np.ones_like(weights)
    gap_grad_sq_sum = np.ones_like(gaps)
    for _ in range(steps):
        lower, upper = sample_weights * _threshold_gradients(
            matrix.times(weights), gaps_to_thresholds(gaps), levels
        )
        weight_grad = matrix.transposed_times(-(lower + upper))
        threshold_grad = (
            np.bincount(levels, lower)[1:] + np.bincount(levels, upper)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad[1:] *= np.exp(gaps[1:])

        gap_grad_sq_sum += gap_grad**2
        gaps -= gap_grad / np.sqrt(gap_grad_sq_sum)
        weight_grad_sq_sum += weight_grad**2
        weights = np.maximum(
            weights - (weight_grad + penalties) / np.sqrt(weight_grad_sq_sum), 0
        )
    return weights, gaps_to_thresholds(gaps)


def _log_count_ratios(matrix: SparseRows, is_toxic: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of each feature's frequency in toxic versus non-toxic texts."""
    masks = is_toxic[matrix.rows], ~is_toxic[matrix.rows]
    toxic, non_toxic = (
        np.bincount(matrix.columns, mask, matrix.shape[1]) / max(mask.sum(), 1)
        for mask in masks
    )
    smoothing = 2 / max(len(matrix.rows), 1)
    return np.log((toxic + smoothing) / (non_toxic + smoothing))


def _split_by_score(
    levels: np.ndarray, scores: np.ndarray, num_bins: int
) -> np.ndarray:
    """Split the top level by score quantile into up to ``num_bins`` ascending levels of roughly equal size."""
    is_top = levels == levels.max()
    bin_edges = np.quantile(scores[is_top], np.arange(1, num_bins) / num_bins)
    return np.unique(
        levels + is_top * np.searchsorted(bin_edges, scores), return_inverse=True
    )[1]


def fit_severity_model(
    documents: DataFrame,
    document_grades: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
    split_top_grade: int = 1,
    max_rows: int = 8_000,
    max_bytes: int = 20 << 20,
    penalty: float = 2.0,
    steps: int = 150,
    seed: int = 0,
) -> SeverityModel:
    """Fit a severity model on a sample of at most ``max_rows`` labelled texts and ``max_bytes`` bytes.

    ``document_grades`` maps a subset of ids to integer grades, starting at 0 for non-toxic. Rare grades are
    overrepresented in the sample, and sample weights correct for this. Rows missing an id, text or grade are
    ignored. If the sample has only one grade, the model always predicts it; if it has none, the model predicts 0.

    Binary labels carry no severity information. ``split_top_grade`` derives it: an initial fit ranks the texts
    in the top grade by score, and they are then binned into that many grades. Derived grades reflect the amount
    of abuse rather than its type, so prefer human-annotated grades when available.
    """
    labels = document_grades.select(id_column, col(grade_column).cast("int"))
    sample = build_training_sample(
        documents.select(id_column, text_column), labels, max_rows, max_bytes, seed
    )
    grades, levels, sample_counts = np.unique(
        sample["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return SeverityModel(
            np.resize(grades, 1), np.empty(0), np.empty(0, np.uint64), np.empty(0)
        )
    sample_weights = sample["label_rows"].to_numpy() / sample_counts[levels]
    sample_weights /= sample_weights.min()

    texts = sample["text"].combine_chunks()
    features = np.unique(
        np.concatenate(
            [pc.unique(pa.array(hashes)) for _, hashes in _iter_feature_hashes(texts)]
        )
    )
    matrix = _feature_matrix(texts, features)
    # Adaptive lasso (Zou, 2006): features less associated with toxic texts get a larger L1 penalty.
    log_ratios = _log_count_ratios(matrix, levels > 0)
    selected = (log_ratios > 0) & (
        np.bincount(matrix.columns, minlength=len(features)) > 1
    )
    features = features[selected]
    matrix = matrix.only_columns(selected)
    penalties = penalty / log_ratios[selected] ** 2

    weights, thresholds = _fit_adagrad(matrix, levels, sample_weights, penalties, steps)
    if split_top_grade > 1:
        levels = _split_by_score(levels, matrix.times(weights), split_top_grade)
        grades = np.concatenate(
            (grades, grades[-1] + np.arange(1, levels.max() + 2 - len(grades)))
        )
        weights, thresholds = _fit_adagrad(
            matrix, levels, sample_weights, penalties, steps
        )
    return SeverityModel(
        grades, thresholds, features[weights > 0], weights[weights > 0]
    )


def predict_severity(text: Column | str, model: SeverityModel) -> Column:
    """Return a struct of ``expected_severity``, the median ``grade`` and ``toxic_probability``, or P(grade > 0).

    Null text is treated as empty and gets the model's lowest severity. Long texts use their highest-scoring
    passage. If the median falls exactly between two grades, the lower grade is used.
    """
    field_names = ["expected_severity", "grade", "toxic_probability"]

    @arrow_udf("expected_severity double, grade int, toxic_probability double")
    def grade_severity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            probs = model.probabilities(texts)
            medians = model.grades[(probs.cumsum(axis=1) >= 0.5).argmax(axis=1)].astype(
                np.int32
            )
            columns = (
                (probs @ model.grades).round(6),
                medians,
                (probs @ (model.grades > 0)).round(6),
            )
            yield pa.StructArray.from_arrays(
                [pa.array(column) for column in columns], field_names
            )

    return grade_severity(make_valid_utf8(text))


def score_toxicity(
    documents: DataFrame,
    model: SeverityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``predict_severity`` fields and ``toxic`` flag for every input row, including duplicates."""
    scored = documents.select(
        id_column, predict_severity(text_column, model).alias("_severity")
    )
    return scored.select(
        id_column, "_severity.*", (col("_severity.grade") > 0).alias("toxic")
    )
