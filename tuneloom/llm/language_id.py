"""Language identification from averaged embeddings of hashed subwords, with calibrated rejection.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is fitted
on a bounded sample and then applied to the full text of every document in one pass without a shuffle.

Softmax only ranks the known languages. To detect unknown ones, a text's subword coverage (the fraction of its
longest subwords seen in the sample) is compared with that of held-out texts in the predicted language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tuneloom.llm import ragged
from tuneloom.llm.training_sample import build_training_sample

UNDETERMINED = "und"
MIN_SCORE = 0.5

BUCKET_BITS = 17
MAX_SUBWORD_LENGTH = 4
DIMENSIONS = 16

SNIPPET_CHARACTERS = (8, 512)
SNIPPETS_PER_STEP = 32
CALIBRATION_STRIDE = 5
# Prior odds that a text is in a known language.
LEARNED_ODDS = 100
# Disable a language's coverage threshold if its coverage exceeds chance by less than this, e.g. with a huge alphabet.
MIN_COVERAGE_MARGIN = 0.05

_CHARACTER_BATCH_SIZE = 1 << 15


def _downweight_repeated_words(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep floor(sqrt(n)) of a word's n occurrences in each text, so that repeated words do not dominate."""
    word_starts = np.flatnonzero(code_points == 0)
    word_lengths = np.diff(word_starts, append=len(code_points))
    positions = np.arange(len(code_points)) - np.repeat(word_starts, word_lengths)
    char_hashes = ragged.mix_hashes(
        ragged.mix_hashes((positions << 32 | code_points).view(np.uint64))
    )
    text_ids = (
        np.searchsorted(ragged.lengths_to_offsets(lengths), word_starts, side="right")
        - 1
    )
    word_hashes = ragged.segment_sums(char_hashes, word_lengths) + text_ids.view(
        np.uint64
    )

    order = np.argsort(word_hashes)
    occurrences = np.arange(1, len(word_hashes) + 1) - np.searchsorted(
        word_hashes[order], word_hashes[order]
    )
    mask = np.empty(len(word_hashes), bool)
    mask[order] = np.sqrt(occurrences) % 1 == 0
    return code_points[np.repeat(mask, word_lengths)], np.bincount(
        text_ids, word_lengths * mask, len(lengths)
    ).astype(np.int64)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and per-text lengths, with a 0 before each word and repeated words downweighted."""
    characters, lengths = ragged.code_points(pc.utf8_lower(texts))
    letters = characters * np.char.isalpha(characters.view("<U1"))
    return _downweight_repeated_words(
        np.insert(letters, ragged.lengths_to_offsets(lengths)[:-1], 0), lengths + 1
    )


def _hash_subwords(code_points: np.ndarray) -> np.ndarray:
    """Return the hash bucket for each subword length (rows) and start position (columns), or 0 for no subword.

    A subword never spans multiple words, but may include the word boundary at either end.
    """
    padded = np.pad(code_points, (0, MAX_SUBWORD_LENGTH)).astype(np.uint64)
    shifted = [
        padded[shift : shift + len(code_points)] for shift in range(MAX_SUBWORD_LENGTH)
    ]
    buckets = np.empty((MAX_SUBWORD_LENGTH, len(code_points)), np.int64)
    hashes = np.ones(len(code_points), np.uint64)
    for last in range(MAX_SUBWORD_LENGTH):
        hashes = ragged.mix_hashes(hashes + shifted[last])
        within_word = (
            np.all(shifted[1:last], axis=0)
            if last > 1
            else np.any(shifted[: last + 1], axis=0)
        )
        buckets[last] = ((hashes >> np.uint64(64 - BUCKET_BITS)) + 1) * within_word
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class RawPredictions(NamedTuple):
    """Per-text uncalibrated logits and subword counts: total, maximum-length, and maximum-length seen in the sample."""

    logits: np.ndarray
    subwords: np.ndarray
    longest: np.ndarray
    familiar: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier over subword embeddings, with a softmax temperature that decreases with text length.

    The logits of a text of n subwords are scaled by ``sharpness * n / (n + half_evidence)``. There is no
    bias and unseen subwords have zero embeddings, so text in an unknown script favours no language.

    ``familiar`` is a bucket mask of the sample's longest subwords. The further a text's coverage falls below the
    ``min_familiar`` threshold of its predicted language, the more likely it is to be in an unknown language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    min_familiar: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def evidence(self, texts: pa.Array) -> RawPredictions:
        """Compute the uncalibrated logits and subword counts for each text."""
        # Averaging and the linear layer commute, so use the order that leaves fewer columns to sum.
        project_first = len(self.languages) < DIMENSIONS
        table = self.embeddings @ self.weights if project_first else self.embeddings
        slice_sums = (
            _sum_subwords(text_slice, table, self.familiar)
            for text_slice in ragged.iter_text_slices(texts)
        )
        totals, counts = map(np.concatenate, zip(*slice_sums))
        means = totals / np.maximum(counts[:, :1], 1)
        return RawPredictions(
            means if project_first else means @ self.weights, *counts.T
        )

    def probabilities(self, raw_predictions: RawPredictions) -> np.ndarray:
        """Return the calibrated probability of each language, given that the text is in a known language."""
        scales = (
            self.sharpness
            * raw_predictions.subwords
            / (raw_predictions.subwords + self.half_evidence)
        )
        return _softmax(raw_predictions.logits * scales[:, None])

    def learned_probability(self, raw_predictions: RawPredictions) -> np.ndarray:
        """Return P(known language), shifting the prior log-odds by the coverage z-score against ``min_familiar``."""
        standard_error = np.sqrt(np.maximum(raw_predictions.longest, 1)) / 2
        expected = (
            self.min_familiar[raw_predictions.logits.argmax(axis=1)]
            * raw_predictions.longest
        )
        z_scores = (raw_predictions.familiar - expected) / standard_error
        return 0.5 + 0.5 * np.tanh((np.log(LEARNED_ODDS) + z_scores) / 2)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, or ``und`` and 0 if undetermined."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        raw_predictions = self.evidence(texts)
        probs = self.probabilities(raw_predictions)
        has_letter = raw_predictions.subwords > 0
        labels = np.array(self.languages, object)[probs.argmax(axis=1)]
        scores = probs.max(axis=1) * self.learned_probability(raw_predictions)
        return np.where(has_letter, labels, UNDETERMINED), has_letter * scores.round(6)


def _iter_subword_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``_hash_subwords`` buckets in bounded chunks, with each text's number of positions in the chunk."""
    code_points, lengths = _to_code_points(texts)
    offsets = ragged.lengths_to_offsets(lengths)
    for start in range(0, len(code_points), _CHARACTER_BATCH_SIZE):
        end = start + _CHARACTER_BATCH_SIZE
        buckets = _hash_subwords(code_points[start : end + MAX_SUBWORD_LENGTH])[
            :, :_CHARACTER_BATCH_SIZE
        ]
        yield buckets, np.diff(offsets.clip(start, end))


def _sum_subwords(
    texts: pa.Array, table: np.ndarray, seen_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of each text's subword vectors from ``table``, and the three ``RawPredictions`` counts."""
    totals = np.zeros((len(texts), table.shape[1]))
    counts = np.zeros((len(texts), 3), np.int64)
    for buckets, lengths in _iter_subword_chunks(texts):
        totals += ragged.segment_sums(
            sum(table.take(row, axis=0) for row in buckets).astype(np.float64), lengths
        )
        position_counts = (
            np.count_nonzero(buckets, axis=0),
            buckets[-1] > 0,
            seen_mask.take(buckets[-1]),
        )
        counts += ragged.segment_sums(np.column_stack(position_counts), lengths)
    return totals, counts


def _longest_subword_mask(texts: pa.Array) -> np.ndarray:
    """Return a boolean mask of the buckets that contain a maximum-length subword from the texts."""
    mask = np.zeros(1 + (1 << BUCKET_BITS), bool)
    for text_slice in ragged.iter_text_slices(texts):
        for buckets, _ in _iter_subword_chunks(text_slice):
            mask[buckets[-1]] = buckets[-1] > 0
    return mask


def _split_into_snippets(
    texts: list[str], labels: np.ndarray, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into random-length snippets, so that training and calibration also cover short inputs."""
    snippets, text_ids = [], []
    for text_id, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = start + int(np.exp(rng.uniform(*np.log(SNIPPET_CHARACTERS))))
            snippets.append(text[start:end])
            text_ids.append(text_id)
            start = end
    return pa.array(snippets, pa.string()), labels[text_ids]


def _run_sgd(
    model: LanguageModel,
    snippets: pa.Array,
    labels: np.ndarray,
    learning_rates: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with SGD on the cross-entropy loss, using one mini-batch per learning rate.

    Languages are sampled in proportion to the square root of their snippet count. This upsamples low-resource
    languages with large alphabets, without letting a rare incorrect label compete with the true language.
    """
    sample_weights = np.bincount(labels)[labels] ** -0.5
    batches = rng.choice(
        len(labels),
        (len(learning_rates), SNIPPETS_PER_STEP),
        p=sample_weights / sample_weights.sum(),
    )
    for batch, learning_rate in zip(batches, learning_rates):
        code_points, lengths = _to_code_points(snippets.take(batch))
        buckets = _hash_subwords(code_points)
        rows = np.broadcast_to(ragged.segment_ids(lengths), buckets.shape)[buckets > 0]
        active_buckets, columns = np.unique(buckets[buckets > 0], return_inverse=True)
        counts = np.bincount(
            rows * len(active_buckets) + columns,
            minlength=len(batch) * len(active_buckets),
        )
        counts = counts.reshape(len(batch), len(active_buckets)).astype(np.float32)
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        means = frequencies @ model.embeddings[active_buckets]
        errors = _softmax(means @ model.weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        model.embeddings[active_buckets] -= learning_rate * (
            frequencies.T @ (errors @ model.weights.T)
        )
        model.weights[:] -= learning_rate / len(batch) ** 2 * (means.T @ errors)


def _calibrate(
    model: LanguageModel, snippets: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the temperature parameters for the lowest Brier score, which is robust to a few wrong labels."""
    raw_predictions = model.evidence(snippets)

    def brier_score(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(raw_predictions)
        return np.square(probs).sum() - 2 * probs[np.arange(len(labels)), labels].sum()

    grid = product(np.geomspace(0.25, 16, 13), np.geomspace(1, 1024, 11))
    return min(
        (
            replace(model, sharpness=scale, half_evidence=midpoint)
            for scale, midpoint in grid
        ),
        key=brier_score,
    )


def _fit_coverage_thresholds(
    model: LanguageModel, holdout_texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Set each language's threshold halfway between its held-out coverage and the hash collision rate."""
    raw_predictions = model.evidence(holdout_texts)
    collision_rate = model.familiar.mean()
    sum_by_label = partial(np.bincount, labels, minlength=len(model.languages))
    margins = (
        sum_by_label(raw_predictions.familiar)
        / np.maximum(sum_by_label(raw_predictions.longest), 1)
        - collision_rate
    )
    thresholds = np.where(
        margins < MIN_COVERAGE_MARGIN, 0, collision_rate + margins / 2
    )
    return replace(
        model,
        familiar=model.familiar | _longest_subword_mask(holdout_texts),
        min_familiar=thresholds,
    )


def fit_language_model(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    max_rows: int = 4_000,
    max_bytes: int = 8 << 20,
    steps: int = 1_000,
    learning_rate: float = 10.0,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language classifier on a sample of at most ``max_rows`` labelled texts and ``max_bytes`` bytes.

    Every fifth sampled text per language is held out for calibration; if no language has five, the training texts
    are used instead. Languages with fewer than five texts have no coverage threshold. The sample includes at least
    one text per language, regardless of length. Rows missing an id, text or language are ignored. If no rows
    remain, the model has no languages and always predicts ``und``.
    """
    labels_df = documents.select(id_column, col(language_column).cast("string"))
    sample = build_training_sample(
        documents.select(id_column, text_column), labels_df, max_rows, max_bytes, seed
    )
    sample = sample.sort_by("label")
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    is_holdout = (
        np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
    ) % CALIBRATION_STRIDE == 0

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 + (1 << BUCKET_BITS), DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )
    seen_mask = _longest_subword_mask(texts.filter(~is_holdout))
    model = LanguageModel(
        tuple(languages.tolist()),
        embeddings,
        weights,
        seen_mask,
        np.zeros(len(languages)),
    )
    if not model.languages:
        return model

    def make_snippets(mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        return _split_into_snippets(texts.filter(mask).to_pylist(), labels[mask], rng)

    _run_sgd(
        model,
        *make_snippets(~is_holdout),
        np.linspace(learning_rate, 0, steps, endpoint=False),
        rng,
    )
    if not is_holdout.any():
        return _calibrate(model, *make_snippets(~is_holdout))
    return _fit_coverage_thresholds(
        _calibrate(model, *make_snippets(is_holdout)),
        texts.filter(is_holdout),
        labels[is_holdout],
    )


def predict_language(
    text: Column | str, model: LanguageModel, min_score: float = MIN_SCORE
) -> Column:
    """Return a struct column of ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A text is rejected if its score is at most ``min_score``, which is typical of evenly mixed or unknown languages.
    Its most likely language is still reported. A text that is null or has no letters is rejected as ``und`` with
    score 0. Ties resolve to the first language in ``model.languages``.
    """

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            labels, scores = model.predict(texts)
            columns = [
                pa.array(labels, pa.string()),
                pa.array(scores),
                pa.array(scores <= min_score),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "rejected"]
            )

    return identify_language(make_valid_utf8(text))


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = MIN_SCORE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and the ``predict_language`` fields for each input row, including duplicates."""
    predictions = documents.select(
        id_column, predict_language(text_column, model, min_score).alias("_verdict")
    )
    return predictions.select(id_column, "_verdict.*")


def drop_rejected(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose language score exceeds ``min_score``, preserving all columns."""
    return documents.filter(
        ~predict_language(text_column, model, min_score)["rejected"]
    )
