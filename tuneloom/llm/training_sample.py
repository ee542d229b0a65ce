"""Bounded, deterministic sampling of labelled texts for training classifiers."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tuneloom.runtime import materialize

# Texts larger than this fraction of their label's byte budget are considered only after shorter ones.
LONG_TEXT_SHARE = 1 / 16


def _per_label_quota(counts: Iterable[int], budget: int) -> float:
    """Return the per-label quota, redistributing unused budget from smaller labels to larger ones."""
    counts = sorted(counts)
    for index, count in enumerate(counts):
        quota = budget / (len(counts) - index)
        if count > quota:
            return quota
        budget -= count
    return float("inf")


def _stratified_sample(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` ids, stratified by label.

    ``draw`` is a row's expected rank within its label, so sorting by it interleaves the labels.
    """
    counts_df = labels.groupBy("label").agg(F.count("*").alias("label_rows"))
    counts = counts_df.limit(max_rows + 1).toArrow()
    if len(counts) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every label.")
    uniform = shiftrightunsigned(xxhash64("id", lit(seed)), 11) / float(1 << 53)
    return (
        labels.join(
            broadcast(labels.sparkSession.createDataFrame(counts, counts_df.schema)),
            "label",
        )
        .withColumn("draw", uniform * col("label_rows"))
        .filter(
            col("draw") < _per_label_quota(counts["label_rows"].to_pylist(), max_rows)
        )
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
    )


def _select_within_byte_budget(
    labels: list, sizes: list[int], max_bytes: int
) -> Iterator[int]:
    """Yield the indices of texts that fit each label's byte quota, falling back to its shortest text if none fit."""
    by_label = defaultdict(list)
    for index, label in enumerate(labels):
        by_label[label].append(index)
    quota = _per_label_quota(
        (sum(sizes[index] for index in indices) for indices in by_label.values()),
        max_bytes,
    )
    for indices in by_label.values():
        used_bytes = 0
        for index in sorted(
            indices, key=lambda index: max(sizes[index], quota * LONG_TEXT_SHARE)
        ):
            if not used_bytes or used_bytes + sizes[index] <= quota:
                used_bytes += sizes[index]
                yield index


def build_training_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample up to ``max_rows`` full texts within ``max_bytes`` total from ``(id, text)`` and ``(id, label)`` tables.

    The row and byte budgets are split evenly across labels, with unused quota redistributed, so rare labels are
    still represented. If all of a label's texts exceed its quota, the shortest is included anyway. Ids are sampled
    before any text is read, so the corpus is scanned once and not shuffled. Rows missing an id, label or text are
    excluded, and sampled rows are deduplicated.

    The result contains ``text``, ``label`` and ``label_rows``, the label's row count in the full input.
    The selected rows and their pseudorandom order are independent of input partitioning.
    """
    sampled_ids = _stratified_sample(
        labels.toDF("id", "label").dropna(), max_rows, seed
    )
    sort_keys = ["draw", "label", "digest"]
    non_empty = (
        texts.toDF("id", "text")
        .filter(octet_length("text") > 0)
        .join(broadcast(sampled_ids), "id")
    )
    sanitized = non_empty.withColumn("text", make_valid_utf8("text"))
    candidates = materialize(
        sanitized.distinct().withColumn("digest", xxhash64("text"))
    )
    sizes = (
        candidates.select(*sort_keys, octet_length("text").alias("bytes"))
        .orderBy(*sort_keys)
        .limit(max_rows)
        .toArrow()
    )
    indices = pa.array(
        _select_within_byte_budget(
            sizes["label"].to_pylist(), sizes["bytes"].to_pylist(), max_bytes
        ),
        pa.int64(),
    )
    selected = texts.sparkSession.createDataFrame(
        sizes.select(sort_keys).take(indices), candidates.select(*sort_keys).schema
    )
    sample = candidates.join(broadcast(selected), sort_keys, "left_semi").toArrow()
    return sample.sort_by([(name, "ascending") for name in sort_keys])
