"""Audit how document filters interact across every possible filter order.

A document's outcome in any order depends only on which filters it fails. The corpus is therefore scanned once and
reduced to one contingency tensor per ``part`` group, with a pass/fail axis for each filter. Each audit metric is a
contraction of that tensor that selects the passing, failing or all documents along each axis.

Only ids, digests and filter results are shuffled. Counts are pre-aggregated before grouping by part, so a task
receives at most one row per tensor cell, regardless of the part's size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    try_divide,
    unhex,
)
from pyspark.sql.types import LongType, StructType

from tuneloom.operators.skew import join_aggregates
from tuneloom.runtime import materialize, enable_skew_splits

# A predicate over a text and its words that is true if the document fails the filter.
Rule = Callable[[Column, Column], Column]

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP_CHARACTERS = "[#$%&*|]"

STANDARD_RULES: dict[str, Rule] = {
    "A": lambda text, words: size(words) < MIN_WORDS,
    "B": lambda text, words: _percent(size(array_distinct(words)), size(words))
    < MIN_DISTINCT_PERCENT,
    "C": lambda text, words: _percent(regexp_count(text, lit("[A-Z]")), length(text))
    > MAX_CAPITALS_PERCENT,
    "D": lambda text, words: text.rlike(MARKUP_CHARACTERS),
}
DUPLICATE_FILTER = "E"

# Eight filters have 40,320 permutations, which produce 322,560 rows per part.
MAX_FILTERS = 8

_PASSING, _FAILING, _ALL = (1, 0), (0, 1), (1, 1)
_ROW_BATCH_SIZE = 50_000


def _percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage, or null if the denominator is zero. A null never fails a rule."""
    return try_divide(numerator.cast("long") * 100, denominator)


def evaluate_filters(
    documents: DataFrame,
    rules: Mapping[str, Rule] = STANDARD_RULES,
    *,
    copy_filter: str | None = DUPLICATE_FILTER,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "lang",
) -> DataFrame:
    """Return each input row's id, ``part`` and a ``fails`` struct with one boolean field per filter.

    Rules receive the full text (null is treated as empty) and its case-sensitive words, split on ASCII whitespace.
    A null rule result counts as a pass, and a null part becomes the empty string. ``copy_filter`` names the duplicate
    filter, which fails rows whose text also appears with a smaller id in any part. Rows with the same id are
    therefore not duplicates of each other, and rows with a null id are excluded from duplicate detection.
    """
    text, words = col("text"), col("words")
    texts = documents.select(
        id_column, col(part_column).cast("string"), text_column
    ).toDF("id", "part", "text")
    tokenized = (
        texts.fillna("", ["part", "text"])
        .withColumns({"digest": unhex(sha2(text, 256)), "text": make_valid_utf8(text)})
        .withColumn("words", regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0))
    )
    failures = [
        rule(text, words).eqNullSafe(True).alias(name) for name, rule in rules.items()
    ]
    results = tokenized.select("id", "part", "digest", struct(*failures).alias("fails"))
    if copy_filter is not None:
        enable_skew_splits(documents.sparkSession)
        results = materialize(results)
        id_ranges = results.groupBy("digest").agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
        results = join_aggregates(
            results, id_ranges.filter("first_id < last_id"), "digest", "left"
        )
        is_duplicate = (col("id") > col("first_id")).eqNullSafe(True)
        results = results.withColumn(
            "fails", struct("fails.*", is_duplicate.alias(copy_filter))
        )
    return results.select(col("id").alias(id_column), "part", "fails")


class _PermutationSteps:
    """The steps of every filter permutation, flattened in permutation order."""

    def __init__(self, filters: Sequence[str]) -> None:
        count = len(filters)
        orders = np.array(list(permutations(range(count))))
        separator = "" if all(len(name) == 1 for name in filters) else ">"
        self.order_names = np.repeat(
            [separator.join(order) for order in permutations(filters)], count
        )
        self.numbers = np.tile(np.arange(1, count + 1, dtype=np.int32), len(orders))
        # Rows are steps and columns are filters: -1 if the filter runs before the step, 0 at it, and 1 after it.
        self._timing = np.sign(
            np.repeat(orders.argsort(axis=1) + 1, count, axis=0) - self.numbers[:, None]
        )

    def contract(
        self, tensors: np.ndarray, earlier: tuple, current: tuple, later: tuple
    ) -> np.ndarray:
        """Count the documents per step that match the pass/fail selectors for the earlier, current and later filters.

        The trailing axes of ``tensors``, one per filter, are replaced by a single step axis.
        """
        selectors = np.array([earlier, current, later], np.int64)[self._timing + 1]
        step_axis = selectors.shape[1]
        operands = [
            operand
            for axis in range(step_axis)
            for operand in (selectors[:, axis], [step_axis, axis])
        ]
        return np.einsum(tensors, [..., *range(step_axis)], *operands, [..., step_axis])

    def total_by_filter(self, counts: np.ndarray) -> np.ndarray:
        """For each part and step, sum ``counts`` over all steps that apply the same filter."""
        filter_mask = (self._timing == 0).astype(np.int64)
        return np.einsum(
            "pf,sf->ps", np.einsum("ps,sf->pf", counts, filter_mask), filter_mask
        )


def _to_dense_tensor(
    cells: pa.ListArray, filter_count: int, num_counters: int
) -> np.ndarray:
    """Convert the per-part sparse cell lists to a dense array indexed by counter, part and each filter's result."""
    flat_cells = cells.flatten()
    counts = np.zeros((num_counters, len(cells), 1 << filter_count), np.int64)
    values = flat_cells.field("tallies").flatten().to_numpy().reshape(-1, num_counters)
    counts[
        :, pc.list_parent_indices(cells).to_numpy(), flat_cells.field("cell").to_numpy()
    ] = values.T
    return counts.reshape(num_counters, len(cells), *[2] * filter_count)


def audit_filter_orders(
    filter_results: DataFrame, losses: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate ``evaluate_filters`` output to one row per part, ``filter_order`` and ``step``, including zero counts.

    Counts the part's rows that are ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it but were
    already removed) and ``unique_fails`` (fail only this filter). Each entry in ``losses`` adds a count of the
    removed rows that meet its condition. ``shapley`` is the total that the step's filter removes across all orders;
    dividing it by the number of orders gives the filter's Shapley value.

    Input rows are not deduplicated. If any filter name has multiple characters, the names are joined by ">".
    """
    filters = filter_results.schema["fails"].dataType.names
    losses = dict(losses or {})
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, got {len(filters)}."
        )
    schema = StructType.fromDDL("part string, filter_order string, step int")
    for name in ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]:
        schema.add(name, LongType())
    num_counters = 1 + len(losses)

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _PermutationSteps(filters)
        parts_per_batch = max(_ROW_BATCH_SIZE // len(steps.numbers), 1)
        for batch in batches:
            for parts in (
                batch[start : start + parts_per_batch]
                for start in range(0, len(batch), parts_per_batch)
            ):
                tensors = _to_dense_tensor(parts["cells"], len(filters), num_counters)
                removed, *loss_counts = steps.contract(
                    tensors, _PASSING, _FAILING, _ALL
                )
                metrics = [
                    steps.contract(tensors[0], _PASSING, _PASSING, _ALL),
                    removed,
                    steps.contract(tensors[0], _ALL, _FAILING, _ALL) - removed,
                    steps.contract(tensors[0], _PASSING, _FAILING, _PASSING),
                    *loss_counts,
                    steps.total_by_filter(removed),
                ]
                part_names = parts["part"].take(
                    np.repeat(np.arange(len(parts)), len(steps.numbers))
                )
                keys = [
                    part_names,
                    *(
                        np.tile(column, len(parts))
                        for column in (steps.order_names, steps.numbers)
                    ),
                ]
                yield pa.record_batch([*keys, *map(np.ravel, metrics)], schema.names)

    cell = sum(
        col("fails")[name].cast("int") * (1 << bit)
        for bit, name in enumerate(reversed(filters))
    )
    counters = array(F.count("*"), *map(count_if, losses.values())).alias("tallies")
    cell_counts = filter_results.groupBy("part", cell.alias("cell")).agg(counters)
    by_part = cell_counts.groupBy("part").agg(
        collect_list(struct("cell", "tallies")).alias("cells")
    )
    return by_part.mapInArrow(compute_metrics, schema)
