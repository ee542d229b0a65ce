"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, represented as sets of positional shingles. A document span of
the same length matches a window if enough shingles match at the same offsets (by default, all of them). If at most
m may be missing, any m + 1 shingles include a match. The join therefore only uses the window's prefix: its m + 1
least frequent shingles in the corpus (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Length and positional filters prune the candidates, and the rest are verified word by word.

The corpus is scanned twice, to count and to probe, and full texts are never shuffled. A size-bounded Bloom filter
drops nearly all non-matching shingles before the join. There is no limit on the size of the benchmark.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    equal_null,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType

from tuneloom.llm import ragged
from tuneloom.llm.documents import (
    broadcast_if_small,
    filter_by_document_keys,
    text_digest,
)
from tuneloom.llm.expressions import let, total
from tuneloom.operators.skew import join_aggregates
from tuneloom.runtime import materialize, enable_skew_splits

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

FILTER_BITS_PER_SHINGLE = 256
MAX_FILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class ShingleFilter:
    """A blocked Bloom filter of shingle hashes, with the distinct shingle sizes in words."""

    cells: np.ndarray
    sizes: tuple[int, ...]

    def candidates(self, words: ragged.Words) -> np.ndarray:
        """Return a 4 x N array of the text index, start word, size and hash of each shingle that passes the filter."""
        word_hashes = words.hashes()
        text_ends = np.cumsum(words.counts)
        matches = [np.empty((4, 0), np.int64)]
        for size in self.sizes:
            hashes = _shingle_hashes(word_hashes, size)
            cells, masks = _bloom_cells_and_masks(hashes, len(self.cells))
            starts = np.flatnonzero(self.cells[cells] & masks == masks)
            text_indices = np.searchsorted(text_ends, starts, side="right")
            columns = np.stack(
                (
                    text_indices,
                    starts,
                    np.full(len(starts), size),
                    hashes[starts].view(np.int64),
                )
            )
            matches.append(columns[:, starts + size <= text_ends[text_indices]])
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[1], kind="stable")]


def _shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    hashes = word_hashes
    for shift in range(1, size):
        hashes = ragged.mix_hashes(hashes[:-1]) + word_hashes[shift:]
    return hashes


def _bloom_cells_and_masks(
    hashes: np.ndarray, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and three-bit mask for each hash. ``cell_count`` must be a power of two."""
    one = np.uint64(1)
    masks = (
        one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    )
    return (hashes >> 32 & cell_count - 1).astype(np.int64), masks


def _build_filter(shingles: DataFrame) -> ShingleFilter:
    """Build the Bloom filter. Masks are merged on the executors, so the driver collects at most one row per cell."""
    count, sizes = shingles.agg(F.count("*"), collect_set("size")).first()
    cell_count = min(
        1 << (count * FILTER_BITS_PER_SHINGLE // 64).bit_length(), MAX_FILTER_BYTES // 8
    )

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, masks = _bloom_cells_and_masks(
                batch["shingle"].to_numpy().view(np.uint64), cell_count
            )
            yield pa.record_batch({"cell": cells, "bits": masks.view(np.int64)})

    cell_masks = shingles.select("shingle").mapInArrow(
        compute_masks, "cell long, bits long"
    )
    cell_masks = (
        cell_masks.groupBy(col("cell").cast("int").alias("cell"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(cell_count, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    return ShingleFilter(cells, tuple(sorted(sizes)))


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Explode ``(item_id, text)`` into distinct ``(window, item_id)`` rows, with window words joined by spaces."""

    @arrow_udf("array<string>")
    def extract_windows(texts: pa.Array) -> pa.Array:
        chunks = []
        for words in map(
            ragged.Words.of,
            ragged.iter_text_slices(texts, ragged.SLICE_BYTES // window_words),
        ):
            widths = np.minimum(words.counts, window_words)
            counts = (words.counts - widths + 1) * (widths > 0)
            starts = ragged.concat_ranges(
                ragged.lengths_to_offsets(words.counts)[:-1], counts
            )
            chunks.append(
                ragged.to_list_array(
                    words.passages(starts, starts + np.repeat(widths, counts)), counts
                )
            )
        return pa.concat_arrays(chunks)

    return items.select(
        explode(extract_windows("text")).alias("window"), "item_id"
    ).distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle: its window, the window's ``width``, and its offset (``place``), ``size`` and hash."""

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = ragged.Words.of(texts)
        word_hashes = words.hashes()
        sizes = np.minimum(words.counts, shingle_words)
        counts = words.counts - sizes + 1
        starts = ragged.concat_ranges(
            ragged.lengths_to_offsets(words.counts)[:-1], counts
        )
        hashes = np.empty(len(starts), np.uint64)
        for size in np.unique(sizes):
            size_mask = np.repeat(sizes == size, counts)
            hashes[size_mask] = _shingle_hashes(word_hashes, size)[starts[size_mask]]
        return ragged.to_list_array(hashes.view(np.int64), counts)

    width = F.size(split("window", " "))
    return windows.select(
        "window",
        width.alias("width"),
        least(width, lit(shingle_words)).alias("size"),
        posexplode(hash_shingles("window")).alias("place", "shingle"),
    )


def _count_corpus_shingles(
    documents: DataFrame, shingle_filter: ShingleFilter
) -> DataFrame:
    """Count the corpus-wide occurrences of each shingle that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(ragged.Words.of, ragged.iter_text_slices(batch["text"])):
                hashes, counts = np.unique(
                    shingle_filter.candidates(words)[-1], return_counts=True
                )
                yield pa.record_batch({"shingle": hashes, "occurrences": counts})

    partial_counts = documents.select("text").mapInArrow(
        count_shingles, "shingle long, occurrences long"
    )
    return partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's m + 1 rarest shingles, where m may be missing, and add the match threshold ``needed``."""
    shingle_count = col("width") - col("size") + 1
    by_rarity = Window.partitionBy("window").orderBy(
        col("occurrences").asc_nulls_first(), "shingle", "place"
    )
    return (
        join_aggregates(shingles, counts, "shingle", "left")
        .withColumn("needed", ceil(F.round(shingle_count * min_containment, 9)))
        .withColumn("rarity", row_number().over(by_rarity))
        .filter(
            (col("rarity") <= shingle_count - col("needed") + 1)
            & col("occurrences").isNotNull()
        )
        .drop("rarity", "occurrences")
    )


def _probe(
    text_column: str,
    shingle_filter: ShingleFilter,
    window_words: int,
    shingle_words: int,
) -> Column:
    """Return a text's word count and candidate shingles, each with enough context to cover any enclosing window."""

    def probe_words(words: ragged.Words) -> pa.Array:
        rows, starts, sizes, hashes = shingle_filter.candidates(words)
        offsets = ragged.lengths_to_offsets(words.counts)
        # A shingle shorter than shingle_words covers an entire item, so it needs no context.
        margin = (window_words - shingle_words) * (sizes == shingle_words)
        first = np.maximum(starts - margin, offsets[rows])
        end = np.minimum(starts + sizes + margin, offsets[rows + 1])
        candidates = pa.StructArray.from_arrays(
            [
                hashes,
                starts - offsets[rows],
                starts - first,
                words.passages(first, end),
            ],
            ["shingle", "position", "words_before", "context"],
        )
        candidate_lists = ragged.to_list_array(
            candidates, np.bincount(rows, minlength=len(words.counts))
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), candidate_lists], ["n_words", "candidates"]
        )

    @arrow_udf(
        "n_words long, candidates array<struct<shingle:long,position:long,words_before:long,context:string>>"
    )
    def find_candidates(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                probe_words(ragged.Words.of(chunk))
                for chunk in ragged.iter_text_slices(texts)
            ]
        )

    return find_candidates(text_column)


def _verify_candidates(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each verified window match with its document ``row`` and the word positions it covers (``hits``)."""
    start = col("position") - col("place")
    size = col("size")
    long_enough = col("n_words") >= col("width")
    in_bounds = (start >= 0) & (start + col("width") <= col("n_words"))
    span_words = F.slice(
        split("context", " "),
        (col("words_before") - col("place") + 1).cast("int"),
        "width",
    )
    shared_shingles = F.filter(
        sequence(lit(1), col("width") - size + 1),
        lambda pos: array_min(F.slice("agreement", pos, size)),
    )
    return (
        probed.select("row", "n_words", inline("candidates"))
        .join(prefixes, "shingle")
        .filter(long_enough & in_bounds)
        .withColumn(
            "agreement",
            zip_with(when(in_bounds, span_words), split("window", " "), equal_null),
        )
        .filter(F.size(shared_shingles) >= col("needed"))
        .select(
            "row", "window", sequence(start, start + col("width") - 1).alias("hits")
        )
    )


def _hits_to_spans(hits: Column) -> Column:
    """Merge sorted, distinct word positions into half-open ``(start, end)`` spans."""
    starts = F.filter(hits, lambda pos, i: ~get(hits, i - 1).eqNullSafe(pos - 1))
    lasts = F.filter(hits, lambda pos, i: ~get(hits, i + 1).eqNullSafe(pos + 1))
    return zip_with(
        starts,
        lasts,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def _find_window_matches(
    documents: DataFrame, items: DataFrame, window_words: int, min_containment: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Match ``(id, text)`` against ``(item_id, text)``. Return documents with row ids, matches and item windows."""
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            f"Need window_words >= 1 and 0 < min_containment <= 1, got {window_words}, {min_containment}."
        )
    enable_skew_splits(documents.sparkSession)
    shingle_words = min(SHINGLE_WORDS, window_words)
    windows = materialize(_item_windows(items, window_words))
    shingles = materialize(
        _window_shingles(windows.select("window").distinct(), shingle_words)
    )
    prefixes = materialize(
        _select_prefix_shingles(
            shingles,
            _count_corpus_shingles(documents, _build_filter(shingles)),
            min_containment,
        )
    )

    probe = _probe("text", _build_filter(prefixes), window_words, shingle_words)
    probed = documents.select(
        "id", text_digest("text").alias("digest"), probe.alias("probe")
    )
    probed = materialize(
        probed.select(
            monotonically_increasing_id().alias("row"), "id", "digest", "probe.*"
        )
    )
    return probed, _verify_candidates(probed, prefixes), windows


def _aggregate_matched_items(
    matches: DataFrame, windows: DataFrame, describe_items: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate ``(row, window)`` matches into ``item_ids`` per row, transformed by ``describe_items``.

    A window of template text occurs in every benchmark item, so a direct join would fan out to every item for each
    document that contains it. Instead, each window maps to an item set keyed by two hashes, and the id list is built
    once per distinct combination of sets.
    """
    hashes = [
        bit_xor(xxhash64(lit(salt), "item_id")).alias(f"hash{salt}")
        for salt in range(2)
    ]
    set_keys = materialize(windows.groupBy("window").agg(struct(*hashes).alias("set")))
    representatives = set_keys.groupBy("set").agg(F.min("window").alias("window"))
    members = (
        windows.join(representatives, "window")
        .groupBy("set")
        .agg(collect_list("item_id").alias("members"))
    )

    matched_sets = (
        join_aggregates(matches, set_keys, "window")
        .groupBy("row")
        .agg(sort_array(collect_set("set")).alias("sets"))
    )
    combinations = (
        matched_sets.select("sets").distinct().withColumn("set", explode("sets"))
    )
    item_ids = sort_array(array_distinct(flatten(collect_list("members"))))
    item_lists = (
        join_aggregates(combinations, members, "set")
        .groupBy("sets")
        .agg(describe_items(item_ids).alias("item_ids"))
    )
    return join_aggregates(matched_sets, item_lists, "sets").drop("sets")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    describe_items: Callable[[Column], Column] = lambda item_ids: item_ids,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report the overlap with the ``(item_id, text)`` benchmark for each input row, including duplicates.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased; null text has no words. Items
    are split into sliding windows of ``window_words`` words, and a shorter item with at least one word forms a single
    window. A ``min_containment`` below 1 also matches windows in which some words were substituted.

    The output has the id, ``n_words``, ``hit_spans`` (merged ranges of matched word positions), ``n_hit`` (the
    number of words in those spans), ``item_ids`` (distinct and sorted) and ``contaminated``. An item with a null id
    still matches but is omitted from ``item_ids``. An empty benchmark matches nothing. For long id lists, use
    ``describe_items`` to summarize each distinct list before it is joined back to the documents.
    """
    texts = documents.select(id_column, text_column).toDF("id", "text")
    probed, matches, windows = _find_window_matches(
        texts, benchmark.select("item_id", "text"), window_words, min_containment
    )
    row_matches = materialize(
        matches.groupBy("row")
        .agg(collect_set("hits").alias("hits"), collect_set("window").alias("windows"))
        .select(
            "row",
            "windows",
            let(sort_array(array_distinct(flatten("hits"))), _hits_to_spans).alias(
                "hit_spans"
            ),
        )
    )
    items = _aggregate_matched_items(
        row_matches.select("row", explode("windows").alias("window")),
        windows,
        describe_items,
    )
    empty_item_ids = array().cast(ArrayType(benchmark.schema["item_id"].dataType))
    spans = coalesce("hit_spans", array())
    return (
        probed.join(row_matches.drop("windows"), "row", "left")
        .join(items, "row", "left")
        .select(
            col("id").alias(id_column),
            "n_words",
            total(transform(spans, lambda span: span["end"] - span["start"])).alias(
                "n_hit"
            ),
            spans.alias("hit_spans"),
            coalesce("item_ids", describe_items(empty_item_ids)).alias("item_ids"),
            (F.size(spans) > 0).alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    texts = documents.select(id_column, text_column).toDF("id", "text")
    probed, matches, _ = _find_window_matches(
        texts, benchmark.select("item_id", "text"), window_words, min_containment
    )
    contaminated = probed.join(
        matches.select("row").distinct(), "row", "left_semi"
    ).select("id", "digest")
    return filter_by_document_keys(
        documents, broadcast_if_small(contaminated), "left_anti", id_column, text_column
    )
