"""Approximate nearest neighbour search using a permutation index.

Nearby vectors rank a fixed set of pivots in nearly the same order (Chavez et al., "Effective Proximity Retrieval
by Ordering Permutations", 2008; Amato and Savino, "Approximate Similarity Search in Metric Spaces Using
Inverted Files", 2008). Each vector is therefore represented by its nearest pivots in order, and added to the
posting lists (inverted files) of the first few. A query probes the posting lists of its own nearest pivots, ranks
their entries by Spearman's footrule, and computes exact distances only for the best candidates.

The pivot count scales with the data, so posting lists grow only with the square root of the row count. The number
of probes and the rerank fraction are tuned by measuring recall on a bounded sample of the queries.

Posting lists are split into shards and their queries into blocks, both sized from exact counts. This bounds the
rows per task under skew, even when a third of all vectors are identical.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    exists,
    explode,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tuneloom.llm import ragged
from tuneloom.operators.ranking import first_row_per_key, top_n_per_group
from tuneloom.operators.skew import repartition_for_fanout
from tuneloom.runtime import materialize

log = logging.getLogger(__name__)

MIN_PIVOTS, MAX_PIVOTS = 512, 16_384
PIVOTS_PER_SQRT_ROWS = 2.5
SAMPLE_ROWS_PER_PIVOT = 4
RERANK_FRACTIONS = (0.15, 0.3, 0.6, 1.0)

_TILE_KEYS = ["pivot", "shard", "block"]
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_ROW_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 128
_MIN_PARTITION_ROWS = 64


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots, the shard count per posting list, and the ``(pivot, shard, id, vector, nearest)`` postings.

    These cover the most common vector dimension. ``other_lengths`` holds a separate index for each other dimension.
    """

    pivots: np.ndarray
    shard_counts: np.ndarray
    postings: DataFrame
    other_lengths: tuple["PermutationIndex", ...] = ()


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("vector", lambda component: component != 0)
    return vectors.filter(col("id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(dtype)
        .reshape(len(list_array), -1)
    )


def _sort_pivots_by_distance(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pivot indices for each vector, sorted from nearest to farthest."""
    return np.argsort(
        np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T, axis=1
    ).astype(np.int16)


def _farthest_first_traversal(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    """Select up to ``pivot_count`` distinct pivots, each as far as possible from those already selected."""
    selected = []
    distances = np.full(len(sample), np.inf)
    while len(selected) < pivot_count and distances.max() > 0:
        selected.append(distances.argmax())
        distances = np.minimum(
            distances, np.square(sample - sample[selected[-1]]).sum(axis=1)
        )
    return sample[selected]


def _choose_pivots(
    vectors: DataFrame, dim: int, row_count: int, pivot_count: int
) -> np.ndarray:
    """Choose pivots from the ``row_count`` vectors of dimension ``dim``, sampling those with the lowest id hashes."""
    sample_rows = SAMPLE_ROWS_PER_PIVOT * pivot_count
    bucketed = vectors.filter(size("vector") == dim).withColumn(
        "lot", pmod(xxhash64("id"), lit(row_count + 1))
    )
    # Try the low hash buckets first to avoid fetching a full sample from every partition.
    # Only duplicate ids can leave too few rows.
    for max_bucket in [2 * sample_rows, row_count]:
        sample = (
            bucketed.filter(col("lot") <= max_bucket)
            .distinct()
            .orderBy("lot", "vector")
            .limit(sample_rows)
        )
        sample = sample.toArrow()["vector"]
        if len(sample) >= min(pivot_count, sample_rows, row_count):
            break
    return (
        _farthest_first_traversal(_to_matrix(sample), pivot_count)
        if row_count
        else np.empty((0, 0))
    )


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    """Filter to the pivots' dimension, deduplicate by id, add the ordered ``nearest`` pivots and materialize."""

    @arrow_udf("array<short>")
    def nearest_pivots(array: pa.Array) -> pa.Array:
        batches = (
            _to_matrix(array[start : start + _ROW_BATCH_SIZE])
            for start in range(0, len(array), _ROW_BATCH_SIZE)
        )
        nearest = np.vstack(
            [
                _sort_pivots_by_distance(batch, pivots)[:, :prefix_length]
                for batch in batches
            ]
        )
        return ragged.to_list_array(
            nearest.ravel(), np.full(len(nearest), nearest.shape[1])
        )

    deduplicated = first_row_per_key(
        vectors.filter(size("vector") == pivots.shape[1]), ["id"], ["vector"]
    )
    return materialize(deduplicated.withColumn("nearest", nearest_pivots("vector")))


def _compute_partition_counts(
    entries: DataFrame, pivot_count: int, rows_per_partition: int
) -> np.ndarray:
    """Return the partition count for each pivot. Partitions also aim to stay within twice the mean rows per pivot."""
    sizes = np.zeros(pivot_count, np.int64)
    for pivot, row_count in entries.groupBy("pivot").count().collect():
        sizes[pivot] = row_count
    balanced_size = max(2 * sizes.sum() // max(pivot_count, 1), _MIN_PARTITION_ROWS)
    return -(-sizes // min(rows_per_partition, balanced_size))


def _pivot_partition_count(partition_counts: np.ndarray) -> Column:
    return get(from_json(lit(str(partition_counts.tolist())), "array<int>"), "pivot")


def _hash_partition_id(partition_counts: np.ndarray) -> Column:
    return pmod(F.hash("id"), _pivot_partition_count(partition_counts))


def _explode_partition_ids(partition_counts: np.ndarray) -> Column:
    num_partitions = _pivot_partition_count(partition_counts)
    return explode(when(num_partitions > 0, sequence(lit(0), num_partitions - 1)))


def build_index(
    df: DataFrame,
    *,
    pivot_count: int | None = None,
    prefix_length: int = 32,
    files_per_vector: int = 3,
    shard_rows: int = 10_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PermutationIndex:
    """Index all valid vectors, choosing pivots from a sample of ``SAMPLE_ROWS_PER_PIVOT`` rows per pivot.

    By default the pivot count scales with the square root of the row count, up to ``MAX_PIVOTS``. A vector is skipped
    if it is null, empty or zero, contains a null or non-finite component, or has a null id. Vectors of different
    dimensions are not comparable and are indexed separately. Rows with the same id and dimension are deduplicated,
    keeping the vector that sorts first.
    """
    if not 1 <= files_per_vector <= prefix_length or not (
        pivot_count is None or 1 <= pivot_count < 1 << 15
    ):
        raise ValueError(
            "Need 1 <= files_per_vector <= prefix_length and 1 <= pivot_count < 32768."
        )
    vectors = _filter_valid_vectors(df, id_column, vector_column)

    def build_subindex(row_count: int, dim: int) -> PermutationIndex:
        default_pivot_count = min(
            max(int(PIVOTS_PER_SQRT_ROWS * math.sqrt(row_count)), MIN_PIVOTS),
            MAX_PIVOTS,
        )
        pivots = _choose_pivots(
            vectors, dim, row_count, pivot_count or default_pivot_count
        )
        postings = _with_nearest_pivots(vectors, pivots, prefix_length)
        postings = postings.withColumn(
            "pivot", explode(F.slice("nearest", 1, files_per_vector))
        )
        shard_counts = _compute_partition_counts(postings, len(pivots), shard_rows)
        return PermutationIndex(
            pivots,
            shard_counts,
            postings.withColumn("shard", _hash_partition_id(shard_counts)),
        )

    dim_counts = (
        vectors.groupBy(size("vector").alias("length"))
        .count()
        .select("count", "length")
        .collect()
    )
    primary_index, *other_indexes = (
        build_subindex(*row) for row in sorted(dim_counts, reverse=True) or [(0, 0)]
    )
    return replace(primary_index, other_lengths=tuple(other_indexes))


def _footrule_distances(pivot_orders: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule between each query's pivot order (rows) and each entry's prefix (columns)."""
    ranks_by_pivot = np.argsort(pivot_orders, axis=1, kind="stable").T.astype(
        np.int16, order="C"
    )
    totals = np.zeros((len(prefixes), len(pivot_orders)), np.int32)
    for rank, pivots in enumerate(prefixes.T):
        totals += np.abs(ranks_by_pivot.take(pivots, axis=0) - rank)
    return np.ascontiguousarray(totals.T)


def _shortlist_mask(footrules: np.ndarray, top_n: int, slack: int) -> np.ndarray:
    """Return a mask of each query's ``top_n`` entries, plus any within ``slack`` of the cutoff distance."""
    cutoff_index = min(top_n, footrules.shape[1]) - 1
    return (
        footrules
        <= np.partition(footrules, cutoff_index, axis=1)[:, cutoff_index, None] + slack
    )


def _search_shard(
    queries: pa.Table,
    postings: pa.Table,
    pivots: np.ndarray,
    k: int,
    rerank_share: float,
) -> pa.Table:
    """Search one posting list shard for the ``k`` nearest neighbours of each query in a block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(postings):
        postings = postings.sort_by("id")
        ids = postings["id"].to_numpy()
        vectors = _to_matrix(postings["vector"])
        prefixes = _to_matrix(postings["nearest"], np.intp)
        for batch in filter(len, queries.to_batches(_QUERY_BATCH_SIZE)):
            query_ids = batch["id"].to_numpy()
            query_vectors = _to_matrix(batch["vector"])
            footrules = _footrule_distances(
                _sort_pivots_by_distance(query_vectors, pivots), prefixes
            )
            # Pivots cannot distinguish near-duplicates, so keep all entries within one rank per pivot of the cutoff.
            mask = _shortlist_mask(
                footrules,
                max(2 * k, int(rerank_share * len(ids))),
                slack=prefixes.shape[1],
            )
            mask &= ids != query_ids[:, None]
            for query_id, query_vector, shortlist in zip(
                query_ids, query_vectors, map(np.flatnonzero, mask)
            ):
                distances = np.sqrt(
                    np.square(vectors[shortlist] - query_vector).sum(axis=1)
                )
                nearest = distances.argsort(kind="stable")[:k]
                results.append(
                    (
                        np.full(len(nearest), query_id),
                        ids[shortlist[nearest]],
                        distances[nearest],
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _probe_files(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    rerank_share: float,
    block_rows: int,
) -> DataFrame:
    """Probe the posting lists of each query's ``nearest`` pivots and return its top ``k`` ranked neighbours."""
    pivots = index.pivots
    probes = queries.select("id", "vector", explode("nearest").alias("pivot"))
    block_counts = _compute_partition_counts(probes, len(pivots), block_rows)
    probes = probes.withColumn("block", _hash_partition_id(block_counts)).withColumn(
        "shard", _explode_partition_ids(index.shard_counts)
    )
    postings = index.postings.withColumn("block", _explode_partition_ids(block_counts))

    tiles = (
        repartition_for_fanout(probes, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .cogroup(repartition_for_fanout(postings, *_TILE_KEYS).groupBy(*_TILE_KEYS))
    )
    candidates = tiles.applyInArrow(
        lambda block, shard: _search_shard(block, shard, pivots, k, rerank_share),
        _CANDIDATE_SCHEMA,
    )
    # A vector found in several posting lists has the same score in each, so its duplicates share a dense rank.
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _exact_neighbours(index: PermutationIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of a small set of queries in a single brute-force scan."""
    query_ids = queries["id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["id"].to_numpy()
            vectors = _to_matrix(batch["vector"])
            ranking_scores = (
                np.square(vectors).sum(axis=1) - 2 * query_vectors @ vectors.T
            )
            nearest = np.argpartition(ranking_scores, min(k, len(ids) - 1), axis=1)[
                :, : k + 1
            ]
            distances = np.sqrt(
                np.square(vectors[nearest] - query_vectors[:, None]).sum(axis=2)
            )
            columns = (
                np.repeat(query_ids, nearest.shape[1]),
                ids[nearest].ravel(),
                distances.ravel(),
            )
            yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])

    candidates = (
        index.postings.filter("pivot = nearest[0]")
        .select("id", "vector")
        .mapInArrow(scan, _CANDIDATE_SCHEMA)
    )
    return top_n_per_group(
        candidates.filter("query_id <> vec_id"), ["query_id"], ["score", "vec_id"], k
    )


def _tune_search_params(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    trial_queries: int,
    block_rows: int,
) -> tuple[int, float]:
    """Tune the probe count and rerank fraction. Each may account for half of the allowed recall loss."""
    deduplicated = first_row_per_key(
        queries.filter(size("vector") == index.pivots.shape[1]), ["id"], ["vector"]
    )
    sample = materialize(deduplicated.orderBy(xxhash64("id")).limit(trial_queries))
    if not len(sample_table := sample.toArrow().sort_by("id")):
        return 1, 1.0
    ground_truth = materialize(_exact_neighbours(index, sample_table, k))
    postings = (
        index.postings.select(col("id").alias("vec_id"), "pivot")
        .join(broadcast(ground_truth), "vec_id")
        .toArrow()
    )
    if not len(postings):
        return 1, 1.0

    pivot_ranks = np.argsort(
        _sort_pivots_by_distance(_to_matrix(sample_table["vector"]), index.pivots),
        axis=1,
    )
    ranks = pivot_ranks[
        np.searchsorted(sample_table["id"], postings["query_id"]), postings["pivot"]
    ]
    min_ranks = (
        postings.append_column("rank", [ranks])
        .group_by(["query_id", "vec_id"])
        .aggregate([("rank", "min")])
    )
    # Small samples give noisy estimates, so the safety margin grows as the sample shrinks.
    min_probes = (
        np.quantile(min_ranks["rank_min"], (1 + recall) / 2, method="higher") + 1
    )
    probes = math.ceil(min_probes * (1 + 1 / math.sqrt(len(sample_table))))

    sample_with_pivots = _with_nearest_pivots(sample, index.pivots, probes)
    max_distances = broadcast(
        ground_truth.groupBy("query_id").agg(F.max("score").alias("farthest"))
    )
    for rerank_share in RERANK_FRACTIONS:
        results = _probe_files(
            index, sample_with_pivots, k, rerank_share, block_rows
        ).join(max_distances, "query_id")
        if (
            measured_recall := results.filter("score <= farthest").count()
            / len(min_ranks)
        ) >= recall:
            break
    log.info(
        "Visiting %d of %d files and reranking %s gave recall %.3f",
        probes,
        len(index.pivots),
        rerank_share,
        measured_recall,
    )
    return probes, rerank_share


def search(
    index: PermutationIndex,
    queries: DataFrame,
    *,
    k: int = 10,
    recall: float = 0.95,
    trial_queries: int = 128,
    probes: int | None = None,
    rerank_share: float | None = None,
    block_rows: int = 10_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``(query_id, rank, vec_id, score)`` rows.

    Ranks start at 1. The score is the Euclidean distance in double precision, and ties go to the smaller id. The
    vector with the query's own id is excluded. Queries that would be invalid for indexing return no rows.

    Each query scans ``probes`` posting lists and reranks a ``rerank_share`` fraction of each: at least ``2 * k``
    entries, plus near-ties at the cutoff. Probing all lists and reranking all entries gives an exact search. If
    neither parameter is set, both are tuned to the lowest values that reach ``recall`` on a sample of at most
    ``trial_queries`` queries, using ground truth from a single scan. If only one is set, the other is exhaustive.
    """
    if (
        min(k, trial_queries, 1 if probes is None else probes) < 1
        or not 0 < recall <= 1
    ):
        raise ValueError("Need k, trial_queries and probes >= 1, and 0 < recall <= 1.")
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)

    def search_subindex(subindex: PermutationIndex) -> DataFrame:
        probe_count = probes or len(subindex.pivots)
        fraction = 1.0 if rerank_share is None else rerank_share
        if probes is None and rerank_share is None:
            probe_count, fraction = _tune_search_params(
                subindex, valid_queries, k, recall, trial_queries, block_rows
            )
        # Each pivot is in its own posting list, so k + 1 lists contain enough candidates.
        return _probe_files(
            subindex,
            _with_nearest_pivots(
                valid_queries, subindex.pivots, max(probe_count, k + 1)
            ),
            k,
            fraction,
            block_rows,
        )

    return reduce(DataFrame.union, map(search_subindex, [index, *index.other_lengths]))
