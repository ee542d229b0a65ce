"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Follows Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit position is assigned a non-zero
vector of radius + 1 bits. Each such vector v defines a mask of the positions whose vector has an odd dot product
with v. For any ``radius`` positions, some v has an even dot product with all of their vectors, so fingerprints
that differ only at those positions collide under that mask. There are no false negatives, and every candidate
pair is verified by Hamming distance.

Fingerprints are deduplicated before the search. Oversized buckets are split repeatedly, using covering masks over
the bits that vary within them, until all buckets fit the size limit. Tasks emit spanning forests, so the number of
edges never exceeds the number of bucket entries.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    getbit,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tuneloom.llm.documents import (
    broadcast_if_small,
    filter_by_document_keys,
    text_digest,
)
from tuneloom.operators.graphs import connected_components
from tuneloom.operators.skew import join_aggregates, repartition_for_fanout
from tuneloom.runtime import materialize, enable_skew_splits

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
MAX_BUCKET = 512

_BUCKET_KEY = ["mask", "key"]
_SHINGLE_BATCH_SIZE = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_weights = np.zeros(64, np.int64)
    while hashes := [
        xxhash.xxh64_intdigest(shingle, HASH_SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(bit_weights > 0), signed=True)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, got {shingle_words}.")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in encoded],
            pa.int64(),
        )

    return compute_fingerprints(text)


def covering_masks(bits: Column, radius: int) -> Column:
    """Build submasks of ``bits`` such that, for any ``radius`` positions, at least one mask excludes them all.

    Unit vectors are assigned first, so that no mask is empty as long as more than ``radius`` bits are set.
    """
    vectors = lit(sorted(range(1, 2 << radius), key=int.bit_count))
    positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit(bits, position) == 1
    )

    def vector_at(index: Column) -> Column:
        return get(vectors, index % size(vectors))

    def bit_at(position: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("long"), position)

    def build_mask(vector: Column) -> Column:
        selected = F.filter(
            positions,
            lambda _, index: bit_count(vector_at(index).bitwiseAND(vector)) % 2 == 1,
        )
        return aggregate(
            selected,
            lit(0).cast("long"),
            lambda mask, position: mask.bitwiseOR(bit_at(position)),
        )

    return transform(vectors, build_mask)


def _refine_buckets(entries: DataFrame, masks: Column) -> DataFrame:
    """Explode each ``(fingerprint, mask)`` row into one sub-bucket entry per additional mask."""
    exploded = entries.select("fingerprint", "mask", explode(masks).alias("further"))
    return exploded.selectExpr(
        "fingerprint", "mask | further AS mask", "fingerprint & (mask | further) AS key"
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find with path compression on the node pairs, mapping each node to the smallest in its tree."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _spanning_forest(entries: np.ndarray, radius: int) -> pa.RecordBatch:
    """Build a spanning forest of same-bucket pairs within ``radius`` from sorted ``(mask, key, fingerprint)`` rows."""
    bucket_ids = np.cumsum(
        (entries[:, :2] != np.roll(entries[:, :2], 1, axis=0)).any(axis=1)
    )
    fingerprints, nodes = np.unique(entries[:, 2], return_inverse=True)
    bits = entries[:, 2].view(np.uint64)
    roots = np.arange(len(fingerprints))
    rows, offset = np.arange(len(entries)), 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(entries)]
        rows = rows[bucket_ids[rows] == bucket_ids[rows + offset]]
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        roots = _union_trees(roots, nodes[matches], nodes[matches + offset])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"node": fingerprints[has_parent], "parent": fingerprints[roots[has_parent]]}
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        entries = np.concatenate((pending, np.column_stack(batch.columns)))
        in_last_bucket = (entries[:, :2] == entries[-1:, :2]).all(axis=1)
        pending = entries[in_last_bucket]
        yield _spanning_forest(entries[~in_last_bucket], radius)
    yield _spanning_forest(pending, radius)


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return ``(node, parent)`` edges connecting distinct ``fingerprint`` values within Hamming distance ``radius``.

    ``max_bucket`` limits the comparisons per entry. It affects performance only, not the connected components.
    """
    if radius < 0 or max_bucket < 1 << radius:
        raise ValueError(
            f"Need 0 <= radius and 2 ** radius <= max_bucket, got {radius} and {max_bucket}."
        )
    unmasked = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    [masks] = (
        fingerprints.sparkSession.range(1)
        .select(covering_masks(lit(-1).cast("long"), radius))
        .first()
    )
    entries = _refine_buckets(unmasked, lit(masks).cast("array<long>"))
    small_buckets = []
    while True:
        bucket_stats = entries.groupBy(*_BUCKET_KEY).agg(
            count("*").alias("members"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        oversized = broadcast_if_small(
            bucket_stats.filter(col("members") > max_bucket).select(
                *_BUCKET_KEY, covering_masks(col("varying"), radius).alias("masks")
            )
        )
        if oversized.isEmpty():
            break
        small_buckets.append(entries.join(oversized, _BUCKET_KEY, "left_anti"))
        entries = materialize(
            _refine_buckets(
                entries.join(oversized, _BUCKET_KEY), col("masks")
            ).distinct()
        )

    partitioned = repartition_for_fanout(
        reduce(DataFrame.unionByName, small_buckets, entries), *_BUCKET_KEY
    ).sortWithinPartitions(*_BUCKET_KEY)
    link_partition = partial(_link_buckets, radius=radius)
    return partitioned.select(*_BUCKET_KEY, "fingerprint").mapInArrow(
        link_partition, "node long, parent long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Map ``(id, text)`` rows to ``id``, ``digest``, ``fingerprint`` and the component's representative, ``first``."""
    enable_skew_splits(documents.sparkSession)
    fingerprinted = materialize(
        documents.select(
            "id",
            text_digest("text").alias("digest"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("id").isNull().alias("unnamed"), "id", "digest")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, radius, max_bucket)
    )
    components = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).select("fingerprint", "first", coalesce("parent", "fingerprint").alias("root"))
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    return join_aggregates(
        fingerprinted,
        join_aggregates(components.drop("first"), representatives, "root").drop("root"),
        "fingerprint",
    )


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, hex ``fingerprint`` and ``component_id`` of every input row, including duplicates.

    ``component_id`` is the smallest id in the row's connected component, where edges join fingerprints within
    Hamming distance ``radius``. Texts without words are linked like any others. Rows with a null id are included,
    and a component containing only such rows has a null ``component_id``.
    """
    components = _assign_components(
        documents.select(id_column, text_column).toDF("id", "text"),
        shingle_words,
        radius,
        max_bucket,
    )
    return components.select(
        col("id").alias(id_column),
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    If that document appears more than once in the input, only one copy is kept.
    """
    components = _assign_components(
        documents.select(id_column, text_column).toDF("id", "text"),
        shingle_words,
        radius,
        max_bucket,
    )
    is_representative = col("id").eqNullSafe(col("first.id")) & (
        col("digest") == col("first.digest")
    )
    key_counts = components.groupBy(
        "id", "digest", is_representative.alias("stays")
    ).count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    unique_documents = filter_by_document_keys(
        documents, duplicate_keys, "left_anti", id_column, text_column
    )
    if duplicate_keys.filter("stays").isEmpty():
        return unique_documents

    representative_copies = filter_by_document_keys(
        documents, duplicate_keys.filter("stays"), "left_semi", id_column, text_column
    )
    rows = representative_copies.select(
        id_column, text_digest(text_column), struct("*")
    ).toDF("id", "digest", "row")
    rank = row_number().over(
        Window.partitionBy("id", "digest").orderBy(xxhash64(col("row").cast("string")))
    )
    return unique_documents.union(
        rows.withColumn("rank", rank).filter("rank = 1").select("row.*")
    )
