"""How alike listeners are, judged by their profiles: ``(user_name, artist_id, listen_count)`` rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, posexplode, struct, when

from tuneloom.operators.skew import (
    join_aggregates,
    join_replicated,
    repartition_for_fanout,
)
from tuneloom.runtime import materialize

PAIR_KEY = ["user_a", "user_b"]

HASHES_PER_BAND = 4
# Probability of missing a pair exactly at the threshold. More similar pairs are missed far less often.
FALSE_NEGATIVE_RATE = 0.02

# Buckets are split into tiles of about this many listeners, so comparisons can be distributed across tasks.
TILE_SIZE = 512

# Tolerance that prevents floating-point error from pruning valid candidates.
_EPSILON = 1e-9


def with_overlap(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``shared_artists`` and the ``dot_product`` of play counts, dropping pairs with no shared artist.

    ``pairs`` must be materialized and include the profile sizes ``artists_a`` and ``artists_b``. Only the smaller
    profile is expanded and joined to the larger, so the cost of a pair is bounded by its smaller profile.
    """
    a_is_smaller = col("artists_a") <= col("artists_b")
    oriented_pairs = pairs.withColumns(
        {
            "user_name": when(a_is_smaller, col("user_a")).otherwise(col("user_b")),
            "partner": when(a_is_smaller, col("user_b")).otherwise(col("user_a")),
        }
    )
    partner_profiles = profiles.selectExpr(
        "user_name AS partner", "artist_id", "listen_count AS partner_count"
    )
    return (
        join_replicated(oriented_pairs, profiles, ["user_name"], "partner")
        .join(partner_profiles, ["partner", "artist_id"])
        .groupBy(*pairs.columns)
        .agg(
            count("*").alias("shared_artists"),
            expr("sum(double(listen_count) * partner_count) AS dot_product"),
        )
    )


def member_pairs(requests: DataFrame) -> DataFrame:
    """Return all member pairs per request. ``members`` is already sorted, so ``user_a`` precedes ``user_b``."""
    exploded_members = requests.select(
        "playlist_id", "members", posexplode("members").alias("seat", "user_a")
    )
    later_members = expr("slice(members, seat + 2, size(members))")
    return repartition_for_fanout(exploded_members, "playlist_id", "seat").select(
        "playlist_id", "user_a", explode(later_members).alias("user_b")
    )


def cosine_similarity(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute profile sizes, shared artist count and cosine (null if either profile is empty) for distinct pairs."""
    profile_stats = profiles.groupBy("user_name").agg(
        count("*"), expr("sum(pow(listen_count, 2))")
    )
    for side in "ab":
        side_stats = profile_stats.toDF(
            f"user_{side}", f"artists_{side}", f"squares_{side}"
        )
        pairs = join_aggregates(pairs, side_stats, f"user_{side}", "left")
    pairs = materialize(pairs)
    overlaps = with_overlap(pairs.select(*PAIR_KEY, "artists_a", "artists_b"), profiles)
    return pairs.join(
        overlaps.drop("artists_a", "artists_b"), PAIR_KEY, "left"
    ).selectExpr(
        *PAIR_KEY,
        "coalesce(artists_a, 0) AS artists_a",
        "coalesce(artists_b, 0) AS artists_b",
        "coalesce(shared_artists, 0) AS shared_artists",
        "coalesce(dot_product, 0) / sqrt(squares_a * squares_b) AS cosine",
    )


def _sizes(profiles: DataFrame, min_artists: int) -> DataFrame:
    return (
        profiles.groupBy("user_name")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_artists)
    )


def _tile(hash_col: str, size_col: str) -> Column:
    return expr(f"pmod(xxhash64({hash_col}), ceil({size_col} / {TILE_SIZE}))")


def _band_buckets(profiles: DataFrame, threshold: float, min_artists: int) -> DataFrame:
    """Assign each ``listener`` with at least ``min_artists`` artists to one MinHash LSH ``bucket`` per band."""
    # Use shorter bands at low thresholds, which would otherwise require thousands of bands.
    num_hashes = HASHES_PER_BAND if threshold >= 0.35 else 2
    collision_prob = min(threshold**num_hashes, 1 - _EPSILON)
    num_bands = math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob))
    minhash_exprs = ", ".join(
        f"min(xxhash64(artist_id, band * {num_hashes} + {i}))"
        for i in range(num_hashes)
    )
    return (
        # Colocate each listener's rows before the explode, splitting very large profiles across partitions.
        repartition_for_fanout(
            join_aggregates(profiles, _sizes(profiles, min_artists), "user_name"),
            "user_name",
            _tile("artist_id", "size"),
        )
        .withColumn("band", expr(f"explode(sequence(1, {num_bands}))"))
        .groupBy("user_name", "size", "band")
        .agg(expr(f"xxhash64({minhash_exprs}) AS bucket"))
        .select(struct("size", "user_name").alias("listener"), "bucket")
    )


def candidate_pairs(
    profiles: DataFrame, threshold: float, min_artists: int
) -> DataFrame:
    """Return pairs that share a MinHash bucket and whose sizes allow a Jaccard similarity of ``threshold``.

    Two listeners with similarity s collide in a band of r hashes with probability s ** r (Broder, "On the Resemblance
    and Containment of Documents", 1997). Bucket size is not capped; large buckets are compared tile by tile.
    """
    bucket_entries = materialize(_band_buckets(profiles, threshold, min_artists))
    collisions = materialize(
        join_aggregates(
            bucket_entries,
            bucket_entries.groupBy("bucket").count().filter("count > 1"),
            "bucket",
        )
    )
    all_tiles = expr(f"explode(sequence(0, ceil(count / {TILE_SIZE}) - 1))")

    def build_join_side(side: str, other_side: str) -> DataFrame:
        listener_tile = _tile("listener", "count").alias(f"{side}_tile")
        return collisions.select(
            "bucket",
            col("listener").alias(side),
            listener_tile,
            all_tiles.alias(f"{other_side}_tile"),
        )

    join_keys = ["bucket", "small_tile", "large_tile"]
    return (
        repartition_for_fanout(build_join_side("small", "large"), *join_keys)
        .join(build_join_side("large", "small"), join_keys)
        .filter(f"small < large AND small.size >= {threshold - _EPSILON}D * large.size")
        .select("small.user_name", "large.user_name", "small.size", "large.size")
        .toDF(*PAIR_KEY, "artists_a", "artists_b")
        .distinct()
    )


def find_similar_listeners(
    profiles: DataFrame, threshold: float, min_artists: int
) -> DataFrame:
    """Find pairs of listeners with at least ``min_artists`` artists whose Jaccard similarity meets ``threshold``.

    LSH may miss a few pairs, but candidates are verified exactly, so there are no false positives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity threshold must lie in (0, 1], got {threshold}."
        )
    candidates = materialize(candidate_pairs(profiles, threshold, min_artists))
    scored_pairs = with_overlap(candidates, profiles).selectExpr(
        "least(user_a, user_b) AS user_a",
        "greatest(user_a, user_b) AS user_b",
        "shared_artists",
        "shared_artists / (artists_a + artists_b - shared_artists) AS jaccard",
    )
    return scored_pairs.filter(col("jaccard") >= threshold)
