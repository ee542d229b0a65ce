"""K-means clusters of listeners by their mix of genres."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    struct,
    xxhash64,
)

from tuneloom.operators.ranking import with_row_number
from tuneloom.runtime import materialize

LISTENERS_PER_PARTITION = 100_000

# Iteration stops once no centre moves by more than this share of a listener's plays.
TOLERANCE = 0.01


def index_genres(genres: DataFrame) -> DataFrame:
    """Each ``genre_id`` with its ``axis``: its place in a profile, from 1."""
    return materialize(
        with_row_number(genres.select("genre_id"), [], ["genre_id"], "axis")
    )


def build_genre_profiles(genre_counts: DataFrame, axes: DataFrame) -> DataFrame:
    """Each listener's ``genre_plays`` and ``profile``: the share of every genre, along the ``genre_axes``."""
    by_genre = (
        genre_counts.groupBy("user_name", "genre_id")
        .agg(F.sum("plays").alias("plays"))
        .join(axes, "genre_id")
    )
    listeners = by_genre.groupBy("user_name").agg(
        F.sum("plays").alias("genre_plays"),
        map_from_entries(collect_list(struct("axis", "plays"))).alias("by_axis"),
    )
    shares = f"transform(sequence(1L, {axes.count()}), axis -> coalesce(by_axis[axis] / genre_plays, 0D)) AS profile"
    return listeners.selectExpr("user_name", "genre_plays", shares)


def assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_id`` to materialized profiles.

    K-means samples its first centres by position, so the rows get a layout that depends on nothing but
    themselves. The same listeners and seed then give the same grouping on any cluster.
    """
    clusters = profiles.select(xxhash64("profile")).distinct().limit(clusters).count()
    if clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    partitions = math.ceil(profiles.count() / LISTENERS_PER_PARTITION)
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    k_means = KMeans(predictionCol="cluster_id", k=clusters, seed=seed, tol=TOLERANCE)
    model = k_means.fit(
        points.repartition(partitions, "user_name").sortWithinPartitions("user_name")
    )
    return model.transform(points).drop("features")


def mean_profiles(clustered: DataFrame, axes: DataFrame) -> DataFrame:
    """Each cluster's number of ``listeners`` and its ``mean_share`` of each genre."""
    return (
        clustered.select("cluster_id", posexplode("profile").alias("place", "share"))
        .groupBy("cluster_id", (col("place") + 1).alias("axis"))
        .agg(count("*").alias("listeners"), avg("share").alias("mean_share"))
        .join(axes, "axis")
        .select("cluster_id", "genre_id", "listeners", "mean_share")
    )
