"""Recommend unplayed artists from the same scenes as the artists a listener already plays.

A scene is a cluster of artists with overlapping audiences. The score for a listener-artist pair is the listener's
interest in the artist's scene, summed over the artists they play in it, times the artist's share of that scene.

Profiles are ``(user_name, artist_id, listen_count)`` rows. All rows are used, and the cost scales linearly with
the row count: there are no pairwise artist comparisons, and no listener is scored against all artists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, expr, struct, when

from tuneloom.operators.ranking import (
    first_row_per_key,
    join_top_rows,
    with_row_number,
    top_n_per_group,
)
from tuneloom.operators.skew import join_aggregates
from tuneloom.runtime import materialize

# Smoothing pseudocount added to each scene's audience, so a tiny scene's only artist does not get an inflated share.
PRIOR_LISTENERS = 5

_LISTENER_ARTIST_KEY = ["user_name", "artist_id"]

# Weights are fixed-point integers, so sums and ranks are deterministic across runs.
_FIXED_POINT_SCALE = 1_000_000


def _count_artist_listeners(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("artist_id").agg(count("*").alias("audience"))


def _sum_by_key(df: DataFrame, key: str, column: str, output_column: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum(column).alias(output_column))


def fit(profiles: DataFrame) -> DataFrame:
    """Compute each artist's ``scene``, ``share`` of the scene's audience and ``position`` in the scene by share.

    Runs one step of label propagation. Each listener is labelled with their top artist by a TF-IDF-style weight,
    and splits one vote for that label across all their artists. Each artist is assigned the label whose votes
    most exceed the number expected by chance.
    """
    num_listeners = profiles.select("user_name").distinct().count()
    weight = expr(
        f"ceil(ln(1 + listen_count) * ln(1 + {num_listeners} / audience) * {_FIXED_POINT_SCALE})"
    )
    weighted = join_aggregates(
        profiles, _count_artist_listeners(profiles), "artist_id"
    ).withColumn("weight", weight)
    listener_labels = weighted.groupBy("user_name").agg(
        F.max(struct("weight", "artist_id"))["artist_id"].alias("scene"),
        F.sum("weight").alias("all_weights"),
    )
    votes = materialize(
        join_aggregates(weighted, listener_labels, "user_name")
        .groupBy("artist_id", "audience", "scene")
        .agg(expr(f"sum(ceil(weight / all_weights * {_FIXED_POINT_SCALE})) AS votes"))
    )
    with_totals = join_aggregates(
        votes, _sum_by_key(votes, "artist_id", "votes", "artist_votes"), "artist_id"
    )
    with_totals = join_aggregates(
        with_totals, _sum_by_key(votes, "scene", "votes", "scene_votes"), "scene"
    )
    excess_votes = expr(
        f"votes - double(artist_votes) * scene_votes / {max(num_listeners, 1) * _FIXED_POINT_SCALE}"
    )
    members = materialize(
        first_row_per_key(with_totals, ["artist_id"], [excess_votes.desc(), "scene"])
    )

    ranked = with_row_number(
        members, ["scene"], [desc("audience"), "artist_id"], "position"
    )
    return join_aggregates(
        ranked, _sum_by_key(members, "scene", "audience", "scene_audience"), "scene"
    ).selectExpr(
        "artist_id",
        "scene",
        f"audience / (scene_audience + {PRIOR_LISTENERS}) AS share",
        "position",
    )


def most_popular_unplayed(profiles: DataFrame, top_n: int) -> DataFrame:
    """Return each listener's ``top_n`` unplayed artists by listener count, with a 1-based ``artist_rank``."""
    sort_order = [desc("audience"), "artist_id"]
    ranked = with_row_number(
        _count_artist_listeners(profiles), [], sort_order, "position"
    )
    listener_depths = profiles.groupBy("user_name").agg(
        (count("*") + top_n).alias("depth")
    )
    unplayed = join_top_rows(listener_depths, ranked, [], top_n, "user_name").join(
        profiles, _LISTENER_ARTIST_KEY, "left_anti"
    )
    return top_n_per_group(
        unplayed, ["user_name"], sort_order, top_n, "artist_rank"
    ).drop("audience")


def recommend_artists(
    model: DataFrame, profiles: DataFrame, popular: DataFrame, top_n: int
) -> DataFrame:
    """Return each listener's ``top_n`` unplayed artists, padding from ``popular`` if their scenes have too few.

    The ranking within a scene is the same for all listeners. Limiting each scene's candidates to ``top_n`` plus
    the number of artists the listener plays in it therefore gives the same result as scoring all artists.
    """
    interests = (
        profiles.join(model.select("artist_id", "scene"), "artist_id")
        .groupBy("user_name", "scene")
        .agg(
            expr(f"sum(ceil(ln(1 + listen_count) * {_FIXED_POINT_SCALE})) AS interest"),
            (count("*") + top_n).alias("depth"),
        )
    )
    candidates = join_top_rows(
        materialize(interests), model, ["scene"], top_n, "user_name"
    )
    scores = (
        candidates.selectExpr(*_LISTENER_ARTIST_KEY, "interest * share AS score")
        .unionByName(popular, allowMissingColumns=True)
        .groupBy(*_LISTENER_ARTIST_KEY)
        .agg(F.max("score").alias("score"), F.min("artist_rank").alias("popular_rank"))
        .join(profiles, _LISTENER_ARTIST_KEY, "left_anti")
    )
    sort_order = [
        desc_nulls_last("score"),
        when(col("score").isNull(), col("popular_rank")),
        "artist_id",
    ]
    ranked = top_n_per_group(scores, ["user_name"], sort_order, top_n, "artist_rank")
    return ranked.select("user_name", "artist_rank", "artist_id")


def compute_hit_rates(
    recommended: DataFrame, popular: DataFrame, profiles: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compute hit rates for the model and the popularity baseline.

    Only listeners who have recommendations and play a new artist in the later ``holdout`` period are evaluated.
    A listener counts as a hit if their list contains at least one of those new artists.
    """
    new_artists = holdout.join(profiles, _LISTENER_ARTIST_KEY, "left_anti").join(
        recommended, "user_name", "left_semi"
    )
    listener_ranks = (
        new_artists.join(
            recommended.withColumnRenamed("artist_rank", "model_rank"),
            _LISTENER_ARTIST_KEY,
            "left",
        )
        .join(
            popular.withColumnRenamed("artist_rank", "baseline_rank"),
            _LISTENER_ARTIST_KEY,
            "left",
        )
        .groupBy("user_name")
        .agg(
            F.min("model_rank").alias("model_rank"),
            F.min("baseline_rank").alias("baseline_rank"),
        )
    )
    return listener_ranks.selectExpr(
        "count(*) AS testable_listeners",
        "try_divide(count(model_rank), count(*)) AS hit_rate",
        "try_divide(count(baseline_rank), count(*)) AS baseline_hit_rate",
    )
