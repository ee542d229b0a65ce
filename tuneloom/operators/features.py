"""Song and listener features derived from plays: skip rates, time-of-day ratios and artist preferences.

Plays are always aggregated before they are joined, so a popular song contributes at most one row per
listener to a join. All counts are additive, so they can be updated incrementally as more plays arrive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tuneloom.functions.times import (
    STANDARD_DAYPARTS,
    TIMES_OF_DAY,
    Dayparts,
    time_bucket,
)
from tuneloom.operators.genres import artist_genres
from tuneloom.operators.skew import join_aggregates
from tuneloom.runtime import materialize

# Maps each ratio column to the count column used as its numerator.
RATIOS = {
    "skipped_ratio": "skips",
    **{f"{time}_ratio": f"{time}_plays" for time in TIMES_OF_DAY},
}

SONG_ATTRIBUTE_COLUMNS = [
    "song_id",
    "song_name",
    "artist_id",
    "genre_id",
    "genre_name",
    "popularity",
    "release_date",
    "is_listened_before",
]
PREFERENCE_COLUMNS = [
    "user_name",
    "artist_id",
    "listen_count",
    "total_listens",
    "raw_pref",
    "user_pref_score",
]


def play_counts(dayparts: Dayparts = STANDARD_DAYPARTS) -> list[Column]:
    """Return aggregate expressions that count ``plays``, ``skips`` and the plays at each time of day."""
    bucket = time_bucket("played_at", dayparts)
    by_time = [
        count_if(bucket == time.upper()).alias(f"{time}_plays") for time in TIMES_OF_DAY
    ]
    return [count("*").alias("plays"), count_if("skipped").alias("skips"), *by_time]


def sum_play_counts() -> list[Column]:
    """Return aggregate expressions that sum the ``play_counts`` columns."""
    return [
        F.sum(count_column).alias(count_column)
        for count_column in ["plays", *RATIOS.values()]
    ]


def ratio_columns() -> list[Column]:
    """Return expressions that derive the skip rate and the three time-of-day ratios from ``play_counts``."""
    return [
        expr(f"{count_column} / plays AS {ratio_column}")
        for ratio_column, count_column in RATIOS.items()
    ]


def song_ratios(plays: DataFrame, dayparts: Dayparts = STANDARD_DAYPARTS) -> DataFrame:
    """Compute the play count, skip rate and time-of-day ratios of each played song."""
    return (
        plays.groupBy("song_id")
        .agg(*play_counts(dayparts))
        .select("song_id", "plays", *ratio_columns())
    )


def listener_song_counts(plays: DataFrame) -> DataFrame:
    """Compute ``play_counts`` per listener and song."""
    return plays.groupBy("user_name", "song_id").agg(*play_counts())


def listener_artist_counts(song_counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Roll up per-song counts to a ``listen_count`` per listener and artist.

    Each listener's songs without an artist are grouped into one row, and songs not ``in_catalog`` into another.
    """
    catalog = songs.select("song_id", "artist_id", lit(True).alias("in_catalog"))
    return (
        song_counts.join(catalog, "song_id", "left")
        .groupBy(
            "user_name", col("in_catalog").isNotNull().alias("in_catalog"), "artist_id"
        )
        .agg(F.sum("plays").alias("listen_count"))
    )


def artist_profiles(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the ``listen_count`` per listener and known artist."""
    counts = listener_artist_counts(listener_song_counts(plays), songs)
    return counts.filter("artist_id IS NOT NULL").drop("in_catalog")


def with_preference(artist_counts: DataFrame) -> DataFrame:
    """Add each artist's share of the listener's plays and a min-max scaled preference score.

    The least played artist scores 0 and the most played 1. If all are tied, all score 1. Songs
    outside the catalog count towards the total but get a null score.
    """
    listener_stats = artist_counts.groupBy("user_name").agg(
        expr("sum(listen_count) AS total_listens"),
        expr("min(listen_count) FILTER (WHERE in_catalog) AS fewest"),
        expr("max(listen_count) FILTER (WHERE in_catalog) AS most"),
    )
    return join_aggregates(artist_counts, listener_stats, "user_name").selectExpr(
        *artist_counts.columns,
        "total_listens",
        "listen_count / total_listens AS raw_pref",
        "if(in_catalog, coalesce(try_divide(listen_count - fewest, most - fewest), 1D), NULL) "
        "AS user_pref_score",
    )


def compute_preferences(song_counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the play share and preference score per listener and played artist from per-song counts."""
    artist_counts = materialize(listener_artist_counts(song_counts, songs))
    return (
        with_preference(artist_counts).filter("in_catalog").select(*PREFERENCE_COLUMNS)
    )


def compute_preference_scores(song_counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the same scores as ``compute_preferences``, without the play shares.

    Songs outside the catalog can then be filtered out early, and the join is cheap when there are few listeners.
    """
    artist_counts = materialize(
        listener_artist_counts(song_counts, songs).filter("in_catalog")
    )
    return with_preference(artist_counts).select(
        "user_name", "artist_id", "listen_count", "user_pref_score"
    )


def validate_group(listeners: Sequence[str]) -> None:
    """Require a non-empty list of listeners with unique score columns. Column names are case-insensitive."""
    if isinstance(listeners, str) or not listeners:
        raise ValueError("A group needs a list of at least one listener.")
    if len({listener.lower() for listener in listeners}) < len(listeners):
        raise ValueError(
            f"The listeners' names must differ in more than case, got {list(listeners)}."
        )


def listener_column(listener: str, suffix: str = "score") -> Column:
    """Return the column ``<listener>_<suffix>``, escaping special characters in the listener's name."""
    return col(f"`{listener.replace('`', '``')}_{suffix}`")


def get_group_members(features: DataFrame) -> list[str]:
    """Return the listeners that have a score column in a feature table."""
    return [
        column.removesuffix("_score")
        for column in features.columns
        if column.endswith("_score")
    ]


def member_or_null(listeners: Sequence[str]) -> Column:
    """Return ``user_name`` for group members and null for all other listeners."""
    return when(col("user_name").isin(*listeners), col("user_name")).alias("user_name")


def group_play_counts(
    plays: DataFrame, listeners: Sequence[str], dayparts: Dayparts
) -> DataFrame:
    """Compute ``play_counts`` by song and ``member_or_null``, covering all of a group's features in one scan."""
    return plays.groupBy("song_id", member_or_null(listeners)).agg(
        *play_counts(dayparts)
    )


def build_feature_table(
    counts: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    genres: DataFrame,
    listeners: Sequence[str],
) -> DataFrame:
    """Build one row per song with its genre, its ratios and a ``<listener>_score`` for each member.

    ``counts`` is the materialized output of ``group_play_counts``. An unplayed song has null ratios
    but still gets its artist's scores.
    """
    validate_group(listeners)
    by_song = (
        counts.groupBy("song_id")
        .agg(*sum_play_counts())
        .select("song_id", *ratio_columns())
    )
    scores = [
        F.max(when(col("user_name") == listener, col("user_pref_score"))).alias(
            f"{listener}_score"
        )
        for listener in listeners
    ]
    member_scores = (
        compute_preference_scores(counts.filter("user_name IS NOT NULL"), songs)
        .groupBy("artist_id")
        .agg(*scores)
    )
    by_artist = artist_genres(artists, genres).join(member_scores, "artist_id", "full")
    features = join_aggregates(
        songs.join(by_song, "song_id", "left"), by_artist, "artist_id", "left"
    )
    return features.select(
        *SONG_ATTRIBUTE_COLUMNS, *RATIOS, *map(listener_column, listeners)
    )
