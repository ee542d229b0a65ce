"""Data quality checks for referential integrity violations and duplicates that silently distort features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from tuneloom import schemas
from tuneloom.functions.text import artist_key
from tuneloom.operators import features
from tuneloom.operators.genres import artist_genres


def _aggregate_checks(df: DataFrame, checks: dict[str, tuple[str, str]]) -> DataFrame:
    """Return one row per check, evaluating its two SQL aggregates as ``checked_rows`` and ``bad_rows``."""
    results = [
        struct(
            lit(name).alias("check_name"),
            expr(f"coalesce({checked_expr}, 0) AS checked_rows"),
            expr(f"coalesce({failed_expr}, 0) AS bad_rows"),
        )
        for name, (checked_expr, failed_expr) in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def run_integrity_checks(
    plays: DataFrame, songs: DataFrame, artists: DataFrame, genres: DataFrame
) -> DataFrame:
    """Run eight integrity checks across the four tables, scanning ``plays`` only once."""
    plays_by_song = (
        plays.groupBy(*schemas.PLAY_KEY_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("song_id")
        .agg(
            expr("sum(copies) AS plays"),
            expr("sum(copies) FILTER (WHERE played_at IS NULL) AS untimed"),
            expr("sum(copies - 1) AS repeats"),
        )
    )
    by_song = (
        songs.withColumn("in_catalog", lit(True))
        .join(
            artists.selectExpr("artist_id", "true AS artist_known"), "artist_id", "left"
        )
        .join(plays_by_song, "song_id", "full")
    )
    by_artist = artists.join(genres, "genre_id", "left").withColumn(
        "artist_key", artist_key("artist_name")
    )

    total_plays = "sum(plays)"
    total_songs = "count(in_catalog)"
    total_artists = "count(*)"
    song_checks = {
        "play_unknown_song": (
            total_plays,
            "sum(plays) FILTER (WHERE in_catalog IS NULL)",
        ),
        "play_no_time": (total_plays, "sum(untimed)"),
        "play_repeated": (total_plays, "sum(repeats)"),
        "song_no_artist": (total_songs, "count_if(in_catalog AND artist_id IS NULL)"),
        "song_unknown_artist": (
            total_songs,
            "count_if(artist_id IS NOT NULL AND artist_known IS NULL)",
        ),
        "song_stale_flag": (
            total_songs,
            "count_if(NOT is_listened_before AND plays > 0)",
        ),
    }
    artist_checks = {
        "artist_no_genre": (total_artists, "count_if(genre_name IS NULL)"),
        "artist_repeated_name": (
            total_artists,
            "count(artist_key) - count(DISTINCT artist_key)",
        ),
    }
    return _aggregate_checks(by_song, song_checks).union(
        _aggregate_checks(by_artist, artist_checks)
    )


def catalog_coverage(
    plays: DataFrame, songs: DataFrame, artists: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute catalog coverage per listener, classifying plays by the first failed lookup: song, artist or genre."""
    counts = features.listener_artist_counts(
        features.listener_song_counts(plays), songs
    )
    known_artists = artist_genres(artists, genres).withColumn("artist_known", lit(True))
    categories = {
        "unknown_song_plays": "NOT in_catalog",
        "no_artist_plays": "in_catalog AND artist_known IS NULL",
        "no_genre_plays": "artist_known AND genre_name IS NULL",
        "covered_plays": "genre_name IS NOT NULL",
    }
    sums = [
        expr(f"sum(if({condition}, listen_count, 0)) AS {name}")
        for name, condition in categories.items()
    ]
    return (
        counts.join(known_artists, "artist_id", "left")
        .groupBy("user_name")
        .agg(F.sum("listen_count").alias("plays"), *sums)
        .withColumn("coverage", col("covered_plays") / col("plays"))
    )
