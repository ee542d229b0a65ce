"""Jobs that build recommender features from listening records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tuneloom.functions.times import STANDARD_DAYPARTS, Dayparts, utc_instant
from tuneloom.operators import features, running_counts
from tuneloom.operators.genres import with_genre
from tuneloom.runtime import materialize
from tuneloom.sources.warehouse import Warehouse

DEFAULT_GROUP = ("u1", "u2", "u3")


def features_from_counts(
    warehouse: Warehouse,
    counts: DataFrame,
    listeners: Sequence[str],
    dayparts: Dayparts,
) -> DataFrame:
    """Build the group's features from stored play counts and the catalog, saving ``dayparts`` as column metadata."""
    songs, artists, genres = map(warehouse.read, ["songs", "artists", "genres"])
    song_features = features.build_feature_table(
        counts, songs, artists, genres, listeners
    )
    return song_features.withMetadata("night_ratio", {"dayparts": dayparts.to_json()})


def load_dayparts(warehouse: Warehouse) -> Dayparts:
    """Return the daypart hours and time zone that ``song_features`` was built with, or the defaults."""
    metadata = (
        warehouse.read("song_features").schema["night_ratio"].metadata
        if warehouse.has("song_features")
        else {}
    )
    return Dayparts.from_json(metadata.get("dayparts", "{}"))


def compute_group_features(
    warehouse: Warehouse,
    listeners: Sequence[str],
    dayparts: Dayparts = STANDARD_DAYPARTS,
) -> DataFrame:
    """Compute the group's feature table from all plays."""
    features.validate_group(listeners)
    counts = materialize(
        features.group_play_counts(
            warehouse.read("listening_records"), listeners, dayparts
        )
    )
    return features_from_counts(warehouse, counts, listeners, dayparts)


def load_or_build_features(warehouse: Warehouse, listeners: Sequence[str]) -> DataFrame:
    """Read ``song_features``, building it if missing. For a different group, compute the features in scratch space."""
    if not warehouse.has("song_features"):
        return warehouse.replace(
            "song_features", compute_group_features(warehouse, listeners)
        )
    stored_features = warehouse.read("song_features")
    if features.get_group_members(stored_features) == list(listeners):
        return stored_features
    return materialize(
        compute_group_features(warehouse, listeners, load_dayparts(warehouse))
    )


def songs_with_genres(warehouse: Warehouse) -> DataFrame:
    """Return the song table with each song's ``genre_id`` and ``genre_name``."""
    return with_genre(
        warehouse.read("songs"), warehouse.read("artists"), warehouse.read("genres")
    )


def build_played_song_features(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    """Build group-independent features for the songs that appear in ``plays``."""
    song_columns = [
        "song_id",
        "artist_id",
        "genre_name",
        "popularity",
        "is_listened_before",
    ]
    return (
        songs_with_genres(warehouse)
        .select(*song_columns)
        .join(features.song_ratios(plays), "song_id")
    )


def song_play_ratios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    morning_hours: Sequence[int] = STANDARD_DAYPARTS.morning,
    afternoon_hours: Sequence[int] = STANDARD_DAYPARTS.afternoon,
    time_zone: str = STANDARD_DAYPARTS.zone,
) -> DataFrame:
    """Compute each played song's skip rate and its share of plays per daypart.

    Hours are given as an inclusive ``(first, last)`` range.
    """
    plays = Warehouse(spark, data_dir, output_dir).read("listening_records")
    return features.song_ratios(
        plays, Dayparts(morning_hours, afternoon_hours, time_zone)
    )


def compute_listener_artist_preferences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every listener's preference for each artist they played, from 0 (lowest) to 1 (highest)."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    song_counts = features.listener_song_counts(warehouse.read("listening_records"))
    return features.compute_preferences(song_counts, warehouse.read("songs"))


def build_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
    morning_hours: Sequence[int] = STANDARD_DAYPARTS.morning,
    afternoon_hours: Sequence[int] = STANDARD_DAYPARTS.afternoon,
    time_zone: str = STANDARD_DAYPARTS.zone,
) -> DataFrame:
    """Overwrite ``song_features`` with each song's genre, skip rate, daypart ratios and member preferences."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    dayparts = Dayparts(morning_hours, afternoon_hours, time_zone)
    return warehouse.replace(
        "song_features", compute_group_features(warehouse, listeners, dayparts)
    )


def apply_incremental_loads(
    warehouse: Warehouse, listeners: Sequence[str], cutoff: str | None = None
) -> DataFrame:
    """Add unprocessed loads to ``play_counts``, and derive ``song_features`` from that table."""
    features.validate_group(listeners)
    plays = warehouse.read("listening_records")
    dayparts = load_dayparts(warehouse)
    is_before_cutoff = (
        lit(True) if cutoff is None else col("loaded_at") < utc_instant(cutoff)
    )
    if warehouse.has("play_counts"):
        counts = running_counts.add_new_loads(
            warehouse.read("play_counts"), plays, is_before_cutoff, listeners, dayparts
        )
    else:
        counts = running_counts.build_initial_counts(
            plays.filter(is_before_cutoff), listeners, dayparts
        )
    counts = warehouse.replace("play_counts", counts).filter("plays > 0")
    return warehouse.replace(
        "song_features", features_from_counts(warehouse, counts, listeners, dayparts)
    )


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
    cutoffs: Sequence[str] = ("2025-05-01", "2025-05-20"),
) -> DataFrame:
    """Incrementally refresh ``song_features`` from newly loaded plays, without rescanning the full history.

    The table is published as of each of the ``cutoffs`` in turn, and then for all loads. Returns it with
    ``new_plays``, each song's plays since the initial build. Its daypart hours and time zone are preserved.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    for cutoff in cutoffs:
        apply_incremental_loads(warehouse, listeners, cutoff)
    song_features = apply_incremental_loads(warehouse, listeners)
    new_plays = (
        warehouse.read("play_counts")
        .groupBy("song_id")
        .agg(F.sum("new_plays").alias("new_plays"))
    )
    return song_features.join(new_plays, "song_id", "left").withColumn(
        "new_plays", coalesce("new_plays", lit(0))
    )
