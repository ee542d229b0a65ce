"""Jobs that load followed artists' new releases into the song table in weekly batches.

Weeks begin on Sunday. Dates are ISO 8601 strings.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tuneloom import schemas
from tuneloom.functions.times import WEEK, release_week, released_between, weeks_between
from tuneloom.operators import answers, features, releases
from tuneloom.operators.ranking import top_n_per_group
from tuneloom.operators.skew import join_aggregates
from tuneloom.plans.catalog import replace_songs, build_songs_from_catalog
from tuneloom.plans.history import read_exported_plays
from tuneloom.runtime import materialize
from tuneloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default range of the release calendar, and the default week to load.
FIRST_WEEK = "2025-03-02"
LAST_WEEK = "2025-06-22"
LOAD_START = "2025-05-25"
LOAD_END = "2025-06-01"


class NoReleasesError(ValueError):
    """Raised when a load finds no tracks, which usually means that the catalog was not polled."""


def get_released_tracks(
    warehouse: Warehouse, album_filter: Column | None = None, report: bool = False
) -> DataFrame:
    """Return the tracks of followed artists' albums that match ``album_filter``. Only those responses are parsed.

    Artists and albums without a parseable response are skipped. With ``report``, they are written to
    ``failed_release_lookups``.
    """
    followed = releases.clean_followed_artists(warehouse.read("followed_artists"))
    artists = answers.look_up(
        followed,
        "catalog_artist_id",
        warehouse.read("album_responses"),
        schemas.LIST_RESPONSE_SCHEMA,
    )
    if report:
        artists = materialize(artists)
    artist_albums = releases.explode_albums(artists, followed.columns)
    albums = answers.look_up(
        artist_albums if album_filter is None else artist_albums.filter(album_filter),
        "album_id",
        warehouse.read("album_track_responses"),
        schemas.LIST_RESPONSE_SCHEMA,
    )
    if report:
        albums = materialize(albums)
        failed = releases.failed_lookups(artists, "catalog_artist_id")
        warehouse.report(
            "failed_release_lookups",
            failed.union(releases.failed_lookups(albums, "album_id")),
        )
    return releases.explode_tracks(albums, artist_albums.columns)


def get_weekly_tracks(
    warehouse: Warehouse, weeks: Sequence[date], report: bool = False
) -> DataFrame:
    """Return the tracks released in the consecutive ``weeks``, with a ``week_start`` column."""
    tracks = get_released_tracks(
        warehouse, released_between(weeks[0], weeks[-1] + WEEK), report
    )
    return tracks.withColumn("week_start", release_week(weeks))


def build_week_calendar(spark: SparkSession, weeks: Sequence[date]) -> DataFrame:
    """Return one ``week_start`` row per week."""
    return spark.tvf.explode(lit(list(weeks))).toDF("week_start")


def rebuild_songs_table(
    warehouse: Warehouse, plays: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    """Overwrite ``songs`` with the catalog tracks and the releases from ``weeks``, in a single write."""
    catalog_songs = materialize(build_songs_from_catalog(warehouse, plays))
    released_songs = releases.to_unheard_songs(
        get_weekly_tracks(warehouse, weeks, report=True), "week_start"
    )
    missing_songs = released_songs.join(catalog_songs, "song_id", "left_anti")
    songs = replace_songs(
        warehouse, catalog_songs.unionByName(missing_songs, allowMissingColumns=True)
    )
    warehouse.replace("loaded_weeks", build_week_calendar(warehouse.spark, weeks))
    return songs


def expand_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the tracks of all albums and singles by followed artists, regardless of release date."""
    tracks = get_released_tracks(Warehouse(spark, data_dir, output_dir), report=True)
    return tracks.select(
        *releases.LISTING_ORDER, "song_id", "song_name", *schemas.CATALOG_FIELDS
    )


def load_new_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str = LOAD_START,
    end: str = LOAD_END,
    fail_on_empty: bool = True,
) -> DataFrame:
    """Insert tracks released from ``start`` (inclusive) to ``end`` (exclusive) into ``songs`` as unplayed.

    Existing rows are never updated. Returns the full table, with ``inserted`` flagging this load's rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    in_interval = released_between(date.fromisoformat(start), date.fromisoformat(end))
    batch = get_released_tracks(warehouse, in_interval, report=True)
    row_count = batch.count()
    if fail_on_empty and not row_count:
        raise NoReleasesError(f"No releases from {start} until {end}.")
    existing = warehouse.read_or_empty("songs")
    inserted = warehouse.insert_absent(
        "songs", releases.to_unheard_songs(batch), ["song_id"]
    )
    log.info("%d rows tried, %d inserted", row_count, inserted.count())
    return existing.withColumn("inserted", lit(False)).unionByName(
        inserted.withColumn("inserted", lit(True))
    )


def backfill_weekly_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_week: str = FIRST_WEEK,
    last_week: str = LAST_WEEK,
) -> DataFrame:
    """Load every week not yet in ``loaded_weeks``, and return the inserted songs with their week.

    The single pass is equivalent to loading the weeks in order: each song is inserted with its earliest week.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    weeks = weeks_between(first_week, last_week)
    loaded_weeks = warehouse.read_or_empty("loaded_weeks")
    tracks = get_weekly_tracks(warehouse, weeks, report=True).join(
        loaded_weeks, "week_start", "left_anti"
    )
    inserted = warehouse.insert_absent(
        "songs", releases.to_unheard_songs(tracks, "week_start"), ["song_id"]
    )
    warehouse.append(
        "loaded_weeks",
        build_week_calendar(spark, weeks).join(loaded_weeks, "week_start", "left_anti"),
    )
    return inserted


def rebuild_songs_with_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
    first_week: str = FIRST_WEEK,
    last_week: str = LAST_WEEK,
) -> DataFrame:
    """Rebuild ``songs`` from the catalog, preserving the unplayed songs added by the weekly loads."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    weeks = weeks_between(first_week, last_week)
    return rebuild_songs_table(
        warehouse, read_exported_plays(warehouse, export_dir), weeks
    )


def weekly_release_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_week: str = FIRST_WEEK,
    last_week: str = LAST_WEEK,
) -> DataFrame:
    """Count the rows each weekly load would find and insert, and flag empty weeks, whose load would fail."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    weeks = weeks_between(first_week, last_week)
    tracks = get_weekly_tracks(warehouse, weeks).select(
        "week_start", "artist_id", "album_id", "song_id"
    )
    return releases.audit_weeks(
        build_week_calendar(spark, weeks), materialize(tracks), warehouse.read("songs")
    )


def late_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_week: str = FIRST_WEEK,
    last_week: str = LAST_WEEK,
) -> DataFrame:
    """Find late-arriving albums, which were missed because they reached the catalog after their week's load."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return releases.find_late_albums(
        warehouse.read("album_responses"), weeks_between(first_week, last_week)
    )


def new_releases_for_listeners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str = LOAD_START,
    end: str = LOAD_END,
    size: int = 10,
) -> DataFrame:
    """Recommend the week's new tracks by each listener's most-played artists.

    An artist's tracks rank by ID for every listener, so only the first ``size`` per artist need to be joined.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    songs = warehouse.read("songs")
    batch = get_released_tracks(
        warehouse, released_between(date.fromisoformat(start), date.fromisoformat(end))
    )
    new_songs = (
        releases.to_unheard_songs(batch)
        .join(songs, "song_id", "left_anti")
        .select("song_id", "artist_id")
    )
    prefs = features.compute_preference_scores(
        features.listener_song_counts(warehouse.read("listening_records")), songs
    )
    candidates = join_aggregates(
        prefs, top_n_per_group(new_songs, ["artist_id"], ["song_id"], size), "artist_id"
    )
    top_songs = top_n_per_group(
        candidates,
        ["user_name"],
        [desc("listen_count"), "song_id"],
        size,
        "release_rank",
    )
    return top_songs.select(
        "user_name", "song_id", "artist_id", "user_pref_score", "release_rank"
    )
