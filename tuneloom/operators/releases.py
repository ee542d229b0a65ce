"""Extract followed artists' albums and new songs from catalog responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    lit,
    posexplode,
    struct,
)

from tuneloom import schemas
from tuneloom.functions.json_text import parse_json_elements
from tuneloom.functions.times import release_week, utc_date
from tuneloom.operators import answers
from tuneloom.operators.ranking import first_row_per_key, with_row_number
from tuneloom.operators.skew import join_aggregates
from tuneloom.runtime import materialize

# Releases are limited to these album groups, this market, and one catalog page of albums or tracks.
ALBUM_GROUPS = ("album", "single")
MARKET = "US"
PAGE_SIZE = 50

# Sort order for deduplicating tracks within a load. A song's first row determines its artist and album.
LISTING_ORDER = ["artist_id", "catalog_artist_id", "album_position", "track_position"]


def clean_followed_artists(followed_artists: DataFrame) -> DataFrame:
    """Drop duplicates and rows with nulls from the manually maintained artist list."""
    return followed_artists.dropna().distinct()


def explode_albums(responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each ``answer`` into up to one page of albums and singles sold in ``MARKET``, with ``keep_cols``."""
    available = F.filter(
        parse_json_elements("answer.items", schemas.ALBUM_ITEM_SCHEMA),
        lambda item: item["album_group"].isin(*ALBUM_GROUPS)
        & array_contains(item["markets"], MARKET),
    )
    albums = responses.select(
        *keep_cols,
        posexplode(F.slice(available, 1, PAGE_SIZE)).alias("album_position", "item"),
    )
    return albums.selectExpr(
        *keep_cols,
        "album_position",
        "item.name AS album",
        "item.id AS album_id",
        "item.release_date",
    )


def get_earliest_listings(
    polled_albums: DataFrame, followed_artists: DataFrame
) -> DataFrame:
    """Return the earliest polled listing of each album by a followed artist. Later listings cannot add songs."""
    artist_lookup = (
        clean_followed_artists(followed_artists)
        .groupBy("catalog_artist_id")
        .agg(F.min("artist_id").alias("artist_id"))
    )
    followed_albums = join_aggregates(polled_albums, artist_lookup, "catalog_artist_id")
    return first_row_per_key(
        followed_albums, ["album_id"], ["response_id", "album_position"]
    )


def explode_tracks(responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode the first page of each album's ``answer`` into tracks with non-null ids, retaining ``keep_cols``."""
    first_page = parse_json_elements(
        F.slice("answer.items", 1, PAGE_SIZE), schemas.TRACK_ITEM_SCHEMA
    )
    tracks = responses.select(
        *keep_cols, posexplode(first_page).alias("track_position", "item")
    )
    return tracks.filter("item.id IS NOT NULL").selectExpr(
        *keep_cols,
        "track_position",
        "item.id AS song_id",
        "item.name AS song_name",
        "item.duration_ms",
        "item.explicit",
        "item.popularity",
    )


def failed_lookups(responses: DataFrame, key_col: str) -> DataFrame:
    """Return the distinct artist or album keys that have no valid response, labeled by ``key_kind``."""
    with_reason = responses.withColumn(
        "reason", answers.failure_reason(col("answer").isNotNull())
    )
    return (
        answers.get_failed_keys(with_reason, key_col)
        .distinct()
        .withColumn("key_kind", lit(key_col))
    )


def to_unheard_songs(tracks: DataFrame, *arrival_cols: str) -> DataFrame:
    """Convert each song's earliest listing to an unheard song row. ``arrival_cols`` sort first and are retained."""
    songs = first_row_per_key(tracks, ["song_id"], [*arrival_cols, *LISTING_ORDER])
    return songs.withColumn("is_listened_before", lit(False)).select(
        *schemas.SONG_COLUMNS, *arrival_cols
    )


def audit_weeks(calendar: DataFrame, tracks: DataFrame, songs: DataFrame) -> DataFrame:
    """Count the rows, artists, albums and songs found, and the new songs, for each calendar ``week_start``."""
    source_counts = tracks.groupBy("week_start").agg(
        count("*").alias("rows_tried"),
        count_distinct("artist_id").alias("artist_count"),
        count_distinct("album_id").alias("album_count"),
        count_distinct("song_id").alias("song_count"),
    )
    insert_counts = (
        tracks.groupBy("song_id")
        .agg(F.min("week_start").alias("week_start"))
        .join(songs, "song_id", "left_anti")
        .groupBy("week_start")
        .agg(count("*").alias("rows_inserted"))
    )
    counts = (
        calendar.join(source_counts, "week_start", "left")
        .join(insert_counts, "week_start", "left")
        .fillna(0)
    )
    return counts.withColumn("is_empty", col("rows_tried") == 0)


def _first_seen_albums(polls: DataFrame) -> DataFrame:
    items = posexplode(
        parse_json_elements("answer.items", schemas.ALBUM_ITEM_SCHEMA)
    ).alias("position", "item")
    earliest = F.min(
        struct("response_id", "position", "item.release_date", "fetched_at")
    )
    return (
        polls.select("*", items)
        .filter("item.id IS NOT NULL")
        .groupBy("catalog_artist_id", col("item.id").alias("album_id"))
        .agg(earliest.alias("sighting"))
        .select("catalog_artist_id", "album_id", "sighting.*")
    )


def find_late_albums(album_responses: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Find late-arriving albums that were still missing from a poll made after their release week ended.

    Joining each album to its artist's polls would be quadratic for frequently polled artists. Instead,
    albums and post-week polls are unioned into one timeline per artist and week, where the polls
    preceding an album are the ones it was missing from.
    """
    valid_responses = answers.parse_responses(
        album_responses, schemas.LIST_RESPONSE_SCHEMA
    ).filter("answer IS NOT NULL")
    polls = materialize(
        valid_responses.withColumnRenamed("lookup_key", "catalog_artist_id")
    )
    albums = _first_seen_albums(polls).withColumn("week_start", release_week(weeks))

    timeline_keys = ["catalog_artist_id", "week_start"]
    # A poll row has a null album id, so it sorts after the albums first seen in that poll.
    order_by = ["response_id", asc_nulls_last("album_id")]
    albums = with_row_number(
        albums.filter("week_start IS NOT NULL"), timeline_keys, order_by, "among_albums"
    )
    post_week_polls = (
        polls.join(albums.select(*timeline_keys).distinct(), "catalog_artist_id")
        .filter(utc_date("fetched_at") >= date_add("week_start", 7))
        .select(*timeline_keys, "response_id")
    )
    events = albums.unionByName(post_week_polls, allowMissingColumns=True)
    late_albums = with_row_number(
        events, timeline_keys, order_by, "among_events"
    ).filter("among_events > among_albums")
    return late_albums.selectExpr(
        "catalog_artist_id",
        "album_id",
        "release_date",
        "week_start",
        "fetched_at AS first_seen_at",
        "among_events - among_albums AS missed_polls",
    )
