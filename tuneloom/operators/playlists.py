"""Transformations for playlist queues (songs to publish) and ledgers (songs already published)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    posexplode,
    rank,
    sort_array,
    struct,
    when,
)

from tuneloom.functions.json_text import (
    is_json_string_array,
    to_indented_json,
    with_parsed_json,
)
from tuneloom.functions.text import strip_to_null, track_uri
from tuneloom.operators.ranking import first_row_per_key

LEDGER_KEY = ["playlist_id", "song_id"]


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse ``file_text`` into ``song_ids`` or ``remote_id`` by file kind. Malformed or blank text yields null."""
    is_song_list = col("kind").isin("queue", "ledger") & is_json_string_array(
        "file_text"
    )
    parsed_df = with_parsed_json(
        files_df, "song_ids", when(is_song_list, col("file_text")), "ARRAY<STRING>"
    )
    remote_id = when(col("kind") == "remote_id", strip_to_null("file_text"))
    return parsed_df.select(
        "playlist_id", "kind", "file_id", "song_ids", remote_id.alias("remote_id")
    )


def parse_latest_files(files_df: DataFrame) -> DataFrame:
    """Parse the latest file per playlist and kind, without falling back to older versions if parsing fails."""
    return parse_files(
        first_row_per_key(files_df, ["playlist_id", "kind"], [desc("file_id")])
    )


def unreadable_lists(parsed_df: DataFrame) -> DataFrame:
    """Return the queue and ledger files that are not valid JSON arrays of song IDs."""
    malformed_df = parsed_df.filter("kind IN ('queue', 'ledger') AND song_ids IS NULL")
    return malformed_df.select("playlist_id", "kind", "file_id")


def explode_song_ids(
    lists_df: DataFrame, keep_cols: Sequence[str], pos_col: str = "queue_position"
) -> DataFrame:
    """Explode ``song_ids`` into one row per non-null element, with its original array index."""
    return lists_df.select(
        *keep_cols, posexplode("song_ids").alias(pos_col, "song_id")
    ).dropna(subset="song_id")


def get_first_occurrences(versions_df: DataFrame) -> DataFrame:
    """Return the entries of each parsed queue version that appear in no earlier version for the same playlist."""
    window = Window.partitionBy(*LEDGER_KEY).orderBy("file_id")
    ranked_df = explode_song_ids(versions_df, ["playlist_id", "file_id"]).withColumn(
        "age_rank", rank().over(window)
    )
    return ranked_df.filter("age_rank = 1").drop("age_rank")


def get_ledger_entries(parsed_df: DataFrame) -> DataFrame:
    """Return all entries from successfully parsed ledger files, including duplicates."""
    return explode_song_ids(
        parsed_df.filter("kind = 'ledger'"), ["playlist_id"]
    ).select(*LEDGER_KEY)


def playlist_states(parsed_df: DataFrame) -> DataFrame:
    """Return each playlist's ``remote_id`` and status flags.

    ``has_queue`` indicates a valid queue to publish; ``ledger_lost`` indicates a ledger that failed to parse.
    """
    return parsed_df.groupBy("playlist_id").agg(
        F.max("remote_id").alias("remote_id"),
        expr("bool_or(kind = 'queue' AND song_ids IS NOT NULL) AS has_queue"),
        expr("bool_or(kind = 'ledger' AND song_ids IS NULL) AS ledger_lost"),
    )


def get_unpublished_entries(queued_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return unpublished queue entries with their ``track_uri``. Duplicates within a queue are preserved."""
    unpublished_df = queued_df.join(published_df, LEDGER_KEY, "left_anti")
    return unpublished_df.select(
        *queued_df.columns, track_uri("song_id").alias("track_uri")
    )


def collect_unsent_songs(queues_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Collect unpublished ``song_ids`` in queue order for each playlist that has any.

    ``earlier_songs`` counts the songs already published, so ``published_df`` must be unique per playlist and song.
    Each collected array is bounded by the size of its queue, which already fits in a single row.
    """
    unpublished_df = get_unpublished_entries(
        explode_song_ids(queues_df, ["playlist_id"]), published_df
    )
    ordered_song_ids = sort_array(collect_list(struct("queue_position", "song_id")))[
        "song_id"
    ]
    published_counts_df = published_df.groupBy("playlist_id").agg(
        count("*").alias("earlier_songs")
    )
    lists_df = unpublished_df.groupBy("playlist_id").agg(
        ordered_song_ids.alias("song_ids")
    )
    return lists_df.join(published_counts_df, "playlist_id", "left").fillna(
        {"earlier_songs": 0}
    )


def build_queues(playlists_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Collect each recommended playlist's distinct ``song_ids`` in ascending order.

    The arrays are expected to be small and are also serialized to ``song_ids_json``.
    """
    queues_df = playlists_df.groupBy(*group_cols).agg(
        array_sort(collect_set("song_id")).alias("song_ids")
    )
    return queues_df.withColumn("song_ids_json", to_indented_json(col("song_ids")))
