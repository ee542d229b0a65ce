"""Parsing listening history exports into clean plays and heard songs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    expr,
    forall,
    inline,
    lit,
    min_by,
    struct,
    substring_index,
    timestamp_micros,
    when,
    xxhash64,
)

from tuneloom import schemas
from tuneloom.functions.json_text import with_parsed_json
from tuneloom.functions.text import last_word, extract_song_id
from tuneloom.functions.times import parse_iso_timestamp
from tuneloom.operators.skew import join_null_safe
from tuneloom.runtime import materialize

SMALL_BATCH_PLAYS = 200_000

# Maximum number of play hashes to broadcast, at eight bytes each.
BROADCAST_HASHES = 1_000_000


def is_history_file(path: Column) -> Column:
    """Check whether a path is ``<folder>/<name>.json`` with "audio" (case-insensitive) in the name."""
    return path.rlike(r"\A[^/]*/[^/]*(?i:audio)[^/]*\.json\z")


def listener_from_path(path: Column | str) -> Column:
    """Extract the listener's name from a path: the last word of its top-level folder."""
    return last_word(substring_index(path, "/", 1))


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into a row with ``file_path``, ``outcome`` and, if the outcome is "loaded", ``records``.

    Files other than audio histories are "ignored". A history file that is not a JSON array of objects is
    "rejected" entirely.
    """
    is_history = is_history_file(col("file_path"))
    parsed = with_parsed_json(
        files,
        "records",
        when(is_history, col("file_text")),
        schemas.HISTORY_FILE_SCHEMA,
    )
    is_valid = forall("records", lambda record: record.isNotNull())
    return parsed.select(
        "file_path",
        when(is_valid, "loaded")
        .when(is_history, "rejected")
        .otherwise("ignored")
        .alias("outcome"),
        when(is_valid, col("records")).alias("records"),
    )


def raw_records(parsed_files: DataFrame) -> DataFrame:
    """Explode loaded files into their raw records, including podcasts, with the file path and listener."""
    with_listener = parsed_files.withColumn(
        "user_name", listener_from_path("file_path")
    )
    return with_listener.select("file_path", "user_name", inline("records"))


def clean_plays(parsed_files: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per track record, including duplicates. With ``strict``, an unparseable timestamp is an error."""
    tracks = raw_records(parsed_files).filter("spotify_track_uri IS NOT NULL")
    return tracks.select(
        parse_iso_timestamp(col("ts"), strict).alias("played_at"),
        extract_song_id("spotify_track_uri").alias("song_id"),
        col("master_metadata_track_name").alias("song"),
        col("master_metadata_album_artist_name").alias("artist"),
        col("master_metadata_album_album_name").alias("album"),
        "skipped",
        "user_name",
        "file_path",
    )


def audit_files(parsed_files: DataFrame) -> DataFrame:
    """Return each file's outcome and, if loaded, its counts of records, plays and plays without a valid timestamp."""
    plays = F.filter("records", lambda record: record["spotify_track_uri"].isNotNull())
    untimed_plays = F.filter(
        plays, lambda play: parse_iso_timestamp(play["ts"]).isNull()
    )
    return parsed_files.select(
        "file_path",
        "outcome",
        array_size("records").cast("bigint").alias("record_count"),
        array_size(plays).cast("bigint").alias("plays"),
        array_size(untimed_plays).cast("bigint").alias("untimed_plays"),
    )


def heard_songs(plays: DataFrame) -> DataFrame:
    """Return one row per song with its play count and the title, artist and album from its earliest play."""
    nulls_last_keys = []
    for column in ["played_at", "song", "artist", "album"]:
        nulls_last_keys += [col(column).isNull(), col(column)]
    songs = plays.groupBy("song_id").agg(
        F.min(struct(*nulls_last_keys)).alias("earliest"), count("*").alias("plays")
    )
    return songs.select(
        "song_id", "earliest.song", "earliest.artist", "earliest.album", "plays"
    )


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Return the distinct non-null values of a column, such as lookup keys, optionally under an alias."""
    return df.select(col(column).alias(alias or column)).dropna().distinct()


def deduplicate_plays(records: DataFrame) -> DataFrame:
    """Keep the earliest loaded record per listener, song and timestamp, preferring skipped plays on ties."""
    precedence = expr("3 * unix_micros(loaded_at) - coalesce(int(skipped), -1)")
    deduplicated = records.groupBy(*schemas.PLAY_KEY_COLUMNS).agg(
        min_by("skipped", precedence).alias("skipped"),
        F.min("loaded_at").alias("loaded_at"),
    )
    return deduplicated.select(*records.columns)


def _play_hash() -> Column:
    return xxhash64(*schemas.PLAY_KEY_COLUMNS)


def _shared_play_hashes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    hashes = batch.select(_play_hash().alias("play_hash")).distinct()
    return hashes.join(
        stored.select(_play_hash().alias("play_hash")).distinct(), "play_hash"
    )


def filter_new_plays(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the plays whose (listener, song, timestamp) key is not in ``stored``. The batch is read several times.

    The stored table is much larger than the batch, so it is pruned to the batch's time range and null timestamps.
    Key hashes identify possible duplicates, and only those are shuffled and compared on the full key. A small batch
    broadcasts all its hashes, and a larger one only those also in the table. If those still exceed the broadcast
    limit, all plays are compared.
    """
    size, *bounds = batch.selectExpr(
        "count(*)", "unix_micros(min(played_at))", "unix_micros(max(played_at))"
    ).first()
    earliest, latest = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in bounds
    )
    existing = stored.filter(
        col("played_at").isNull() | col("played_at").between(earliest, latest)
    )

    def join_on_hash(plays: DataFrame, hashes: DataFrame, how: str) -> DataFrame:
        return plays.join(broadcast(hashes), _play_hash() == col("play_hash"), how)

    def drop_existing(plays: DataFrame, hashes: DataFrame) -> DataFrame:
        matches = (
            join_on_hash(existing, hashes, "left_semi")
            .select(*schemas.PLAY_KEY_COLUMNS)
            .distinct()
        )
        return join_null_safe(plays, matches, schemas.PLAY_KEY_COLUMNS, "left_anti")

    if size <= SMALL_BATCH_PLAYS:
        return drop_existing(batch, batch.select(_play_hash().alias("play_hash")))
    shared = materialize(_shared_play_hashes(batch, existing))
    if shared.count() <= BROADCAST_HASHES:
        return join_on_hash(batch, shared, "left_anti").union(
            drop_existing(join_on_hash(batch, shared, "left_semi"), shared)
        )
    # Struct fields compare null-safely, and a single join key avoids a second shuffle after the distinct.
    join_key = struct(*schemas.PLAY_KEY_COLUMNS)
    return batch.join(
        existing.select(join_key.alias("seen")).distinct(),
        join_key == col("seen"),
        "left_anti",
    )
