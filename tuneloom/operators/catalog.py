"""Building and maintaining the artist and song tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tuneloom import schemas
from tuneloom.functions.text import artist_key
from tuneloom.operators.ranking import first_row_per_key, with_row_number
from tuneloom.operators.skew import join_aggregates
from tuneloom.runtime import materialize


def merge_artist_name_variants(heard_songs: DataFrame) -> DataFrame:
    """Deduplicate artists by normalized name, keeping the spelling that sorts first and counting variants and songs."""
    variants = heard_songs.filter("artist IS NOT NULL").groupBy("artist").count()
    artists = variants.groupBy(artist_key("artist").alias("artist_key")).agg(
        F.min("artist").alias("artist"),
        count("*").alias("spellings"),
        F.sum("count").alias("heard_songs"),
    )
    return artists.drop("artist_key")


def stable_artist_id(name: Column | str, attempt: int = 0) -> Column:
    """Hash the normalized artist name to a non-negative id that is independent of spelling and of other artists."""
    return shiftrightunsigned(xxhash64(artist_key(name), lit(attempt)), 1)


def assign_artist_ids(
    artists: DataFrame, existing_ids: DataFrame | None = None, attempt: int = 0
) -> DataFrame:
    """Add a unique ``artist_id`` to distinct artists, avoiding ``existing_ids``.

    Nearly all artists get their stable id. Rare id collisions are resolved by rehashing.
    """
    candidates = artists.withColumn(
        "artist_id", stable_artist_id("artist_name", attempt)
    )
    available = (
        candidates
        if existing_ids is None
        else candidates.join(existing_ids, "artist_id", "left_anti")
    )
    assigned = materialize(first_row_per_key(available, ["artist_id"], ["artist_name"]))
    collisions = artists.join(assigned, "artist_name", "left_anti")
    if collisions.isEmpty():
        return assigned
    used_ids = assigned.select("artist_id")
    if existing_ids is not None:
        used_ids = used_ids.union(existing_ids.select("artist_id"))
    return assigned.unionByName(
        assign_artist_ids(materialize(collisions), used_ids, attempt + 1)
    )


def artist_ids_by_key(artists: DataFrame) -> DataFrame:
    """Map each ``artist_key`` to its smallest id, so that joining on the key never duplicates rows."""
    grouped = artists.filter("artist_name IS NOT NULL").groupBy(
        artist_key("artist_name").alias("artist_key")
    )
    return grouped.agg(F.min("artist_id").alias("artist_id"))


def match_artists(df: DataFrame, artists: DataFrame) -> DataFrame:
    """Look up ``artist_id`` by the normalized ``artist`` name. Unmatched rows get null."""
    keyed = df.withColumn("artist_key", artist_key("artist"))
    return join_aggregates(
        keyed, artist_ids_by_key(artists), "artist_key", "left"
    ).drop("artist_key")


def build_song_table(
    tracks: DataFrame, heard_songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Build one song row per catalog track, preferring the artist from the listening history over the catalog's."""
    heard = match_artists(heard_songs, artists).selectExpr(
        "song_id", "artist_id AS heard_artist_id"
    )
    songs = match_artists(tracks, artists).join(
        heard, col("track_id") == col("song_id"), "left"
    )
    return songs.selectExpr(
        "track_id AS song_id",
        "track_name AS song_name",
        "coalesce(heard_artist_id, artist_id) AS artist_id",
        *schemas.CATALOG_FIELDS,
        "song_id IS NOT NULL AS is_listened_before",
    )


def merge_song_metadata(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the stored songs, adding an ``outcome`` of "inserted", "updated" or "unchanged".

    Non-null updates overwrite stored values, except that an existing artist is kept and the listened flag stays set.
    """

    def pack_as_struct(songs: DataFrame, name: str) -> DataFrame:
        return songs.select("song_id", struct(*schemas.SONG_COLUMNS).alias(name))

    values = {
        column: coalesce(f"built.{column}", f"stored.{column}")
        for column in schemas.SONG_COLUMNS
    }
    values["artist_id"] = coalesce("stored.artist_id", "built.artist_id")
    values["is_listened_before"] = greatest(
        "stored.is_listened_before", "built.is_listened_before"
    )
    merged_columns = [value.alias(column) for column, value in values.items()]
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(struct(*merged_columns) == col("stored"), "unchanged")
        .otherwise("updated")
    )
    joined = pack_as_struct(stored, "stored").join(
        pack_as_struct(updates, "built"), "song_id", "full"
    )
    return joined.select(*merged_columns, outcome.alias("outcome"))


def newly_heard_songs(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the songs that have plays but are still flagged as unheard, with their play statistics."""
    by_listener = plays.groupBy("song_id", "user_name").agg(
        count("*").alias("plays"), F.min("played_at").alias("played_at")
    )
    # Catalyst pushes the semi join below the aggregate if the unheard songs are few enough to broadcast.
    unheard = songs.filter("NOT is_listened_before").select("song_id", "artist_id")
    unheard_counts = by_listener.join(unheard, "song_id", "left_semi")
    by_song = unheard_counts.groupBy("song_id").agg(
        F.sum("plays").alias("plays"),
        count("*").alias("listener_count"),
        F.min("played_at").alias("first_played_at"),
    )
    return unheard.join(by_song, "song_id")


def assign_chunks(df: DataFrame, order_by: str, size: int) -> DataFrame:
    """Add zero-based ``chunk_id`` and ``row_in_chunk`` columns for consecutive chunks of ``size`` rows."""
    if size < 1:
        raise ValueError(f"A chunk needs at least one row, got {size}.")
    numbered = with_row_number(df, [], [order_by], "position")
    return numbered.selectExpr(
        *df.columns,
        f"(position - 1) DIV {size} AS chunk_id",
        f"CAST((position - 1) % {size} AS INT) AS row_in_chunk",
    )
