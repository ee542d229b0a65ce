"""Jobs that build and maintain the artist, genre and song tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom import schemas
from tuneloom.operators import answers, catalog, genres, history
from tuneloom.plans.enrichment import load_genres_or_default, tag_artists
from tuneloom.plans.history import read_exported_plays
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources.csv_files import read_csv, write_csv
from tuneloom.sources.warehouse import Warehouse

ARTIST_COLUMNS = ["artist_id", "artist_name", "genre_id"]


def classify_artists(
    warehouse: Warehouse,
    artists: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Assign a genre to distinct ``artist`` names based on their tags, renaming the column to ``artist_name``."""
    classified = genres.classify(
        tag_artists(warehouse, artists),
        load_genres_or_default(warehouse) if labels is None else labels,
    )
    return classified.withColumnRenamed("artist", "artist_name").drop(
        "genres", "main_genre"
    )


def store_dimensions(warehouse: Warehouse, heard_songs: DataFrame) -> DataFrame:
    """Overwrite ``artists`` and ``heard_songs`` from materialized heard songs, and ``genres`` from the input."""
    input_warehouse = Warehouse(warehouse.spark, warehouse.data_dir)
    labels = (
        input_warehouse.read("genres")
        if input_warehouse.has("genres")
        else load_genres_or_default(warehouse)
    )
    artists = catalog.assign_artist_ids(
        classify_artists(
            warehouse, catalog.merge_artist_name_variants(heard_songs), labels
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("artists", artists.select(*ARTIST_COLUMNS)),
        lambda: warehouse.replace("genres", labels),
        lambda: warehouse.replace(
            "heard_songs", catalog.match_artists(heard_songs, artists)
        ),
    )
    return artists


def append_new_artists(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    """Append and return the artists in cleaned plays that are missing from ``artists``, assigning unused ids."""
    existing_artists, songs, followed_artists = map(
        warehouse.read_or_empty, ["artists", "songs", "followed_artists"]
    )
    used_ids = (
        existing_artists.select("artist_id")
        .union(songs.select("artist_id"))
        .union(followed_artists.select("artist_id"))
        .distinct()
    )
    exported_artists = catalog.merge_artist_name_variants(history.heard_songs(plays))
    unmatched_artists = (
        catalog.match_artists(exported_artists, existing_artists)
        .filter("artist_id IS NULL")
        .select("artist")
    )
    new_artists = catalog.assign_artist_ids(
        classify_artists(warehouse, unmatched_artists), used_ids
    )
    return warehouse.append("artists", new_artists.select(*ARTIST_COLUMNS))


def build_songs_from_catalog(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    """Build the song table from recorded track responses, the given cleaned plays and the stored artists."""
    tracks = answers.catalog_tracks(warehouse.read("track_responses"))
    return catalog.build_song_table(
        tracks, history.heard_songs(plays), warehouse.read("artists")
    )


def replace_songs(warehouse: Warehouse, songs: DataFrame) -> DataFrame:
    """Overwrite the song table. This drops loaded releases, so ``loaded_weeks`` is reset to allow reloading them."""
    warehouse.truncate("loaded_weeks")
    return warehouse.replace("songs", songs)


def build_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None
) -> DataFrame:
    """Build the artist table from the names in the exports, with genres and stable ids."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    heard_songs = materialize(
        history.heard_songs(read_exported_plays(warehouse, export_dir))
    )
    artists = store_dimensions(warehouse, heard_songs)
    return artists.select(*ARTIST_COLUMNS, "genre_name", "spellings", "heard_songs")


def build_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None
) -> DataFrame:
    """Overwrite ``songs`` with the catalog tracks, each with its artist id and listened flag."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return replace_songs(
        warehouse,
        build_songs_from_catalog(warehouse, read_exported_plays(warehouse, export_dir)),
    )


def merge_new_artists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None
) -> DataFrame:
    """Insert and return exported artists that are missing from ``artists``, with a genre and an unused id."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return append_new_artists(warehouse, read_exported_plays(warehouse, export_dir))


def upsert_song_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None
) -> DataFrame:
    """Upsert catalog metadata into ``songs``, preserving the songs that a full rebuild would drop.

    Returns every song with the ``outcome`` of this upsert.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    catalog_songs = build_songs_from_catalog(
        warehouse, read_exported_plays(warehouse, export_dir)
    )
    return warehouse.replace(
        "songs",
        catalog.merge_song_metadata(warehouse.read_or_empty("songs"), catalog_songs),
    )


def refresh_listened_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag and return newly played songs, so that discovery stops recommending them."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    songs = warehouse.read("songs")
    newly_heard = materialize(
        catalog.newly_heard_songs(songs, warehouse.read("listening_records"))
    )
    updated_songs = songs.join(
        newly_heard.select("song_id", "plays"), "song_id", "left"
    ).withColumn(
        "is_listened_before", col("is_listened_before") | col("plays").isNotNull()
    )
    warehouse.replace("songs", updated_songs.drop("plays"))
    return newly_heard


def songs_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the song table to ``songs.csv`` and return the result of reading it back."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return read_csv(
        spark,
        write_csv(warehouse.read("songs"), warehouse.output_dir, "songs"),
        schemas.SONG_SCHEMA,
    )
