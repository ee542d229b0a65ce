"""Multi-stage pipeline jobs.

Every stage is idempotent: it either overwrites its tables or inserts only missing rows. To resume an
interrupted job, rerun it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tuneloom import schemas
from tuneloom.functions.scoring import DEFAULT_SEED
from tuneloom.functions.times import weeks_between
from tuneloom.operators import catalog, features, history, pools
from tuneloom.plans import recommend
from tuneloom.plans.catalog import (
    ARTIST_COLUMNS,
    append_new_artists,
    classify_artists,
    refresh_listened_flags,
    replace_songs,
    build_songs_from_catalog,
    store_dimensions,
)
from tuneloom.plans.enrichment import store_catalog_tracks
from tuneloom.plans.features import (
    DEFAULT_GROUP,
    build_features,
    compute_group_features,
    load_dayparts,
)
from tuneloom.plans.history import (
    append_new_plays,
    load_exports,
    replace_listening_records,
)
from tuneloom.plans.releases import (
    FIRST_WEEK,
    LAST_WEEK,
    backfill_weekly_releases,
    rebuild_songs_table,
)
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources.warehouse import Warehouse


def ingest_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Build a warehouse from scratch using only the exports and recorded lookup responses.

    Writes ``listening_records``, ``heard_songs``, ``artists``, ``genres`` and ``catalog_tracks``, and
    then ``songs``. Returns the songs with their artist name, genre and play count.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    plays = history.clean_plays(load_exports(warehouse, export_dir, required=True))
    listening_records, heard_songs = run_concurrently(
        spark,
        lambda: replace_listening_records(warehouse, plays),
        lambda: materialize(history.heard_songs(plays)),
    )
    artists, tracks = run_concurrently(
        spark,
        lambda: store_dimensions(warehouse, heard_songs),
        lambda: store_catalog_tracks(
            warehouse, heard_songs.selectExpr("song_id AS track_id")
        ),
    )
    songs = replace_songs(
        warehouse, catalog.build_song_table(tracks, heard_songs, artists)
    )
    return (
        songs.join(artists, "artist_id", "left")
        .join(
            listening_records.groupBy("song_id").agg(count("*").alias("plays")),
            "song_id",
        )
        .select(*schemas.SONG_COLUMNS, "artist_name", "genre_name", "plays")
    )


def _reclassify_artists(warehouse: Warehouse) -> DataFrame:
    artists = (
        warehouse.read("artists")
        .drop("genre_id")
        .join(classify_artists(warehouse), "artist_name", "left")
    )
    return warehouse.replace("artists", artists.select(*ARTIST_COLUMNS))


def exports_to_playlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
    first_week: str = FIRST_WEEK,
    last_week: str = LAST_WEEK,
    listeners: Sequence[str] = DEFAULT_GROUP,
    time_of_day: str = recommend.DEFAULT_TIME_OF_DAY,
    genre: str | None = recommend.DEFAULT_GENRE,
    discovery: bool = True,
    underground: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the end-to-end pipeline: load exports and releases, then build the group's features, playlist and queue.

    Artist genres are reclassified. Artist IDs are preserved because ``followed_artists`` references them.
    """
    pools.validate_time_of_day(time_of_day)
    weeks = weeks_between(first_week, last_week)
    warehouse = Warehouse(spark, data_dir, output_dir)
    plays = history.clean_plays(load_exports(warehouse, export_dir, required=True))
    run_concurrently(
        spark,
        lambda: replace_listening_records(warehouse, plays),
        lambda: _reclassify_artists(warehouse),
        lambda: rebuild_songs_table(warehouse, plays, weeks),
        lambda: store_catalog_tracks(
            warehouse, history.distinct_values(plays, "song_id", "track_id")
        ),
    )

    warehouse_args = (spark, data_dir, warehouse.output_dir)
    build_features(*warehouse_args, listeners=listeners)
    playlist = recommend.recommend_playlist(
        *warehouse_args,
        listeners=listeners,
        time_of_day=time_of_day,
        genre=genre,
        discovery=discovery,
        underground=underground,
        seed=seed,
    )
    recommend.export_playlist_json(*warehouse_args)
    return playlist


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
    first_week: str = FIRST_WEEK,
    last_week: str = LAST_WEEK,
    listeners: Sequence[str] = DEFAULT_GROUP,
) -> DataFrame:
    """Incrementally merge new plays, artists, catalog metadata and releases, then recompute features.

    Existing data is preserved, and each stage reads the output of earlier stages, so a release played by any listener
    is flagged as listened. Returns the feature table with each song's ``artist_name``, plus its ``origin``
    ("stored", "catalog" or "release") and ``new_plays`` count for this run.
    """
    features.validate_group(listeners)
    weeks_between(first_week, last_week)
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse_args = (spark, data_dir, warehouse.output_dir)
    plays = history.clean_plays(load_exports(warehouse, export_dir))

    def update_catalog() -> DataFrame:
        append_new_artists(warehouse, plays)
        merged = catalog.merge_song_metadata(
            warehouse.read_or_empty("songs"), build_songs_from_catalog(warehouse, plays)
        )
        origin_expr = "if(outcome = 'inserted', 'catalog', 'stored') AS origin"
        origins = materialize(
            warehouse.replace("songs", merged).selectExpr("song_id", origin_expr)
        )
        backfill_weekly_releases(
            *warehouse_args, first_week=first_week, last_week=last_week
        )
        return origins

    inserted, origins, _ = run_concurrently(
        spark,
        lambda: append_new_plays(warehouse, plays),
        update_catalog,
        lambda: store_catalog_tracks(
            warehouse, history.distinct_values(plays, "song_id", "track_id")
        ),
    )
    refresh_listened_flags(*warehouse_args)
    song_features = warehouse.replace(
        "song_features",
        compute_group_features(warehouse, listeners, load_dayparts(warehouse)),
    )
    return (
        song_features.join(
            warehouse.read("artists").select("artist_id", "artist_name"),
            "artist_id",
            "left",
        )
        .join(origins, "song_id", "left")
        .join(
            inserted.groupBy("song_id").agg(count("*").alias("new_plays")),
            "song_id",
            "left",
        )
        .select(song_features["*"], "artist_name", "origin", "new_plays")
        .fillna({"origin": "release", "new_plays": 0})
    )
