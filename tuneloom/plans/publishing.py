"""Jobs that convert song queues into track additions for the streaming service.

These jobs do not call the service. Additions are written to the ``playlist_additions`` journal, an outbox
consumed by a separate sender. They count as published once journaled, before the ledgers are updated, so a
failure between the two writes does not emit duplicates.

Queues, ledgers and remote IDs are read from the ``playlist_files`` table, or from the files in
``playlist_dir`` if provided.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tuneloom.functions.scoring import DEFAULT_SEED
from tuneloom.operators import playlists
from tuneloom.operators.playlists import LEDGER_KEY
from tuneloom.plans.requests import recommend_for_requests
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources.key_index import KeyIndex
from tuneloom.sources.ledgers import LedgerStore, build_add_changes, build_reset_changes
from tuneloom.sources.progress import Journal
from tuneloom.sources.text_files import read_playlist_files
from tuneloom.sources.warehouse import Warehouse


def _read_playlist_rows(
    warehouse: Warehouse, table: str, batch: DataFrame
) -> DataFrame:
    """Read a table's rows for the playlists in a materialized batch, using the key index."""
    all_rows = warehouse.read_or_empty(table)
    return (
        KeyIndex(warehouse, table, all_rows.columns).matching(batch)
        if warehouse.has(table)
        else all_rows
    )


def get_latest_playlist_files(
    warehouse: Warehouse, playlist_dir: str | None
) -> DataFrame:
    """Return each playlist's latest files, excluding ledger files of playlists initialised in this warehouse.

    Open the ``LedgerStore`` first, so that playlists initialised by an interrupted job are recorded.
    """
    files = materialize(
        playlists.parse_latest_files(read_playlist_files(warehouse, playlist_dir))
    )
    if not warehouse.has("initialised_playlists"):
        return files
    initialised = _read_playlist_rows(
        warehouse, "initialised_playlists", files.filter("kind = 'ledger'")
    )
    return materialize(
        files.join(
            initialised.withColumn("kind", lit("ledger")),
            ["playlist_id", "kind"],
            "left_anti",
        )
    )


def build_playlist_states(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Derive playlist states from files, adding the remote ID and ``created_in`` for those a delivery run created."""
    creations = _read_playlist_rows(warehouse, "playlist_creations", files).filter(
        "error IS NULL"
    )
    created = creations.selectExpr(
        "playlist_id", "remote_id AS created_id", "run_number AS created_in"
    )
    return (
        playlists.playlist_states(files)
        .join(created, "playlist_id", "left")
        .withColumn("remote_id", coalesce("remote_id", "created_id"))
        .withColumn("ledger_lost", expr("ledger_lost AND created_id IS NULL"))
        .drop("created_id")
    )


def _resume_initialized_playlists(
    queues: DataFrame, recovered_changes: DataFrame
) -> DataFrame:
    """Switch playlists to "update" mode if an interrupted run initialised them with songs from the same queue."""
    resets = recovered_changes.filter("restarts")
    unmatched = resets.dropna().join(
        playlists.explode_song_ids(queues, ["playlist_id"]), LEDGER_KEY, "left_anti"
    )
    initialised = (
        resets.select("playlist_id")
        .subtract(unmatched.select("playlist_id"))
        .withColumn("is_done", lit(True))
    )
    return queues.join(initialised, "playlist_id", "left").withColumn(
        "sync_mode", expr("if(is_done, 'update', sync_mode)")
    )


def _publish_queues(
    warehouse: Warehouse, ledger_store: LedgerStore, files: DataFrame, queues: DataFrame
) -> DataFrame:
    """Publish ``(playlist_id, remote_id, sync_mode, song_ids)`` queues; "init" mode resets the playlist's ledger."""
    if ledger_store.resumed is not None:
        queues = materialize(
            _resume_initialized_playlists(queues, ledger_store.resumed)
        )
    reset_ids = queues.filter("sync_mode = 'init'").select("playlist_id")
    file_entries = playlists.get_ledger_entries(
        files.join(reset_ids, "playlist_id", "left_anti")
    )
    published = file_entries.union(
        ledger_store.of(queues.filter("sync_mode = 'update'"))
    )
    queued = playlists.explode_song_ids(
        queues, ["playlist_id", "remote_id", "sync_mode"]
    )
    additions = Journal(warehouse, "playlist_additions").add(
        playlists.get_unpublished_entries(queued, published)
    )
    ledger_store.merge(build_reset_changes(reset_ids), build_add_changes(file_entries))
    return additions


def _update_playlists(warehouse: Warehouse, playlist_dir: str | None) -> DataFrame:
    ledger_store = LedgerStore(warehouse)
    files = get_latest_playlist_files(warehouse, playlist_dir)
    skip_reason = (
        when(col("remote_id").isNull(), "not_initialised")
        .when(~col("has_queue"), "no_readable_queue")
        .when(col("ledger_lost"), "unreadable_ledger")
    )
    states = build_playlist_states(warehouse, files).select(
        "playlist_id", "remote_id", skip_reason.alias("reason")
    )
    queues = (
        files.filter("kind = 'queue'")
        .drop("remote_id")
        .join(states.filter("reason IS NULL"), "playlist_id")
    )
    additions, _ = run_concurrently(
        warehouse.spark,
        lambda: _publish_queues(
            warehouse,
            ledger_store,
            files,
            queues.withColumn("sync_mode", lit("update")),
        ),
        lambda: warehouse.report(
            "skipped_playlists", states.filter("reason IS NOT NULL")
        ),
    )
    return additions


def scan_playlist_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    playlist_dir: str | None = None,
) -> DataFrame:
    """Explode each playlist's latest queue and ledger files into song rows, flagging duplicates and unknown songs."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    files = materialize(
        playlists.parse_latest_files(read_playlist_files(warehouse, playlist_dir))
    )
    warehouse.report("unreadable_lists", playlists.unreadable_lists(files))
    known_songs = warehouse.read("songs").selectExpr("song_id", "true AS known")
    first_position = F.min("list_position").over(
        Window.partitionBy("playlist_id", "kind", "song_id")
    )
    return (
        playlists.explode_song_ids(files, ["playlist_id", "kind"], "list_position")
        .join(known_songs, "song_id", "left")
        .select(
            "playlist_id",
            "kind",
            "list_position",
            "song_id",
            (col("list_position") > first_position).alias("is_repeat"),
            col("known").isNotNull().alias("is_known"),
        )
    )


def init_playlists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    playlist_dir: str | None = None,
) -> DataFrame:
    """Initialise every playlist that has a readable queue: emit the full queue and reset its ledger."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger_store = LedgerStore(warehouse)
    files = get_latest_playlist_files(warehouse, playlist_dir)
    queues = files.filter("kind = 'queue'")
    warehouse.report("unreadable_lists", playlists.unreadable_lists(queues))
    readable_queues = queues.filter("song_ids IS NOT NULL").withColumn(
        "sync_mode", lit("init")
    )
    return _publish_queues(warehouse, ledger_store, files, readable_queues).drop(
        "remote_id", "sync_mode"
    )


def update_playlists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    playlist_dir: str | None = None,
) -> DataFrame:
    """Emit each initialised playlist's queued songs that are not yet published, and add them to its ledger.

    Playlists with an unreadable ledger are skipped to avoid publishing duplicate songs.
    """
    return _update_playlists(Warehouse(spark, data_dir, output_dir), playlist_dir).drop(
        "sync_mode"
    )


def merge_playlist_ledgers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    playlist_dir: str | None = None,
) -> DataFrame:
    """Update the playlists and return all ledger entries, with ``is_new`` flagging songs added by this run."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    added = _update_playlists(warehouse, playlist_dir).groupBy(*LEDGER_KEY).count()
    ledgers = warehouse.read("playlist_ledgers").join(added, LEDGER_KEY, "left")
    return ledgers.select(*LEDGER_KEY, col("count").isNotNull().alias("is_new"))


def publish_request_playlists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    playlist_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate and publish recommendations for every request, initialising new playlists and updating existing ones.

    The new queues are stored as JSON arrays in ``playlist_queues``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger_store = LedgerStore(warehouse)
    recommendations, files = run_concurrently(
        spark,
        lambda: recommend_for_requests(
            spark, data_dir, warehouse.output_dir, seed=seed
        ),
        lambda: get_latest_playlist_files(warehouse, playlist_dir),
    )
    new_queues = warehouse.replace(
        "playlist_queues", playlists.build_queues(recommendations, ["playlist_id"])
    )
    initialised = _read_playlist_rows(
        warehouse, "initialised_playlists", new_queues
    ).withColumn("started", lit(True))
    queues = (
        new_queues.join(build_playlist_states(warehouse, files), "playlist_id", "left")
        .join(initialised, "playlist_id", "left")
        .withColumn(
            "sync_mode", expr("if(remote_id IS NOT NULL OR started, 'update', 'init')")
        )
        .filter("sync_mode = 'init' OR ledger_lost IS NOT TRUE")
        .select("playlist_id", "remote_id", "sync_mode", "song_ids")
    )
    additions = _publish_queues(warehouse, ledger_store, files, materialize(queues))
    return additions.select(
        "playlist_id", "song_id", "queue_position", "track_uri", "sync_mode"
    )
