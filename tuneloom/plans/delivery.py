"""Job that creates playlists on the streaming service and sends their songs, using caller-supplied callbacks.

Call results are committed in batches to the ``playlist_creations`` and ``playlist_deliveries`` journals, from which
remote ids and ledgers are derived. A song therefore counts as published only once the service has accepted it, and
a failed send is retried by the next run without creating a duplicate playlist.

Making a call and committing its result is not atomic. An interrupted run or a lost executor may repeat one batch of
calls, which is safe if the callbacks pass the service an idempotency key, such as the playlist id.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit, transform

from tuneloom.functions.text import track_uri
from tuneloom.operators import playlists
from tuneloom.plans.publishing import get_latest_playlist_files, build_playlist_states
from tuneloom.runtime import run_concurrently
from tuneloom.sources.ledgers import LedgerStore, build_add_changes
from tuneloom.sources.lookups import Pace, call_per_row
from tuneloom.sources.progress import Journal, split_into_batches
from tuneloom.sources.warehouse import Warehouse

# Takes a playlist id and returns the remote id of a new, empty playlist on the service.
CreatePlaylistFn = Callable[[int], str]
# Takes a remote id and the track URIs to add to it, and raises unless the service accepts them all.
SendTracksFn = Callable[[str, list[str]], object]

FAKE_SERVICE_RUNS = 3


def make_fake_service(run_number: int) -> tuple[CreatePlaylistFn, SendTracksFn]:
    """Return callbacks for an offline service that deterministically fails about a quarter of each run's sends."""

    def send(remote_id: str, track_uris: list[str]) -> None:
        if hashlib.md5(f"{run_number}:{remote_id}".encode()).hexdigest() < "4":
            raise ConnectionError("The service is busy.")

    return lambda playlist_id: f"new-{playlist_id}", send


def _filter_unattempted(
    warehouse: Warehouse, candidates: DataFrame, journal_table: str, run_number: int
) -> DataFrame:
    attempted = warehouse.read_or_empty(journal_table).filter(
        col("run_number") == run_number
    )
    return candidates.join(attempted, "playlist_id", "left_anti")


def _create_missing_playlists(
    warehouse: Warehouse,
    files: DataFrame,
    create: CreatePlaylistFn,
    pace: Pace,
    run_number: int,
) -> None:
    def create_playlist(request: dict) -> list[str]:
        if not (remote_id := create(request["playlist_id"]).strip()):
            raise ValueError("The service returned a blank id.")
        return [remote_id]

    missing = (
        build_playlist_states(warehouse, files)
        .filter("has_queue AND remote_id IS NULL")
        .select("playlist_id")
    )
    missing = _filter_unattempted(warehouse, missing, "playlist_creations", run_number)
    for batch in split_into_batches(
        missing, "playlist_id", pace.wave_size(warehouse.spark)
    ):
        if batch.size:
            results = call_per_row(
                batch.rows, create_playlist, "remote_id STRING", pace, ["playlist_id"]
            )
            Journal(warehouse, "playlist_creations").add(
                results.withColumn("run_number", lit(run_number))
            )


def _send_unpublished_songs(
    warehouse: Warehouse,
    ledgers: LedgerStore,
    files: DataFrame,
    send: SendTracksFn,
    pace: Pace,
    run_number: int,
) -> None:
    def send_tracks(request: dict) -> tuple[()]:
        send(request["remote_id"], request["track_uris"])
        return ()

    ready = build_playlist_states(warehouse, files).filter(
        "remote_id IS NOT NULL AND NOT ledger_lost"
    )
    ready = ready.select(
        "playlist_id",
        "remote_id",
        col("created_in").eqNullSafe(run_number).alias("created"),
    )
    ready = _filter_unattempted(warehouse, ready, "playlist_deliveries", run_number)
    queues = files.filter("kind = 'queue'")
    pending = ready.join(
        playlists.collect_unsent_songs(queues, ledgers.of(queues)), "playlist_id"
    )
    for batch in split_into_batches(
        pending, "playlist_id", pace.wave_size(warehouse.spark)
    ):
        requests = batch.rows.withColumn("track_uris", transform("song_ids", track_uri))
        results = call_per_row(
            requests, send_tracks, "", pace, pending.columns
        ).withColumn("run_number", lit(run_number))
        Journal(warehouse, "playlist_deliveries").add(
            results, ("run", run_number) if batch.is_last else None
        )


def deliver_playlists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    create: CreatePlaylistFn | None = None,
    send: SendTracksFn | None = None,
    until_run: int | None = None,
    playlist_dir: str | None = None,
    calls_per_second: float | None = None,
    callers: int | None = None,
    pause_seconds: float = 0.0,
    wave_calls: int | None = None,
) -> DataFrame:
    """Create playlists that have a queue but no remote id, and send each playlist's unpublished songs in one call.

    With ``create(playlist_id)`` and ``send(remote_id, track_uris)``, this starts or resumes one run, rate-limited to
    ten calls per second by default. Without them, a flaky fake service is used through the third run. ``until_run``
    overrides the last run number, in which case all runs up to it are returned.

    Returns one row per send: its ``track_uris`` in queue order, whether that run ``created`` the playlist,
    whether the tracks were ``delivered``, and the resulting ``ledger_size``. Errors are reported in
    ``failed_playlist_calls``, and unreadable lists that block a playlist in ``unreadable_lists``.
    """
    if (create is None) != (send is None):
        raise ValueError("Pass both create and send, or neither.")
    pace = Pace.of_job(
        send is not None, calls_per_second, callers, pause_seconds, wave_calls
    )
    warehouse = Warehouse(spark, data_dir, output_dir)
    next_run = max(warehouse.last_batch("playlist_deliveries", "run"), 0) + 1
    first_run, last_run = (
        (next_run, next_run)
        if send and until_run is None
        else (1, until_run or FAKE_SERVICE_RUNS)
    )

    ledgers = LedgerStore(warehouse)
    files = get_latest_playlist_files(warehouse, playlist_dir)
    # Skip playlists without a remote id, since their ledgers would be reset anyway.
    existing_playlist_files = files.join(
        files.filter("remote_id IS NOT NULL").select("playlist_id"),
        "playlist_id",
        "left_semi",
    )
    run_concurrently(
        spark,
        lambda: ledgers.merge(
            build_add_changes(playlists.get_ledger_entries(existing_playlist_files))
        ),
        lambda: warehouse.report("unreadable_lists", playlists.unreadable_lists(files)),
    )
    for run_number in range(next_run, last_run + 1):
        create_fn, send_fn = (create, send) if send else make_fake_service(run_number)
        _create_missing_playlists(warehouse, files, create_fn, pace, run_number)
        ledgers.merge()
        _send_unpublished_songs(warehouse, ledgers, files, send_fn, pace, run_number)
        ledgers.merge()

    creations, deliveries = (
        warehouse.read_or_empty(journal_table).filter(
            col("run_number").between(first_run, last_run)
        )
        for journal_table in ["playlist_creations", "playlist_deliveries"]
    )
    calls = creations.selectExpr(
        "run_number", "playlist_id", "'create' AS call", "error"
    )
    calls = calls.union(
        deliveries.selectExpr("run_number", "playlist_id", "'send'", "error")
    )
    warehouse.report("failed_playlist_calls", calls.filter("error IS NOT NULL"))
    return deliveries.select(
        "run_number",
        "playlist_id",
        "remote_id",
        array_join(transform("song_ids", track_uri), ",").alias("track_uris"),
        "created",
        expr("error IS NULL AS delivered"),
        expr(
            "earlier_songs + if(error IS NULL, size(array_distinct(song_ids)), 0) AS ledger_size"
        ),
    )
