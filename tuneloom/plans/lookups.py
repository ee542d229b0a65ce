"""Jobs that call external services through a caller-supplied lookup function.

Live services are rate limited to ``calls_per_second`` (default 10) across the cluster, regardless of the number of
parallel ``callers``. Each caller also sleeps for ``pause_seconds`` after a call. Responses are checkpointed every
``wave_calls`` calls, so an interrupted run resumes from the last committed batch.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tuneloom import schemas
from tuneloom.functions.times import utc_instant, parse_utc_datetime
from tuneloom.operators import answers, releases
from tuneloom.operators.history import distinct_values
from tuneloom.operators.ranking import first_row_per_key, with_row_number
from tuneloom.plans.history import read_exported_plays
from tuneloom.runtime import materialize, run_concurrently, short_lived_scratch
from tuneloom.sources.lookups import Lookup, Pace, call_per_key, make_replay_lookup
from tuneloom.sources.progress import Journal, split_into_batches, resumable_run
from tuneloom.sources.warehouse import Warehouse

RESPONSE_TABLES = {
    "tags": "tag_responses",
    "tracks": "track_responses",
    "albums": "album_responses",
    "album_tracks": "album_track_responses",
}
# Album tracks are fetched last because their lookup keys come from the album responses.
INITIAL_SERVICES = ("tags", "tracks", "albums")

# Default run times when replaying recorded responses.
REPLAY_TIMES = ("2025-07-06", "2025-07-13")


def _get_required_keys(
    warehouse: Warehouse, service: str, export_dir: str | None = None
) -> DataFrame:
    if service == "tags":
        keys = warehouse.read_or_empty("artists").select("artist_name")
        keys = keys.union(warehouse.read_or_empty("heard_artists"))
    elif service == "tracks":
        keys = read_exported_plays(warehouse, export_dir).select("song_id")
    elif service == "albums":
        keys = warehouse.read("followed_artists").select("catalog_artist_id")
    else:
        followed = distinct_values(
            releases.clean_followed_artists(warehouse.read("followed_artists")),
            "catalog_artist_id",
        )
        responses = warehouse.read_or_empty("album_responses")
        artist_responses = answers.look_up(
            followed, "catalog_artist_id", responses, schemas.LIST_RESPONSE_SCHEMA
        )
        keys = releases.explode_albums(artist_responses, []).select("album_id")
    return distinct_values(keys.toDF("lookup_key"), "lookup_key")


def _union_by_service(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.select(lit(service).alias("service"), "*")
            for service, df in tables.items()
        ),
    )


def _get_pending_keys(
    warehouse: Warehouse, required_keys: dict[str, DataFrame]
) -> DataFrame:
    responses = {
        service: warehouse.read_or_empty(RESPONSE_TABLES[service])
        for service in required_keys
    }
    return _union_by_service(
        {
            service: answers.pending_keys(required_keys[service], responses[service])
            for service in required_keys
        }
    )


def _get_max_response_id(warehouse: Warehouse, table: str) -> int:
    return warehouse.read_or_empty(table).agg(F.max("response_id")).first()[0] or 0


def _to_response_rows(
    results: DataFrame, fetched_at: Column, last_id: int
) -> DataFrame:
    """Convert materialized call results to response table rows, with sequential IDs after ``last_id``."""
    numbered = with_row_number(
        results.withColumn("fetched_at", fetched_at),
        [],
        ["fetched_at", "lookup_key"],
        "number",
    )
    return numbered.selectExpr(
        f"number + {last_id} AS response_id",
        "lookup_key",
        "status",
        "body",
        "fetched_at",
    )


def _fetch_in_batches(
    warehouse: Warehouse,
    table: str,
    requests: DataFrame,
    lookup: Lookup,
    rate_limit: Pace,
    run_time: str,
) -> None:
    """Call the lookup once for each request not yet recorded for this run, appending the results in batches."""
    completion_marker = ("fetch", round(parse_utc_datetime(run_time).timestamp() * 1e6))
    fetched_at = utc_instant(run_time)
    if warehouse.has_appended(table, completion_marker):
        return
    attempted = warehouse.read_or_empty(table).filter(col("fetched_at") == fetched_at)
    requests = requests.join(attempted, "lookup_key", "left_anti")
    last_id = _get_max_response_id(warehouse, table)
    for batch in split_into_batches(
        requests, "lookup_key", rate_limit.wave_size(warehouse.spark)
    ):
        with short_lived_scratch(warehouse.spark):
            results = materialize(call_per_key(batch.rows, lookup, rate_limit))
            warehouse.append(
                table,
                _to_response_rows(results, fetched_at, last_id),
                completion_marker if batch.is_last else None,
            )
        last_id += batch.size


def _with_recorded_responses(
    keys: DataFrame, responses: DataFrame, order_column: str
) -> DataFrame:
    """Join each key to its latest recorded response, as input for the lookup from ``make_replay_lookup``."""
    latest = first_row_per_key(responses, ["lookup_key"], [desc(order_column)])
    recorded = latest.selectExpr(
        "lookup_key", "status AS recorded_status", "body AS recorded_body"
    )
    return keys.join(recorded, "lookup_key", "left")


def pending_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Write the unresolved artist, song and followed-artist keys, each with a reason, for the next fetch."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    required_keys = {
        service: _get_required_keys(warehouse, service, export_dir)
        for service in INITIAL_SERVICES
    }
    return warehouse.replace(
        "pending_lookups", _get_pending_keys(warehouse, required_keys)
    )


def fetch_pending_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    services: Sequence[str] = tuple(RESPONSE_TABLES),
    lookup: Lookup | None = None,
    run_times: Sequence[str] = (),
    poll_albums: bool = False,
    export_dir: str | None = None,
    calls_per_second: float | None = None,
    callers: int | None = None,
    pause_seconds: float = 0.0,
    wave_calls: int | None = None,
) -> DataFrame:
    """Fetch responses for the keys in ``pending_lookups`` and append every attempt to its service's response table.

    ``lookup(service, lookup_key)`` makes the calls, in a single run timestamped with its original start time. Each
    service has its own rate limit. Without a lookup, responses are replayed unthrottled from ``service_replies``, as
    of the two Sundays in ``REPLAY_TIMES``. ``run_times`` overrides these times and must be in ascending order.

    Each run first refreshes the pending keys. It skips keys it has already attempted and services already fetched by
    a later run. Album lists change, so ``poll_albums`` fetches them for all followed artists, even resolved ones.

    Returns these runs' attempts with a ``resolved`` flag. Calls that raised an exception have a null status.
    Unresolved attempts are reported in ``failed_fetches``.
    """
    if not services or not set(services) <= set(RESPONSE_TABLES):
        raise ValueError(
            f"Expected services among {', '.join(RESPONSE_TABLES)}, got {list(services)}."
        )
    warehouse = Warehouse(spark, data_dir, output_dir)
    rate_limit = Pace.of_job(
        lookup is not None, calls_per_second, callers, pause_seconds, wave_calls
    )
    initial_services = [service for service in INITIAL_SERVICES if service in services]
    required_keys = {
        service: materialize(_get_required_keys(warehouse, service, export_dir))
        for service in initial_services
    }

    def fetch_responses(service: str, run_time: str) -> None:
        service_filter = col("service") == service
        pending = (
            warehouse.read("pending_lookups")
            .filter(service_filter)
            .select("lookup_key")
        )
        requests = (
            required_keys[service] if poll_albums and service == "albums" else pending
        )
        if lookup is None:
            is_valid = service_filter & (col("valid_from") <= utc_instant(run_time))
            requests = _with_recorded_responses(
                requests, warehouse.read("service_replies").filter(is_valid), "reply_id"
            )
        service_lookup = (
            partial(lookup, service=service) if lookup else make_replay_lookup()
        )
        _fetch_in_batches(
            warehouse,
            RESPONSE_TABLES[service],
            requests,
            service_lookup,
            rate_limit,
            run_time,
        )

    with (
        resumable_run(warehouse, "fetch") if lookup and not run_times else nullcontext()
    ) as started_at:
        run_times = [started_at] if started_at else run_times or REPLAY_TIMES
        for run_time in run_times:
            if initial_services:
                warehouse.replace(
                    "pending_lookups", _get_pending_keys(warehouse, required_keys)
                )
                run_concurrently(
                    spark,
                    *(
                        partial(fetch_responses, service, run_time)
                        for service in initial_services
                    ),
                )
            if "album_tracks" in services:
                other_keys = warehouse.read_or_empty("pending_lookups").filter(
                    "service <> 'album_tracks'"
                )
                album_track_keys = _get_pending_keys(
                    warehouse,
                    {"album_tracks": _get_required_keys(warehouse, "album_tracks")},
                )
                warehouse.replace("pending_lookups", other_keys.union(album_track_keys))
                fetch_responses("album_tracks", run_time)

    output_warehouse = Warehouse(spark, output_dir=warehouse.output_dir)
    attempts = _union_by_service(
        {
            service: output_warehouse.read(RESPONSE_TABLES[service])
            for service in services
        }
    )
    attempts = answers.with_resolved(
        attempts.filter(col("fetched_at").isin(*map(utc_instant, run_times)))
    )
    warehouse.report(
        "failed_fetches", attempts.filter("NOT resolved").drop("body", "resolved")
    )
    return attempts.select(
        "service",
        "lookup_key",
        "fetched_at",
        "response_id",
        "status",
        "body",
        "resolved",
    )


def _append_live_responses(warehouse: Warehouse, journal: Journal) -> None:
    """Append new live calls to ``track_responses``, committing the journal offset atomically as the batch label."""
    committed_offset = warehouse.last_batch("track_responses", "track_lookups")
    live_calls = journal.since(committed_offset).filter("is_live")
    attempts = _to_response_rows(
        live_calls, col("run_at"), _get_max_response_id(warehouse, "track_responses")
    )
    warehouse.append("track_responses", attempts, ("track_lookups", journal.end()))


def lookup_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
    lookup: Lookup | None = None,
    calls_per_second: float | None = None,
    callers: int | None = None,
    pause_seconds: float = 0.0,
    wave_calls: int | None = None,
) -> DataFrame:
    """Call the lookup once per distinct played song and store the raw responses, regardless of status.

    Calls are recorded in ``track_lookups``, and later runs fetch only keys with no response there. Keys whose
    call raised an exception are reported in ``failed_track_calls``. Live calls are also appended to
    ``track_responses`` for the enrichment jobs. Without a ``lookup``, each key's latest row in that table is replayed.
    """
    rate_limit = Pace.of_job(
        lookup is not None, calls_per_second, callers, pause_seconds, wave_calls
    )
    warehouse = Warehouse(spark, data_dir, output_dir)
    journal = Journal(warehouse, "track_lookups")
    with resumable_run(warehouse, "lookup") as started_at:
        is_processed = col("error").isNull() | (
            col("run_at") == utc_instant(started_at)
        )
        processed = warehouse.read_or_empty("track_lookups").filter(is_processed)
        requests = _get_required_keys(warehouse, "tracks", export_dir).join(
            processed, "lookup_key", "left_anti"
        )
        if lookup is None:
            requests = _with_recorded_responses(
                requests, warehouse.read("track_responses"), "response_id"
            )
        for batch in split_into_batches(
            requests, "lookup_key", rate_limit.wave_size(spark)
        ):
            results = call_per_key(
                batch.rows, lookup or make_replay_lookup(), rate_limit
            )
            journal.add(
                results.withColumns(
                    {
                        "run_at": utc_instant(started_at),
                        "is_live": lit(lookup is not None),
                    }
                )
            )
        if lookup is not None:
            _append_live_responses(warehouse, journal)

    latest = (
        warehouse.read("track_lookups").filter(is_processed).drop("run_at", "is_live")
    )
    warehouse.report("failed_track_calls", latest.filter("error IS NOT NULL"))
    return latest.selectExpr(
        "lookup_key", "status", "body", "error IS NOT NULL AS failed"
    )
