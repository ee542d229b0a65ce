"""Job that erases departing listeners' data from a warehouse.

Each step is idempotent, and none deletes data that an earlier step needs. In particular, song flags are updated before
the plays they are derived from are deleted, and removal counts are checkpointed first. An interrupted run can therefore
be resumed by rerunning the job, which then reports the removals from both runs.
"""

import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from tuneloom.operators import erasure, features
from tuneloom.plans.features import DEFAULT_GROUP, features_from_counts, load_dayparts
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources import folders, names
from tuneloom.sources.progress import read_state, write_state
from tuneloom.sources.text_files import list_files
from tuneloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default listeners to erase in a dry run, whose output tables are discarded.
TRIAL_LISTENERS = ("u2",)

_FILES_TO_DELETE = "files_to_delete"
_PROGRESS_KEY = "erasure"
_REPORT_SCHEMA = (
    "ARRAY<STRUCT<table_name STRING, removed BIGINT, superseded_folders ARRAY<STRING>>>"
)


def _plan_erasures(
    warehouse: Warehouse, departing: Sequence[str]
) -> dict[str, erasure.TableErasure]:
    """Build an erasure plan for every table that can reference a listener, regardless of which job wrote it."""
    tables = sorted(
        {"listening_records", *names.list_tables(warehouse)} - {_FILES_TO_DELETE}
    )
    plans = {
        table: erasure.plan_table_erasure(warehouse.read_or_empty(table), departing)
        for table in tables
    }
    return {table: plan for table, plan in plans.items() if plan is not None}


def _record_removals(
    warehouse: Warehouse, pending_counts: dict[str, int]
) -> dict[str, int]:
    """Checkpoint each table's pending removal count, and return totals that include interrupted runs."""
    checkpoint = read_state(warehouse, _PROGRESS_KEY)
    progress = {}
    for table, count in pending_counts.items():
        version = warehouse.version(table)
        previous = checkpoint.get(table, {"version": version, "done": 0})
        already_removed = previous["done"] + (
            previous["pending"] if version > previous["version"] else 0
        )
        progress[table] = {
            "version": version,
            "done": already_removed,
            "pending": count,
        }
    write_state(warehouse, _PROGRESS_KEY, progress)
    return {
        table: counts["done"] + counts["pending"] for table, counts in progress.items()
    }


def _superseded_folders(warehouse: Warehouse, table: str) -> list[str]:
    """List paths that may hold stale rows of an overwritten table: its input, inactive folder and keyed copies."""
    if not warehouse.version(table):
        return []
    active_folder = warehouse.parts(table)[0].files.split("/")[-2]
    input_paths = folders.glob_paths(
        warehouse.spark, f"{warehouse.data_dir}/{table}.parquet"
    )
    output_paths = folders.glob_paths(
        warehouse.spark, f"{warehouse.output_dir}/{table}/*"
    )
    return [
        *input_paths,
        *(
            folder
            for folder in output_paths
            if not folder.endswith(f"/{active_folder}")
        ),
    ]


def _write_report(warehouse: Warehouse, removed_counts: dict[str, int]) -> None:
    log.info(
        "Removed: %s",
        ", ".join(f"{count} from {table}" for table, count in removed_counts.items()),
    )
    report_rows = [
        {
            "table_name": table,
            "removed": count,
            "superseded_folders": _superseded_folders(warehouse, table),
        }
        for table, count in removed_counts.items()
    ]
    warehouse.replace(
        "erasure_report",
        warehouse.spark.tvf.inline(
            from_json(lit(json.dumps(report_rows)), _REPORT_SCHEMA)
        ),
    )
    write_state(warehouse, _PROGRESS_KEY, {})


def erase_listeners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    departing: Sequence[str] = (),
    listeners: Sequence[str] = DEFAULT_GROUP,
    export_dir: str | None = None,
) -> DataFrame:
    """Remove the ``departing`` listeners' plays, export files and memberships, and recompute flags and features.

    Names are matched exactly, and unknown names are not an error. Listeners are removed from every table that
    references them, including streaming, model and report tables. A song that loses its last play is marked unheard.
    ``song_features`` is rebuilt for the group of ``listeners``, with no scores for erased members, and is
    returned with each song's ``removed_plays``. ``erasure_report`` counts the removed rows, memberships or scores.

    Name digests are kept in ``erased_listeners`` so that future loads skip their files and plays. The job overwrites
    tables but deletes no files. Instead, the report lists the superseded folders that may still hold their rows, and
    ``files_to_delete`` lists their raw files under ``export_dir``. Stop the streams first to avoid concurrent writes,
    and delete those folders before the next job writes, since tables reuse them.

    Without ``output_dir`` this is a dry run, which erases u2 by default.
    """
    departing = departing or (TRIAL_LISTENERS if output_dir is None else ())
    if isinstance(departing, str) or not departing:
        raise ValueError("Name the departing listeners, as a list.")
    features.validate_group(listeners)
    warehouse = Warehouse(spark, data_dir, output_dir)
    digests = spark.tvf.explode(lit(sorted(set(departing)))).select(
        erasure.name_digest(col("col"))
    )
    warehouse.insert_absent(
        "erased_listeners", digests.toDF("name_digest"), ["name_digest"]
    )

    is_erased_row = erasure.is_in_listeners(col("user_name"), departing)
    dayparts = load_dayparts(warehouse)
    plans = _plan_erasures(warehouse, departing)
    plays = warehouse.read_or_empty("listening_records")
    grouped_plays = plays.groupBy(
        "song_id", features.member_or_null(listeners), is_erased_row.alias("is_erased")
    )
    count_plays = partial(
        materialize, grouped_plays.agg(*features.play_counts(dayparts))
    )
    play_counts, *totals = run_concurrently(
        spark, count_plays, *(plan.total for plan in plans.values())
    )
    pending_counts = dict(zip(plans, totals))
    removed_plays, removed_counts = run_concurrently(
        spark,
        lambda: materialize(erasure.count_removed_plays(play_counts)),
        lambda: _record_removals(warehouse, pending_counts),
    )
    if not removed_plays.filter("loses_all").isEmpty():
        warehouse.replace(
            "songs",
            erasure.clear_listened_flags(
                warehouse.read("songs"), removed_plays.filter("loses_all")
            ),
        )
    if pending_counts.pop("play_counts", 0) or pending_counts["listening_records"]:
        # Running counts cannot be decremented, so reset them to be rebuilt from scratch.
        warehouse.truncate("play_counts")

    def apply_erasure(table: str) -> None:
        if pending_counts[table] and table != "song_features":
            warehouse.replace(table, plans[table].cleaned)

    run_concurrently(
        spark, *(partial(apply_erasure, table) for table in pending_counts)
    )
    if export_dir is not None:
        has_erased_owner = erasure.is_in_listeners(
            erasure.file_owner(col("file_path")), departing
        )
        warehouse.report(
            _FILES_TO_DELETE, list_files(spark, export_dir).filter(has_erased_owner)
        )

    remaining_counts = play_counts.filter("NOT is_erased").drop("is_erased")
    song_features = warehouse.replace(
        "song_features",
        features_from_counts(warehouse, remaining_counts, listeners, dayparts),
    )
    _write_report(warehouse, removed_counts)
    return song_features.join(
        removed_plays.drop("loses_all"), "song_id", "left"
    ).fillna({"removed_plays": 0})
