"""Jobs that ingest listening history exports.

``export_dir`` is a directory with one subdirectory per listener. If omitted, the same directory tree is read
from the ``export_files`` table, which stores one row per file.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, current_timestamp

from tuneloom import schemas
from tuneloom.operators import history
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources.csv_files import write_csv
from tuneloom.sources.text_files import read_exports
from tuneloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class NoReadableExportsError(ValueError):
    """Raised when the exports contain no readable history file."""


def read_exported_plays(warehouse: Warehouse, export_dir: str | None) -> DataFrame:
    """Return cleaned plays from the exports without materializing them, for single-pass jobs."""
    return history.clean_plays(history.parse_files(read_exports(warehouse, export_dir)))


def load_exports(
    warehouse: Warehouse, export_dir: str | None, required: bool = False
) -> DataFrame:
    """Parse and materialize the exports, and report unreadable files in ``rejected_files``."""
    parsed = materialize(history.parse_files(read_exports(warehouse, export_dir)))
    warehouse.report(
        "rejected_files", parsed.filter("outcome = 'rejected'").select("file_path")
    )
    if required and parsed.filter("outcome = 'loaded'").isEmpty():
        raise NoReadableExportsError(
            f"No readable history among the exports in {export_dir or warehouse.data_dir}."
        )
    return parsed


def _to_listening_records(plays: DataFrame) -> DataFrame:
    """Project plays to the ``listening_records`` schema, adding the load timestamp."""
    return plays.select(*schemas.PLAY_COLUMNS, current_timestamp().alias("loaded_at"))


def replace_listening_records(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    """Overwrite ``listening_records`` with cleaned plays and reset the running totals in ``play_counts``."""
    warehouse.truncate("play_counts")
    return warehouse.replace("listening_records", _to_listening_records(plays))


def append_new_plays(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    """Deduplicate cleaned plays, then append and return those not already in ``listening_records``."""
    plays_by_key = plays.groupBy(*schemas.PLAY_KEY_COLUMNS)
    batch = materialize(
        plays_by_key.agg(
            bool_or("skipped").alias("skipped"), count("*").alias("copies")
        )
    )
    new_plays = history.filter_new_plays(
        batch, warehouse.read_or_empty("listening_records")
    )
    inserted = warehouse.append("listening_records", _to_listening_records(new_plays))
    log.info(
        "%d plays read, %d inserted",
        batch.agg(F.sum("copies")).first()[0] or 0,
        inserted.count(),
    )
    return inserted.select(*schemas.PLAY_COLUMNS)


def scan_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Return the raw records of all history files, including podcasts, with their listener and source file."""
    return history.raw_records(
        load_exports(Warehouse(spark, data_dir, output_dir), export_dir)
    )


def audit_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Report each export file's outcome (loaded, ignored or rejected) and play count."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    parsed = history.parse_files(read_exports(warehouse, export_dir))
    audit = warehouse.replace("export_audit", history.audit_files(parsed))
    warehouse.report(
        "rejected_files", audit.filter("outcome = 'rejected'").select("file_path")
    )
    return audit


def clean_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the exports into a single table of track plays and overwrite ``clean_history.csv`` with it.

    Unparseable timestamps become null; with ``strict``, they fail the job before the CSV is
    overwritten. The job also fails if no file is readable.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    plays = history.clean_plays(
        load_exports(warehouse, export_dir, required=True), strict
    ).drop("file_path")
    if strict:
        plays = materialize(plays)
    write_csv(plays, warehouse.output_dir, "clean_history")
    return plays


def split_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Normalize the cleaned plays into ``listening_records``, ``heard_songs`` and ``heard_artists``.

    Returns the heard songs with their play counts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    plays = history.clean_plays(load_exports(warehouse, export_dir))
    _, heard_songs = run_concurrently(
        spark,
        lambda: replace_listening_records(warehouse, plays),
        lambda: warehouse.replace("heard_songs", history.heard_songs(plays)),
    )
    warehouse.replace("heard_artists", history.distinct_values(heard_songs, "artist"))
    return heard_songs


def merge_new_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Insert exported plays that are not already in ``listening_records`` and return them.

    Exports overlap, so plays are deduplicated by listener, song and timestamp. A play is marked as skipped
    if any of its duplicates is.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return append_new_plays(warehouse, read_exported_plays(warehouse, export_dir))
