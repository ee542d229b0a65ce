"""Streaming ingestion of CSV extracts and listening history exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from tuneloom import schemas
from tuneloom.operators import history
from tuneloom.operators.ranking import first_row_per_key
from tuneloom.runtime import materialize, short_lived_scratch
from tuneloom.sources import csv_files, text_files
from tuneloom.sources.erased import exclude_erased_listeners
from tuneloom.sources.key_index import KeyIndex
from tuneloom.sources.progress import split_into_batches
from tuneloom.sources.warehouse import CommitLabel, Warehouse
from tuneloom.streaming.landing import Landing


def bulk_load(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str,
    landing: Landing,
    *,
    table: str = "listening_records",
    schema: str = schemas.PLAY_SCHEMA,
) -> DataFrame:
    """Append plain or compressed CSV files with a header to ``table``, loading each file once.

    Adds a ``loaded_at`` timestamp and excludes rows from erased listeners. A file that does not match
    ``schema`` fails the entire batch.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            table,
            batch_df.withColumn("loaded_at", current_timestamp()),
            ("csv", batch_id),
        )

    stream_df = exclude_erased_listeners(
        warehouse, landing.read(spark, schema, "csv", **csv_files.READ_OPTIONS)
    )
    landing.run(warehouse, f"bulk_load_{table}", stream_df, process_batch)
    return warehouse.read_or_empty(table, schema)


def _filter_new_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Exclude files whose path was already ingested or belongs to an erased listener."""
    files = exclude_erased_listeners(warehouse, files)
    if not warehouse.has("landed_files"):
        return files
    # Shuffle only the paths into the table's buckets, which may be too few to handle the file contents.
    return files.join(
        KeyIndex(warehouse, "landed_files", ["file_path"]).matching(files),
        "file_path",
        "left_anti",
    )


def _ingest_files(
    warehouse: Warehouse, files: DataFrame, label: CommitLabel | None = None
) -> None:
    parsed_files = materialize(history.parse_files(files))
    warehouse.append("landed_plays", history.clean_plays(parsed_files), label)
    warehouse.append("landed_files", parsed_files.drop("records"), label)


def _stream_packed_files(warehouse: Warehouse, landing: Landing) -> None:
    def process_batch(files: DataFrame, batch_id: int) -> None:
        # Spark reads each Parquet file once, but two of them may contain the same file_path, so deduplicate.
        _ingest_files(
            warehouse,
            first_row_per_key(
                _filter_new_files(warehouse, files), ["file_path"], ["landed_at"]
            ),
            ("stream", batch_id),
        )

    landing.run(
        warehouse,
        "clean_history",
        landing.read(warehouse.spark, schemas.TABLE_SCHEMAS["export_files"]),
        process_batch,
    )


def _stream_raw_files(warehouse: Warehouse, landing: Landing) -> None:
    """Ingest raw files, deduplicating by path rather than batch ID because a replayed poll may find more files."""

    def process_batch(file_listing: DataFrame, batch_id: int) -> None:
        for file_batch in split_into_batches(
            _filter_new_files(warehouse, materialize(file_listing)),
            "file_path",
            landing.files_per_batch,
        ):
            if file_batch.size:
                with short_lived_scratch(warehouse.spark):
                    _ingest_files(
                        warehouse,
                        text_files.with_file_text(
                            file_batch.rows, landing.folder, history.is_history_file
                        ),
                    )

    # The previous run may have stopped after appending plays but before recording their source files.
    if last_append := warehouse.parts("landed_plays")[-1:]:
        loaded_paths = warehouse.scan(
            "landed_plays", last_append, "file_path STRING"
        ).distinct()
        warehouse.insert_absent(
            "landed_files",
            loaded_paths.withColumn("outcome", lit("loaded")),
            ["file_path"],
        )
    landing.run(
        warehouse,
        "export_folder",
        text_files.list_files(warehouse.spark, landing.folder, polling=True),
        process_batch,
    )


def stream_clean_history(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str,
    landing: Landing,
    *,
    packed: bool = False,
) -> DataFrame:
    """Clean history exports as they arrive, and append their plays to ``landed_plays``.

    The landing folder contains the raw export tree or, if ``packed``, Parquet files with the
    ``export_files`` schema. Each path is ingested once and recorded with its outcome in ``landed_files``,
    where unreadable files are marked as rejected without failing the stream. Each poll lists all raw
    files, regardless of name, size or modification time.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    (_stream_packed_files if packed else _stream_raw_files)(warehouse, landing)
    return warehouse.read_or_empty("landed_plays")
