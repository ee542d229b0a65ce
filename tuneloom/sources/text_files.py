"""Read history exports and playlist state as one row per file, from raw files or a warehouse table.

Spark's file sources ignore names that begin with "_" or ".", skip empty files and fail on names with a colon.
Raw files are therefore listed and read on the executors with pyarrow, which supports local and mounted folders,
HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, regexp_extract, unix_micros, when

from tuneloom.operators.history import is_history_file
from tuneloom.operators.skew import repartition_for_fanout
from tuneloom.sources import folders
from tuneloom.sources.erased import exclude_erased_listeners
from tuneloom.sources.folder_tree import FileListingDataSource
from tuneloom.sources.warehouse import Warehouse

# A state file may also be a Spark output folder, in which case only its part file matches.
_PLAYLIST_FILE_PATTERN = r"\A(\d+)/(queue|ledger|remote_id)\.[^/]*(?:/[^/_.][^/]*)?\z"


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", folders.to_full_uri(spark, folder))


@cache
def _register_file_listing_source(spark: SparkSession) -> str:
    spark.dataSource.register(FileListingDataSource)
    return FileListingDataSource.name()


def list_files(spark: SparkSession, folder: str, polling: bool = False) -> DataFrame:
    """List ``file_path``, ``length`` and ``landed_at`` recursively. With ``polling``, relist in every micro-batch."""
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"No folder {folder}.")
    reader = (spark.readStream if polling else spark.read).format(
        _register_file_listing_source(spark)
    )
    return reader.load(
        uri=_to_arrow_uri(spark, folder), tasks=spark.sparkContext.defaultParallelism
    )


def with_file_text(
    files_df: DataFrame, folder: str, path_filter: Callable[[Column], Column]
) -> DataFrame:
    """Add ``file_text`` for paths under ``folder``: null unless the file matches ``path_filter`` and is readable UTF-8."""
    uri = _to_arrow_uri(files_df.sparkSession, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)

        def read_text(path: str) -> str | None:
            try:
                with file_system.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    return file.read().decode()
            except (OSError, UnicodeDecodeError):
                return None

        for batch in batches:
            for row_index, path in enumerate(batch["file_text"].to_pylist()):
                text = pa.array([path and read_text(path)], pa.string())
                yield batch[row_index : row_index + 1].drop_columns(
                    "file_text"
                ).append_column("file_text", text)

    paths_df = repartition_for_fanout(files_df, "file_path").withColumn(
        "file_text", when(path_filter(col("file_path")), col("file_path"))
    )
    return paths_df.mapInArrow(read_files, paths_df.schema)


def read_exports(warehouse: Warehouse, export_dir: str | None = None) -> DataFrame:
    """Read exports from ``export_dir`` if given, otherwise from ``export_files``, excluding erased listeners."""
    if export_dir is None:
        return exclude_erased_listeners(warehouse, warehouse.read("export_files"))
    return with_file_text(
        exclude_erased_listeners(warehouse, list_files(warehouse.spark, export_dir)),
        export_dir,
        is_history_file,
    )


def read_playlist_files(
    warehouse: Warehouse, playlist_dir: str | None = None
) -> DataFrame:
    """Read the ``playlist_files`` table, or equivalent rows from a folder with one subfolder per playlist id.

    A subfolder may contain ``queue.json``, ``ledger.json`` and ``remote_id.txt``.
    """
    if playlist_dir is None:
        return warehouse.read_or_empty("playlist_files")
    files_df = list_files(warehouse.spark, playlist_dir).filter(
        col("file_path").rlike(_PLAYLIST_FILE_PATTERN)
    )
    return with_file_text(files_df, playlist_dir, isnotnull).select(
        unix_micros("landed_at").alias("file_id"),
        regexp_extract("file_path", _PLAYLIST_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("playlist_id"),
        regexp_extract("file_path", _PLAYLIST_FILE_PATTERN, 2).alias("kind"),
        "file_text",
        col("landed_at").alias("saved_at"),
    )


def write_queue(queue_json_df: DataFrame, output_dir: str, playlist_id: int) -> None:
    """Overwrite a playlist's queue with one row of JSON text, in the layout that ``read_playlist_files`` expects."""
    queue_json_df.write.mode("overwrite").text(
        f"{output_dir}/playlists/{playlist_id:d}/queue.json"
    )
