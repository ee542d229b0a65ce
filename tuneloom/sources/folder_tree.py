"""A Python data source that recursively lists a directory's files, once in batch mode or on each streaming poll.

Spark's built-in file sources ignore names starting with "_" or ".", skip empty files, and hold the full listing on
the driver. Here, planning lists only the top-level directory, which a file system returns sequentially
anyway. Those entries are distributed across tasks, which list them recursively.
"""

import sys
import time
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

MAX_NAMES_PER_TASK = 1000

# Pickle this module by value, so workers need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _FileListingReader:
    def __init__(self, options: Mapping[str, str]):
        self._uri = options["uri"]
        self._tasks = int(options["tasks"])

    def deal_out(self) -> list[InputPartition]:
        fs, base = FileSystem.from_uri(self._uri)
        names = [entry.base_name for entry in fs.get_file_info(FileSelector(base))]
        num_partitions = max(
            min(self._tasks, len(names)), len(names) // MAX_NAMES_PER_TASK + 1
        )
        return [InputPartition(names[i::num_partitions]) for i in range(num_partitions)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(self._uri)
        for top_entry in fs.get_file_info(
            [f"{base}/{name}" for name in partition.value]
        ):
            selector = FileSelector(
                top_entry.path, allow_not_found=True, recursive=True
            )
            entries = (
                fs.get_file_info(selector)
                if top_entry.type == FileType.Directory
                else [top_entry]
            )
            if files := [entry for entry in entries if entry.type == FileType.File]:
                paths = [file.path[len(base) :].lstrip("/") for file in files]
                lengths = [file.size for file in files]
                mtimes = pa.array(
                    [(file.mtime_ns or 0) // 1000 for file in files],
                    pa.timestamp("us", "UTC"),
                )
                yield pa.record_batch(
                    {"file_path": paths, "length": lengths, "landed_at": mtimes}
                )


class _BatchListingReader(_FileListingReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.deal_out()


class _StreamListingReader(_FileListingReader, DataSourceStreamReader):
    """Streaming reader that uses the poll time as its offset and emits the full listing in every micro-batch.

    Copied files keep their modification time, so offsets cannot identify new files. The query must deduplicate
    against its own table of processed files. A replayed batch contains its original files plus any added since.
    """

    def initialOffset(self) -> dict:
        return {"polled_at": 0}

    def latestOffset(self) -> dict:
        return {"polled_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.deal_out()


class FileListingDataSource(DataSource):
    """File listing source. Options: ``uri`` (pyarrow-compatible directory URI) and ``tasks`` (minimum task count)."""

    @classmethod
    def name(cls) -> str:
        return "tuneloom_folder_tree"

    def schema(self) -> str:
        return "file_path STRING, length BIGINT, landed_at TIMESTAMP"

    def reader(self, schema: object) -> DataSourceReader:
        return _BatchListingReader(self.options)

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _StreamListingReader(self.options)
