"""Named Parquet tables with atomic writes."""

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from tuneloom import schemas
from tuneloom.operators.ranking import first_row_per_key
from tuneloom.runtime import materialize, enable_skew_splits, new_scratch_path
from tuneloom.sources import folders, names
from tuneloom.sources.key_index import KeyIndex

log = logging.getLogger(__name__)

FOLDERS_PER_MERGE = 8

# A writer name and its monotonically increasing batch ID.
CommitLabel = tuple[str, int]

SHARD_COLUMN = "shard"


class TablePart(NamedTuple):
    """A table folder and a glob of its ``files``. ``numbers`` is the range of append sequence numbers it covers."""

    folder: str
    files: str
    markers: Sequence[str] = ()
    numbers: range = range(0)


def _get_marker_values(markers: Sequence[str], kind: str) -> list[str]:
    return [
        marker.removeprefix(f"_{kind}-")
        for marker in markers
        if marker.startswith(f"_{kind}-")
    ]


def _latest_labels(parts: list[TablePart]) -> dict[str, int]:
    labels = (
        label.rsplit("-", 1)
        for part in parts
        for label in _get_marker_values(part.markers, "label")
    )
    return dict(sorted((writer, int(batch_id)) for writer, batch_id in labels))


def _have_equal_append_counts(parts: list[TablePart]) -> bool:
    return len({len(part.numbers) for part in parts}) == 1


class Warehouse:
    """A job's tables, stored under ``output_dir`` with a fallback to ``<data_dir>/<name>.parquet``.

    Input data is never modified. Replacing a table writes to the inactive one of its "blue" and "green"
    folders, and appending writes a subfolder. A write becomes visible only once its commit marker exists,
    so an interrupted write leaves the table unchanged, and a table can be rebuilt from itself.
    Concurrent writers to the same table are not supported.

    Compaction is tiered: eight append folders of one tier are merged into one of the next, and their paths are
    later reused. After n appends, a reader opens at most 8 log8(n) folders and a row has been rewritten log8(n)
    times. Compacted folders are partitioned by ``schemas.SHARD_EXPRESSIONS``. Key lookups go through a
    ``KeyIndex``, and SQL access through ``names``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        output_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir or new_scratch_path(spark)
        enable_skew_splits(spark)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the output or input directory."""
        return bool(self.parts(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a snapshot of the table. Later appends are not visible in the result."""
        return self.newest(
            name,
            self.scan(
                name, self.parts(name), schema or schemas.TABLE_SCHEMAS.get(name)
            ),
        )

    def read_near(self, name: str, df: DataFrame) -> DataFrame:
        """Read the table, pruning partitions that no row of ``df`` maps to."""
        parts, partition_filter = self.parts(name), None
        if any("_partitioned" in part.markers for part in parts):
            # Safe to collect: there is at most one value per calendar day.
            shards = (
                df.select(expr(schemas.SHARD_EXPRESSIONS[name])).distinct().collect()
            )
            partition_filter = col(SHARD_COLUMN).isin([shard for (shard,) in shards])
        return self.scan(name, parts, schemas.TABLE_SCHEMAS[name], partition_filter)

    def read_or_empty(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with a known schema, or return an empty DataFrame if it does not exist yet."""
        if self.has(name):
            return self.read(name, schema)
        null_struct = (
            lit(None)
            .cast(f"STRUCT<{schema or schemas.TABLE_SCHEMAS[name]}>")
            .alias("blank")
        )
        return self.spark.range(0).select(null_struct).select("blank.*").limit(0)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace the table, and return the stored rows."""
        version = self.version(name) + 1
        folder = self._folder(name, version)
        # After an interrupted run, the table name may still point at the folder about to be overwritten.
        names.refresh_table(self, name)
        self._write(df, folder, [f"_version-{version}"])
        names.refresh_table(self, name)
        return self.spark.read.schema(df.schema).parquet(folder)

    def truncate(self, name: str) -> None:
        """Remove all rows from the table, if it exists."""
        if self.has(name):
            self.replace(name, self.read(name).limit(0))

    def report(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Replace a table of rejected rows, and log a warning if there are any."""
        stored_df = self.replace(name, rejected_df)
        if count := stored_df.count():
            log.warning("%s: %d rows, listed under %s", name, count, self.output_dir)
        return stored_df

    def last_batch(self, name: str, writer: str) -> int:
        """Return the writer's latest batch ID since the table was last replaced, or -1 if there is none."""
        return _latest_labels(self.parts(name)).get(writer, -1)

    def has_appended(self, name: str, label: CommitLabel) -> bool:
        """Return whether the label's writer has committed this batch or a later one."""
        return self.last_batch(name, label[0]) >= label[1]

    def append(
        self, name: str, df: DataFrame, label: CommitLabel | None = None
    ) -> DataFrame:
        """Append rows and return them as stored.

        Labeled appends are idempotent: a batch for which ``has_appended`` is true writes nothing and returns its
        previously stored rows, or no rows if they have since been compacted. For tables in ``schemas.UPSERT_KEYS``,
        appends are upserts: reads return the latest version of each key, and compaction drops older versions.
        """
        base_dir = self._folder(name, self.version(name))
        appended_parts = self._appended(base_dir)
        if label and self.has_appended(name, label):
            batch_folders = [
                part.folder
                for part in appended_parts
                if len(part.numbers) == 1 and label in _latest_labels([part]).items()
            ]
            return self.spark.read.schema(df.schema).parquet(*batch_folders)

        while len(
            tail_parts := appended_parts[-FOLDERS_PER_MERGE:]
        ) == FOLDERS_PER_MERGE and _have_equal_append_counts(tail_parts):
            compacted_df = self.newest(name, self.scan(name, tail_parts))
            append_range = range(
                tail_parts[0].numbers.start, tail_parts[-1].numbers.stop
            )
            self._add(
                compacted_df,
                base_dir,
                append_range,
                _latest_labels(tail_parts),
                schemas.SHARD_EXPRESSIONS.get(name),
            )
            appended_parts = self._appended(base_dir)
        next_seq = appended_parts[-1].numbers.stop if appended_parts else 0
        folder = self._add(
            df, base_dir, range(next_seq, next_seq + 1), dict([label] if label else [])
        )
        names.refresh_table(self, name)
        return self.spark.read.schema(df.schema).parquet(folder)

    def insert_absent(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append and return the rows whose key is not yet in the table. ``df`` must be unique on ``key``."""
        if self.has(name):
            df = KeyIndex(self, name, key).absent(materialize(df))
        return self.append(name, df)

    def in_place_folder(self, name: str) -> str:
        """Return the path of a table maintained by Spark's native partition writes instead of the methods above."""
        return f"{self.output_dir}/{name}/{SHARD_COLUMN}s"

    def _add(
        self,
        df: DataFrame,
        base_dir: str,
        append_range: range,
        labels: dict[str, int],
        shard: str | None = None,
    ) -> str:
        """Write an append folder, reusing the path of one that was compacted a full cycle ago and is no longer read."""
        folder = f"{base_dir}/added-{len(append_range)}-{append_range.start // len(append_range) % (2 * FOLDERS_PER_MERGE)}"
        markers = [f"_label-{writer}-{batch_id}" for writer, batch_id in labels.items()]
        self._write(
            df,
            folder,
            [*markers, f"_committed-{append_range.start}-{append_range.stop}"],
            shard,
        )
        return folder

    def scan(
        self,
        name: str,
        parts: list[TablePart],
        schema: str | None = None,
        partition_filter: Column | None = None,
    ) -> DataFrame:
        """Read and union the given table parts, merging their schemas if no schema is provided."""
        if not parts:
            raise FileNotFoundError(
                f"No table {name} in {self.output_dir} or {self.data_dir}."
            )
        unpartitioned = [
            part.folder for part in parts if "_partitioned" not in part.markers
        ]
        dfs = (
            [
                self.spark.read.load(
                    unpartitioned, "parquet", schema, mergeSchema=len(unpartitioned) > 1
                )
            ]
            if unpartitioned
            else []
        )
        for folder in (
            part.folder for part in parts if part.folder not in unpartitioned
        ):
            part_df = self.spark.read.load(
                folder, "parquet", schema and f"{schema}, {SHARD_COLUMN} INT"
            )
            dfs.append(
                (
                    part_df
                    if partition_filter is None
                    else part_df.filter(partition_filter)
                ).drop(SHARD_COLUMN)
            )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    @staticmethod
    def newest(name: str, df: DataFrame) -> DataFrame:
        """Return the latest row per key for an upsert table, or ``df`` unchanged for any other table."""
        if name not in schemas.UPSERT_KEYS:
            return df
        key, version_col = schemas.UPSERT_KEYS[name]
        return first_row_per_key(df, key, [desc(version_col)])

    def _write(
        self, df: DataFrame, folder: str, markers: list[str], shard: str | None = None
    ) -> None:
        """Overwrite a folder and create its marker files. The last marker commits the write."""
        # An empty partitioned write would produce no files and lose the schema.
        if shard is None or df.isEmpty():
            df.write.parquet(folder, mode="overwrite")
        else:
            sharded_df = df.withColumn(SHARD_COLUMN, expr(shard)).hint(
                "rebalance", SHARD_COLUMN
            )
            sharded_df.write.option("partitionOverwriteMode", "static").parquet(
                folder, "overwrite", SHARD_COLUMN
            )
            markers = ["_partitioned", *markers]
        for marker in markers:
            folders.touch(self.spark, f"{folder}/{marker}")
        log.info("Stored %s", folder)

    def version(self, name: str) -> int:
        """Return the table version: the number of times it has been replaced."""
        markers = folders.glob_paths(
            self.spark, f"{self.output_dir}/{name}/*/_version-*"
        )
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=0)

    def _folder(self, name: str, version: int) -> str:
        return f"{self.output_dir}/{name}/{'green' if version % 2 else 'blue'}"

    def _appended(self, base_dir: str) -> list[TablePart]:
        """List the committed append folders not superseded by compaction, oldest first."""
        markers_by_folder = {}
        for path in folders.glob_paths(
            self.spark, f"{base_dir}/added-*/_{{partitioned,label,committed}}*"
        ):
            folder, _, marker = path.rpartition("/")
            markers_by_folder.setdefault(folder, []).append(marker)
        committed_parts = [
            TablePart(folder, folder, markers, range(*map(int, bounds.split("-"))))
            for folder, markers in markers_by_folder.items()
            for bounds in _get_marker_values(markers, "committed")
        ]
        active_parts = []
        for part in sorted(
            committed_parts, key=lambda part: (part.numbers.start, -len(part.numbers))
        ):
            if not active_parts or part.numbers.start >= active_parts[-1].numbers.stop:
                active_parts.append(part)
        return active_parts

    def parts(self, name: str) -> list[TablePart]:
        """List the table's committed folders, oldest first."""
        if folders.exists(self.spark, in_place_dir := self.in_place_folder(name)):
            return [
                TablePart(in_place_dir, f"{in_place_dir}/*/part-*", ["_partitioned"])
            ]
        version = self.version(name)
        base_dir = self._folder(name, version)
        appended_parts = self._appended(base_dir)
        if version:
            # Without a glob, Spark would also list the append folders and wrongly infer partitions from them.
            return [
                TablePart(
                    f"{base_dir}/part-*" if appended_parts else base_dir,
                    f"{base_dir}/part-*",
                ),
                *appended_parts,
            ]
        input_paths = (
            folders.glob_paths(self.spark, f"{self.data_dir}/{name}.parquet")
            if self.data_dir
            else []
        )
        return [*(TablePart(path, path) for path in input_paths), *appended_parts]
