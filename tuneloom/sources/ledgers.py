"""Incrementally maintained ledgers of the songs published to each playlist.

Publishing jobs commit their output to journals, which are the source of truth for what has been published. The
``playlist_ledgers`` table consumes the journals from checkpointed offsets. It is partitioned into playlist buckets,
whose count doubles as they fill. New songs are appended to their buckets. Buckets that contain a reset playlist or
too many files are rewritten by dynamic partition overwrite; all others keep their files.

Files are sorted by playlist hash and written in small pages. A batch therefore scans only its own buckets, a small
batch reads only its playlists' pages, and new songs are deduplicated against those playlists only.

Spark deletes a partition's old files before moving the new ones in. The new rows are therefore staged and
checkpointed first, so an interrupted overwrite can be retried from the staged data.
"""

from collections import Counter
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, pmod

from tuneloom import schemas
from tuneloom.operators.playlists import LEDGER_KEY, explode_song_ids
from tuneloom.operators.skew import join_aggregates
from tuneloom.sources import folders, names
from tuneloom.sources.key_index import (
    MAX_LISTED_KEYS,
    ORDER,
    enable_large_in_pushdown,
    build_in_filter,
    key_order,
    next_power_of_two,
)
from tuneloom.sources.progress import (
    INITIAL_OFFSET,
    Journal,
    job_state,
    read_state,
    write_state,
)
from tuneloom.sources.warehouse import SHARD_COLUMN, Warehouse

TABLE = "playlist_ledgers"

MIN_BUCKETS = 8
BUCKET_BYTES = 32 << 20
ROWS_PER_BUCKET = 2_000_000
MAX_FILES_PER_BUCKET = 16

PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 65_536,
    "parquet.page.row.count.limit": 512,
    # With dictionary encoding, reading one page would require fetching the row group's entire dictionary.
    "parquet.enable.dictionary": "false",
}

_STORAGE_SCHEMA = f"{schemas.TABLE_SCHEMAS[TABLE]}, {ORDER} BIGINT, {SHARD_COLUMN} INT"
_REWRITTEN_LEDGERS = "rewritten_ledgers"


def build_add_changes(songs: DataFrame) -> DataFrame:
    """Build change records that add each ``song_id`` to the ledger of its ``playlist_id``."""
    return songs.selectExpr(*LEDGER_KEY, "false AS restarts")


def build_reset_changes(playlists_df: DataFrame) -> DataFrame:
    """Build change records that clear all previously merged songs from the playlists' ledgers."""
    return playlists_df.selectExpr(
        "playlist_id", "string(NULL) AS song_id", "true AS restarts"
    )


# Maps each journal to the function that converts its rows to change records.
JOURNALS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "playlist_additions": lambda df: df.selectExpr(
        *LEDGER_KEY, "sync_mode <=> 'init' AS restarts"
    ),
    "playlist_creations": lambda df: build_reset_changes(df.filter("error IS NULL")),
    "playlist_deliveries": lambda df: build_add_changes(
        explode_song_ids(df.filter("error IS NULL"), ["playlist_id"])
    ),
}


class LedgerStore:
    """A warehouse's playlist ledgers. Construction merges any changes left pending by an interrupted job.

    ``resumed`` holds the recovered changes, or None if there were none.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = warehouse.in_place_folder(TABLE)
        self._progress = {
            "offsets": {},
            "buckets": MIN_BUCKETS,
            "rewriting": [],
            **read_state(warehouse, TABLE),
        }
        enable_large_in_pushdown(self._spark)
        if self._progress["rewriting"]:
            self._overwrite_buckets()
            self._note(rewriting=[])
        elif warehouse.has(TABLE) and not folders.exists(self._spark, self._folder):
            self.merge(build_add_changes(warehouse.read(TABLE)), rewrite_all=True)
        self.resumed = self.merge()

    def of(self, playlists_df: DataFrame) -> DataFrame:
        """Return the published songs of the given playlists, scanning only their buckets."""
        return self._stored_for(playlists_df).select(*LEDGER_KEY)

    def merge(
        self, *extra_changes: DataFrame, rewrite_all: bool = False
    ) -> DataFrame | None:
        """Apply and return pending journal changes and materialized ``extra_changes``. Resets are applied first."""
        journals = {name: Journal(self._warehouse, name) for name in JOURNALS}
        offsets = {
            name: self._progress["offsets"].get(name, INITIAL_OFFSET)
            for name in JOURNALS
        }
        end_offsets = {name: journal.end() for name, journal in journals.items()}
        pending_changes = [
            JOURNALS[name](journals[name].since(offsets[name]))
            for name in end_offsets
            if end_offsets[name] > offsets[name]
        ]
        if not pending_changes and not extra_changes:
            return None
        changes_df = reduce(DataFrame.union, [*pending_changes, *extra_changes])
        bucket_stats = (
            changes_df.groupBy(self._bucket())
            .agg(F.count("*"), bool_or("restarts"))
            .collect()
        )
        reset_playlists_df = (
            changes_df.filter("restarts").select("playlist_id").distinct()
        )
        if has_resets := any(has_reset for _, _, has_reset in bucket_stats):
            self._warehouse.insert_absent(
                "initialised_playlists", reset_playlists_df, ["playlist_id"]
            )

        bucket_estimates = (
            folders.size(self._spark, self._folder) / BUCKET_BYTES,
            sum(row[1] for row in bucket_stats) / ROWS_PER_BUCKET,
        )
        songs = changes_df.select(*LEDGER_KEY).dropna()
        num_buckets = self._progress["buckets"]
        if rewrite_all or max(bucket_estimates) > num_buckets:
            self._progress["buckets"] = next_power_of_two(
                max(num_buckets, *bucket_estimates)
            )
            buckets_to_rewrite, existing_df = list(
                range(self._progress["buckets"])
            ), self._read(range(num_buckets))
        else:
            buckets_to_compact = self._crowded_buckets(
                [bucket for bucket, _, _ in bucket_stats]
            )
            buckets_to_rewrite = sorted(
                buckets_to_compact | self._buckets_holding(reset_playlists_df)
                if has_resets
                else buckets_to_compact
            )
            self._insert_absent(
                songs,
                [
                    bucket
                    for bucket, _, _ in bucket_stats
                    if bucket not in buckets_to_rewrite
                ],
            )
            existing_df = self._read(buckets_to_rewrite)
        if buckets_to_rewrite:
            retained_df = join_aggregates(
                existing_df, reset_playlists_df, "playlist_id", "left_anti"
            ).select(*LEDGER_KEY)
            merged_df = retained_df.union(
                songs.filter(self._bucket().isin(buckets_to_rewrite))
            ).distinct()
            job_state(self._warehouse).replace(_REWRITTEN_LEDGERS, merged_df)
            self._note(rewriting=buckets_to_rewrite)
            self._overwrite_buckets()
        self._note(offsets=end_offsets, rewriting=[])
        names.refresh_table(self._warehouse, TABLE)
        return changes_df

    def _bucket(self) -> Column:
        return pmod(F.hash("playlist_id"), lit(self._progress["buckets"])).alias(
            SHARD_COLUMN
        )

    def _note(self, **updates: object) -> None:
        self._progress |= updates
        write_state(self._warehouse, TABLE, self._progress)

    def _read(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets by path, since Spark would otherwise list every partition's files before pruning."""
        paths = folders.glob_paths(
            self._spark,
            f"{self._folder}/{SHARD_COLUMN}={{{','.join(map(str, buckets))}}}",
        )
        if not paths:
            return self._spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{_STORAGE_SCHEMA}>>)) LIMIT 0"
            )
        return (
            self._spark.read.schema(_STORAGE_SCHEMA)
            .option("basePath", self._folder)
            .parquet(*paths)
        )

    def _stored_for(self, playlists_df: DataFrame) -> DataFrame:
        if not folders.exists(self._spark, self._folder):
            return self._read([])
        ids_df = playlists_df.select("playlist_id").dropna().distinct()
        key_rows = ids_df.select(
            "playlist_id", self._bucket(), key_order("playlist_id")
        ).take(MAX_LISTED_KEYS + 1)
        if len(key_rows) <= MAX_LISTED_KEYS:
            playlist_ids, buckets, sort_keys = (
                {row[column] for row in key_rows}
                for column in ["playlist_id", SHARD_COLUMN, ORDER]
            )
            return self._read(buckets).filter(
                build_in_filter(ORDER, sort_keys)
                & build_in_filter("playlist_id", playlist_ids)
            )
        buckets = [
            bucket
            for (bucket,) in playlists_df.select(self._bucket()).distinct().collect()
        ]
        return join_aggregates(self._read(buckets), ids_df, "playlist_id", "left_semi")

    def _crowded_buckets(self, buckets: list[int]) -> set[int]:
        file_counts = Counter(
            int(path.split("/")[-2].removeprefix(f"{SHARD_COLUMN}="))
            for path in self._read(buckets).inputFiles()
        )
        return {
            bucket
            for bucket, count in file_counts.items()
            if count >= MAX_FILES_PER_BUCKET
        }

    def _buckets_holding(self, playlists_df: DataFrame) -> set[int]:
        return {
            bucket
            for (bucket,) in self._stored_for(playlists_df)
            .select(SHARD_COLUMN)
            .distinct()
            .collect()
        }

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partitioned_df = df.select(*LEDGER_KEY, self._bucket()).hint(
            "rebalance", SHARD_COLUMN
        )
        sorted_df = partitioned_df.select(
            "*", key_order("playlist_id")
        ).sortWithinPartitions(SHARD_COLUMN, ORDER, "playlist_id")
        return sorted_df.write.options(**PARQUET_WRITE_OPTIONS).partitionBy(
            SHARD_COLUMN
        )

    def _insert_absent(self, songs: DataFrame, buckets: list[int]) -> None:
        """Append songs missing from the given buckets. A partial write is safe: the next merge adds the rest."""
        songs = songs.filter(self._bucket().isin(buckets))
        new_songs_df = songs.distinct().join(self.of(songs), LEDGER_KEY, "left_anti")
        self._writer(new_songs_df).parquet(self._folder, mode="append")

    def _overwrite_buckets(self) -> None:
        staged_df = job_state(self._warehouse).read(
            _REWRITTEN_LEDGERS, schemas.TABLE_SCHEMAS[TABLE]
        )
        self._writer(staged_df).option("partitionOverwriteMode", "dynamic").parquet(
            self._folder, mode="overwrite"
        )
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        non_empty_buckets = {
            bucket
            for (bucket,) in staged_df.select(self._bucket()).distinct().collect()
        }
        for partition_path in (
            f"{self._folder}/{SHARD_COLUMN}={bucket}"
            for bucket in set(self._progress["rewriting"]) - non_empty_buckets
        ):
            if folders.exists(self._spark, partition_path):
                staged_df.limit(0).write.parquet(partition_path, mode="overwrite")
