"""Key index for batch lookups whose cost scales with the batch size rather than the table size.

Each table folder is copied once into a Spark bucketed table with bounded bucket sizes and only the indexed columns.
Within a bucket, rows are sorted by key hash and written in small pages, with a Bloom filter on the key for each
row group.

- Small batches push their keys down as a filter. Spark prunes buckets, and for each key Parquet reads one row
  group's Bloom filter, plus one page if the key is present.
- Large batches are shuffled to match the buckets and joined, so the table itself is never shuffled.

The index is derived entirely from the table. Missing, partially written or stale index parts are rebuilt.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tuneloom import schemas
from tuneloom.operators.skew import clear_partitioning
from tuneloom.sources import folders

if TYPE_CHECKING:
    from tuneloom.sources.warehouse import Warehouse

BUCKET_BYTES = 32 << 20
MAX_LISTED_KEYS = 4096
# Approximate bytes read per key lookup. An index smaller than the total for all keys is scanned in full.
BYTES_PER_LISTED_KEY = 16 << 10
# Above this many keys per bucket, the batch is larger than the index and a non-bucketed join parallelizes better.
MAX_KEYS_PER_BUCKET = 500_000

PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 8192,
    "parquet.page.row.count.limit": 128,
    "parquet.page.size": 16 << 10,
    "parquet.page.size.row.check.min": 16,
    # With dictionary encoding, reading one page would require fetching the row group's entire dictionary.
    "parquet.enable.dictionary": "false",
    "parquet.bloom.filter.max.bytes": 16 << 10,
}

# Spark pushes IN lists up to this length to Parquet value by value. Longer lists prune pages only by min and max.
LIST_LENGTH_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
LIST_LENGTH = 128

ORDER = "key_order"


def next_power_of_two(minimum: float) -> int:
    """Return the smallest power of two that is at least ``minimum`` and at least 1."""
    return 1 << max(math.ceil(minimum) - 1, 0).bit_length()


def enable_large_in_pushdown(spark: SparkSession) -> None:
    """Raise the Parquet IN pushdown threshold to fit ``build_in_filter``, unless it is already configured."""
    if spark.conf.get(LIST_LENGTH_SETTING, None) is None:
        spark.conf.set(LIST_LENGTH_SETTING, LIST_LENGTH)


def build_in_filter(column: str, values: Iterable[int]) -> Column:
    """Build a chunked IN predicate that lets Parquet skip non-matching pages in sorted files."""
    sorted_values = sorted(values)
    # Guard each IN list with a range check so that Parquet evaluates only one list against a row group's pages.
    predicate = " OR ".join(
        f"{column} >= {chunk[0]}L AND {column} <= {chunk[-1]}L AND {column} IN ({'L,'.join(map(str, chunk))}L)"
        for chunk in (
            sorted_values[start : start + LIST_LENGTH]
            for start in range(0, len(sorted_values), LIST_LENGTH)
        )
    )
    return expr(predicate or "false")


def key_order(key: str) -> Column:
    """Return Spark's bucket hash with its bits reversed, so each bucket maps to a disjoint range of sort keys."""
    return expr(
        f"bigint(conv(reverse(lpad(bin(hash(`{key}`) & 4294967295), 32, '0')), 2, 10))"
    ).alias(ORDER)


def _with_temp_external_table(
    spark: SparkSession, define: Callable[[str], object]
) -> DataFrame:
    """Create a temporary table, as bucketed I/O requires, and return it. It is external, so the drop keeps its files."""
    table = f"tuneloom_buckets_{uuid.uuid4().hex}"
    try:
        define(table)
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


class KeyIndex:
    """A bucketed index over a table's ``columns``, keyed on the first one and refreshed on construction.

    Like a table, an index supports one writer at a time, so jobs that only read the table pass their name as ``user``.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        table: str,
        columns: Sequence[str],
        user: str = "writer",
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._table = table
        self._key = columns[0]
        table_schema = (
            StructType.fromDDL(schemas.TABLE_SCHEMAS[table])
            if table in schemas.TABLE_SCHEMAS
            else warehouse.read(table).schema
        )
        self._schema = StructType([table_schema[column] for column in columns])
        self._folder = folders.qualify_path(
            self._spark, f"{warehouse.output_dir}/{table}/by-{self._key}-for-{user}"
        )
        enable_large_in_pushdown(self._spark)
        parts = warehouse.parts(table)
        version = warehouse.version(table)
        if not parts:
            raise FileNotFoundError(
                f"No table {table} in {warehouse.output_dir} or {warehouse.data_dir}."
            )

        markers = [
            marker.rsplit("-", 3)
            for marker in folders.glob_paths(self._spark, f"{self._folder}/*/_copy-*")
        ]
        indexed_parts = {
            fingerprint: (int(num_buckets), int(size_bytes))
            for _, fingerprint, num_buckets, size_bytes in markers
        }
        self._names_by_buckets: dict[int, list[str]] = {}
        self._bytes = 0
        for part in parts:
            # Committed data is immutable, but the warehouse's input files can change.
            source_version = (
                (version, part.numbers)
                if version or part.numbers
                else folders.get_fingerprint(self._spark, part.folder)
            )
            fingerprint = hashlib.sha256(
                f"{source_version} {list(columns)}".encode()
            ).hexdigest()[:32]
            name = part.folder.rpartition("/")[2] if part.numbers else "base"
            num_buckets, size_bytes = indexed_parts.get(fingerprint) or self._copy(
                part.files, name, fingerprint
            )
            self._names_by_buckets.setdefault(num_buckets, []).append(name)
            self._bytes += size_bytes

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the table rows whose key is in ``batch_df``, which may be evaluated more than once."""
        keys = batch_df.select(self._key).distinct()
        matched_dfs = (
            index_df if is_filtered else index_df.join(keys, self._key, "left_semi")
            for index_df, is_filtered in self._scans(keys)
        )
        return self._warehouse.newest(
            self._table, clear_partitioning(reduce(DataFrame.union, matched_dfs))
        )

    def absent(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows of a materialized ``batch_df`` that match no table row on the indexed columns."""
        columns = batch_df.columns
        for index_df, _ in self._scans(batch_df.select(self._key)):
            # Chained anti joins would reuse the first join's partitioning and shuffle the other index parts to match.
            joined_df = clear_partitioning(batch_df).join(
                index_df.withColumn("_found", lit(True)), self._schema.names, "left"
            )
            batch_df = joined_df.filter("_found IS NULL").select(*columns)
        return batch_df

    def _copy(self, source_glob: str, name: str, fingerprint: str) -> tuple[int, int]:
        """Write one index part and return its bucket count and size in bytes."""
        folder, key = f"{self._folder}/{name}", self._key
        num_buckets = next_power_of_two(
            folders.size(self._spark, source_glob) / BUCKET_BYTES
        )
        source_df = (
            self._spark.read.schema(self._schema)
            .parquet(source_glob)
            .select(*self._schema.names, key_order(key))
        )
        # Rebalancing hash-partitions keys the same way as bucketing, and splits skewed buckets into several files.
        partitioned_df = (
            source_df.hint("rebalance", num_buckets, key)
            if num_buckets > 1
            else source_df.coalesce(1)
        )
        options = {
            **PARQUET_WRITE_OPTIONS,
            f"parquet.bloom.filter.enabled#{key}": "true",
            "path": folder,
        }
        writer = (
            partitioned_df.write.format("parquet").mode("overwrite").options(**options)
        )
        _with_temp_external_table(
            self._spark,
            writer.bucketBy(num_buckets, key).sortBy(ORDER, key).saveAsTable,
        )
        size_bytes = folders.size(self._spark, folder)
        folders.touch(
            self._spark, f"{folder}/_copy-{fingerprint}-{num_buckets}-{size_bytes}"
        )
        return num_buckets, size_bytes

    def _scans(self, keys: DataFrame) -> Iterator[tuple[DataFrame, bool]]:
        """Yield one index scan per distinct bucket count, and whether it is already filtered to ``keys``."""
        # Cast keys to the indexed type, because the hash depends on the data type.
        typed_keys_df = keys.dropna().to(StructType([self._schema[self._key]]))
        key_rows = typed_keys_df.select(
            key_order(self._key), F.hex(col(self._key).cast("string"))
        ).take(MAX_LISTED_KEYS + 1)
        use_pushdown = len(key_rows) <= min(
            MAX_LISTED_KEYS, max(self._bytes / BYTES_PER_LISTED_KEY, LIST_LENGTH)
        )
        key_filter = self._filter_for(key_rows) if use_pushdown else None
        min_buckets = (
            1
            if len(key_rows) <= MAX_LISTED_KEYS
            else keys.count() / MAX_KEYS_PER_BUCKET
        )
        for num_buckets, names in sorted(self._names_by_buckets.items(), reverse=True):
            location, schema_ddl = (
                f"{self._folder}/{{{','.join(names)}}}",
                f"{self._schema.toDDL()}, {ORDER} BIGINT",
            )
            if num_buckets < min_buckets:
                index_df = self._spark.read.schema(schema_ddl).parquet(location)
            else:
                table_ddl = f"({schema_ddl}) USING parquet CLUSTERED BY (`{self._key}`) INTO {num_buckets} BUCKETS LOCATION ?"
                index_df = _with_temp_external_table(
                    self._spark,
                    lambda table: self._spark.sql(
                        f"CREATE TABLE {table} {table_ddl}", [location]
                    ),
                )
            yield (index_df.filter(key_filter) if use_pushdown else index_df).drop(
                ORDER
            ), use_pushdown

    def _filter_for(self, key_rows: Sequence[tuple[int, str]]) -> Column:
        """Build a predicate for bucket and page pruning from (sort key, hex-encoded key) pairs."""
        if not key_rows:
            return lit(False)
        key_type = self._schema[self._key].dataType.simpleString()
        values = ",".join(
            f"X'{hex_key}'::string::{key_type}" for _, hex_key in key_rows
        )
        return expr(f"`{self._key}` IN ({values})") & build_in_filter(
            ORDER, (sort_key for sort_key, _ in key_rows)
        )
