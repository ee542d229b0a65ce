"""Register warehouse tables in the Spark catalog so they can be queried with SQL.

A warehouse folder is bound to a namespace once. After that, every job that writes to it, in any session, points
the table's catalog entry at its committed folders. Each entry is a permanent view, because a view can be updated
atomically, can span input and appended folders, and is never cached by a reader's session. It also prevents SQL
writes from bypassing the warehouse's commit protocol.
"""

import re
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tuneloom import schemas
from tuneloom.sources import folders

if TYPE_CHECKING:
    from tuneloom.sources.warehouse import Warehouse

_NAMESPACE_MARKER_PREFIX = "_namespace-"
_OWNER_COMMENT_PREFIX = "The tuneloom warehouse in "


def quote_identifier(name: str) -> str:
    """Quote and escape a name for use as a Spark SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def list_namespaces(warehouse: "Warehouse") -> list[str]:
    """List the namespaces that the warehouse folder is bound to."""
    return [
        path.rpartition(_NAMESPACE_MARKER_PREFIX)[2]
        for path in folders.glob_paths(
            warehouse.spark, f"{warehouse.output_dir}/{_NAMESPACE_MARKER_PREFIX}*"
        )
    ]


def list_tables(warehouse: "Warehouse") -> list[str]:
    """List all of the warehouse's input and output tables."""
    output_tables = {
        path.rpartition("/")[2]
        for path in folders.glob_paths(warehouse.spark, f"{warehouse.output_dir}/[^_]*")
    }
    return sorted(
        name for name in {*schemas.TABLE_SCHEMAS, *output_tables} if warehouse.has(name)
    )


def register_tables(warehouse: "Warehouse", namespace: str | None = None) -> list[str]:
    """Register the warehouse's tables in this session's catalog and return their names. No rows are written.

    If given, ``namespace`` is bound to the folder first. Later sessions need this only with a non-persistent catalog.
    """
    if namespace is not None:
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"A namespace consists of letters, digits and underscores, got {namespace!r}."
            )
        _claim_namespace(warehouse, namespace)
        folders.touch(
            warehouse.spark,
            f"{warehouse.output_dir}/{_NAMESPACE_MARKER_PREFIX}{namespace.lower()}",
        )
    if not list_namespaces(warehouse):
        raise ValueError(
            f"{warehouse.output_dir} is not bound to a namespace yet, so name one."
        )
    tables = [name for name in list_tables(warehouse) if name.isidentifier()]
    for table in tables:
        refresh_table(warehouse, table)
    return tables


def refresh_table(warehouse: "Warehouse", table: str) -> None:
    """Point the table's view at the latest committed data, if the table exists and a namespace is bound."""
    spark = warehouse.spark
    namespaces = list_namespaces(warehouse)
    if not namespaces or not warehouse.has(table):
        return
    query = _build_committed_rows_sql(warehouse, table)
    for namespace in namespaces:
        _claim_namespace(warehouse, namespace)
        view_name = f"{quote_identifier(namespace)}.{quote_identifier(table)}"
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
        )


def _claim_namespace(warehouse: "Warehouse", namespace: str) -> None:
    """Create the namespace if it does not exist, and raise if another warehouse owns it."""
    spark = warehouse.spark
    folder = folders.qualify_path(warehouse.spark, warehouse.output_dir)
    # Use a location with no tables in it, so that dropping the namespace deletes no data.
    sql_args = [_OWNER_COMMENT_PREFIX + folder, f"{folder}/_catalog"]
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} COMMENT ? LOCATION ?",
        sql_args,
    )
    owner = spark.catalog.getDatabase(quote_identifier(namespace)).description or ""
    if (
        owner.startswith(_OWNER_COMMENT_PREFIX)
        and owner != _OWNER_COMMENT_PREFIX + folder
    ):
        raise ValueError(
            f"The namespace {namespace} belongs to the warehouse in {owner.removeprefix(_OWNER_COMMENT_PREFIX)}."
        )


def _build_select_sql(
    spark: SparkSession, schema: StructType, path_glob: str | None
) -> str:
    """Build a query casting files to ``schema``, with nulls for missing columns. Without a path it returns no rows."""
    source_columns = spark.read.parquet(path_glob).columns if path_glob else []
    select_list = ", ".join(
        f"CAST({quote_identifier(field.name) if field.name in source_columns else 'NULL'} AS {field.dataType.simpleString()})"
        f" AS {quote_identifier(field.name)}"
        for field in schema
    )
    return (
        f"SELECT {select_list} FROM parquet.{quote_identifier(path_glob)}"
        if path_glob
        else f"SELECT {select_list} WHERE false"
    )


def _build_committed_rows_sql(warehouse: "Warehouse", table: str) -> str:
    spark = warehouse.spark
    schema = warehouse.read(table).schema
    path_globs = [
        folders.qualify_path(spark, part.files) for part in warehouse.parts(table)
    ]
    non_empty_globs = [
        path_glob for path_glob in path_globs if folders.glob_exists(spark, path_glob)
    ] or [None]
    union_sql = " UNION ALL ".join(
        _build_select_sql(spark, schema, path_glob) for path_glob in non_empty_globs
    )
    if table not in schemas.UPSERT_KEYS:
        return union_sql
    key_columns, version_column = schemas.UPSERT_KEYS[table]
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {version_column} DESC) AS _age"
    return f"SELECT {', '.join(schema.names)} FROM (SELECT *, {row_number_sql} FROM ({union_sql})) WHERE _age = 1"
