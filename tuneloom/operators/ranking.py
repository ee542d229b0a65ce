"""Top-N selection and row numbering that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tuneloom.operators.skew import join_aggregates, join_replicated
from tuneloom.runtime import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str = ""
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based row number in ``rank_col`` if given.

    Up to the window group limit threshold, Spark applies the limit before the shuffle, so even a skewed
    group shuffles at most ``n`` rows per partition. Larger limits use range partitioning.
    """
    output_col = rank_col or "_rank"
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(df, keys, order_by, output_col).withColumn(
            output_col, col(output_col).try_cast("int")
        )
    return ranked.filter(f"{output_col} <= {n}").drop("_rank")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. If ``keys`` is empty, number rows globally.

    Rows are range-partitioned, sorted and numbered in parallel, then offset by their group's row count
    in preceding partitions. Range boundaries come from sampling, so the partitions are
    materialized before they are counted.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    indexed = materialize(sorted_df.withColumns(id_cols)).withColumn(
        "_piece", struct("_slice", *keys)
    )

    partition_stats = indexed.groupBy("_piece").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    running_window = Window.partitionBy(
        *(f"_piece.{column}" for column in keys)
    ).orderBy("_piece._slice")
    offsets = partition_stats.select(
        "_piece", (F.sum("_rows").over(running_window) - col("_last")).alias("_shift")
    )
    return join_aggregates(indexed, offsets, "_piece").selectExpr(
        *df.columns, f"_serial + _shift AS {output_col}"
    )


def join_top_rows(
    requests: DataFrame,
    ranked: DataFrame,
    keys: Sequence[str],
    page_size: int,
    reader: str,
) -> DataFrame:
    """Join each request on ``keys`` to the ``ranked`` rows whose ``position`` is at most its ``depth``.

    Positions are bucketed into pages that form part of the join key, so later pages are never joined.
    Requests are salted by the ``reader`` column to avoid skew on frequently requested pages.
    """
    requested_pages = requests.withColumn(
        "_page", expr(f"explode(sequence(0, (depth - 1) DIV {page_size}))")
    )
    paged_rows = ranked.withColumn("_page", expr(f"(position - 1) DIV {page_size}"))
    joined = join_replicated(requested_pages, paged_rows, [*keys, "_page"], reader)
    return joined.filter("position <= depth").drop("_page", "position", "depth")
