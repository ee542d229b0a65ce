"""Joins that handle data skew, where one song, artist or listener accounts for much of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

NUM_SALTS = 16
READERS_PER_REPLICA = 256

_NOOP_COALESCE_PARTITIONS = 1_000_000


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner using a no-op coalesce."""
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates onto ``df``, avoiding a window that would send all rows of a key to one task.

    Adaptive query execution (AQE) splits a hot key only if both sides of the join come directly from a shuffle,
    but an aggregate on the join key would reuse its existing partitioning. Clearing that partitioning forces
    the aggregates to be reshuffled or, if small, broadcast.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(clear_partitioning(aggregates), join_keys, how)


def join_salted(
    small_df: DataFrame, large_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a salted many-to-many inner join, such as between a listener's groups and their songs.

    A key's output can be huge even when its input is too small for AQE to split. Rows in ``large_df`` are
    therefore salted by a hash of ``salt_by``, and rows in ``small_df`` are replicated for every salt value.
    The planner's size estimate ignores the replication, so a merge hint prevents it from broadcasting that side.
    """
    replicated = small_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    )
    salted = large_df.withColumn("_salt", expr(f"pmod(hash({salt_by}), {NUM_SALTS})"))
    return replicated.hint("merge").join(salted, [*keys, "_salt"]).drop("_salt")


def join_replicated(
    readers: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform an inner join where any number of ``readers`` match the same lookup rows, such as a chart's top songs.

    Readers are counted per key first. A key's lookup rows are replicated once per ``READERS_PER_REPLICA`` readers,
    or dropped if it has none. Readers are distributed across the replicas by a hash of ``salt_by``.
    """
    replica_counts = readers.groupBy(*keys).agg(
        expr(f"int(ceil(count(*) / {READERS_PER_REPLICA})) AS _copies")
    )
    salted = join_aggregates(readers, replica_counts, keys).withColumn(
        "_copy", expr(f"pmod(hash({salt_by}), _copies)")
    )
    replicated = join_aggregates(lookup_df, replica_counts, keys).withColumn(
        "_copy", expr("explode(sequence(0, _copies - 1))")
    )
    join_keys = [*keys, "_copy"]
    return (
        repartition_for_fanout(salted, *join_keys)
        .join(repartition_for_fanout(replicated, *join_keys), join_keys)
        .drop("_copy", "_copies")
    )


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies rows.

    AQE sizes tasks by their input, and would otherwise coalesce a small input into too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join that treats null keys as equal."""
    right_keys = right.select(*keys).toDF(*(f"other_{key}" for key in keys))
    return left.join(
        right_keys,
        [left[key].eqNullSafe(right_keys[f"other_{key}"]) for key in keys],
        how,
    )
