"""Identifying listener data to erase and computing the effects of its removal."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    bool_and,
    col,
    expr,
    lit,
    sha2,
    when,
)

from tuneloom.operators.features import RATIOS, get_group_members, listener_column
from tuneloom.operators.history import listener_from_path

# Columns that hold a single listener name or an array of names.
NAME_COLUMNS = ["user_name", "user_a", "user_b"]
GROUP_COLUMNS = ["listeners", "members"]


def file_owner(path: Column) -> Column:
    """Return the listener who owns a file's top-level folder, or null for a file at the root."""
    return when(path.contains("/"), listener_from_path(path))


def name_digest(name: Column) -> Column:
    """Hash a name with SHA-256, so that an erased listener can be identified without storing the name."""
    return sha2(name, 256)


def is_in_listeners(name: Column, listeners: Sequence[str]) -> Column:
    """Check whether a name exactly matches one of ``listeners``. A null name yields false."""
    return name.isin(*listeners).eqNullSafe(True)


def remove_members(members: Column, listeners: Sequence[str]) -> Column:
    """Remove ``listeners`` from a member array, preserving nulls and other duplicates. A null array stays null."""
    return F.filter(members, lambda member: ~is_in_listeners(member, listeners))


def listener_name_columns(table: DataFrame) -> list[Column]:
    """Infer from the schema which expressions identify a row's listeners: name columns and the file owner."""
    dtypes = dict(table.dtypes)
    name_columns = [
        col(column) for column in NAME_COLUMNS if dtypes.get(column) == "string"
    ]
    return (
        [*name_columns, file_owner(col("file_path"))]
        if dtypes.get("file_path") == "string"
        else name_columns
    )


class TableErasure(NamedTuple):
    """An erasure plan: the original table, a per-row count of items to erase, and the cleaned table."""

    table: DataFrame
    per_row: Column
    cleaned: DataFrame

    def total(self) -> int:
        return self.table.agg(F.sum(self.per_row.cast("bigint"))).first()[0] or 0


def plan_table_erasure(
    table: DataFrame, listeners: Sequence[str]
) -> TableErasure | None:
    """Build an erasure plan from a table's schema, or return None if no column can reference the listeners.

    Rows that reference one of the listeners or their files are deleted. The listeners are removed from member arrays,
    and their scores in feature tables are set to null.
    """
    dtypes = dict(table.dtypes)
    if name_columns := listener_name_columns(table):
        should_erase = array_max(
            array(*(is_in_listeners(name, listeners) for name in name_columns))
        )
        return TableErasure(table, should_erase, table.filter(~should_erase))
    if group_columns := [
        column for column in GROUP_COLUMNS if dtypes.get(column) == "array<string>"
    ]:
        remaining = {
            column: remove_members(col(column), listeners) for column in group_columns
        }
        removed_count = sum(
            array_size(column) - array_size(members)
            for column, members in remaining.items()
        )
        return TableErasure(table, removed_count, table.withColumns(remaining))
    if set(RATIOS) <= set(dtypes):
        scored_listeners = [
            listener for listener in get_group_members(table) if listener in listeners
        ]
        score_count = sum(
            (
                listener_column(name).isNotNull().cast("int")
                for name in scored_listeners
            ),
            lit(0),
        )
        null_scores = {
            f"{listener}_score": lit(None).cast("double")
            for listener in scored_listeners
        }
        return (
            TableErasure(table, score_count, table.withColumns(null_scores))
            if scored_listeners
            else None
        )
    return None


def count_removed_plays(counts: DataFrame) -> DataFrame:
    """Compute ``removed_plays`` and ``loses_all`` per affected song from play counts by song and ``is_erased``."""
    by_song = counts.groupBy("song_id").agg(
        expr("sum(plays) FILTER (WHERE is_erased) AS removed_plays"),
        bool_and("is_erased").alias("loses_all"),
    )
    return by_song.filter("removed_plays IS NOT NULL")


def clear_listened_flags(songs: DataFrame, song_ids: DataFrame) -> DataFrame:
    """Clear ``is_listened_before`` for the given ``song_ids``, which must be distinct."""
    flagged = songs.join(
        song_ids.selectExpr("song_id", "true AS _cleared"), "song_id", "left"
    )
    return flagged.withColumn(
        "is_listened_before", expr("is_listened_before AND _cleared IS NULL")
    ).drop("_cleared")
