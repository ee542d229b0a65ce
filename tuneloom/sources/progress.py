"""Checkpoints and offset-based journals that let jobs resume after an interruption."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tuneloom import schemas
from tuneloom.operators.ranking import with_row_number
from tuneloom.runtime import materialize
from tuneloom.sources.warehouse import CommitLabel, Warehouse

INITIAL_OFFSET = -1


def job_state(warehouse: Warehouse) -> Warehouse:
    """Return the nested warehouse that holds internal job state tables."""
    return Warehouse(warehouse.spark, output_dir=f"{warehouse.output_dir}/job_state")


def read_state(warehouse: Warehouse, name: str) -> dict[str, Any]:
    """Return the state last saved under ``name``, or an empty dict if there is none."""
    state_store = job_state(warehouse)
    return (
        json.loads(state_store.read(name, "note STRING").first().note)
        if state_store.has(name)
        else {}
    )


def write_state(warehouse: Warehouse, name: str, state: dict[str, Any]) -> None:
    """Atomically replace the state saved under ``name``."""
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    job_state(warehouse).replace(
        name, single_row_df.select(lit(json.dumps(state)).alias("note"))
    )


@contextmanager
def resumable_run(warehouse: Warehouse, job: str) -> Iterator[str]:
    """Yield the run's start timestamp, reusing the original one when resuming an interrupted run."""
    started_at = (
        read_state(warehouse, job).get("unfinished") or datetime.now(UTC).isoformat()
    )
    write_state(warehouse, job, {"unfinished": started_at})
    yield started_at
    write_state(warehouse, job, {})


class Journal:
    """An append-only table. Offsets count appends, and each row stores its offset in the ``batch`` column."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse, self._name = warehouse, name

    def end(self) -> int:
        """Return the end offset, the position of a fully caught-up reader."""
        return max(
            (part.numbers.stop for part in self._warehouse.parts(self._name)),
            default=INITIAL_OFFSET,
        )

    def add(self, df: DataFrame, label: CommitLabel | None = None) -> DataFrame:
        """Append rows and return them as stored."""
        batch_df = df.withColumn("batch", lit(max(self.end(), 0)).cast("bigint"))
        return self._warehouse.append(self._name, batch_df, label).drop("batch")

    def since(self, offset: int) -> DataFrame:
        """Return the rows from ``offset`` onward, skipping folders that contain only earlier rows."""
        parts = [
            part
            for part in self._warehouse.parts(self._name)
            if part.numbers.stop > offset
        ]
        if not parts:
            return self._warehouse.read_or_empty(self._name).limit(0)
        journal_df = self._warehouse.scan(
            self._name, parts, f"{schemas.TABLE_SCHEMAS[self._name]}, batch BIGINT"
        )
        return journal_df.filter(f"batch >= {offset} OR batch IS NULL").drop("batch")


class WorkBatch(NamedTuple):
    """A batch of input rows whose results are committed together."""

    rows: DataFrame
    size: int
    is_last: bool


def split_into_batches(
    df: DataFrame, order_by: str, batch_size: int
) -> Iterator[WorkBatch]:
    """Materialize ``df`` and yield batches of up to ``batch_size`` rows. Empty input yields one empty final batch."""
    if batch_size < 1:
        raise ValueError(f"A wave needs at least one row, got {batch_size}.")
    df = materialize(df)
    row_count = df.count()
    if row_count <= batch_size:
        yield WorkBatch(df, row_count, True)
        return
    # Range-partition by row number so that each batch reads only the files containing its rows.
    numbered_df = (
        with_row_number(df, [], [order_by], "_number")
        .repartitionByRange("_number")
        .sortWithinPartitions("_number")
    )
    numbered_df = materialize(numbered_df)
    for offset in range(0, row_count, batch_size):
        batch_df = numbered_df.filter(
            col("_number").between(offset + 1, offset + batch_size)
        ).drop("_number")
        yield WorkBatch(
            batch_df,
            min(batch_size, row_count - offset),
            offset + batch_size >= row_count,
        )
