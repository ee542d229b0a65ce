"""Spark session setup, shared scratch storage and concurrent execution of independent steps."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tuneloom.sources import folders

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The longer jobs generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Adaptive query execution regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Windows and fan-out joins are expensive per byte, so even 1-2 MB shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming state has one row per song, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

FORCE_SKEW_SPLITS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_checkpoint_dir: ContextVar[str] = ContextVar("block_folder")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tuneloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_splits(spark: SparkSession) -> None:
    """Force skew join optimization even if it adds a shuffle, unless the option is already set."""
    if spark.conf.get(FORCE_SKEW_SPLITS, None) is None:
        spark.conf.set(FORCE_SKEW_SPLITS, "true")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tuneloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


@cache
def _get_run_dir(spark: SparkSession) -> str:
    return folders.create_temp_dir(spark, get_shared_dir(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this run's scratch directory, which is deleted when Spark's JVM exits."""
    return f"{_checkpoint_dir.get(None) or _get_run_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so long-running streams don't accumulate scratch files."""
    with folders.new_folder_for_block(spark, _get_run_dir(spark)) as scratch_dir:
        token = _checkpoint_dir.set(scratch_dir)
        try:
            yield
        finally:
            _checkpoint_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, to avoid recomputing a reused result.

    The copy survives executor loss and truncates the lineage. Parquet also enables column pruning and
    gives the planner accurate size statistics, so the result is broadcast only when it is actually small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as thread_pool:
        futures = [
            thread_pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]
