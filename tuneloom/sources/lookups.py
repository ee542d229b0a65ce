"""Rate-limited calls to external services from Spark executors."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes a request's columns as keyword arguments, and returns an HTTP status and a body.
Lookup = Callable[..., tuple[int, str | None]]

LIVE_CALLS_PER_SECOND = 10.0
BATCH_SECONDS = 300
MAX_CALLS_PER_TASK = 50_000


@dataclass(frozen=True)
class Pace:
    """Rate limit, concurrency and batch size settings for an external service.

    ``calls_per_second`` is a cluster-wide limit shared by all ``callers``. Single-call time slots are assigned to
    callers round-robin, so they need no coordination, and neither a new batch nor a task retry causes a burst.
    Each caller also sleeps for ``pause_seconds`` after a call.

    Jobs commit their results every ``wave_calls`` calls, by default about every five minutes. An interruption or
    a lost executor therefore repeats at most one batch of calls.
    """

    calls_per_second: float = math.inf
    callers: int | None = None
    pause_seconds: float = 0.0
    wave_calls: int | None = None

    def __post_init__(self) -> None:
        counts = [
            count for count in (self.callers, self.wave_calls) if count is not None
        ]
        if (
            not self.calls_per_second > 0
            or self.pause_seconds < 0
            or min(counts, default=1) < 1
        ):
            raise ValueError(
                f"Need a positive rate, number of callers and wave, and no negative pause, got {self}."
            )

    @classmethod
    def of_job(
        cls,
        is_live: bool,
        calls_per_second: float | None,
        callers: int | None = None,
        pause_seconds: float = 0.0,
        batch_size: int | None = None,
    ) -> "Pace":
        """Build a job's settings. By default, live services are rate limited and stubs are not."""
        default_rate = LIVE_CALLS_PER_SECOND if is_live else math.inf
        return cls(
            default_rate if calls_per_second is None else calls_per_second,
            callers,
            pause_seconds,
            batch_size,
        )

    def tasks(self, spark: SparkSession) -> int:
        """Return the task count, capped at the core count when rate limited because queued tasks waste their slots."""
        cores = spark.sparkContext.defaultParallelism
        if math.isinf(self.calls_per_second):
            return self.callers or cores
        return min(self.callers or math.ceil(self.calls_per_second), cores)

    def wave_size(self, spark: SparkSession) -> int:
        """Return the number of calls per committed batch."""
        calls_per_task = min(
            MAX_CALLS_PER_TASK,
            BATCH_SECONDS / self.pause_seconds if self.pause_seconds else math.inf,
        )
        return self.wave_calls or math.ceil(
            min(
                self.tasks(spark) * calls_per_task,
                self.calls_per_second * BATCH_SECONDS,
            )
        )


def call_per_row(
    requests_df: DataFrame,
    request_fn: Callable[[dict], Sequence],
    result_ddl: str,
    rate_limit: Pace,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Call ``request_fn`` on each row and return ``passthrough_columns``, the ``result_ddl`` fields and ``error``.

    If a call raises or its return values do not match ``result_ddl``, that row gets an ``error`` and other rows are
    unaffected. Materialize the result, because Spark repeats the calls each time it is evaluated.
    """
    result_schema = StructType.fromDDL(f"{result_ddl}, error STRING".lstrip(","))
    arrow_schema = to_arrow_schema(result_schema)
    num_tasks = rate_limit.tasks(requests_df.sparkSession)
    slot_seconds, pause_seconds, passthrough_columns = (
        1 / rate_limit.calls_per_second,
        rate_limit.pause_seconds,
        list(passthrough_columns),
    )

    def wait_for_slots() -> Iterator[None]:
        partition_id = TaskContext.get().partitionId()
        cycle = 0
        while True:
            if slot_seconds:
                cycle = max(
                    cycle + 1,
                    math.ceil((time.time() / slot_seconds - partition_id) / num_tasks),
                )
                time.sleep(
                    max(
                        (cycle * num_tasks + partition_id) * slot_seconds - time.time(),
                        0,
                    )
                )
            yield

    def try_request(request: dict) -> dict:
        try:
            field_values = zip(
                list(arrow_schema)[:-1], request_fn(request), strict=True
            )
            return {
                field.name: pa.scalar(value, field.type).as_py()
                for field, value in field_values
            }
        except Exception as error:
            return {"error": repr(error)}
        finally:
            if pause_seconds:
                time.sleep(pause_seconds)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slots = wait_for_slots()
        for batch in batches:
            results = [
                try_request(request) for request, _ in zip(batch.to_pylist(), slots)
            ]
            columns = [
                *batch.select(passthrough_columns).columns,
                *pa.RecordBatch.from_pylist(results, arrow_schema).columns,
            ]
            yield pa.record_batch(columns, [*passthrough_columns, *arrow_schema.names])

    return requests_df.repartition(num_tasks).mapInArrow(
        process_partition,
        StructType([*requests_df.select(*passthrough_columns).schema, *result_schema]),
    )


def call_per_key(
    requests_df: DataFrame, lookup: Lookup, rate_limit: Pace = Pace()
) -> DataFrame:
    """Look up each row and return its ``status``, ``body`` and ``error``. Expects one row per ``lookup_key``."""
    return call_per_row(
        requests_df,
        lambda request: lookup(**request),
        "status INT, body STRING",
        rate_limit,
        ["lookup_key"],
    )


def make_replay_lookup() -> Lookup:
    """Create an offline lookup that replays each request's ``recorded_status`` and ``recorded_body``."""

    def replay(lookup_key: str, recorded_status: int | None, recorded_body: str | None):
        if recorded_status is None:
            raise LookupError(f"No recorded answer for {lookup_key}.")
        return recorded_status, recorded_body

    return replay
