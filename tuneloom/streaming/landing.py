"""Read landing folders as streams and run streaming queries that write to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tuneloom.runtime import short_lived_scratch
from tuneloom.sources.warehouse import Warehouse

# By default Spark ignores files over a week older than the newest it has seen, which can skip copied files.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Landing:
    """A folder that receives complete files, including in nested subfolders.

    A job stops after processing all available files, unless ``poll_seconds`` is set to keep it polling.
    """

    folder: str
    files_per_batch: int = 10_000
    poll_seconds: int | None = None

    def read(
        self,
        spark: SparkSession,
        schema: str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read the folder as a stream, processing each path once, oldest first. Empty files produce no rows."""
        return spark.readStream.load(
            self.folder,
            file_format,
            schema,
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            **options,
        )

    def run(
        self,
        warehouse: Warehouse,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Run the stream, calling ``process_batch`` with each micro-batch of new or updated rows and its batch ID.

        ``process_batch`` must be idempotent, because the last batch is replayed with the same ID after an
        interruption.
        """

        def process_batch_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(warehouse.spark):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_batch_with_scratch
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        query = writer.start(
            checkpointLocation=f"{warehouse.output_dir}/stream_checkpoints/{name}"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
