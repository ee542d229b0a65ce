"""Streaming job for playlist queue versions, delivered as Parquet files with the ``playlist_files`` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tuneloom import schemas
from tuneloom.operators import playlists
from tuneloom.sources.ledgers import LedgerStore
from tuneloom.sources.progress import Journal
from tuneloom.sources.warehouse import Warehouse
from tuneloom.streaming.landing import Landing


def stream_playlist_sync(
    spark: SparkSession, data_dir: str | None, output_dir: str, landing: Landing
) -> DataFrame:
    """For each incoming queue version, emit only the songs never before published to its playlist.

    Versions must arrive in ``file_id`` order; unreadable ones are skipped. The additions and ledger tables are
    shared with the batch jobs, and each micro-batch reads only the ledger buckets for its playlists. Returns the
    stream's additions, each with its version's ``file_id``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def process_batch(queue_versions: DataFrame, batch_id: int) -> None:
        ledgers = LedgerStore(warehouse)
        queued_entries = playlists.get_first_occurrences(
            playlists.parse_files(queue_versions)
        ).withColumn("sync_mode", lit("update"))
        unpublished_entries = playlists.get_unpublished_entries(
            queued_entries, ledgers.of(queue_versions)
        )
        Journal(warehouse, "playlist_additions").add(
            unpublished_entries, ("stream", batch_id)
        )
        ledgers.merge()

    stream_df = landing.read(spark, schemas.TABLE_SCHEMAS["playlist_files"]).filter(
        "kind = 'queue'"
    )
    landing.run(warehouse, "playlist_sync", stream_df, process_batch)
    streamed_additions = warehouse.read_or_empty("playlist_additions").filter(
        "file_id IS NOT NULL"
    )
    return streamed_additions.drop("remote_id", "sync_mode")
