"""Jobs that run data quality checks on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tuneloom.operators import quality
from tuneloom.sources.warehouse import Warehouse

_CHECKED_TABLES = ["listening_records", "songs", "artists", "genres"]


def warehouse_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count dangling references, duplicates and stale flags across plays, songs and artists."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return quality.run_integrity_checks(*map(warehouse.read, _CHECKED_TABLES))


def listener_catalog_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how much of each listener's history has no matching song, artist or genre in the catalog."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return quality.catalog_coverage(*map(warehouse.read, _CHECKED_TABLES))
