"""Read and write CSV with a header, preserving whitespace and special characters. Empty strings read back as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
WRITE_OPTIONS = {
    **DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
READ_OPTIONS = {
    **DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(
    df: DataFrame, output_dir: str, name: str, split_by: str | None = None
) -> str:
    """Overwrite the directory ``<output_dir>/<name>.csv`` with ``df`` and return its path.

    With ``split_by``, the output is partitioned by that column into ``<column>=<value>`` subdirectories.
    """
    path = f"{output_dir}/{name}.csv"
    writer = df.write.mode("overwrite").options(
        **WRITE_OPTIONS, partitionOverwriteMode="static"
    )
    (writer.partitionBy(split_by) if split_by else writer).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, failing on a header or a value that doesn't match ``schema``."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
