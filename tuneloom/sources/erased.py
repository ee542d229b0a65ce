"""Exclude erased listeners from all subsequent loads, even if their files or plays are ingested again."""

from pyspark.sql import DataFrame

from tuneloom.operators.erasure import name_digest, listener_name_columns
from tuneloom.sources.warehouse import Warehouse


def exclude_erased_listeners(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Drop rows that reference an erased listener or one of their files. Rows with null names are kept.

    Accepts batch and streaming DataFrames. A stream applies the erasures recorded before it was last started.
    """
    if not warehouse.has("erased_listeners"):
        return df
    for name_col in listener_name_columns(df):
        erased = warehouse.read("erased_listeners")
        df = df.join(
            erased, name_digest(name_col) == erased["name_digest"], "left_anti"
        )
    return df
