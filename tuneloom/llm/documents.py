"""Helpers for joining per-document results back to the source documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, broadcast, col, explode, expr, xxhash64

from tuneloom.runtime import materialize

MAX_BROADCAST_ROWS = 250_000
FILTER_CELLS = 1 << 19


def text_digest(text: Column | str) -> Column:
    """Hash the text as a secondary join key, to distinguish documents with duplicate or null ids."""
    return xxhash64(text)


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame, adding a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    materialized = materialize(narrow_df)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def filter_by_document_keys(
    documents: DataFrame, keys: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    """Semi join or anti join documents against ``(id, digest)`` keys, regardless of their other columns."""
    same_id = documents[id_column].eqNullSafe(keys["id"])
    return documents.join(
        keys, same_id & (text_digest(documents[text_column]) == keys["digest"]), how
    )


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep the rows that match ``keys`` on ``columns``, plus some false positives, without shuffling ``df``.

    Broadcasts a Bloom filter of at most ``FILTER_CELLS`` 64-bit words. The false positive rate rises beyond a few
    million keys, but there are no false negatives.
    """
    cell = expr(f"shiftrightunsigned(_hash, 32) % {FILTER_CELLS}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * probe}) & 63))"
            for probe in range(3)
        )
    )
    key_hash = xxhash64(*columns)
    cells = (
        keys.withColumn("_hash", key_hash)
        .groupBy(cell.alias("_cell"))
        .agg(bit_or(mask).alias("_bits"))
    )
    # The explode blocks join pushdown, which would duplicate the expressions that compute the key columns.
    probed = df.withColumn("_hash", explode(array(key_hash)))
    might_contain = (cell == col("_cell")) & (mask.bitwiseAND(col("_bits")) == mask)
    return probed.join(broadcast(cells), might_contain, "left_semi").drop("_hash")
