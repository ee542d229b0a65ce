"""Pack tokenized documents into training sequences using the Harmonic bin-packing algorithm.

Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985): a piece longer than 1/(k + 1) of the capacity and
at most 1/k of it belongs to size class k, and every sequence of that class holds exactly k pieces. Pieces in the
last class, the shortest, are appended until the sequence is full.

Each class needs only one open sequence and no coordination between workers, so every task packs its own partition
without shuffling texts or tokens. Only the sequences still open at the end of a task are left incomplete.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tuneloom.llm import ragged
from tuneloom.llm.token_ids import TextEncoder

CAPACITY = 1024
CLASSES = 12
MAX_GAP = 16
TOKEN_TYPE = np.dtype("<u4")

_SEQUENCES_PER_WORKER = 1 << 32
_PLACEMENT_COLUMNS = [
    "start",
    "length",
    "doc_tokens",
    "size_class",
    "sequence_id",
    "offset",
]


class HarmonicBins:
    """Tracks one open sequence per size class for a partition. Sequence ids start at ``first_id``."""

    def __init__(
        self, capacity: int, classes: int, max_gap: int, first_id: int = 0
    ) -> None:
        self._capacity = capacity
        self._last_class = classes
        self._max_gap = max_gap
        self._new_ids = count(first_id)
        self._open: dict[int, tuple[int, int, int]] = {}

    def _next_piece(self, remaining: int) -> tuple[int, int]:
        """Return the next piece's size class and length, splitting to a smaller slot if the gap exceeds ``max_gap``."""
        length = min(remaining, self._capacity)
        size_class = min(self._capacity // length, self._last_class)
        if (
            size_class < self._last_class
            and self._capacity // size_class - length > self._max_gap
        ):
            return self._next_piece(self._capacity // (size_class + 1))
        return size_class, length

    def place(self, token_count: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Split a document into pieces and yield the start, length, size class, sequence id and offset of each."""
        start = 0
        while start < token_count:
            size_class, length = self._next_piece(token_count - start)
            sequence_id, piece_count, offset = self._open.pop(size_class, None) or (
                next(self._new_ids),
                0,
                0,
            )
            length = min(length, self._capacity - offset)
            yield start, length, size_class, sequence_id, offset
            start = start + length
            piece_count = piece_count + 1
            offset = offset + length
            if offset < self._capacity and (
                piece_count < size_class or size_class == self._last_class
            ):
                self._open[size_class] = sequence_id, piece_count, offset


def _pack_slice(
    ids: pa.Array, documents: list[np.ndarray], bins: HarmonicBins, end_id: int
) -> list[pa.Array]:
    row_indices, placements, pieces = [], [], []
    for row_index, document in enumerate(documents):
        tokens = np.append(document, end_id).astype(TOKEN_TYPE)
        for start, length, *bin_assignment in bins.place(len(tokens)):
            row_indices.append(row_index)
            placements.append((start, length, len(tokens), *bin_assignment))
            pieces.append(tokens[start : start + length].tobytes())
    return [ids.take(row_indices), *map(pa.array, zip(*placements)), pa.array(pieces)]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = CAPACITY,
    classes: int = CLASSES,
    max_gap: int = MAX_GAP,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and assign every token to exactly one piece of one sequence.

    A piece is split if it would leave more than ``max_gap`` tokens of its slot empty. A larger gap means fewer
    splits and more padding.

    Returns one row per piece: the document id, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``size_class``, ``sequence_id``, its ``offset`` in that sequence (pieces are contiguous),
    and ``token_ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``.
    Duplicate rows are packed once per occurrence. Sequence ids depend on the input partitioning; each partition
    is sorted first, so that task retries produce the same packing.
    """
    if min(capacity, classes) < 1 or max_gap < 0:
        raise ValueError(
            f"Need capacity, classes >= 1 and max_gap >= 0, got {capacity}, {classes} and {max_gap}."
        )
    encoder = TextEncoder(tokenizer_path)
    schema = StructType([StructField(id_column, documents.schema[id_column].dataType)])
    for name in _PLACEMENT_COLUMNS:
        schema.add(name, LongType())
    schema.add("token_ids", BinaryType())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = None
        for batch in filter(len, batches):
            bins = bins or HarmonicBins(
                capacity,
                classes,
                max_gap,
                batch["worker"][0].as_py() * _SEQUENCES_PER_WORKER,
            )
            ids = batch["id"]
            for text_slice in ragged.iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    _pack_slice(ids, encoder.encode(text_slice), bins, end_id),
                    schema.names,
                )
                ids = ids[len(text_slice) :]

    texts = documents.select(id_column, make_valid_utf8(text_column)).toDF("id", "text")
    sorted_df = texts.sortWithinPartitions("id", "text").withColumn(
        "worker", spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``piece_offsets`` and padded ``token_ids``.

    Sequences are padded to ``capacity``, except those whose length is a power of two, which are batched unpadded.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces"),
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = rpad(
        concatenated,
        capacity * TOKEN_TYPE.itemsize,
        lit(np.array(pad_id, TOKEN_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        when(bit_count("n_tokens") == 1, concatenated)
        .otherwise(padded)
        .alias("token_ids"),
    )
