"""A distributed log-frequency Bloom filter for counting 64-bit keys.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007): a count c is quantised to the level
1 + floor(log2 c), and its key is inserted once for each level up to that one. A lookup probes successive levels
until the first miss. Levels can be overestimated, but never underestimated.

The filter is sharded by key range. Each shard is sized for its number of entries, so the false positive rate is
the same for any corpus. Each shard also stores exact counts for its odd keys. Even keys are stored only in the
filter, so they can be truncated with ``truncate_keys``, which reduces shuffle traffic to four bytes per key.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first

from tuneloom.llm import ragged
from tuneloom.runtime import materialize

# Each entry sets five bits of one 64-bit cell. At twelve bits per entry, the false positive rate is about 1%.
BITS_PER_ENTRY = 12
BITS_PER_PROBE = 5
LEVELS = 63
# The midpoint of each level's count range. Level 0 represents an unseen key.
COUNT_AT_LEVEL = np.append(0, 1.5 * 2.0 ** np.arange(LEVELS) - 0.5)

_KEY_BATCH_SIZE = 1 << 21
_MAX_TASKS = 50_000
_SHUFFLE_KEYS_SCHEMA = "lower_halves array<int>, upper_halves array<int>"
_SHARD_SCHEMA = (
    "shard int, cells binary, exact_keys binary, exact_counts binary, "
    "bytes long, distinct_exact long, exact_total long, quantised_total double"
)


class KeyCounts(NamedTuple):
    """Lookup results: each key's quantised level and, for odd keys, its exact count."""

    levels: np.ndarray
    exact: np.ndarray


def _scale_to_range(hashes: np.ndarray, bucket_count: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to ``[0, bucket_count)``, preserving their order."""
    return ((hashes >> 32) * np.uint64(bucket_count) >> 32).view(np.int64)


def _bloom_cells_and_masks(
    keys: np.ndarray, level: int, cell_count: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each key at the given level."""
    hashes = ragged.mix_hashes(
        ragged.mix_hashes(ragged.mix_hashes(keys) + np.uint64(level))
    )
    masks = np.zeros_like(hashes)
    for probe in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * probe & 63)
    return _scale_to_range(hashes, cell_count), masks


class Shard(NamedTuple):
    """The Bloom filter cells for one key range, plus its sorted odd keys and their exact counts."""

    cells: np.ndarray = np.zeros(1, np.uint64)
    exact_keys: np.ndarray = np.empty(0, np.uint64)
    exact_counts: np.ndarray = np.empty(0, np.uint8)

    @classmethod
    def holding(
        cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int = BITS_PER_ENTRY
    ) -> "Shard":
        """Build a shard from sorted distinct keys and their counts."""
        is_odd = keys & 1 == 1
        levels = np.frexp(counts)[1]
        shard = cls(
            np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64),
            keys[is_odd],
            counts[is_odd],
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(
                shard.cells, *_bloom_cells_and_masks(keys, level, len(shard.cells))
            )
        return shard

    @classmethod
    def from_bytes(cls, cells: bytes, keys: bytes, counts: bytes) -> "Shard":
        """Deserialize the output of ``to_bytes`` without copying."""
        count_dtype = f"<u{8 * len(counts) // len(keys) if keys else 8}"
        return cls(
            np.frombuffer(cells, "<u8"),
            np.frombuffer(keys, "<u8"),
            np.frombuffer(counts, count_dtype),
        )

    def to_bytes(self) -> list[bytes]:
        """Serialize the three arrays, storing counts in the smallest dtype that fits their maximum."""
        count_dtype = np.min_scalar_type(self.exact_counts.max(initial=0)).newbyteorder(
            "<"
        )
        return [
            array.astype(dtype).tobytes()
            for array, dtype in zip(self, ["<u8", "<u8", count_dtype])
        ]

    def look_up(
        self, keys: np.ndarray, cell_counts: np.ndarray | None = None
    ) -> KeyCounts:
        """Look up counts for ``keys``, probing successive levels until each key misses.

        If ``cell_counts`` is given, the arrays hold all shards concatenated, and it lists the cells per shard.
        """
        cell_counts = (
            np.array([len(self.cells)]) if cell_counts is None else cell_counts
        )
        cell_offsets = ragged.lengths_to_offsets(cell_counts)
        shard_ids = _scale_to_range(keys, len(cell_counts))
        levels = np.zeros(len(keys), np.int8)
        exact = np.zeros(len(keys), np.int64)
        active_idx = np.arange(len(keys))
        for level in range(1, LEVELS + 1):
            cell_idx, masks = _bloom_cells_and_masks(
                keys[active_idx], level, cell_counts[shard_ids[active_idx]]
            )
            active_idx = active_idx[
                self.cells[cell_offsets[shard_ids[active_idx]] + cell_idx] & masks
                == masks
            ]
            if not len(active_idx):
                break
            levels[active_idx] = level
        if len(self.exact_keys):
            odd_idx = np.flatnonzero(keys & 1)
            positions = np.searchsorted(self.exact_keys[:-1], keys[odd_idx])
            exact[odd_idx] = self.exact_counts[positions] * (
                self.exact_keys[positions] == keys[odd_idx]
            )
        return KeyCounts(levels, exact)


def _count_keys_by_shard(
    sorted_keys: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shard ids of the keys and the number of keys in each shard."""
    return np.unique(
        _scale_to_range(sorted_keys, shard_count).astype(np.int32), return_counts=True
    )


def truncate_keys(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Keep only each key's shard and lower 32 bits. At two million keys per shard, about one in a thousand collides."""
    shard_starts = (
        (_scale_to_range(keys, shard_count).view(np.uint64) << 32) + (shard_count - 1)
    ) // shard_count
    return shard_starts << 32 | keys & 0xFFFFFFFF


def _split_key_halves(keys: np.ndarray, sizes: np.ndarray) -> list[pa.ListArray]:
    """Split keys into the ``_SHUFFLE_KEYS_SCHEMA`` columns, so shuffle compression removes repeated upper halves."""
    return [
        ragged.to_list_array(half.astype(np.int32), sizes)
        for half in (keys, keys >> 32)
    ]


def _combine_key_halves(batch: pa.RecordBatch) -> np.ndarray:
    return (
        _flatten_to_uint64(batch["upper_halves"]) << 32
        | _flatten_to_uint64(batch["lower_halves"]) & 0xFFFFFFFF
    )


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays along their last axis into batches large enough to sort efficiently."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + array.size) >= _KEY_BATCH_SIZE:
            batch, buffer, size = np.hstack(buffer), [], 0
            yield batch
    if buffer:
        yield np.hstack(buffer)


def _flatten_to_uint64(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().astype(np.uint64)


@dataclass(frozen=True)
class CountFilter:
    """The materialized filter shards and their total ``size`` in bytes.

    Also holds statistics for the odd keys: their distinct count and the sums of their exact and quantised counts.
    """

    shards: DataFrame
    shard_count: int
    size: int
    distinct_exact: int
    exact_total: int
    quantised_total: float

    def gather(self) -> list[np.ndarray]:
        """Collect the concatenated shard arrays and per-shard cell counts for broadcasting. Check ``size`` first."""
        shards = [Shard()] * self.shard_count
        for shard_id, *serialized in self.shards.select(
            "shard", *Shard._fields
        ).toLocalIterator():
            shards[shard_id] = Shard.from_bytes(*serialized)
        return [
            *map(np.concatenate, zip(*shards)),
            np.array([len(shard.cells) for shard in shards]),
        ]


def build_filter(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shard_count: int,
    bits_per_entry: int = BITS_PER_ENTRY,
) -> CountFilter:
    """Build a filter counting the keys from ``extract_keys``. Tasks pre-aggregate millions at a time before the shuffle."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_batch in _rebatch_arrays(
            keys for batch in batches for keys in extract_keys(batch)
        ):
            keys, counts = np.unique(key_batch, return_counts=True)
            shard_ids, sizes = _count_keys_by_shard(keys, shard_count)
            columns = [
                shard_ids,
                *_split_key_halves(keys, sizes),
                ragged.to_list_array(counts.astype(np.int32), sizes),
            ]
            yield pa.record_batch(
                columns, ["shard", "lower_halves", "upper_halves", "counts"]
            )

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.empty((2, 0), np.uint64)
        for partial_counts in _rebatch_arrays(
            np.stack((_combine_key_halves(batch), _flatten_to_uint64(batch["counts"])))
            for batch in batches
        ):
            totals = np.stack(ragged.sum_by_key(*np.hstack((totals, partial_counts))))
        shard = Shard.holding(*totals, bits_per_entry)
        serialized = shard.to_bytes()
        stats = {
            "bytes": sum(map(len, serialized)),
            "distinct_exact": len(shard.exact_keys),
            "exact_total": int(shard.exact_counts.sum()),
            "quantised_total": COUNT_AT_LEVEL[np.frexp(shard.exact_counts)[1]].sum(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": group_key[0], **dict(zip(Shard._fields, serialized)), **stats}]
        )

    partial_counts_df = df.mapInArrow(
        pre_aggregate, f"shard int, {_SHUFFLE_KEYS_SCHEMA}, counts array<int>"
    )
    repartitioned_df = partial_counts_df.repartitionById(
        min(shard_count, _MAX_TASKS), "shard"
    )
    shards_df = materialize(
        repartitioned_df.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    totals = shards_df.agg(
        *map(F.sum, ["bytes", "distinct_exact", "exact_total", "quantised_total"])
    ).first()
    return CountFilter(shards_df, shard_count, *(total or 0 for total in totals))


def look_up_gathered(gathered: Sequence[np.ndarray], keys: np.ndarray) -> KeyCounts:
    """Look up counts for ``keys`` in a task-local copy of the full filter, as returned by ``CountFilter.gather``."""
    *arrays, cell_counts = gathered
    return Shard(*arrays).look_up(keys, cell_counts)


def lookup_counts_by_shard(
    blocks_df: DataFrame,
    extract_keys: Callable[[pa.Table], np.ndarray],
    count_filter: CountFilter,
) -> DataFrame:
    """Look up counts by shuffling the sorted distinct keys of each ``block`` of rows to their shards.

    Use this when the filter is too large to broadcast. Each task loads one shard at a time, and each block requests
    a key only once, regardless of its frequency. Returns one row per block and shard; combine a block's rows with
    ``decode_lookup_results``.
    """
    shard_count = count_filter.shard_count

    def build_requests(block_rows: pa.Table) -> pa.Table:
        keys = extract_keys(block_rows)
        shard_ids, sizes = _count_keys_by_shard(keys, shard_count)
        block_ids = pa.repeat(block_rows["block"][0], len(shard_ids))
        return pa.table(
            [shard_ids, block_ids, *_split_key_halves(keys, sizes)],
            ["shard", "block", "lower_halves", "upper_halves"],
        )

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            for shard_id, start, size in zip(
                *np.unique(batch["shard"], return_index=True, return_counts=True)
            ):
                rows = batch.slice(start, size)
                if rows["cells"][0].is_valid:
                    shard_cache = {
                        shard_id: Shard.from_bytes(
                            *(rows[name][0].as_py() for name in Shard._fields)
                        )
                    }
                    rows = rows[1:]
                key_counts = shard_cache.get(shard_id, Shard()).look_up(
                    _combine_key_halves(rows)
                )
                list_arrays = [
                    ragged.to_list_array(
                        column, rows["lower_halves"].value_lengths().to_numpy()
                    )
                    for column in key_counts
                ]
                yield pa.record_batch(
                    [rows["block"], rows["shard"], *list_arrays],
                    ["block", "shard", *KeyCounts._fields],
                )

    requests_df = blocks_df.groupBy("block").applyInArrow(
        build_requests, f"shard int, block long, {_SHUFFLE_KEYS_SCHEMA}"
    )
    combined_df = requests_df.unionByName(
        count_filter.shards.select("shard", *Shard._fields), allowMissingColumns=True
    )
    shards_first_df = combined_df.repartition("shard").sortWithinPartitions(
        "shard", asc_nulls_first("block")
    )
    return shards_first_df.mapInArrow(
        probe_shards, "block long, shard int, levels array<byte>, exact array<long>"
    )


def decode_lookup_results(results: pa.Table) -> KeyCounts:
    """Combine one block's rows from ``lookup_counts_by_shard`` into the counts for its keys."""
    sorted_results = results.sort_by("shard")
    return KeyCounts(
        *(
            sorted_results[name].combine_chunks().flatten().to_numpy()
            for name in KeyCounts._fields
        )
    )
