"""Ragged arrays for work inside tasks: many sequences held as one flat array and their lengths."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each sequence begins, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each sequence along the first axis; zero for an empty one."""
    totals = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    filled = lengths > 0
    totals[filled] = np.add.reduceat(values, lengths_to_offsets(lengths)[:-1][filled])
    return totals


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's amounts."""
    order = np.argsort(keys, kind="stable")
    keys, is_first = keys[order], np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return keys[is_first], np.add.reduceat(amounts[order], np.flatnonzero(is_first))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The sequences as an Arrow column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one-to-one."""
    scrambled = hashes * _ODD_MULTIPLIER
    return scrambled ^ (scrambled >> np.uint64(29))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Cut a column between rows, with nulls as empty texts, so that working memory follows bytes and not rows.

    A slice exceeds ``max_bytes`` by at most its last text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    begins = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = [0, *(np.flatnonzero(np.diff(begins // max_bytes)) + 1), len(texts)]
    for first, end in zip(cuts, cuts[1:]):
        yield texts[first:end]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8_bytes``, without a copy."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of texts without nulls, end to end, and how many each text has."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy(),
    )


class Words(NamedTuple):
    """The words of several texts, each followed by one space, and how many words each text has."""

    data: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lower-case A to Z, and take the runs of ASCII letters, digits and characters beyond ASCII."""
        spelling = bytes(
            byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
        ).lower()
        data, text_offsets = utf8_bytes(texts)
        data = np.frombuffer(
            np.insert(data, text_offsets[1:], 32).tobytes().translate(spelling),
            np.uint8,
        )
        in_word = data != 32
        closes_word = ~in_word & np.roll(in_word, 1)
        before = np.searchsorted(
            np.flatnonzero(closes_word), text_offsets + np.arange(len(text_offsets))
        )
        data = data[in_word | closes_word]
        return cls(
            data, np.concatenate(([0], np.flatnonzero(data == 32) + 1)), np.diff(before)
        )

    def hashes(self, leading_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its beginning: the sum of a code for each byte and its place."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        places = np.arange(len(self.data), dtype=np.uint16) - np.repeat(
            starts.astype(np.uint16), lengths
        )
        codes = mix_hashes(
            mix_hashes(np.arange(1, 1 + (1 << 16), dtype=np.uint64))
        ).take(places << 8 | self.data)
        return mix_hashes(
            segment_sums(
                codes if leading_bytes is None else codes * (places < leading_bytes),
                lengths,
            )
        )

    def passages(self, first: np.ndarray, end: np.ndarray) -> pa.Array:
        """For each non-empty range of word numbers, its words joined by spaces."""
        lengths = self.offsets[end] - self.offsets[first] - 1
        return to_string_array(
            self.data[concat_ranges(self.offsets[first], lengths)],
            lengths_to_offsets(lengths),
        ).cast(pa.string())
