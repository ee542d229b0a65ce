"""Align the output of two tokenizers, A and B, on the same texts for cross-tokenizer distillation.

A text is split into groups at every byte offset where both an A token and a B token end. Within a group, every
A token is linked to every B token. Each task runs a vectorized two-pointer merge over all texts in a batch: one
state array holds every text's pointers, each step advances the pointers whose token ends first, and finished texts
are removed from the state.

Texts are tokenized once and never shuffled. Links are pre-aggregated by id pair within each text before the
shuffle. To score the links, a bounded number of the most frequent pairs is broadcast. The remaining links go
through a separate join, which therefore has no hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    inline,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructField, StructType

from tuneloom.llm import ragged
from tuneloom.llm.token_bytes import (
    BaseTokenizer,
    Tokens,
    add_prefix_space,
    decode_to_bytes,
)
from tuneloom.operators.skew import join_aggregates
from tuneloom.runtime import materialize

MAX_BROADCAST_PAIRS = 500_000
# Long texts are merged in segments of about this many tokens, so that one text cannot stall its batch.
SEGMENT_TOKENS = 64
# Groups with more links (e.g. a horizontal rule with no shared token boundary) are counted by id, not enumerated.
MAX_LISTED_LINKS = 4096

_SEPARATORS = [",", "|", ";", ""]
_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<struct<a_id: int, b_id: int, links: long>>"
)
_PAIR_KEY = ["a_id", "b_id"]


class MergeResult(NamedTuple):
    """Output of the two-pointer merge. Token indices cover all A tokens followed by all B tokens.

    Each run of links pairs the A tokens with the B tokens from ``run_firsts`` to ``run_lasts`` inclusive. Both
    arrays have one row for A and one for B. One side of a run is always a single token.
    """

    closes_group: np.ndarray
    run_firsts: np.ndarray
    run_lasts: np.ndarray


class PairLinks(NamedTuple):
    """The distinct id pairs of each text, with the number of ``links`` per pair and pair ``counts`` per text."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    links: np.ndarray
    counts: np.ndarray


def merge_token_boundaries(end_offsets: np.ndarray, bounds: np.ndarray) -> MergeResult:
    """Merge token ``end_offsets`` within each segment. The two rows of ``bounds`` hold A and B token indices."""
    closes_group = np.zeros(len(end_offsets), bool)
    starts = bounds[:, :-1]
    # State for A and B: current pointer, start of its group, start of the next run, and stop index.
    state = np.stack((starts, starts, starts, bounds[:, 1:])).astype(np.int32)
    runs = [state[2::-2, :, :0]]
    while state.size:
        pointers, group_starts, run_starts, stops = state
        runs.append(state[2::-2].copy())
        current_ends = end_offsets[pointers]
        should_advance = current_ends <= current_ends[::-1]
        closes_group[pointers] = is_boundary = should_advance[0] & should_advance[1]
        pointers += should_advance
        np.copyto(group_starts, pointers, where=is_boundary)
        # Link each new token to all of the other side's tokens seen so far in its group.
        run_starts[:] = np.where(should_advance[::-1], group_starts, pointers)
        if not (is_active := pointers[0] < stops[0]).all():
            state = state.compress(is_active, axis=2)
    return MergeResult(closes_group, *np.concatenate(runs, axis=2))


def _segment_bounds(
    a_ends: np.ndarray, b_ends: np.ndarray, a_counts: np.ndarray
) -> np.ndarray:
    """Split between texts and after every ``SEGMENT_TOKENS``-th A token if a B token ends at the same offset."""
    a_indices = np.union1d(
        np.cumsum(a_counts)[a_counts > 0] - 1,
        np.arange(SEGMENT_TOKENS, len(a_ends), SEGMENT_TOKENS),
    )
    b_indices = np.searchsorted(b_ends, a_ends[a_indices])
    shared_bounds = np.stack((a_indices, b_indices))[
        :, b_ends[b_indices] == a_ends[a_indices]
    ]
    return np.pad(shared_bounds + 1, ((0, 0), (1, 0))) + [[0], [len(a_ends)]]


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenizers A and B."""

    a: BaseTokenizer
    b: BaseTokenizer

    @property
    def b_size(self) -> int:
        return len(self.b.spellings)

    @cached_property
    def token_sizes(self) -> list[np.ndarray]:
        """The byte length of each token, indexed by id, for A and for B."""
        return [
            pc.binary_length(side.spellings).to_numpy() for side in (self.a, self.b)
        ]

    @cached_property
    def written_ids(self) -> pa.Array:
        """A lookup table of decimal id strings, with one entry per id and trailing separator."""
        ids = range(max(len(self.a.spellings), self.b_size))
        return pa.array(
            [f"{token}{separator}" for token in ids for separator in _SEPARATORS],
            pa.large_string(),
        )

    def tokens(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Tokenize with A and B. A text that fails to round-trip through either tokenizer gets no tokens."""
        a = self.a.tokens(texts)
        b = self.b.tokens(texts)
        expected = add_prefix_space(texts).cast(pa.large_binary())
        is_lossless = np.asarray(
            pc.and_(
                pc.equal(decode_to_bytes(self.a, a), expected),
                pc.equal(decode_to_bytes(self.b, b), expected),
            )
        )
        return (
            (a, b) if is_lossless.all() else (a.only(is_lossless), b.only(is_lossless))
        )


class Alignment:
    """The token groups and links for a batch of texts."""

    def __init__(self, tokenizers: TokenizerPair, texts: pa.Array) -> None:
        self._tokenizers = tokenizers
        self.a, self.b = sides = tokenizers.tokens(texts)
        end_offsets = [
            np.cumsum(sizes[side.ids])
            for side, sizes in zip(sides, tokenizers.token_sizes)
        ]
        self._merged = merge_token_boundaries(
            np.concatenate(end_offsets), _segment_bounds(*end_offsets, self.a.counts)
        )
        # Exclusive end index and token count of each group, for A and for B.
        self._cuts = np.flatnonzero(self._merged.closes_group).reshape(2, -1) + [
            [1],
            [1 - len(self.a.ids)],
        ]
        self._sizes = np.diff(self._cuts, prepend=0)
        self.group_counts = np.diff(
            np.searchsorted(
                self._cuts[0], ragged.lengths_to_offsets(self.a.counts), side="right"
            )
        )

    def pair_links(self) -> PairLinks:
        """Count each text's links by id pair."""
        n_possible_pairs = len(self._tokenizers.a.spellings) * self._tokenizers.b_size
        # A link's key packs its text index and id pair into one integer: the sum of its two tokens' keys.
        a_keys = (
            ragged.segment_ids(self.a.counts) * n_possible_pairs
            + self.a.ids * self._tokenizers.b_size
        )
        token_keys = np.concatenate((a_keys, self.b.ids))

        _, run_starts, run_ends = self._merged
        run_sizes = (run_ends - run_starts).sum(axis=0) + 1
        is_large = self._sizes[0] * self._sizes[1] > MAX_LISTED_LINKS
        if is_large.any():
            run_sizes *= ~np.repeat(is_large, self._sizes[0])[run_ends[0]]
        single_tokens = np.where(
            run_starts[0] == run_ends[0], run_starts[0], run_starts[1]
        )
        other_starts = run_starts[0] + run_starts[1] - single_tokens
        link_keys = (
            np.repeat(token_keys[single_tokens], run_sizes)
            + token_keys[ragged.concat_ranges(other_starts, run_sizes)]
        )
        keys, link_counts = np.unique(link_keys, return_counts=True)
        if is_large.any():
            parts = [
                (keys, link_counts),
                *(
                    self._links_by_id(a_keys, group)
                    for group in np.flatnonzero(is_large)
                ),
            ]
            keys, link_counts = ragged.sum_by_key(*map(np.concatenate, zip(*parts)))
        pair_counts = np.diff(
            np.searchsorted(keys, np.arange(len(self.a.counts) + 1) * n_possible_pairs)
        )
        a_ids, b_ids = np.divmod(keys % n_possible_pairs, self._tokenizers.b_size)
        return PairLinks(
            a_ids.astype(np.int32), b_ids.astype(np.int32), link_counts, pair_counts
        )

    def _links_by_id(
        self, a_keys: np.ndarray, group: int
    ) -> tuple[np.ndarray, np.ndarray]:
        sides = zip((a_keys, self.b.ids), self._cuts[:, group], self._sizes[:, group])
        keys, counts = zip(
            *(
                np.unique(side[end - size : end], return_counts=True)
                for side, end, size in sides
            )
        )
        return np.add.outer(*keys).ravel(), np.multiply.outer(*counts).ravel()

    def written_groups(self) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sizes = self._sizes.T.ravel()
        text_ends = ragged.lengths_to_offsets(self.a.counts + self.b.counts)
        side_is_a = np.tile([True, False], len(sizes) // 2)
        is_a_token = np.repeat(side_is_a, sizes)
        indices = np.empty(len(is_a_token), np.int32)
        indices[np.flatnonzero(is_a_token)], indices[np.flatnonzero(~is_a_token)] = (
            self.a.ids,
            self.b.ids,
        )
        indices *= len(_SEPARATORS)
        indices[np.cumsum(sizes) - 1] += np.where(
            side_is_a, _SEPARATORS.index("|"), _SEPARATORS.index(";")
        )
        indices[text_ends[text_ends > 0] - 1] |= _SEPARATORS.index("")
        data, offsets = ragged.utf8_bytes(self._tokenizers.written_ids.take(indices))
        return ragged.to_string_array(data, offsets[text_ends]).cast(pa.string())


def align_documents(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    *,
    keep_of_groups: Callable[[Column], Column] = lambda groups: groups,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align every text without truncation and materialize one row per input row, including duplicates.

    The output has the id, ``n_a`` and ``n_b`` (token counts), ``n_groups``, ``n_links``, the linked ``pairs``
    (``a_id``, ``b_id`` and their number of ``links``), a unique ``row`` id, and ``groups`` as decimal ids in the
    format ``a1,a2|b1;a3|b2,b3``. That string is several times longer than the text, so ``keep_of_groups`` can be
    used to shrink it before materialization.

    A text that is null, empty, or fails to round-trip byte for byte through either tokenizer has no tokens: its
    counts are 0 and its groups are empty.
    """
    schema = StructType(
        [
            StructField(id_column, documents.schema[id_column].dataType),
            *StructType.fromDDL(_ALIGNMENT_SCHEMA),
        ]
    )

    def to_arrow_columns(alignment: Alignment) -> list[pa.Array]:
        *pairs, link_counts, pair_counts = alignment.pair_links()
        metrics = (
            alignment.a.counts,
            alignment.b.counts,
            alignment.group_counts,
            ragged.segment_sums(link_counts, pair_counts),
        )
        pair_lists = ragged.to_list_array(
            pa.StructArray.from_arrays([*pairs, link_counts], [*_PAIR_KEY, "links"]),
            pair_counts,
        )
        return [
            *(pa.array(metric, pa.int64()) for metric in metrics),
            alignment.written_groups(),
            pair_lists,
        ]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["id"]
            for texts in ragged.iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    [
                        ids[: len(texts)],
                        *to_arrow_columns(Alignment(tokenizers, texts)),
                    ],
                    schema.names,
                )
                ids = ids[len(texts) :]

    aligned = (
        documents.select(id_column, make_valid_utf8(text_column))
        .toDF("id", "text")
        .mapInArrow(align_batches, schema)
    )
    derived_columns = {
        "groups": keep_of_groups(col("groups")),
        "row": monotonically_increasing_id(),
    }
    return materialize(aligned.withColumns(derived_columns))


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Materialize the vocabulary mapping, with one row per linked ``a_id`` and ``b_id`` pair.

    ``documents`` is the number of aligned rows containing the pair. ``is_best`` flags the pairs with the highest
    count for their A id, including ties.
    """
    counts = (
        aligned.select(inline("pairs"))
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("documents"))
    )
    # Each window partition has at most one row per B id, regardless of corpus size.
    return materialize(
        counts.selectExpr(
            "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
        )
    )


def _rare_pair_filter(id_pairs: DataFrame, limit: int) -> Column | None:
    """Return a predicate excluding at most ``limit`` of the most frequent pairs, or None if all pairs fit the limit."""
    magnitude = length(F.bin("documents"))
    for bit_length, pair_count in sorted(
        id_pairs.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (limit := limit - pair_count) < 0:
            return magnitude <= bit_length
    return None


def score_links(
    aligned: DataFrame,
    id_pairs: DataFrame,
    *,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Score aligned rows against ``id_pairs`` from the same or another corpus.

    ``n_best`` counts a row's links whose pair is flagged ``is_best``, and ``count_sum`` sums the pair's
    ``documents`` over all links. Pairs missing from ``id_pairs`` contribute 0.
    """
    links = aligned.select("row", inline("pairs"))
    is_rare = _rare_pair_filter(id_pairs, max_broadcast_pairs)
    if is_rare is None:
        scored = links.join(broadcast(id_pairs), _PAIR_KEY)
    else:
        frequent_pairs = broadcast(id_pairs.filter(~is_rare))
        rare_links = join_aggregates(
            links.join(frequent_pairs, _PAIR_KEY, "left_anti"),
            id_pairs.filter(is_rare),
            _PAIR_KEY,
        )
        scored = links.join(frequent_pairs, _PAIR_KEY).unionByName(rare_links)
    row_totals = scored.groupBy("row").agg(
        expr("sum(links) FILTER (WHERE is_best) AS n_best"),
        expr("sum(links * documents) AS count_sum"),
    )
    return aligned.join(row_totals, "row", "left").fillna(0, ["n_best", "count_sum"])
