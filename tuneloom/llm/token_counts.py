"""Exact token counts for SentencePiece BPE models, using vectorized merges over ragged arrays.

Each task splits a slice of its texts into pre-tokens and deduplicates them into one flat array. Each step merges
the lowest-ranked pair of every pre-token at once. The remaining symbols are the tokens.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from tuneloom.llm import ragged
from tuneloom.llm.pair_merging import TOMBSTONE, MergeTable

SPACE_MARK = "▁"

# Covers input that tokenizers handle differently: spaces, line breaks, digits, compatibility and unknown characters.
_PROBE_TEXT = "  Unbelievably tokenized  antidisestablishmentarianism, ﬁne Ａ\n\t 12345 \U000e0100 <s>     "
_UNKNOWN = 1 << 30


def _seams(pieces: Iterable[str]) -> np.ndarray:
    """Flag byte pairs that are safe to split: the second byte starts a character and no piece contains the pair."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for piece in pieces:
        for left, right in zip(piece, piece[1:]):
            can_split[left.encode()[-1], right.encode()[0]] = False
    return can_split.ravel()


class TokenCounter:
    """Counts tokens given a vocabulary of pieces and their scores. Unknown characters count as one token per byte."""

    def __init__(self, scores: dict[str, float]) -> None:
        symbols = {piece: symbol for symbol, piece in enumerate(scores)}
        ranks = np.unique([-score for score in scores.values()], return_inverse=True)[1]
        self._merges = MergeTable(
            (
                symbols[piece[:split_at]],
                symbols[piece[split_at:]],
                symbol,
                ranks[symbol],
            )
            for piece, symbol in symbols.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in symbols and piece[split_at:] in symbols
        )
        characters = [piece for piece in symbols if len(piece) == 1]
        self._symbol_of = np.full(sys.maxunicode + 1, _UNKNOWN, np.int32)
        self._symbol_of[[ord(piece) for piece in characters]] = [
            symbols[piece] for piece in characters
        ]
        self._seams = _seams(symbols)

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Add a prefix space and split at boundaries no merge can cross. Return the pre-tokens and counts per text."""
        data, offsets = ragged.utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
        offsets = offsets + ragged.lengths_to_offsets(is_non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._seams.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return ragged.to_string_array(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, pre_token_counts = self._pre_tokens(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        code_points, lengths = ragged.code_points(dict_encoded.dictionary)
        tokens = self._merges.merge(self._symbol_of[code_points], lengths)
        byte_counts = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        tokens_per_pre_token = ragged.segment_sums(
            np.where(tokens == _UNKNOWN, byte_counts, tokens != TOMBSTONE), lengths
        )
        return ragged.segment_sums(
            tokens_per_pre_token[dict_encoded.indices.to_numpy()], pre_token_counts
        )


def load_token_counter(model_path: str) -> TokenCounter:
    """Load a SentencePiece model on the machine that submits the job; executors do not need the file.

    It must be a BPE model with byte fallback that adds a prefix space and applies no other normalization. This is
    validated against a probe text, and a mismatch raises ``ValueError``.
    """
    model = SentencePieceProcessor(model_file=model_path)
    reserved_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    normal_ids = [
        token_id
        for token_id in range(len(model))
        if not any(check(token_id) for check in reserved_checks)
    ]
    scores = {
        model.id_to_piece(token_id).replace(SPACE_MARK, " "): model.get_score(token_id)
        for token_id in normal_ids
    }
    counter = TokenCounter(scores)
    preserves_text = (
        model.normalize(_PROBE_TEXT).replace(SPACE_MARK, " ") == f" {_PROBE_TEXT}"
    )
    if not preserves_text or counter.count(pa.array([_PROBE_TEXT]))[0] != len(
        model.encode(_PROBE_TEXT)
    ):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback that leaves text unnormalised."
        )
    return counter


def token_count(text: Column | str, counter: TokenCounter) -> Column:
    """Count the tokens in the full text, excluding BOS and EOS tokens. Null and empty texts count as 0.

    Special token strings, such as ``<s>``, are treated as ordinary text.
    """

    @arrow_udf("long")
    def merge_and_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [counter.count(chunk) for chunk in ragged.iter_text_slices(texts)]
                )
            )

    return merge_and_count(make_valid_utf8(text))


def count_tokens(
    documents: DataFrame,
    model_path: str,
    *,
    limit: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every input row, including duplicates."""
    return documents.select(
        id_column,
        coalesce(octet_length(text_column), lit(0)).cast("long").alias("n_bytes"),
        token_count(text_column, load_token_counter(model_path)).alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > limit)
