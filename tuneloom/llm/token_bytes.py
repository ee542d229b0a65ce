"""Tokenizers that expose each token's bytes, so that two tokenizations of the same text can be aligned.

Both implementations add a prefix space, add no special tokens, and treat special token strings as ordinary text.
Tokenizer files are read on the machine that submits the job; executors do not need them.
"""

from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tuneloom.llm import ragged
from tuneloom.llm.pair_merging import TOMBSTONE
from tuneloom.llm.token_counts import SPACE_MARK, TokenCounter
from tuneloom.llm.token_ids import TextEncoder

# Covers input that model types handle differently: whitespace, digits, compatibility and unknown characters.
_PROBE_TEXT = "  Retokenized  ﬁne Ａ\n\t 12345 \U000e0100 <s>  "


class Tokens(NamedTuple):
    """The concatenated token ids of a batch of texts, and the token count per text."""

    ids: np.ndarray
    counts: np.ndarray

    def only(self, text_mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the texts selected by ``text_mask``. All other texts get a count of 0."""
        return Tokens(
            self.ids[np.repeat(text_mask, self.counts)], self.counts * text_mask
        )


class BaseTokenizer(Protocol):
    """Tokenizer interface. ``spellings`` maps each token id to its bytes."""

    spellings: pa.Array

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenize each text with a prefix space. ``texts`` must not contain nulls. Empty texts have no tokens."""


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text, giving the string its tokens should decode to."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )


class ByteLevelTokenizer(TextEncoder):
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` file."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        if self._merges is None or not all(
            token.special for token in added_tokens.values()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._added_tokens = []
        vocab = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        char_to_byte = {
            vocab[token_id]: byte for byte, token_id in enumerate(self._byte_ids)
        }
        decoded = (
            b"" if token_id in added_tokens else bytes(map(char_to_byte.get, token))
            for token_id, token in enumerate(vocab)
        )
        self.spellings = pa.array(decoded, pa.large_binary())

    def tokens(self, texts: pa.Array) -> Tokens:
        encoded = self.encode(add_prefix_space(texts))
        return Tokens(np.concatenate(encoded), np.fromiter(map(len, encoded), np.int64))


class SentencePieceTokenizer(TokenCounter):
    """A SentencePiece BPE tokenizer with byte fallback and no text normalization."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in range(len(model))
        ]
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in reserved_checks)
        ]
        super().__init__(
            {pieces[token_id]: model.get_score(token_id) for token_id in normal_ids}
        )
        self._symbol_ids = np.array(normal_ids)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        token_bytes = [piece.encode() for piece in pieces]
        for byte, token_id in enumerate(self._byte_ids):
            token_bytes[token_id] = bytes([byte])
        self.spellings = pa.array(token_bytes, pa.large_binary())
        if self.tokens(pa.array([_PROBE_TEXT])).ids.tolist() != model.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves text unnormalised."
            )

    def tokens(self, texts: pa.Array) -> Tokens:
        pre_tokens, pre_token_counts = self._pre_tokens(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        code_points, lengths = ragged.code_points(dict_encoded.dictionary)
        data, offsets = ragged.utf8_bytes(dict_encoded.dictionary)
        is_char_start = data & 0xC0 != 0x80
        symbols = self._merges.merge(self._symbol_of[code_points], lengths)[
            np.cumsum(is_char_start) - 1
        ]
        is_unknown = symbols >= len(self._symbol_ids)
        ids = np.where(
            is_unknown,
            self._byte_ids[data],
            self._symbol_ids.take(symbols, mode="clip"),
        )
        is_token_start = is_unknown | is_char_start & (symbols != TOMBSTONE)
        tokens_per_pre_token = np.diff(
            ragged.lengths_to_offsets(is_token_start)[offsets]
        )
        id_lists = ragged.to_list_array(ids[is_token_start], tokens_per_pre_token).take(
            dict_encoded.indices
        )
        return Tokens(
            id_lists.values.to_numpy(),
            np.diff(
                id_lists.offsets.to_numpy()[ragged.lengths_to_offsets(pre_token_counts)]
            ),
        )


def load_tokenizer(path: str) -> BaseTokenizer:
    """Load a tokenizer from a ``.model`` or ``.json`` file. Raise ``ValueError`` for unsupported tokenizer types."""
    return (
        SentencePieceTokenizer(path)
        if path.endswith(".model")
        else ByteLevelTokenizer(path)
    )


def decode_to_bytes(tokenizer: BaseTokenizer, tokens: Tokens) -> pa.Array:
    """Decode each text by concatenating the bytes of its tokens."""
    data, offsets = ragged.utf8_bytes(tokenizer.spellings.take(tokens.ids))
    return ragged.to_string_array(
        data, offsets[ragged.lengths_to_offsets(tokens.counts)]
    ).view(pa.large_binary())
