"""The token ids that a ``tokenizers`` file gives, for use inside tasks.

Plain byte-level BPE is encoded from the file's own merges with the array merging that also counts tokens,
which is several times faster than the library and gives the same ids. The library encodes all else.
"""

import json
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tuneloom.llm import ragged
from tuneloom.llm.pair_merging import TOMBSTONE, MergeTable

# Byte-level splitting makes these endings pre-tokens of their own.
CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
# Byte-level vocabularies spell these bytes as themselves, and the others, in order, from U+0100 on.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_UNSEEN, _SPACE = -1, 0
_KIND_EXAMPLES = {1: "a", 2: "1", 3: "!"}


def _is_plain_byte_level(settings: dict) -> bool:
    model = settings["model"]
    splitter = settings.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        settings.get("normalizer") is None
        and (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(model.get(option) for option in options)
        and all(spelling in model["vocab"] for spelling in _byte_to_unicode_table())
    )


def _byte_to_unicode_table() -> list[str]:
    stand_ins = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(stand_ins)) for byte in range(256)
    ]


class TextEncoder:
    """Encodes whole texts without added special tokens, truncation or padding.

    The file is read on the machine that submits the job; executors do not need it.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = None
        settings = json.loads(self._tokenizer.to_str())
        if _is_plain_byte_level(settings):
            ids = settings["model"]["vocab"]
            self._byte_ids = np.array(
                [ids[spelling] for spelling in _byte_to_unicode_table()]
            )
            self._added_tokens = [
                token["content"] for token in settings["added_tokens"]
            ]
            self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.int8)
            self._merges = MergeTable(
                (ids[left], ids[right], ids[left + right], rank)
                for rank, (left, right) in enumerate(settings["model"]["merges"])
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each of the texts, which hold no null."""
        if self._merges is None:
            return [self._by_library(text) for text in texts]
        pre_tokens, per_text = self._pre_tokens(texts)
        coded = pre_tokens.dictionary_encode()
        data, offsets = ragged.utf8_bytes(coded.dictionary)
        tokens = self._merges.merge(self._byte_ids[data], np.diff(offsets))
        survives = tokens != TOMBSTONE
        ids = ragged.to_list_array(
            tokens[survives], np.diff(ragged.lengths_to_offsets(survives)[offsets])
        ).take(coded.indices)
        encoded = np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[np.cumsum(per_text)]
        )[:-1]
        for added in self._added_tokens:
            for row in np.flatnonzero(pc.match_substring(texts, added)):
                encoded[row] = self._by_library(texts[row])
        return encoded

    def _by_library(self, text: pa.Scalar) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
                0
            ].ids,
            np.int64,
        )

    def _kinds_of(self, characters: np.ndarray) -> np.ndarray:
        """Letter, number, other or space, as the library's own splitter and its version of Unicode have it."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for new in np.unique(characters[self._kinds[characters] == _UNSEEN]):
            alike = (
                kind
                for kind, example in _KIND_EXAMPLES.items()
                if len(split(example + chr(new))) == 1
            )
            self._kinds[new] = next(alike, _SPACE)
        return self._kinds[characters]

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Runs of one kind of character, each with a blank before it, and contractions; and their number per text."""
        characters, lengths = ragged.code_points(texts)
        kinds = self._kinds_of(characters)
        offsets = ragged.lengths_to_offsets(lengths)
        begins_text = np.zeros(len(characters) + 1, bool)
        begins_text[offsets] = True
        is_cut = begins_text.copy()
        is_cut[1:-1] |= kinds[1:] != kinds[:-1]
        last_spaces = np.flatnonzero((kinds == _SPACE) & is_cut[1:] & ~begins_text[1:])
        is_cut[last_spaces] = True
        is_cut[last_spaces + 1] = characters[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero((characters == ord("'")) & is_cut[:-1])
        for contraction in CONTRACTIONS:
            starts = apostrophes
            for shift, letter in enumerate(contraction[1:], start=1):
                starts = starts[~begins_text[starts + shift]]
                starts = starts[characters[starts + shift] == ord(letter)]
            is_cut[starts + 1], is_cut[starts + len(contraction)] = False, True

        data = ragged.utf8_bytes(texts)[0]
        cuts = np.flatnonzero(is_cut)
        first_bytes = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return ragged.to_string_array(data, first_bytes[cuts]), np.diff(
            np.searchsorted(cuts, offsets)
        )
