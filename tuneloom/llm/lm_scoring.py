"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

All training n-grams are counted, without pruning or sampling. Probabilities are interpolated from unigrams up to the
highest order, with counts read by repeated membership probes. An n-gram's count is capped at the counts of its
prefix and suffix, which removes many of the filter's false positives.

The filter grows with the corpus. If its measured size is within the broadcast limit, it is broadcast and texts are
scored without a shuffle. Otherwise, texts are grouped into blocks whose n-grams are shuffled to the filter's shards.
Both strategies produce the same scores.

Unigrams use odd keys with 63 hash bits, and their exact counts are also stored. Higher-order n-grams use truncated
even keys, whose collision rate is far below the filter's false positive rate.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tuneloom.llm import ragged
from tuneloom.llm.bloom_counts import (
    BITS_PER_ENTRY,
    COUNT_AT_LEVEL,
    CountFilter,
    KeyCounts,
    build_filter,
    look_up_gathered,
    lookup_counts_by_shard,
    decode_lookup_results,
    truncate_keys,
)
from tuneloom.runtime import materialize

ORDER = 2
# Additive smoothing constant for every token count, including the unknown token's.
PSEUDOCOUNT = 0.1
# For a context seen h times, the lower-order model has the weight of PRIOR_WEIGHT + PRIOR_SHARE * h observations.
PRIOR_WEIGHT = 50.0
PRIOR_SHARE = 1.0

MAX_BROADCAST_BYTES = 256 << 20
# Target bytes of text per filter shard (summed over all n-gram orders) and per scoring block.
SHARD_TEXT_BYTES = 16 << 20
BLOCK_TEXT_BYTES = 4 << 20

_SCORE_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"


class NgramBatch:
    """A batch of tokenized texts, with the key of the n-gram ending at each token for every order.

    The end token doubles as the start token, so ``before`` wraps from a text's first token to its last.
    """

    def __init__(self, texts: pa.Array, order: int, shard_count: int) -> None:
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts), *pa.array(["", " "], texts.type)
        )
        # The trailing space produces one empty word, which serves as the end token.
        words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
        encoded = words.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        tokens = (
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64) | 1
        )[encoded.indices.to_numpy()]

        self.lengths = words.value_lengths().to_numpy().astype(np.int64)
        offsets = ragged.lengths_to_offsets(self.lengths)
        self.before = np.arange(-1, len(tokens) - 1)
        self.before[offsets[:-1]] = offsets[1:] - 1
        positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], self.lengths)
        self.fits = positions >= np.arange(-1, order - 1)[:, None]
        self.keys = np.tile(tokens, (order, 1))
        for i in range(1, order):
            self.keys[i] = (
                ragged.mix_hashes(
                    ragged.mix_hashes(self.keys[i - 1, self.before]) + tokens
                )
                >> 1
                << 1
            )
        self.keys[1:] = truncate_keys(self.keys[1:], shard_count)


@dataclass(frozen=True)
class _Smoothing:
    """Converts n-gram counts into smoothed probabilities."""

    order: int
    shard_count: int
    tokens: int
    quantised_tokens: float
    vocabulary: int

    def score(
        self,
        ids: pa.Array,
        texts: pa.Array,
        lookup_counts: Callable[[np.ndarray], KeyCounts],
    ) -> list[pa.Array]:
        ngrams = NgramBatch(texts, self.order, self.shard_count)
        keys, key_indices = np.unique(ngrams.keys, return_inverse=True)
        key_counts = lookup_counts(keys)
        smoothing_mass = PSEUDOCOUNT * (self.vocabulary + 1)
        levels = key_counts.levels[key_indices]
        exact_counts = key_counts.exact[key_indices[0]]

        probs = (COUNT_AT_LEVEL[levels[0]] + PSEUDOCOUNT) / (
            self.quantised_tokens + smoothing_mass
        )
        # With a tiny corpus, a false positive could push a token's probability above 1.
        probs = np.minimum(probs, 1)
        for i in range(1, self.order):
            context_levels = levels[i - 1, ngrams.before] * ngrams.fits[i]
            levels[i] = np.minimum(levels[i], np.minimum(context_levels, levels[i - 1]))
            prior = PRIOR_WEIGHT + PRIOR_SHARE * COUNT_AT_LEVEL[context_levels]
            probs = (COUNT_AT_LEVEL[levels[i]] + prior * probs) / (
                COUNT_AT_LEVEL[context_levels] + prior
            )

        base_probs = (exact_counts + PSEUDOCOUNT) / (self.tokens + smoothing_mass)
        base_scores, scores = (
            ragged.segment_sums(np.log10(p), ngrams.lengths)
            for p in (base_probs, probs)
        )
        counts = (
            ngrams.lengths,
            ragged.segment_sums(np.sign(exact_counts), ngrams.lengths),
            np.full(len(texts), self.tokens),
        )
        return [
            ids,
            *map(
                pa.array,
                (*counts, base_scores, scores, 10 ** (-scores / ngrams.lengths)),
            ),
        ]


@dataclass(frozen=True)
class NgramModel:
    """The maximum n-gram order and the counts of all n-grams up to that order."""

    order: int
    counts: CountFilter


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(expr("count(*) + coalesce(sum(octet_length(text)), 0)")).first()[0]


def fit_ngram_model(
    documents: DataFrame,
    *,
    order: int = ORDER,
    bits_per_entry: int = BITS_PER_ENTRY,
    text_column: str = "text",
) -> NgramModel:
    """Fit a model by counting the n-grams in the full text of every row, including duplicates.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null or empty text
    yields only the end token. The model does not depend on how the input is partitioned.
    """
    if min(order, bits_per_entry) < 1:
        raise ValueError(
            f"Need order >= 1 and bits_per_entry >= 1, got {order} and {bits_per_entry}."
        )

    def extract_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text_slice in filter(len, ragged.iter_text_slices(batch["text"])):
            ngrams = NgramBatch(text_slice, order, shard_count)
            yield ngrams.keys[ngrams.fits]

    texts = documents.select(col(text_column).alias("text"))
    shard_count = _count_text_bytes(texts) * order // SHARD_TEXT_BYTES + 1
    texts = texts.withColumn("text", make_valid_utf8("text"))
    return NgramModel(
        order, build_filter(texts, extract_keys, shard_count, bits_per_entry)
    )


def _score_by_broadcast(
    texts: DataFrame, counts: CountFilter, smoothing: _Smoothing, schema: StructType
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(counts.gather())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_counts = partial(look_up_gathered, broadcast_filter.value)
        for batch in filter(len, batches):
            ids = batch["id"]
            for text_slice in ragged.iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    smoothing.score(ids[: len(text_slice)], text_slice, lookup_counts),
                    schema.names,
                )
                ids = ids[len(text_slice) :]

    return texts.mapInArrow(score_batches, schema)


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Add a ``block`` column that is stable across task retries."""
    if texts.groupBy("id").count().filter("count > 1").isEmpty():
        hashed_df = texts.withColumn("block", xxhash64("id"))
    else:
        # Duplicate ids can cause skew, so hash the row position instead. That is nondeterministic, so materialize it.
        hashed_df = materialize(
            texts.withColumn("block", xxhash64(monotonically_increasing_id()))
        )
    return hashed_df.withColumn(
        "block",
        pmod("block", lit(_count_text_bytes(hashed_df) // BLOCK_TEXT_BYTES + 1)),
    )


def _score_in_blocks(
    texts: DataFrame, counts: CountFilter, smoothing: _Smoothing, schema: StructType
) -> DataFrame:
    def extract_texts(block: pa.Table) -> pa.Array:
        return block["text"].cast(pa.large_string()).fill_null("").combine_chunks()

    def extract_keys(block: pa.Table) -> np.ndarray:
        return np.unique(
            NgramBatch(
                extract_texts(block), smoothing.order, smoothing.shard_count
            ).keys,
            return_counts=True,
        )[0]

    def score_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
        key_counts = decode_lookup_results(block_results)
        return pa.table(
            smoothing.score(block["id"], extract_texts(block), lambda keys: key_counts),
            schema.names,
        )

    blocks = _assign_blocks(texts)
    lookup_results = lookup_counts_by_shard(blocks, extract_keys, counts)
    return (
        blocks.groupBy("block")
        .cogroup(lookup_results.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def score_documents(
    documents: DataFrame,
    model: NgramModel,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each text without truncation, returning one row per input row, including duplicates.

    Each row has the id, ``n_tokens``, ``n_known`` (tokens seen in training) and the model's ``train_tokens``.
    ``score`` is the text's log10 probability, and ``perplexity`` is its per-token perplexity, for filtering.
    ``base_score`` is the log10 probability from exact unigram counts smoothed by ``PSEUDOCOUNT``. Null texts are
    treated as empty. A model fitted on an empty corpus has only the unknown token, so every score is 0.
    """
    counts = model.counts
    totals = counts.exact_total, counts.quantised_total, counts.distinct_exact
    smoothing = _Smoothing(model.order, counts.shard_count, *totals)
    schema = StructType(
        [
            StructField(id_column, documents.schema[id_column].dataType),
            *StructType.fromDDL(_SCORE_SCHEMA),
        ]
    )
    texts = documents.select(id_column, make_valid_utf8(text_column)).toDF("id", "text")
    score_fn = (
        _score_by_broadcast if counts.size <= max_broadcast_bytes else _score_in_blocks
    )
    return score_fn(texts, counts, smoothing, schema)
