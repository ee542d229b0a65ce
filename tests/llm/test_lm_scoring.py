import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import run_sql
from tuneloom.llm import bloom_counts, jobs, lm_scoring

END_TOKEN = ""
# Enough bits per entry to avoid Bloom filter false positives on the small key sets in these tests.
COLLISION_FREE_BITS = 4096


def reference_tokenize(text):
    return [
        *re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode()),
        END_TOKEN,
    ]


def reference_ngrams(text, order):
    """Yield the n-grams ending at each token, shortest first."""
    tokens = [END_TOKEN, *reference_tokenize(text)]
    for end in range(2, len(tokens) + 1):
        yield [
            tuple(tokens[end - size : end]) for size in range(1, min(order, end) + 1)
        ]


def reference_scores(training_texts, texts, order):
    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in reference_ngrams(text, order)
        for ngram in ngrams
    )
    unigrams = [ngram for ngram in counts if len(ngram) == 1]

    def get_quantized_count(ngram):
        lower_bound = 1 << counts[ngram].bit_length() >> 1
        return lower_bound and (lower_bound + 2 * lower_bound - 1) / 2

    total = sum(map(counts.get, unigrams))
    quantized_total = sum(map(get_quantized_count, unigrams))
    smoothing_mass = 0.1 * (len(unigrams) + 1)
    for text in texts:
        num_known, base_score, score = 0, 0, 0
        for unigram, *higher_order_ngrams in reference_ngrams(text, order):
            probability = (get_quantized_count(unigram) + 0.1) / (
                quantized_total + smoothing_mass
            )
            for ngram in higher_order_ngrams:
                prior = (
                    lm_scoring.PRIOR_WEIGHT
                    + lm_scoring.PRIOR_SHARE * get_quantized_count(ngram[:-1])
                )
                probability = (get_quantized_count(ngram) + prior * probability) / (
                    get_quantized_count(ngram[:-1]) + prior
                )
            num_known += unigram in counts
            base_score += math.log10((counts[unigram] + 0.1) / (total + smoothing_mass))
            score += math.log10(probability)
        num_tokens = len(reference_tokenize(text))
        yield num_tokens, num_known, total, base_score, score, 10 ** (
            -score / num_tokens
        )


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 200) for seed in range(20)),
    generate_text(0, 200),
    " É é\xa0e \x1c",
]
SCORING_TEXTS = [
    *TRAINING_TEXTS,
    generate_text(0, 200).upper(),
    "never seen words",
    generate_text(50, 60_000),
]


@pytest.fixture(scope="module", params=[1, 3])
def model(request, spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm_scoring, "SHARD_TEXT_BYTES", 5_000)
        return lm_scoring.fit_ngram_model(
            create_documents_df(spark, TRAINING_TEXTS),
            order=request.param,
            bits_per_entry=COLLISION_FREE_BITS,
        )


@pytest.mark.parametrize("broadcast", [0, lm_scoring.MAX_BROADCAST_BYTES])
def test_scores_match_reference_with_and_without_broadcast(
    spark, model, monkeypatch, broadcast
):
    monkeypatch.setattr(lm_scoring, "BLOCK_TEXT_BYTES", 100_000)
    rows = [*enumerate(SCORING_TEXTS), (3, SCORING_TEXTS[3]), (None, SCORING_TEXTS[-2])]
    scored_df = lm_scoring.score_documents(
        with_conflicting_columns(create_df(spark, rows)),
        model,
        max_broadcast_bytes=broadcast,
    )
    doc_ids, texts = zip(*rows)
    expected = dict(zip(doc_ids, reference_scores(TRAINING_TEXTS, texts, model.order)))
    actual = scored_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [
        row.doc_id
        for row in actual
        if row[1:] != pytest.approx(expected[row.doc_id], rel=1e-9)
    ] == []
    assert ("Exchange" in get_executed_plan(scored_df)) == (not broadcast)


def test_non_broadcast_scoring_skips_materialization_for_unique_ids(
    spark, model, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "BLOCK_TEXT_BYTES", 5_000)
    monkeypatch.delattr(lm_scoring, "materialize")
    texts = SCORING_TEXTS[:-1]
    actual = collect_by_id(
        lm_scoring.score_documents(
            create_documents_df(spark, texts), model, max_broadcast_bytes=0
        )
    )
    expected = [
        pytest.approx(scores, rel=1e-9)
        for scores in reference_scores(TRAINING_TEXTS, texts, model.order)
    ]
    assert [actual[doc_id][1:] for doc_id in sorted(actual)] == expected


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 1 << 64, 200_000, np.uint64))
    counts = np.append(rng.zipf(2, len(keys) - 1), 1 << 40).astype(np.uint64)
    shard = bloom_counts.Shard.from_bytes(
        *bloom_counts.Shard.holding(keys, counts).to_bytes()
    )
    seen = shard.look_up(keys)
    unseen = shard.look_up(keys + np.uint64(2))
    level_errors = seen.levels - np.array([int(count).bit_length() for count in counts])
    assert (
        level_errors.min() == 0
        and np.mean(level_errors > 0) < 0.015
        and np.mean(unseen.levels > 0) < 0.015
    )
    assert np.array_equal(seen.exact, counts * (keys & 1)) and not unseen.exact.any()
    assert shard.cells.nbytes < 3 * len(keys)


@pytest.mark.parametrize("shard_count", [1, 3, 12_500_000])
def test_truncated_keys_preserve_only_shard_and_low_32_bits(shard_count):
    def get_shard_and_low_bits(keys):
        return [((key >> 32) * shard_count >> 32, key % 2**32) for key in keys]

    keys = [0, 2**64 - 1, *map(random.Random(0).getrandbits, [64] * 1000)]
    truncated_keys = bloom_counts.truncate_keys(
        np.array(keys, np.uint64), shard_count
    ).tolist()
    assert get_shard_and_low_bits(truncated_keys) == get_shard_and_low_bits(keys)
    assert len({key >> 32 for key in truncated_keys}) == len(
        {shard for shard, _ in get_shard_and_low_bits(keys)}
    )


def test_model_learns_word_order_and_is_independent_of_partitioning(spark):
    def generate_sentence(seed):
        rng = random.Random(seed)
        return " ".join(
            f"{prefix}{rng.randrange(5)}"
            for _ in range(10)
            for prefix in ["who", "does", "what"]
        )

    training_df = create_documents_df(spark, map(generate_sentence, range(300)))
    documents_df = create_documents_df(
        spark,
        [generate_sentence(-1), " ".join(reversed(generate_sentence(-1).split()))],
    )
    single_partition, multi_partition = (
        collect_by_id(
            lm_scoring.score_documents(
                documents_df,
                lm_scoring.fit_ngram_model(training_df.repartition(num_partitions)),
            )
        )
        for num_partitions in (1, 3)
    )
    assert single_partition == multi_partition
    assert single_partition[0].base_score == pytest.approx(
        single_partition[1].base_score
    )
    assert (
        single_partition[0].score
        > single_partition[0].base_score
        > single_partition[1].score
    )


def test_sample_scores_match_sql_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir
):
    actual = collect_by_id(jobs.language_model_scores(spark, sample_dir))
    expected = run_sql(sample_dir, jobs.UNIGRAM_SCORES_SQL).to_pylist()
    assert len(actual) == len(expected)
    assert all(
        actual[row["doc_id"]][:6] == pytest.approx(tuple(row.values()), rel=1e-12)
        for row in expected
    )
    assert (
        sum(row.score - row.base_score for row in actual.values() if row.held_out) > 0
    )


@pytest.mark.parametrize("broadcast", [-1, 0])
def test_model_trained_on_empty_input_scores_zero(spark, broadcast):
    empty_df = create_df(spark, [])
    model = lm_scoring.fit_ngram_model(empty_df)
    assert lm_scoring.score_documents(
        empty_df, model, max_broadcast_bytes=broadcast
    ).isEmpty()
    [row] = lm_scoring.score_documents(
        create_df(spark, [(1, "a b")]), model, max_broadcast_bytes=broadcast
    ).collect()
    assert row == (1, 3, 0, 0, 0, 0, 1)


def test_ngram_order_below_one_raises(spark):
    with pytest.raises(ValueError, match="order"):
        lm_scoring.fit_ngram_model(create_df(spark, []), order=0)
