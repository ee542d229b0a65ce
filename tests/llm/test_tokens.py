import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    get_executed_plan,
    generate_text,
)
from tuneloom.llm import jobs
from tuneloom.llm.pair_merging import TOMBSTONE, MAX_VECTORIZED_LENGTH, MergeTable
from tuneloom.llm.token_counts import count_tokens, load_token_counter
from tuneloom.llm.token_ids import TextEncoder

FRAGMENTS = [
    *" ▁\n\r\t\u00a0\u3000'=-.1aé😀",
    "  ",
    "the",
    "ing",
    "日本",
    "'s",
    "'ll",
    "'r",
    "<s>",
    "<|endoftext|>",
]
TEXTS = strategies.lists(
    strategies.lists(
        strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3), max_size=25
    ).map("".join),
    max_size=6,
)
LONG_TEXTS = [
    " " * 50_001,
    "a" * 50_001,
    "=" * MAX_VECTORIZED_LENGTH + " " + "=" * (MAX_VECTORIZED_LENGTH + 1),
    generate_text(1, 5_000).replace(" ", ""),
    generate_text(2, 400_000),
]


@pytest.fixture(scope="module")
def model_path():
    return jobs.tokenizer_path(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counters(model_path):
    return load_token_counter(model_path), SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def encoders():
    path = jobs.tokenizer_path(jobs.PACKING_TOKENIZER)
    return TextEncoder(path), Tokenizer.from_file(path)


def assert_same_ids(encoder, reference, texts):
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_merges_leftmost_lowest_rank_pair_first_in_each_sequence():
    merge_table = MergeTable([(1, 1, 11, 1), (1, 2, 12, 0), (11, 12, 99, 2)])
    tokens = merge_table.merge(np.array([1, 1, 1, 1, 1, 1, 2, 2]), np.array([3, 4, 1]))
    assert tokens.tolist() == [11, TOMBSTONE, 1, 99, TOMBSTONE, TOMBSTONE, TOMBSTONE, 2]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_token_counts_match_sentencepiece(counters, texts):
    counter, reference = counters
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        len(reference.encode(text)) for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_token_ids_match_huggingface(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_token_ids_match_huggingface_for_long_runs_and_diverse_unicode(encoders):
    code_points = [
        *range(0x3100),
        *random.Random(0).sample(range(0xE000, 0x33000), 8_000),
    ]
    assert_same_ids(
        *encoders,
        [
            *LONG_TEXTS[:-1],
            "".join(f"a{c}1{c} {c}{c}!\n\n{c}" for c in map(chr, code_points)),
        ],
    )


def test_unsupported_tokenizers_fall_back_to_huggingface():
    path = jobs.tokenizer_path("word_bpe_49k.json")
    assert_same_ids(TextEncoder(path), Tokenizer.from_file(path), ["Hello,  World", ""])


def test_counts_edge_case_and_long_texts_without_truncation(
    spark, model_path, counters
):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, "a " * 4095 + "a", "a " * 4096 + "a"]
    actual = collect_by_id(count_tokens(create_documents_df(spark, texts), model_path))
    for doc_id, text in enumerate(texts):
        token_count = len(counters[1].encode(text or ""))
        assert actual[doc_id][1:] == (
            len((text or "").encode()),
            token_count,
            token_count > 4096,
        )
    assert [actual[len(texts) - offset].n_tokens for offset in [2, 1]] == [4096, 4097]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, model_path):
    assert (
        count_tokens(create_df(spark, [(None, "a")] * 2), model_path).collect()
        == [(None, 1, 1, False)] * 2
    )
    assert count_tokens(create_df(spark, []), model_path).count() == 0


def test_invalid_utf8_counts_as_the_replacement_character(spark, model_path, counters):
    # The 0xFF byte is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(malformed_df, model_path).first().n_tokens == len(
        counters[1].encode("a\ufffdb")
    )


def test_sample_documents_are_counted_without_a_shuffle(
    spark, sample_dir, sample_documents, counters
):
    counts_df = jobs.document_token_counts(spark, sample_dir)
    expected = {
        row["doc_id"]: len(counters[1].encode(row["text"] or ""))
        for row in sample_documents
    }
    assert {row.doc_id: row.n_tokens for row in counts_df.collect()} == expected
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("merge_and_count") == 1
    )
