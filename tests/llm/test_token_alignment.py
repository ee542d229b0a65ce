import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tuneloom.llm import jobs, token_alignment
from tuneloom.llm.token_bytes import load_tokenizer

TOKENIZER_PATHS = [jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER]
METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
ALIGNMENT_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|> b <s></s><unk> <0x41>",
    "the space ▁ mark is not spelled back",
    "it's  we'll \n\n\n  x   ",
    "er" * 300 + " and " + "er" * 100,
    "=" * 999 + "-" * 1500,
    "\U000e0100\U0010ffff ﬁ",
]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(jobs.tokenizer_path(TOKENIZER_PATHS[0]))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=jobs.tokenizer_path(TOKENIZER_PATHS[1])
    )


def groups_by_hand(text):
    tokenizer_a, tokenizer_b = libraries()
    if not text or "▁" in text:
        return []
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    a_ends = list(accumulate(len(tokenizer_a.id_to_token(token)) for token in a_ids))
    pieces = [
        (
            "?"
            if tokenizer_b.is_byte(token)
            else tokenizer_b.id_to_piece(token).replace("▁", " ")
        )
        for token in b_ids
    ]
    b_ends = list(accumulate(len(piece.encode()) for piece in pieces))
    assert a_ends[-1] == b_ends[-1] == len(f" {text}".encode())
    shared_boundaries = sorted(set(a_ends) & set(b_ends))
    groups = [([], []) for _ in shared_boundaries]
    for side, (ids, ends) in enumerate([(a_ids, a_ends), (b_ids, b_ends)]):
        for token, group_idx in zip(ids, np.searchsorted(shared_boundaries, ends)):
            groups[group_idx][side].append(token)
    return groups


def reference_alignment(texts):
    """Return the ``METRIC_COLUMNS`` values for each text and the document frequency of each linked token ID pair."""
    groups_by_text = list(map(groups_by_hand, texts))
    links_by_text = [
        Counter(pair for a_ids, b_ids in groups for pair in product(a_ids, b_ids))
        for groups in groups_by_text
    ]
    doc_counts = Counter(pair for links in links_by_text for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                link_count
                for pair, link_count in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(link_count * doc_counts[pair] for pair, link_count in links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for groups, links in zip(groups_by_text, links_by_text)
    ]
    return rows, doc_counts


@pytest.fixture(scope="module")
def tokenizers():
    return token_alignment.TokenizerPair(
        *(load_tokenizer(jobs.tokenizer_path(name)) for name in TOKENIZER_PATHS)
    )


@pytest.fixture(scope="module")
def corpus(spark, tokenizers):
    texts = [
        *ALIGNMENT_EDGE_CASES,
        *(generate_text(seed, 40) for seed in range(20)),
        generate_text(0, 40),
        generate_text(99, 30_000),
    ]
    doc_ids = [None, *range(1, len(texts) - 1), 1]
    documents_df = with_conflicting_columns(
        create_df(spark, zip(doc_ids, texts))
    ).repartition(2)
    expected, doc_counts = reference_alignment(texts)
    aligned_df = token_alignment.align_documents(documents_df, tokenizers)
    id_pairs_df = token_alignment.count_id_pairs(aligned_df)
    return (
        aligned_df,
        id_pairs_df,
        Counter((doc_id, *row) for doc_id, row in zip(doc_ids, expected)),
        doc_counts,
    )


def test_pairs_are_counted_once_per_document(corpus):
    _, id_pairs_df, _, doc_counts = corpus
    assert {
        (row.a_id, row.b_id): row.documents for row in id_pairs_df.collect()
    } == doc_counts


@pytest.mark.parametrize("broadcast", [0, 100, 10**6])
def test_alignments_match_reference_regardless_of_broadcast_limit(corpus, broadcast):
    aligned_df, id_pairs_df, expected, doc_counts = corpus
    scored_df = token_alignment.score_links(
        aligned_df, id_pairs_df, max_broadcast_pairs=broadcast
    )
    assert (
        Counter(map(tuple, scored_df.select("doc_id", *METRIC_COLUMNS).collect()))
        == expected
    )
    assert ("LeftAnti" in get_executed_plan(scored_df)) == (broadcast < len(doc_counts))


def test_job_hashes_alignment_groups_of_sample_documents(
    spark, sample_dir, sample_documents
):
    actual = collect_by_id(jobs.tokenizer_alignments(spark, sample_dir))
    expected, _ = reference_alignment([row["text"] for row in sample_documents])
    for document, (*metrics, groups) in zip(sample_documents, expected, strict=True):
        assert actual[document["doc_id"]][1:] == (
            *metrics,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )


def test_boundary_merge_emits_each_link_once():
    a_ends, b_ends = [2, 4, 6, 7, 9], [3, 6, 7, 8, 9]
    merged = token_alignment.merge_token_boundaries(
        np.array(a_ends + b_ends), np.array([[0, 4, 5], [5, 8, 10]])
    )
    runs = zip(merged.run_firsts.T, merged.run_lasts.T + 1)
    links = sorted(
        (a, b - 5)
        for starts, ends in runs
        for a, b in product(*map(range, starts, ends))
    )
    assert links == [*product(range(3), range(2)), (3, 2), (4, 3), (4, 4)]
    assert np.flatnonzero(merged.closes_group).tolist() == [2, 3, 4, 6, 7, 9]


@pytest.mark.parametrize("listed_links", [1, token_alignment.MAX_LISTED_LINKS])
def test_per_token_and_per_id_linking_match_reference_on_random_texts(
    tokenizers, monkeypatch, listed_links
):
    monkeypatch.setattr(token_alignment, "MAX_LISTED_LINKS", listed_links)
    rng = random.Random(listed_links)
    fragments = [*"ab e'1.\n\té日☕𝄞", "  ", "'ll", "tion", "aaaaaaa", "…"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    alignment = token_alignment.Alignment(
        tokenizers, pa.array(texts, pa.large_string())
    )
    *pairs, link_counts, pairs_per_text = alignment.pair_links()
    pair_keys = zip(np.repeat(range(len(texts)), pairs_per_text), *pairs)
    expected = Counter(
        (i, *pair)
        for i, text in enumerate(texts)
        for group in groups_by_hand(text)
        for pair in product(*group)
    )
    assert dict(zip(pair_keys, link_counts)) == expected
    assert alignment.written_groups().to_pylist() == [
        row[-1] for row in reference_alignment(texts)[0]
    ]


def test_counts_billion_link_group_without_materializing_links(tokenizers):
    misaligned_text = "er" * 50_000
    largest_group = max(
        groups_by_hand(misaligned_text), key=lambda group: len(group[0])
    )
    link_counts = (
        token_alignment.Alignment(
            tokenizers, pa.array([misaligned_text], pa.large_string())
        )
        .pair_links()
        .links
    )
    assert (
        link_counts.sum() >= len(largest_group[0]) * len(largest_group[1]) > 10**9
        and len(link_counts) < 20
    )


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_input_without_tokens_produces_no_pairs(spark, tokenizers, texts):
    aligned_df = token_alignment.align_documents(
        create_df(spark, enumerate(texts)), tokenizers
    )
    id_pairs_df = token_alignment.count_id_pairs(aligned_df)
    scored_df = token_alignment.score_links(aligned_df, id_pairs_df).select(
        *METRIC_COLUMNS
    )
    assert id_pairs_df.isEmpty() and scored_df.collect() == [
        (0, 0, 0, 0, 0, 0, "")
    ] * len(texts)


def test_rejects_tokenizer_that_drops_whitespace():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(jobs.tokenizer_path("word_bpe_49k.json"))
