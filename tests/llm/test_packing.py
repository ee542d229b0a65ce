import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    get_executed_plan,
    generate_text,
)
from tuneloom.llm import jobs, packing


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.tokenizer_path(jobs.PACKING_TOKENIZER))


def group_pieces(pieces, group_col, order_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_col]):
        groups[piece[group_col]].append(piece)
    return groups


def assert_contiguous(pieces, offset_col):
    assert [piece[offset_col] for piece in pieces] == [
        0,
        *np.cumsum([piece["length"] for piece in pieces])[:-1],
    ]


def assert_packed(pieces, texts, tokenizer):
    """Assert that every token belongs to exactly one piece and that each sequence's pieces are contiguous."""
    by_document = group_pieces(pieces, "doc_id", "start")
    assert set(by_document) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        assert_contiguous(by_document[doc_id], "start")
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[piece.start :][: piece.length]),
            )
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        assert_contiguous(sequence, "offset")
        assert sum(piece.length for piece in sequence) <= 1024


def test_size_class_determines_documents_per_sequence():
    bins = packing.HarmonicBins(capacity=12, classes=4, max_gap=12)
    placements = [
        piece[2:] for length in [5, 4, 7, 6, 4, 5, 4, 4] for piece in bins.place(length)
    ]
    assert placements == [
        (2, 0, 0),
        (3, 1, 0),
        (1, 2, 0),
        (2, 0, 5),
        (3, 1, 4),
        (2, 3, 0),
        (3, 1, 8),
        (3, 4, 0),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(strategies.lists(strategies.integers(11, 120), max_size=80))
def test_unsplit_documents_match_standard_harmonic_bin_packing(lengths):
    expected = []
    for size_class in range(1, 12):
        members = [
            i
            for i, length in enumerate(lengths)
            if 120 / (size_class + 1) < length <= 120 / size_class
        ]
        expected += [
            members[start : start + size_class]
            for start in range(0, len(members), size_class)
        ]
    bins = packing.HarmonicBins(capacity=120, classes=12, max_gap=120)
    sequences = defaultdict(list)
    for doc_id, length in enumerate(lengths):
        [(_, _, _, sequence, _)] = bins.place(length)
        sequences[sequence].append(doc_id)
    assert sorted(sequences.values()) == sorted(expected)


def test_splits_document_when_unused_slot_space_exceeds_max_gap():
    pieces = packing.HarmonicBins(1024, 12, 16).place(1024 + 900)
    assert [(length, size_class) for _, length, size_class, _, _ in pieces] == [
        (1024, 1),
        (512, 2),
        (341, 3),
        (47, 12),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    lengths=strategies.lists(strategies.integers(1, 300), max_size=80),
    capacity=strategies.integers(1, 128),
    classes=strategies.integers(1, 12),
    max_gap=strategies.integers(0, 20),
)
def test_at_most_one_incomplete_sequence_per_size_class(
    lengths, capacity, classes, max_gap
):
    bins = packing.HarmonicBins(capacity, classes, max_gap)
    sequences = defaultdict(list)
    for length in lengths:
        for _, size, size_class, sequence, offset in bins.place(length):
            assert (
                offset == sum(sequences[size_class, sequence])
                and 0 < size <= capacity - offset
            )
            assert (
                size_class == classes
                or capacity // size == size_class
                and capacity // size_class - size <= max_gap
            )
            sequences[size_class, sequence].append(size)
    assert sum(map(sum, sequences.values())) == sum(lengths)
    incomplete = [
        k
        for (k, _), sizes in sequences.items()
        if (len(sizes) < k if k < classes else sum(sizes) < capacity)
    ]
    assert len(incomplete) == len(set(incomplete))


def test_sample_documents_are_packed_tightly_without_a_shuffle(
    spark, sample_dir, sample_documents, library
):
    layout_df = jobs.packing_layout(spark, sample_dir)
    pieces = layout_df.collect()
    assert_packed(
        pieces, {row["doc_id"]: row["text"] for row in sample_documents}, library
    )
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
    assert "Exchange" not in get_executed_plan(layout_df)


def test_packs_edge_case_and_long_texts_across_partitions(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 250_000),
        "a<|endoftext|>b",
        " a" * 1023,
        " a" * 1024,
    ]
    coalesced_df = jobs.pack_corpus(
        create_documents_df(spark, texts).repartition(3)
    ).coalesce(1)
    assert_packed(coalesced_df.collect(), dict(enumerate(texts)), library)


def test_packing_is_independent_of_row_order_within_a_partition(spark):
    documents_df = create_documents_df(
        spark, [generate_text(n, 20 * n) for n in range(30)]
    ).coalesce(1)
    assert (
        jobs.pack_corpus(documents_df).collect()
        == jobs.pack_corpus(documents_df.sortWithinPartitions(desc("doc_id"))).collect()
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces = jobs.pack_corpus(create_df(spark, [(None, "a")] * 2).coalesce(1)).collect()
    assert [(piece.doc_id, piece.length, piece.offset) for piece in pieces] == [
        (None, 2, 0),
        (None, 2, 2),
    ]
    assert jobs.pack_corpus(create_df(spark, [])).count() == 0


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces_df = jobs.pack_corpus(
        create_documents_df(spark, [" a" * 511, " a a", " a"]).coalesce(1)
    )
    padded, unpadded = (
        packing.assemble_sequences(pieces_df, pad_id=7).orderBy("n_tokens").collect()
    )
    assert np.frombuffer(unpadded.token_ids, "<u4").tolist() == [257] * 511 + [0]
    assert (
        np.frombuffer(padded.token_ids, "<u4").tolist()
        == [257, 257, 0, 257, 0] + [7] * 1019
    )
    assert padded.piece_offsets == [0, 3]
