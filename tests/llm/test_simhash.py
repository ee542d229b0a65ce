import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings
from tuneloom.llm import jobs, simhash
from tuneloom.operators.graphs import connected_components


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def brute_force_components(fingerprints, radius=3):
    """Map each key to the smallest key in its connected component, using all-pairs Hamming distances."""
    keys = sorted(fingerprints)
    bits = np.array([fingerprints[key] % 2**64 for key in keys], np.uint64)
    adjacency, labels = np.bitwise_count(bits[:, None] ^ bits) <= radius, np.arange(
        len(keys)
    )
    while (
        (new_labels := np.where(adjacency, labels, len(keys)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return {key: keys[label] for key, label in zip(keys, labels)}


def assert_groups(groups_df, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = {
        key: (key, f"{fingerprints[key]:016x}", root)
        for key, root in brute_force_components(fingerprints).items()
    }
    assert collect_by_id(groups_df) == expected


def test_sample_documents_match_brute_force(spark, sample_dir, sample_documents):
    assert_groups(
        jobs.simhash_components(spark, sample_dir),
        {row["doc_id"]: row["text"] for row in sample_documents},
    )


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\x0bB",
        "É x y",
        "é x y",
        "a b c d",
        "x " * 50,
        "a\x1cb",
        long_text,
        long_text + " more",
    ]
    assert_groups(
        simhash.near_duplicate_groups(create_documents_df(spark, texts)),
        dict(enumerate(texts)),
    )


@pytest.mark.parametrize(
    "bits, radius",
    [(-1, 3), (-1, 2), (-1, 0), (0b1011_0010_0001, 3), (0b1111 << 40, 3)],
)
def test_masks_cover_all_bit_flips_within_hamming_radius(spark, bits, radius):
    [masks] = (
        spark.range(1)
        .select(simhash.covering_masks(lit(bits).cast("long"), radius))
        .first()
    )
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        mask and not mask & ~bits for mask in masks
    )
    for positions in combinations(range(64), radius):
        assert any(
            not mask & sum(1 << position for position in positions) for mask in masks
        )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(63)
    variable_bits = rng.sample(range(63), 26)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 7)))
        for _ in range(500)
    }
    chain = {-1 << 3 * step for step in range(22)}
    fingerprints = cluster | chain | {rng.getrandbits(63) for _ in range(50)}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "997"}):
        edges_df = simhash.link_fingerprints(
            create_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
            3,
            12,
        )
        roots = dict(connected_components(edges_df).collect())
    expected = brute_force_components({value: value for value in fingerprints})
    assert {value: roots.get(value, value) for value in fingerprints} == expected
    assert 60 < len(set(expected.values())) < 400


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3_000)
    rows = [
        (5, long_text),
        (3, long_text + " x"),
        (None, long_text),
        (7, "twice"),
        (7, "twice"),
        (7, "TWICE"),
        (7, "own words"),
    ]
    rows += [(None, "no id"), (None, "no id"), (8, None), (9, "")]
    documents_df = with_conflicting_columns(create_df(spark, rows)).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    actual = [
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_df.collect()
    ]
    assert len(actual) == 5 and set(actual) == {
        rows[1],
        (7, "twice"),
        (7, "own words"),
        (None, "no id"),
        (8, None),
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, "same"), (4, "same"), (4, "same"), (None, "alone")]
    actual = (
        simhash.near_duplicate_groups(create_df(spark, rows))
        .orderBy("component_id", "doc_id")
        .collect()
    )
    assert [(row.doc_id, row.component_id) for row in actual] == [
        (None, None),
        (None, 4),
        (4, 4),
        (4, 4),
    ]
    assert simhash.drop_near_duplicates(create_df(spark, [])).count() == 0
