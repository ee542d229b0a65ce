import logging

import numpy as np
import pytest

from tests.llm.support import create_df, with_conflicting_columns
from tuneloom.llm import jobs
from tuneloom.llm.permutation_index import build_index, search

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[ids == query_id], axis=1)
        nearest = [idx for idx in np.lexsort((ids, distances)) if ids[idx] != query_id][
            :k
        ]
        for rank, idx in enumerate(nearest, start=1):
            yield query_id, rank, ids[idx], pytest.approx(distances[idx], rel=1e-14)


def recall(actual, expected):
    pairs = {(row.query_id, row.vec_id) for row in actual}
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, tables_dir, scale):
    data_dir = str(tables_dir / scale)
    vectors = dict(
        jobs.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    actual = sorted(jobs.nearest_neighbours(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 11)
    ]
    assert recall(actual, brute_force_neighbours(vectors, query_ids)) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[row.query_id], vectors[row.vec_id]))
        )


def test_footrule_shortlist_maintains_recall_on_large_posting_lists(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(20_000, 24)).tolist())
    )
    df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_index(df, pivot_count=128)
    actual = search(
        index, df.filter("vec_id < 40"), probes=24, rerank_share=0.15
    ).collect()
    assert recall(actual, brute_force_neighbours(vectors, range(40))) >= 0.9


def test_shards_hot_vector_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(1).normal(size=(600, 6)).tolist()
    vectors = {n: points[0 if n % 3 == 0 else n] for n in range(600)}
    df = with_conflicting_columns(create_df(spark, vectors.items(), VECTOR_SCHEMA))
    index = build_index(df, pivot_count=8, shard_rows=40)
    assert (
        index.postings.groupBy("pivot", "shard")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 80
    )
    actual = search(
        index, df.filter("vec_id < 30"), rerank_share=1.0, block_rows=10
    ).collect()
    assert sorted(map(tuple, actual)) == list(
        brute_force_neighbours(vectors, range(30))
    )


def test_maintains_recall_when_a_third_of_vectors_are_near_duplicates(spark):
    points = np.random.default_rng(2).normal(size=(3_000, 32))
    points[::3] = points[0] + 1e-3 * points[::3]
    vectors = dict(enumerate(points.tolist()))
    df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_index(df)
    assert (
        index.postings.groupBy("pivot", "shard")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 128
    )
    actual = search(index, df.filter("vec_id < 60 AND vec_id % 3 = 0")).collect()
    assert recall(actual, brute_force_neighbours(vectors, range(0, 60, 3))) >= 0.99


def test_clustered_vectors_reach_target_recall_with_lower_probe_ratio_than_high_dim_noise(
    spark, caplog
):
    rng = np.random.default_rng(3)
    high_dim = rng.normal(size=(8_000, 384))
    clustered = rng.normal(size=(100, 64)).repeat(80, axis=0) + 0.3 * rng.normal(
        size=(8_000, 64)
    )
    vector_sets = [
        dict(enumerate(high_dim.tolist())),
        dict(enumerate(clustered.tolist(), start=8_000)),
    ]
    df = create_df(spark, (vector_sets[0] | vector_sets[1]).items(), VECTOR_SCHEMA)
    with caplog.at_level(logging.INFO, "tuneloom.llm"):
        actual = search(
            build_index(df), df.filter("vec_id % 100 = 0"), trial_queries=30
        ).collect()
    for vectors in vector_sets:
        assert (
            recall(actual, brute_force_neighbours(vectors, list(vectors)[::100])) >= 0.9
        )
    high_dim_probe_ratio, clustered_probe_ratio = (
        record.args[0] / record.args[1] for record in caplog.records
    )
    assert clustered_probe_ratio < 0.03 < high_dim_probe_ratio


def test_ignores_invalid_vectors(spark):
    valid = {-100: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, -1.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = create_df(
        spark,
        [
            *valid.items(),
            *valid.items(),
            (None, [1.0, 1.0]),
            *enumerate(invalid, start=10),
        ],
        VECTOR_SCHEMA,
    )
    assert sorted(map(tuple, search(build_index(df), df).collect())) == list(
        brute_force_neighbours(valid, valid)
    )


@pytest.mark.parametrize(
    "indexed, asked",
    [([], []), ([], [(0, [1.0])]), ([(0, [1.0])], []), ([(0, [1.0])],) * 2],
)
def test_returns_no_rows_without_candidates_or_queries(spark, indexed, asked):
    assert (
        search(
            build_index(create_df(spark, indexed, VECTOR_SCHEMA)),
            create_df(spark, asked, VECTOR_SCHEMA),
        ).count()
        == 0
    )
