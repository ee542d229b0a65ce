"""Validate estimates against exact counts, and similarity search against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import create_df, rows
from tuneloom.operators import similarity
from tuneloom.plans import sql

PROFILE_SCHEMA = "user_name STRING, artist_id BIGINT, listen_count BIGINT"


def assert_heavy_hitters_within_bounds(heavy_hitters, exact_counts, min_share):
    totals = Counter()
    for (bucket, _), plays in exact_counts.items():
        totals[bucket] += plays
    required_keys = {
        key
        for key, plays in exact_counts.items()
        if plays >= min_share * totals[key[0]]
    }
    assert required_keys and required_keys <= {
        (bucket, song_id) for bucket, song_id, _, _ in heavy_hitters
    }
    for bucket, song_id, estimate, bucket_plays in heavy_hitters:
        assert bucket_plays == totals[bucket]
        assert (
            exact_counts[bucket, song_id]
            >= min_share / 2 * bucket_plays
            >= abs(estimate - exact_counts[bucket, song_id])
        )


def assert_high_recall_no_false_positives(actual, expected):
    assert expected and len(set(actual)) == len(actual) and set(actual) <= set(expected)
    assert len(expected) - len(actual) <= max(0.05 * len(expected), 1)


@pytest.mark.parametrize(
    ("threshold", "min_artists"), [(0.4, 10), (0.2, 1), (2 / 3, 3), (1.0, 1)]
)
def test_finds_similar_listeners_across_tiles(
    spark, monkeypatch, threshold, min_artists
):
    monkeypatch.setattr(similarity, "TILE_SIZE", 7)
    rng = random.Random(4)
    user_artists = {
        f"fan{i}": {0, *rng.sample(range(24), rng.randint(0, 18))} for i in range(150)
    }
    user_artists |= {
        "": set(range(12)),
        "Fan0": set(range(12)),
        "omnivore": set(range(500)),
    }
    profiles_df = create_df(
        spark,
        PROFILE_SCHEMA,
        [
            (name, artist, 1)
            for name, artists in user_artists.items()
            for artist in artists
        ],
    )

    eligible_users = sorted(
        name for name, artists in user_artists.items() if len(artists) >= min_artists
    )
    overlaps = [
        (a, b, user_artists[a] & user_artists[b], user_artists[a] | user_artists[b])
        for a, b in combinations(eligible_users, 2)
    ]
    jaccard_pairs = [
        (a, b, len(intersection), len(intersection) / len(union))
        for a, b, intersection, union in overlaps
    ]
    expected = [pair for pair in jaccard_pairs if pair[3] >= threshold]
    assert_high_recall_no_false_positives(
        rows(similarity.find_similar_listeners(profiles_df, threshold, min_artists)),
        expected,
    )


def test_artist_shared_by_all_listeners_yields_few_candidate_pairs(spark):
    listens = [
        (f"fan{n}", artist, 1)
        for n in range(1, 300)
        for artist in [0, *range(10 * n, 10 * n + 9)]
    ]
    assert (
        similarity.candidate_pairs(
            create_df(spark, PROFILE_SCHEMA, listens), 0.4, 10
        ).count()
        < 0.01 * 299 * 298 / 2
    )
