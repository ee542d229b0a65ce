"""Evaluate the models on held-out data, computing metrics independently of those the jobs report."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    create_df,
    make_play,
    response,
    rows,
    run_sql,
    song,
    sql_rows,
    make_tags_body,
    values,
)
from tuneloom.models import tag_genres
from tuneloom.plans import learning, sql

BEFORE_CUTOFF_SQL = "(played_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00') IS NOT TRUE"


@pytest.fixture
def sample(workspace, sample_dir):
    workspace.data_dir = sample_dir
    return workspace


def test_genre_model_beats_majority_class_baseline_and_can_be_reloaded(spark, sample):
    predictions = rows(sample.run(learning.learn_artist_genres))
    labels_query = """
        SELECT artist_id, g.genre_id FROM artists JOIN {{fetch_artist_tags}} t ON artist = artist_name
        LEFT JOIN genres g USING (genre_id) WHERE t.genres <> ''
    """
    labels = dict(sql_rows(sample.data_dir, sql.expand_subqueries(labels_query)))
    splits = {
        a: "unlabelled" if label is None else "train" if a % 5 else "test"
        for a, label in labels.items()
    }
    assert [row[:2] for row in predictions] == sorted(splits.items())

    train_counts = Counter(
        labels[artist] for artist in labels if splits[artist] == "train"
    )
    majority_label = min(train_counts, key=lambda label: (-train_counts[label], label))
    test_rows = [
        (labels[artist], pred) for artist, split, pred in predictions if split == "test"
    ]
    accuracy, baseline = np.mean(
        [(label == pred, label == majority_label) for label, pred in test_rows], axis=0
    )
    assert accuracy >= baseline + 0.2
    assert {pred for _, _, pred in predictions} <= set(train_counts)
    assert sample.stored("genre_model_scores") == [
        pytest.approx((len(test_rows), accuracy, baseline))
    ]

    inference_df = create_df(
        spark, "genres STRING", [("Thrash;METAL",), ("thrash;metal",)]
    )
    reloaded_model = PipelineModel.load(f"{sample.output_dir}/genre_model")
    assert (
        len(
            set(
                values(
                    tag_genres.predict(reloaded_model, inference_df),
                    "predicted_genre_id",
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize(("label", "expected"), [(None, None), (7, 7)])
def test_genre_model_is_fit_on_training_rows_only(workspace, label, expected):
    workspace.given(
        genres=[(7, "metal", []), (8, "jazz", [])],
        artists=[(1, "Teacher", label), (5, "Held out", 8)],
        tag_responses=[
            response(1, "Teacher", make_tags_body("♫")),
            response(2, "Held out", make_tags_body("jazz")),
        ],
    )
    assert (
        values(workspace.run(learning.learn_artist_genres), "predicted_genre_id")
        == [expected] * 2
    )


def test_recommended_artists_are_unplayed_and_beat_popularity_baseline(sample):
    train, test = defaultdict(set), defaultdict(set)
    plays_query = f"SELECT DISTINCT user_name, artist_id, {BEFORE_CUTOFF_SQL} FROM listening_records JOIN songs USING (song_id)"
    for listener, artist, is_train in sql_rows(
        sample.data_dir, f"{plays_query} WHERE artist_id IS NOT NULL"
    ):
        (train if is_train else test)[listener].add(artist)
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    ranked_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )

    recommended = defaultdict(dict)
    for listener, rank, artist in rows(sample.run(learning.learn_unheard_artists)):
        recommended[listener][artist] = rank
    assert recommended.keys() == train.keys()
    for listener, ranks in recommended.items():
        assert list(ranks.values()) == list(range(1, 11))
        assert ranks.keys() <= listener_counts.keys() - train[listener]

    relevant = {
        listener: test[listener] - train[listener]
        for listener in train
        if test[listener] - train[listener]
    }
    popular = {
        listener: [
            artist for artist in ranked_artists if artist not in train[listener]
        ][:10]
        for listener in relevant
    }
    hit_rate, baseline = (
        np.mean(
            [
                not artists.isdisjoint(top_k[listener])
                for listener, artists in relevant.items()
            ]
        )
        for top_k in (recommended, popular)
    )
    assert hit_rate > baseline + 0.1
    assert sample.stored("artist_model_scores") == [
        pytest.approx((len(relevant), hit_rate, baseline))
    ]


def test_recommendations_are_limited_to_available_artists_and_ignore_holdout_plays(
    workspace,
):
    plays = [
        make_play("Ann", "a"),
        make_play("Bo", "b", None),
        make_play("Cy", "a"),
        make_play("Cy", "b"),
        make_play("Di", "c", "2025-04-01"),
    ]
    workspace.given(
        songs=[song("a", 1), song("b", 2), song("c", 3)], listening_records=plays
    )
    assert rows(workspace.run(learning.learn_unheard_artists)) == [
        ("Ann", 1, 2),
        ("Bo", 1, 1),
    ]


def test_artist_outside_listener_top_ten_affects_recommendations(workspace):
    def get_top_recommendation(eleventh_artist):
        plays = [("Ann", artist) for artist in range(10) for _ in range(5)] + [
            ("Ann", eleventh_artist)
        ]
        plays += [
            (f"fan{n}-{band}", artist)
            for n in range(4)
            for band in [20, 30]
            for artist in [band, band + 1]
        ]
        workspace.given(
            songs=[song(str(artist), artist) for artist in range(32)],
            listening_records=[
                make_play(listener, str(artist)) for listener, artist in plays
            ],
        )
        return rows(workspace.run(learning.learn_unheard_artists, size=1))[0]

    assert [get_top_recommendation(20), get_top_recommendation(30)] == [
        ("Ann", 1, 21),
        ("Ann", 1, 31),
    ]


def test_skip_model_beats_global_skip_rate_baseline(sample):
    predictions = rows(sample.run(learning.learn_skip_risk))
    plays_query = f"SELECT user_name, song_id, skipped, {BEFORE_CUTOFF_SQL} FROM listening_records"
    plays = sql_rows(
        sample.data_dir,
        f"{plays_query} WHERE played_at IS NOT NULL AND skipped IS NOT NULL",
    )
    test_rows = [
        ((listener, song_id), skipped)
        for listener, song_id, skipped, is_train in plays
        if not is_train
    ]
    counts = Counter(pair for pair, _ in test_rows)
    skips = Counter(pair for pair, skipped in test_rows if skipped)
    assert [row[:4] for row in predictions] == sorted(
        (*pair, counts[pair], skips[pair]) for pair in counts
    )

    skip_probs = {row[:2]: row[4] for row in predictions}
    base_rate = np.mean([skipped for _, _, skipped, is_train in plays if is_train])
    brier_score, baseline = np.mean(
        [((y - skip_probs[pair]) ** 2, (y - base_rate) ** 2) for pair, y in test_rows],
        axis=0,
    )
    assert all(0 <= prob <= 1 for prob in skip_probs.values())
    assert brier_score <= 0.9 * baseline
    assert sample.stored("skip_model_scores") == [
        pytest.approx((len(test_rows), brier_score, baseline))
    ]


@pytest.mark.parametrize(
    ("training", "expected"), [([], 0.5), ([True, False, False, False, None], 0.25)]
)
def test_cold_start_falls_back_to_global_skip_rate(workspace, training, expected):
    plays = [make_play("Ann", "a", skipped=skipped) for skipped in training] + [
        make_play("New", "new", "2025-04-01", True)
    ]
    workspace.given(listening_records=plays)
    assert rows(workspace.run(learning.learn_skip_risk)) == [
        ("New", "new", 1, 1, expected)
    ]


def test_clustering_is_deterministic_with_low_within_cluster_variance(sample):
    assignments = rows(sample.run(learning.cluster_listeners))
    assert rows(sample.run(learning.cluster_listeners)) == assignments

    plays_query = "SELECT user_name, genre_id FROM listening_records JOIN {{song_genres}} USING (song_id)"
    plays = run_sql(
        sample.data_dir,
        sql.expand_subqueries(plays_query + " WHERE genre_name IS NOT NULL"),
    ).to_pandas()
    counts = plays.value_counts().unstack(fill_value=0)
    assert {listener: total for listener, total, _ in assignments} == counts.sum(
        axis=1
    ).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    by_cluster = profiles.groupby(
        {listener: cluster for listener, _, cluster in assignments}
    )
    within_cluster_sse = (
        np.square(profiles - by_cluster.transform("mean")).to_numpy().sum()
    )
    assert (
        within_cluster_sse
        <= 0.65 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )
    assert set(by_cluster.groups) <= set(range(8))
    centroids = {
        row[:2]: row[2]
        for row in sample.stored(
            "taste_clusters", "cluster_id", "genre_id", "mean_share"
        )
    }
    assert all(
        centroids[key] == pytest.approx(share)
        for key, share in by_cluster.mean().stack().items()
    )


def test_identical_profiles_share_a_cluster_with_few_listeners(workspace):
    workspace.given(
        genres=[
            (1, "pop", []),
            (9, "rock", []),
            *((10 + number, "unplayed", []) for number in range(10_000)),
        ],
        artists=[(1, "Pop", 1), (2, "Rock", 9), (3, "Lost", 5)],
        songs=[song("p", 1), song("r", 2), song("x", 3)],
        listening_records=[
            make_play("Ann", "p"),
            make_play("Bo", "p"),
            make_play("Bo", "p"),
            make_play("Cy", "r"),
            make_play("Di", "x"),
        ],
    )
    clusters = dict(
        rows(workspace.run(learning.cluster_listeners), "user_name", "cluster_id")
    )
    assert (
        clusters.keys() == {"Ann", "Bo", "Cy"}
        and clusters["Ann"] == clusters["Bo"] != clusters["Cy"]
    )
