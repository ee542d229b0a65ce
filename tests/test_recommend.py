"""Test the feature and recommendation jobs against hand-computed results for fifteen plays."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    make_play,
    rows,
    song,
    stopping_at,
    values,
)
from tuneloom import schemas
from tuneloom.plans import features, publishing, recommend, requests

# Plays per listener as (song ID, hour, optional skipped flag). s99 is not in the catalog.
PLAYS = {
    "u1": [
        ("s1", 9),
        ("s1", 10),
        ("s2", 17, None),
        ("s2", 18),
        ("s3", 23),
        ("s5", 12, True),
        ("s6", 0),
        ("s99", 1),
    ],
    "u2": [("s1", 0, True), ("s3", 2), ("s5", 20), ("s4", 3), ("s4", 4), ("s4", 19)],
    "u3": [("s3", 11)],
}

# Maps song ID to (artist_id, popularity, is_listened_before).
SONGS = {
    "s1": (1, 80, True),
    "s2": (1, 40, True),
    "s3": (2, 20, True),
    "s4": (3, 60, True),
    "s5": (2, 10, True),
    "s6": (4, 90, True),
    "s7": (1, None, False),
    "s8": (4, 30, False),
}


def make_listener_plays(listener, user_name=None, loaded_at="2025-06-01"):
    return [
        make_play(
            user_name or listener,
            song_id,
            f"2025-01-01T{hour:02}:00",
            *skipped,
            loaded_at=loaded_at,
        )
        for song_id, hour, *skipped in PLAYS[listener]
    ]


@pytest.fixture
def group(workspace):
    workspace.given(
        listening_records=[
            row for listener in PLAYS for row in make_listener_plays(listener)
        ],
        songs=[
            song(song_id, artist_id, listened, popularity=popularity)
            for song_id, (artist_id, popularity, listened) in SONGS.items()
        ],
        artists=[(1, "One", 14), (2, "Two", 14), (3, "Three", 14), (4, "Four", 1)],
        genres=[(1, "pop", []), (14, "alternative", [])],
    )
    return workspace


def test_build_features_matches_expected_values(group):
    features_df = group.run(features.build_features)
    expected = [
        ("s1", 1 / 3, 1 / 3, 0, 2 / 3, 1, 0, None),
        ("s2", 0, 1 / 2, 1 / 2, 0, 1, 0, None),
        ("s3", 0, 1 / 3, 1 / 3, 1 / 3, 1 / 3, 1 / 2, 1),
        ("s4", 0, 0, 1 / 3, 2 / 3, None, 1, None),
        ("s5", 1 / 2, 1 / 2, 1 / 2, 0, 1 / 3, 1 / 2, 1),
        ("s6", 0, 0, 0, 1, 0, None, None),
        ("s7", None, None, None, None, 1, 0, None),
        ("s8", None, None, None, None, 0, None, None),
    ]
    assert rows(features_df, "song_id", *features_df.columns[-7:]) == [
        pytest.approx(row) for row in expected
    ]


def test_missing_listener_scores_are_imputed_with_median_or_zero(group):
    medians_df = group.run(recommend.genre_score_medians).filter("genre <> '*'")
    assert rows(medians_df) == [
        ("alternative", 4, 1, 0.25, 1, 50),
        ("pop", 1, 0, 0, 0, 90),
    ]
    scores = rows(
        group.run(recommend.score_songs),
        "song_id",
        "morning_score",
        "afternoon_score",
        "night_score",
    )
    expected = [
        ("s1", 8 / 15, 0.45, 37 / 60),
        ("s2", 0.575, 0.575, 0.45),
        ("s3", 0.5, 0.5, 0.5),
        ("s4", 0.65, 11 / 15, 49 / 60),
        ("s6", 0.05, 0.05, 0.3),
    ]
    assert scores == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"discovery": False}, "s1 s2 s3 s4"),
        ({}, "s1 s2 s3 s4 s7"),
        ({"discovery": False, "underground": True}, "s2 s3"),
        ({"underground": True}, "s2 s3 s7"),
        ({"genre": None, "time_of_day": "morning"}, "s1 s2 s3 s4 s6 s7 s8"),
        ({"genre": "polka"}, ""),
    ],
)
def test_playlist_and_json_export_contain_expected_songs(group, options, expected):
    assert (
        values(group.run(recommend.recommend_playlist, **options), "song_id")
        == expected.split()
    )
    exported_df = group.run(recommend.export_playlist_json)
    assert rows(exported_df) == [
        (json.dumps(expected.split(), indent=4), len(expected.split()))
    ]


def test_exported_queue_can_be_published(group):
    group.run(recommend.export_playlist_json, playlist_id=5)
    added_df = group.run(
        publishing.init_playlists, playlist_dir=str(Path(group.output_dir, "playlists"))
    )
    assert rows(added_df)[-1] == (5, 4, "s7", "spotify:track:s7")


@pytest.mark.parametrize("job", [recommend.top_pool, recommend.recommend_playlist])
def test_rejects_unknown_time_of_day(workspace, job):
    with pytest.raises(ValueError, match="evening"):
        workspace.run(job, time_of_day="evening")


@pytest.mark.parametrize("listeners", [[], "u1", ["Ann", "ANN"]])
def test_listeners_must_be_non_empty_list_of_unique_names(workspace, listeners):
    with pytest.raises(ValueError):
        workspace.run(features.build_features, listeners=listeners)


def test_features_are_recomputed_for_new_listener_with_special_characters(group):
    user_name = "O'Neil.`jr"
    group.given(listening_records=make_listener_plays("u2", user_name))
    group.run(features.build_features)
    pool_df = group.run(recommend.top_pool, listeners=[user_name])
    assert rows(pool_df, "pool_rank", "song_id", "score")[0] == pytest.approx(
        (1, "s4", 0.2 + 0.05 / 3 + 0.6)
    )


def test_incremental_refresh_counts_each_load_once_without_rereading_history(group):
    first_load = make_listener_plays("u1", loaded_at="2025-04-01")
    second_load = make_listener_plays("u2") + make_listener_plays("u3")
    expected = features.build_features(group.spark, group.data_dir).toArrow()
    group.given(listening_records=first_load)
    group.run(features.refresh_features, cutoffs=[])

    group.given(listening_records=second_load)
    with stopping_at("song_features"):
        group.run(features.refresh_features, cutoffs=[])
    refreshed_df = group.run(features.refresh_features, cutoffs=[])
    assert_same_rows(refreshed_df.drop("new_plays"), expected)
    assert dict(rows(refreshed_df.filter("new_plays > 0"), "song_id", "new_plays")) == {
        "s1": 1,
        "s3": 2,
        "s4": 3,
        "s5": 1,
    }
    with pytest.raises(ValueError, match="another group"):
        group.run(features.refresh_features, listeners=["u1"])


@pytest.mark.parametrize(
    ("late_load", "recounts_all"), [("2025-06-01", False), ("2025-04-01", True)]
)
def test_refresh_with_late_arriving_rows_matches_full_build(
    group, caplog, late_load, recounts_all
):
    group.given(
        listening_records=make_listener_plays("u1", loaded_at="2025-04-01")
        + make_listener_plays("u3")
    )
    group.run(features.refresh_features, cutoffs=[])
    late_df = create_df(
        group.spark,
        schemas.TABLE_SCHEMAS["listening_records"],
        make_listener_plays("u2", loaded_at=late_load),
    )
    group.warehouse.append("listening_records", late_df)
    for cutoffs in [[], ["2025-05-01"]]:
        refreshed = group.run(features.refresh_features, cutoffs=cutoffs).toArrow()
        assert sum(refreshed["new_plays"].to_pylist()) == len(PLAYS["u2"])
    assert_same_rows(
        refreshed.drop_columns("new_plays"), group.run(features.build_features)
    )
    assert caplog.text.count("counted anew") == recounts_all


def test_refresh_preserves_time_zone_and_top_pool_leaves_features_unchanged(group):
    utc_rows = (
        group.run(features.refresh_features, cutoffs=[]).drop("new_plays").collect()
    )
    tokyo_rows = rows(group.run(features.build_features, time_zone="Asia/Tokyo"))
    assert sorted(map(tuple, utc_rows)) != tokyo_rows
    assert (
        rows(group.run(features.refresh_features, cutoffs=[]).drop("new_plays"))
        == tokyo_rows
    )
    assert values(group.run(recommend.top_pool, listeners=["u1"]), "song_id") == [
        "s1",
        "s2",
        "s3",
        "s4",
    ]
    assert group.stored("song_features") == tokyo_rows


def test_underground_songs_are_below_genre_mean_popularity(group):
    underground_df = group.run(recommend.underground_songs)
    assert rows(underground_df) == [
        ("s2", "alternative", 40, 0, 50),
        ("s3", "alternative", 20, 0, 50),
    ]


def test_discovery_candidates_include_best_artist_rank(group):
    assert rows(group.run(recommend.discovery_candidates)) == [
        ("*", "s7", 1, 2),
        ("*", "s8", 4, 3),
        ("alternative", "s7", 1, 2),
        ("pop", "s8", 4, 1),
    ]


def test_funnel_counts_each_stage(group):
    group.given(genres=[(1, "pop", []), (2, "polka", []), (14, "alternative", [])])
    assert rows(group.run(recommend.recommendation_funnel)) == [
        ("alternative", 6, 5, 4, 4, 4, 4, 3, 1, 5),
        ("polka", 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("pop", 2, 1, 1, 1, 1, 1, 1, 1, 2),
    ]


def test_builds_playlist_for_each_setting_combination(group):
    playlists = defaultdict(dict)
    for *setting, song_id, _, score in rows(
        group.run(recommend.recommend_all_settings)
    ):
        playlists[tuple(setting)][song_id] = score
    # Pop has no underground playlists: its only eligible song cannot be below the genre's mean popularity.
    assert len(playlists) == 3 * 12 - 6
    assert playlists["alternative", "morning", True, True] == pytest.approx(
        {"s2": 0.575, "s3": 0.5, "s7": None}
    )
    assert playlists["pop", "night", False, False] == pytest.approx({"s6": 0.3})


def test_request_features_use_only_member_plays(group):
    group.given(
        playlist_requests=[
            (1, ["u2", "u3", "u3"], "night", "polka"),
            (2, ["u1"], "never"),
        ]
    )
    assert rows(group.run(requests.request_features)) == [
        (1, "s1", 1, 1, 0, 0, 1, 1, 1, 0),
        (1, "s3", 2, 0, 0.5, 0, 0.5, 2, 2, 0.75),
        (1, "s4", 3, 0, 0, 1 / 3, 2 / 3, 3, 1, 1),
        (1, "s5", 1, 0, 0, 1, 0, 2, 2, 0.75),
    ]


def test_validate_requests_assigns_verdicts_and_applies_defaults(group):
    request_rows = [
        (1, ["u1", "U1", None], "night", "Pop"),
        (2, None, "noon"),
        (3, ["u2"], None, "pop", False, True),
    ]
    group.given(playlist_requests=request_rows)
    assert rows(group.run(requests.validate_requests)) == [
        (1, "ok", 2, 1, False, True, False),
        (2, "no_listeners", 0, 0, True, True, False),
        (3, "bad_time_of_day", 1, 0, True, False, True),
    ]


def test_backtest_counts_only_unskipped_holdout_plays_by_members(group):
    holdout_plays = [
        ("u1", "s2", None),
        ("u2", "s2", False),
        ("u1", "s4", True),
        ("stranger", "s1", False),
    ]
    past_plays = [row for listener in PLAYS for row in make_listener_plays(listener)]
    group.given(
        listening_records=past_plays
        + [
            make_play(name, song_id, "2025-04-01", skipped)
            for name, song_id, skipped in holdout_plays
        ],
        playlist_requests=[
            (0, list(PLAYS), "night", "alternative"),
            (1, list(PLAYS), "night", "pop"),
        ],
    )
    assert rows(group.run(requests.backtest_request_pools)) == [
        (0, 4, 1, 0.25, 4),
        (1, 1, 0, 0, None),
    ]


def test_invalid_requests_are_rejected_and_equivalent_requests_get_same_songs(group):
    group.given(
        playlist_requests=[
            (1, ["u1", "u2", "u3"], "night", "alternative", True, False),
            (2, ["u3", None, "u2", "u1", "u1"], "night", "alternative", None, None),
            (3, [None], "night"),
            (4, ["u1"], "Night"),
        ]
    )
    playlists = rows(
        group.run(requests.recommend_for_requests), "playlist_id", "song_id"
    )
    assert playlists == [
        (playlist_id, song_id)
        for playlist_id in [1, 2]
        for song_id in "s1 s2 s3 s4 s7".split()
    ]
    assert group.stored("rejected_requests", "playlist_id", "verdict") == [
        (3, "no_listeners"),
        (4, "bad_time_of_day"),
    ]


def test_sample_is_subset_of_larger_sample_and_varies_by_seed(spark, sample_dir):
    def sample_song_ids(**options):
        return set(
            values(
                recommend.sample_songs_per_genre(spark, sample_dir, **options),
                "song_id",
            )
        )

    assert sample_song_ids(size=5) < sample_song_ids(size=10)
    assert sample_song_ids(size=5) != sample_song_ids(size=5, seed=1)
