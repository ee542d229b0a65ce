from datetime import date

import pytest

from tests.support import (
    make_album_item,
    response,
    rows,
    song,
    stopping_at,
    make_track_body,
    make_album_tracks_body,
    values,
)
from tuneloom.plans import catalog, releases

MAY_18 = date(2025, 5, 18)
MAY_25 = date(2025, 5, 25)


@pytest.fixture
def followed(workspace):
    albums = [
        make_album_item("album", "2025-06"),
        make_album_item("single", "2025-05-20", "single"),
        make_album_item("lost", "2025-05-26"),
        make_album_item("import", "2025-05-26", markets=["JP"]),
    ]
    workspace.given(
        songs=[song("known", song_name="As stored")],
        followed_artists=[
            (2, "band"),
            (1, "band"),
            (1, "band"),
            (3, "typo"),
            (None, "band"),
        ],
        album_responses=[response(1, "band", {"items": albums})],
        album_track_responses=[
            response(
                1, "album", make_album_tracks_body("known", "hit", "filler", None)
            ),
            response(2, "single", make_album_tracks_body("hit")),
            response(3, "lost", None, status=503),
            response(4, "import", make_album_tracks_body("bonus")),
        ],
    )
    return workspace


def test_load_inserts_new_songs_once_and_reports_failed_lookups(followed):
    loaded_df = followed.run(releases.load_new_releases)
    assert rows(
        loaded_df, "song_id", "song_name", "artist_id", "is_listened_before", "inserted"
    ) == [
        ("filler", "Track filler", 1, False, True),
        ("hit", "Track hit", 1, False, True),
        ("known", "As stored", 1, True, False),
    ]
    assert followed.stored("failed_release_lookups") == [
        ("lost", 503, "failed", "album_id"),
        ("typo", None, "never_asked", "catalog_artist_id"),
    ]
    assert values(followed.run(releases.load_new_releases), "inserted") == [False] * 3


def test_empty_week_raises_unless_fail_on_empty_is_disabled(followed):
    empty_week = {"start": "2025-01-05", "end": "2025-01-12"}
    with pytest.raises(releases.NoReleasesError):
        followed.run(releases.load_new_releases, **empty_week)
    assert (
        followed.run(
            releases.load_new_releases, fail_on_empty=False, **empty_week
        ).count()
        == 1
    )


def test_backfill_resumes_after_failure(followed):
    first_run_df = followed.run(
        releases.backfill_weekly_releases, last_week="2025-05-18"
    )
    assert rows(first_run_df, "song_id", "album_id", "week_start") == [
        ("hit", "single", MAY_18)
    ]
    with stopping_at("loaded_weeks"):
        followed.run(releases.backfill_weekly_releases)
    assert followed.run(releases.backfill_weekly_releases).isEmpty()
    assert followed.stored("songs", "song_id", "album_id") == [
        ("filler", "album"),
        ("hit", "single"),
        ("known", None),
    ]
    assert len(followed.stored("loaded_weeks")) == 17


def test_rebuilding_songs_resets_loaded_weeks(followed):
    followed.given(
        export_files=[],
        artists=[],
        track_responses=[response(1, "known", make_track_body())],
    )
    followed.run(releases.backfill_weekly_releases)
    followed.run(catalog.build_songs)
    restored_df = followed.run(releases.backfill_weekly_releases)
    assert rows(restored_df, "song_id", "week_start") == [
        ("filler", MAY_25),
        ("hit", MAY_18),
    ]


def test_only_parseable_polls_after_release_week_count_as_missed(workspace):
    albums_body = {"items": [make_album_item("late", "2025-05-20")]}
    polls = [
        response(1, "band", {"items": []}, fetched_at="2025-05-24T23:59:59"),
        response(2, "band", {}, fetched_at="2025-05-25"),
        response(3, "band", "<html>", fetched_at="2025-06-01"),
        response(4, "band", albums_body, fetched_at="2025-06-08"),
        response(5, "band", {"items": []}, fetched_at="2025-06-15"),
        response(6, "punctual", albums_body, fetched_at="2025-06-15"),
    ]
    workspace.given(album_responses=polls)
    late_df = workspace.run(releases.late_releases)
    assert rows(late_df, "catalog_artist_id", "week_start", "missed_polls") == [
        ("band", MAY_18, 1)
    ]
