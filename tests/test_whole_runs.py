"""Test multi-stage jobs and the release and quality reports against hand-computed results on a small dataset."""

from datetime import date

import pytest

from tests.support import (
    make_album_item,
    export_files,
    make_play,
    make_playlist_file,
    record,
    response,
    rows,
    song,
    stopping_at,
    make_tags_body,
    make_track_body,
    make_album_tracks_body,
)
from tuneloom.plans import ingest, publishing, quality, releases

LOAD_WEEK = date(2025, 5, 25)


@pytest.fixture
def world(workspace):
    albums = [
        make_album_item("hits", "2025-05-26", album_group="compilation"),
        make_album_item("lp", "2025-05-26"),
        make_album_item("abroad", "2025-05-26", markets=["DE"]),
        make_album_item("unanswered", "2025-05-26"),
        make_album_item("ep", "2025-04", album_group="single"),
    ]
    night_ts = "2025-05-01T03:00:00Z"
    export_records = [
        record("old", night_ts, artist="Band"),
        record("hit", night_ts, artist="Newcomer"),
    ]
    export_records.append(record("leaked", artist="Band"))
    workspace.given(
        genres=[(1, "pop", ["pop"]), (14, "alternative", ["grunge"])],
        artists=[(1, "Band", 1)],
        songs=[song("old"), song("kept", heard=False)],
        listening_records=[make_play("u1", "old", "2025-05-01T03:00")] * 2,
        export_files=export_files(
            {"u1/audio.json": export_records, "u2/audio.json": "["}
        ),
        tag_responses=[
            response(1, "Band", make_tags_body("Grunge")),
            response(2, "Newcomer", make_tags_body("Pop")),
        ],
        track_responses=[
            response(1, "old", make_track_body(artists=["Band"])),
            response(2, "hit", make_track_body(artists=["Newcomer"])),
        ],
        followed_artists=[(1, "band"), (1, "band"), (None, "band"), (2, "typo")],
        album_responses=[
            response(1, "band", {"items": albums}),
            response(2, "band", None, status=500),
        ],
        album_track_responses=[
            response(1, "lp", make_album_tracks_body("old", None, "fresh", "leaked")),
            response(2, "ep", make_album_tracks_body("fresh")),
            response(3, "hits", make_album_tracks_body("never")),
        ],
    )
    return workspace


def test_expand_releases_includes_positions_and_reports_failed_lookups(world):
    assert rows(
        world.run(releases.expand_releases),
        "album_position",
        "track_position",
        "album_id",
        "song_id",
    ) == [
        (0, 0, "lp", "old"),
        (0, 2, "lp", "fresh"),
        (0, 3, "lp", "leaked"),
        (2, 0, "ep", "fresh"),
    ]
    assert world.stored("failed_release_lookups", "lookup_key") == [
        ("typo",),
        ("unanswered",),
    ]


def test_expand_releases_limits_to_first_fifty_eligible_albums_and_listed_tracks(world):
    albums = [
        make_album_item("x", "2025", "compilation"),
        *(make_album_item(str(i), "2025") for i in range(51)),
    ]
    world.given(
        album_responses=[response(1, "band", {"items": albums})],
        album_track_responses=[
            response(n, str(n), make_album_tracks_body(None, *map(str, range(60))))
            for n in [49, 50]
        ],
    )
    expanded_df = world.run(releases.expand_releases)
    assert rows(expanded_df, "album_position", "track_position") == [
        (49, position) for position in range(1, 50)
    ]


def test_weekly_audit_assigns_partial_date_to_week_starting_in_previous_month(world):
    audit_rows = rows(world.run(releases.weekly_release_audit))
    assert len(audit_rows) == 17
    assert [week for week in audit_rows if week[1:] != (0, 0, 0, 0, 0, True)] == [
        (date(2025, 3, 30), 1, 1, 1, 1, 1, False),
        (LOAD_WEEK, 3, 1, 1, 3, 1, False),
    ]


def test_recommends_new_releases_from_artists_listener_has_played(world):
    assert rows(world.run(releases.new_releases_for_listeners)) == [
        ("u1", "fresh", 1, 1, 1),
        ("u1", "leaked", 1, 1, 2),
    ]


@pytest.mark.parametrize("stop", ["songs", "loaded_weeks"])
def test_rebuild_preserves_releases_after_failure(world, stop):
    with stopping_at(stop):
        world.run(releases.rebuild_songs_with_releases)
    rebuilt_df = world.run(releases.rebuild_songs_with_releases)
    assert rows(
        rebuilt_df, "song_id", "artist_id", "is_listened_before", "week_start"
    ) == [
        ("fresh", 1, False, date(2025, 3, 30)),
        ("hit", None, True, None),
        ("leaked", 1, False, LOAD_WEEK),
        ("old", 1, True, None),
    ]


@pytest.mark.parametrize("stop", ["songs", "recommendations"])
def test_exports_to_playlist_returns_same_playlist_after_failure(world, stop):
    with stopping_at(stop):
        world.run(ingest.exports_to_playlist)
    playlist = rows(
        world.run(ingest.exports_to_playlist),
        "song_id",
        "genre_name",
        "night_ratio",
        "u1_score",
    )
    assert playlist == [
        ("fresh", "alternative", None, 1),
        ("leaked", "alternative", 0, 1),
        ("old", "alternative", 1, 1),
    ]
    assert len(world.stored("listening_records")) == 3
    assert world.stored("rejected_files") == [("u2/audio.json",)]


REFRESHED_COLUMNS = [
    "song_id",
    "artist_name",
    "genre_name",
    "is_listened_before",
    "night_ratio",
    "u1_score",
]
REFRESHED_ROWS = [
    ("fresh", "Band", "pop", False, None, 1),
    ("hit", "Newcomer", "pop", True, 1, 0),
    ("kept", "Band", "pop", False, None, 1),
    ("leaked", "Band", "pop", True, 0, 1),
    ("old", "Band", "pop", True, 1, 1),
]


def test_refresh_stages_read_upstream_output(world):
    refreshed_df = world.run(ingest.refresh_warehouse)
    assert refreshed_df.columns == [
        *world.warehouse.read("song_features").columns,
        "artist_name",
        "origin",
        "new_plays",
    ]
    changes = [
        ("release", 0),
        ("catalog", 1),
        ("stored", 0),
        ("release", 1),
        ("stored", 0),
    ]
    assert rows(refreshed_df, *REFRESHED_COLUMNS, "origin", "new_plays") == list(
        map(tuple.__add__, REFRESHED_ROWS, changes)
    )
    assert world.stored("failed_track_lookups", "lookup_key") == [("leaked",)]


def test_refresh_resumes_after_failures_without_duplicates(world):
    for failing_table in ["artists", "loaded_weeks", "song_features"]:
        with stopping_at(failing_table):
            world.run(ingest.refresh_warehouse)
    assert (
        rows(world.run(ingest.refresh_warehouse), *REFRESHED_COLUMNS) == REFRESHED_ROWS
    )
    assert [
        len(world.stored(table)) for table in ["listening_records", "artists", "songs"]
    ] == [4, 2, 5]


@pytest.fixture
def damaged(workspace):
    workspace.given(
        genres=[(1, "pop", [])],
        artists=[(1, "Band", 1), (2, " BAND ", 9), (3, None, None), (4, None, 1)],
        songs=[
            song("fine"),
            song("stale", 2, heard=False),
            song("orphan", None),
            song("lost", 7),
        ],
        listening_records=[
            *[make_play("Ann", "fine", None)] * 3,
            *(make_play("Ann", song_id) for song_id in ["stale", "orphan", "lost"]),
            make_play("ann", "unknown"),
        ],
    )
    return workspace


def test_integrity_report_counts_each_violation_type(damaged):
    assert rows(damaged.run(quality.warehouse_integrity)) == [
        ("artist_no_genre", 4, 2),
        ("artist_repeated_name", 4, 1),
        ("play_no_time", 7, 3),
        ("play_repeated", 7, 2),
        ("play_unknown_song", 7, 1),
        ("song_no_artist", 4, 1),
        ("song_stale_flag", 4, 1),
        ("song_unknown_artist", 4, 1),
    ]


def test_coverage_classifies_plays_by_first_unmatched_foreign_key(damaged):
    coverage_df = damaged.run(quality.listener_catalog_coverage)
    assert rows(coverage_df) == [("Ann", 6, 0, 2, 1, 3, 0.5), ("ann", 1, 1, 0, 0, 0, 0)]


@pytest.fixture
def saved_lists(workspace):
    versions = [
        (1, "remote_id", "remote"),
        (1, "queue", ["stale"]),
        (1, "queue", ["a", None, "b", "a"]),
        (1, "ledger", ["b", "dropped"]),
        (2, "ledger", ["a"]),
        (2, "queue", ["c"]),
        (2, "queue", ["c", 1]),
    ]
    workspace.given(
        songs=[song("a")],
        playlist_files=[
            make_playlist_file(n, *file) for n, file in enumerate(versions)
        ],
    )
    return workspace


def test_scan_reads_only_latest_lists_and_skips_malformed_ones(saved_lists):
    assert rows(saved_lists.run(publishing.scan_playlist_lists)) == [
        (1, "ledger", 0, "b", False, False),
        (1, "ledger", 1, "dropped", False, False),
        (1, "queue", 0, "a", False, True),
        (1, "queue", 2, "b", False, False),
        (1, "queue", 3, "a", True, True),
        (2, "ledger", 0, "a", False, True),
    ]


def test_ledger_merge_adds_new_songs_and_preserves_existing_entries(saved_lists):
    merged_df = saved_lists.run(publishing.merge_playlist_ledgers)
    assert rows(merged_df) == [
        (1, "a", True),
        (1, "b", False),
        (1, "dropped", False),
        (2, "a", False),
    ]
