import json

import pytest

from tests.support import (
    make_play,
    make_playlist_file,
    rows,
    song,
    stopping_at,
    write_files,
)
from tuneloom.plans import publishing

FILES = [
    make_playlist_file(1, 1, "queue", ["old"]),
    make_playlist_file(2, 1, "queue", ["a", "b", None, "b", "c"]),
    make_playlist_file(3, 1, "ledger", ["a", "dropped"]),
    make_playlist_file(4, 1, "remote_id", " remote\n"),
    make_playlist_file(5, 2, "queue", ["a"]),
    make_playlist_file(6, 3, "queue", '["a", '),
    make_playlist_file(7, 3, "ledger", ["kept"]),
]


@pytest.fixture
def playlists(workspace):
    workspace.given(playlist_files=FILES)
    return workspace


def test_update_emits_unpublished_entries_once_and_preserves_queue_duplicates(
    playlists,
):
    additions_df = playlists.run(publishing.update_playlists)
    assert rows(additions_df, "remote_id", "queue_position", "song_id") == [
        ("remote", 1, "b"),
        ("remote", 3, "b"),
        ("remote", 4, "c"),
    ]
    assert playlists.stored("skipped_playlists", "playlist_id") == [(2,), (3,)]
    assert playlists.run(publishing.update_playlists).isEmpty()


@pytest.mark.parametrize("table", ["playlist_additions", "playlist_ledgers"])
def test_interrupted_update_is_idempotent_on_retry(playlists, table):
    with stopping_at(table):
        playlists.run(publishing.update_playlists)
    playlists.run(publishing.update_playlists)
    assert playlists.stored("playlist_additions", "song_id") == [("b",), ("b",), ("c",)]
    assert playlists.stored("playlist_ledgers") == [
        (1, "a"),
        (1, "b"),
        (1, "c"),
        (1, "dropped"),
        (3, "kept"),
    ]


def test_init_resets_ledgers_only_for_readable_queues(playlists):
    playlists.run(publishing.update_playlists)
    assert playlists.run(publishing.init_playlists).count() == 5
    assert playlists.stored("playlist_ledgers") == [
        (1, "a"),
        (1, "b"),
        (1, "c"),
        (2, "a"),
        (3, "kept"),
    ]
    assert playlists.stored("initialised_playlists") == [(1,), (2,)]
    assert playlists.stored("unreadable_lists") == [(3, "queue", 6)]

    playlists.given(
        playlist_files=[*FILES, make_playlist_file(8, 1, "queue", ["a", "dropped"])]
    )
    assert rows(playlists.run(publishing.update_playlists), "song_id") == [("dropped",)]


def test_playlists_can_be_read_from_directory(workspace):
    files = {
        "7/queue.json": '["a", "b"]',
        "7/ledger.json": '["a"]',
        "7/remote_id.txt": "remote\n",
        "notes.txt": "hi",
    }
    additions_df = workspace.run(
        publishing.update_playlists,
        playlist_dir=write_files(workspace.folder / "lists", files),
    )
    assert rows(additions_df) == [(7, "remote", 1, "b", "spotify:track:b")]


def test_publishing_initialises_new_playlists_updates_existing_and_is_idempotent(
    playlists,
):
    playlists.given(
        listening_records=[make_play("Ann", "a"), make_play("Ann", "kept")],
        songs=[song("a"), song("kept")],
        artists=[],
        genres=[],
        playlist_requests=[(1, ["Ann"], "night"), (3, ["Ann"], "night")],
    )
    additions_df = playlists.run(publishing.publish_request_playlists)
    assert rows(additions_df.drop("track_uri")) == [
        (1, "kept", 1, "update"),
        (3, "a", 0, "init"),
        (3, "kept", 1, "init"),
    ]
    assert [
        json.loads(text)
        for (text,) in playlists.stored("playlist_queues", "song_ids_json")
    ] == [["a", "kept"]] * 2
    assert playlists.run(publishing.publish_request_playlists).isEmpty()
    assert len(playlists.stored("playlist_additions")) == 3
