import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    stat_parquet_files,
    export_files,
    create_df,
    make_play,
    record,
    rows,
    song,
    stopping_at,
    values,
    write_files,
)
from tuneloom.plans import erasure, features, history
from tuneloom.sources import warehouse
from tuneloom.streaming import loads, plays

GROUP_REQUEST = {"listeners": ["Ann", "Bo"]}
HISTORY = json.dumps([record("exported")])
ERASED_USER_FILES = {"Bo/audio.json": HISTORY, "Old  Data\tBo /deep/er/notes.txt": None}
OTHER_FILES = {
    "Bo": "",
    "bo/audio.json": HISTORY,
    "Bo Ann/audio.json": HISTORY,
    "Ann/Bo/audio.json": HISTORY,
}
EXPECTED_FEATURES = [
    ("only Bo", False, None, 1, None),
    ("shared", True, 0, 1, None),
    ("stale flag", False, 0, 1, None),
    ("unplayed", True, None, 1, None),
]
FEATURE_COLUMNS = [
    "song_id",
    "is_listened_before",
    "skipped_ratio",
    "Ann_score",
    "Bo_score",
]


@pytest.fixture
def world(workspace):
    workspace.given(
        genres=[],
        artists=[],
        songs=[
            song("shared"),
            song("only Bo"),
            song("unplayed"),
            song("stale flag", heard=False),
        ],
        listening_records=[
            *[make_play("Bo", "only Bo")] * 2,
            make_play("Bo", "shared", skipped=True),
            make_play("Bo", "uncatalogued"),
            make_play("Ann", "shared"),
            make_play("bo", "stale flag"),
        ],
        export_files=export_files(ERASED_USER_FILES | OTHER_FILES),
        playlist_requests=[
            (1, ["Bo", None, "Ann", "Bo", "Ann", "bo"]),
            (2, ["Bo"]),
            (3, None),
        ],
    )
    return workspace


def assert_erased(workspace):
    assert workspace.stored("listening_records", "user_name") == [("Ann",), ("bo",)]
    assert workspace.stored("export_files", "file_path") == sorted(zip(OTHER_FILES))
    assert dict(workspace.stored("playlist_requests", "playlist_id", "listeners")) == {
        1: [None, "Ann", "Ann", "bo"],
        2: [],
        3: None,
    }
    assert workspace.stored("songs", *FEATURE_COLUMNS[:2]) == [
        row[:2] for row in EXPECTED_FEATURES
    ]
    assert workspace.stored("song_features", *FEATURE_COLUMNS) == EXPECTED_FEATURES


def assert_erasure_report(workspace):
    removed_counts = {"export_files": 2, "listening_records": 4, "playlist_requests": 3}
    expected = [
        (table, count, [f"file:{workspace.data_dir}/{table}.parquet"])
        for table, count in removed_counts.items()
    ]
    assert [
        row for row in workspace.stored("erasure_report") if row[1:] != (0, [])
    ] == expected


def references_erased_user(file):
    return any(
        row.get("user_name") == "Bo"
        or row.get("file_path") in ERASED_USER_FILES
        or "Bo" in (row.get("listeners") or row.get("members") or [])
        or row.get("Bo_score") is not None
        for row in pq.ParquetFile(file).read().to_pylist()
    )


def test_erasure_deletes_only_target_listener_rows_and_is_idempotent(world):
    result_df = world.run(
        erasure.erase_listeners, departing=["Bo", "Nobody"], **GROUP_REQUEST
    )
    assert rows(result_df, *FEATURE_COLUMNS, "removed_plays") == [
        (*row, n) for row, n in zip(EXPECTED_FEATURES, [2, 1, 0, 0])
    ]
    assert_erasure_report(world)
    assert_erased(world)

    assert (
        values(
            world.run(erasure.erase_listeners, departing=["Bo"], **GROUP_REQUEST),
            "removed_plays",
        )
        == [0] * 4
    )
    assert_erased(world)
    assert (
        world.warehouse.version("listening_records") == 1
        and len(world.stored("erased_listeners")) == 2
    )


@pytest.mark.parametrize(
    "stop", ["songs", "listening_records", "playlist_requests", "song_features"]
)
def test_rerun_completes_interrupted_erasure(world, stop):
    with stopping_at(stop):
        world.run(erasure.erase_listeners, departing=["Bo"], **GROUP_REQUEST)
    world.run(erasure.erase_listeners, departing=["Bo"], **GROUP_REQUEST)
    assert_erased(world)
    assert_erasure_report(world)


def test_erasure_removes_rows_memberships_and_scores_from_derived_tables(spark, world):
    world.run(history.audit_export_files)
    world.warehouse.replace(
        "recommendation_features", world.run(features.build_features, **GROUP_REQUEST)
    )
    pairs = [("Ann", "Bo"), ("Bo", "Cy"), ("Ann", "bo"), (None, "Ann")]
    world.warehouse.replace(
        "saved_pairs", create_df(spark, "user_a STRING, user_b STRING", pairs)
    )
    world.warehouse.replace(
        "rejected_requests", spark.sql("SELECT array('Ann', 'Bo') AS members")
    )
    world.run(erasure.erase_listeners, departing=["Bo"], **GROUP_REQUEST)
    assert world.stored("export_audit", "file_path") == sorted(zip(OTHER_FILES))
    assert set(world.stored("saved_pairs")) == set(pairs[2:])
    assert world.stored("rejected_requests") == [(["Ann"],)]
    assert set(world.stored("recommendation_features", "Ann_score", "Bo_score")) == {
        (1, None)
    }
    removed_counts = {
        "export_audit": 2,
        "saved_pairs": 2,
        "rejected_requests": 1,
        "recommendation_features": 4,
    }
    assert removed_counts.items() < set(
        world.stored("erasure_report", "table_name", "removed")
    )


def test_report_lists_all_folders_with_erased_data_and_no_active_folders(
    world, monkeypatch
):
    monkeypatch.setattr(warehouse, "FOLDERS_PER_MERGE", 2)
    for _ in range(3):
        world.deliver(
            "listening_records", [make_play("Ann", "shared"), make_play("Bo", "shared")]
        )
    world.stream(plays.stream_listener_preferences)
    world.run(features.refresh_features, cutoffs=[], **GROUP_REQUEST)
    world.run(erasure.erase_listeners, departing=["Bo"], **GROUP_REQUEST)

    report = dict(world.stored("erasure_report", "table_name", "superseded_folders"))
    superseded_folders = [
        Path(folder.removeprefix("file:"))
        for folders in report.values()
        for folder in folders
    ]
    files = stat_parquet_files(world.data_dir) | stat_parquet_files(world.output_dir)
    retained_files = {
        file for file in files if not any(map(file.is_relative_to, superseded_folders))
    }
    assert [file for file in retained_files if references_erased_user(file)] == []
    active_files = {
        Path(file.removeprefix("file:"))
        for table in report
        for file in world.warehouse.read(table).inputFiles()
    }
    assert active_files <= retained_files


def test_later_loads_and_refreshes_do_not_restore_erased_plays(world):
    export_dir = write_files(
        world.landing_dir, {"Bo/audio.json": HISTORY, "Ann/audio.json": HISTORY}
    )
    world.run(features.refresh_features, cutoffs=[], **GROUP_REQUEST)
    world.run(
        erasure.erase_listeners,
        departing=["Bo"],
        export_dir=export_dir,
        **GROUP_REQUEST,
    )
    assert world.stored("files_to_delete", "file_path") == [("Bo/audio.json",)]
    assert (
        rows(
            world.run(features.refresh_features, cutoffs=[], **GROUP_REQUEST),
            *FEATURE_COLUMNS,
        )
        == EXPECTED_FEATURES
    )
    assert values(
        world.run(history.merge_new_plays, export_dir=export_dir), "user_name"
    ) == ["Ann"]
    assert values(world.run(history.merge_new_plays), "user_name") == ["bo"]
    assert values(world.stream(loads.stream_clean_history), "user_name") == ["Ann"]


def test_erasure_removes_listener_from_streaming_tables(world):
    world.deliver(
        "listening_records", [make_play("Ann", "shared"), make_play("Bo", "shared")]
    )
    for stream in [plays.stream_distinct_plays, plays.stream_listener_preferences]:
        world.stream(stream)
    world.run(erasure.erase_listeners, departing=["Bo"], **GROUP_REQUEST)
    for table in ["distinct_plays", "listener_preferences"]:
        assert world.stored(table, "user_name") == [("Ann",)]


def test_streams_ignore_late_arriving_plays_from_erased_listener(world):
    world.deliver("listening_records", [make_play("Ann", "shared")])
    world.stream(plays.stream_song_ratios)
    world.run(erasure.erase_listeners, departing=["Bo"], **GROUP_REQUEST)
    late_plays = [
        make_play("Bo", "shared", skipped=True),
        make_play("Bo", "only Bo"),
        make_play("bo", "shared"),
    ]
    world.deliver("listening_records", late_plays)
    assert rows(
        world.stream(plays.stream_song_ratios), "song_id", "plays", "skipped_ratio"
    ) == [("shared", 2, 0)]
    assert rows(world.stream(plays.stream_weekly_genre_plays), "plays", "skips") == [
        (2, 0)
    ]
    for stream in [plays.stream_distinct_plays, plays.stream_listener_preferences]:
        assert values(world.stream(stream), "user_name") == ["Ann", "bo"]


def test_bulk_load_filters_erased_listener_from_old_csv_extract(world):
    world.run(erasure.erase_listeners, departing=["Bo"], **GROUP_REQUEST)
    write_files(
        world.landing_dir,
        {"old.csv": "played_at,song_id,user_name,skipped\n,a,Bo,\n,a,bo,\n,a,,\n"},
    )
    assert values(
        world.stream(loads.bulk_load).filter("song_id = 'a'"), "user_name"
    ) == [None, "bo"]


@pytest.mark.parametrize("departing", [(), "Bo"])
def test_erasure_requires_non_empty_list_of_names(world, departing):
    with pytest.raises(ValueError, match="departing"):
        world.run(erasure.erase_listeners, departing=departing)
