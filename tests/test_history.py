import json

import pytest
from pyspark.sql.functions import xxhash64

from tests import awkward
from tests.support import (
    assert_same_rows,
    parse_utc,
    measure_shuffle_bytes,
    export_files,
    create_df,
    make_play,
    record,
    rows,
    stopping_at,
    values,
    write_files,
)
from tuneloom import schemas
from tuneloom.operators.history import (
    SMALL_BATCH_PLAYS,
    is_history_file,
    filter_new_plays,
)
from tuneloom.plans import history
from tuneloom.sources.csv_files import read_csv
from tuneloom.sources.text_files import with_file_text


def test_export_directory_matches_export_files_table(workspace):
    files = awkward.tables()["export_files"]
    workspace.given(export_files=files)
    export_dir = write_files(
        workspace.folder / "my exports", {path: text or "" for path, text, _ in files}
    )
    for job in [history.scan_history, history.audit_export_files]:
        assert_same_rows(
            workspace.run(job, export_dir=export_dir).toArrow(), workspace.run(job)
        )


def test_directory_audit_matches_table_for_hidden_paths_colons_and_empty_files(
    workspace,
):
    valid_json = json.dumps([record("a")])
    paths = [
        "Data Ann/audio.json",
        "_old Bob/audio.json",
        "Data Cy/_audio.json",
        ".Di/audio 2025-01-01T10:00.json",
    ]
    # The malformed files are synthetic test data.
    malformed = {
        "Ed/audio.json": "",
        "Ed/audio1.json": f"{valid_json},{valid_json}]",
        "Ed/audio2.json": f"{valid_json},null] junk",
    }
    files = dict.fromkeys(paths, valid_json) | malformed
    workspace.given(export_files=export_files(files))
    audit_df = workspace.run(
        history.audit_export_files,
        export_dir=write_files(workspace.folder / "é 100%", files),
    )
    expected = dict.fromkeys(paths, "loaded") | dict.fromkeys(malformed, "rejected")
    assert dict(rows(audit_df, "file_path", "outcome")) == expected
    assert_same_rows(audit_df.toArrow(), workspace.run(history.audit_export_files))


def test_ignored_files_are_not_read_and_read_errors_are_isolated_per_file(
    spark, workspace
):
    export_dir = write_files(
        workspace.folder / "exports", {"Ann/audio.json": "[]", "Ann/video.json": "[]"}
    )
    paths_df = create_df(
        spark,
        "file_path STRING",
        [("Ann/audio.json",), ("Ann/video.json",), ("Ann/audio_gone.json",)],
    )
    assert values(
        with_file_text(paths_df, export_dir, is_history_file).dropna(), "file_path"
    ) == ["Ann/audio.json"]


def test_unreadable_files_are_rejected_and_non_history_files_ignored(workspace):
    valid_json = json.dumps([record("a"), record(None)])
    # The malformed files are synthetic test data.
    files = {
        "Ann/audio.json": valid_json,
        "Ann/audio_cut.json": valid_json[:-9],
        "Ann/audio_binary.json": b'[{"ts": "\xff"}]',
    }
    files |= {
        "Ann/Video.json": valid_json,
        "audio.json": valid_json,
        "Ann/old/audio.json": valid_json,
    }
    plays_df = workspace.run(
        history.clean_history,
        export_dir=write_files(workspace.folder / "exports", files),
    )
    assert rows(plays_df, "user_name", "song_id") == [("Ann", "a")]
    assert workspace.stored("rejected_files") == [
        ("Ann/audio_binary.json",),
        ("Ann/audio_cut.json",),
    ]


def test_cleaning_fails_when_no_file_is_readable(workspace):
    workspace.given(
        export_files=export_files(
            {"Ann/audio.json": "[{", "Ann/video.json": [record("a")]}
        )
    )
    with pytest.raises(history.NoReadableExportsError):
        workspace.run(history.clean_history)


def test_strict_cleaning_fails_on_invalid_timestamp_and_preserves_previous_csv(
    spark, workspace
):
    workspace.given(
        export_files=export_files(
            {"Ann/audio.json": [record("a", ts="noonish"), record("b")]}
        )
    )
    lenient_df = workspace.run(history.clean_history)
    assert rows(lenient_df, "song_id", "played_at") == [
        ("a", None),
        ("b", parse_utc("2025-05-01T12:00")),
    ]
    with pytest.raises(Exception, match="Unreadable play time: noonish"):
        workspace.run(history.clean_history, strict=True)
    assert_same_rows(
        read_csv(spark, f"{workspace.output_dir}/clean_history.csv", lenient_df.schema),
        lenient_df,
    )


def test_song_metadata_comes_from_earliest_play(workspace):
    plays = [
        record("a", ts=None, artist="Untimed"),
        record("a", ts="2025-05-02T00:00:00Z", artist="Renamed"),
        record("a", ts="2025-05-01T00:00:00Z", artist="Original", album=None),
    ]
    workspace.given(export_files=export_files({"Ann/audio.json": plays}))
    assert rows(workspace.run(history.split_entities)) == [
        ("a", "Song", "Original", None, 3)
    ]
    assert workspace.stored("heard_artists") == [("Original",)]
    assert len(workspace.stored("listening_records")) == 3


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_merge_inserts_each_new_play_once_even_after_failure(
    workspace, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("tuneloom.operators.history.SMALL_BATCH_PLAYS", broadcast_limit)
    exported = [
        record("old", ts="2025-05-01T14:00:00+02:00"),
        record("untimed", ts=None),
        record("new", skipped=False),
        record("new", skipped=True),
    ]
    workspace.given(
        export_files=export_files({"Ann/audio.json": exported}),
        listening_records=[make_play("Ann", "old", "2025-05-01T12:00")] * 2
        + [make_play("Ann", "untimed", None)],
    )
    with stopping_at("listening_records"):
        workspace.run(history.merge_new_plays)
    assert rows(workspace.run(history.merge_new_plays), "song_id", "skipped") == [
        ("new", True)
    ]
    assert workspace.run(history.merge_new_plays).isEmpty()
    assert len(workspace.stored("listening_records")) == 4


def test_large_batch_with_few_duplicates_shuffles_mostly_hashes(spark):
    def generate_plays(start, count):
        columns = [
            "string(id % 997) AS user_name",
            "md5(string(id)) AS song_id",
            "timestamp(id % 991) AS played_at",
        ]
        return spark.range(start, start + count).selectExpr(*columns)

    def run_deduplication():
        assert (
            filter_new_plays(
                generate_plays(size - 10, size), generate_plays(0, size)
            ).count()
            == size - 10
        )

    size = SMALL_BATCH_PLAYS + 1
    assert measure_shuffle_bytes(spark, run_deduplication) < 2 * size * 16


@pytest.mark.parametrize(("small_batch", "hashes"), [(100, 100), (0, 100), (0, 0)])
def test_deduplication_handles_hash_collisions_and_null_fields(
    spark, monkeypatch, small_batch, hashes
):
    monkeypatch.setattr("tuneloom.operators.history.SMALL_BATCH_PLAYS", small_batch)
    monkeypatch.setattr("tuneloom.operators.history.BROADCAST_HASHES", hashes)
    monkeypatch.setattr(
        "tuneloom.operators.history._play_hash", lambda: xxhash64("song_id")
    )
    old = [make_play("Ann", "a"), make_play("Ann", "a", None), make_play(None, "a")]
    new = [
        make_play("Bo", "a"),
        make_play("Bo", "a"),
        make_play(None, "a", None),
        make_play("Ann", "b"),
    ]
    batch_df, stored_df, expected_df = (
        create_df(spark, schemas.TABLE_SCHEMAS["listening_records"], plays)
        for plays in [old + new, old, new]
    )
    assert_same_rows(
        filter_new_plays(batch_df, stored_df.union(stored_df)), expected_df
    )
