"""Test ledger reads, bucket rewrites and failure recovery during publishing."""

import json
import shutil
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    measure_bytes_read,
    stat_parquet_files,
    create_df,
    make_playlist_file,
    rows,
    stopping_at,
    values,
)
from tuneloom.plans import publishing
from tuneloom.sources import ledgers, warehouse
from tuneloom.sources.ledgers import LedgerStore
from tuneloom.sources.progress import Journal
from tuneloom.streaming.playlists import stream_playlist_sync

PLAYLIST_IDS = range(40)
LEDGER_ENTRY_SCHEMA = "playlist_id BIGINT, song_id STRING"


def files_by_bucket(workspace):
    return {
        folder.name: stat_parquet_files(folder)
        for folder in Path(workspace.output_dir).glob("playlist_ledgers/*/*=*")
    }


def get_changed_buckets(workspace, files_before):
    return [
        bucket
        for bucket, files in files_by_bucket(workspace).items()
        if files != files_before.get(bucket)
    ]


def given_single_queue(workspace, playlist_id, song_ids):
    files = [
        make_playlist_file(1, playlist_id, "queue", song_ids),
        make_playlist_file(2, playlist_id, "remote_id", "remote"),
    ]
    workspace.given(playlist_files=files)


def expected_ledger_rows(playlist_id, song_ids):
    return sorted(
        (n, song_id)
        for n in PLAYLIST_IDS
        for song_id in (song_ids if n == playlist_id else "ab")
    )


@pytest.fixture
def published(workspace):
    workspace.given(
        playlist_files=[
            make_playlist_file(n, n, "queue", ["a", "b"]) for n in PLAYLIST_IDS
        ]
    )
    workspace.run(publishing.init_playlists)
    return workspace


def test_reinit_of_one_playlist_overwrites_only_its_bucket(published):
    files_before = files_by_bucket(published)
    journal_files = stat_parquet_files(Path(published.output_dir, "playlist_additions"))
    given_single_queue(published, 7, ["c"])
    published.run(publishing.init_playlists)
    assert (
        len(files_before) == ledgers.MIN_BUCKETS
        and len(get_changed_buckets(published, files_before)) == 1
    )
    assert (
        journal_files.items()
        < stat_parquet_files(Path(published.output_dir, "playlist_additions")).items()
    )
    assert published.stored("playlist_ledgers") == expected_ledger_rows(7, "c")


@pytest.mark.parametrize(
    "moment", ["rewritten_ledgers", "playlist_ledgers", "halfway through the overwrite"]
)
def test_interrupted_reinit_recovers_without_data_loss_duplicates_or_extra_rewrites(
    spark, published, moment
):
    def delete_bucket_and_fail(store):
        [bucket] = store._progress["rewriting"]
        shutil.rmtree(
            next(Path(published.output_dir).glob(f"playlist_ledgers/*/*={bucket}"))
        )
        raise RuntimeError("stopped on purpose")

    files_before = files_by_bucket(published)
    given_single_queue(published, 7, ["c"])
    if moment.startswith("halfway"):
        with mock.patch.object(
            LedgerStore, "_overwrite_buckets", delete_bucket_and_fail
        ), pytest.raises(RuntimeError):
            published.run(publishing.init_playlists)
    else:
        with stopping_at(moment):
            published.run(publishing.init_playlists)
    published.run(publishing.init_playlists)
    assert published.stored("playlist_ledgers") == expected_ledger_rows(7, "c")
    assert len(get_changed_buckets(published, files_before)) == 1
    assert published.stored("playlist_additions", "song_id").count(("c",)) == 1


def test_empty_queue_clears_the_only_ledger_in_a_bucket(workspace):
    for queue in [["a"], []]:
        given_single_queue(workspace, 1, queue)
        workspace.run(publishing.init_playlists)
    assert workspace.stored("playlist_ledgers") == []


def test_update_does_not_read_merged_additions_or_other_buckets(spark, published):
    [(target_bucket,)] = spark.sql(
        f"SELECT pmod(hash(7L), {ledgers.MIN_BUCKETS})"
    ).collect()
    pruned_files = [
        *stat_parquet_files(Path(published.output_dir, "playlist_additions"))
    ]
    pruned_files += [
        file
        for bucket, files in files_by_bucket(published).items()
        if bucket[-1] != str(target_bucket)
        for file in files
    ]
    original_contents = {file: file.read_bytes() for file in pruned_files}
    # Corrupt the files so that any attempt to read them fails.
    for file in pruned_files:
        file.write_bytes(b"spoilt")
    given_single_queue(published, 7, ["a", "c"])
    assert values(published.run(publishing.update_playlists), "song_id") == ["c"]
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert published.stored("playlist_ledgers") == expected_ledger_rows(7, "abc")


def test_journal_returns_exact_rows_since_offset_even_after_compaction(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(warehouse, "FOLDERS_PER_MERGE", 2)
    journal = Journal(workspace.warehouse, "playlist_additions")
    offsets = []
    for playlist_id in range(5):
        offsets.append(journal.end())
        journal.add(create_df(spark, LEDGER_ENTRY_SCHEMA, [(playlist_id, "a")]))
    assert [values(journal.since(offset), "playlist_id") for offset in offsets] == [
        [*range(n, 5)] for n in range(5)
    ]
    assert (
        journal.since(journal.end()).isEmpty()
        and len(journal.since(offsets[-1]).inputFiles()) == 1
    )


def test_ledgers_are_compacted_and_rebucketed_as_they_grow(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(ledgers, "MAX_FILES_PER_BUCKET", 2)
    for song_id in "abcd":
        if song_id == "d":
            assert {len(files) for files in files_by_bucket(workspace).values()} == {1}
            monkeypatch.setattr(ledgers, "BUCKET_BYTES", 500)
        LedgerStore(workspace.warehouse).merge(
            ledgers.build_add_changes(
                create_df(
                    spark, LEDGER_ENTRY_SCHEMA, [(n, song_id) for n in PLAYLIST_IDS]
                )
            )
        )
    assert len(files_by_bucket(workspace)) > ledgers.MIN_BUCKETS
    assert workspace.stored("playlist_ledgers") == [
        (n, song_id) for n in PLAYLIST_IDS for song_id in "abcd"
    ]
    assert rows(
        LedgerStore(workspace.warehouse).of(
            create_df(spark, LEDGER_ENTRY_SCHEMA, [(7,)])
        )
    ) == [(7, song_id) for song_id in "abcd"]


@pytest.mark.parametrize("listed", [3, ledgers.MAX_LISTED_KEYS])
def test_filter_and_join_lookups_return_same_songs(
    spark, workspace, monkeypatch, listed
):
    monkeypatch.setattr(ledgers, "MAX_LISTED_KEYS", listed)
    boundary_ids = [-(2**63), -1, 2**63 - 1]
    stored = [(n, song_id) for n in [*boundary_ids, *range(900)] for song_id in "ab"]
    lookup_ids = [*boundary_ids, *range(0, 1200, 3), 3]
    batch_df = create_df(
        spark,
        LEDGER_ENTRY_SCHEMA,
        [(n, song_id) for n in [*lookup_ids, None] for song_id in "bc"],
    )
    store = LedgerStore(workspace.warehouse)
    store.merge(
        ledgers.build_add_changes(create_df(spark, LEDGER_ENTRY_SCHEMA, stored))
    )
    assert rows(store.of(batch_df)) == sorted(
        entry for entry in stored if entry[0] in lookup_ids
    )
    assert store.of(batch_df.limit(0)).isEmpty()
    store.merge(ledgers.build_add_changes(batch_df))
    added = {(n, song_id) for n in lookup_ids for song_id in "bc"}
    assert workspace.stored("playlist_ledgers") == sorted(added.union(stored))


def test_small_batch_reads_under_one_megabyte_per_playlist_from_large_ledger_table(
    spark, workspace
):
    songs_df = spark.range(2_000_000).selectExpr(
        "id DIV 50 AS playlist_id", "md5(string(id)) AS song_id"
    )
    LedgerStore(workspace.warehouse).merge(ledgers.build_add_changes(songs_df))
    existing = (
        songs_df.filter("playlist_id % 5000 = 0")
        .groupBy("playlist_id")
        .agg({"song_id": "min"})
        .collect()
    )
    workspace.deliver(
        "playlist_files",
        [
            make_playlist_file(n, n, "queue", [song_id, "new"])
            for n, song_id in existing
        ],
    )
    bytes_read = measure_bytes_read(
        spark, lambda: workspace.stream(stream_playlist_sync)
    )
    assert workspace.stored("playlist_additions", "song_id") == [("new",)] * len(
        existing
    )
    stored_bytes = sum(
        size
        for size, _ in stat_parquet_files(
            Path(workspace.output_dir, "playlist_ledgers")
        ).values()
    )
    assert bytes_read < len(existing) * 10**6 < stored_bytes / 8


def test_updating_one_playlist_avoids_full_scan_of_playlist_creations(spark, workspace):
    creations_df = spark.range(400_000).selectExpr(
        "id AS playlist_id",
        "md5(string(id)) AS remote_id",
        "string(NULL) AS error",
        "1 AS run_number",
    )
    Journal(workspace.warehouse, "playlist_creations").add(creations_df)
    stored_bytes = sum(
        size for size, _ in stat_parquet_files(workspace.output_dir).values()
    )
    # Creating the playlist has superseded its ledger file.
    for queue in [["a"], ["a", "b"]]:
        workspace.given(
            playlist_files=[
                make_playlist_file(1, 7, "queue", queue),
                make_playlist_file(2, 7, "ledger", ["b"]),
            ]
        )
        bytes_read = measure_bytes_read(
            spark, lambda: workspace.run(publishing.update_playlists)
        )
    [remote_id] = values(creations_df.filter("playlist_id = 7"), "remote_id")
    assert workspace.stored("playlist_additions", "remote_id", "song_id") == [
        (remote_id, "a"),
        (remote_id, "b"),
    ]
    assert bytes_read < stored_bytes / 5


def test_ledgers_are_bootstrapped_from_input_table(workspace):
    workspace.given(playlist_ledgers=[(1, "a"), (2, "z")])
    given_single_queue(workspace, 1, json.dumps(["a", "b"]))
    assert values(workspace.run(publishing.update_playlists), "song_id") == ["b"]
    assert workspace.stored("playlist_ledgers") == [(1, "a"), (1, "b"), (2, "z")]
