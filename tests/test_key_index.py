"""Check that key index lookups match a plain join and that their cost scales with batch size."""

import hashlib
import re
from pathlib import Path

import duckdb
import pytest

from tests.support import (
    Workspace,
    make_album_item,
    stat_parquet_files,
    create_df,
    response,
    rows,
    settings,
    song,
    stopping_at,
    make_album_tracks_body,
    values,
)
from tuneloom.runtime import materialize
from tuneloom.sources import key_index
from tuneloom.sources.key_index import KeyIndex
from tuneloom.streaming import catalog

EDGE_CASE_IDS = [
    "",
    " s1",
    "S1",
    "it's",
    "back\\slash",
    "${env:HOME}",
    "nul\x00",
    "é🎵",
    "x" * 5000,
]


def ids(spark, song_ids):
    return materialize(create_df(spark, "song_id STRING", zip(song_ids)))


def make_songs_index(workspace, *columns):
    return KeyIndex(workspace.warehouse, "songs", ["song_id", *columns])


@pytest.fixture
def stocked(spark, workspace, monkeypatch):
    """Populate several buckets of songs, a third of them under one hot key, and append two more directories."""
    monkeypatch.setattr(key_index, "BUCKET_BYTES", 2000)
    workspace.given(
        songs=[song(f"s{n}", n) for n in range(600)]
        + [song("hot")] * 300
        + [song(None)]
    )
    workspace.warehouse.append(
        "songs", create_df(spark, "song_id STRING, response_id BIGINT", [("early", 7)])
    )
    workspace.warehouse.append("songs", ids(spark, EDGE_CASE_IDS))
    return workspace


@pytest.mark.parametrize(
    ("listed", "per_bucket"), [(4096, 10**6), (5, 10**6), (5, 100)]
)
def test_filter_and_join_lookups_return_same_rows(
    spark, stocked, monkeypatch, listed, per_bucket
):
    monkeypatch.setattr(key_index, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(key_index, "MAX_KEYS_PER_BUCKET", per_bucket)
    keys = [
        *EDGE_CASE_IDS,
        "early",
        "hot",
        "s1",
        "s1",
        None,
        *(f"s{n}" for n in range(300, 4300)),
    ]
    stored = stocked.stored("songs", "song_id", "artist_id")
    index = make_songs_index(stocked, "artist_id")
    matched_keys = {song_id for song_id, _ in stored} & set(keys) - {None}
    assert rows(index.matching(ids(spark, keys))) == [
        row for row in stored if row[0] in matched_keys
    ]
    index = make_songs_index(stocked)
    assert values(index.absent(ids(spark, keys)), "song_id") == [
        None,
        *sorted(set(keys) - matched_keys - {None}),
    ]
    assert (
        index.matching(ids(spark, [])).isEmpty()
        and index.absent(ids(spark, [])).isEmpty()
    )


def test_small_batch_prunes_buckets_and_files_are_sorted_with_bloom_filters(
    spark, stocked, capsys
):
    make_songs_index(stocked).matching(ids(spark, ["s3"])).explain("formatted")
    assert "EqualTo(song_id,s3)" in capsys.readouterr().out
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        make_songs_index(stocked).absent(ids(spark, ["s3"])).explain("formatted")
    assert re.search(r"SelectedBucketsCount: 1 out of (4|8)\b", capsys.readouterr().out)

    files = sorted(Path(stocked.output_dir).glob("songs/by-song_id-*/base/*.parquet"))
    key_ranges = []
    for file in files:
        sort_keys = [
            value
            for (value,) in duckdb.sql(f"SELECT key_order FROM '{file}'").fetchall()
        ]
        bloom_filter_query = f"SELECT path_in_schema FROM parquet_metadata('{file}') WHERE bloom_filter_offset > 0"
        assert sort_keys == sorted(sort_keys) and duckdb.sql(
            bloom_filter_query
        ).fetchall() == [("song_id",)]
        key_ranges.append((sort_keys[0], sort_keys[-1]))
    assert len(files) > 1 and sum(sorted(key_ranges), ()) == tuple(
        sorted(sum(key_ranges, ()))
    )


@pytest.mark.parametrize("listed", [0, 4096])
def test_only_batch_is_shuffled_when_broadcast_is_disabled(
    spark, stocked, monkeypatch, listed
):
    def iter_join_right_sides(node):
        if "Join" in node.nodeName():
            yield node.right().toString()
        for i in range(node.children().size()):
            yield from iter_join_right_sides(node.children().apply(i))

    monkeypatch.setattr(key_index, "MAX_LISTED_KEYS", listed)
    index = make_songs_index(stocked)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        unmatched_df = index.absent(ids(spark, ["s1", "early", "new"]))
        plan = unmatched_df._jdf.queryExecution().executedPlan()
        assert values(unmatched_df, "song_id") == ["new"]
    right_sides = list(iter_join_right_sides(plan))
    assert len(right_sides) == plan.toString().count("FileScan") - 1 > 1
    assert all(
        "Bucketed: true" in side and "Exchange" not in side for side in right_sides
    )


def test_narrower_key_type_matches_rows_in_table_without_declared_schema(
    spark, workspace
):
    workspace.warehouse.append(
        "numbers", create_df(spark, "number BIGINT", [(1,), (-2,)])
    )
    inserted_df = workspace.warehouse.insert_absent(
        "numbers", create_df(spark, "number INT", [(-2,), (3,)]), ["number"]
    )
    assert values(inserted_df, "number") == [3]


def test_index_files_are_reused_until_source_changes_and_leave_no_catalog_tables(
    spark, workspace
):
    def get_matching_ids():
        return values(
            make_songs_index(workspace).matching(ids(spark, "abcd")), "song_id"
        )

    workspace.given(songs=[song("a")])
    with stopping_at("songs"):
        get_matching_ids()
    assert get_matching_ids() == ["a"]
    index_files = stat_parquet_files(workspace.output_dir)
    workspace.warehouse.append("songs", ids(spark, "b"))
    assert (
        get_matching_ids() == ["a", "b"]
        and index_files.items() <= stat_parquet_files(workspace.output_dir).items()
    )
    workspace.given(songs=[song("a"), song("c")])
    assert get_matching_ids() == ["a", "b", "c"]
    workspace.warehouse.replace("songs", ids(spark, "d"))
    assert get_matching_ids() == ["d"]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("tuneloom_buckets")
    ]


def test_release_batch_bytes_read_stay_bounded_when_history_grows_tenfold(
    spark, tmp_path_factory
):
    def make_id(kind, number):
        return hashlib.md5(f"{kind}{number}".encode()).hexdigest()[:22]

    def get_bytes_read():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    def measure_batch_io(num_albums):
        workspace = Workspace(spark, tmp_path_factory.mktemp("history"))
        workspace.given(
            songs=[song(make_id("song", n)) for n in range(5 * num_albums)],
            followed_artists=[(n, make_id("band", n)) for n in range(num_albums)],
            album_track_responses=[
                response(
                    n,
                    make_id("album", n),
                    make_album_tracks_body(make_id("song", n), make_id("new", n)),
                )
                for n in range(num_albums)
            ],
        )
        for number in [1, 2]:
            poll = response(
                number,
                make_id("band", number),
                {"items": [make_album_item(make_id("album", number), "2025-06-01")]},
            )
            workspace.deliver("album_responses", [poll])
            bytes_before = get_bytes_read()
            inserted_df = workspace.stream(catalog.stream_new_releases)
            bytes_read = get_bytes_read() - bytes_before
        assert values(inserted_df, "song_id") == sorted(
            [make_id("new", 1), make_id("new", 2)]
        )
        return bytes_read, sum(
            size for size, _ in stat_parquet_files(workspace.data_dir).values()
        )

    # Hadoop does not count vectored reads.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        (small_bytes_read, _), (large_bytes_read, large_history_bytes) = map(
            measure_batch_io, [20_000, 200_000]
        )
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    assert (
        large_bytes_read < 1.5 * small_bytes_read
        and large_bytes_read < large_history_bytes / 20
    )
