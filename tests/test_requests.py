"""Test that the optimizations that avoid scoring the full catalog per group do not change any result."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    create_df,
    make_play,
    rows,
    run_sql,
    song,
    values,
)
from tuneloom.operators import features, own_plays
from tuneloom.operators.requests import artist_cap_candidates, count_pool_hits
from tuneloom.plans import recommend, requests, sql


@pytest.mark.parametrize(("better_songs", "artists"), [(14, 1), (99, 101)])
def test_near_tie_at_artist_cap_or_pool_limit_prefers_smaller_song_id(
    workspace, better_songs, artists
):
    song_ids = [*(f"top{i}" for i in range(better_songs)), "a", "b"]
    night_play_counts = dict.fromkeys(song_ids, 1) | {"a": 39_999, "b": 40_000}
    workspace.given(
        songs=[song(song_id, i % artists) for i, song_id in enumerate(song_ids)],
        artists=[],
        genres=[],
        listening_records=[
            *(
                row
                for song_id, count in night_play_counts.items()
                for row in [make_play("somebody", song_id)] * count
            ),
            *(make_play("somebody", song_id, "2025-01-01T12:00") for song_id in "ab"),
        ],
        playlist_requests=[(1, ["Ann"], "night")],
    )
    pool_df = workspace.run(requests.request_pools).select(
        "pool_rank", "song_id", "score"
    )
    assert values(pool_df.filter(f"pool_rank > {better_songs}"), "song_id") == ["a"]
    assert_same_rows(
        pool_df,
        workspace.run(recommend.top_pool, listeners=["Ann"], genre=None).select(
            pool_df.columns
        ),
    )


def test_pool_includes_lower_ranked_songs_when_top_artists_have_low_affinity(workspace):
    artist_by_song = {
        f"{artist_id:02}-{i:02}": artist_id
        for artist_id in range(40)
        for i in range(16)
    }
    artist_by_song |= {f"favourite-{i}": 99 for i in range(500)}
    low_affinity_artists = range(25)
    workspace.given(
        songs=[
            song(song_id, artist_id) for song_id, artist_id in artist_by_song.items()
        ],
        artists=[],
        genres=[],
        listening_records=[
            *(make_play("somebody", song_id) for song_id in artist_by_song),
            *(
                make_play("Ann", f"{artist_id:02}-00")
                for artist_id in low_affinity_artists
            ),
            *[make_play("Ann", "favourite-0")] * 2,
        ],
        playlist_requests=[(1, ["Ann"], "night"), (2, ["nobody"], "night")],
    )
    pools_df = workspace.run(requests.request_pools)
    assert_same_rows(
        pools_df, run_sql(workspace.data_dir, sql.load_statement("request_pools"))
    )
    assert rows(pools_df.filter("pool_rank IN (1, 100)"), "playlist_id", "song_id") == [
        (1, "25-00"),
        (1, "31-09"),
        (2, "00-00"),
        (2, "06-09"),
    ]


def test_discovery_finds_unplayed_songs_for_group_with_large_history(workspace):
    workspace.given(
        songs=[song(f"s{i}") for i in range(4000)],
        artists=[],
        genres=[],
        listening_records=[make_play("Ann", f"s{i}") for i in range(2500)]
        + [make_play("Bo", "s0")],
        playlist_requests=[
            (1, ["Ann"], "night"),
            (2, ["Bo"], "night"),
            (3, ["Ann"], "morning", None, False),
        ],
    )
    playlists_df = workspace.run(requests.recommend_from_own_plays)
    assert_same_rows(
        playlists_df,
        run_sql(workspace.data_dir, sql.load_statement("recommend_from_own_plays")),
    )
    assert rows(playlists_df.groupBy("playlist_id").count()) == [
        (1, 15 + 10),
        (2, 1 + 10),
        (3, 15),
    ]


def test_party_songs_spreads_skewed_listener_across_partitions(spark):
    members_df = spark.range(10).selectExpr(
        "id AS party_id", "string(id DIV 1000) AS user_name"
    )
    count_exprs = [f"1L AS {column}" for column in ["plays", *features.RATIOS.values()]]
    plays_df = spark.range(400).selectExpr(
        "string(id DIV 1000) AS user_name", "string(id) AS song_id", *count_exprs
    )
    totals_df = own_plays.party_songs(
        members_df, plays_df, spark.range(400).selectExpr("string(id) AS song_id")
    )
    plays_per_partition = values(
        totals_df.groupBy(spark_partition_id()).agg(F.sum("plays").alias("plays")),
        "plays",
    )
    assert (
        sum(plays_per_partition) == 10 * 400
        and max(plays_per_partition) < sum(plays_per_partition) / 4
    )


def test_artist_cap_keeps_top_songs_and_spreads_across_partitions(spark):
    songs = [
        ("*", f"{i:04}", i % 100 if i < 1000 else 100, i / 3000) for i in range(3000)
    ]
    eligible_df = create_df(
        spark,
        "genre STRING, song_id STRING, artist_id BIGINT, night_ratio DOUBLE",
        songs,
    ).selectExpr(
        "*",
        "1 - night_ratio AS morning_ratio",
        "0D AS afternoon_ratio",
        "50 AS popularity",
        "true AS is_listened_before",
    )
    settings_df = create_df(
        spark,
        "genre STRING, time_of_day STRING, underground BOOLEAN",
        [("*", "night", False)],
    )
    capped_rows = rows(
        artist_cap_candidates(eligible_df, settings_df),
        "song_id",
        "spare",
        spark_partition_id(),
    )
    assert [row[:2] for row in capped_rows] == [
        (f"{i:04}", False) for i in [*range(1000), *range(2985, 3000)]
    ]
    assert (
        max(Counter(partition_id for _, _, partition_id in capped_rows).values())
        < len(capped_rows) / 3
    )


def test_count_pool_hits_deduplicates_hits_and_keeps_size_of_pools_without_hits(spark):
    pool_rows = [
        (group_id, song_id, rank)
        for group_id in (1, 2, 3)
        for rank, song_id in enumerate("abcd"[: group_id + 1], 1)
    ]
    members = [(1, "Ann"), (1, "Bo"), (2, "Cy"), (2, "Di"), (3, "Bo"), (3, "Cy")]
    holdout_plays = [
        ("Ann", "a", False),
        ("Ann", "b", None),
        *[("Bo", "b", False)] * 2,
        ("Cy", "a", True),
        ("Ed", "c", False),
    ]
    hits_df = count_pool_hits(
        create_df(spark, "group_id BIGINT, song_id STRING, pool_rank INT", pool_rows),
        create_df(spark, "group_id BIGINT, user_name STRING", members),
        create_df(
            spark, "user_name STRING, song_id STRING, skipped BOOLEAN", holdout_plays
        ),
    )
    assert rows(hits_df) == [
        (1, 2, 2, 1.0, 1),
        (2, 3, 0, 0.0, None),
        (3, 4, 1, 0.25, 2),
    ]
