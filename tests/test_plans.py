"""Check the physical plans of the main jobs when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, run_sql, settings
from tuneloom.cli import find_jobs
from tuneloom.operators.pools import SETTING_COLUMNS
from tuneloom.plans import features, sql

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "Pandas",
    "MapInArrow",
]


@pytest.fixture
def executed_plans(monkeypatch, capsys):
    """Return a function that collects the physical plans of all Parquet writes so far and of a final result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def collect_plans(result_df):
        result_df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return collect_plans


def find_play_scans(plans):
    return re.findall(
        r"Location: .*listening_records\.parquet.*\n((?:PushedFilters: .*\n)?ReadSchema: .*)",
        plans,
    )


@pytest.mark.parametrize(
    "job", ["exports_to_playlist", "recommend_for_requests", "recommend_from_own_plays"]
)
def test_job_requires_no_broadcasts_cross_joins_or_python_udfs(
    spark, awkward_dir, executed_plans, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_jobs()[job](spark, awkward_dir)
        plans = executed_plans(result_df)
        assert_same_rows(result_df, run_sql(awkward_dir, sql.load_statement(job)))
    assert "SortMergeJoin" in plans
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []


def test_build_features_scans_plays_once_with_column_pruning(
    spark, awkward_dir, executed_plans
):
    [scan] = find_play_scans(
        executed_plans(features.build_features(spark, awkward_dir))
    )
    assert "loaded_at" not in scan


def test_refresh_features_pushes_down_loaded_at_filter(
    spark, awkward_dir, executed_plans
):
    _, incremental_scan = find_play_scans(
        executed_plans(
            features.refresh_features(spark, awkward_dir, cutoffs=["2025-05-10"])
        )
    )
    assert "GreaterThan(loaded_at" in incremental_scan


@pytest.fixture
def shuffles_of(spark, awkward_dir, executed_plans):
    """Return a function that runs a job and lists the input columns and partition keys of each hash shuffle."""

    def collect_shuffles(job, **options):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plans = executed_plans(find_jobs()[job](spark, awkward_dir, **options))
        exchanges = re.findall(
            r"Exchange\nInput .*: (.*)\nArguments: hashpartitioning(.*)", plans
        )
        assert exchanges
        return [
            [set(re.findall(r"(\w+)#", names)) for names in exchange]
            for exchange in exchanges
        ]

    return collect_shuffles


def find_unranked_song_shuffles(shuffles):
    return [
        keys
        for columns, keys in shuffles
        if columns & {"night_ratio", "fit"} and keys <= set(SETTING_COLUMNS)
    ]


def test_publish_request_playlists_avoids_genre_skew(shuffles_of):
    assert find_unranked_song_shuffles(shuffles_of("publish_request_playlists")) == []


def find_group_sampling_shuffles(shuffles):
    return [
        columns
        for columns, _ in shuffles
        if "group_id" in columns and columns & {"limit_lot", "discovery_lot"}
    ]


def test_recommend_for_requests_avoids_genre_skew_and_sampling_key_replication(
    shuffles_of,
):
    shuffles = shuffles_of("recommend_for_requests")
    assert find_group_sampling_shuffles(shuffles) == []
    assert find_unranked_song_shuffles(shuffles) == []


def test_backtest_avoids_genre_skew(shuffles_of):
    assert find_unranked_song_shuffles(shuffles_of("backtest_request_pools")) == []


def test_backtest_avoids_aqe_coalescing_in_joins_with_replicated_charts_and_pools(
    spark, awkward_dir, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_jobs()["backtest_request_pools"](spark, awkward_dir)
        assert result_df.collect()
        result_df.explain()
    exchanges = re.findall(
        r"AQEShuffleRead coalesced.*\n.*\n.*Exchange hashpartitioning(.*)",
        capsys.readouterr().out,
    )
    coalesced_keys = [set(re.findall(r"(\w+)#", keys)) for keys in exchanges]
    assert coalesced_keys
    assert [
        keys
        for keys in coalesced_keys
        if keys in [{"group_id", "artist_id"}, {"user_name", "song_id"}]
    ] == []


def test_songs_are_repartitioned_by_id_before_scoring_all_settings(shuffles_of):
    shuffles = shuffles_of("recommend_all_settings")
    assert [
        keys for columns, keys in shuffles if {"genre", "night_ratio"} <= columns
    ] == [{"song_id"}]


def test_recommend_from_own_plays_avoids_sampling_key_replication(shuffles_of):
    assert find_group_sampling_shuffles(shuffles_of("recommend_from_own_plays")) == []


def test_extra_random_walk_steps_do_not_shuffle_user_names_or_individual_edges(
    shuffles_of,
):
    def count_unpacked_shuffles(steps):
        shuffles = shuffles_of("group_artist_walk", listeners=["U1"], steps=steps)
        return sum(
            bool(columns & {"user_name", "listen_count"}) for columns, _ in shuffles
        )

    assert count_unpacked_shuffles(3) == count_unpacked_shuffles(1)
