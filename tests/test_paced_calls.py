"""Test rate limiting of service calls and which calls are replayed after an interruption."""

import time
from collections import Counter

import pytest

from tests.support import (
    CallLog,
    export_files,
    create_df,
    record,
    rows,
    stopping_at,
    values,
)
from tuneloom.plans import lookups
from tuneloom.sources.lookups import Pace, call_per_key
from tuneloom.sources.progress import split_into_batches

SONG_IDS = [f"s{number}" for number in range(10)]


@pytest.fixture
def calls(workspace):
    workspace.given(
        export_files=export_files(
            {"Ann/audio.json": [record(song_id) for song_id in SONG_IDS]}
        )
    )
    return CallLog(workspace.folder)


def make_flaky_service(call_log):
    """Return job options for a fake service that succeeds for even-numbered songs and times out for the rest."""
    record_call = call_log.recorder()

    def lookup(lookup_key, service=None):
        record_call(lookup_key)
        if int(lookup_key[1:]) % 2:
            raise TimeoutError("no answer")
        return 200, "{}"

    return {"lookup": lookup, "callers": 2, "calls_per_second": 100, "wave_calls": 3}


@pytest.mark.parametrize("callers", [1, 3, 1000])
def test_rate_limit_is_cluster_wide_regardless_of_concurrency(spark, callers):
    rate = 20
    keys_df = create_df(
        spark, "lookup_key STRING", [(str(number),) for number in range(120)]
    ).coalesce(1)
    responses_df = call_per_key(
        keys_df, lambda lookup_key: (200, f"{time.time():.6f}"), Pace(rate, callers)
    )
    timestamps = [float(ts) for ts in values(responses_df, "body")]
    peak_window_calls = max(
        sum(start <= ts < start + 2 for ts in timestamps) for start in timestamps
    )
    assert 0.7 * 2 * rate <= peak_window_calls <= 1.1 * 2 * rate


def test_live_service_is_rate_limited_by_default_and_batch_size_follows_rate(spark):
    live_pace = Pace.of_job(True, None)
    assert (live_pace.calls_per_second, live_pace.wave_size(spark)) == (10, 3000)
    assert Pace(callers=2, pause_seconds=1).wave_size(spark) == 600
    for invalid_options in [
        {"calls_per_second": 0},
        {"callers": 0},
        {"wave_calls": 0},
        {"pause_seconds": -1},
    ]:
        with pytest.raises(ValueError, match="positive"):
            Pace(**invalid_options)


@pytest.mark.parametrize(
    ("count", "expected"), [(0, [[]]), (2, [[0, 1]]), (5, [[0, 1], [2, 3], [4]])]
)
def test_batches_contain_each_row_exactly_once(spark, count, expected):
    batches = list(split_into_batches(spark.range(count), "id", 2))
    assert [(values(batch.rows, "id"), batch.size) for batch in batches] == [
        (ids, len(ids)) for ids in expected
    ]
    assert [batch.is_last for batch in batches] == [False] * (len(batches) - 1) + [True]


def test_interrupted_fetch_replays_one_batch_without_storing_duplicate_attempts(
    workspace, calls
):
    with stopping_at("track_responses", after=2):
        workspace.run(
            lookups.fetch_pending_answers,
            services=["tracks"],
            **make_flaky_service(calls),
        )
    fetched_df = workspace.run(
        lookups.fetch_pending_answers, services=["tracks"], **make_flaky_service(calls)
    )
    assert rows(fetched_df, "response_id", "lookup_key") == list(
        enumerate(SONG_IDS, start=1)
    )
    assert len(workspace.stored("track_responses")) == 10
    assert Counter(calls.take()) == Counter(zip(SONG_IDS + SONG_IDS[6:9]))

    workspace.run(
        lookups.fetch_pending_answers, services=["tracks"], **make_flaky_service(calls)
    )
    assert calls.take() == list(zip(SONG_IDS[1::2]))


@pytest.mark.parametrize(
    ("table", "after", "repeated"),
    [
        ("track_lookups", 1, SONG_IDS[3:6]),
        ("track_responses", 0, []),
        ("lookup", 1, []),
    ],
)
def test_interrupted_track_lookup_resumes_without_storing_duplicate_attempts(
    workspace, calls, table, after, repeated
):
    with stopping_at(table, after):
        workspace.run(lookups.lookup_tracks, **make_flaky_service(calls))
    lookups_df = workspace.run(lookups.lookup_tracks, **make_flaky_service(calls))
    assert rows(lookups_df, "lookup_key", "failed") == list(
        zip(SONG_IDS, [False, True] * 5)
    )
    assert workspace.stored("track_responses", "response_id", "lookup_key") == list(
        enumerate(SONG_IDS, start=1)
    )
    assert Counter(calls.take()) == Counter(zip(SONG_IDS + repeated))
