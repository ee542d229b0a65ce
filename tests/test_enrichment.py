import json
import time
from pathlib import Path

import pytest

from tests.support import (
    make_album_item,
    parse_utc,
    export_files,
    create_df,
    record,
    response,
    rows,
    stopping_at,
    make_tags_body,
    make_track_body,
    make_album_tracks_body,
    values,
)
from tuneloom import schemas
from tuneloom.operators import genres
from tuneloom.plans import enrichment, history, ingest, lookups, releases
from tuneloom.sources.lookups import Pace, call_per_key


def make_history_export(*song_ids):
    return export_files({"Ann/audio.json": [record(song_id) for song_id in song_ids]})


def test_exports_consecutive_chunk_files_and_overwrites_on_rerun(workspace):
    def read_chunk_files():
        files = Path(workspace.output_dir, "artist_chunks.csv").glob("*/*.csv")
        return {file.parent.name: file.read_text().splitlines() for file in files}

    workspace.given(artists=[(7 * i, f"Band {i}") for i in reversed(range(31))])
    workspace.run(enrichment.export_artist_chunks)
    assert {name: len(lines) - 1 for name, lines in read_chunk_files().items()} == {
        "chunk_id=0": 15,
        "chunk_id=1": 15,
        "chunk_id=2": 1,
    }
    assert read_chunk_files()["chunk_id=2"] == [
        "artist_id,artist_name,row_in_chunk",
        "210,Band 30,0",
    ]
    workspace.run(enrichment.export_artist_chunks, chunk_size=40)
    assert list(read_chunk_files()) == ["chunk_id=0"]


def test_failed_tag_lookup_keeps_artist_and_is_reported(workspace):
    workspace.given(
        artists=list(enumerate(["Fine", "Spoilt", "Nameless", "Missing", "Unasked"])),
        tag_responses=[
            response(1, "Fine", make_tags_body("Rock", "Rock", "a,b")),
            response(2, "Fine", None, status=429),
            response(3, "Spoilt", make_tags_body("pop")),
            response(4, "Spoilt", "<html>"),
            response(5, "Nameless", make_tags_body("pop", None)),
            response(6, "Missing", make_tags_body("pop"), status=404),
        ],
    )
    tags = dict(rows(workspace.run(enrichment.fetch_artist_tags)))
    assert tags == {
        "Fine": "Rock;Rock;a,b",
        "Spoilt": "",
        "Nameless": "",
        "Missing": "",
        "Unasked": "",
    }
    assert dict(workspace.stored("failed_tag_lookups", "lookup_key", "reason")) == {
        "Spoilt": "bad_body",
        "Nameless": "bad_body",
        "Missing": "not_found",
        "Unasked": "never_asked",
    }


def test_failed_track_lookup_drops_song_and_is_reported(workspace):
    workspace.given(
        export_files=make_history_export("fine", "no_artist", "timed_out"),
        track_responses=[
            response(
                1,
                "fine",
                make_track_body(artists=["First", "Second"], explicit="maybe"),
            ),
            response(2, "no_artist", make_track_body(artists=[])),
            response(3, "timed_out", None, status=None),
            response(4, "unheard", make_track_body()),
        ],
    )
    tracks_df = workspace.run(enrichment.fetch_track_metadata)
    assert rows(tracks_df, "track_id", "artist", "explicit") == [
        ("fine", "First", None)
    ]
    assert workspace.stored("failed_track_lookups") == [
        ("no_artist", 200, "bad_body"),
        ("timed_out", None, "failed"),
    ]


def test_keyword_scorer_prefers_earliest_then_longest_whole_word_match(spark):
    labels = [
        (1, "pop", ["pop"]),
        (2, "punk", ["pop punk", "pop"]),
        (3, "rock", ["rock", "r.k", "(ü)", ""]),
    ]
    expected = {
        "pop punk": "punk",
        "pop punks": "pop",
        "rock pop punk": "rock",
        "popish-rock": "rock",
        "é(ü)": "rock",
    }
    tags_df = create_df(
        spark,
        "main_genre STRING",
        [(tag,) for tag in [*expected, "rockabilly", "rok", "pop2", "a(ü)"]],
    )
    scored_df = genres.keyword_scorer(
        tags_df, create_df(spark, schemas.TABLE_SCHEMAS["genres"], labels)
    )
    assert dict(rows(scored_df, "main_genre", "genre_name")) == expected


def given_tags(workspace, tags_by_artist):
    workspace.given(
        artists=list(enumerate(tags_by_artist)),
        tag_responses=[
            response(i, name, make_tags_body(*tags_by_artist[name].split(";")))
            for i, name in enumerate(tags_by_artist)
        ],
    )


def test_model_scores_each_distinct_tag_once_in_batches(spark, workspace):
    tag_count = spark.sparkContext.accumulator(0)
    call_count = spark.sparkContext.accumulator(0)

    def predict_last_label(tags, labels):
        tag_count.add(len(tags))
        call_count.add(1)
        return [labels[-1]] * len(tags)

    given_tags(
        workspace,
        {f"Band {i}": f"Tag {i % 100}" for i in range(200)} | {"Untagged": ""},
    )
    classified_df = workspace.run(
        enrichment.classify_artist_genres,
        scorer=genres.make_model_scorer(lambda: predict_last_label),
    )
    assert values(classified_df, "predicted_genre") == [None] + ["alternative"] * 200
    assert tag_count.value == 100 and call_count.value <= 10


def test_model_error_is_isolated_to_failing_tag_and_reported(workspace):
    def predict_with_errors(tags, labels):
        if "poison" in tags:
            raise ValueError("spat out")
        return [
            7 if tag == "odd" else "no such label" if tag == "wild" else labels[0]
            for tag in tags
        ]

    given_tags(
        workspace,
        {tag: tag for tag in ["Poison", "poison", "odd", "wild", *map(str, range(60))]},
    )
    classified_df = workspace.run(
        enrichment.classify_artist_genres,
        scorer=genres.make_model_scorer(lambda: predict_with_errors),
    )
    assert values(classified_df, "predicted_genre") == [None] * 4 + ["pop"] * 60
    type_failure, exception_failure = workspace.stored("failed_tags")
    assert type_failure[:2] == ("odd", 1) and exception_failure == (
        "poison",
        2,
        "spat out",
    )
    workspace.run(enrichment.classify_artist_genres)
    assert workspace.stored("failed_tags") == []


def test_error_report_distinguishes_failures_from_unlabelled_tags(workspace):
    given_tags(
        workspace,
        {"A": "Électro pöp", "B": "électro pöp", "C": "jazz", "D": "gym", "E": ""},
    )
    assert rows(workspace.run(enrichment.report_classifier_errors)) == [
        ("gym", 1, "no_label", None, None),
        ("jazz", 1, "labelled", "jazz", None),
        ("électro pöp", 2, "failed", None, "cannot encode é"),
    ]
    assert len(workspace.stored("classified_artists")) == 5


def test_tag_vocabulary_depends_on_separators(workspace):
    given_tags(
        workspace,
        {"A": "[1] Indie Rock , pop", "B": "Rock;pop", "C": " ;rock", "D": ""},
    )
    assert rows(workspace.run(enrichment.main_tag_vocabulary)) == [
        (",", ";rock", 1),
        (",", "indie rock", 1),
        (",", "rock;pop", 1),
        (",;", "indie rock", 1),
        (",;", "rock", 2),
    ]


def test_invalid_result_type_fails_only_affected_key(spark):
    results = {
        "a": (200, "fine"),
        "b": (200, {"not": "text"}),
        "c": ("OK", "fine"),
        "d": None,
        "e": (2**40, None),
    }
    responses_df = call_per_key(
        create_df(spark, "lookup_key STRING", zip(results)),
        lambda lookup_key: results[lookup_key],
    )
    assert rows(responses_df.selectExpr("lookup_key", "body", "error IS NULL")) == [
        ("a", "fine", True),
        *((key, None, False) for key in "bcde"),
    ]


def test_enrichment_uses_live_track_lookups(workspace):
    body = json.dumps(make_track_body("Fetched"))
    workspace.given(export_files=make_history_export("a"))
    workspace.run(
        lookups.lookup_tracks, lookup=lambda lookup_key: (200, body), callers=1
    )
    assert values(workspace.run(enrichment.fetch_track_metadata), "track_name") == [
        "Fetched"
    ]


def test_pending_lookups_report_first_matching_reason(workspace):
    attempts = [
        ("done", {}, 200),
        ("done", None, 500),
        ("spoilt", {}, 200),
        ("spoilt", "[]", 200),
        ("spoilt", "", 404),
    ]
    attempts += [
        ("gone", None, 500),
        ("gone", None, 404),
        ("late", None, 404),
        ("late", None, None),
    ]
    workspace.given(
        artists=list(enumerate(["done", "spoilt", "gone", "late", None])),
        tag_responses=[response(i, *attempt) for i, attempt in enumerate(attempts)],
        export_files=make_history_export("song"),
        followed_artists=[(None, "band"), (1, None)],
    )
    assert rows(workspace.run(lookups.pending_lookups)) == [
        ("albums", "band", 0, "never_asked"),
        ("tags", "gone", 2, "not_found"),
        ("tags", "late", 2, "failed"),
        ("tags", "spoilt", 3, "bad_body"),
        ("tracks", "song", 0, "never_asked"),
    ]


def test_replays_recorded_responses_by_week_without_duplicates_after_failure(workspace):
    first_week = parse_utc("2025-07-06")
    second_week = parse_utc("2025-07-13")
    replies = [
        ("tags", "Band", 429, None, parse_utc("2025-06-01")),
        ("tags", "Band", 200, "{}", second_week),
        ("tracks", "song", 200, "{}", parse_utc("2025-06-01")),
        ("tracks", "song", None, "timed out", first_week),
        (
            "albums",
            "band",
            200,
            json.dumps(
                {
                    "items": [
                        make_album_item("lp", "2025"),
                        make_album_item("ep", "2025"),
                    ]
                }
            ),
            first_week,
        ),
        ("album_tracks", "lp", 200, "[]", first_week),
        ("album_tracks", "lp", 200, "{}", parse_utc("2025-07-14")),
    ]
    workspace.given(
        artists=[(1, "Band")],
        export_files=make_history_export("song"),
        followed_artists=[(1, "band")],
        album_track_responses=[response(40, "ep", {})],
        service_replies=[(i, *reply) for i, reply in enumerate(replies)],
    )
    with stopping_at("album_track_responses"):
        workspace.run(lookups.fetch_pending_answers, callers=1)
    assert rows(
        workspace.run(lookups.fetch_pending_answers, callers=1).drop("body")
    ) == [
        ("album_tracks", "lp", first_week, 41, 200, False),
        ("album_tracks", "lp", second_week, 42, 200, False),
        ("albums", "band", first_week, 1, 200, True),
        ("tags", "Band", first_week, 1, 429, False),
        ("tags", "Band", second_week, 2, 200, True),
        ("tracks", "song", first_week, 1, None, False),
        ("tracks", "song", second_week, 2, None, False),
    ]
    assert (
        len(workspace.stored("album_track_responses")) == 3
        and len(workspace.stored("failed_fetches")) == 5
    )


def test_looks_up_each_track_once_and_retries_only_failed_calls(spark, workspace):
    call_count = spark.sparkContext.accumulator(0)

    def lookup(lookup_key):
        call_count.add(1)
        return {"a": (200, "answer"), "b": (404, None)}[lookup_key]

    workspace.given(export_files=make_history_export("a", "a", "b", "c"))
    expected = [
        ("a", 200, "answer", False),
        ("b", 404, None, False),
        ("c", None, None, True),
    ]
    first_run_df = workspace.run(lookups.lookup_tracks, lookup=lookup, callers=2)
    assert (
        rows(first_run_df) == rows(first_run_df) == expected and call_count.value == 3
    )
    assert (
        rows(workspace.run(lookups.lookup_tracks, lookup=lookup, callers=1)) == expected
        and call_count.value == 4
    )
    assert workspace.stored("failed_track_calls", "lookup_key", "error") == [
        ("c", "KeyError('c')")
    ]


def test_calls_are_rate_limited(spark):
    keys_df = create_df(spark, "lookup_key STRING", [("a",), ("b",), ("c",)])
    responses_df = call_per_key(
        keys_df,
        lambda lookup_key: (200, str(time.monotonic())),
        Pace(callers=1, pause_seconds=0.1),
    )
    timestamps = [float(body) for body in values(responses_df, "body")]
    assert max(timestamps) - min(timestamps) >= 0.2


def test_fetch_requests_only_pending_keys_and_feeds_downstream_jobs(workspace):
    body = json.dumps(make_track_body("Fetched"))
    workspace.given(
        export_files=make_history_export("done", "throttled", "unasked"),
        track_responses=[
            response(7, "done", make_track_body("Known")),
            response(8, "throttled", None, status=429),
        ],
    )
    options = {
        "services": ["tracks"],
        "lookup": lambda service, lookup_key: (200, body),
        "callers": 1,
    }
    fetched_df = workspace.run(lookups.fetch_pending_answers, **options)
    assert rows(fetched_df, "response_id", "lookup_key") == [
        (9, "throttled"),
        (10, "unasked"),
    ]
    assert workspace.run(lookups.fetch_pending_answers, **options).isEmpty()
    assert values(workspace.run(enrichment.fetch_track_metadata), "track_name") == [
        "Fetched",
        "Fetched",
        "Known",
    ]


def test_bootstraps_warehouse_from_exports_and_live_lookups(workspace):
    def fetch(service, payload):
        body = json.dumps(payload)
        options = {
            "lookup": lambda service, lookup_key: (200, body),
            "callers": 1,
            "poll_albums": True,
        }
        return values(
            workspace.run(lookups.fetch_pending_answers, services=[service], **options),
            "lookup_key",
        )

    workspace.given(
        export_files=make_history_export("heard"), followed_artists=[(1, "band")]
    )
    workspace.run(history.split_entities)
    assert (
        fetch("tags", make_tags_body("Folk")),
        fetch("tracks", make_track_body()),
    ) == (["Artist"], ["heard"])
    assert rows(workspace.run(ingest.ingest_history), "song_id", "genre_name") == [
        ("heard", "folk")
    ]

    assert (
        fetch("albums", {"items": []})
        == fetch("albums", {"items": [make_album_item("lp", "2025-05-30")]})
        == ["band"]
    )
    assert fetch("album_tracks", make_album_tracks_body("fresh")) == ["lp"]
    assert values(workspace.run(releases.load_new_releases), "song_id") == [
        "fresh",
        "heard",
    ]


def test_rejects_unknown_service(workspace):
    with pytest.raises(ValueError, match="lyrics"):
        workspace.run(lookups.fetch_pending_answers, services=["lyrics"], lookup=print)
