"""All archive records here are made up for the tests."""

import random
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    collect_by_id,
    create_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import settings
from tuneloom.llm.documents import bloom_prefilter
from tuneloom.llm.revisits import resolve_revisits
from tuneloom.llm.warc_records import canonical_url, parse_records

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
LAST_MODIFIED_HEADER = "Last-Modified: Sun, 01 Dec 2024 00:00:00 GMT"


def record(
    warc_type,
    name,
    url,
    minute,
    status,
    headers,
    payload,
    fields,
    line_ending="\r\n",
    blank_line="\r\n",
):
    block = (
        line_ending.join([f"HTTP/1.1 {status} Reason", *headers, blank_line]).encode()
        + payload
    )
    timestamp = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minute or 0)
    warc_headers = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    warc_headers += [f"WARC-Date: {timestamp:%Y-%m-%dT%H:%M:%SZ}"] * (
        minute is not None
    )
    return (
        "\r\n".join(
            ["WARC/1.1", *warc_headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, url, minute, *headers, payload=b"page", status=200, fields=()):
    return record("response", name, url, minute, status, headers, payload, fields)


def revisit(name, url, minute, *headers, fields=()):
    return record(
        "revisit", name, url, minute, 304, headers, b"", [NOT_MODIFIED_HEADER, *fields]
    )


def parsed(spark, records):
    return parse_records(
        with_conflicting_columns(
            create_df(spark, [(raw,) for raw in records], "record binary")
        )
    )


def resolved(spark, records, **options):
    return collect_by_id(
        resolve_revisits(with_conflicting_columns(parsed(spark, records)), **options),
        "record_id",
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user@WWW.Example.ORG:443?b=2&utm_source=x&a=1#top": "example.org/?a=1&b=2",
        "<http://example.org.:80/Path/a b>": "example.org/Path/a%20b",
        "http://example.org:8080/x/?gclid=1": "example.org:8080/x/",
        "http://m.example.org/?utm=1": "m.example.org/?utm=1",
        "http://example.org/%7ejo/%7Ejo/%c3%a9%2f100%?%61=%26": "example.org/~jo/~jo/%C3%A9%2F100%?a=%26",
        "http://example.org/a/b/../../../x/./.y//z/%2e%2e": "example.org/x/.y//",
        "http://example.org:443/": "example.org:443/",
        "dns:example.org": None,
        "http:///x": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            create_df(spark, enumerate(cases))
            .select("text", canonical_url(col("text")))
            .collect()
        )
        == cases
    )


def test_parses_records_as_bytes(spark):
    payload = bytes(range(256)) * 8_000 + b"\r\n\r\nend"
    raw = response(
        "r",
        "http://example.org/é",
        0,
        "X-Long: a",
        "\tb",
        "x-long:c:d",
        payload=payload,
    )
    complete, truncated, malformed, null_row = parsed(
        spark, [raw, raw[:-10], b"\xff junk", None]
    ).collect()
    assert (complete.target_uri, complete.status, complete.truncated) == (
        "http://example.org/é",
        200,
        False,
    )
    assert complete.payload == payload
    assert complete.headers == [("X-Long", "a b"), ("x-long", "c:d")]
    assert (
        truncated.truncated and malformed.warc_type is None and null_row.payload is None
    )


def test_http_headers_end_at_first_lf_or_crlf_blank_line(spark):
    line_endings = ["\n", "\r\n"]
    payloads = [
        b"one line",
        b"first\r\n\r\nsecond\n\nthird",
        b"\r\nstarts blank",
        b"\n\n",
        b"",
    ]
    cases = list(product(payloads, line_endings, line_endings))
    records = [
        record(
            "response", "r", "http://a.org", 0, 200, ["A: b", " c"], body, [], *endings
        )
        for body, *endings in cases
    ]
    actual = parsed(spark, records).select("status", "headers", "payload").collect()
    assert actual == [(200, [("A", "b c")], payload) for payload, _, _ in cases]


def test_bloom_prefilter_drops_unmatched_rows_before_shuffle(spark):
    df = spark.range(200_000)
    filtered_df = bloom_prefilter(df, df.filter("id % 100 = 0"), ["id"])
    assert (
        filtered_df.filter("id % 100 = 0").count() == 2_000
        and filtered_df.count() < 2_100
    )
    assert get_executed_plan(filtered_df).count("Exchange hashpartitioning") == 1


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Type: text/html",
        "Content-Length: 4",
        'ETag: "1"',
        "vary: A",
        "Vary: B",
        "Expires: 0",
        "Age: 1",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Set-Cookie: x",
        'etag: "1"',
        "VARY: C",
        "Date: now",
        "Connection: age",
        "Age: 9",
    ]
    records = [
        response("r", "http://a.org", 0, *original_headers),
        revisit("v", "https://www.A.org/#x", 1, *revisit_headers),
    ]
    row = resolved(spark, records)["v"]
    assert (row.outcome, row.original_id, row.payload) == ("resolved", "r", b"page")
    retained_headers = [original_headers[i] for i in [0, 1, 5, 6]]
    assert [f"{name}: {value}" for name, value in row.headers] == [
        *retained_headers,
        'etag: "1"',
        "VARY: C",
        "Date: now",
    ]


def test_cache_validators_determine_outcome(spark):
    digest_header = "WARC-Payload-Digest: {}".format
    cases = [
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (
            ['ETag: "1"', LAST_MODIFIED_HEADER],
            ['ETag: "2"', LAST_MODIFIED_HEADER],
            "validator_mismatch",
        ),
        (['ETag: "1"', LAST_MODIFIED_HEADER], [LAST_MODIFIED_HEADER], "resolved"),
        (
            [LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER.replace("01", "08")],
            "validator_mismatch",
        ),
        (['ETag: "1"'], [LAST_MODIFIED_HEADER], "no_validator"),
        ([digest_header("sha1:AA")], [digest_header("SHA1:aa")], "resolved"),
        (
            ['ETag: "1"', digest_header("sha1:AA")],
            ['ETag: "1"', digest_header("sha1:BB")],
            "validator_mismatch",
        ),
        ([digest_header("sha1:AA")], [digest_header("md5:BB")], "no_validator"),
    ]
    records = [
        build_record(
            str(i),
            f"http://a.org/{i}",
            minute,
            *headers,
            fields=[x for x in headers if x.startswith("WARC")],
        )
        for i, (original_headers, revisit_headers, _) in enumerate(cases)
        for minute, (build_record, headers) in enumerate(
            [(response, original_headers), (revisit, revisit_headers)]
        )
    ]
    actual = resolved(spark, records)
    assert [actual[str(i)].outcome for i in range(len(cases))] == [
        outcome for _, _, outcome in cases
    ]
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome != "resolved")
        for row in actual.values()
    )


def test_matches_only_the_latest_prior_complete_response(spark):
    url, etag = "http://a.org/", 'ETag: "1"'
    records = [
        revisit("early", url, 0, etag),
        response("old", url, 0, etag),
        *[
            response(record_id, url, 1, 'ETag: "2"')
            for record_id in ["tie-a", "tie-b", "tie-b"]
        ],
        response("error", url, 2, etag, status=503),
        response("partial", url, 3, etag, status=206),
        response("cut", url, 4, etag, fields=["WARC-Truncated: length"]),
        revisit("late", url, 9_000, etag),
        revisit("undated", url, None, etag),
        revisit("nowhere", "dns:a.org", 5, etag),
        record(
            "revisit",
            "by-digest",
            url,
            5,
            200,
            [],
            b"",
            ["WARC-Profile: x/revisit/identical-payload-digest"],
        ),
        None,
    ]
    assert {
        record_id: (row.original_id, row.outcome)
        for record_id, row in resolved(spark, records).items()
    } == {
        "late": ("tie-b", "validator_mismatch"),
        **dict.fromkeys(["early", "undated", "nowhere"], (None, "no_original")),
    }


@pytest.mark.parametrize("period_seconds, in_place", [(60, 100), (86_400, 2)])
def test_skewed_urls_match_brute_force(spark, monkeypatch, period_seconds, in_place):
    monkeypatch.setattr("tuneloom.llm.revisits.MAX_REVISITS_IN_PLACE", in_place)
    rng = random.Random(0)
    events = [
        (f"{n:04}", f"http://a.org/{n % 3 and n % 40}", rng.randrange(3_000), n % 5 < 2)
        for n in range(900)
    ]
    records = [
        (response if is_response else revisit)(record_id, url, minute, 'ETag: "1"')
        for record_id, url, minute, is_response in events
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = resolved(spark, records, period_seconds=period_seconds)
    for record_id, url, minute, is_response in events:
        candidates = [
            (other_minute, other_id)
            for other_id, other_url, other_minute, other_is_response in events
            if other_is_response and other_url == url and other_minute < minute
        ]
        assert (
            record_id not in actual
            if is_response
            else actual[record_id].original_id == max(candidates, default=(0, None))[1]
        )


def test_preserves_duplicate_revisits_and_handles_empty_input(spark):
    records = [
        response("r", "http://a.org", 0, LAST_MODIFIED_HEADER),
        revisit("v", "http://a.org", 1, LAST_MODIFIED_HEADER),
    ] * 3
    assert [
        row.outcome for row in resolve_revisits(parsed(spark, records)).collect()
    ] == ["resolved"] * 3
    assert resolved(spark, []) == {}
