import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import parse_utc, create_df, rows
from tuneloom.functions import json_text, text, times


def evaluate_expression(spark, expression, inputs, name="value", kind="STRING"):
    df = create_df(spark, f"{name} {kind}", [(value,) for value in inputs])
    return dict(rows(df.select(name, expression.alias("result"))))


def test_primary_tag_is_first_non_blank_tag(spark):
    cases = {
        "[1] Indie Rock , pop": "indie rock",
        " , Jazz": "jazz",
        "\u00a0\t;Dream  Pop[23] ;x": "dream  pop",
        "[a]": "[a]",
        "rock;pop": "rock",
        "[12]": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, text.extract_primary_tag("value"), cases) == cases


def test_primary_tag_splits_only_on_given_separators(spark):
    assert evaluate_expression(
        spark, text.extract_primary_tag("value", ","), ["rock;pop, x"]
    ) == {"rock;pop, x": "rock;pop"}
    assert evaluate_expression(
        spark, text.extract_primary_tag("value", "^]-"), ["a,b]c"]
    ) == {"a,b]c": "a,b"}


def test_last_word_preserves_special_characters(spark):
    cases = {
        "My Data B+o": "B+o",
        "a%20b": "a%20b",
        "x\u00a0y\t ": "y",
        "  ": None,
        "": None,
    }
    assert evaluate_expression(spark, text.last_word("value"), cases) == cases


def test_artist_key_normalizes_case_and_trims_spaces_but_preserves_accents(spark):
    cases = {
        " émile ": "ÉMILE",
        "Emile": "EMILE",
        "a  b": "A  B",
        "\ta": "\tA",
        "Straße": "STRASSE",
        None: None,
    }
    assert evaluate_expression(spark, text.artist_key("value"), cases) == cases


def test_extract_song_id_strips_all_track_prefixes(spark):
    cases = {
        "spotify:track:a": "a",
        "spotify:track:spotify:track:b": "b",
        "local:file:c": "local:file:c",
    }
    assert evaluate_expression(spark, text.extract_song_id("value"), cases) == cases


def test_parses_timestamps_as_utc_regardless_of_session_time_zone(spark):
    cases = {
        "2025-05-04T08:44:04Z": parse_utc("2025-05-04T08:44:04"),
        "2025-03-09T02:30:00": parse_utc("2025-03-09T02:30:00"),
        "2025-05-04T08:44:04.123456+05:30": parse_utc("2025-05-04T03:14:04.123456"),
        "2025-05-04 08:44-0700": parse_utc("2025-05-04T15:44"),
        "2025-05-04": parse_utc("2025-05-04"),
        "2025-02-30T00:00:00Z": None,
        "T08:00:00": None,
        "2025": None,
        "now": None,
        "": None,
    }
    assert (
        evaluate_expression(spark, times.parse_iso_timestamp(col("value")), cases)
        == cases
    )


def test_time_bucket_default_boundaries(spark):
    cases = {
        parse_utc("2025-01-01T09:59:59.999999"): "NIGHT",
        parse_utc("2025-01-01T10:00"): "MORNING",
        parse_utc("2025-01-01T17:59:59"): "MORNING",
        parse_utc("2025-01-01T18:00"): "AFTERNOON",
        parse_utc("1969-12-31T23:59:59.5"): "AFTERNOON",
        parse_utc("2025-01-02T00:00"): "NIGHT",
        None: "NIGHT",
    }
    assert (
        evaluate_expression(spark, times.time_bucket("value"), cases, kind="TIMESTAMP")
        == cases
    )


def test_time_bucket_uses_custom_hours_and_time_zone(spark):
    berlin_dayparts = times.Dayparts(
        morning=(6, 11), afternoon=(12, 17), zone="Europe/Berlin"
    )
    cases = {
        parse_utc("2025-01-01T10:30"): "MORNING",
        parse_utc("2025-07-01T10:30"): "AFTERNOON",
        parse_utc("2025-07-01T16:00"): "NIGHT",
    }
    assert (
        evaluate_expression(
            spark, times.time_bucket("value", berlin_dayparts), cases, kind="TIMESTAMP"
        )
        == cases
    )


def test_weeks_begin_on_sunday_at_midnight_utc(spark):
    cases = {
        parse_utc("2025-05-24T23:59:59"): date(2025, 5, 18),
        parse_utc("2025-05-25"): date(2025, 5, 25),
    }
    assert (
        evaluate_expression(spark, times.utc_week("value"), cases, kind="TIMESTAMP")
        == cases
    )


def test_partial_release_date_sorts_just_before_period_start(spark):
    week_expr = times.release_week(times.weeks_between("2025-05-25", "2025-06-01"))
    cases = {
        "2025-05-25": date(2025, 5, 25),
        "2025-06": date(2025, 5, 25),
        "2025-06-01": date(2025, 6, 1),
        "2025-06-08": None,
        "2025-05": None,
        "2025": None,
        None: None,
    }
    assert evaluate_expression(spark, week_expr, cases, name="release_date") == cases


@pytest.mark.parametrize(
    "bounds", [("2025-05-26", "2025-06-01"), ("2025-06-01", "2025-05-25")]
)
def test_weeks_between_rejects_non_sunday_or_reversed_bounds(bounds):
    with pytest.raises(ValueError, match="Sundays"):
        times.weeks_between(*bounds)


def test_json_parsing_requires_single_complete_document_of_declared_type(spark):
    # The invalid documents are synthetic test cases.
    invalid_docs = [
        '{"n": 1}',
        '[{"n": 1}] x',
        '[{"n": 1}]]',
        '[{"n": 1}],[]',
        "[{'n': 1}]",
        '[{"n": 1},]',
        "[{",
        "",
        None,
    ]
    invalid_docs += ['[{"n": 1}],[{"n": 2}]]', '[{"n": 1}],null] junk']
    raw_df = create_df(
        spark,
        "value STRING",
        [(value,) for value in [*invalid_docs, ' [{"n": "x"}, {"n": 2}]\n', "[]"]],
    )
    parsed_df = json_text.with_parsed_json(
        raw_df, "parsed", "value", "ARRAY<STRUCT<n INT>>"
    ).dropna()
    assert [numbers for _, numbers in rows(parsed_df, "value", "parsed.n")] == [
        [None, 2],
        [],
    ]


@pytest.mark.parametrize(
    "ids", [[], ["a"], ['q"', "back\\slash", "é/😀", 'a","b', "line\nbreak"]]
)
def test_indented_json_matches_json_dumps(spark, ids):
    json_df = create_df(spark, "ids ARRAY<STRING>", [(ids,)]).select(
        json_text.to_indented_json(col("ids"))
    )
    assert json_df.first()[0] == json.dumps(ids, indent=4, ensure_ascii=False)
