import json
from pathlib import Path

import pytest

from tests.support import make_play, rows, song, write_files
from tuneloom import cli


def run(workspace, job, *options):
    cli.main(
        [job, "--data", workspace.data_dir, "--output", workspace.output_dir, *options]
    )


def test_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        "recommend_playlist --listeners Ann Bo --no-discovery --seed 7".split()
    )
    assert (args.listeners, args.discovery, args.seed) == (["Ann", "Bo"], False, 7)
    assert (args.genre, args.time_of_day) == ("alternative", "night")
    assert parse_args("lookup_tracks --lookup json:loads".split()).lookup is json.loads


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "stream_song_ratios --output out",
        "lookup_tracks --lookup no:where",
        "top_pool --save-as pool",
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())


def test_invalid_option_value_prints_error_and_exits_nonzero(workspace, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(workspace, "top_pool", "--time-of-day", "evening")
    assert capsys.readouterr().err.startswith("tuneloom: Unknown time of day 'evening'")


def test_batch_job_prints_and_saves_result(workspace, capsys):
    workspace.given(
        listening_records=[make_play("Ann", "dawn chorus", "2025-01-01T05:00")]
    )
    run(
        workspace,
        "song_play_ratios",
        "--morning-hours",
        "5",
        "11",
        "--save-as",
        "early_ratios",
    )
    assert "dawn chorus" in capsys.readouterr().out
    assert workspace.stored("early_ratios", "morning_ratio") == [(1.0,)]


def test_save_to_catalog_overwrites_existing_table(spark, workspace):
    workspace.given(
        listening_records=[make_play("Ann", "a", "2025-01-01T05:00")],
        songs=[song("a")],
        artists=[],
        genres=[],
    )
    for time_zone in ["UTC", "Asia/Tokyo"]:
        run(
            workspace,
            "build_features",
            "--listeners",
            "Ann",
            "--time-zone",
            time_zone,
            "--save-to-catalog",
            "features",
        )
    assert rows(spark.sql("SELECT morning_ratio, ann_score FROM features")) == [
        (1.0, 1.0)
    ]


def test_streaming_job_processes_available_data_and_stops(workspace):
    landing_dir = write_files(workspace.landing_dir, {"a.csv": "artist_id\n1\n"})
    run(
        workspace,
        "bulk_load",
        "--landing",
        landing_dir,
        "--table",
        "artists",
        "--schema",
        "artist_id BIGINT",
    )
    assert workspace.stored("artists", "artist_id") == [(1,)]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [job for job in cli.find_jobs() if f"`{job}`" not in readme] == []
