import logging
import random
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from tests.support import parse_utc, create_df, rows, stopping_at, write_files
from tuneloom import runtime, schemas
from tuneloom.sources import csv_files, warehouse


def artists(spark, *artist_ids):
    return create_df(
        spark,
        schemas.TABLE_SCHEMAS["artists"],
        [(artist_id,) for artist_id in artist_ids],
    )


def test_stored_tables_shadow_input_without_modifying_it(spark, workspace):
    workspace.given(artists=[(1,)])
    workspace.warehouse.append("artists", artists(spark, 2))
    assert workspace.stored("artists", "artist_id") == [(1,), (2,)]
    workspace.warehouse.replace("artists", artists(spark, 3))
    assert workspace.stored("artists", "artist_id") == [(3,)]
    assert rows(
        warehouse.Warehouse(spark, workspace.data_dir).read("artists"), "artist_id"
    ) == [(1,)]


def test_table_can_be_repeatedly_overwritten_from_itself(spark, workspace):
    store = workspace.warehouse
    store.append("artists", artists(spark, 1))
    for _ in range(3):
        store.replace(
            "artists",
            store.read("artists").withColumn("artist_id", col("artist_id") * 2),
        )
    assert workspace.stored("artists", "artist_id") == [(8,)]
    assert len(list(Path(workspace.output_dir, "artists").iterdir())) == 2


@pytest.mark.parametrize("write", ["replace", "append"])
def test_interrupted_write_leaves_table_unchanged(spark, workspace, write):
    workspace.warehouse.replace("artists", artists(spark, 1))
    with stopping_at("artists"):
        getattr(workspace.warehouse, write)("artists", artists(spark, 2))
    assert workspace.stored("artists", "artist_id") == [(1,)]


def test_append_with_batch_label_is_idempotent(spark, workspace):
    for _ in range(2):
        assert (
            workspace.warehouse.append(
                "artists", artists(spark, 1), ("batch", 0)
            ).count()
            == 1
        )
    assert workspace.stored("artists", "artist_id") == [(1,)]


def test_upserts_keep_latest_version_after_compaction(spark, workspace, monkeypatch):
    monkeypatch.setattr(warehouse, "FOLDERS_PER_MERGE", 2)
    for row in [("a", 5), ("b", 1), ("a", 3), ("b", 2), ("a", 4)]:
        workspace.warehouse.append(
            "latest_tracks",
            create_df(spark, "track_id STRING, response_id BIGINT", [row]),
        )
    assert workspace.stored("latest_tracks", "track_id", "response_id") == [
        ("a", 5),
        ("b", 2),
    ]
    files = workspace.warehouse.read("latest_tracks").inputFiles()
    assert len(files) == 2 and spark.read.parquet(*files).count() == 3


def test_compaction_limits_directory_count_and_preserves_rows_and_batch_labels(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(warehouse, "FOLDERS_PER_MERGE", 2)
    store = workspace.warehouse
    store.append("artists", artists(spark, 0), ("other-writer", 5))
    for artist_id in range(1, 20):
        if artist_id == 8:
            with stopping_at("artists"):
                store.append("artists", artists(spark, -1))
        store.insert_absent(
            "artists", artists(spark, artist_id - 1, artist_id), ["artist_id"]
        )
    assert store.append("artists", artists(spark, 0), ("other-writer", 5)).isEmpty()
    assert workspace.stored("artists", "artist_id") == [
        (artist_id,) for artist_id in range(20)
    ]
    assert len({Path(file).parent for file in store.read("artists").inputFiles()}) == 4
    assert (
        len(list(Path(workspace.output_dir, "artists", "blue").iterdir()))
        == 4 + 4 + 4 + 2 + 1
    )


def test_missing_table_raises_unless_using_read_or_empty(workspace):
    with pytest.raises(FileNotFoundError, match="songs"):
        workspace.warehouse.read("songs")
    empty_df = workspace.warehouse.read_or_empty("songs")
    assert empty_df.columns == schemas.SONG_COLUMNS and empty_df.isEmpty()


def test_report_logs_warning_only_when_non_empty(spark, workspace, caplog):
    with caplog.at_level(logging.WARNING, "tuneloom"):
        workspace.warehouse.report("nothing_wrong", artists(spark))
        workspace.warehouse.report("set_aside", artists(spark, 1, 2))
    assert "set_aside: 2 rows" in caplog.text and "nothing_wrong" not in caplog.text


def test_csv_round_trip_preserves_arbitrary_text_and_microseconds(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "NA",
        "null",
        "a",
        "é",
        "🎵",
        "\ufeff",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)] + [
        "long " * 50_000,
        None,
    ]
    schema = "first STRING, moment TIMESTAMP, last STRING"
    df = create_df(
        spark,
        schema,
        [(text, parse_utc("2025-11-02T08:30:00.000001"), text) for text in texts],
    )
    for _ in range(2):
        csv_dir = csv_files.write_csv(df, str(tmp_path), "texts")
    assert rows(csv_files.read_csv(spark, csv_dir, schema)) == rows(df)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    csv_dir = write_files(tmp_path, {"swapped.csv": "b,a\n1,2\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, csv_dir, "a STRING, b STRING").collect()


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = runtime.materialize(spark.range(3))
    shared_dir = runtime.get_shared_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 3 and all(
        shared_dir in path for path in materialized_df.inputFiles()
    )


def test_scratch_context_deletes_only_files_created_inside_it(spark):
    def input_files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    existing_df = runtime.materialize(spark.range(1))
    with runtime.short_lived_scratch(spark):
        scratch_df = runtime.materialize(spark.range(1))
        assert input_files_exist(scratch_df)
    assert (
        input_files_exist(existing_df)
        and input_files_exist(runtime.materialize(spark.range(1)))
        and not input_files_exist(scratch_df)
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session)
