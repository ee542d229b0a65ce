"""Test data builders and helpers for comparing results."""

import json
import re
import time
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tuneloom import schemas
from tuneloom.sources import folders
from tuneloom.sources.warehouse import Warehouse
from tuneloom.streaming.landing import Landing

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def create_arrow_table(schema, records):
    """Create an Arrow table from dicts or tuples. Missing fields are null."""
    fields = {
        name: ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(", "))
    }
    dicts = [
        record if isinstance(record, dict) else dict(zip(fields, record))
        for record in records
    ]
    return pa.Table.from_pylist(dicts, pa.schema(fields))


def create_df(spark, schema, records):
    return spark.createDataFrame(create_arrow_table(schema, records))


def write_tables(directory, **tables):
    directory.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            create_arrow_table(schemas.TABLE_SCHEMAS[name], records),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory, files):
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples in ascending order, nulls first."""
    collected = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df, column):
    return [value for (value,) in rows(df, column)]


def _to_multiset(table):
    """Return a multiset of rows with floats rounded to eight decimal places.

    The offset keeps values with few decimal places off the rounding boundary.
    """
    return Counter(
        tuple(
            round(value + 1.234e-10, 8) if isinstance(value, float) else value
            for value in row
        )
        for row in _to_tuples(table)
    )


def assert_same_rows(actual, expected):
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected[:3]}, missing rows {missing[:3]}"


@contextmanager
def open_database(data_dir):
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


def run_sql(data_dir, sql):
    with open_database(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at(table, after=0):
    """Allow ``after`` writes to ``table``, then fail the job just before the next write commits."""
    original_touch, commits = folders.touch, []

    def touch_or_fail(spark, path):
        if f"/{table}/" in path:
            if len(commits) >= after:
                raise RuntimeError("stopped on purpose")
            commits.extend(re.findall("/_(?:committed|version)-", path))
        original_touch(spark, path)

    with mock.patch.object(folders, "touch", touch_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def stat_parquet_files(directory):
    """Return the size and modification time of every Parquet file under a directory."""
    return {
        file: (file.stat().st_size, file.stat().st_mtime_ns)
        for file in Path(directory).rglob("*.parquet")
    }


def measure_bytes_read(spark, action):
    """Return the number of bytes Spark reads from local files during ``action()``."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    # Hadoop does not count vectored reads.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        action()
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    return statistics.getLong("bytesRead") - bytes_before


def measure_shuffle_bytes(spark, action):
    """Return the total bytes of new shuffle files on disk after ``action()`` runs in a local session."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for file in (
            file
            for directory in local_dirs
            for file in Path(directory).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


class CallLog:
    """File-backed log of calls to a fake service, including calls from tasks whose results were lost."""

    def __init__(self, directory):
        self.file = directory / "calls.jsonl"
        self.file.touch()

    def recorder(self):
        path = str(self.file)

        def record_call(*args):
            with open(path, "a") as file:
                file.write(json.dumps(args) + "\n")

        return record_call

    def take(self):
        calls = sorted(
            tuple(json.loads(line)) for line in self.file.read_text().splitlines()
        )
        self.file.write_text("")
        return calls


class Workspace:
    """Input, output and landing directories for one test."""

    def __init__(self, spark, root_dir):
        self.spark = spark
        self.folder = root_dir
        self.data_dir = str(root_dir / "data")
        self.output_dir = str(root_dir / "output")
        self.landing_dir = root_dir / "landing"
        self.landing_dir.mkdir()

    def given(self, **tables):
        write_tables(self.folder / "data", **tables)

    def deliver(self, table, records):
        # The file source reads oldest files first; order is undefined within the same millisecond.
        time.sleep(0.02)
        delivery_index = len(list(self.landing_dir.iterdir()))
        write_tables(
            self.landing_dir / f"delivery-{delivery_index}", **{table: records}
        )

    def run(self, job, **options):
        return job(self.spark, self.data_dir, self.output_dir, **options)

    def stream(self, job, **options):
        return self.run(
            job, landing=Landing(str(self.landing_dir), files_per_batch=1), **options
        )

    @property
    def warehouse(self):
        return Warehouse(self.spark, self.data_dir, self.output_dir)

    def stored(self, table, *columns):
        return rows(self.warehouse.read(table), *columns)


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_play(
    user_name,
    song_id,
    played_at="2025-01-01T03:00",
    skipped=False,
    loaded_at="2025-06-01",
):
    return (
        played_at and parse_utc(played_at),
        song_id,
        user_name,
        skipped,
        parse_utc(loaded_at),
    )


def song(song_id, artist_id=1, heard=True, **fields):
    return {
        "song_id": song_id,
        "artist_id": artist_id,
        "is_listened_before": heard,
        **fields,
    }


def record(
    song_id,
    ts="2025-05-01T12:00:00Z",
    name="Song",
    artist="Artist",
    album="Album",
    **fields,
):
    return {
        "ts": ts,
        "master_metadata_track_name": name,
        "master_metadata_album_artist_name": artist,
        "master_metadata_album_album_name": album,
        "spotify_track_uri": song_id and f"spotify:track:{song_id}",
        **fields,
    }


def to_json_text(content):
    return (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )


def export_files(files):
    return [
        (path, to_json_text(content), parse_utc("2025-06-01"))
        for path, content in files.items()
    ]


def response(response_id, lookup_key, body, status=200, fetched_at="2025-06-01"):
    return (response_id, lookup_key, status, to_json_text(body), parse_utc(fetched_at))


def make_tags_body(*names):
    return {"toptags": {"tag": [{"name": name} for name in names]}}


def make_track_body(name="Song", artists=("Artist",), **fields):
    album = {"id": "album", "name": "Album", "release_date": "2025"}
    artist_items = [{"name": artist} for artist in artists]
    return {
        "name": name,
        "artists": artist_items,
        "album": album,
        "duration_ms": 1000,
        "popularity": 50,
        **fields,
    }


def make_album_item(album_id, release_date, album_group="album", markets=("US",)):
    return {
        "id": album_id,
        "name": f"Album {album_id}",
        "release_date": release_date,
        "album_group": album_group,
        "markets": markets,
    }


def make_album_tracks_body(*song_ids):
    return {
        "items": [
            {"id": song_id, "name": f"Track {song_id}", "duration_ms": 1000}
            for song_id in song_ids
        ]
    }


def make_playlist_file(file_id, playlist_id, kind, content):
    return (file_id, playlist_id, kind, to_json_text(content), parse_utc("2025-06-01"))
