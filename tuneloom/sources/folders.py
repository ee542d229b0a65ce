"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a change-detection fingerprint built from the path, modification time, file count and total size."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path} {mtime} {summary.getFileCount()} {summary.getLength()}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by Spark's catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_full_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this exact path, without glob expansion."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of a path relative to the root of its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the JVM exits."""
    temp_dir = f"{parent}/tuneloom-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def new_folder_for_block(
    spark: SparkSession, parent: str, *, keep_on_error: bool = False
) -> Iterator[str]:
    """Yield a unique temporary directory path under ``parent``, and delete the directory on exit.

    With ``keep_on_error``, the directory is kept if the block raises, so that a later run can resume from it.
    """
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    skip_cleanup = keep_on_error
    try:
        yield temp_dir
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
            fs.delete(hadoop_path, True)
