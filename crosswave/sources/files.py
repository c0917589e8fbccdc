"""File utilities built on the Hadoop FileSystem API, so that they work on any storage Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from crosswave.errors import SPARK_ERRORS


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def has_child(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether `folder` is a directory with a direct child that matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return is_folder(spark, folder) and len(fs.listStatus(hadoop_path, glob_filter)) > 0


def list_child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in `folder` that match a glob pattern, or an empty list if it is not a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    statuses = (
        fs.listStatus(hadoop_path, glob_filter) if is_folder(spark, folder) else ()
    )
    return sorted(status.getPath().getName() for status in statuses)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def contains_only(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether `path` does not exist or all of its direct children match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return not fs.exists(hadoop_path) or len(
        fs.listStatus(hadoop_path, glob_filter)
    ) == len(fs.listStatus(hadoop_path))


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a marker or metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _write_and_close(fs.create(hadoop_path, True), text)


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small UTF-8 file unless it already exists. Return whether it was written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        stream = fs.create(hadoop_path, False)
    except SPARK_ERRORS:
        if fs.exists(hadoop_path):
            return False
        raise
    _write_and_close(stream, text)
    return True


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. `new_path` must not already exist."""
    fs, source_path = _get_fs_and_path(spark, path)
    _, target_path = _get_fs_and_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {new_path}")


@contextmanager
def create_folder_with_rollback(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory in `parent`. If the block raises, only that directory is deleted."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    except Exception:
        fs.delete(hadoop_path, True)
        raise


def make_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory at `prefix` plus a random suffix. Only that directory is deleted on application exit."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


class TemporaryFolder:
    """A directory created by `make_temporary_folder` that its owner can also delete before the application exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = make_temporary_folder(spark, prefix)
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Recursively delete only the directory that this instance created."""
        self._system.delete(self._location, True)


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
