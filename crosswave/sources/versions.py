"""Atomic, versioned replacement of a dataset, so that readers always see one complete version on any storage system.

    dataset/_versions/3fa2.../cycle=2000/...    written once and never moved
    dataset/CURRENT-000002                      one line: the directory of version 2

Nothing is renamed, because object stores rename a directory by copying it file by file. A version is committed by
writing a small new pointer file last. Readers follow the highest-numbered complete pointer, so they see either the old
or the new version no matter where a writer fails. Tools that are unaware of pointer files fail on them instead of
reading stale data; give such tools the result of `get_current_version_path`. Old versions are retained until the
dataset owner deletes them.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from crosswave.errors import PublicationConflictError
from crosswave.sources import files

POINTER_PREFIX = "CURRENT-"
VERSIONS_FOLDER = "_versions"
VALID_POINTER_PATTERN = re.compile(rf"({VERSIONS_FOLDER}/[0-9a-f]{{32}})\n")

# Matches everything a write creates: data files, partition directories, pointers, markers and checksums.
OUTPUT_NAME_GLOB = f"{{part-*,cycle=*,{POINTER_PREFIX}*,_*,.*}}"


class Version(NamedTuple):
    """A published version's number (starting at 1) and its data directory."""

    number: int
    folder: str


def iter_published_versions(spark: SparkSession, dataset: str) -> Iterator[Version]:
    """Yield the dataset's published versions, newest first, skipping partially written pointers."""
    for number in _list_pointer_numbers(spark, dataset):
        if match := VALID_POINTER_PATTERN.fullmatch(
            files.read_text(spark, _pointer_path(dataset, number))
        ):
            yield Version(number, f"{dataset.rstrip('/')}/{match[1]}")


def get_current_version_path(spark: SparkSession, dataset: str) -> str:
    """Return the directory of the latest published version, or the dataset path itself if it is unversioned."""
    return next(
        (version.folder for version in iter_published_versions(spark, dataset)),
        dataset.rstrip("/"),
    )


def get_version_path(spark: SparkSession, dataset: str, number: int) -> str:
    """Return the directory of a version. Raise `FileNotFoundError` if it was never published or has been deleted."""
    version_path = dict(iter_published_versions(spark, dataset)).get(number)
    if version_path is None or not files.exists(spark, version_path):
        raise FileNotFoundError(f"{dataset} has no version {number}")
    return version_path


@contextmanager
def new_version(
    spark: SparkSession, dataset: str, *, based_on: str | None = None
) -> Iterator[str]:
    """Yield an empty directory in which to write and validate a new version, and publish it when the block exits.

    Nothing is published if the block raises. If another writer has published since the block began, or since the
    `based_on` version, that writer's version stays current and `PublicationConflictError` is raised.
    """
    require_replaceable(spark, dataset)
    based_on = based_on or get_current_version_path(spark, dataset)
    with files.create_folder_with_rollback(
        spark, f"{dataset.rstrip('/')}/{VERSIONS_FOLDER}"
    ) as version_path:
        yield version_path
    _commit_pointer(spark, dataset, version_path, based_on)


def restore_version(spark: SparkSession, dataset: str, number: int) -> None:
    """Roll a dataset back to an earlier version without copying data or deleting any version."""
    _commit_pointer(
        spark,
        dataset,
        get_version_path(spark, dataset, number),
        get_current_version_path(spark, dataset),
    )


@contextmanager
def staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield `path` if it is empty or missing, otherwise a staging directory, for exports that other tools open by path.

    An existing export stays in place until the write succeeds, and is then retained as `{path}.previous-*`. The swap
    takes two renames. On storage that implements rename as a copy, write the export with `new_version` instead.
    """
    path = path.rstrip("/")
    require_replaceable(spark, path)
    if not files.has_child(spark, path, "*"):
        yield path
        return
    staging_path = files.make_temporary_folder(spark, f"{path}.staged")
    yield staging_path
    files.rename(spark, path, f"{path}.previous-{uuid.uuid4().hex}")
    files.rename(spark, staging_path, path)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but the output of an earlier write, so that a typo cannot cause data loss."""
    if not files.contains_only(spark, path, OUTPUT_NAME_GLOB):
        raise FileExistsError(
            f"{path} holds other files than an earlier output, and will not be replaced"
        )


def _commit_pointer(
    spark: SparkSession, dataset: str, version_path: str, based_on: str
) -> None:
    # Choose the number before the conflict check, so that a writer committing in between collides on the same pointer.
    pointer_path = _pointer_path(
        dataset, max(_list_pointer_numbers(spark, dataset), default=0) + 1
    )
    content = version_path.removeprefix(f"{dataset.rstrip('/')}/") + "\n"
    if get_current_version_path(
        spark, dataset
    ) != based_on or not files.write_text_if_absent(spark, pointer_path, content):
        raise PublicationConflictError(
            f"Another writer has published {dataset}; {version_path} was not published"
        )


def _pointer_path(dataset: str, number: int) -> str:
    return f"{dataset.rstrip('/')}/{POINTER_PREFIX}{number:06}"


def _list_pointer_numbers(spark: SparkSession, dataset: str) -> list[int]:
    names = files.list_child_names(spark, dataset, POINTER_PREFIX + "[0-9]" * 6)
    return sorted(
        (int(name.removeprefix(POINTER_PREFIX)) for name in names), reverse=True
    )
