"""Tests for publishing dataset versions through pointer files. Interruptions and partial writes are simulated."""

from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crosswave.__main__ import main
from crosswave.errors import SPARK_ERRORS, PublicationConflictError
from crosswave.sources import files, versions
from crosswave.sources.datasets import (
    read_dataset,
    replace_partitions,
    write_partitioned,
)
from tests.support import get_current_version_dir


def students(spark, num_rows: int):
    key_exprs = [
        "string(id) AS student_uid",
        "2000 AS cycle",
        "'A' AS country",
        "string(id) AS region",
    ]
    return spark.range(num_rows, numPartitions=1).selectExpr(*key_exprs)


class FaultInjectingStore:
    """Simulates a store with non-atomic renames and writes, raising KeyboardInterrupt after a given number of steps."""

    def __init__(self, steps: int):
        self.steps = steps

    def step(self) -> None:
        self.steps -= 1
        if self.steps < 0:
            raise KeyboardInterrupt

    def rename(self, spark, path: str, new_path: str) -> None:
        for file in sorted(file for file in Path(path).rglob("*") if file.is_file()):
            self.step()
            (target := new_path / file.relative_to(path)).parent.mkdir(
                parents=True, exist_ok=True
            )
            file.rename(target)

    def create_text(self, spark, path: str, text: str) -> bool:
        for length in (0, len(text) - 1, len(text)):
            self.step()
            Path(path).write_text(text[:length])
        self.step()
        return True


def test_partially_written_version_is_not_visible_to_readers(spark, tmp_path):
    dataset_path = str(tmp_path / "wide")

    def simulate_interrupted_write() -> None:
        with pytest.raises(KeyboardInterrupt), versions.new_version(
            spark, dataset_path
        ) as version_dir:
            replace_partitions(students(spark, 1), version_dir)
            raise KeyboardInterrupt

    simulate_interrupted_write()
    with pytest.raises(SPARK_ERRORS):
        read_dataset(spark, dataset_path)
    write_partitioned(students(spark, 3), dataset_path)
    simulate_interrupted_write()
    assert read_dataset(spark, dataset_path).count() == 3
    assert (
        read_dataset(spark, f"{dataset_path}/cycle=2000/country=A/region=2").count()
        == 1
    )


def test_reads_are_snapshot_isolated_and_earlier_version_can_be_restored(
    spark, tmp_path, capsys
):
    dataset_path = str(tmp_path)
    write_partitioned(students(spark, 1), dataset_path)
    snapshot_df = read_dataset(spark, dataset_path)
    write_partitioned(snapshot_df.union(students(spark, 2)), dataset_path)
    assert (snapshot_df.count(), read_dataset(spark, dataset_path).count()) == (1, 3)

    main(["restore", dataset_path, "1"])
    main(["locate", dataset_path])
    assert (
        pq.read_table(capsys.readouterr().out.strip()).num_rows
        == read_dataset(spark, dataset_path).count()
        == 1
    )
    assert [
        version.number
        for version in versions.iter_published_versions(spark, dataset_path)
    ] == [3, 2, 1]
    with pytest.raises(FileNotFoundError):
        versions.restore_version(spark, dataset_path, 4)


def test_only_first_concurrent_writer_to_commit_publishes(spark, tmp_path):
    dataset_path = str(tmp_path)
    with pytest.raises(PublicationConflictError), versions.new_version(
        spark, dataset_path
    ):
        write_partitioned(students(spark, 2), dataset_path)
    with pytest.raises(PublicationConflictError), versions.new_version(
        spark, dataset_path, based_on=dataset_path
    ):
        pass
    assert not files.write_text_if_absent(spark, f"{dataset_path}/CURRENT-000001", "")
    assert read_dataset(spark, dataset_path).count() == 2


def test_external_readers_fail_after_unversioned_dataset_is_replaced(spark, tmp_path):
    replace_partitions(students(spark, 1), str(tmp_path))
    assert get_current_version_dir(spark, tmp_path) == tmp_path
    write_partitioned(students(spark, 2), str(tmp_path))
    assert read_dataset(spark, str(tmp_path)).count() == 2
    with pytest.raises(pa.ArrowInvalid, match="CURRENT"):
        pq.read_table(tmp_path)
    with pytest.raises(SPARK_ERRORS, match="CURRENT"):
        spark.read.parquet(str(tmp_path))
