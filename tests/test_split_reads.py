"""Tests for reads that split large CSV files or skip rows. The malformed records are synthetic."""

import csv

import pytest

from crosswave.design import PARTITION_KEYS
from crosswave.errors import SPARK_ERRORS
from crosswave.queries import builds, students
from crosswave.sources.datasets import (
    WORKING_COMPRESSION_LEVEL,
    read_dataset,
    write_partitioned,
)
from crosswave.sources.releases import ingest_trend_csv
from crosswave.sources.tables import read_table
from tests.support import collect_row_set


def write_csv_file(path, rows: list[tuple]) -> None:
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("a", "b"), *rows])


def test_malformed_records_raise_or_are_quarantined(spark, tmp_path):
    header = "row_id,release_year,nth_cycle,cnt,schoolid,studentid,escs_trend,hisei_trend,homepos_trend\n"
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "plain.csv").write_text(
        header + "1,2022,5,XA,7,8,1,2,3\n2,2022,5,XA,7,8,high,2,3\n"
    )
    (input_dir / "breaks.csv").write_text(
        header + '3,2022,5,"X\nA",7,8,1,2,3\n4,2022,5\n'
    )
    with pytest.raises(SPARK_ERRORS):
        ingest_trend_csv(spark, str(input_dir)).collect()
    valid_df = ingest_trend_csv(
        spark, str(input_dir), quarantine=str(tmp_path / "quarantine")
    )
    assert collect_row_set(valid_df, "row_id", "economy_iso") == {
        (1, "XA"),
        (3, "X\nA"),
    }
    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert {row.file.rpartition("/")[2]: row.record for row in quarantined_rows} == {
        "plain.csv": "2,2022,5,XA,7,8,high,2,3",
        "breaks.csv": "4,2022,5",
    }


def test_clustered_sample_matches_smallest_nested_subsample(spark, awkward):
    expected_uids = collect_row_set(
        students.nested_subsamples(spark, awkward).filter("in_10"), "student_uid"
    )
    assert (
        collect_row_set(builds.read_clustered_sample(spark, awkward), "student_uid")
        == expected_uids
        != set()
    )
