"""Tests for the streaming jobs. Input files arrive out of order, one per micro-batch, with a restart partway through."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crosswave.operators.reshape import pivot_plausible_values
from crosswave.queries import streams_sql
from crosswave.sources import files
from crosswave.sources.datasets import (
    WORKING_COMPRESSION_LEVEL,
    read_dataset,
    write_partitioned,
)
from crosswave.sources.releases import TREND_SCHEMA
from crosswave.streaming import appends, summaries, upserts
from crosswave.streaming.arrivals import TriggerConfig, await_all
from tests.awkward import STUDENT_TABLES
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_row_set,
    run_sql,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def replay(awkward, tmp_path):
    """Return a function that feeds tables to a job in three chunks, restarting before the last, and returns the output path."""

    def run(table_names, start_streams) -> str:
        input_dir, output_dir, checkpoint_dir = (
            tmp_path / name for name in ("inbox", "output", "checkpoint")
        )
        input_dir.mkdir()
        shutil.copy(Path(awkward) / "territories.parquet", input_dir)
        for chunk_ids in ((2, 0), (1,)):
            for name in table_names:
                table = pq.read_table(f"{awkward}/{name}.parquet")
                (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
                for chunk_id in chunk_ids:
                    pq.write_table(
                        table[chunk_id::3],
                        input_dir / f"{name}.parquet" / f"{chunk_id}.parquet",
                    )
            await_all(
                start_streams(str(input_dir), str(output_dir), str(checkpoint_dir))
            )
        return str(output_dir)

    return run


def make_stream_starter(spark, start_stream, table_name: str):
    return lambda input_dir, output_dir, checkpoint_dir: [
        start_stream(
            spark,
            f"{input_dir}/{table_name}.parquet",
            output_dir,
            checkpoint_dir,
            ONE_FILE_PER_BATCH,
        )
    ]


def test_harmonize_stream_matches_reference_sql(spark, awkward, replay):
    output_dir = replay(
        STUDENT_TABLES,
        lambda *dirs: appends.start_harmonize_stream(spark, *dirs, ONE_FILE_PER_BATCH),
    )
    assert_same_rows(
        appends.read_harmonized(spark, output_dir),
        run_sql(awkward, streams_sql.HARMONIZED_RECORDS),
    )


def test_pivot_stream_matches_reference_sql(spark, awkward, replay):
    output_dir = replay(
        ["assessments"],
        make_stream_starter(spark, appends.start_pivot_stream, "assessments"),
    )
    expected = run_sql(awkward, streams_sql.APPENDED_LONG_ROWS)
    assert_same_rows(
        read_dataset(spark, output_dir).select(expected.column_names), expected
    )


def test_pivot_stream_preserves_columns_and_scales_added_by_build(
    spark, awkward, tmp_path
):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "output", "checkpoint")
    )
    extra_columns = {
        "f_math": F.lit(0.5),
        "highest_isced": F.lit("None"),
        **{f"pv{i}art": F.lit(i) for i in range(1, 11)},
    }
    students_df = (
        spark.read.parquet(f"{awkward}/assessments.parquet")
        .filter("cycle = 2003")
        .withColumns(extra_columns)
    )
    write_partitioned(students_df, input_dir, level=WORKING_COMPRESSION_LEVEL)
    await_all(
        [appends.start_pivot_stream(spark, input_dir, output_dir, checkpoint_dir)]
    )
    expected_df = pivot_plausible_values(students_df)
    assert_same_rows(
        read_dataset(spark, output_dir).select(*expected_df.columns), expected_df
    )
    assert {"f_math", "highest_isced", "art"} < set(expected_df.columns)


def test_coverage_stream_matches_reference_sql(spark, awkward, replay):
    output_dir = replay(
        ["assessments"],
        make_stream_starter(spark, summaries.start_coverage_stream, "assessments"),
    )
    summary_df = summaries.read_summary(spark, output_dir, summaries.COVERAGE_SCHEMA)
    assert_same_rows(summary_df, run_sql(awkward, streams_sql.RUNNING_COVERAGE))


def test_means_stream_matches_reference_sql(spark, awkward, replay):
    output_dir = replay(
        ["assessments"],
        make_stream_starter(spark, summaries.start_means_stream, "assessments"),
    )
    summary_df = summaries.read_summary(spark, output_dir, summaries.MEANS_SCHEMA)
    assert_same_rows(summary_df, run_sql(awkward, streams_sql.RUNNING_MEANS))


def test_upsert_stream_matches_reference_sql_and_quarantines_null_keys(
    spark, awkward, replay
):
    output_dir = replay(
        ["trend_scores"],
        make_stream_starter(spark, upserts.start_trend_upserts, "trend_scores"),
    )
    assert_same_rows(
        upserts.read_current_records(spark, output_dir),
        run_sql(awkward, streams_sql.CURRENT_RECORDS),
    )
    null_key_rows = run_sql(
        awkward,
        "FROM trend_scores WHERE nth_cycle || cnt || schoolid || studentid IS NULL",
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").drop("batch"), null_key_rows
    )


def test_merge_batch_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    def read_current() -> set:
        return collect_row_set(
            upserts.read_current_records(spark, str(tmp_path)), "student_oid", "row_id"
        )

    def merge(batch_id: int, *records: tuple[int, int, str | None]) -> set:
        rows = [
            (row_id, year, 5, "A", "1", student_id, 0.5, None, None)
            for row_id, year, student_id in records
        ]
        upserts.merge_batch(
            spark.createDataFrame(rows, TREND_SCHEMA), batch_id, str(tmp_path)
        )
        return read_current()

    assert read_current() == merge(0, (9, 2022, None)) == set()
    assert merge(1, (5, 2022, "1"), (6, 2012, "2")) == {("00001", 5), ("00002", 6)}
    late_records = [(1, 2012, "00001"), (7, 2022, "3")]
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "write_text")
        merge(2, *late_records)
    assert read_current() == {("00001", 5), ("00002", 6)}
    assert (
        merge(2, *late_records)
        == merge(2, *late_records)
        == merge(3, *late_records)
        == {("00001", 5), ("00002", 6), ("00003", 7)}
    )


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    def merge(batch_id: int, year: int, ids_df) -> int:
        key_exprs = [
            "5 AS nth_cycle",
            "IF(id % 3 = 0, 'hot', string(id % 20)) AS cnt",
            "'1' AS schoolid",
        ]
        value_exprs = (
            f"{year}D AS {name}_trend" for name in ("escs", "hisei", "homepos")
        )
        batch_df = ids_df.selectExpr(
            "id AS row_id",
            f"{year} AS release_year",
            *key_exprs,
            "string(id) AS studentid",
            *value_exprs,
        )
        upserts.merge_batch(batch_df, batch_id, str(tmp_path))
        return sum(
            pq.read_metadata(path).num_rows for path in get_data_file_mtimes(tmp_path)
        )

    monkeypatch.setattr(upserts, "SEGMENTS_PER_MERGE", 3)
    assert merge(0, 2012, spark.range(50_000)) == 50_000
    on_disk_row_counts = [
        merge(batch_id, 2022, spark.range(batch_id, 50_000, 500))
        for batch_id in (1, 2, 3)
    ]
    assert on_disk_row_counts == [50_100, 50_200, 50_300 + 300]
    assert [
        segment[:2] for segment in upserts.list_live_segments(spark, str(tmp_path))
    ] == [(1, 1), (2, 4)]
    current_df = upserts.read_current_records(spark, str(tmp_path))
    assert dict(current_df.groupBy("escs_trend").count().collect()) == {
        2012: 49_700,
        2022: 300,
    }
