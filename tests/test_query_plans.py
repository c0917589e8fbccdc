"""Tests for the physical plan properties that jobs need to scale to large data."""

import re

import pytest
from pyspark.sql import functions as F

from crosswave import runtime
from crosswave.operators.columns import affix_selector
from crosswave.operators.joins import join_group_summary
from crosswave.queries import estimates, harmonization, imputations, students, trends
from crosswave.reports.subsets import subset_covered_always
from crosswave.sources import datasets
from crosswave.sources.tables import read_table
from crosswave.streaming.appends import start_pivot_stream
from crosswave.streaming.arrivals import await_all
from tests.support import (
    get_current_version_dir,
    get_data_file_mtimes,
    get_physical_plan,
)


def count_operators(df, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", get_physical_plan(df), re.MULTILINE))


def test_scan_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, awkward, tmp_path
):
    df = read_table(spark, awkward, "assessments").select(
        "cycle", "country", "region", "age", "escs", "pv1math"
    )
    datasets.write_partitioned(df, str(tmp_path))
    condition = F.expr("country = 'Dravenne' AND cycle > 2010 AND age > 15.5")
    plan = get_physical_plan(
        datasets.scan_partitioned(
            spark, str(tmp_path), [affix_selector("PV")], where=condition
        )
    )
    assert re.search(r"PartitionFilters: .*Dravenne.*2010", plan)
    assert "GreaterThan(age,15.5)" in plan
    assert "ReadSchema: struct<age:double,pv1math:double>" in plan


def test_coverage_subset_uses_dynamic_partition_pruning(spark, awkward, tmp_path):
    df = read_table(spark, awkward, "assessments").select(
        "cycle", "country", "economy", "region", "escs"
    )
    datasets.write_partitioned(df, str(tmp_path))
    plan = get_physical_plan(
        subset_covered_always(datasets.read_dataset(spark, str(tmp_path)), "escs")
    )
    assert re.search(r"PartitionFilters: .*dynamicpruning", plan)


def test_harmonization_scans_each_raw_table_once_without_shuffle(spark, awkward):
    for query in (
        harmonization.harmonize_demographics,
        harmonization.harmonize_weights,
        harmonization.normalize_ids,
    ):
        result_df = query(spark, awkward)
        assert (
            count_operators(result_df, "Scan parquet"),
            count_operators(result_df, "Exchange"),
        ) == (3, 0)
        assert "job_text" not in get_physical_plan(result_df)


def test_window_group_limit_is_applied_before_shuffle(spark, awkward):
    assert "row_number(), 100, Partial" in get_physical_plan(
        trends.calibration_preview(spark, awkward)
    )


def test_pairing_three_releases_uses_one_shuffle(spark, awkward):
    assert count_operators(trends.pair_releases(spark, awkward), "Exchange") == 1


def test_regression_aggregates_before_shuffle_and_reads_one_domain(spark, awkward):
    plan = get_physical_plan(estimates.regression_intervals(spark, awkward))
    assert plan.index(") MapInArrow") < plan.index(") Exchange")
    assert "literacy" not in plan


@pytest.mark.parametrize(
    "query",
    [
        trends.splice_trend_scales,
        trends.find_trend_orphans,
        students.denormalize_schools,
    ],
)
def test_large_tables_are_joined_without_materialization(spark, awkward, query):
    assert count_operators(query(spark, awkward), "Scan ExistingRDD") == 0


def test_imputed_regression_runs_in_single_pass(spark, awkward):
    result_df = imputations.imputed_regression(spark, awkward)
    assert (
        count_operators(result_df, "FlatMapCoGroupsInArrow"),
        count_operators(result_df, "MapInArrow"),
    ) == (1, 1)


def test_summary_is_broadcast_only_below_size_threshold(spark, settings):
    settings(
        {
            runtime.BROADCAST_BYTES_SETTING: 10_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    for width, expected_count in ((10, 1), (1000, 0)):
        summary_df = spark.range(50).selectExpr("id", f"repeat('x', {width}) AS text")
        assert (
            count_operators(
                join_group_summary(spark.range(100), summary_df, ["id"]),
                "BroadcastExchange",
            )
            == expected_count
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    key_exprs = ["2018 AS cycle", "'A' AS country", "string(id < 10) AS region"]
    df = spark.range(200_000).selectExpr("hash(id) AS x", *key_exprs)
    datasets.write_partitioned(
        df, str(tmp_path), level=datasets.WORKING_COMPRESSION_LEVEL
    )
    assert (
        len(
            get_data_file_mtimes(
                get_current_version_dir(spark, tmp_path)
                / "cycle=2018/country=A/region=false"
            )
        )
        > 1
    )


def test_stream_writes_skewed_partition_with_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "output", "checkpoint")
    )
    key_exprs = ["2018 AS cycle", "'A' AS country", "'A' AS region"]
    spark.range(4000, numPartitions=4).selectExpr(
        "md5(string(id)) AS student_uid", *key_exprs
    ).write.parquet(input_dir)
    await_all([start_pivot_stream(spark, input_dir, output_dir, checkpoint_dir)])
    assert len(get_data_file_mtimes(output_dir)) > 1


@pytest.fixture
def small_partitions(pretend_large, settings):
    """Lower the size thresholds so that a few thousand rows with the same key count as skew."""
    pretend_large(task_rows=2000)
    settings(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert [runtime.create_scratch_dir(session, "test")] == [
        str(path) for path in tmp_path.iterdir()
    ]
