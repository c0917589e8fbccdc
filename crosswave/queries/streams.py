"""Queries that run a streaming job until all available input is processed, then read back its output."""

from pyspark.sql import DataFrame, SparkSession

from crosswave import design
from crosswave.runtime import create_scratch_dir
from crosswave.sources.datasets import read_dataset
from crosswave.sources.tables import table_path
from crosswave.streaming import appends, summaries, upserts
from crosswave.streaming.arrivals import await_all


def stream_harmonize_students(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonize the IDs and demographics of streamed raw records, flagging records that cannot be identified."""
    output_path, checkpoint_path = _create_stream_dirs(spark)
    await_all(
        appends.start_harmonize_stream(spark, folder, output_path, checkpoint_path)
    )
    return appends.read_harmonized(spark, output_path)


def stream_pivot_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally build the long dataset from a stream of wide rows."""
    output_path, checkpoint_path = _create_stream_dirs(spark)
    await_all(
        [
            appends.start_pivot_stream(
                spark, table_path(folder, "assessments"), output_path, checkpoint_path
            )
        ]
    )
    return read_dataset(spark, output_path).select(
        "student_uid",
        "i",
        *design.PARTITION_KEYS,
        *design.SCALES,
        *map(design.final_weight_column, design.DOMAINS),
        "escs",
    )


def stream_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each covariate's coverage per cycle and reporting unit from a stream of wide rows."""
    output_path, checkpoint_path = _create_stream_dirs(spark)
    await_all(
        [
            summaries.start_coverage_stream(
                spark, table_path(folder, "assessments"), output_path, checkpoint_path
            )
        ]
    )
    return summaries.read_summary(spark, output_path, summaries.COVERAGE_SCHEMA)


def stream_mean_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each country's mean math score and its standard error as school data arrives."""
    output_path, checkpoint_path = _create_stream_dirs(spark)
    await_all(
        [
            summaries.start_means_stream(
                spark, table_path(folder, "assessments"), output_path, checkpoint_path
            )
        ]
    )
    return summaries.read_summary(spark, output_path, summaries.MEANS_SCHEMA)


def stream_trend_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed trend scores, keeping the latest release per student regardless of arrival order."""
    output_path, checkpoint_path = _create_stream_dirs(spark)
    await_all(
        [
            upserts.start_trend_upserts(
                spark, table_path(folder, "trend_scores"), output_path, checkpoint_path
            )
        ]
    )
    return upserts.read_current_records(spark, output_path)


def _create_stream_dirs(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_dir(spark, "stream")
    return f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
