"""Queries that splice, validate and calibrate the status indices across releases."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.estimation import calibration
from crosswave.harmonize import status
from crosswave.operators.checks import expect_row_count
from crosswave.plans import side_tables
from crosswave.runtime import create_scratch_dir
from crosswave.sources.deliveries import RECORD_KEY, read_answers
from crosswave.sources.tables import read_table


def splice_trend_scales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw record's socio-economic and occupational status on a common scale across cycles."""
    students, trend_scores = _read_inputs(spark, folder)
    spliced = status.splice_trend_scales(students, trend_scores).select(
        *RECORD_KEY, *status.OUTPUTS
    )
    expect_row_count(spliced, students.count(), "The spliced table")
    return spliced


def check_join_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check, per cycle, whether joining directly to the trend scores would duplicate students or leave them unmatched."""
    return status.check_join_counts(*_read_inputs(spark, folder))


def find_trend_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return trend score records with no matching student."""
    return status.find_trend_orphans(*_read_inputs(spark, folder))


def trend_scale_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize both indices per cycle before and after splicing, to detect scale discontinuities and lost values."""
    return status.trend_scale_summary(*_read_inputs(spark, folder))


def pair_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Join the previous and current index values for each 2012 and 2015 student present in either release."""
    students = read_answers(
        spark, folder, calibration.INPUTS, calibration.OVERLAP_CYCLES
    )
    return calibration.join_releases(
        calibration.load_release_versions(
            students, read_table(spark, folder, "trend_scores")
        )
    )


def calibration_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 complete pairs per cycle and economy, for calibration plots."""
    preview = calibration.calibration_preview(pair_releases(spark, folder))
    return preview.select(
        "nth_cycle",
        "cnt",
        "pair_no",
        "schoolid",
        "studentid",
        "escs_prev",
        "escs_curr",
        "hisei_prev",
        "hisei_curr",
    )


def calibrate_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear and offset-only calibrations from each index's previous scale to its current scale."""
    return side_tables.calibrate(
        spark, folder, create_scratch_dir(spark, "calibration")
    )


def _read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_answers(spark, folder, status.INPUTS), read_table(
        spark, folder, "trend_scores"
    )
