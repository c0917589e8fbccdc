"""Metadata queries for the published wide dataset."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.operators.aggregates import summarize_numeric
from crosswave.plans import metadata
from crosswave.reports import catalog, codebook, coverage, participation, weights
from crosswave.runtime import create_scratch_dir
from crosswave.sources.tables import read_table, table_path


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each variable's non-null share per cycle and region or country, including skipped cycles."""
    return coverage.coverage_report(read_table(spark, folder, "assessments"))


def coverage_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's coverage along with the minimum coverage in its country."""
    return coverage.coverage_floor(read_table(spark, folder, "assessments"))


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count each combination of missing covariates per cycle and country."""
    return coverage.missing_patterns(
        read_table(spark, folder, "assessments"), ["cycle", "country"]
    )


def check_weight_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each reporting unit's final and replicate weight totals with its published weighted student count."""
    students = read_table(spark, folder, "assessments")
    totals = read_table(spark, folder, "population_totals")
    return weights.check_weight_totals(students, totals)


def scale_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each cycle's scales with their weights, plausible values and comparability."""
    return catalog.scale_catalog(read_table(spark, folder, "cycle_aliases"))


def participation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each reporting unit's participation: cycles, and student, school and stratum counts."""
    return participation.participation_summary(read_table(spark, folder, "assessments"))


def approx_sample_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of sampled schools and strata per cycle and country."""
    return participation.approx_sample_sizes(
        read_table(spark, folder, "assessments"), ["cycle", "country"]
    )


def population_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return published population and exclusion totals for each unit and its country, reporting mismatched keys."""
    students = read_table(spark, folder, "assessments")
    totals = read_table(spark, folder, "population_totals")
    return metadata.checked_population_report(
        students, totals, create_scratch_dir(spark, "population")
    )


def codebook_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts, quartiles, mean and standard deviation of each numeric background variable per cycle."""
    return summarize_numeric(
        read_table(spark, folder, "assessments"), ["cycle"], codebook.NUMERIC_VARIABLES
    )


def codebook_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of each response category per cycle and country, and flag the mode."""
    return codebook.category_counts(
        read_table(spark, folder, "assessments"), ["cycle", "country"]
    )


def publish_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four metadata CSV tables, then read them back and return their row, column and null counts."""
    output_dir = create_scratch_dir(spark, "metadata")
    metadata.publish_metadata(
        spark, table_path(folder, "assessments"), folder, output_dir
    )
    return metadata.measure_metadata(spark, output_dir)
