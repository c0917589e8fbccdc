"""Queries that run a dataset build job and return a view of its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave import design
from crosswave.design import COVARIATES, DOMAINS, PARTITION_KEYS, SCALES
from crosswave.estimation.factor_models import factor_model
from crosswave.imputation.derived import DERIVED
from crosswave.operators.sampling import (
    FRACTION_WEIGHTS,
    in_sample,
    with_sample_fractions,
)
from crosswave.plans import extract, metadata, release, side_tables, trace, wide
from crosswave.plans.harmonization import Harmonization
from crosswave.plans.imputed import impute_dataset, report_scores
from crosswave.plans.long import pivot_dataset
from crosswave.plans.refresh import compare_versions
from crosswave.queries.estimates import CROSS_CYCLE_FORMULA
from crosswave.reports.coverage import REPORTED_VARIABLES
from crosswave.runtime import create_scratch_dir
from crosswave.sources.datasets import (
    WORKING_COMPRESSION_LEVEL,
    read_dataset,
    write_compact,
    write_partitioned,
)
from crosswave.sources.partitions import in_partitions
from crosswave.sources.tables import read_table, table_path

FINAL_WEIGHTS = tuple(map(design.final_weight_column, DOMAINS))
UID_COLUMNS = ("student_uid", "school_uid", "stratum_uid")

WIDE_VIEW_COLUMNS = (
    *("student_uid", "cycle", "row_id", "nth_cycle"),
    *("country_iso", "country", "economy_iso", "economy", "region_iso", "region"),
    *("school_oid", "student_oid", "stratum", "stratum_uid", "school_uid"),
    *("pv1literacy", "pv1math", "pv1science", "pv10math", "pv5math_content_shape"),
    *(*FINAL_WEIGHTS, "w_math_student_r80"),
    *(*COVARIATES, *DERIVED, *FRACTION_WEIGHTS),
)
LONG_VIEW_COLUMNS = (
    "student_uid",
    "i",
    *PARTITION_KEYS,
    *SCALES,
    *FINAL_WEIGHTS,
    "w_science_student_r80",
    "sex",
    "escs",
)
IMPUTED_VIEW_COLUMNS = (
    *(
        "student_uid",
        "i",
        "cycle",
        *design.GEO_UNIT_COLUMNS,
        "w_student_final",
        "w_student_r80",
    ),
    *(*SCALES, *COVARIATES, *DERIVED),
)
STUDY_VARIABLES = ("escs", "immigrant_generation", "speaks_test_language_at_home")


def build_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Harmonize the raw cycles into the partitioned wide dataset."""
    output_path = f"{create_scratch_dir(spark, 'build')}/wide"
    wide.build_wide(spark, input_dir, output_path)
    return read_dataset(spark, output_path).select(*WIDE_VIEW_COLUMNS)


def calibrate_and_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the offsets between releases of the socioeconomic status indices, and build the wide dataset with them."""
    output_path = f"{create_scratch_dir(spark, 'build')}/wide"
    offsets = wide.calibrate_and_build(spark, input_dir, output_path)
    return read_dataset(spark, output_path).select(
        *(
            "student_uid",
            "cycle",
            "row_id",
            "country",
            "region",
            "pv1math",
            "w_math_student_final",
        ),
        *(
            "escs",
            "highest_isei",
            *(
                F.lit(value).alias(f"{name}_offset")
                for name, value in offsets._asdict().items()
            ),
        ),
    )


def compare_wide_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build with the published status offsets, rerun the last stage with fitted offsets, and diff the two versions."""
    build_dir = create_scratch_dir(spark, "build")
    wide.build_wide(
        spark, input_dir, f"{build_dir}/wide", level=WORKING_COMPRESSION_LEVEL
    )
    offsets = side_tables.fitted_offsets(
        side_tables.calibrate(spark, input_dir, f"{build_dir}/calibration")
    )
    wide.resume_wide_build(
        spark,
        input_dir,
        f"{build_dir}/wide",
        "parental_occupation",
        offsets=offsets,
        level=WORKING_COMPRESSION_LEVEL,
    )
    return compare_versions(spark, f"{build_dir}/wide", earlier=1)


def check_stage_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the recoding stages, counting the records and responses left after each stage in a single pass."""
    return Harmonization(spark, input_dir).stage_counts()


def read_clustered_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the columns for a literacy study clustered by sample fraction, and read back only the 10% sample."""
    dataset_path = f"{create_scratch_dir(spark, 'clustered')}/literacy"
    weight_cols = design.all_weight_columns("literacy")
    columns = [
        *UID_COLUMNS,
        *PARTITION_KEYS,
        *COVARIATES,
        *design.plausible_value_columns("literacy"),
        *weight_cols,
    ]
    students_df = read_table(spark, input_dir, "assessments").select(*columns)
    fractions_df = with_sample_fractions(
        students_df, "stratum_uid", "student_uid", {"f_literacy": weight_cols[0]}
    )
    write_partitioned(
        fractions_df,
        dataset_path,
        level=WORKING_COMPRESSION_LEVEL,
        cluster_by="f_literacy",
    )
    sample_df = read_dataset(spark, dataset_path).filter(in_sample("f_literacy", 0.10))
    return sample_df.select(
        "student_uid",
        "stratum_uid",
        *PARTITION_KEYS,
        "pv1literacy",
        weight_cols[0],
        "f_literacy",
    )


def pivot_to_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the published wide dataset in long format, with one row per student and plausible value."""
    output_path = f"{create_scratch_dir(spark, 'build')}/long"
    pivot_dataset(spark, table_path(input_dir, "assessments"), output_path)
    return read_dataset(spark, output_path).select(*LONG_VIEW_COLUMNS)


def pivot_trial_then_resume(
    spark: SparkSession, input_dir: str, trial_partitions: int = 10
) -> DataFrame:
    """Unpivot the first few partitions as a trial, resume with the rest, and report which run wrote each partition."""
    source_path = table_path(input_dir, "assessments")
    output_path = f"{create_scratch_dir(spark, 'build')}/long"
    trial_run = pivot_dataset(
        spark,
        source_path,
        output_path,
        limit=trial_partitions,
        level=WORKING_COMPRESSION_LEVEL,
    )
    resumed_run = pivot_dataset(
        spark, source_path, output_path, resume=True, level=WORKING_COMPRESSION_LEVEL
    )
    run_number = F.when(in_partitions(resumed_run.written), 2).when(
        in_partitions(trial_run.written), 1
    )
    partition_counts_df = (
        read_dataset(spark, output_path)
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.count_distinct("student_uid").alias("students"),
            F.count("*").alias("long_rows"),
        )
    )
    return partition_counts_df.select(
        *PARTITION_KEYS, run_number.alias("written_in_run"), "students", "long_rows"
    )


def impute_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the long dataset with missing scores and background responses imputed by chained equations."""
    return read_dataset(spark, _write_imputed(spark, input_dir)).select(
        *IMPUTED_VIEW_COLUMNS
    )


def imputed_score_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the imputed dataset, and estimate means, immigrant gaps and trends using only that dataset."""
    return report_scores(
        spark, _write_imputed(spark, input_dir, level=WORKING_COMPRESSION_LEVEL)
    )


def imputed_factor_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the imputed dataset, and use it to model each country's socioeconomic status and sex gaps over time."""
    imputed_df = read_dataset(
        spark, _write_imputed(spark, input_dir, level=WORKING_COMPRESSION_LEVEL)
    )
    return factor_model(imputed_df, "literacy", CROSS_CYCLE_FORMULA, by=["country"])


def trace_imputations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the wide, long and imputed datasets, and trace each student's values across them."""
    build_dir = create_scratch_dir(spark, "build")
    write_partitioned(
        read_table(spark, input_dir, "assessments"),
        f"{build_dir}/wide",
        level=WORKING_COMPRESSION_LEVEL,
    )
    pivot_dataset(
        spark, f"{build_dir}/wide", f"{build_dir}/long", level=WORKING_COMPRESSION_LEVEL
    )
    imputed_path = _write_imputed(spark, input_dir, level=WORKING_COMPRESSION_LEVEL)
    return trace.trace_imputations(
        spark, f"{build_dir}/wide", f"{build_dir}/long", imputed_path
    ).rows


def publish_harmonized_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the wide dataset, and publish the coverage of every variable it contains."""
    build_dir = create_scratch_dir(spark, "build")
    wide.build_wide(
        spark, input_dir, f"{build_dir}/wide", level=WORKING_COMPRESSION_LEVEL
    )
    metadata.publish_harmonized_coverage(
        spark, f"{build_dir}/wide", f"{build_dir}/metadata"
    )
    return metadata.read_coverage(spark, f"{build_dir}/metadata")


def extract_study_dataset(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the wide dataset and its metadata, then extract an immigration study of long-standing member states."""
    build_dir = create_scratch_dir(spark, "build")
    students_df = read_table(spark, input_dir, "assessments")
    dataset_path, metadata_path, output_path = (
        f"{build_dir}/{name}" for name in ("wide", "metadata", "extract")
    )
    write_partitioned(students_df, dataset_path, level=WORKING_COMPRESSION_LEVEL)
    metadata.publish_coverage(students_df, metadata_path, REPORTED_VARIABLES)
    metadata.publish_memberships(
        read_table(spark, input_dir, "memberships"), metadata_path
    )
    criteria = {
        "threshold": 0.5,
        "least_cycles": 6,
        "organization": "Meridian Union",
        "joined_by": 2000,
    }
    extract_df = extract.extract_study_dataset(
        spark, dataset_path, metadata_path, output_path, STUDY_VARIABLES, **criteria
    )
    preview_cols = (
        "pv1literacy",
        "pv10math",
        "w_literacy_student_final",
        "w_science_student_r80",
    )
    return extract_df.select(*extract.LEADING_COLUMNS, *STUDY_VARIABLES, *preview_cols)


def impute_with_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute in safe mode, excluding groups that are missing an entire domain, and return each group's status."""
    source_path = table_path(input_dir, "assessments")
    output_path = f"{create_scratch_dir(spark, 'build')}/imputed"
    isced_years_df = read_table(spark, input_dir, "isced_years")
    status_df = impute_dataset(
        spark, source_path, output_path, isced_years_df, safe=True, require_domains=True
    )
    return status_df.drop("error", "stale_rows", "skipped")


def release_all_datasets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a release up to the long dataset, resume it to completion, and return partition metrics for all three datasets."""
    release_dir = create_scratch_dir(spark, "release")
    release.run_release(spark, input_dir, release_dir, until="long")
    release.run_release(spark, input_dir, release_dir)
    return release.measure_release(spark, release_dir)


def export_compact_parquet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the published wide dataset as compact, unpartitioned Parquet for download, with delta-encoded keys."""
    output_path = f"{create_scratch_dir(spark, 'export')}/assessments"
    students_df = read_table(spark, input_dir, "assessments")
    write_compact(students_df, output_path, delta_columns=UID_COLUMNS)
    return read_dataset(spark, output_path, students_df.schema).select(
        *UID_COLUMNS,
        *PARTITION_KEYS,
        "speaks_test_language_at_home",
        "escs",
        "pv10science",
        "w_science_student_r80",
    )


def _write_imputed(spark: SparkSession, input_dir: str, **options) -> str:
    output_path = f"{create_scratch_dir(spark, 'build')}/imputed"
    isced_years_df = read_table(spark, input_dir, "isced_years")
    impute_dataset(
        spark,
        table_path(input_dir, "assessments"),
        output_path,
        isced_years_df,
        **options,
    )
    return output_path
