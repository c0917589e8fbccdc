"""Imputation queries on the published wide dataset: planning, single-column and chained imputation, and diagnostics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave import design
from crosswave.design import COVARIATES, DOMAINS, PARTITION_KEYS
from crosswave.estimation import analyses
from crosswave.estimation.logit import fit_simple_logit
from crosswave.harmonize import education
from crosswave.imputation import derived, diagnostics, matching, plan
from crosswave.imputation.categorical import impute_categorical
from crosswave.operators.reshape import pivot_plausible_values
from crosswave.plans.imputed import impute_students
from crosswave.plans.side_tables import publish_crosswalk
from crosswave.runtime import create_scratch_dir
from crosswave.sources.tables import read_table

HOME_LANGUAGE = "speaks_test_language_at_home"
STATUS_PREDICTORS = ("highest_isei", "pv1literacy")


def median_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the international median years of schooling for each ISCED level."""
    return education.build_median_crosswalk(read_table(spark, folder, "isced_years"))


def learn_area_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 2003 median years of schooling per geographic unit and ISCED level, and publish the result as CSV."""
    students_df = _read_covariates(spark, folder).withColumn(
        "highest_isced", education.highest_isced()
    )
    return publish_crosswalk(
        education.fit_crosswalk(students_df),
        f"{create_scratch_dir(spark, 'crosswalk')}/areas",
    )


def rederive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each student's derived covariates from their source columns."""
    students_df = _read_covariates(spark, folder)
    rederived_df = derived.rederive_columns(
        students_df, students_df, read_table(spark, folder, "isced_years")
    )
    return rederived_df.select("student_uid", "cycle", *derived.DERIVED)


def imputation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Report which covariates have enough coverage to be imputed, per cycle and region."""
    return plan.imputation_plan(_read_covariates(spark, folder))


def impute_pmm(spark: SparkSession, folder: str) -> DataFrame:
    """Impute socio-economic status (ESCS) by predictive mean matching on occupational status and literacy."""
    return _impute_column(spark, folder, matching.impute_pmm, "escs", STATUS_PREDICTORS)


def impute_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Impute home language by sampling from a logistic regression on ESCS and literacy."""
    return _impute_column(
        spark, folder, impute_categorical, HOME_LANGUAGE, ["escs", "pv1literacy"]
    )


def impute_nominal(spark: SparkSession, folder: str) -> DataFrame:
    """Impute immigrant generation by sampling from a multinomial model on ESCS, literacy and home language."""
    predictors = ["escs", "pv1literacy", HOME_LANGUAGE]
    return _impute_column(
        spark, folder, impute_categorical, "immigrant_generation", predictors
    )


def impute_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Impute mother's education by sampling from a proportional-odds model on ESCS, occupational status and literacy."""
    predictors = ["escs", *STATUS_PREDICTORS]
    return _impute_column(
        spark,
        folder,
        impute_categorical,
        "mothers_isced",
        predictors,
        levels=design.ISCED_LEVELS,
    )


def fit_language_logit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression of home language on ESCS per cycle and region."""
    return fit_simple_logit(
        _read_covariates(spark, folder),
        PARTITION_KEYS,
        ["student_uid"],
        HOME_LANGUAGE,
        "escs",
    )


def imputation_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out and impute every fifth observed ESCS value, returning the imputed and actual values."""
    wide_df = read_table(spark, folder, "assessments")
    return diagnostics.holdout_imputation(
        wide_df, PARTITION_KEYS, "student_uid", "escs", STATUS_PREDICTORS
    )


def impute_separate_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Impute scores and covariates in long format, using an independent chain per plausible value."""
    imputed_df = impute_students(
        read_table(spark, folder, "assessments"), DOMAINS, separate_chains=True
    )
    return imputed_df.select("student_uid", "i", *PARTITION_KEYS, *DOMAINS, *COVARIATES)


def verify_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row ratios and math and science means and percentiles across the wide, long and imputed datasets."""
    wide_df = read_table(spark, folder, "assessments")
    imputed_df = derived.collapse_weights(
        impute_students(wide_df, keep=[design.final_weight_column("literacy")])
    )
    scales = ["math", "science"]
    return diagnostics.compare_imputation(
        wide_df,
        pivot_plausible_values(wide_df, scales, PARTITION_KEYS),
        imputed_df,
        scales,
    )


def imputed_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress math on ESCS in the imputed data, with standard errors that include sampling and imputation variance."""
    wide_df = read_table(spark, folder, "assessments")
    return analyses.imputed_regression(
        impute_students(wide_df), wide_df, "math", ["escs"]
    )


def _read_covariates(spark: SparkSession, folder: str) -> DataFrame:
    wide_df = read_table(spark, folder, "assessments")
    return wide_df.select(
        "student_uid",
        "cycle",
        *design.GEO_UNIT_COLUMNS,
        *COVARIATES,
        education.LOCAL_YEARS_COLUMN,
    )


def _impute_column(
    spark: SparkSession,
    folder: str,
    impute_fn: Callable,
    target: str,
    predictors: Sequence[str],
    **options,
) -> DataFrame:
    students_df = read_table(spark, folder, "assessments").select(
        "student_uid",
        *PARTITION_KEYS,
        F.isnull(target).alias("was_missing"),
        target,
        *predictors,
    )
    imputed_df = impute_fn(
        students_df, PARTITION_KEYS, ["student_uid"], target, predictors, **options
    )
    was_filled = (F.col("was_missing") & F.col(target).isNotNull()).alias("was_filled")
    return imputed_df.select("student_uid", *PARTITION_KEYS, was_filled, target)
