"""Means, percentiles, gaps, trends and regressions on the published wide dataset."""

from pyspark.sql import DataFrame, SparkSession

from crosswave import design
from crosswave.design import PARTITION_KEYS
from crosswave.estimation import analyses, descriptives
from crosswave.estimation.analyses import COUNTRY_CYCLE
from crosswave.estimation.contrasts import effect_tests, effects_by_level
from crosswave.estimation.factor_models import factor_model
from crosswave.estimation.formulas import Formula
from crosswave.estimation.multilevel import fit_multilevel_model
from crosswave.operators.sampling import with_sample_fractions
from crosswave.reports.subsets import subset_covered_always
from crosswave.sources.tables import read_table

# Minimum math scores for proficiency levels 1 to 6.
MATH_CUT_SCORES = (358, 420, 482, 545, 607, 669)

ESCS_PREDICTORS = {"escs": "escs"}
BACKGROUND_PREDICTORS = {
    "escs": "escs",
    "female": "CASE sex WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END",
    "test_language": "speaks_test_language_at_home",
}
CROSS_CYCLE_FORMULA = Formula(
    numeric=["escs"],
    factors=["cycle", "sex", "immigrant_generation", "mothers_isced", "fathers_isced"],
    interactions=[("cycle", "escs"), ("cycle", "sex")],
)


def covered_country_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean math score per cycle for countries with at least 50% ESCS coverage in every region and cycle."""
    covered_df = subset_covered_always(_read_wide(spark, folder), "escs")
    means_df = descriptives.weighted_means(covered_df, COUNTRY_CYCLE, ["math"])
    return means_df.selectExpr(*COUNTRY_CYCLE, "students", "pooled_mean AS mean_math")


def weighted_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weighted means per cycle, region and scale, for the first plausible value and pooled over all."""
    return descriptives.weighted_means(_read_wide(spark, folder), PARTITION_KEYS).drop(
        "students"
    )


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact 10th, 50th and 90th percentiles per cycle, country and domain."""
    return descriptives.score_quantiles(_read_wide(spark, folder), COUNTRY_CYCLE)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate international 10th, 50th and 90th percentiles per cycle and domain."""
    return descriptives.approx_score_quantiles(_read_wide(spark, folder), ["cycle"])


def subsample_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean literacy in a 10% stratified sample with the full-sample mean, per cycle and country."""
    weight_col = design.final_weight_column("literacy")
    students_df = _read_wide(spark, folder).select(
        *COUNTRY_CYCLE, "student_uid", "stratum_uid", "pv1literacy", weight_col
    )
    fractions_df = with_sample_fractions(
        students_df, "stratum_uid", "student_uid", {"f_literacy": weight_col}
    )
    return descriptives.subsample_means(
        fractions_df, COUNTRY_CYCLE, "pv1literacy", weight_col, "f_literacy", 0.10
    )


def mean_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean score per cycle, country and domain, with its standard error and 95% confidence interval."""
    return analyses.mean_intervals(_read_wide(spark, folder))


def percentile_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weighted 10th, 50th and 90th percentiles per cycle, country and domain, with standard errors."""
    return analyses.percentile_intervals(_read_wide(spark, folder))


def proficiency_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate student shares at or above each math proficiency level per cycle and country, with standard errors."""
    return analyses.proficiency_shares(
        _read_wide(spark, folder), "math", MATH_CUT_SCORES
    )


def school_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose math score variance into between-school and within-school components, per cycle and country."""
    return descriptives.school_variance(
        _read_wide(spark, folder), "math", COUNTRY_CYCLE
    )


def replicate_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress math on ESCS per cycle and country, for every plausible value and each of the 81 weights."""
    fits_df = analyses.regression_fits(
        _read_wide(spark, folder), "math", ESCS_PREDICTORS
    )
    return fits_df.selectExpr(
        *COUNTRY_CYCLE, "i", "replicate", "students", "intercept", "escs AS slope"
    )


def regression_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Regress math on ESCS per cycle and country, with standard errors and 95% confidence intervals."""
    return analyses.regression_intervals(
        _read_wide(spark, folder), "math", ESCS_PREDICTORS
    )


def multiple_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress literacy on ESCS, sex and home language per cycle and country, with standard errors."""
    return analyses.regression_intervals(
        _read_wide(spark, folder), "literacy", BACKGROUND_PREDICTORS
    )


def cross_cycle_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one literacy model per country across all cycles, with cycle-by-ESCS and cycle-by-sex interactions."""
    return factor_model(
        _read_wide(spark, folder), "literacy", CROSS_CYCLE_FORMULA, by=["country"]
    )


def gaps_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each country's ESCS slope and sex gap in literacy per cycle, using its cross-cycle model."""
    return effects_by_level(
        _read_wide(spark, folder),
        "literacy",
        CROSS_CYCLE_FORMULA,
        "cycle",
        by=["country"],
    )


def joint_effect_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run joint significance tests of each background factor and cycle interaction on literacy, per country."""
    return effect_tests(
        _read_wide(spark, folder), "literacy", CROSS_CYCLE_FORMULA, by=["country"]
    )


def multilevel_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a multilevel model of math on ESCS per cycle, with nested country, school and student variance components."""
    fits_df = fit_multilevel_model(_read_wide(spark, folder), "math", ["escs"])
    return fits_df.withColumnsRenamed(
        {"escs": "slope", "escs_std_error": "slope_std_error"}
    )


def generation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate literacy gaps of first- and second-generation students versus native students, with standard errors."""
    generations = [design.FIRST_GENERATION, design.SECOND_GENERATION]
    gaps_df = analyses.subgroup_gaps(
        _read_wide(spark, folder),
        "literacy",
        "immigrant_generation",
        design.NATIVE,
        generations,
    )
    return gaps_df.withColumnRenamed("baseline_students", "native_students")


def linked_score_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each country's change in mean score between its successive cycles, on comparable scales."""
    return analyses.linked_score_trends(_read_wide(spark, folder))


def adjusted_score_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each country's literacy per cycle, adjusted to its latest cycle's ESCS, sex and home language mix."""
    return analyses.adjusted_score_trends(
        _read_wide(spark, folder), "literacy", BACKGROUND_PREDICTORS
    )


def membership_means(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate mean math scores per organization and cycle, pooling member countries' students, with standard errors."""
    return analyses.membership_means(
        _read_wide(spark, folder), read_table(spark, folder, "memberships"), "math"
    )


def _read_wide(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "assessments")
