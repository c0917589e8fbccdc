"""Means and percentiles of scores, without standard errors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave import design
from crosswave.functions.numbers import weighted_mean
from crosswave.operators.quantiles import exact_quantiles
from crosswave.operators.reshape import (
    pivot_plausible_values,
    union_by_name,
    unpivot_rows,
    unpivot_scores,
)
from crosswave.operators.sampling import in_sample

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def weighted_means(
    wide_df: DataFrame, by: Sequence[str], scales: Sequence[str] = design.SCALES
) -> DataFrame:
    """Compute the weighted mean of the first plausible value, and of all values pooled, per group and `scale`.

    `students` is the group's row count and `scores` is the number of values with a positive weight. Each scale reads
    only its own columns, and a student's plausible values are summed within the row.
    """
    return union_by_name(_compute_scale_means(wide_df, by, scale) for scale in scales)


def _compute_scale_means(
    wide_df: DataFrame, by: Sequence[str], scale: str
) -> DataFrame:
    score_exprs = [
        (
            name
            if i <= design.MIN_PLAUSIBLE_VALUES
            else f"IF(cycle >= {design.MAX_PLAUSIBLE_VALUES_SINCE}, {name}, NULL)"
        )
        for i, name in enumerate(design.plausible_value_columns(scale), 1)
    ]
    students_df = wide_df.selectExpr(
        *by,
        f"{design.final_weight_column(design.get_scale_domain(wide_df, scale))} AS _weight",
        f"{score_exprs[0]} AS _first",
        " + ".join(f"coalesce({score}, 0D)" for score in score_exprs) + " AS _total",
        " + ".join(f"int({score} IS NOT NULL)" for score in score_exprs) + " AS _count",
    )
    return students_df.groupBy(*by).agg(
        F.count("*").alias("students"),
        F.lit(scale).alias("scale"),
        F.expr("sum(IF(_weight > 0, _count, 0)) AS scores"),
        weighted_mean(F.col("_first"), F.col("_weight")).alias("first_mean"),
        F.expr(
            "try_divide(sum(_weight * _total), sum(_weight * _count)) AS pooled_mean"
        ),
    )


def score_quantiles(
    wide_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Compute exact, unweighted quantiles of all plausible values per group and `domain`. `by` must include `cycle`."""
    scores_df = unpivot_scores(wide_df, by, design.DOMAINS, "domain")
    quantiles_df = exact_quantiles(scores_df, [*by, "domain"], "score", probabilities)
    return quantiles_df.select(
        *by, "domain", F.col("non_null").alias("scores"), *probabilities
    )


def approx_score_quantiles(
    wide_df: DataFrame,
    by: Sequence[str],
    percents: Sequence[int] = (10, 50, 90),
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate `score_quantiles` in one pass, with one row per `percent` and a rank error of 1 / `accuracy`."""
    quantiles_df = (
        unpivot_scores(wide_df, by, design.DOMAINS, "domain")
        .groupBy(*by, "domain")
        .agg(
            F.count("score").alias("scores"),
            F.percentile_approx(
                "score", [percent / 100 for percent in percents], accuracy
            ).alias("found"),
        )
    )
    row_exprs = {
        percent: {"scores": "scores", "score": f"found[{index}]"}
        for index, percent in enumerate(percents)
    }
    return unpivot_rows(quantiles_df, [*by, "domain"], "percent", row_exprs)


def subsample_means(
    students_df: DataFrame,
    by: Sequence[str],
    score_col: str,
    weight_col: str,
    fraction_col: str,
    sample_rate: float,
) -> DataFrame:
    """Compare the weighted mean of a stratified sample with that of all students, to show the sampling error.

    `effective_size` is Kish's effective sample size: the size of an equally weighted sample with the same precision.
    """
    score = F.col(score_col)
    full_weight = F.col(weight_col)
    sample_weight = F.when(in_sample(fraction_col, sample_rate), full_weight)
    full_mean = weighted_mean(score, full_weight)
    variance = F.greatest(
        weighted_mean(score * score, full_weight) - full_mean * full_mean, F.lit(0.0)
    )
    return (
        students_df.filter(score.isNotNull() & (full_weight > 0))
        .groupBy(*by)
        .agg(
            F.count("*").alias("students"),
            full_mean.alias("full_mean"),
            F.when(F.min(score) < F.max(score), F.sqrt(variance))
            .otherwise(0.0)
            .alias("full_sd"),
            F.count(sample_weight).alias("sample_students"),
            F.try_divide(F.sum(sample_weight) ** 2, F.sum(sample_weight**2)).alias(
                "effective_size"
            ),
            weighted_mean(score, sample_weight).alias("sample_mean"),
        )
    )


def school_variance(wide_df: DataFrame, scale: str, by: Sequence[str]) -> DataFrame:
    """Decompose a scale's weighted variance into between-school and within-school components, per group.

    A high `between_share` indicates a system that sorts students into schools by ability. The variance is decomposed
    separately for each plausible value and then averaged, since averaging a student's scores first understates it.
    """
    weight_col = design.final_weight_column(design.get_scale_domain(wide_df, scale))
    long_df = pivot_plausible_values(
        wide_df.filter(F.col(weight_col) > 0), [scale], [*by, "school_uid", weight_col]
    )
    scores_df = long_df.dropna(subset=[scale]).withColumnsRenamed(
        {weight_col: "w", scale: "x"}
    )
    school_sums_df = scores_df.groupBy(*by, "i", "school_uid").agg(
        F.expr("sum(w) AS w"),
        F.expr("sum(w * x) AS wx"),
        F.expr("sum(w * x * x) AS wxx"),
    )
    pv_variances_df = school_sums_df.groupBy(*by, "i").agg(
        F.count("*").alias("schools"),
        F.expr(
            "greatest(sum(wx * wx / w) / sum(w) - pow(sum(wx) / sum(w), 2), 0D) AS between_schools"
        ),
        F.expr("greatest(sum(wxx - wx * wx / w) / sum(w), 0D) AS within_schools"),
    )
    components_df = pv_variances_df.groupBy(*by).agg(
        F.max("schools").alias("schools"),
        *(F.avg(name).alias(name) for name in ("between_schools", "within_schools")),
    )
    share_sql = "IF(schools > 1, try_divide(between_schools, between_schools + within_schools), NULL)"
    return components_df.withColumn("between_share", F.expr(share_sql))
