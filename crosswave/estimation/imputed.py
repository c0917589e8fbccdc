"""Means, immigrant gaps and trends from the imputed long dataset and its own weights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswave import design
from crosswave.design import DOMAINS
from crosswave.estimation import replicates
from crosswave.estimation.analyses import COUNTRY_CYCLE, pooled_intervals
from crosswave.functions.sql import sql_literal
from crosswave.imputation.derived import COLLAPSED_WEIGHTS
from crosswave.operators.columns import require_columns
from crosswave.operators.joins import join_by_key
from crosswave.operators.reshape import union_by_name, unpivot_rows
from crosswave.operators.weighted import weighted_sums
from crosswave.reports.catalog import is_linked
from crosswave.runtime import broadcast_if_small, materialize

GAPS = {
    "first_generation_gap": design.FIRST_GENERATION,
    "second_generation_gap": design.SECOND_GENERATION,
}
VARIANCES = ("sampling_variance", "imputation_variance")


def build_score_report(imputed_df: DataFrame) -> DataFrame:
    """Return the `students` count and `replicates.ESTIMATE_COLUMNS` per cycle, country, `domain` and `statistic`.

    A student is included in a domain if they have a positive final weight and a score for every imputation `i`. The
    statistics are the 'mean', the `GAPS` relative to native students, and the 'change' in the mean since the
    `previous_cycle` on a comparable scale. Immigrant generation is imputed separately for each `i`, so a gap's standard
    error includes that uncertainty. A gap has null estimates if either group is empty for any `i`. The weights are
    aggregated map-side and never shuffled.
    """
    require_columns(
        imputed_df.columns,
        [*COLLAPSED_WEIGHTS, *DOMAINS, "immigrant_generation"],
        "The imputed dataset",
    )
    weighted_df = imputed_df.filter(F.col(COLLAPSED_WEIGHTS[0]) > 0)
    counts_df = materialize(_count_scored_students(weighted_df))
    partly_scored_df = broadcast_if_small(
        counts_df.dropna(subset=["student_uid"]).drop(*COUNTRY_CYCLE), pinned=True
    )
    scores_df = join_by_key(weighted_df, partly_scored_df, ["student_uid"]).selectExpr(
        *COUNTRY_CYCLE,
        "i",
        f"IF(immigrant_generation IN {design.GENERATIONS}, immigrant_generation, NULL) AS generation",
        f"array({', '.join(COLLAPSED_WEIGHTS)}) AS weights",
        *(
            f"IF({domain}_students = 0, NULL, {domain}) AS {domain}"
            for domain in DOMAINS
        ),
    )
    keys = [*COUNTRY_CYCLE, "domain"]
    domain_counts_df = unpivot_rows(
        counts_df,
        COUNTRY_CYCLE,
        "domain",
        {name: {"n": f"{name}_students"} for name in DOMAINS},
    )
    sizes_df = (
        domain_counts_df.groupBy(*keys)
        .agg(F.sum("n").alias("students"))
        .filter("students > 0")
    )
    pooled_df = materialize(
        pooled_intervals(
            _compute_statistics(scores_df), [*keys, "statistic"], "value"
        ).join(sizes_df, keys)
    )
    report_df = union_by_name(
        [pooled_df, _compute_cycle_changes(pooled_df.filter("statistic = 'mean'"))]
    )
    return report_df.select(
        *keys, "statistic", "previous_cycle", "students", *replicates.ESTIMATE_COLUMNS
    )


def _count_scored_students(df: DataFrame) -> DataFrame:
    """Count fully scored students per cycle, country and domain. The few partly scored students get one row each."""
    completeness_df = df.groupBy(*COUNTRY_CYCLE, "student_uid").agg(
        *(
            (F.count(domain) / design.num_plausible_values_expr()).alias(domain)
            for domain in DOMAINS
        )
    )
    is_partly_scored = F.expr(
        " OR ".join(f"{domain} NOT IN (0, 1)" for domain in DOMAINS)
    )
    return completeness_df.groupBy(
        *COUNTRY_CYCLE,
        F.when(is_partly_scored, F.col("student_uid")).alias("student_uid"),
    ).agg(
        *(
            F.count_if(F.col(domain) == 1).alias(f"{domain}_students")
            for domain in DOMAINS
        )
    )


def _compute_statistics(scores_df: DataFrame) -> DataFrame:
    """Compute the mean and each gap as `value`, for every domain, imputation `i` and replicate weight."""
    flagged_df = scores_df.selectExpr(
        "*", *(f"tinyint({domain} IS NOT NULL) AS has_{domain}" for domain in DOMAINS)
    )
    products = {
        name: [name] for domain in DOMAINS for name in (domain, f"has_{domain}")
    }
    sums_df = weighted_sums(
        flagged_df, [*COUNTRY_CYCLE, "i", "generation"], "weights", products
    )
    keys = [*COUNTRY_CYCLE, "i", "replicate"]
    domain_cols = {
        domain: {"total": domain, "mass": f"has_{domain}"} for domain in DOMAINS
    }
    domain_sums_df = unpivot_rows(
        sums_df.withColumnsRenamed(replicates.SUM_RENAMES),
        [*keys, "generation"],
        "domain",
        domain_cols,
    )

    def mean_sql(generation: str | None = None) -> str:
        filter_clause = (
            f"FILTER (WHERE generation = {sql_literal(generation)})"
            if generation
            else ""
        )
        return f"try_divide(sum(total) {filter_clause}, sum(mass) {filter_clause})"

    statistics = {
        "mean": mean_sql(),
        **{
            name: f"{mean_sql(label)} - {mean_sql(design.NATIVE)}"
            for name, label in GAPS.items()
        },
    }
    statistics_df = domain_sums_df.groupBy(*keys, "domain").agg(
        *(F.expr(sql).alias(name) for name, sql in statistics.items())
    )
    return unpivot_rows(
        statistics_df,
        [*keys, "domain"],
        "statistic",
        {name: {"value": name} for name in statistics},
    )


def _compute_cycle_changes(means_df: DataFrame) -> DataFrame:
    """Compute the change in each mean since the previous comparable cycle.

    Cycles are independent samples, so their sampling and imputation variances are additive.
    """
    cycle_window = Window.partitionBy("country", "domain").orderBy("cycle")
    changes_df = means_df.filter(
        is_linked(F.col("domain"), F.col("domain"))
    ).withColumns(
        {
            "statistic": F.lit("change"),
            "previous_cycle": F.lag("cycle").over(cycle_window),
            "estimate": F.col("estimate") - F.lag("estimate").over(cycle_window),
            **{
                name: F.col(name) + F.lag(name).over(cycle_window) for name in VARIANCES
            },
        }
    )
    with_std_errors_df = changes_df.withColumn(
        "std_error", F.sqrt(sum(map(F.col, VARIANCES)))
    )
    return replicates.with_confidence_intervals(
        with_std_errors_df.dropna(subset=["previous_cycle"])
    )
