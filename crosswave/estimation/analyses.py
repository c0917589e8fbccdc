"""Standard analyses of the wide dataset, all with replicate-weight standard errors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswave import design
from crosswave.estimation import replicates
from crosswave.estimation.percentiles import replicate_percentiles
from crosswave.estimation.replicates import (
    PLAUSIBLE_VALUE_INDICES,
    LinearModel,
    replicate_regression,
    select_scored_students,
)
from crosswave.functions.numbers import weighted_mean
from crosswave.operators.joins import join_by_key
from crosswave.operators.reshape import union_by_name, unpivot_rows
from crosswave.operators.weighted import weighted_sums
from crosswave.reports.catalog import is_linked
from crosswave.reports.subsets import get_current_members

COUNTRY_CYCLE = ("cycle", "country")


def pooled_intervals(
    fits: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Pool a statistic across fits, returning the `by` columns and the six `replicates.ESTIMATE_COLUMNS`."""
    return replicates.with_confidence_intervals(
        replicates.pool_variance(fits, by, value_column)
    )


def mean_intervals(
    wide: DataFrame,
    by: Sequence[str] = COUNTRY_CYCLE,
    domains: Sequence[str] = design.DOMAINS,
) -> DataFrame:
    """Estimate the mean score per group and `domain`. Each domain reads only its own scores and weights."""
    students = union_by_name(
        select_scored_students(wide, domain, [*by, f"'{domain}' AS domain"])
        for domain in domains
    )
    return pooled_intervals(
        replicate_regression(students, [*by, "domain"]),
        [*by, "domain", "students"],
        "intercept",
    )


def percentile_intervals(
    wide: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    by: Sequence[str] = COUNTRY_CYCLE,
    domains: Sequence[str] = design.DOMAINS,
) -> DataFrame:
    """Estimate each weighted score `percentile` per group and `domain`. Percentiles are exact, not interpolated."""
    students = union_by_name(
        select_scored_students(wide, domain, [*by, f"'{domain}' AS domain"])
        for domain in domains
    )
    estimates = replicate_percentiles(students, [*by, "domain"], percentiles)
    return pooled_intervals(
        estimates, [*by, "domain", "percentile", "students"], "score"
    )


def proficiency_shares(
    wide: DataFrame,
    scale: str,
    cut_scores: Sequence[float],
    by: Sequence[str] = COUNTRY_CYCLE,
) -> DataFrame:
    """Estimate the share of students at or above each cut score, per group and 1-based `level`.

    Students are classified separately for each plausible value. Using their average would understate both tails.
    """
    levels = range(1, len(cut_scores) + 1)
    indicators = {
        f"reached_{n}_{i}": f"score{i} >= {cut}D"
        for n, cut in zip(levels, cut_scores)
        for i in PLAUSIBLE_VALUE_INDICES
    }
    students = select_scored_students(wide, scale, by).selectExpr(
        *by,
        "weights",
        *(f"tinyint({condition}) AS {name}" for name, condition in indicators.items()),
    )
    sums = weighted_sums(
        students,
        by,
        "weights",
        {"everyone": [], **{name: [name] for name in indicators}},
    )
    shares = {
        i: {f"level_{n}": f"try_divide(reached_{n}_{i}, everyone)" for n in levels}
        for i in PLAUSIBLE_VALUE_INDICES
    }
    per_pv = unpivot_rows(
        sums.withColumnsRenamed(replicates.SUM_RENAMES),
        [*by, "replicate", "students"],
        "i",
        shares,
    )
    per_level = unpivot_rows(
        per_pv.filter(F.col("i") <= design.num_plausible_values_expr()),
        [*by, "replicate", "students", "i"],
        "level",
        {n: {"share": f"level_{n}"} for n in levels},
    )
    return pooled_intervals(per_level, [*by, "level", "students"], "share")


def regression_fits(
    wide: DataFrame,
    scale: str,
    predictors: Mapping[str, str],
    by: Sequence[str] = COUNTRY_CYCLE,
) -> DataFrame:
    """Regress a scale on named SQL expressions, per group, plausible value and weight, over complete cases."""
    return replicate_regression(
        _select_complete_cases(wide, scale, predictors, by),
        by,
        LinearModel(tuple(predictors)),
    )


def regression_intervals(
    wide: DataFrame,
    scale: str,
    predictors: Mapping[str, str],
    by: Sequence[str] = COUNTRY_CYCLE,
) -> DataFrame:
    """Pool the results of `regression_fits` into one row per group and `term`."""
    return _pool_terms(
        regression_fits(wide, scale, predictors, by), by, ["intercept", *predictors]
    )


def imputed_regression(
    imputed: DataFrame,
    wide: DataFrame,
    scale: str,
    predictors: Sequence[str],
    by: Sequence[str] = COUNTRY_CYCLE,
) -> DataFrame:
    """Regress a scale on imputed covariates, so that the standard errors include their imputation variance.

    Values come from the long `imputed` rows and weights from `wide`. The values are pivoted to one row per student
    before the join, so the weights are neither duplicated nor exploded per plausible value.
    Predictors are centred using the observed values in `wide`, so `imputed` is read only once.
    """
    value_columns = [scale, *predictors]
    pivoted = imputed.groupBy("student_uid").agg(
        F.expr(f"count({', '.join(value_columns)}) AS _complete_draws"),
        *(
            F.expr(f"max(IF(i = {i}, double({name}), NULL)) AS {name}{i}")
            for name in value_columns
            for i in PLAUSIBLE_VALUE_INDICES
        ),
    )
    weights = replicates.with_weight_array(
        wide, design.get_scale_domain(wide, scale), ["student_uid", *by]
    )
    # Force a sort-merge join: Spark estimates an array's size as one element, so it would otherwise broadcast
    # the weights of hundreds of thousands of students.
    students = join_by_key(weights, pivoted.hint("merge"), ["student_uid"], "inner")
    complete_cases = students.filter(
        F.col("_complete_draws") == design.num_plausible_values_expr()
    )
    model = LinearModel(tuple(name + "{i}" for name in predictors), scale + "{i}")
    centring_data = wide.selectExpr(
        *by,
        *(
            f"double({name if name in wide.columns else 0}) AS {name}"
            for name in predictors
        ),
    )
    return _pool_terms(
        replicate_regression(complete_cases, by, model, centring_data), by, model.terms
    )


def subgroup_gaps(
    wide: DataFrame,
    scale: str,
    label: str,
    baseline: str,
    comparison_levels: Sequence[str],
    by: Sequence[str] = COUNTRY_CYCLE,
) -> DataFrame:
    """Estimate the mean score difference between each of the `comparison_levels` of `label` and its `baseline`."""
    students = select_scored_students(
        wide.filter(F.col(label).isin(baseline, *comparison_levels)),
        scale,
        [*by, label],
    )
    gaps = replicates.contrast_with_baseline(
        replicate_regression(students, [*by, label]), by, label, baseline, "intercept"
    )
    return pooled_intervals(
        gaps, [*by, label, "students", "baseline_students"], "difference"
    )


def linked_score_trends(wide: DataFrame) -> DataFrame:
    """Estimate each country's change in mean score since its previous cycle, on scales that are comparable over time.

    Cycles are independent samples, so their variances are summed. Linking error is not included.
    """
    means = mean_intervals(wide).filter(is_linked(F.col("domain"), F.col("domain")))
    cycle_window = Window.partitionBy("country", "domain").orderBy("cycle")
    changes = means.select(
        "country",
        "domain",
        "cycle",
        F.lag("cycle").over(cycle_window).alias("previous_cycle"),
        "estimate",
        (F.col("estimate") - F.lag("estimate").over(cycle_window)).alias(
            "score_change"
        ),
        F.hypot("std_error", F.lag("std_error").over(cycle_window)).alias("std_error"),
    )
    return replicates.with_confidence_intervals(
        changes.dropna(subset=["previous_cycle"]), "score_change"
    )


def adjusted_score_trends(
    wide: DataFrame, scale: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Estimate each country's mean score per cycle, adjusted to the student composition of its latest cycle.

    The estimate is each cycle's regression, evaluated at the weighted predictor means of that `base_cycle`. Its
    difference from the `observed_mean` is the part of the trend explained by changes in student composition.
    """
    weight = F.col("weights")[0]
    num_pvs = design.num_plausible_values_expr()
    student_mean = (
        sum(
            F.when(num_pvs >= i, F.col(f"score{i}")).otherwise(0)
            for i in PLAUSIBLE_VALUE_INDICES
        )
        / num_pvs
    )
    grouped = _select_complete_cases(wide, scale, predictors, COUNTRY_CYCLE).groupBy(
        *COUNTRY_CYCLE
    )
    predictor_means = F.struct(
        *(weighted_mean(F.col(term), weight).alias(term) for term in predictors)
    )
    cycle_means = grouped.agg(
        weighted_mean(student_mean, weight).alias("observed_mean"),
        predictor_means.alias("profile"),
    )
    latest_first = Window.partitionBy("country").orderBy(F.desc("cycle"))
    base_profiles = cycle_means.withColumns(
        {
            "base_cycle": F.first("cycle").over(latest_first),
            "profile": F.first("profile").over(latest_first),
        }
    )

    fits = regression_fits(wide, scale, predictors).join(
        base_profiles, list(COUNTRY_CYCLE)
    )
    adjusted_mean = sum(
        (F.col(term) * F.col("profile")[term] for term in predictors),
        F.col("intercept"),
    )
    group_keys = [*COUNTRY_CYCLE, "base_cycle", "students", "observed_mean"]
    return pooled_intervals(
        fits.withColumn("adjusted", adjusted_mean), group_keys, "adjusted"
    )


def membership_means(wide: DataFrame, memberships: DataFrame, scale: str) -> DataFrame:
    """Estimate the mean score per organization and cycle, over all students of current members that had joined by then.

    Students are pre-aggregated per country, so the membership join fans out only the country sums.
    """
    country_keys = ["cycle", "country_iso"]
    country_sums = replicates.replicate_sums(
        select_scored_students(wide, scale, country_keys), country_keys
    )
    member_sums = country_sums.join(
        get_current_members(memberships), "country_iso"
    ).filter("since_year <= cycle")
    sums = member_sums.groupBy("organization", "cycle", "replicate").agg(
        F.count("*").alias("countries"),
        *(
            F.sum(name).alias(name)
            for name in ("students", *replicates.MEAN_MODEL.sums.values())
        ),
    )
    return pooled_intervals(
        replicates.fit_from_sums(sums),
        ["organization", "cycle", "countries", "students"],
        "intercept",
    )


def _select_complete_cases(
    wide: DataFrame, scale: str, predictors: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    terms = [f"double({sql}) AS `{term}`" for term, sql in predictors.items()]
    return select_scored_students(wide, scale, [*by, *terms]).dropna(
        subset=list(predictors)
    )


def _pool_terms(fits: DataFrame, by: Sequence[str], terms: Sequence[str]) -> DataFrame:
    return pooled_intervals(
        replicates.stack_terms(fits, terms), [*by, "term", "students"], "coefficient"
    )
