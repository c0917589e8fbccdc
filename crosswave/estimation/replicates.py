"""Weighted least squares for every plausible value and replicate weight, and pooling of the resulting fits.

A model is fitted up to 810 times per group, but student rows are scanned once: every fit is a function of
weighted cross-product sums, which are partially aggregated within each task before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswave import design
from crosswave.estimation.linear import solve_normal_equations
from crosswave.functions.sql import quote_identifier, quote_identifiers
from crosswave.operators.joins import join_null_safe
from crosswave.operators.reshape import unpivot_rows
from crosswave.operators.weighted import weighted_sums
from crosswave.runtime import broadcast_if_small

PLAUSIBLE_VALUE_INDICES = range(1, design.MAX_PLAUSIBLE_VALUES + 1)
ESTIMATE_COLUMNS = (
    "estimate",
    "sampling_variance",
    "imputation_variance",
    "std_error",
    "ci_low",
    "ci_high",
)
SUM_RENAMES = {"weight": "replicate", "rows": "students"}

# Variances below this threshold are treated as floating-point error.
NEGLIGIBLE_VARIANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """Linear model specification: an outcome and its predictors, excluding the intercept.

    Both are column name templates where `{i}` is the plausible value index, so a predictor can be
    imputed separately for each plausible value. A model without predictors estimates the mean.
    """

    predictors: tuple[str, ...] = ()
    outcome: str = "score{i}"

    @property
    def terms(self) -> list[str]:
        """Return the coefficient names."""
        return ["intercept", *(name.format(i="") for name in self.predictors)]

    def factors(self, i: int) -> list[str | None]:
        """Return None for the intercept, followed by the predictor and outcome columns for plausible value `i`."""
        return [None, *(name.format(i=i) for name in (*self.predictors, self.outcome))]

    @cached_property
    def sums(self) -> dict[tuple[str | None, str | None], str]:
        """Map each required cross-product to a column name. Products shared between fits are deduplicated."""
        pairs = (
            pair
            for i in PLAUSIBLE_VALUE_INDICES
            for pair in list(combinations_with_replacement(self.factors(i), 2))[:-1]
        )
        return {pair: f"sum_{index}" for index, pair in enumerate(dict.fromkeys(pairs))}


MEAN_MODEL = LinearModel()


def with_weight_array(
    wide_df: DataFrame, domain: str, keep_exprs: Sequence[str]
) -> DataFrame:
    """Filter to students with a positive final weight and select `keep_exprs` plus a `weights` array.

    Using one array instead of 81 columns keeps downstream steps within whole-stage code generation.
    """
    weighted = wide_df.filter(F.col(design.final_weight_column(domain)) > 0)
    return weighted.selectExpr(
        *keep_exprs,
        f"array({quote_identifiers(design.all_weight_columns(domain))}) AS weights",
    )


def select_scored_students(
    wide_df: DataFrame, scale: str, keep_exprs: Sequence[str]
) -> DataFrame:
    """Select students with a positive final weight and all of their cycle's plausible values for `scale`.

    The result contains `keep_exprs`, `score1` to `score10`, and `weights`.
    """
    score_cols = design.plausible_value_columns(scale)
    has_base_scores, has_extra_scores = (
        " AND ".join(f"{name} IS NOT NULL" for name in names)
        for names in (
            score_cols[: design.MIN_PLAUSIBLE_VALUES],
            score_cols[design.MIN_PLAUSIBLE_VALUES :],
        )
    )
    complete_cases = wide_df.filter(
        f"{has_base_scores} AND (cycle < {design.MAX_PLAUSIBLE_VALUES_SINCE} OR {has_extra_scores})"
    )
    score_exprs = [
        f"{name} AS score{i}" for i, name in zip(PLAUSIBLE_VALUE_INDICES, score_cols)
    ]
    return with_weight_array(
        complete_cases,
        design.get_scale_domain(wide_df, scale),
        [*keep_exprs, *score_exprs],
    )


def replicate_sums(
    students: DataFrame, group_cols: Sequence[str], model: LinearModel = MEAN_MODEL
) -> DataFrame:
    """Compute the `students` count and the model's sums per group and `replicate` (0 is the final weight).

    Null weights are treated as 0. The sums are additive across groups and batches, and streaming input is supported.
    """
    products = {
        name: [factor for factor in pair if factor] for pair, name in model.sums.items()
    }
    return weighted_sums(students, group_cols, "weights", products).withColumnsRenamed(
        SUM_RENAMES
    )


def fit_from_sums(sums: DataFrame, model: LinearModel = MEAN_MODEL) -> DataFrame:
    """Fit the model from `replicate_sums` output, returning a row per plausible value `i` and a column per term.

    `sums` must include `cycle`. All coefficients are null for a fit without a unique solution.
    """
    num_terms = len(model.terms)
    matrix_cols = [
        [f"_product_{row}_{col}" for col in range(num_terms + 1)]
        for row in range(num_terms)
    ]
    equations = {
        i: {
            matrix_cols[row][col]: model.sums[
                model.factors(i)[row], model.factors(i)[col]
            ]
            for row in range(num_terms)
            for col in range(row, num_terms + 1)
        }
        for i in PLAUSIBLE_VALUE_INDICES
    }
    id_cols = [name for name in sums.columns if name not in model.sums.values()]
    systems = unpivot_rows(sums, id_cols, "i", equations).filter(
        F.col("i") <= design.num_plausible_values_expr()
    )
    solved = solve_normal_equations(
        systems,
        [row[:num_terms] for row in matrix_cols],
        [row[num_terms] for row in matrix_cols],
        model.terms,
    )
    is_determined = F.col("is_unique") & (F.col("students") >= num_terms)
    return solved.select(
        *id_cols,
        "i",
        *(F.when(is_determined, F.col(term)).alias(term) for term in model.terms),
    )


def replicate_regression(
    students: DataFrame,
    group_cols: Sequence[str],
    model: LinearModel = MEAN_MODEL,
    centring_df: DataFrame | None = None,
) -> DataFrame:
    """Fit the model per group, plausible value and weight. `group_cols` must include `cycle`.

    Predictors are centred within each group for numerical stability; an approximate centre is sufficient.
    To avoid scanning `students` twice, pass representative rows with a column per term as `centring_df`.
    """
    if not model.predictors:
        return fit_from_sums(replicate_sums(students, group_cols, model), model)

    predictor_by_term = dict(zip(model.terms[1:], model.predictors))
    if centring_df is None:
        centring_df = students.select(
            *group_cols,
            *(
                F.col(name.format(i=1)).alias(term)
                for term, name in predictor_by_term.items()
            ),
        )
    mean_exprs = (
        F.coalesce(F.avg(term), F.lit(0.0)).alias(f"_centre_{term}")
        for term in predictor_by_term
    )
    centres = broadcast_if_small(centring_df.groupBy(*group_cols).agg(*mean_exprs))
    term_by_column = {
        name.format(i=i): term
        for term, name in predictor_by_term.items()
        for i in PLAUSIBLE_VALUE_INDICES
    }
    centred = join_null_safe(students, centres, group_cols).withColumns(
        {
            name: F.col(name) - F.col(f"_centre_{term}")
            for name, term in term_by_column.items()
        }
    )
    fits = fit_from_sums(replicate_sums(centred, group_cols, model), model)
    intercept = F.expr(
        "intercept"
        + "".join(f" - `{term}` * `_centre_{term}`" for term in predictor_by_term)
    )
    return (
        join_null_safe(fits, centres, group_cols)
        .withColumn("intercept", intercept)
        .select(*fits.columns)
    )


def stack_terms(fits: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Unpivot the term columns into one row per fit and `term`, with the value in `coefficient`."""
    id_cols = [name for name in fits.columns if name not in terms]
    return unpivot_rows(
        fits,
        id_cols,
        "term",
        {term: {"coefficient": quote_identifier(term)} for term in terms},
    )


def contrast_with_baseline(
    fits: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    baseline: str,
    value_col: str,
) -> DataFrame:
    """Compute each label's `difference` from the baseline label for the same plausible value and weight.

    Subgroups of one sample are not independent, so differences must be computed before pooling.
    Adds `baseline_students` and drops groups that have no baseline.
    """
    is_baseline = F.col(label_col) == baseline
    fit_window = Window.partitionBy(*group_cols, "i", "replicate")
    contrasts = fits.withColumns(
        {
            "baseline_students": F.max(F.when(is_baseline, F.col("students"))).over(
                fit_window
            ),
            "difference": F.col(value_col)
            - F.max(F.when(is_baseline, F.col(value_col))).over(fit_window),
        }
    )
    return contrasts.filter(~is_baseline & F.col("baseline_students").isNotNull())


def pool_variance(
    fits: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fay_factor: float = design.FAY_FACTOR,
) -> DataFrame:
    """Pool a statistic over weights and plausible values into `estimate`, two variances and `std_error`.

    Sampling variance uses Fay's method (Judkins 1990) and imputation variance uses Rubin's rules (1987).
    Any output that depends on a null statistic is null.
    """
    replicate_sql = f"IF(replicate > 0, {quote_identifier(value_col)}, NULL)"
    final_sql = f"max(IF(replicate = 0, {quote_identifier(value_col)}, NULL))"
    mean_square_sql = (
        f"var_pop({replicate_sql}) + pow(avg({replicate_sql}) - {final_sql}, 2)"
    )
    per_imputation = fits.groupBy(*group_cols, "i").agg(
        F.expr(f"{final_sql} AS _final"),
        F.expr(
            f"IF(count({quote_identifier(value_col)}) = count(*), ({mean_square_sql}) / {(1 - fay_factor) ** 2}D, NULL) AS _sampling"
        ),
    )
    pooled = per_imputation.groupBy(*group_cols).agg(
        F.expr("IF(count(_final) = count(*), avg(_final), NULL) AS estimate"),
        F.expr(
            "IF(count(_sampling) = count(*), avg(_sampling), NULL) AS sampling_variance"
        ),
        F.expr(
            "IF(count(_final) = count(*), (1 + 1 / count(*)) * var_samp(_final), NULL) AS imputation_variance"
        ),
    )
    thresholded_variances = {
        name: F.expr(f"IF({name} < {NEGLIGIBLE_VARIANCE}, 0D, {name})")
        for name in ("sampling_variance", "imputation_variance")
    }
    return pooled.withColumns(thresholded_variances).withColumn(
        "std_error", F.expr("sqrt(sampling_variance + imputation_variance)")
    )


def with_confidence_intervals(
    pooled: DataFrame, estimate_col: str = "estimate", level: float = 0.95
) -> DataFrame:
    """Add `ci_low` and `ci_high`, the normal confidence interval around `estimate_col` based on `std_error`."""
    margin = F.col("std_error") * NormalDist().inv_cdf((1 + level) / 2)
    return pooled.withColumns(
        {
            "ci_low": F.col(estimate_col) - margin,
            "ci_high": F.col(estimate_col) + margin,
        }
    )
