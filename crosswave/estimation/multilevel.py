"""A multilevel model of scores: students within schools within countries, with a random intercept at each level.

The likelihood depends on a school only through its size, means and centred cross-products, and on schools of the same
size and country only through sums. Spark therefore aggregates students to schools, and schools to these size classes.
A country with n students has at most sqrt(2 n) classes, and the optimizer needs no further pass over the data.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crosswave import design
from crosswave.estimation.nested_likelihood import SizeClasses
from crosswave.functions.sql import quote_identifier
from crosswave.operators.reshape import pivot_plausible_values

COUNT_COLUMNS = ("students", "schools", "countries")
VARIANCE_COLUMNS = ("country_variance", "school_variance", "student_variance")
# A fitted variance below this threshold is effectively a boundary estimate and is treated as zero.
NEGLIGIBLE_VARIANCE = 0.001

FIT_KEY = ("cycle", "i")
FIT_RESULT_COLUMNS = ("coefficients", "coefficient_variances", "variances")
FIT_SCHEMA = pa.schema(
    {"cycle": pa.int32()}
    | dict.fromkeys(COUNT_COLUMNS, pa.int64())
    | dict.fromkeys(FIT_RESULT_COLUMNS, pa.list_(pa.float64()))
)


def fit_multilevel_model(
    wide_df: DataFrame, scale: str, predictors: Sequence[str] = ()
) -> DataFrame:
    """Fit the random-intercept model for each cycle.

    Returns `COUNT_COLUMNS`, the `intercept`, each predictor's slope and `{name}_std_error`, and `VARIANCE_COLUMNS`.

    The fit is unweighted and uses only students with all predictors and plausible values. Each plausible value is
    fitted by full maximum likelihood, and the fits are pooled by Rubin's rules. All estimates are null unless every fit
    has a finite, unique maximum, which requires more schools than countries and at least two more students than schools.
    """
    size_classes_df = _aggregate_size_classes(wide_df, scale, predictors)
    repartitioned_df = size_classes_df.repartition(
        wide_df.sparkSession.sparkContext.defaultParallelism, *FIT_KEY
    )
    fits_df = repartitioned_df.groupBy(*FIT_KEY).applyInArrow(
        _fit_group, from_arrow_schema(FIT_SCHEMA)
    )

    estimate_exprs = {"intercept": "avg(coefficients[0])"}
    for index, name in enumerate(predictors, 1):
        imputation_variance = f"(1 + 1 / count(*)) * var_samp(coefficients[{index}])"
        estimate_exprs[name] = f"avg(coefficients[{index}])"
        estimate_exprs[f"{name}_std_error"] = (
            f"sqrt(avg(coefficient_variances[{index}]) + {imputation_variance})"
        )
    for index, name in enumerate(VARIANCE_COLUMNS):
        estimate_exprs[name] = (
            f"avg(IF(variances[{index}] < {NEGLIGIBLE_VARIANCE}, 0D, variances[{index}]))"
        )
    pooled_cols = (
        F.expr(f"IF(count(variances) = count(*), {sql}, NULL)").alias(name)
        for name, sql in estimate_exprs.items()
    )
    return fits_df.groupBy("cycle", *COUNT_COLUMNS).agg(*pooled_cols)


def _aggregate_size_classes(
    wide_df: DataFrame, scale: str, predictors: Sequence[str]
) -> DataFrame:
    """Aggregate the `SizeClasses` fields per fit, country and school size, for the predictors followed by the score."""
    scores = F.slice(
        F.array(*design.plausible_value_columns(scale)),
        1,
        design.num_plausible_values_expr(),
    )
    complete_df = wide_df.where(F.forall(scores, F.isnotnull)).dropna(
        subset=["cycle", *predictors]
    )
    long_df = pivot_plausible_values(
        complete_df, [scale], ["cycle", "country_iso", "school_uid", *predictors]
    )
    values = [
        F.col(quote_identifier(name)).cast("double") for name in (*predictors, scale)
    ]
    schools_df = long_df.groupBy(*FIT_KEY, "country_iso", "school_uid").agg(
        *_moment_aggregates(values, "size", "within")
    )
    pooled_within = F.array(
        *(F.sum(F.col("within")[index]) for index in range(len(values) ** 2))
    ).alias("pooled_within")
    means = [F.col("means")[index] for index in range(len(values))]
    return schools_df.groupBy(*FIT_KEY, "country_iso", "size").agg(
        *_moment_aggregates(means, "schools", "between"), pooled_within
    )


def _moment_aggregates(
    values: Sequence[Column], count_col: str, scatter_col: str
) -> list[Column]:
    """Return aggregates for the row count, the `means`, and the flattened scatter matrix (centred cross-products)."""
    cross_products = (
        F.count("*") * F.covar_pop(left, right)
        for left, right in product(values, repeat=2)
    )
    return [
        F.count("*").alias(count_col),
        F.array(*map(F.avg, values)).alias("means"),
        F.array(*cross_products).alias(scatter_col),
    ]


def _fit_group(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("country_iso", "ascending"), ("size", "ascending")])
    country_index = (
        rows["country_iso"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    sizes = rows["size"].to_numpy()
    school_counts = rows["schools"].to_numpy()
    means, between, within = (
        np.stack(rows[name].to_numpy())
        for name in ("means", "between", "pooled_within")
    )
    shape = (-1, means.shape[1], means.shape[1])
    classes = SizeClasses(
        country_index,
        sizes,
        school_counts,
        means,
        between.reshape(shape),
        within.reshape(shape).sum(axis=0),
    )
    counts = dict(
        zip(
            COUNT_COLUMNS,
            map(
                int,
                (sizes @ school_counts, school_counts.sum(), country_index.max() + 1),
            ),
        )
    )
    is_identified = counts["students"] - 2 >= counts["schools"] > counts["countries"]
    estimates = (
        dict(zip(FIT_RESULT_COLUMNS, classes.maximize()))
        if is_identified and classes.has_maximum()
        else {}
    )
    return pa.Table.from_pylist(
        [{"cycle": rows["cycle"][0].as_py(), **counts, **estimates}], FIT_SCHEMA
    )
