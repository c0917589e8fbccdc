"""Codebook statistics: the distribution of responses for each background variable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.design import COVARIATES
from crosswave.operators.aggregates import group_mode, value_counts
from crosswave.operators.joins import join_null_safe
from crosswave.operators.reshape import unpivot_rows
from crosswave.runtime import materialize

NUMERIC_VARIABLES = (
    "grade_lead",
    "age",
    "highest_isei",
    "escs",
    "parental_education_by_country",
)
CATEGORICAL_VARIABLES = tuple(
    name for name in COVARIATES if name not in NUMERIC_VARIABLES
)


def category_counts(
    students: DataFrame,
    group_cols: Sequence[str],
    variables: Sequence[str] = CATEGORICAL_VARIABLES,
) -> DataFrame:
    """Count `students` per group, `variable` and `category`, with their `share` of non-null responses and `is_mode`.

    Null is counted as its own category. Its share is null, but it can be the mode.
    """
    unpivot_exprs = {name: {"category": f"string(`{name}`)"} for name in variables}
    responses = unpivot_rows(
        students, [*group_cols, "student_uid"], "variable", unpivot_exprs
    )
    keys = [*group_cols, "variable"]
    counts = materialize(value_counts(responses, keys, "category"))
    non_null_counts = counts.groupBy(*keys).agg(
        F.expr("sum(IF(category IS NULL, 0, rows)) AS answered")
    )
    modes = group_mode(responses, keys, "category", ["student_uid"], counts=counts)
    summary = join_null_safe(
        non_null_counts, modes.withColumnRenamed("category", "mode"), keys
    )
    return join_null_safe(counts, summary, keys).select(
        *keys,
        "category",
        F.col("rows").alias("students"),
        F.expr("IF(category IS NULL, NULL, rows / answered) AS share"),
        F.expr("category <=> mode AS is_mode"),
    )
