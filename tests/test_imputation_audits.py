"""Tests for the storage and shuffle footprint of imputation diagnostics."""

from pyspark.sql import functions as F

from crosswave import design
from crosswave.imputation.diagnostics import compare_imputation
from crosswave.operators.reshape import pivot_plausible_values
from tests.support import get_physical_plan, collect_row_set


def make_wide_students(spark):
    score_cols = [
        name
        for scale in design.SCALES
        for name in design.plausible_value_columns(scale)
    ]
    return spark.range(11, numPartitions=1).selectExpr(
        *(
            "string(id) AS student_uid",
            "2003 AS cycle",
            "'A' AS country",
            "'B' AS region",
        ),
        "1D AS w_math_student_final",
        *(f"double(id) AS {name}" for name in (*score_cols, *design.COVARIATES)),
    )


def test_compare_imputation_materializes_imputed_scores_in_columnar_format(spark):
    wide_df = make_wide_students(spark)
    long_df = pivot_plausible_values(wide_df)
    comparison_df = compare_imputation(
        wide_df, long_df, long_df.withColumn("w_student_final", F.lit(1.0)), ["math"]
    )
    assert "crosswave-filled" in get_physical_plan(comparison_df)
    assert collect_row_set(
        comparison_df, "rows_per_student", "imputed_mean", "imputed_p50"
    ) == {(5, 5, 5)}
