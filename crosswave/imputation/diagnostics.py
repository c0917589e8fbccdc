"""Diagnostics for validating imputation quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave import design
from crosswave.design import PARTITION_KEYS
from crosswave.estimation.descriptives import PERCENTILES
from crosswave.functions.numbers import weighted_mean
from crosswave.imputation.matching import impute_pmm
from crosswave.operators.quantiles import exact_quantiles
from crosswave.operators.ranking import with_row_number
from crosswave.operators.reshape import union_by_name, unpivot_rows
from crosswave.runtime import materialize, pin_as_table


def compare_imputation(
    wide_df: DataFrame, long_df: DataFrame, imputed_df: DataFrame, scales: Sequence[str]
) -> DataFrame:
    """Compare rows per student, weighted means and percentiles before and after imputation, per partition and `scale`.

    The wide statistics use the first plausible value. Imputation should not shift any statistic substantially.
    """
    group_keys = [*PARTITION_KEYS, "scale"]

    def unpivot_scores(
        df: DataFrame,
        dataset: str,
        index_sql: str,
        score_template: str,
        weight_template: str,
    ) -> DataFrame:
        columns = {
            scale: {
                "dataset": f"'{dataset}'",
                "i": index_sql,
                "score": score_template.format(scale=scale),
                "weight": weight_template.format(
                    domain=design.get_scale_domain(wide_df, scale)
                ),
            }
            for scale in scales
        }
        return unpivot_rows(df, PARTITION_KEYS, "scale", columns)

    pinned_imputed = pin_as_table(
        imputed_df.select(*PARTITION_KEYS, "i", "w_student_final", *scales), "filled"
    )
    weighted_scores = union_by_name(
        [
            unpivot_scores(
                wide_df,
                "wide",
                "1",
                "pv1{scale}",
                design.final_weight_column("{domain}"),
            ),
            unpivot_scores(
                pinned_imputed, "imputed", "i", "{scale}", "w_student_final"
            ),
        ]
    )
    is_wide = F.col("dataset") == "wide"
    filters = {
        "wide_mean": is_wide,
        "first_mean": ~is_wide & (F.col("i") == 1),
        "imputed_mean": ~is_wide,
    }
    means = weighted_scores.groupBy(*group_keys).agg(
        F.try_divide(F.count_if(~is_wide), F.count_if(is_wide)).alias(
            "rows_per_student"
        ),
        *(
            weighted_mean(F.when(cond, F.col("score")), F.col("weight")).alias(name)
            for name, cond in filters.items()
        ),
    )

    all_scores = weighted_scores.unionByName(
        unpivot_scores(long_df, "long", "i", "{scale}", "double(NULL)")
    )
    percentiles = (
        exact_quantiles(all_scores, [*group_keys, "dataset"], "score", PERCENTILES)
        .groupBy(*group_keys)
        .pivot("dataset", ["wide", "long", "imputed"])
        .agg(*(F.max(name).alias(name) for name in PERCENTILES))
    )
    pct_cols = {
        dataset: [f"{dataset}_{name}" for name in PERCENTILES]
        for dataset in ("wide", "long", "imputed")
    }
    return means.join(percentiles, group_keys).select(
        *group_keys,
        "rows_per_student",
        "wide_mean",
        *pct_cols["wide"],
        *pct_cols["long"],
        "first_mean",
        "imputed_mean",
        *pct_cols["imputed"],
    )


def holdout_imputation(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    target: str,
    predictors: Sequence[str],
    interval: int = 5,
) -> DataFrame:
    """Validate `impute_pmm` on a holdout set of observed values.

    Among rows with a non-null target, one in every `interval` in key order is masked, flagged `is_hidden`, and
    imputed from the rest of its group. Returns `true_{target}` for all observed rows and `filled_{target}` for
    the held-out rows.
    """
    observed = df.select(
        key, *by, *predictors, F.col(target).alias(f"true_{target}")
    ).dropna(subset=[f"true_{target}"])
    flagged = with_row_number(observed, by, [key], "_number").withColumn(
        "is_hidden", F.col("_number") % interval == 0
    )
    masked = materialize(
        flagged.withColumn(target, F.when(~F.col("is_hidden"), F.col(f"true_{target}")))
    )
    imputed = F.when(F.col("is_hidden"), F.col(target)).alias(f"filled_{target}")
    return impute_pmm(masked, by, [key], target, predictors).select(
        key, *by, f"true_{target}", "is_hidden", imputed
    )
