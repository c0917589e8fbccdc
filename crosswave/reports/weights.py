"""Data quality checks for the student weights, which all estimates and standard errors depend on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.design import GEO_UNIT_COLUMNS
from crosswave.estimation.replicates import with_weight_array
from crosswave.operators.joins import join_one_to_one
from crosswave.operators.weighted import weighted_sums


def check_weight_totals(
    wide_df: DataFrame, population_totals: DataFrame, domain: str = "literacy"
) -> DataFrame:
    """Sum the final and replicate weights for each cycle and unit that has weighted students.

    The final weights should sum to the published size of the population that the sample represents, giving a
    `published_ratio` of 1. Each replicate total should be close to the same value. A replicate that sums to 0 is
    counted in `empty_replicates` and leaves the unit without standard errors.
    """
    group_keys = ["cycle", *GEO_UNIT_COLUMNS]
    sums = weighted_sums(
        with_weight_array(wide_df, domain, group_keys),
        group_keys,
        "weights",
        {"total": []},
    )
    unit_totals = sums.groupBy(*group_keys).agg(
        F.expr("max(rows) AS students"),
        F.expr("max(IF(weight = 0, total, NULL)) AS final_total"),
        F.expr("min(IF(weight > 0, total, NULL)) AS lowest_replicate_total"),
        F.expr("max(IF(weight > 0, total, NULL)) AS highest_replicate_total"),
        F.expr("count_if(total = 0) AS empty_replicates"),
    )
    published_totals = population_totals.selectExpr(
        *group_keys, "weighted_participating AS published_total"
    )
    joined_df = join_one_to_one(unit_totals, published_totals, group_keys).drop(
        "matches"
    )
    return joined_df.withColumn(
        "published_ratio", F.try_divide("final_total", "published_total")
    )
