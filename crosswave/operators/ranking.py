"""Running totals, row numbers and top-N rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crosswave.operators.joins import join_group_summary
from crosswave.runtime import materialize, estimate_task_count, task_rows


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    *,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row. `order` must have no ties.

    Uses a single window if every group fits in one task. Otherwise the rows are range-partitioned, and each
    partition is summed separately and offset by the group's total over the preceding partitions.
    To skip the counting pass, provide `group_sizes`, whose `rows` column is an upper bound on each group's size.
    """
    spark = df.sparkSession
    if group_sizes is None:
        group_sizes = df.groupBy(*by).agg(F.count("*").alias("rows"))
    max_group_size, total_rows = group_sizes.agg(F.max("rows"), F.sum("rows")).first()
    if (max_group_size or 0) <= task_rows(spark):
        return df.withColumn(
            output_col, F.sum(value).over(_cumulative_window(by, order))
        )

    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same partitions.
    repartitioned_df = df.repartitionByRange(
        estimate_task_count(spark, total_rows), *by, *order
    )
    materialized_df = materialize(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        materialized_df.groupBy(*by, "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(
            *by,
            "_slice",
            F.coalesce(F.sum("_total").over(preceding_window), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    local_running_total = F.coalesce(
        F.sum(value).over(_cumulative_window([*by, "_slice"], order)), F.lit(0)
    )
    return (
        join_group_summary(materialized_df, offsets_df, [*by, "_slice"])
        .withColumn(output_col, F.col("_offset") + local_running_total)
        .drop("_slice", "_offset")
    )


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    output_col: str,
    *,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, using `with_running_total`."""
    return with_running_total(
        df, by, order, F.lit(1), output_col, group_sizes=group_sizes
    )


def head_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `output_col`.

    Spark applies the limit within each task before the shuffle, for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`. For larger limits, filter the result of `with_row_number`.
    """
    group_window = Window.partitionBy(F.xxhash64(*by), *by).orderBy(*order)
    return df.withColumn(output_col, F.row_number().over(group_window)).filter(
        F.col(output_col) <= limit
    )


def nth_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    positions: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Return the rows at the given 1-based positions within each group."""
    return head_per_group(df, by, order, max(positions), output_col).filter(
        F.col(output_col).isin(*positions)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order`."""
    return head_per_group(df, keys, order, 1, "_position").drop("_position")


def _cumulative_window(by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
