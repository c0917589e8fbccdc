"""Exact quantiles, empirical distributions and random draws from them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.functions.numbers import interpolate
from crosswave.operators.joins import join_group_summary, join_null_safe
from crosswave.operators.ranking import with_row_number, with_running_total
from crosswave.runtime import broadcast_if_small, materialize

# Histogram bins per unit of log(1 + |value|). The full range of doubles needs at most 364,000 bins.
BINS_PER_UNIT = 256


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with `rows` and `non_null` counts and a quantile column per named probability.

    A quantile is the linearly interpolated value at zero-based position p(n - 1). Spark's `percentile`
    buffers all of a group's values in one task. To avoid that, a first pass builds a coarse histogram to
    find the bins containing the target positions, and a second pass sorts only the values in those bins.
    The second pass is skipped when each of those bins has a single distinct value.
    """
    values_df = df.select(
        *by,
        F.col(value_col).alias("_value"),
        histogram_bin(F.col(value_col)).alias("_bar"),
    )
    positions = {
        name: (F.col("_total") - 1) * float(p) for name, p in probabilities.items()
    }
    bins_df = materialize(_find_quantile_bins(values_df, by, positions.values()))
    if bins_df.filter("rows > 1").isEmpty():
        ranked_df = bins_df.withColumnsRenamed({"_least": "_value", "_count": "_upto"})
    else:
        bin_keys = [*by, "_bar"]
        candidates_df = (
            join_null_safe(
                values_df, broadcast_if_small(bins_df, pinned=True), bin_keys, "inner"
            )
            .groupBy(*bin_keys, "_below", "_total", "_group_rows", "_value")
            .agg(F.count("_value").alias("_copies"))
        )
        ranked_df = with_running_total(
            candidates_df,
            bin_keys,
            ["_value"],
            F.col("_copies"),
            "_upto",
            group_sizes=bins_df,
        )
    last_position = F.col("_below") + F.col("_upto") - 1

    def value_at(position: Column) -> Column:
        return F.min(F.when(last_position >= position, F.col("_value")))

    return ranked_df.groupBy(*by).agg(
        F.max("_group_rows").alias("rows"),
        F.max("_total").alias("non_null"),
        *(
            interpolate(
                value_at(F.floor(position)), value_at(F.ceil(position)), F.max(position)
            ).alias(name)
            for name, position in positions.items()
        ),
    )


def empirical_distribution(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the count (`rows`) and empirical CDF (`cumulative_share`) of each distinct non-null value per group."""
    counts_df = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("rows"))
    )
    totals_df = counts_df.groupBy(*by).agg(F.sum("rows").alias("_total"))
    cumulative_df = join_group_summary(
        with_running_total(counts_df, by, [value_col], F.col("rows"), "_upto"),
        totals_df,
        by,
    )
    return cumulative_df.select(
        *by,
        value_col,
        "rows",
        (F.col("_upto") / F.col("_total")).alias("cumulative_share"),
    )


def draw_quantiles(
    recipients_df: DataFrame,
    donors_df: DataFrame,
    by: Sequence[str],
    value_col: str,
    donor_key: str,
    probability: Column,
) -> DataFrame:
    """Assign each recipient the quantile of its group's donor values at that row's `probability`.

    Adds `donors`, the donor pool size, and `drawn`, which is null if the pool is empty. With uniform
    probabilities this is inverse transform sampling from the donor distribution. Nulls in `by` match no pool.
    """
    pool_df = materialize(
        donors_df.select(*by, value_col, donor_key).dropna(subset=[*by, value_col])
    )
    pool_sizes_df = broadcast_if_small(
        pool_df.groupBy(*by).agg(F.count("*").alias("rows"))
    )
    ranked_df = with_row_number(
        pool_df, by, [value_col, donor_key], "_number", group_sizes=pool_sizes_df
    )
    ranked_values_df = ranked_df.select(*by, "_number", value_col)

    position = probability * (F.col("donors") - 1) + 1
    joined_df = recipients_df.join(
        pool_sizes_df.withColumnRenamed("rows", "donors"), list(by), "left"
    ).withColumns(
        {
            "_position": position,
            "_low_at": F.floor(position),
            "_high_at": F.ceil(position),
        }
    )
    for bound in ("_low", "_high"):
        bound_values_df = ranked_values_df.withColumnsRenamed(
            {"_number": f"{bound}_at", value_col: bound}
        )
        joined_df = joined_df.join(bound_values_df, [*by, f"{bound}_at"], "left")
    return joined_df.select(
        *recipients_df.columns,
        F.coalesce("donors", F.lit(0)).alias("donors"),
        interpolate(F.col("_low"), F.col("_high"), F.col("_position")).alias("drawn"),
    )


def histogram_bin(value: Column) -> Column:
    """Return a log-scale bin index that is non-decreasing in `value` and does not require a known value range."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_UNIT)


def _find_quantile_bins(
    values_df: DataFrame, by: Sequence[str], positions: Iterable[Column]
) -> DataFrame:
    """Return the bins around each target position, with the count below each bin and an upper bound on its cardinality."""
    cumulative_window = Window.partitionBy(*by).orderBy("_bar")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bin_count = F.col("_count")
    count_below = F.col("_below")
    histogram_df = values_df.groupBy(*by, "_bar").agg(
        F.count("*").alias("_rows"),
        F.count("_value").alias("_count"),
        F.min("_value").alias("_least"),
        F.expr("IF(min(_value) < max(_value), count(_value), 1) AS rows"),
    )
    cumulative_df = histogram_df.withColumns(
        {
            "_below": F.sum(bin_count).over(cumulative_window) - bin_count,
            "_total": F.sum(bin_count).over(group_window),
            "_group_rows": F.sum("_rows").over(group_window),
        }
    )
    is_target_bin = reduce(
        or_,
        (
            (position > count_below - 1) & (position < count_below + bin_count)
            for position in positions
        ),
    )
    return cumulative_df.filter(
        (is_target_bin & (bin_count > 0)) | (F.col("_total") == 0)
    ).drop("_rows")
