"""Harmonize weekly math class time, reported as minutes, a band or class periods depending on the cycle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.functions.numbers import uniform
from crosswave.functions.recodes import apply_rules, switch_on_cycle, recode_levels
from crosswave.harmonize import sentinels
from crosswave.operators.quantiles import draw_quantiles

INPUTS = ("economy_iso", "mmins", "math_time_answer", "math_periods", "period_minutes")

DONOR_CYCLE = 2003
BANDED_CYCLE = 2006
MINUTE_CYCLES = (2000, 2003, 2009, 2012)
PERIOD_CYCLES = (2015, 2018, 2022)

# Range of minutes (low, high] for each banded response. Values from 31 to 59 fall in no band.
BANDS = {
    "No lessons": (float("-inf"), 30),
    "Under 2 hours": (59, 119),
    "2 to 4 hours": (119, 239),
    "Over 4 hours": (239, float("inf")),
}

# Bin edges, in minutes, for comparing distributions across cycles.
COMPARISON_BREAKS = (0, 25, 100, 200, 300, 600)

DONOR_POOL_KEYS = ("economy_iso", "band")


def band_from_minutes() -> Column:
    """Return the 1-based index of the band containing `mmins`."""
    minutes = F.col("mmins")
    ranges = enumerate(BANDS.values(), 1)
    return apply_rules(
        ((minutes > low) & (minutes <= high), band) for band, (low, high) in ranges
    )


def band_from_answer() -> Column:
    """Return the 1-based band index for `math_time_answer`."""
    return recode_levels(
        "math_time_answer", {answer: band for band, answer in enumerate(BANDS, 1)}
    )


def select_donors(students: DataFrame) -> DataFrame:
    """Select donor-cycle students with a non-null economy and minutes that fall in a `band`."""
    return (
        students.filter(F.col("cycle") == DONOR_CYCLE)
        .withColumn("band", band_from_minutes())
        .dropna(subset=DONOR_POOL_KEYS)
    )


def impute_class_minutes(students: DataFrame, seed: int = 1) -> DataFrame:
    """Return banded-cycle students with `minutes` sampled from donors in the same economy and band.

    Individual draws are noisy, but unlike midpoint imputation they preserve the within-band mean and variance.
    """
    recipients = students.filter(F.col("cycle") == BANDED_CYCLE).withColumn(
        "band", band_from_answer()
    )
    probability = uniform(seed, "class_minutes", "row_id")
    imputed = draw_quantiles(
        recipients,
        select_donors(students),
        DONOR_POOL_KEYS,
        "mmins",
        "row_id",
        probability,
    )
    return imputed.withColumnRenamed("drawn", "minutes")


def harmonize_class_time(students: DataFrame, seed: int = 1) -> DataFrame:
    """Return one row per record with `class_learning_time_math`, its `basis`, and `known_minutes` (null if imputed)."""
    period_sentinel_codes = {
        item: sentinels.FIRST_SENTINEL_CODES[item]
        for item in ("math_periods", "period_minutes")
    }
    minutes = switch_on_cycle(
        {PERIOD_CYCLES: F.expr("math_periods * period_minutes")}, default=F.col("mmins")
    )
    observed = sentinels.nullify_sentinels(
        students.filter(F.col("cycle") != BANDED_CYCLE), period_sentinel_codes
    ).select(
        "cycle",
        "row_id",
        switch_on_cycle({PERIOD_CYCLES: "periods"}, default="reported").alias("basis"),
        minutes.alias("known_minutes"),
        minutes.alias("class_learning_time_math"),
    )
    imputed = impute_class_minutes(students, seed).selectExpr(
        "cycle", "row_id", "'drawn'", "double(NULL)", "minutes"
    )
    return observed.union(imputed)
