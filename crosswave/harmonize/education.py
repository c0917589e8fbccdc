"""Harmonize parental education as an ISCED level and as years of schooling on local and international scales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.design import ISCED_LEVELS, GEO_UNIT_COLUMNS
from crosswave.functions.recodes import switch_on_cycle, ordinal_max, recode_levels
from crosswave.operators.joins import join_group_summary
from crosswave.operators.quantiles import exact_quantiles
from crosswave.operators.reshape import unpivot_rows

INPUTS = ("misced", "fisced", "pared")
OUTPUTS = (
    "mothers_isced",
    "fathers_isced",
    "highest_isced",
    "parental_education",
    "parental_education_by_country",
)

LOCAL_YEARS_COLUMN = "parental_education_by_country"

# The first cycle in which countries reported their own years of schooling.
CROSSWALK_CYCLE = 2003

# Maps each ISCED level to its column in the years-of-schooling table. The lowest level has no column.
YEARS_COLUMNS = {
    "ISCED 1": "isced_1",
    "ISCED 2": "isced_2",
    "ISCED 3B, C": "isced_3b_c",
    "ISCED 3A, ISCED 4": "isced_3a_4",
    "ISCED 5B": "isced_5b",
    "ISCED 5A, 6": "isced_5a_6",
}


def highest_isced() -> Column:
    """Return the higher of the two parents' ISCED levels."""
    return ordinal_max(["mothers_isced", "fathers_isced"], ISCED_LEVELS)


def decode_isced_levels(students: DataFrame) -> DataFrame:
    """Add each parent's ISCED level and `highest_isced`. The first cycle uses codes; later cycles use labels."""
    codes = {str(code): level for code, level in enumerate(ISCED_LEVELS)}
    labels = {level: level for level in ISCED_LEVELS}
    parent_levels = {
        output_col: switch_on_cycle(
            {2000: recode_levels(raw_col, codes)},
            default=recode_levels(raw_col, labels),
        )
        for output_col, raw_col in (
            ("mothers_isced", "misced"),
            ("fathers_isced", "fisced"),
        )
    }
    return students.withColumns(parent_levels).withColumn(
        "highest_isced", highest_isced()
    )


def build_median_crosswalk(isced_years: DataFrame) -> DataFrame:
    """Compute international years of schooling per level as the median of a manually maintained per-country table."""
    stats = isced_years.selectExpr(
        *(
            f"{agg_func}({name}) AS {agg_func}_{name}"
            for name in YEARS_COLUMNS.values()
            for agg_func in ("count", "median")
        )
    )
    columns_by_level = {
        level: {"reports": f"count_{name}", "parental_education": f"median_{name}"}
        for level, name in YEARS_COLUMNS.items()
    }
    return unpivot_rows(stats, [], "highest_isced", columns_by_level)


def fit_crosswalk(
    students: DataFrame,
    geo_cols: Sequence[str] = GEO_UNIT_COLUMNS,
    years: str = LOCAL_YEARS_COLUMN,
) -> DataFrame:
    """Compute local years of schooling per geographic unit and `highest_isced` as the 2003 median of `years`.

    Students with a null `highest_isced` form a separate group.
    """
    donors = students.filter(F.col("cycle") == CROSSWALK_CYCLE)
    medians = exact_quantiles(
        donors, [*geo_cols, "highest_isced"], years, {LOCAL_YEARS_COLUMN: 0.5}
    )
    return medians.select(
        *geo_cols, "highest_isced", F.col("rows").alias("students"), LOCAL_YEARS_COLUMN
    )


def with_international_years(students: DataFrame, isced_years: DataFrame) -> DataFrame:
    """Add or replace `parental_education` by joining on `highest_isced`. The broadcast crosswalk always has six rows."""
    crosswalk = F.broadcast(build_median_crosswalk(isced_years).drop("reports"))
    return students.drop("parental_education").join(crosswalk, "highest_isced", "left")


def with_local_years(students: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add or replace `parental_education_by_country` using a crosswalk from `fit_crosswalk`."""
    join_keys = [
        name
        for name in crosswalk.columns
        if name not in ("students", LOCAL_YEARS_COLUMN)
    ]
    return join_group_summary(
        students.drop(LOCAL_YEARS_COLUMN), crosswalk.drop("students"), join_keys
    )


def harmonize_education(
    students: DataFrame, isced_years: DataFrame, crosswalk: DataFrame | None = None
) -> DataFrame:
    """Add the `OUTPUTS` columns. Regions must already be assigned.

    The first cycle has no local years of schooling, so they are backfilled from the 2003 values for the same
    geographic unit and level. Pass `crosswalk` to reuse one that has already been fitted.
    """
    decoded = decode_isced_levels(students)
    if crosswalk is None:
        crosswalk = fit_crosswalk(decoded, years="pared")
    with_years = with_local_years(
        with_international_years(decoded, isced_years), crosswalk
    )
    return with_years.withColumn(
        LOCAL_YEARS_COLUMN,
        switch_on_cycle({2000: F.col(LOCAL_YEARS_COLUMN)}, default=F.col("pared")),
    )
