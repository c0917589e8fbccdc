"""Filter students for an analysis by organization membership, coverage or reporting level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.operators.reshape import unpivot_rows
from crosswave.reports import coverage
from crosswave.runtime import broadcast_if_small

# SQL predicate that selects the students in each reporting level.
GEO_LEVELS = {
    "country": "country = economy",
    "economy": "country != economy",
    "region": "region != country AND region != economy",
    "subnational": "region != country",
}


def get_current_members(memberships: DataFrame) -> DataFrame:
    """Return one row per organization and current member country, with its earliest active `since_year`."""
    active_memberships = memberships.filter("until_year IS NULL").dropna(
        subset=["organization", "country_iso", "since_year"]
    )
    return active_memberships.groupBy("organization", "country_iso").agg(
        F.min("since_year").alias("since_year")
    )


def subset_by_membership(
    students: DataFrame, memberships: DataFrame, organization: str, joined_by: int
) -> DataFrame:
    """Return students, across all cycles, from current member countries that joined in or before `joined_by`."""
    is_eligible = (F.col("organization") == organization) & (
        F.col("since_year") <= joined_by
    )
    members = (
        get_current_members(memberships)
        .filter(is_eligible)
        .selectExpr("country_iso AS member")
    )
    return students.join(members, F.expr("country_iso = member"), "left_semi")


def subset_covered_always(
    students: DataFrame,
    variable: str,
    threshold: float = 0.5,
    *,
    published: DataFrame | None = None
) -> DataFrame:
    """Return students from countries where every unit meets the coverage threshold in every cycle.

    Pass a `published` coverage report to avoid the scan that computes it. The threshold filter stays in the join's
    query plan so that Spark can prune the partitions of the other countries.
    """
    report = (
        coverage.coverage_report(students, [variable])
        if published is None
        else published
    )
    countries = broadcast_if_small(coverage.min_coverage_by_country(report, variable))
    return students.join(
        countries.filter(F.col("worst_coverage") >= threshold), "country", "left_semi"
    )


def subset_covered_k_of_n(
    students: DataFrame,
    variable: str,
    cycles: int,
    threshold: float = 0.5,
    *,
    published: DataFrame | None = None
) -> DataFrame:
    """Return students from countries covered in at least `cycles` cycles, adding a `covered_cycles` column."""
    report = (
        coverage.coverage_report(students, [variable])
        if published is None
        else published
    )
    countries = broadcast_if_small(coverage.covered_cycles(report, variable, threshold))
    return students.join(countries.filter(F.col("covered_cycles") >= cycles), "country")


def filter_geo_level(students: DataFrame, level: str) -> DataFrame:
    """Filter students to one of the `GEO_LEVELS`."""
    return students.filter(GEO_LEVELS[level])


def stack_geo_levels(students: DataFrame) -> DataFrame:
    """Return one row per student and reporting `level` that the student belongs to."""
    levels = {level: {"_is_part": condition} for level, condition in GEO_LEVELS.items()}
    return (
        unpivot_rows(students, students.columns, "level", levels)
        .filter("_is_part")
        .drop("_is_part")
    )
