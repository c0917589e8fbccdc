import pytest

from crosswave.design import CYCLES
from crosswave.queries import metadata
from crosswave.reports import subsets
from tests.support import assert_same_rows, collect_row_set, run_sql

UNITS_SCHEMA = "cycle int, country string, economy string, region string, x int"


def make_coverage_rows(country: str, region: str, covered_cycles: int) -> list[tuple]:
    return [
        (cycle, country, country, region, 1 if n < covered_cycles else None)
        for n, cycle in enumerate(CYCLES)
    ]


def test_never_covered_unit_does_not_exclude_its_country(spark):
    rows = (
        make_coverage_rows("A", "A1", 6)
        + make_coverage_rows("A", "A2", 0)
        + make_coverage_rows("B", "B1", 6)
        + make_coverage_rows("B", "B2", 2)
    )
    subset_df = subsets.subset_covered_k_of_n(
        spark.createDataFrame(rows, UNITS_SCHEMA), "x", cycles=6
    )
    assert collect_row_set(subset_df, "region", "covered_cycles") == {
        ("A1", 6),
        ("A2", 6),
    }


def test_missing_cycle_disqualifies_but_coverage_rounding_to_half_passes(spark):
    borderline_rows = [
        (cycle, "A", "A", "A", 1 if n < 62 else None)
        for cycle in CYCLES
        for n in range(125)
    ]
    students_df = spark.createDataFrame(
        borderline_rows + make_coverage_rows("B", "B", 8)[1:], UNITS_SCHEMA
    )
    assert collect_row_set(
        subsets.subset_covered_always(students_df, "x"), "country"
    ) == {("A",)}


def test_membership_conditions_must_hold_on_same_row(spark):
    periods = [
        ("back", 1970, 1988),
        ("back", 1996, None),
        ("late", 1970, 1988),
        ("late", 2005, None),
        ("?", None, None),
    ]
    memberships_df = spark.createDataFrame(
        periods * 2, "country_iso string, since_year int, until_year int"
    )
    students_df = spark.createDataFrame(
        [("back",), ("late",), ("when",)], "country_iso string"
    )
    subset_df = subsets.subset_by_membership(
        students_df, memberships_df.selectExpr("*", "'U' AS organization"), "U", 2000
    )
    assert subset_df.collect() == [("back",)]


def test_filter_geo_level_selects_matching_units(spark):
    units_df = spark.createDataFrame(
        [(2000, "A", "A", "A", 1), (2000, "A", "E", "E", 2), (2000, "A", "A", "R", 3)],
        UNITS_SCHEMA,
    )
    actual = {
        level: {row.x for row in subsets.filter_geo_level(units_df, level).collect()}
        for level in subsets.GEO_LEVELS
    }
    assert actual == {
        "country": {1, 3},
        "economy": {2},
        "region": {3},
        "subnational": {2, 3},
    }


def test_approx_sample_sizes_are_exact_for_small_samples(spark, awkward):
    exact_sql = """SELECT cycle, country, count(*) AS students, count(DISTINCT school_uid) AS schools,
                      count(DISTINCT stratum_uid) AS strata FROM assessments GROUP BY ALL"""
    assert_same_rows(
        metadata.approx_sample_sizes(spark, awkward), run_sql(awkward, exact_sql)
    )
