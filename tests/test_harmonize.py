"""Hand-computed harmonization cases. Full-table comparisons against reference SQL are in a separate module."""

from dataclasses import replace

import pytest

from crosswave.errors import DataCheckError
from crosswave.harmonize import geography, identifiers, sentinels
from crosswave.queries import harmonization
from crosswave.sources import deliveries
from crosswave.sources.manifest import Manifest
from crosswave.sources.tables import read_table
from tests.support import column, collect_row_set


def test_normalize_ids_strips_economy_prefixes(spark):
    raw_df = spark.createDataFrame(
        [
            (2015, "56", "XDR0112", "Coast", "5600123", "5604567"),
            (2000, "056", "7", None, "01007", "00009"),
        ],
        "cycle int, economy_id string, stratum_id string, stratum string, school_oid string, student_oid string",
    )
    assert collect_row_set(
        identifiers.normalize_ids(raw_df),
        "stratum_id",
        "school_id",
        "student_id",
        "stratum",
    ) == {
        ("00112", "00123", "04567", "Coast"),
        ("00007", "00007", "00009", "056: 01"),
    }


def test_country_is_split_only_when_students_map_to_multiple_regions(spark):
    students_df = spark.createDataFrame(
        [
            (1, 2006, "A", "north", "Hills 1", None),
            (2, 2006, "A", "north", "Town", None),
            (3, 2009, "A", "north", "Town", None),
            (4, 2006, "B", "all", None, "Tessic"),
        ],
        "row_id int, cycle int, country_iso string, subnatio string, stratum string, test_language string",
    ).selectExpr(
        "*",
        "country_iso AS economy_iso",
        "'Land ' || country_iso AS country",
        "country AS economy",
    )
    rules_df = spark.createDataFrame(
        [
            (2, "A", 2006, "subnatio", "north", "North", "A-N"),
            (1, "A", 2006, "stratum_prefix", "Hills", None, None),
            (3, "B", 2006, "language", "Tessic", "Everywhere", "B-E"),
        ],
        [
            "line_no",
            "country_iso",
            "cycle",
            "match_on",
            "raw_value",
            "region",
            "region_iso",
        ],
    )
    assert collect_row_set(
        geography.harmonize_regions(students_df, rules_df),
        "row_id",
        "region",
        "region_iso",
    ) == {
        (1, "Land A: rest of the country", "A"),
        (2, "North", "A-N"),
        (3, "Land A: rest of the country", "A"),
        (4, "Land B", "B"),
    }


def test_sentinel_codes_are_column_specific(spark):
    responses_df = spark.createDataFrame(
        [(1, 95.0, float("nan"), 95.0), (2, 95.5, None, 999.0)],
        "row_id int, books double, math_periods double, period_minutes double",
    )
    assert collect_row_set(sentinels.nullify_sentinels(responses_df)) == {
        (1, None, None, 95.0),
        (2, 95.5, None, None),
    }
    assert collect_row_set(
        sentinels.extract_missing_reasons(responses_df, ["row_id"])
    ) == {
        (1, "books", "valid_skip"),
        (1, "math_periods", "system_missing"),
        (2, "math_periods", "system_missing"),
        (2, "period_minutes", "non_response"),
    }


def test_scan_cycles_selects_only_manifest_score_and_weight_columns(spark, awkward):
    manifest = Manifest({"age": {2018: "age"}}, {})
    cycle_dfs = deliveries.scan_cycles(
        deliveries.read_layouts(spark, awkward, [2018]), manifest
    )
    assert list(cycle_dfs) == [2018]
    assert [
        name for name in cycle_dfs[2018].columns if not name.startswith(("pv", "w_"))
    ] == ["age"]


def test_strict_uid_check_raises_on_invalid_keys(spark, awkward):
    with pytest.raises(DataCheckError, match="no key of their own"):
        harmonization.check_student_uids(spark, awkward, strict=True)
