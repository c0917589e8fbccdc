"""Test recodes and reports on small synthetic datasets against hand-calculated results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crosswave import design
from crosswave.harmonize import education, geography, grade
from crosswave.queries import (
    estimates,
    harmonization,
    imputations,
    metadata,
    students,
    trends,
)
from crosswave.sources.datasets import WORKING_COMPRESSION_LEVEL, write_partitioned
from crosswave.sources.tables import read_table
from tests.support import collect_row_set

RAW_TABLES = ("students_2000", "students_2003_2012", "students_2015_2022")
LOOKUP_TABLES = ("territories", "subnations", "cycle_aliases", "isced_years")


@pytest.fixture
def folder_of(sample_tables, tmp_path):
    """Return a function that writes rows to a source directory. Omitted columns are null and omitted tables empty."""

    def write_tables(**tables: list[dict]) -> str:
        for name in ("assessments", "trend_scores", *RAW_TABLES, *LOOKUP_TABLES):
            schema = pq.read_schema(sample_tables / "sf0.001" / f"{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


def make_assessment_rows(*overrides: dict) -> list[dict]:
    """Build wide-format assessment rows with sequential student IDs, defaulting to a single school in 2003."""
    rows = []
    for index, override in enumerate(overrides):
        location = dict.fromkeys(
            ("country_iso", "country", "economy", "region"),
            override.get("country", "A"),
        )
        keys = {
            "cycle": 2003,
            "student_uid": f"{index:03}",
            "school_uid": "s",
            "stratum_uid": "t",
        }
        rows.append(keys | location | override)
    return rows


def test_modal_grade_breaks_ties_by_first_student_and_can_be_null(spark):
    rows = [
        *[(1, 2003, "A", "b", 9.0), (2, 2003, "A", "a", 10.0)],
        *[
            (3, 2003, "B", "c", 8.0),
            (4, 2003, "B", "d", None),
            (5, 2003, "B", None, None),
        ],
        (6, 2012, "A", "e", 1.0),
    ]
    students_df = spark.createDataFrame(
        rows, "row_id long, cycle int, country string, student_uid string, grade double"
    )
    assert collect_row_set(
        grade.with_relative_grade(students_df),
        "row_id",
        "modal_grade",
        "grade_lead",
        "grade_lag",
    ) == {
        *[(1, 10, -1, 1), (2, 10, 0, 0), (6, None, 1, -1)],
        *((row_id, None, None, None) for row_id in (3, 4, 5)),
    }


def test_first_cycle_imputes_local_education_years_from_second_cycle(spark, folder_of):
    source_dir = folder_of(
        isced_years=[
            {"isced_2": 8.0},
            {"isced_2": 8.0},
            {"isced_2": 9.0},
            {"isced_2": 12.0},
            {},
        ]
    )
    crosswalk_df = imputations.median_crosswalk(spark, source_dir)
    assert crosswalk_df.count() == 6 and collect_row_set(crosswalk_df.dropna()) == {
        ("ISCED 2", 4, 8.5)
    }

    rows = [
        *[
            (1, 2003, "ISCED 2", "None", 9.0),
            (2, 2003, "isced 5b", "ISCED 2", 10.0),
            (3, 2003, None, None, 4.0),
        ],
        *[
            (4, 2000, "2", "1", None),
            (5, 2000, "9", None, None),
            (6, 2000, "0", None, None),
        ],
    ]
    students_df = spark.createDataFrame(
        rows, "row_id long, cycle int, misced string, fisced string, pared double"
    )
    with_geography_df = students_df.selectExpr(
        "*", "'A' AS country", "'A' AS economy", "'A' AS region"
    )
    result_df = education.harmonize_education(
        with_geography_df, read_table(spark, source_dir, "isced_years")
    )
    assert collect_row_set(
        result_df,
        "row_id",
        "highest_isced",
        "parental_education",
        "parental_education_by_country",
    ) == {
        *[(1, "ISCED 2", 8.5, 9), (2, "ISCED 2", 8.5, 10), (3, None, None, 4)],
        *[(4, "ISCED 2", 8.5, 9.5), (5, None, None, 4), (6, "None", None, None)],
    }


def test_area_crosswalk_derives_education_years_from_single_cycle(spark, folder_of):
    responses = [
        (2003, "ISCED 1", 4.0),
        (2003, "ISCED 1", 7.0),
        (2003, "ISCED 1", None),
        (2003, None, 3.0),
    ]
    columns = ("cycle", "fathers_isced", "parental_education_by_country")
    source_dir = folder_of(
        assessments=make_assessment_rows(
            *(dict(zip(columns, row)) for row in [*responses, (2006, "ISCED 1", 30.0)])
        )
    )
    crosswalk_df = imputations.learn_area_crosswalk(spark, source_dir)
    assert collect_row_set(crosswalk_df, "highest_isced", "students", columns[-1]) == {
        ("ISCED 1", 3, 5.5),
        (None, 1, 3),
    }


def test_same_raw_column_maps_to_different_variables_by_cycle(spark, folder_of):
    source_dir = folder_of(
        cycle_aliases=[
            {"name": "student_birthplace", "kind": "column", "y2000": "st16q01"},
            {"name": "home_language", "kind": "column", "y2003": "st16q01"},
            {"name": "cntschid", "kind": "column", "y2000": "schoolid"},
        ],
        students_2000=[
            {"row_id": 1, "cycle": 2000, "st16q01": "Abroad", "schoolid": "00007"}
        ],
        students_2003_2012=[
            {"row_id": 1, "cycle": 2003, "st16q01": " Other", "schoolid": "00008"}
        ],
        students_2015_2022=[{"row_id": 1, "cycle": 2018, "cntschid": 12345678.0}],
    )
    aligned_df = harmonization.align_aliases(spark, source_dir)
    assert collect_row_set(
        aligned_df, "cycle", "student_birthplace", "home_language", "cntschid"
    ) == {
        (2000, "Abroad", None, "00007"),
        (2003, None, " Other", None),
        (2018, None, None, "12345678"),
    }


def test_geography_check_reports_first_problem_per_economy_code(spark, folder_of):
    columns = ("line_no", "kind", "code", "parent_code", "name")
    territory_rows = [
        (1, "country", "AAA", None, "A"),
        (2, "economy", "AAB", "AAA", None),
        (3, "economy", "BBB", "ZZZ", "B"),
    ]
    codes = ["AAA", "aaa", None, None, "AAB", "BBB"]
    source_dir = folder_of(
        territories=[dict(zip(columns, row)) for row in territory_rows],
        cycle_aliases=[{"name": "economy_iso", "kind": "column", "y2000": "cnt"}],
        students_2000=[
            {"row_id": row_id, "cycle": 2000, "cnt": code}
            for row_id, code in enumerate(codes)
        ],
    )
    assert collect_row_set(
        harmonization.check_geography(spark, source_dir),
        "economy_iso",
        "problem",
        "records",
    ) == {
        *[("aaa", "no_country_code", 1), (None, "no_country_code", 2)],
        *[("AAB", "economy_named_as_country", 1), ("BBB", "no_country_name", 1)],
    }


def test_values_without_rescaled_match_count_as_lost_except_in_last_cycle(
    spark, folder_of
):
    records = [(2018, 1.0), (2018, 3.0), (2018, None), (2022, 0.5)]
    rows = [
        {"row_id": row_id, "cycle": cycle, "escs": escs}
        for row_id, (cycle, escs) in enumerate(records)
    ]
    summary_df = trends.trend_scale_summary(
        spark, folder_of(students_2015_2022=rows)
    ).filter("measure = 'escs'")
    stats = collect_row_set(
        summary_df, "cycle", "raw_count", "raw_mean", "raw_sd", "spliced_mean", "lost"
    )
    assert stats == {(2018, 2, 2, 2**0.5, None, 2), (2022, 1, 0.5, None, 0.5, 0)}


def test_scale_is_linked_from_first_major_cycle_of_its_domain(spark, folder_of):
    scales = [
        {
            "name": "science",
            "domain": "science",
            "y2003": "scie",
            "y2006": "scie",
            "y2018": "scie",
        },
        {"name": "math_content_shape", "domain": "math", "y2000": "math1"},
        {"name": "unused", "domain": "math"},
    ]
    catalog_df = metadata.scale_catalog(
        spark, folder_of(cycle_aliases=[scale | {"kind": "scale"} for scale in scales])
    )
    assert collect_row_set(
        catalog_df, "cycle", "final_weights", "is_major", "is_linked", "pvs"
    ) == {
        (2000, "w_math_student_final", False, True, 5),
        (2003, "w_science_student_final", False, False, 5),
        (2006, "w_science_student_final", True, True, 5),
        (2018, "w_science_student_final", False, True, 10),
    }


def test_missing_cycle_sets_minimum_coverage_to_zero_and_excludes_country(
    spark, folder_of
):
    respondent = {
        "escs": 1.0,
        "pv1math": 400.0,
        "pv2math": 500.0,
        "w_math_student_final": 1.0,
    }
    nonrespondent = {"pv1math": 600.0, "w_math_student_final": 4.0}
    all_cycle_rows = [
        student | {"cycle": cycle}
        for cycle in design.CYCLES
        for student in (respondent, nonrespondent)
    ]
    missing_cycle_rows = [
        respondent | {"cycle": cycle, "country": "B"} for cycle in design.CYCLES[1:]
    ]
    source_dir = folder_of(
        assessments=make_assessment_rows(*all_cycle_rows, *missing_cycle_rows)
    )
    coverage_df = metadata.coverage_floor(spark, source_dir).filter("variable = 'escs'")
    assert collect_row_set(coverage_df, "country", "coverage", "country_minimum") == {
        ("A", 0.5, 0.5),
        ("B", 1, 0),
        ("B", 0, 0),
    }
    means = collect_row_set(estimates.covered_country_means(spark, source_dir))
    assert means == {
        (cycle, "A", 2, (400 + 500 + 4 * 600) / 6) for cycle in design.CYCLES
    }


def test_participation_summary_aggregates_across_cycles(spark, folder_of):
    later_cycle_row = {"cycle": 2015, "school_uid": "v", "stratum_uid": "w"}
    source_dir = folder_of(
        assessments=make_assessment_rows({}, {}, {"school_uid": "u"}, later_cycle_row)
    )
    assert collect_row_set(metadata.participation_summary(spark, source_dir)) == {
        (*"AAAA", 2003, 2015, 2, 4, 3, 2, 1, 3)
    }


def test_codebook_interpolates_quartiles_and_allows_null_mode(spark, folder_of):
    responses = zip([None, 0.0, 0.0, 0.0, 4.0], [None, "Male", "Male", None, "male"])
    source_dir = folder_of(
        assessments=make_assessment_rows(
            *({"escs": escs, "sex": sex} for escs, sex in responses)
        )
    )
    numeric_df = metadata.codebook_numeric(spark, source_dir).filter(
        "variable IN ('escs', 'age')"
    )
    assert collect_row_set(numeric_df) == {
        (2003, "escs", 4, 1, 0, 0, 0, 1, 1, 4, 2),
        (2003, "age", 0, 5, *[None] * 7),
    }
    categories_df = metadata.codebook_categories(spark, source_dir).filter(
        "variable = 'sex'"
    )
    frequencies = collect_row_set(
        categories_df, "category", "students", "share", "is_mode"
    )
    assert frequencies == {
        (None, 2, None, True),
        ("Male", 2, 2 / 3, False),
        ("male", 1, 1 / 3, False),
    }


def test_trace_returns_one_row_per_plausible_value_for_second_student(spark, folder_of):
    rows = make_assessment_rows(
        {"pv1math": 1.0}, {"pv1math": 2.0, "pv3math": 7.0}, {}, {"country": "B"}
    )
    trace_df = students.trace_students(spark, folder_of(assessments=rows[::-1]))
    expected = {
        ("001", 2, i, score, 2) for i, score in enumerate([2, None, 7, None, None], 1)
    }
    assert (
        collect_row_set(trace_df, "student_uid", "student_no", "i", "math", "pv1math")
        == expected
    )
