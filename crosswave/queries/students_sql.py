"""DuckDB reference SQL for the deterministic queries in `students`."""

from crosswave.queries.common_sql import LONG_ROWS, union_all
from crosswave.queries.metadata_sql import COVERAGE

_SUBSET_COLUMNS = """student_uid, cycle, country_iso, country, region, pv1literacy, pv1math, pv1science,
    w_literacy_student_final, w_math_student_final, w_science_student_final"""

MEMBER_STUDENTS = f"""
SELECT {_SUBSET_COLUMNS} FROM assessments WHERE country_iso IN (
    SELECT country_iso FROM memberships
    WHERE organization = 'Meridian Union' AND since_year <= 2000 AND until_year IS NULL)
"""

ALWAYS_COVERED_STUDENTS = f"""
SELECT {_SUBSET_COLUMNS}, speaks_test_language_at_home FROM assessments
WHERE country NOT IN (SELECT country FROM ({COVERAGE}) WHERE level = 'region' AND speaks_test_language_at_home < 0.5)
"""

K_OF_N_COVERED_STUDENTS = f"""
WITH units AS (
    SELECT country, count(*) AS cycles FROM ({COVERAGE})
    WHERE level = 'region' AND speaks_test_language_at_home >= 0.5 GROUP BY country, economy, region
)
SELECT {_SUBSET_COLUMNS}, speaks_test_language_at_home, covered_cycles
FROM assessments JOIN (SELECT country, min(cycles)::INT AS covered_cycles FROM units GROUP BY country) USING (country)
WHERE covered_cycles >= 6
"""

STUDENTS_BY_LEVEL = union_all(
    f"""SELECT '{level}' AS level, student_uid, cycle, country, economy, region, pv1math, w_math_student_final
        FROM assessments WHERE {condition}"""
    for level, condition in (
        ("country", "economy = country"),
        ("economy", "economy <> country"),
        ("region", "region NOT IN (country, economy)"),
        ("subnational", "region <> country"),
    )
)

STUDENTS_WITH_SCHOOLS = """
SELECT student_uid, school_uid, cycle, country, form_id, school_type, enrolment, w_school_base
FROM assessments LEFT JOIN (
    SELECT DISTINCT ON (school_uid) * FROM schools ORDER BY school_uid, submitted_at DESC NULLS LAST, form_id DESC
) USING (school_uid)
"""

STUDENTS_WITH_GROUP_MEANS = """
SELECT student_uid, school_uid, escs, count(*) OVER school AS school_students,
       sum(w * escs) OVER school / sum(w) OVER school AS school_escs,
       sum(w * escs) OVER stratum / sum(w) OVER stratum AS stratum_escs,
       sum(w * escs) OVER nation / sum(w) OVER nation AS country_escs
FROM (SELECT *, IF(escs IS NULL, NULL, nullif(w_literacy_student_final, 0)) AS w FROM assessments)
WINDOW school AS (PARTITION BY school_uid), stratum AS (PARTITION BY stratum_uid),
       nation AS (PARTITION BY cycle, country_iso)
"""

TRACED_STUDENTS = f"""
SELECT cycle, country, region,
       (dense_rank() OVER (PARTITION BY cycle, country, region ORDER BY student_uid))::INT AS student_no,
       i, student_uid, literacy, math, science, pv1math, escs, w_math_student_final
FROM ({LONG_ROWS}) QUALIFY student_no IN (2, 10, 133)
"""
