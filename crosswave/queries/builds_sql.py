"""DuckDB reference SQL for the deterministic outputs of the `builds` jobs."""

from crosswave.queries import harmonization_sql as steps
from crosswave.queries.common_sql import (
    NUM_PLAUSIBLE_VALUES,
    LONG_ROWS,
    SCALES,
    rounded_share_sql,
    union_all,
)
from crosswave.queries.imputations_sql import ELIGIBLE_COVARIATES
from crosswave.queries.metadata_sql import COVERAGE, build_coverage_sql
from crosswave.queries.trends_sql import RELEASE_PAIRS, SPLICED_SERIES

WIDE_DATASET = f"""
SELECT DISTINCT ON (student_uid) * FROM ({steps.NESTED_KEYS})
JOIN ({steps.GEOGRAPHY}) USING (cycle, row_id)
JOIN (SELECT cycle, row_id, region, region_iso FROM ({steps.REGIONS})) USING (cycle, row_id)
JOIN ({steps.NORMALIZED_IDS}) USING (cycle, row_id)
JOIN ({steps.PLAUSIBLE_VALUES}) USING (cycle, row_id)
JOIN ({steps.WEIGHT_SETS}) USING (cycle, row_id)
JOIN (SELECT cycle, row_id, grade_lead, grade_lag FROM ({steps.RELATIVE_GRADES})) USING (cycle, row_id)
JOIN ({steps.DEMOGRAPHICS}) USING (cycle, row_id)
JOIN ({steps.PARENTS_EDUCATION}) USING (cycle, row_id)
JOIN ({SPLICED_SERIES}) USING (cycle, row_id)
WHERE student_uid IS NOT NULL AND country IS NOT NULL ORDER BY student_uid, row_id
"""

_FITTED_OFFSETS = f"""
SELECT coalesce(avg(escs_curr - escs_prev), -0.187283287132468) AS escs_offset,
       coalesce(avg(hisei_curr - hisei_prev), 0.0871992180632055) AS hisei_offset,
       escs_offset + 0.187283287132468 AS escs_shift, hisei_offset - 0.0871992180632055 AS hisei_shift
FROM ({RELEASE_PAIRS})
"""

CALIBRATED_DATASET = f"""
SELECT student_uid, cycle, row_id, country, region, pv1math, w_math_student_final,
       escs + IF(cycle <= 2009, escs_shift, 0) AS escs,
       highest_isei + IF(cycle <= 2009, hisei_shift, 0) AS highest_isei, escs_offset, hisei_offset
FROM ({WIDE_DATASET}), ({_FITTED_OFFSETS})
"""

RECALIBRATED_PARTITIONS = f"""
SELECT cycle, country, region, IF(changed_columns = '', 'none', 'changed') AS change,
       students AS students_before, students AS students_after, changed_columns
FROM (SELECT cycle, country, region, count(*) AS students,
             concat_ws(',', IF(count(escs) FILTER (cycle <= 2009 AND escs_shift != 0) > 0, 'escs', NULL),
                       IF(count(highest_isei) FILTER (cycle <= 2009 AND hisei_shift != 0) > 0, 'highest_isei', NULL))
                 AS changed_columns
      FROM ({WIDE_DATASET}), ({_FITTED_OFFSETS}) GROUP BY cycle, country, region)
"""

_STAGE_RESULTS = (
    ("grade", steps.RELATIVE_GRADES, "grade_lead, grade_lag"),
    (
        "demographics",
        steps.DEMOGRAPHICS,
        "age, sex, immigrant_generation, speaks_test_language_at_home",
    ),
    (
        "parental_education",
        steps.PARENTS_EDUCATION,
        "COLUMNS('isced|parental_education')",
    ),
    ("parental_occupation", SPLICED_SERIES, "highest_isei, escs"),
)

STAGE_COUNTS = union_all(
    f"""SELECT '{stage}' AS stage, variable, records, answered
        FROM (SELECT count(*) AS records, count(COLUMNS(*)) FROM (SELECT {columns} FROM ({stage_sql})))
        UNPIVOT (answered FOR variable IN (COLUMNS(* EXCLUDE records)))"""
    for stage, stage_sql, columns in _STAGE_RESULTS
)

LONG_DATASET = f"""
SELECT student_uid, i, cycle, country, region, {", ".join(SCALES)},
       w_literacy_student_final, w_math_student_final, w_science_student_final, w_science_student_r80, sex, escs
FROM ({LONG_ROWS})
"""

PARTITIONS_BY_RUN = f"""
SELECT cycle, country, region, IF(row_number() OVER (ORDER BY cycle, country, region) <= 10, 1, 2) AS written_in_run,
       count(*) AS students, count(*) * {NUM_PLAUSIBLE_VALUES} AS long_rows
FROM assessments GROUP BY cycle, country, region
"""


def _missing_count_sql(scale: str) -> str:
    return f"IF(count({scale}) > 0, count(*) - count({scale}), 0)"


IMPUTATION_STATUS = f"""
WITH scores AS (
    SELECT cycle, country, region, count(*) AS long_rows,
           CASE 0 WHEN count(literacy) THEN 'literacy' WHEN count(math) THEN 'math'
                  WHEN count(science) THEN 'science' END AS empty_domain,
           {" + ".join(map(_missing_count_sql, SCALES[:3]))}
               + IF(cycle = 2000, {" + ".join(map(_missing_count_sql, SCALES[3:]))}, 0) AS score_gaps
    FROM ({LONG_ROWS}) GROUP BY cycle, country, region
),
answers AS (
    SELECT cycle, country, region, sum(IF(is_admitted, missing, 0)) * {NUM_PLAUSIBLE_VALUES} AS answer_gaps,
           (count(*) FILTER (NOT is_admitted))::INT AS skipped_covariates
    FROM ({ELIGIBLE_COVARIATES}) GROUP BY cycle, country, region
)
SELECT cycle, country, region, IF(empty_domain IS NULL, 'done', 'failed') AS status, empty_domain,
       IF(status = 'done', long_rows, 0) AS rows_written,
       IF(status = 'done', score_gaps + answer_gaps, 0)::BIGINT AS cells_filled, skipped_covariates
FROM scores JOIN answers USING (cycle, country, region)
"""

RELEASE_SIZES = f"""
WITH harmonized AS MATERIALIZED (
    SELECT COLUMNS('^(student_uid|cycle|country|economy|region|escs|pv.*)$') FROM ({WIDE_DATASET})
),
long_rows AS ({LONG_ROWS.replace("FROM assessments", "FROM harmonized")}),
sizes AS (
    SELECT dataset, cycle, country, region, count(*) AS row_count, count(DISTINCT student_uid) AS students,
           count(math) AS scored, count(escs) AS answered
    FROM (SELECT *, unnest(['wide', 'long', 'imputed']) AS dataset FROM long_rows)
    WHERE dataset <> 'wide' OR i = 1 GROUP BY dataset, cycle, country, region
),
admitted AS (
    SELECT DISTINCT cycle, country, region, true AS filled FROM harmonized
    GROUP BY cycle, country, economy, region HAVING {rounded_share_sql("count(escs)", "count(*)")} >= 0.5
)
SELECT dataset, cycle, country, region, row_count, students,
       IF(dataset = 'imputed' AND scored > 0, 0, row_count - scored) AS math_nulls,
       IF(dataset = 'imputed' AND filled, 0, row_count - answered) AS escs_nulls
FROM sizes LEFT JOIN admitted USING (cycle, country, region)
"""

_HARMONIZED_VARIABLES = tuple(
    """nth_cycle school_oid student_oid stratum grade_lead grade_lag age sex immigrant_generation
    speaks_test_language_at_home mothers_isced fathers_isced highest_isced parental_education_by_country
    parental_education highest_isei escs""".split()
)

HARMONIZED_COVERAGE = f"""
WITH harmonized AS MATERIALIZED ({WIDE_DATASET}) FROM ({build_coverage_sql("harmonized", _HARMONIZED_VARIABLES)})
"""

STUDY_EXTRACT = f"""
WITH usable AS (
    SELECT cycle, country, economy, region,
           (count(*) OVER (PARTITION BY country, economy, region))::INT AS usable_cycles
    FROM ({COVERAGE})
    WHERE level = 'region' AND escs >= 0.5 AND immigrant_generation >= 0.5 AND speaks_test_language_at_home >= 0.5
)
SELECT student_uid, cycle, country_iso, country, economy, region, usable_cycles, escs, immigrant_generation,
       speaks_test_language_at_home, pv1literacy, pv10math, w_literacy_student_final, w_science_student_r80
FROM assessments JOIN usable USING (cycle, country, economy, region)
WHERE usable_cycles >= 6 AND country_iso IN (
    SELECT country_iso FROM memberships
    WHERE organization = 'Meridian Union' AND since_year <= 2000 AND until_year IS NULL
)
"""

EXPORTED_ROWS = """
SELECT student_uid, school_uid, stratum_uid, cycle, country, region, speaks_test_language_at_home, escs,
       pv10science, w_science_student_r80
FROM assessments
"""
