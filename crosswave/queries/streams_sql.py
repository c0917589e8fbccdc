"""DuckDB reference SQL for the output of the jobs in `streams` after all input is processed."""

from crosswave.queries.builds_sql import LONG_DATASET
from crosswave.queries.common_sql import (
    COVARIATES,
    zero_pad_sql,
    rounded_share_sql,
    union_all,
)
from crosswave.queries.estimates_sql import MEAN_INTERVALS
from crosswave.queries.harmonization_sql import DEMOGRAPHICS, GEOGRAPHY, NORMALIZED_IDS

HARMONIZED_RECORDS = f"""
SELECT cycle, row_id, country_iso, country, economy, stratum_id, school_id, student_id,
       age, sex, immigrant_generation, speaks_test_language_at_home,
       country || stratum_id || school_id || student_id IS NULL AS is_quarantined
FROM ({GEOGRAPHY}) JOIN ({NORMALIZED_IDS}) USING (cycle, row_id) JOIN ({DEMOGRAPHICS}) USING (cycle, row_id)
"""

APPENDED_LONG_ROWS = (
    f"SELECT * EXCLUDE (w_science_student_r80, sex) FROM ({LONG_DATASET})"
)

RUNNING_COVERAGE = union_all(
    f"""SELECT cycle, country, economy, region, '{name}' AS variable, count(*) AS students, count({name}) AS answered,
               {rounded_share_sql("answered", "students")} AS coverage
        FROM assessments GROUP BY cycle, country, economy, region"""
    for name in COVARIATES
)

RUNNING_MEANS = f"SELECT * EXCLUDE (domain, ci_low, ci_high) FROM ({MEAN_INTERVALS}) WHERE domain = 'math'"

CURRENT_RECORDS = f"""
SELECT DISTINCT ON (nth_cycle, cnt, school_oid, student_oid)
       nth_cycle, cnt, {zero_pad_sql("schoolid")} AS school_oid, {zero_pad_sql("studentid")} AS student_oid,
       row_id, release_year, escs_trend, hisei_trend, homepos_trend
FROM trend_scores WHERE nth_cycle || cnt || schoolid || studentid IS NOT NULL ORDER BY release_year DESC, row_id
"""
