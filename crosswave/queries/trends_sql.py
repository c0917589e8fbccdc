"""DuckDB reference SQL for the queries in `trends`."""

from crosswave.queries.common_sql import RAW_RECORDS, zero_pad_sql, union_all

_APPLICABLE_TREND_SCORES = f"""
SELECT *, {zero_pad_sql("schoolid")} AS school_oid, {zero_pad_sql("studentid")} AS student_oid FROM trend_scores
WHERE (release_year = 2012 AND nth_cycle BETWEEN 1 AND 4) OR (release_year = 2022 AND nth_cycle BETWEEN 5 AND 7)
"""

_JOIN_CONDITION = """t.nth_cycle = s.nth_cycle AND t.cnt = s.cnt
    AND t.school_oid = right(s.school_oid, 5) AND t.student_oid = right(s.student_oid, 5)"""

_ALL_MATCHES = f"""
SELECT s.cycle, s.nth_cycle, s.row_id, s.escs, s.hisei, t.row_id AS trend_row, escs_trend, hisei_trend
FROM ({RAW_RECORDS}) s LEFT JOIN ({_APPLICABLE_TREND_SCORES}) t ON {_JOIN_CONDITION}
"""

SPLICED_SERIES = f"""
SELECT cycle, row_id,
       CASE WHEN cycle <= 2009 THEN escs_trend - 0.187283287132468 WHEN cycle <= 2018 THEN escs_trend ELSE escs END
           AS escs,
       CASE WHEN cycle <= 2009 THEN hisei + 0.0871992180632055 WHEN cycle <= 2018 THEN hisei_trend ELSE hisei END
           AS highest_isei
FROM ({_ALL_MATCHES}) QUALIFY row_number() OVER (PARTITION BY cycle, row_id ORDER BY trend_row) = 1
"""

JOIN_COUNTS = f"""
WITH counted AS (
    SELECT cycle, nth_cycle, count(DISTINCT row_id) AS student_rows, count(*) AS joined_rows,
           count(DISTINCT row_id) FILTER (trend_row IS NOT NULL) AS matched_rows
    FROM ({_ALL_MATCHES}) GROUP BY ALL
)
SELECT cycle, student_rows, (SELECT count(*) FROM ({_APPLICABLE_TREND_SCORES}) t WHERE t.nth_cycle = counted.nth_cycle) AS side_rows,
       matched_rows, joined_rows, joined_rows = student_rows AS keeps_rows,
       sum(joined_rows) OVER () <= 5000000 AS under_ceiling
FROM counted
"""

UNMATCHED_TREND_RECORDS = f"""
SELECT t.row_id, release_year, t.nth_cycle, t.cnt, t.school_oid, t.student_oid, escs_trend
FROM ({_APPLICABLE_TREND_SCORES}) t ANTI JOIN ({RAW_RECORDS}) s ON {_JOIN_CONDITION} WHERE escs_trend IS NOT NULL
"""

BEFORE_AND_AFTER_SPLICING = union_all(
    f"""SELECT cycle, '{raw_col}' AS measure, count(r.{raw_col}) AS raw_count, avg(r.{raw_col}) AS raw_mean,
               stddev_samp(r.{raw_col}) AS raw_sd, count(s.{spliced_col}) AS spliced_count, avg(s.{spliced_col}) AS spliced_mean,
               stddev_samp(s.{spliced_col}) AS spliced_sd, count(r.{raw_col}) FILTER (s.{spliced_col} IS NULL) AS lost
        FROM ({RAW_RECORDS}) r JOIN ({SPLICED_SERIES}) s USING (cycle, row_id) GROUP BY cycle"""
    for raw_col, spliced_col in (("escs", "escs"), ("hisei", "highest_isei"))
)


def _build_release_sql(
    source: str,
    ordinal_expr: str,
    school_id_expr: str,
    student_id_expr: str,
    value_exprs: str,
) -> str:
    return f"""
    SELECT nth_cycle, cnt, school::INT AS schoolid, student::INT AS studentid, {value_exprs}
    FROM (SELECT {ordinal_expr} AS nth_cycle, {school_id_expr} AS school, {student_id_expr} AS student,
                 COLUMNS('^(cnt|row_id|escs|hisei|home)')
          FROM {source})
    WHERE cnt IS NOT NULL AND regexp_full_match(school, '[0-9]{{1,9}}') AND regexp_full_match(student, '[0-9]{{1,9}}')
    QUALIFY row_number() OVER (PARTITION BY nth_cycle, cnt, school::INT, student::INT ORDER BY row_id) = 1
    """


_OLD_2012 = _build_release_sql(
    "trend_scores WHERE release_year = 2012 AND nth_cycle = 5",
    "5",
    "schoolid",
    "studentid",
    "escs_trend AS escs_2012",
)
_RAW_2012 = _build_release_sql(
    "students_2003_2012 WHERE cycle = 2012",
    "5",
    "schoolid[3:]",
    "stidstd",
    "hisei AS hisei_2012",
)
_RAW_2015 = _build_release_sql(
    "students_2015_2022 WHERE cycle = 2015",
    "6",
    "(cntschid::HUGEINT::VARCHAR)[4:]",
    "(cntstuid::HUGEINT::VARCHAR)[4:]",
    "escs, hisei",
)
_NEW_RELEASE = _build_release_sql(
    "trend_scores WHERE release_year = 2022 AND nth_cycle IN (5, 6)",
    "nth_cycle",
    "schoolid",
    "studentid",
    "escs_trend, hisei_trend, homepos_trend",
)

RELEASE_PAIRS = f"""
SELECT nth_cycle, cnt, schoolid, studentid, coalesce(escs_2012, escs) AS escs_prev, escs_trend AS escs_curr,
       coalesce(hisei_2012, hisei) AS hisei_prev, hisei_trend AS hisei_curr, homepos_trend
FROM ({_OLD_2012})
FULL JOIN ({_RAW_2012}) USING (nth_cycle, cnt, schoolid, studentid)
FULL JOIN ({_RAW_2015}) USING (nth_cycle, cnt, schoolid, studentid)
FULL JOIN ({_NEW_RELEASE}) USING (nth_cycle, cnt, schoolid, studentid)
"""

FIRST_COMPLETE_PAIRS = f"""
SELECT nth_cycle, cnt, (row_number() OVER (PARTITION BY nth_cycle, cnt ORDER BY schoolid, studentid))::INT AS pair_no,
       schoolid, studentid, escs_prev, escs_curr, hisei_prev, hisei_curr
FROM ({RELEASE_PAIRS}) WHERE escs_prev + escs_curr + hisei_prev + hisei_curr + homepos_trend IS NOT NULL
QUALIFY pair_no <= 100
"""

CALIBRATIONS = f"WITH paired AS MATERIALIZED ({RELEASE_PAIRS}) " + union_all(
    f"""SELECT '{measure}' AS measure, '{scope}' AS scope, count(*) AS pairs, max(a) AS intercept, max(b) AS slope,
               IF(var_pop(x) * var_pop(y) > 0, abs(corr(y, x)), NULL) AS correlation,
               IF(pairs > 2, sqrt(sum((y - a - b * x) ** 2) / greatest(pairs - 2, 1)), NULL) AS sigma,
               avg(y - x) AS mean_offset, stddev_samp(y - x) AS offset_sigma,
               offset_sigma / nullif(sigma, 0) AS sigma_ratio
        FROM (SELECT *, covar_pop(y, x) OVER () / nullif(var_pop(x) OVER (), 0) AS b,
                     avg(y) OVER () - b * avg(x) OVER () AS a
              FROM (SELECT {measure}_prev AS x, {measure}_curr AS y FROM paired
                    WHERE nth_cycle IN ({ordinals}) AND x + y IS NOT NULL))"""
    for measure in ("escs", "hisei")
    for scope, ordinals in (("all", "5, 6"), ("2012", "5"), ("2015", "6"))
)
