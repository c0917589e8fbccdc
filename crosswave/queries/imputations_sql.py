"""DuckDB reference SQL for the deterministic, non-iterative queries in `imputations`."""

from crosswave.queries.common_sql import (
    COVARIATES,
    HIGHEST_ISCED_LEVEL,
    INTERNATIONAL_SCHOOLING_YEARS,
    rounded_share_sql,
    union_all,
)

AREA_SCHOOLING_YEARS = f"""
SELECT country, economy, region, {HIGHEST_ISCED_LEVEL} AS highest_isced, count(*) AS students,
       median(parental_education_by_country) AS parental_education_by_country
FROM assessments WHERE cycle = 2003 GROUP BY ALL
"""

DERIVED_COVARIATES = f"""
SELECT student_uid, cycle, -grade_lead AS grade_lag, highest_isced, parental_education,
       median(parental_education_by_country) FILTER (cycle = 2003) OVER (PARTITION BY economy, region, highest_isced)
           AS parental_education_by_country
FROM (SELECT *, {HIGHEST_ISCED_LEVEL} AS highest_isced FROM assessments)
LEFT JOIN ({INTERNATIONAL_SCHOOLING_YEARS}) USING (highest_isced)
"""

ELIGIBLE_COVARIATES = union_all(
    f"""SELECT cycle, country, region, '{name}' AS variable, count(*) - count({name}) AS missing,
               {rounded_share_sql(f"count({name})", "count(*)")} AS coverage, coverage >= 0.5 AS is_admitted
        FROM assessments GROUP BY cycle, country, region"""
    for name in COVARIATES
)
