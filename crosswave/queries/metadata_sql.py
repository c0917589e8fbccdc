"""DuckDB reference SQL for the queries in `metadata`."""

from crosswave.queries.common_sql import (
    COVARIATES,
    CYCLES,
    NUM_PLAUSIBLE_VALUES,
    rounded_share_sql,
    union_all,
)


def build_coverage_sql(table: str, variables: tuple[str, ...]) -> str:
    """Build the coverage report query for a student table."""
    return f"""
WITH levelled AS (
    SELECT 'region' AS level, * FROM {table}
    UNION ALL SELECT 'country', * REPLACE (country AS economy, country AS region) FROM {table}
),
grid AS (SELECT *, unnest({CYCLES}) AS cycle FROM (SELECT DISTINCT level, country, economy, region FROM levelled))
SELECT level, cycle, country, economy, region,
       {", ".join(rounded_share_sql(f"count({name})", "count(student_uid)") + f" AS {name}" for name in variables)}
FROM grid LEFT JOIN levelled USING (level, cycle, country, economy, region)
GROUP BY level, cycle, country, economy, region
"""


COVERAGE = build_coverage_sql(
    "assessments", (*COVARIATES, "parental_education_by_country")
)

COVERAGE_WITH_FLOOR = f"""
SELECT cycle, country, economy, region, variable, coverage,
       min(coverage) OVER (PARTITION BY country, variable) AS country_minimum
FROM (UNPIVOT ({COVERAGE}) ON {", ".join(COVARIATES)} INTO NAME variable VALUE coverage) WHERE level = 'region'
"""

SCALES_BY_CYCLE = f"""
SELECT year[2:]::INT AS cycle, name AS scale, domain, subdomain,
       'w_' || domain || '_student_final' AS final_weights, 'w_' || domain || '_student_r' AS replicate_weights,
       domain IS NOT DISTINCT FROM ['science', 'literacy', 'math'][list_position({CYCLES}, cycle) % 3 + 1] AS is_major,
       coalesce(domain = 'literacy' OR (domain = 'math' AND cycle >= 2003) OR (domain = 'science' AND cycle >= 2006)
                OR name IN ('math_content_shape', 'math_content_change'), false) AS is_linked,
       {NUM_PLAUSIBLE_VALUES} AS pvs, 80 AS rws
FROM (UNPIVOT cycle_aliases ON COLUMNS('^y2') INTO NAME year VALUE suffix) WHERE kind = 'scale'
"""

PARTICIPATION = """
SELECT country_iso, country, economy, region, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
       count(DISTINCT cycle)::INT AS cycles, count(*) AS students, count(DISTINCT school_uid) AS schools,
       count(DISTINCT stratum_uid) AS strata, min(size) AS smallest_sample, max(size) AS largest_sample
FROM (SELECT *, count(*) OVER (PARTITION BY cycle, country_iso, country, economy, region) AS size FROM assessments)
GROUP BY country_iso, country, economy, region
"""

POPULATION = """
WITH units AS (
    SELECT cycle, country_iso, country, economy, region FROM assessments
    UNION SELECT cycle, country_iso, country, country, country FROM assessments
),
counted AS (SELECT *, count(*) OVER (PARTITION BY cycle, country, economy, region) AS matches FROM population_totals)
SELECT units.*, all_15_year_olds AS total_population, enrolled_15_year_olds AS enrolled_population, target_population,
       school_level_exclusions, school_level_exclusion_rate AS school_level_exclusions_pct,
       target_minus_school_exclusions AS target_population_minus_school_level_exclusions,
       enrolled_from_frame AS enrolled_students_from_frame_est, number_participating AS participating_students,
       weighted_participating AS participating_students_weighted, number_excluded AS excluded_students,
       IF(cycle = 2006, NULL, weighted_excluded) AS excluded_students_weighted,
       number_ineligible AS ineligible_students,
       weighted_ineligible AS ineligible_students_weighted, number_eligible AS eligible_students,
       weighted_eligible AS eligible_students_weighted, within_school_exclusion_rate AS student_level_exclusions_pct,
       overall_exclusion_rate AS exclusion_rate, percentage_ineligible AS ineligibility_rate,
       coverage_index_1, coverage_index_2, coverage_index_3, coverage_index_4, coverage_index_5,
       coverage_index_3 IS NOT NULL AS has_coverage_statistics, coalesce(found, 0) AS totals_rows
FROM units
LEFT JOIN (FROM counted WHERE matches = 1) USING (cycle, country, economy, region)
LEFT JOIN (SELECT DISTINCT cycle, country, economy, region, matches AS found FROM counted)
    USING (cycle, country, economy, region)
"""

NUMERIC_SUMMARIES = union_all(
    f"""SELECT cycle, '{name}' AS variable, count({name}) AS non_null, count(*) - count({name}) AS null_count,
               min({name}) AS minimum, quantile_cont({name}, 0.25) AS q1, quantile_cont({name}, 0.5) AS q2,
               avg({name}) AS mean, quantile_cont({name}, 0.75) AS q3, max({name}) AS maximum, stddev_samp({name}) AS sd
        FROM assessments GROUP BY cycle"""
    for name in (
        "grade_lead",
        "age",
        "highest_isei",
        "escs",
        "parental_education_by_country",
    )
)

CATEGORY_COUNTS = union_all(
    f"""SELECT cycle, country, '{name}' AS variable, {name}::VARCHAR AS category, count(*) AS students,
               nullif(count({name}), 0) / sum(count({name})) OVER (PARTITION BY cycle, country) AS share,
               row_number() OVER (PARTITION BY cycle, country ORDER BY count(*) DESC, min(student_uid)) = 1 AS is_mode
        FROM assessments GROUP BY cycle, country, {name}"""
    for name in (
        "sex",
        "immigrant_generation",
        "speaks_test_language_at_home",
        "mothers_isced",
        "fathers_isced",
    )
)

PUBLISHED_TABLE_SIZES = union_all(
    f"""SELECT '{name}' AS table_name, count(*) // {num_columns} AS row_count, {num_columns} AS column_count,
               count(*) FILTER (cell IN ('NA', '')) AS null_cells
        FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, 'NA') FROM ({query}))
              ON COLUMNS(*) INTO NAME header VALUE cell)"""
    for name, num_columns, query in (
        ("coverage", 15, COVERAGE),
        ("domains", 10, SCALES_BY_CYCLE),
        ("memberships", 4, "FROM memberships"),
        ("population_sample", 30, POPULATION),
    )
)

_MISSING_NAME_EXPRS = ", ".join(
    f"IF({name} IS NULL, '{name}', NULL)" for name in COVARIATES
)

MISSING_PATTERNS = f"""
SELECT cycle, country, unanswered, gaps, count(*) AS students,
       count(*) / sum(count(*)) OVER (PARTITION BY cycle, country) AS share
FROM (SELECT *, concat_ws(', ', {_MISSING_NAME_EXPRS}) AS unanswered, list_count([{_MISSING_NAME_EXPRS}])::INT AS gaps FROM assessments)
GROUP BY cycle, country, unanswered, gaps
"""

WEIGHT_TOTALS = f"""
WITH summed AS (
    SELECT cycle, country, economy, region, count(*) AS students, sum(w_literacy_student_final) AS final_total,
           [{", ".join(f"coalesce(sum(w_literacy_student_r{r}), 0)" for r in range(1, 81))}] AS totals
    FROM assessments WHERE w_literacy_student_final > 0 GROUP BY cycle, country, economy, region
)
SELECT cycle, country, economy, region, students, final_total, list_min(totals) AS lowest_replicate_total,
       list_max(totals) AS highest_replicate_total, len([t FOR t IN totals IF t = 0]) AS empty_replicates,
       weighted_participating AS published_total, final_total / nullif(published_total, 0) AS published_ratio
FROM summed
LEFT JOIN (FROM population_totals QUALIFY count(*) OVER (PARTITION BY cycle, country, economy, region) = 1)
    USING (cycle, country, economy, region)
"""
