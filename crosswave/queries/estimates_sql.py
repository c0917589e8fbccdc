"""DuckDB reference SQL for the exact `estimates` queries with at most one predictor."""

from crosswave.queries.common_sql import DOMAINS, LONG_ROWS, SCALES, union_all
from crosswave.queries.metadata_sql import COVERAGE

COVERED_COUNTRY_MEANS = f"""
SELECT cycle, country, count(DISTINCT student_uid) AS students,
       sum(math * w_math_student_final) / nullif(sum(w_math_student_final) FILTER (math IS NOT NULL), 0) AS mean_math
FROM ({LONG_ROWS}) WHERE country NOT IN (SELECT country FROM ({COVERAGE}) WHERE level = 'region' AND escs < 0.5)
GROUP BY cycle, country
"""

WEIGHTED_MEANS = union_all(
    f"""SELECT cycle, country, region, '{scale}' AS scale, count(w) AS scores,
               sum(w * {scale}) FILTER (i = 1) / sum(w) FILTER (i = 1) AS first_mean,
               sum(w * {scale}) / sum(w) AS pooled_mean
        FROM (SELECT *, IF({scale} IS NULL, NULL, nullif(w_{scale.split("_")[0]}_student_final, 0)) AS w
              FROM ({LONG_ROWS}))
        GROUP BY cycle, country, region""" for scale in SCALES
)

SCORE_PERCENTILES = union_all(
    f"""SELECT cycle, country, '{domain}' AS domain, count({domain}) AS scores, quantile_cont({domain}, 0.1) AS p10,
               quantile_cont({domain}, 0.5) AS p50, quantile_cont({domain}, 0.9) AS p90
        FROM ({LONG_ROWS}) GROUP BY cycle, country"""
    for domain in DOMAINS
)


def _weighted_scores_sql(domain: str) -> str:
    """Return SQL with one row per student, plausible value and weight (complete scores, positive final weight only)."""
    weight_cols = ", ".join(
        [
            f"w_{domain}_student_final",
            *(f"w_{domain}_student_r{r}" for r in range(1, 81)),
        ]
    )
    return f"""
    SELECT cycle, country, country_iso, school_uid, immigrant_generation, sex, escs, i, '{domain}' AS domain,
           {domain} AS score, unnest(range(81))::INT AS replicate, coalesce(unnest([{weight_cols}]), 0) AS w
    FROM (FROM ({LONG_ROWS}) WHERE w_{domain}_student_final > 0
          QUALIFY bool_and({domain} IS NOT NULL) OVER (PARTITION BY student_uid))
    """


def pool_estimates_sql(statistics_sql: str, group_keys: str) -> str:
    """Return SQL that pools `theta` over plausible values and weights into each group's estimate, variances, SE and CI."""
    return f"""
    WITH compared AS (
        SELECT *, max(theta) FILTER (replicate = 0) OVER (PARTITION BY {group_keys}, i) AS final FROM ({statistics_sql})
    ),
    variances AS (
        SELECT {group_keys}, IF(bool_or(final IS NULL), NULL, avg(final)) AS estimate,
               IF(bool_or(theta IS NULL), NULL, sum((theta - final) ** 2) / 20 / max(i)) AS u,
               IF(bool_or(final IS NULL), NULL, (1 + 1 / max(i)) * var_samp(theta) FILTER (replicate = 0)) AS b
        FROM compared GROUP BY {group_keys}
    )
    SELECT {group_keys}, estimate, IF(u < 1e-9, 0, u) AS sampling_variance, IF(b < 1e-9, 0, b) AS imputation_variance,
           sqrt(sampling_variance + imputation_variance) AS std_error,
           estimate - 1.959963984540054 * std_error AS ci_low, estimate + 1.959963984540054 * std_error AS ci_high
    FROM variances
    """


def means(
    scores_sql: str, group_keys: str, count_exprs: str = "count(*) AS students"
) -> str:
    return f"""SELECT {group_keys}, i, replicate, {count_exprs}, sum(w * score) / nullif(sum(w), 0) AS theta
               FROM ({scores_sql}) GROUP BY {group_keys}, i, replicate"""


MEAN_INTERVALS = pool_estimates_sql(
    union_all(
        means(_weighted_scores_sql(domain), "cycle, country, domain")
        for domain in DOMAINS
    ),
    "cycle, country, domain, students",
)

_RANKED_SCORES = f"""
SELECT *, sum(w) OVER (fit ORDER BY score) / nullif(sum(w) OVER fit, 0) AS share
FROM ({union_all(map(_weighted_scores_sql, DOMAINS))}) WINDOW fit AS (PARTITION BY cycle, country, domain, i, replicate)
"""

PERCENTILE_INTERVALS = pool_estimates_sql(
    f"""SELECT cycle, country, domain, percentile, i, replicate, count(*) AS students,
               min(score) FILTER (share >= percentile / 100 - 1e-9) AS theta
        FROM (SELECT *, unnest([10, 50, 90]) AS percentile FROM ({_RANKED_SCORES}))
        GROUP BY cycle, country, domain, percentile, i, replicate""",
    "cycle, country, domain, percentile, students",
)

REPLICATE_REGRESSIONS = f"""
WITH centred AS (
    SELECT *, sum(w * escs) OVER fit / sum(w) OVER fit AS mean_x, sum(w * score) OVER fit / sum(w) OVER fit AS mean_y
    FROM ({_weighted_scores_sql("math")}) WHERE escs IS NOT NULL WINDOW fit AS (PARTITION BY cycle, country, i, replicate)
),
fitted AS (
    SELECT cycle, country, i, replicate, count(*) AS students, max(mean_x) AS x, max(mean_y) AS y,
           IF(count(DISTINCT escs) FILTER (w > 0) < 2, NULL,
              sum(w * (escs - mean_x) * (score - mean_y)) / sum(w * (escs - mean_x) ** 2)) AS slope
    FROM centred GROUP BY cycle, country, i, replicate
)
SELECT cycle, country, i, replicate, students, y - slope * x AS intercept, slope FROM fitted
"""

REGRESSION_INTERVALS = pool_estimates_sql(
    f"SELECT *, unnest(['intercept', 'escs']) AS term, unnest([intercept, slope]) AS theta FROM ({REPLICATE_REGRESSIONS})",
    "cycle, country, term, students",
)

GENERATION_GAPS = pool_estimates_sql(
    f"""WITH means AS ({means(_weighted_scores_sql("literacy"), "cycle, country, immigrant_generation")})
        SELECT cycle, country, i, replicate, g.immigrant_generation, g.students, n.students AS native_students,
               g.theta - n.theta AS theta
        FROM means g JOIN means n USING (cycle, country, i, replicate)
        WHERE n.immigrant_generation = 'Native'
          AND g.immigrant_generation IN ('First-Generation', 'Second-Generation')""",
    "cycle, country, immigrant_generation, students, native_students",
)

SCORE_CHANGES = f"""
SELECT *, score_change - 1.959963984540054 * std_error AS ci_low,
       score_change + 1.959963984540054 * std_error AS ci_high
FROM (
    SELECT now.country, now.domain, now.cycle, past.cycle AS previous_cycle, now.estimate,
           now.estimate - past.estimate AS score_change, sqrt(now.std_error ** 2 + past.std_error ** 2) AS std_error
    FROM ({MEAN_INTERVALS}) now
    ASOF JOIN ({MEAN_INTERVALS}) past
        ON now.country = past.country AND now.domain = past.domain AND now.cycle > past.cycle
    WHERE past.cycle >= CASE now.domain WHEN 'literacy' THEN 2000 WHEN 'math' THEN 2003 ELSE 2006 END
)
"""

_MEMBER_SCORES = f"""
SELECT * FROM ({_weighted_scores_sql("math")}) JOIN (
    SELECT DISTINCT organization, country_iso, cycle FROM memberships JOIN assessments USING (country_iso)
    WHERE organization IS NOT NULL AND since_year <= cycle AND until_year IS NULL
) USING (country_iso, cycle)
"""

ORGANIZATION_MEANS = pool_estimates_sql(
    means(
        _MEMBER_SCORES,
        "organization, cycle",
        "count(DISTINCT country_iso) AS countries, count(*) AS students",
    ),
    "organization, cycle, countries, students",
)

_LEVELS_REACHED = f"""
SELECT * REPLACE ((score >= [358, 420, 482, 545, 607, 669][level])::INT AS score)
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS level FROM ({_weighted_scores_sql("math")}))
"""

PROFICIENCY_SHARES = pool_estimates_sql(
    means(_LEVELS_REACHED, "cycle, country, level"), "cycle, country, level, students"
)

VARIANCE_COMPONENTS = f"""
WITH compared AS (
    SELECT cycle, country, i, school_uid, math, w_math_student_final AS w,
           sum(w * math) OVER school / sum(w) OVER school AS school_mean,
           sum(w * math) OVER everyone / sum(w) OVER everyone AS grand_mean
    FROM ({LONG_ROWS}) WHERE math IS NOT NULL AND w_math_student_final > 0
    WINDOW school AS (PARTITION BY cycle, country, i, school_uid), everyone AS (PARTITION BY cycle, country, i)
),
draws AS (
    SELECT cycle, country, count(DISTINCT school_uid) AS n, weighted_avg((school_mean - grand_mean) ** 2, w) AS b,
           weighted_avg((math - school_mean) ** 2, w) AS v
    FROM compared GROUP BY cycle, country, i
)
SELECT cycle, country, max(n) AS schools, avg(b) AS between_schools, avg(v) AS within_schools,
       IF(schools > 1, avg(b) / avg(b + v), NULL) AS between_share
FROM draws GROUP BY cycle, country
"""
