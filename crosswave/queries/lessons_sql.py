"""DuckDB reference SQL for the deterministic queries in `lessons`."""

from crosswave.queries.common_sql import RAW_RECORDS

MINUTES_DISTRIBUTION = """
WITH counted AS (
    SELECT cnt, CASE WHEN mmins <= 30 THEN 1 WHEN mmins > 239 THEN 4
                     WHEN mmins > 119 THEN 3 WHEN mmins > 59 THEN 2 END AS band,
           mmins, count(*) AS students
    FROM students_2003_2012 WHERE cycle = 2003 AND cnt IS NOT NULL AND band IS NOT NULL GROUP BY ALL
)
SELECT *, sum(students) OVER (PARTITION BY cnt, band ORDER BY mmins) / sum(students) OVER (PARTITION BY cnt, band)
    AS cumulative_share
FROM counted
"""

MINUTES_BINS = f"""
WITH counted AS (
    SELECT cycle, bin_low, bin_high, count(*) FILTER (mmins >= bin_low AND mmins < bin_high) AS students
    FROM (SELECT cycle, mmins, unnest([0, 25, 100, 200, 300]) AS bin_low, unnest([25, 100, 200, 300, 600]) AS bin_high
          FROM ({RAW_RECORDS}))
    GROUP BY ALL
)
SELECT *, students / sum(students) OVER (PARTITION BY cycle) AS share FROM counted
QUALIFY sum(students) OVER (PARTITION BY cycle) > 0
"""
