"""DuckDB reference SQL for the `harmonization` queries."""

from crosswave.queries.common_sql import (
    NUM_PLAUSIBLE_VALUES,
    HIGHEST_ISCED_LEVEL,
    INTERNATIONAL_SCHOOLING_YEARS,
    ISCED_LEVELS,
    RAW_RECORDS,
    zero_pad_sql,
    union_all,
)

_ALIASES = """
SELECT name, kind, year[2:]::INT AS cycle, raw FROM (UNPIVOT cycle_aliases ON COLUMNS('^y2') INTO NAME year VALUE raw)
"""

_RAW_CELLS = union_all(
    f"""SELECT cycle::INT AS cycle, row_id::BIGINT AS row_id, raw_column, cell
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR raw_column IN (COLUMNS(* EXCLUDE (cycle, row_id))))"""
    for table in ("students_2000", "students_2003_2012", "students_2015_2022")
)

LOADED_COLUMNS = f"""
SELECT * FROM (
    SELECT cycle, raw_column, count(*) AS row_count, count(cell) AS non_null FROM ({_RAW_CELLS}) GROUP BY ALL
) counted
WHERE regexp_full_match(lower(raw_column), 'pv[0-9]+[a-z]+[0-9]?|(w_|scweight|wnrschb).*')
   OR EXISTS (FROM ({_ALIASES}) a WHERE a.kind = 'column' AND a.cycle = counted.cycle AND a.raw = raw_column)
"""


def _canonical_column_sql(name: str, data_type: str) -> str:
    value_expr = (
        f"max(cell) FILTER (raw_column = coalesce(aliases['{name}'], '{name}'))"
    )
    if data_type == "id":
        return f"IF(cycle >= 2015, try_cast({value_expr} AS DOUBLE)::HUGEINT::VARCHAR, {value_expr}) AS {name}"
    return f"({value_expr})::{data_type} AS {name}"


_CANONICAL_COLUMNS = [
    _canonical_column_sql("economy_id", "id"),
    _canonical_column_sql("economy_iso", "VARCHAR"),
    *(_canonical_column_sql(name, "id") for name in ("cntschid", "cntstuid")),
    *(
        _canonical_column_sql(name, "VARCHAR")
        for name in (
            "stratum",
            "lang_of_test",
            "gender",
            "home_language",
            "student_birthplace",
            "progn",
        )
    ),
    *(_canonical_column_sql(name, "DOUBLE") for name in ("grade", "pared", "mmins")),
]

CANONICAL_RECORDS = f"""
SELECT cycle, row_id, {", ".join(_CANONICAL_COLUMNS)}
FROM ({_RAW_CELLS})
LEFT JOIN (SELECT cycle, map(list(name), list(raw)) AS aliases FROM ({_ALIASES}) GROUP BY cycle) USING (cycle)
WHERE NOT regexp_matches(raw_column, '^(pv[0-9]|w_)')
GROUP BY cycle, row_id
"""

_WITH_GEOGRAPHY = f"""
WITH listed AS (FROM territories QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY line_no) = 1),
coded AS (
    SELECT r.*, e.name AS economy_name, IF(c.code IS NOT NULL AND e.code IS NULL, r.cnt, e.parent_code) AS country_iso
    FROM ({RAW_RECORDS}) r
    LEFT JOIN listed c ON c.kind = 'country' AND c.code = r.cnt
    LEFT JOIN listed e ON e.kind = 'economy' AND e.code = r.cnt
)
SELECT coded.*, c.name AS country, cnt AS economy_iso, coalesce(economy_name, c.name) AS economy
FROM coded LEFT JOIN listed c ON c.kind = 'country' AND c.code = country_iso
"""

GEOGRAPHY = f"SELECT cycle, row_id, nth_cycle, country_iso, country, economy_iso, economy FROM ({_WITH_GEOGRAPHY})"

GEOGRAPHY_PROBLEMS = f"""
SELECT cycle, economy_iso,
       CASE WHEN country_iso IS NULL THEN 'no_country_code' WHEN country IS NULL THEN 'no_country_name'
            WHEN economy_iso <> country_iso AND economy = country THEN 'economy_named_as_country' END AS problem,
       count(*) AS records
FROM ({GEOGRAPHY}) WHERE problem IS NOT NULL GROUP BY ALL
"""

_WITH_REGIONS = f"""
WITH matched AS (
    SELECT s.*, r.region AS candidate, r.region_iso AS candidate_iso
    FROM ({_WITH_GEOGRAPHY}) s LEFT JOIN subnations r ON r.country_iso = s.country_iso AND r.cycle = s.cycle AND (
        (r.match_on = 'subnatio' AND r.raw_value = s.subnatio) OR (r.match_on = 'stratum' AND r.raw_value = s.stratum)
        OR (r.match_on = 'language' AND r.raw_value = coalesce(s.testlang, s.langtest))
        OR (r.match_on = 'stratum_prefix' AND starts_with(s.stratum, r.raw_value)))
    QUALIFY row_number() OVER (PARTITION BY s.cycle, s.row_id ORDER BY r.line_no) = 1
),
counted AS (SELECT *, count(DISTINCT [candidate]) OVER (PARTITION BY country_iso) AS candidates FROM matched)
SELECT *, coalesce(IF(candidates = 1, economy, candidate), country || ': rest of the country') AS region,
       IF(candidates > 1 AND candidate IS NOT NULL AND candidate_iso IS NOT NULL, candidate_iso, cnt) AS region_iso
FROM counted
"""

REGIONS = f"SELECT cycle, row_id, country_iso, country, economy, region, region_iso FROM ({_WITH_REGIONS})"

NORMALIZED_IDS = f"""
SELECT cycle, row_id, school_oid, student_oid,
       CASE WHEN cycle = 2000 THEN {zero_pad_sql("stratum_id")} WHEN cycle <= 2009 THEN {zero_pad_sql("right(stratum_id, 4)")}
            ELSE {zero_pad_sql("right(regexp_replace(stratum_id, '[^0-9]', '', 'g'), 4)")} END AS stratum_id,
       CASE WHEN cycle = 2000 THEN {zero_pad_sql("right(school_oid, 3)")} WHEN cycle <= 2009 THEN school_oid
            WHEN cycle = 2012 THEN right(school_oid, 5) ELSE {zero_pad_sql("right(school_oid, 4)")} END AS school_id,
       IF(cycle >= 2015, right(student_oid, 5), student_oid) AS student_id,
       coalesce(stratum, economy_id || ': ' || left(school_oid, 2)) AS stratum
FROM ({RAW_RECORDS})
"""

NESTED_KEYS = f"""
SELECT cycle, row_id, cycle || '/' || country_iso AS country_uid, country_uid || '/' || economy_iso AS economy_uid,
       economy_uid || '/' || region_iso AS region_uid, region_uid || '/' || ids.stratum_id AS stratum_uid,
       stratum_uid || '/' || school_id AS school_uid, school_uid || '/' || student_id AS student_uid
FROM ({_WITH_REGIONS}) JOIN ({NORMALIZED_IDS}) ids USING (cycle, row_id)
"""

KEY_PROBLEMS = f"""
SELECT cycle, student_uid, IF(student_uid IS NULL, 'missing', 'repeated') AS problem, count(*) AS records,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM ({NESTED_KEYS}) GROUP BY cycle, student_uid HAVING student_uid IS NULL OR count(*) > 1
"""

_SUFFIXES = {
    "literacy": {"read": 10},
    "math": {"math": 10},
    "science": {"scie": 10},
    "math_content_shape": {"math1": 5, "macs": 5, "mcss": 10},
    "math_content_change": {"math2": 5, "macc": 5, "mccr": 10},
}


def _plausible_value_sql(scale: str, i: int) -> str:
    cases = " ".join(
        f"WHEN '{suffix}' THEN pv{i}{suffix}"
        for suffix, num_pvs in _SUFFIXES[scale].items()
        if i <= num_pvs
    )
    return f"IF({i} <= {NUM_PLAUSIBLE_VALUES}, CASE aliases['{scale}'] {cases} END, NULL) AS pv{i}{scale}"


PLAUSIBLE_VALUES = f"""
SELECT cycle, row_id, {", ".join(_plausible_value_sql(scale, i) for scale in _SUFFIXES for i in range(1, 11))}
FROM ({RAW_RECORDS})
LEFT JOIN (SELECT cycle, map(list(name), list(raw)) AS aliases FROM ({_ALIASES}) GROUP BY cycle) USING (cycle)
"""

_WEIGHTS = [
    (
        f"coalesce(w_{raw_domain}_fstr{r}, w_fstr{r}, w_fsturwt{r}) AS w_{domain}_student_r{r}"
        if r
        else f"coalesce(w_{raw_domain}_fstuwt, w_fstuwt) AS w_{domain}_student_final"
    )
    for domain, raw_domain in (
        ("literacy", "read"),
        ("math", "math"),
        ("science", "scie"),
    )
    for r in range(81)
]

WEIGHT_SETS = f"SELECT cycle, row_id, {', '.join(_WEIGHTS)} FROM ({RAW_RECORDS})"

RELATIVE_GRADES = f"""
WITH graded AS (
    SELECT cycle, row_id, country, grade, IF(cycle = 2000, st02q01, st01q01) AS absolute,
           row_number() OVER (ORDER BY student_uid NULLS LAST, row_id) AS seen
    FROM ({_WITH_GEOGRAPHY}) JOIN ({NESTED_KEYS}) USING (cycle, row_id)
),
modes AS (
    SELECT cycle, country, absolute AS modal_grade FROM graded WHERE cycle <= 2009 GROUP BY cycle, country, absolute
    QUALIFY row_number() OVER (PARTITION BY cycle, country ORDER BY count(*) DESC, min(seen)) = 1
)
SELECT g.cycle, row_id, g.country, modal_grade, IF(g.cycle <= 2009, absolute - modal_grade, grade) AS grade_lead,
       -grade_lead AS grade_lag
FROM graded g LEFT JOIN modes m ON m.cycle = g.cycle AND m.country IS NOT DISTINCT FROM g.country
"""

PROGRAMME_TRACKS = f"""
SELECT cycle, row_id, progn,
       CASE WHEN contains(folded, 'vocational') OR contains(folded, 'voc.') THEN 'BSO'
            WHEN contains(folded, 'artistic') OR contains(folded, 'art.') THEN 'KSO'
            WHEN contains(folded, 'technical') OR contains(folded, 'techn.') THEN 'TSO'
            WHEN contains(folded, 'general') OR contains(folded, 'regular') OR contains(folded, 'reg.') THEN 'ASO'
       END AS track
FROM (SELECT *, translate(progn, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM ({RAW_RECORDS}))
"""

DEMOGRAPHICS = f"""
SELECT cycle, row_id, IF(cycle = 2000, age / 12, age) AS age,
       CASE WHEN cycle <= 2003 THEN st03q01 WHEN cycle <= 2012 THEN st04q01 ELSE st004d01t END AS sex,
       CASE cycle
           WHEN 2000 THEN ['First-Generation', 'Second-Generation', 'Native'][1 + (st16q01 = '<Country of Test>')::INT
               + (st16q02 = '<Country of Test>' OR st16q03 = '<Country of Test>')::INT]
           WHEN 2003 THEN ['Native', 'First-Generation', 'Second-Generation'][list_position(['1', '2', '3'], immig)]
           WHEN 2022 THEN ['Native', 'Second-Generation', 'First-Generation'][list_position(['1', '2', '3'], immig)]
           ELSE immig END AS immigrant_generation,
       CASE cycle
           WHEN 2000 THEN st17q01 = '<Test language>' WHEN 2003 THEN st16q01 = '<Test language>'
           WHEN 2006 THEN st12q01 = 'Language of test' WHEN 2009 THEN st19q01 = 'Language of test'
           WHEN 2012 THEN st25q01 = 'Language of the test' WHEN 2015 THEN st022q01ta = 'Language of test'
           ELSE st022q01ta = 'Language of the test' END AS speaks_test_language_at_home
FROM ({RAW_RECORDS})
"""


def _isced_level_sql(raw_column: str) -> str:
    return f"{ISCED_LEVELS}[list_position(IF(cycle = 2000, ['0', '1', '2', '3', '4', '5', '6'], {ISCED_LEVELS}), {raw_column})]"


PARENTS_EDUCATION = f"""
WITH decoded AS (
    SELECT cycle, row_id, country, economy, region, pared,
           {_isced_level_sql("misced")} AS mothers_isced, {_isced_level_sql("fisced")} AS fathers_isced, {HIGHEST_ISCED_LEVEL} AS highest_isced
    FROM ({_WITH_REGIONS})
)
SELECT cycle, row_id, mothers_isced, fathers_isced, highest_isced, parental_education,
       IF(cycle = 2000, median(pared) FILTER (cycle = 2003) OVER (PARTITION BY country, economy, region, highest_isced),
          pared) AS parental_education_by_country
FROM decoded LEFT JOIN ({INTERNATIONAL_SCHOOLING_YEARS}) USING (highest_isced)
"""

_RAW_ANSWERS = {
    "sex": "CASE WHEN cycle <= 2003 THEN st03q01 WHEN cycle <= 2012 THEN st04q01 ELSE st004d01t END",
    "speaks_test_language_at_home": "[st17q01, st16q01, st12q01, st19q01, st25q01, st022q01ta][least(nth_cycle, 6)]",
    "immigrant_generation": "immig",
    "mothers_isced": "misced",
    "fathers_isced": "fisced",
}

RECODED_LABELS = f"""
WITH answers AS (
    SELECT cycle, unnest({list(_RAW_ANSWERS)}) AS variable, unnest([{", ".join(_RAW_ANSWERS.values())}]) AS raw_value,
           unnest([{", ".join(f"{name}::VARCHAR" for name in _RAW_ANSWERS)}]) AS harmonized_value
    FROM ({RAW_RECORDS}) JOIN ({DEMOGRAPHICS}) USING (cycle, row_id) JOIN ({PARENTS_EDUCATION}) USING (cycle, row_id)
)
SELECT *, students / sum(students) OVER (PARTITION BY cycle, variable) AS share, min(cycle) OVER label AS first_cycle,
       count(DISTINCT [harmonized_value]) OVER label > 1 AS meaning_varies
FROM (SELECT *, count(*) AS students FROM answers WHERE raw_value IS NOT NULL GROUP BY ALL)
WINDOW label AS (PARTITION BY variable, raw_value)
"""

ANSWERS_AND_REASONS = union_all(
    f"""SELECT row_id, '{item}' AS item, cycle, IF(why IS NULL, {item}, NULL) AS answer, why AS reason FROM (
            SELECT *, IF({item} IS NULL OR isnan({item}), 'system_missing',
                ['valid_skip', 'not_reached', 'not_applicable', 'invalid', 'non_response'][
                    list_position(range({first_sentinel}, {first_sentinel + 5})::DOUBLE[], {item})]) AS why
            FROM students_2015_2022)"""
    for item, first_sentinel in (
        ("books", 95),
        ("math_periods", 95),
        ("period_minutes", 995),
    )
)
