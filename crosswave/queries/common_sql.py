"""Shared DuckDB SQL fragments. They avoid the library's constants so that they can catch errors in them."""

DOMAINS = ("literacy", "math", "science")
SCALES = (*DOMAINS, "math_content_shape", "math_content_change")
COVARIATES = (
    *(
        "grade_lead",
        "age",
        "sex",
        "immigrant_generation",
        "speaks_test_language_at_home",
    ),
    *("mothers_isced", "fathers_isced", "highest_isei", "escs"),
)

CYCLES = "[2000, 2003, 2006, 2009, 2012, 2015, 2018, 2022]"
ISCED_LEVELS = "['None', 'ISCED 1', 'ISCED 2', 'ISCED 3B, C', 'ISCED 3A, ISCED 4', 'ISCED 5B', 'ISCED 5A, 6']"
NUM_PLAUSIBLE_VALUES = "IF(cycle < 2015, 5, 10)"
HIGHEST_ISCED_LEVEL = f"{ISCED_LEVELS}[greatest(list_position({ISCED_LEVELS}, mothers_isced), list_position({ISCED_LEVELS}, fathers_isced))]"


def zero_pad_sql(expr: str) -> str:
    """Return SQL that left-pads a string with zeros to at least five characters."""
    return f"IF(length({expr}) < 5, lpad({expr}, 5, '0'), {expr})"


def rounded_share_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded half-to-even to two decimals, or 0 if the denominator is 0."""
    return f"IF({denominator} = 0, 0, round_even(100 * {numerator} / {denominator}, 0) / 100)"


def union_all(statements) -> str:
    """Combine the statements with UNION ALL."""
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _unnest_plausible_values_sql(scale: str) -> str:
    return f"unnest([{', '.join(f'pv{i}{scale}' for i in range(1, 11))}][:{NUM_PLAUSIBLE_VALUES}]) AS {scale}"


LONG_ROWS = f"""
SELECT *, unnest(generate_series(1, {NUM_PLAUSIBLE_VALUES}))::INT AS i, {", ".join(map(_unnest_plausible_values_sql, SCALES))} FROM assessments
"""

RAW_RECORDS = f"""
SELECT *, list_position({CYCLES}, cycle) AS nth_cycle,
       coalesce(schoolid, cntschid::HUGEINT::VARCHAR) AS school_oid,
       coalesce(stidstd, cntstuid::HUGEINT::VARCHAR) AS student_oid,
       coalesce(numeric_code, cntryid::HUGEINT::VARCHAR) AS economy_id
FROM (
    SELECT * EXCLUDE (country) REPLACE (misced::VARCHAR AS misced, fisced::VARCHAR AS fisced), country AS numeric_code
    FROM students_2000
    UNION ALL BY NAME SELECT * EXCLUDE (country), country AS numeric_code FROM students_2003_2012
    UNION ALL BY NAME SELECT * FROM students_2015_2022
)
"""

INTERNATIONAL_SCHOOLING_YEARS = union_all(
    f"SELECT {ISCED_LEVELS}[{position}] AS highest_isced, count({column}) AS reports, median({column}) AS parental_education"
    " FROM isced_years"
    for position, column in enumerate(
        ("isced_1", "isced_2", "isced_3b_c", "isced_3a_4", "isced_5b", "isced_5a_6"), 2
    )
)
