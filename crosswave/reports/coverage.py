"""Coverage: the unweighted share of students with a non-null value, rounded to two decimals before any comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswave.design import COVARIATES, GEO_UNIT_COLUMNS
from crosswave.functions.numbers import rounded_share
from crosswave.functions.sql import quote_identifier
from crosswave.operators.columns import require_columns
from crosswave.operators.reshape import add_country_rows, complete_grid, unpivot_rows

REPORTED_VARIABLES = (*COVARIATES, "parental_education_by_country")

# Exclude scores, weights, sample fractions and keys, which are not questionnaire responses.
EXCLUDED_PREFIXES = ("pv", "w_", "f_")
EXCLUDED_SUFFIXES = ("_id", "_uid", "_iso")


def get_coverage_variables(columns: Sequence[str]) -> list[str]:
    """Return the columns of a wide dataset for which coverage is computed."""
    candidates = (
        name
        for name in columns
        if name not in ("cycle", *GEO_UNIT_COLUMNS)
        and not name.startswith(EXCLUDED_PREFIXES)
    )
    return [name for name in candidates if not name.endswith(EXCLUDED_SUFFIXES)]


def count_non_null(
    students: DataFrame, group_cols: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Count `students` per group, with a non-null count column named after each variable. Supports streaming input."""
    return students.groupBy(*group_cols).agg(
        F.count("*").alias("students"),
        *(F.count(name).alias(name) for name in variables),
    )


def coverage_by_variable(counts: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpivot the output of `count_non_null` to one row per group and `variable`, with `answered` and `coverage`."""
    id_cols = [name for name in counts.columns if name not in ("students", *variables)]
    unpivot_exprs = {
        name: {"students": "students", "answered": quote_identifier(name)}
        for name in variables
    }
    return unpivot_rows(counts, id_cols, "variable", unpivot_exprs).withColumn(
        "coverage", rounded_share("answered", "students")
    )


def unit_coverage(students: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute `coverage_by_variable` for every reporting unit and cycle. Skipped cycles have a coverage of 0."""
    counts = count_non_null(students, ["cycle", *GEO_UNIT_COLUMNS], variables)
    return coverage_by_variable(
        complete_grid(counts, GEO_UNIT_COLUMNS, ["students", *variables]), variables
    )


def coverage_report(
    students: DataFrame, variables: Sequence[str] = REPORTED_VARIABLES
) -> DataFrame:
    """Return one coverage column per variable for each cycle, at both region and country `level`.

    Students are aggregated once, by cycle and unit. Country totals and skipped cycles are derived from those counts.
    """
    counts = add_country_rows(
        count_non_null(students, ["cycle", *GEO_UNIT_COLUMNS], variables)
    )
    grid = complete_grid(counts, ["level", *GEO_UNIT_COLUMNS], ["students", *variables])
    return grid.select(
        "level",
        "cycle",
        *GEO_UNIT_COLUMNS,
        *(rounded_share(name, "students").alias(name) for name in variables),
    )


def coverage_floor(
    students: DataFrame, variables: Sequence[str] = COVARIATES
) -> DataFrame:
    """Return each unit's coverage and its country's minimum, which determines if a variable supports a full time series."""
    country_min = (
        F.min("coverage")
        .over(Window.partitionBy("country", "variable"))
        .alias("country_minimum")
    )
    return unit_coverage(students, variables).select(
        "cycle", *GEO_UNIT_COLUMNS, "variable", "coverage", country_min
    )


def missing_patterns(
    students: DataFrame,
    group_cols: Sequence[str],
    variables: Sequence[str] = COVARIATES,
) -> DataFrame:
    """Count `students` per group and combination of `unanswered` variables, with their `share` of the group.

    Variables that are missing together leave few predictors for imputation, which per-variable coverage does not show.
    Students are grouped by a null bitmask, which is decoded into variable names only after aggregation.
    """
    null_mask = " + ".join(
        f"IF({quote_identifier(name)} IS NULL, {1 << bit}L, 0L)"
        for bit, name in enumerate(variables)
    )
    patterns = students.groupBy(*group_cols, F.expr(null_mask).alias("_bits")).agg(
        F.count("*").alias("students")
    )
    missing_names = (
        F.when(F.bit_get("_bits", F.lit(bit)) == 1, name)
        for bit, name in enumerate(variables)
    )
    return patterns.select(
        *group_cols,
        F.concat_ws(", ", *missing_names).alias("unanswered"),
        F.bit_count("_bits").alias("gaps"),
        "students",
        (
            F.col("students") / F.sum("students").over(Window.partitionBy(*group_cols))
        ).alias("share"),
    )


def min_coverage_by_country(report: DataFrame, variable: str) -> DataFrame:
    """Return a variable's minimum over each country's units and cycles in a `coverage_report`, as `worst_coverage`."""
    return (
        _filter_region_rows(report, [variable])
        .groupBy("country")
        .agg(F.min(variable).alias("worst_coverage"))
    )


def filter_usable_cells(
    report: DataFrame, variables: Sequence[str], threshold: float
) -> DataFrame:
    """Return the (cycle, unit) pairs of a `coverage_report` in which all variables meet the threshold.

    `usable_cycles` is the number of qualifying cycles for the unit.
    """
    usable = _filter_region_rows(report, variables).filter(
        F.array_min(F.array(*variables)) >= threshold
    )
    cycle_count = F.count("*").over(Window.partitionBy(*GEO_UNIT_COLUMNS)).cast("int")
    return usable.select("cycle", *GEO_UNIT_COLUMNS, cycle_count.alias("usable_cycles"))


def covered_cycles(report: DataFrame, variable: str, threshold: float) -> DataFrame:
    """Count the cycles in which each unit meets the threshold and return the minimum per country as `covered_cycles`.

    Units that never meet the threshold are excluded from the minimum.
    """
    usable = filter_usable_cells(report, [variable], threshold)
    return usable.groupBy("country").agg(F.min("usable_cycles").alias("covered_cycles"))


def _filter_region_rows(report: DataFrame, variables: Sequence[str]) -> DataFrame:
    require_columns(report.columns, variables, "The coverage report")
    return report.filter("level = 'region'")
