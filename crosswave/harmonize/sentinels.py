"""Separate missing-value sentinel codes from real values, so that codes such as 99 do not distort aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.functions.sql import quote_identifier
from crosswave.operators.reshape import unpivot_rows

# Reasons for a missing response, in the order of their five consecutive sentinel codes.
MISSING_REASONS = (
    "valid_skip",
    "not_reached",
    "not_applicable",
    "invalid",
    "non_response",
)
SYSTEM_MISSING = "system_missing"

# Maps each item to the first of its five sentinel codes.
FIRST_SENTINEL_CODES = {"books": 95, "math_periods": 95, "period_minutes": 995}


def nullify_sentinels(
    students: DataFrame, first_codes: Mapping[str, int] = FIRST_SENTINEL_CODES
) -> DataFrame:
    """Replace sentinel codes and NaN with null in the given item columns."""
    return students.withColumns(
        {
            item: F.expr(
                f"IF({_missing_reason_sql(item, code)} IS NULL, {quote_identifier(item)}, NULL)"
            )
            for item, code in first_codes.items()
        }
    )


def extract_missing_reasons(
    students: DataFrame,
    key_cols: Sequence[str],
    first_codes: Mapping[str, int] = FIRST_SENTINEL_CODES,
) -> DataFrame:
    """Return one row per record and missing `item`, with the `reason` it is missing."""
    reason_exprs = {
        item: {"reason": _missing_reason_sql(item, code)}
        for item, code in first_codes.items()
    }
    return unpivot_rows(students, key_cols, "item", reason_exprs).dropna(
        subset=["reason"]
    )


def _missing_reason_sql(item: str, first_code: int) -> str:
    quoted_col = quote_identifier(item)
    when_clauses = " ".join(
        f"WHEN {quoted_col} = {code} THEN '{reason}'"
        for code, reason in enumerate(MISSING_REASONS, first_code)
    )
    return f"CASE WHEN {quoted_col} IS NULL OR isnan({quoted_col}) THEN '{SYSTEM_MISSING}' {when_clauses} END"
