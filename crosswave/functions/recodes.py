"""Helpers for recoding responses whose columns, codes and labels vary between cycles."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosswave.functions.sql import sql_literal, quote_identifier


def apply_rules(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN that returns the value of the first matching rule. A null condition does not match."""
    (condition, value), *remaining_rules = rules
    result = F.when(condition, value)
    for condition, value in remaining_rules:
        result = result.when(condition, value)
    return result if default is None else result.otherwise(default)


def switch_on_cycle(
    cases: Mapping[int | tuple[int, ...], object], default: object = None
) -> Column:
    """Select a value or expression based on the row's cycle. Each key is a cycle or a tuple of cycles."""
    cycle = F.col("cycle")
    return apply_rules(
        (
            (cycle.isin(*key) if isinstance(key, tuple) else cycle == key, value)
            for key, value in cases.items()
        ),
        default,
    )


def recode_levels(col_name: str, labels: Mapping[str | int, str | int]) -> Column:
    """Map a column's codes to labels. Unmapped codes become null."""
    cases = " ".join(
        f"WHEN {sql_literal(code)} THEN {sql_literal(label)}"
        for code, label in labels.items()
    )
    return F.expr(f"CASE {quote_identifier(col_name)} {cases} END")


def level_rank(col_name: str, levels: Sequence[str]) -> Column:
    """Return the zero-based index of a column's label in ascending `levels`, or null for an unknown label."""
    return recode_levels(col_name, {level: rank for rank, level in enumerate(levels)})


def ordinal_max(col_names: Sequence[str], levels: Sequence[str]) -> Column:
    """Return the highest level across several columns, ignoring nulls and unknown labels."""
    ranks = [level_rank(name, levels) for name in col_names]
    return F.get(
        F.lit(list(levels)), F.greatest(*ranks) if len(ranks) > 1 else ranks[0]
    )


def classify_text(col_name: str, keywords: Mapping[str, Sequence[str]]) -> Column:
    """Return the last label in `keywords` with a substring match in the text (ASCII case-insensitive)."""
    rules = [
        (F.col(col_name).rlike(_build_keyword_regex(words)), label)
        for label, words in keywords.items()
    ]
    return apply_rules(reversed(rules))


def _build_keyword_regex(words: Sequence[str]) -> str:
    return "(?i)" + "|".join(rf"\Q{word}\E" for word in words)
