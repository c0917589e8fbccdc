"""Helpers for selecting, renaming and casting multiple columns."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.errors import MissingColumnError
from crosswave.functions.sql import quote_identifier

Selector = str | re.Pattern


def regex_selector(pattern: str) -> re.Pattern:
    """Return a case-insensitive selector for columns whose full name matches `pattern`."""
    return re.compile(pattern, re.IGNORECASE)


def affix_selector(prefix: str = "", suffix: str = "") -> re.Pattern:
    """Return a case-insensitive selector for columns with the given prefix and suffix."""
    return regex_selector(f"(?={re.escape(prefix)}).*{re.escape(suffix)}")


def require_columns(
    available: Iterable[str], required: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise `MissingColumnError` listing all required columns that are missing from `available`."""
    present = set(available)
    missing = [name for name in dict.fromkeys(required) if name not in present]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks the columns: {', '.join(missing)}"
        )


def resolve_columns(
    available: Sequence[str], selectors: Iterable[Selector]
) -> list[str]:
    """Return the column names that match the selectors, deduplicated and in selector order."""
    matches = (
        name
        for selector in selectors
        for name in available
        if (name == selector if isinstance(selector, str) else selector.fullmatch(name))
    )
    return list(dict.fromkeys(matches))


def select_columns(
    df: DataFrame,
    include: Sequence[Selector],
    exclude: Sequence[Selector] = (),
    *,
    strict: bool = True,
) -> DataFrame:
    """Select columns by name or pattern. If `strict`, raise when a column named in `include` is missing."""
    available = df.columns
    if strict:
        require_columns(
            available, (selector for selector in include if isinstance(selector, str))
        )
    excluded = set(resolve_columns(available, exclude))
    return df.selectExpr(
        *(
            quote_identifier(name)
            for name in resolve_columns(available, include)
            if name not in excluded
        )
    )


def rename_columns(df: DataFrame, substitutions: Mapping[str, str]) -> DataFrame:
    """Rename each column using the first regex substitution that matches it."""

    def apply_substitution(name: str) -> str:
        for pattern, replacement in substitutions.items():
            if re.search(pattern, name):
                return re.sub(pattern, replacement, name, count=1)
        return name

    return df.toDF(*map(apply_substitution, df.columns))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: F.expr(f"try_cast({quote_identifier(name)} AS {dtype})")
            for name, dtype in types.items()
        }
    )
