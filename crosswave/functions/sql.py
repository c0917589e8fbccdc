"""Helpers for building SQL fragments.

Projections over hundreds of score and weight columns are generated as SQL strings, because every `Column`
object costs several calls into the JVM.
"""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quote_identifier, names))


def sql_literal(value: str | bool | int) -> str:
    """Format a value as an escaped SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value).lower()
