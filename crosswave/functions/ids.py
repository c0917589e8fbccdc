"""Helpers for cleaning and composing identifiers. Identifiers are strings to preserve leading zeros."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_WIDTH = 5


def zero_pad(text: Column | str, width: int = ID_WIDTH) -> Column:
    """Left-pad with zeros to `width`. Unlike plain `lpad`, this never truncates."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def take_suffix(text: Column | str, length: int = ID_WIDTH) -> Column:
    """Return the last `length` characters. Shorter strings are unchanged."""
    return F.right(text, F.lit(length))


def drop_prefix(text: Column | str, length: int) -> Column:
    """Remove the first `length` characters."""
    return F.substr(text, F.lit(length + 1))


def clean_id(
    col_name: str, *, digits: bool = False, tail: int | None = None, pad: bool = False
) -> Column:
    """Strip non-digits, keep the last `tail` characters, then zero-pad. Each step is optional."""
    text = F.regexp_replace(col_name, "[^0-9]", "") if digits else F.col(col_name)
    if tail is not None:
        text = take_suffix(text, tail)
    return zero_pad(text) if pad else text


def parse_id(text: Column) -> Column:
    """Parse an ID of one to nine digits as an integer. Anything else, including signs or spaces, returns null."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def build_hierarchical_keys(
    root: Column, levels: Mapping[str, str], separator: str = "/"
) -> dict[str, Column]:
    """Build composite keys, each formed by appending its column in `levels` to the parent key.

    A null component nullifies its key and all descendant keys, so a partial key is never mistaken for a valid one.
    """
    parts = [root.cast("string")]
    keys = {}
    for key_name, col_name in levels.items():
        parts += [F.lit(separator), F.col(col_name)]
        keys[key_name] = F.concat(*parts)
    return keys
