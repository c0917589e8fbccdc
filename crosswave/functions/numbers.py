"""Numeric expressions for ratios, weighted means, checksums, binning and deterministic random numbers."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosswave.functions.recodes import apply_rules
from crosswave.functions.sql import quote_identifier


def rounded_share(numerator_col: str, denominator_col: str) -> Column:
    """Divide two count columns and round half to even at two decimals. Returns 0 if the denominator is 0.

    Rounding uses integer arithmetic, so values on a threshold boundary are consistent everywhere.
    """
    scaled_numerator = f"(100L * {quote_identifier(numerator_col)})"
    denominator = quote_identifier(denominator_col)
    quotient = f"({scaled_numerator} DIV {denominator})"
    should_round_up = (
        f"2 * ({scaled_numerator} % {denominator}) + {quotient} % 2 > {denominator}"
    )
    return F.expr(
        f"IF({denominator} > 0, ({quotient} + IF({should_round_up}, 1, 0)) / 100D, 0D)"
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the weighted mean over rows with a non-null value and a positive weight; null if there are none."""
    valid_weight = F.when(value.isNotNull() & (weight > 0), weight)
    return F.try_divide(F.sum(valid_weight * value), F.sum(valid_weight))


def count_distinct_with_null(col_name: str) -> Column:
    """Count distinct values, treating null as a value."""
    return F.count_distinct(F.struct(col_name))


def row_hash_sql(col_names: Iterable[str]) -> str:
    """Build the row hash SQL for `table_checksum_sql`. Spark's hash skips nulls, so null flags are hashed too."""
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quote_identifier, col_names)
    )
    return f"cast(xxhash64({hash_args}) AS decimal(28))"


def table_checksum_sql(col_names: Iterable[str]) -> str:
    """Build a SQL aggregate that computes a checksum of the given columns, independent of row order.

    Row hashes are summed because duplicate rows would cancel out under XOR.
    """
    return f"sum({row_hash_sql(col_names)})"


def bin_start(value: Column, breaks: Sequence[int]) -> Column:
    """Return the lower edge of the left-closed bin containing `value`, or null if it is out of range."""
    return apply_rules(
        ((value >= low) & (value < high), low) for low, high in pairwise(breaks)
    )


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Linearly interpolate at a fractional `position` between the values at the adjacent integer positions."""
    return low + (high - low) * (position - F.floor(position))


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer determined only by the seed, the salt and the row key.

    Unlike `rand`, which depends on partitioning and row order, a hash is stable across task retries and reruns.
    """
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Map `seeded_hash` to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 12) + 0.5) / float(
        2**52
    )


def to_single_precision(value: Column) -> Column:
    """Round a sum or mean to single precision so that summation order cannot affect downstream random draws."""
    return value.cast("float").cast("double")
