"""DataFrame helpers shared by several corpus operators."""

import pickle
from collections.abc import Iterable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave.runtime import fits_broadcast

NUM_SALTS = 1024


def pack_row() -> Column:
    """Pack all input columns into a struct named `row` to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the columns packed by `pack_row`, then `result_cols`, which replace input columns of the same name."""
    input_cols = exclude_names(df.schema["row"].dataType.names, result_cols)
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names that are not in `excluded`. The comparison is case-insensitive, as in Spark."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<long>` literal."""
    return F.expr(f"CAST(array({', '.join(map(str, values))}) AS array<long>)")


def with_group_minimum(
    df: DataFrame, key: str, value: Column | str, output_col: str, *, spread_by: str
) -> DataFrame:
    """Add a column with the minimum `value` among rows that share the same non-null `key`.

    A window function would send a whole group to one task. Instead, minima are partially aggregated before the shuffle
    and joined back on the key and a salt derived from `spread_by`, spreading a hot key over up to `NUM_SALTS` tasks.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALTS)))
    minima = salted.groupBy(key).agg(
        F.min(value).alias(output_col), F.collect_set("_salt").alias("_salts")
    )
    return salted.join(
        minima.select(key, output_col, F.explode("_salts").alias("_salt")),
        [key, "_salt"],
    ).drop("_salt")


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    """Inner join `df` with a materialized lookup table that has one row per key, avoiding skew from hot keys in `df`.

    The lookup table is broadcast if it is small enough. Otherwise `df` is salted by `spread_by`, and each lookup row is
    replicated for the salts that occur with its key: once for a rare key, and up to `NUM_SALTS` times for a hot one.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALTS)))
    salted_keys = salted.select(*keys, "_salt").distinct()
    # Without the repartition, Spark may reuse the existing partitioning by key and shuffle `df` without the salt.
    salted_lookup = salted_keys.join(lookup_df, keys).repartition(*keys, "_salt")
    return salted.join(salted_lookup, [*keys, "_salt"]).drop("_salt")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its class, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
