"""Join helpers for adding columns to student rows without duplicating or dropping rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.functions.sql import quote_identifier, quote_identifiers
from crosswave.operators.reshape import union_by_name
from crosswave.runtime import (
    TASK_OVERSUBSCRIPTION,
    broadcast_if_small,
    estimate_task_count,
)


def join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join that treats null keys as equal, as `groupBy` does."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in key_aliases.items()
    )
    return df.join(other.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def join_by_key(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on high-cardinality keys. The key types must match on both sides.

    Spark speeds up sorting by comparing an eight-byte prefix of the first key, but hierarchical keys nearly all
    share that prefix. Prepending a hash of the full join key makes the prefix comparison effective.
    """
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (df, other)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join group-level aggregates onto each row. `summary_df` must have one row per group.

    Use this instead of a window function, which would send all rows of a skewed group to a single task.
    """
    return join_null_safe(df, broadcast_if_small(summary_df), by, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, priority_col: str
) -> DataFrame:
    """Left join a manually maintained lookup table on `key`, deduplicating it by lowest `priority_col`.

    Unmatched or null keys yield nulls. Spark broadcasts the lookup automatically based on its file size.
    """
    value_cols = [name for name in lookup_df.columns if name not in (key, priority_col)]
    deduplicated_df = lookup_df.groupBy(key).agg(
        *(F.min_by(name, priority_col).alias(name) for name in value_cols)
    )
    return df.join(deduplicated_df, key, "left")


def join_result_columns(
    df: DataFrame, result_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `result_df`, which must have one row per key, overwriting columns with the same name."""
    value_cols = [name for name in result_df.columns if name not in keys]
    return join_by_key(df.drop(*value_cols), result_df, keys)


def join_columns_lazily(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the columns of `other` that are missing from `df`. The join only runs if one of them is used.

    `other` must have one row per key. `dropDuplicates` makes that uniqueness visible to the optimizer, which can
    then eliminate the left join when no right-side column is referenced.
    """
    existing_cols = set(df.columns).difference(keys)
    return join_by_key(
        df,
        other.drop(*existing_cols.intersection(other.columns)).dropDuplicates(
            list(keys)
        ),
        keys,
    )


def join_and_cluster(
    dfs: Sequence[DataFrame],
    partition_cols: Sequence[str],
    key: str,
    num_buckets: int,
    num_rows: int,
) -> DataFrame:
    """Inner join DataFrames on `partition_cols` and `key`, clustering the output by partition and bucket.

    Each input must be unique on those columns and have roughly `num_rows` rows. A join followed by a repartition for
    the write would shuffle every column twice, so the inputs are unioned, shuffled once and matched with a sort.
    To mitigate skew, each partition is split into `num_buckets` using the same key hash as a bucketed table.
    Pass the widest DataFrame last.
    """
    spark = dfs[0].sparkSession
    join_keys = [*partition_cols, key]
    unioned_df = union_by_name(
        df.selectExpr(
            *map(quote_identifier, join_keys),
            f"{index} AS _part",
            f"struct({quote_identifiers(name for name in df.columns if name not in join_keys)}) AS _part{index}",
        )
        for index, df in enumerate(dfs)
    )
    bucketed_df = unioned_df.withColumn("_lot", F.pmod(F.hash(key), F.lit(num_buckets)))
    clustered_df = bucketed_df.repartition(
        TASK_OVERSUBSCRIPTION * estimate_task_count(spark, num_rows),
        *partition_cols,
        "_lot",
    )

    last_index = len(dfs) - 1
    key_window = Window.partitionBy(key, *partition_cols, "_lot").orderBy("_part")
    joined_df = clustered_df.withColumns(
        {
            f"_part{n}": F.lag(f"_part{n}", last_index - n).over(key_window)
            for n in range(last_index)
        }
    )
    is_fully_matched = " AND ".join(
        f"_part{index} IS NOT NULL" for index in range(len(dfs))
    )
    return joined_df.filter(is_fully_matched).select(
        *join_keys, *(f"_part{index}.*" for index in range(len(dfs)))
    )


def join_one_to_one(
    df: DataFrame, other: DataFrame, keys: Sequence[str], count_col: str = "matches"
) -> DataFrame:
    """Left join `other`, populating values only for keys with exactly one match. `count_col` holds the match count."""
    is_unique_match = F.count("*") == 1
    value_exprs = [
        F.when(is_unique_match, F.first(quote_identifier(name))).alias(name)
        for name in other.columns
        if name not in keys
    ]
    summary_df = other.groupBy(*keys).agg(*value_exprs, F.count("*").alias(count_col))
    return df.join(summary_df, list(keys), "left").fillna(0, subset=[count_col])


def join_versions(
    versions: Sequence[DataFrame], keys: Sequence[str], priority_col: str
) -> DataFrame:
    """Full outer join several versions of a table, each with its own value columns.

    Each version is deduplicated per key by lowest `priority_col`. A union followed by an aggregation needs only one
    shuffle for any number of versions, and partial aggregation reduces duplicate keys before that shuffle.
    """
    unioned_df = None
    agg_exprs: list[Column] = []
    for index, version_df in enumerate(versions):
        priority_alias = f"_priority_{index}"
        agg_exprs += [
            F.min_by(name, priority_alias).alias(name)
            for name in version_df.columns
            if name not in (*keys, priority_col)
        ]
        renamed_df = version_df.withColumnRenamed(priority_col, priority_alias)
        unioned_df = (
            renamed_df
            if unioned_df is None
            else unioned_df.unionByName(renamed_df, allowMissingColumns=True)
        )
    return unioned_df.groupBy(*keys).agg(*agg_exprs)


def find_orphans(side_df: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `side_df` with no matching key in `df`. A key containing a null never matches."""
    return join_by_key(side_df, df.select(*keys).distinct(), keys, "left_anti")
