"""Utilities for the leaf partitions of a dataset, the units of work that a job can limit, skip or retry."""

import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosswave import design
from crosswave.design import PARTITION_KEYS
from crosswave.errors import DataCheckError
from crosswave.functions.sql import sql_literal
from crosswave.sources import files
from crosswave.sources.datasets import (
    PARTITION_PATH_PATTERN,
    PARTITION_SCHEMA,
    is_partitioned,
    list_files,
    resolve_dataset_path,
    read_dataset,
)

# The partition count depends on geography, not on the number of students. Exceeding this limit indicates a bad key.
MAX_PARTITIONS = 100_000

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
RUN_ID_PATTERN = "^part-([0-9a-f]{32})-"


class Partition(NamedTuple):
    """The key values of one leaf partition."""

    cycle: int
    country: str
    region: str

    @property
    def label(self) -> str:
        """The key values formatted for log and error messages."""
        return ", ".join(map(str, self))


class PartitionStats(NamedTuple):
    """A partition's readable row count, and whether every one of its files returned rows."""

    rows: int
    is_intact: bool


def list_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per leaf partition, with its plausible values per student (`imputations`) and `row_count`.

    Partition values are decoded from the file paths as UTF-8. Other tools escape every non-ASCII byte in a directory
    name, which Spark's partition discovery would decode incorrectly. No data columns are read.
    """
    df = (
        spark.read.schema(StructType())
        .option("recursiveFileLookup", True)
        .parquet(resolve_dataset_path(spark, path)[1])
    )
    file_counts = df.groupBy(F.col("_metadata.file_path").alias("file")).count()
    partition_counts = file_counts.groupBy(*_parse_partition_keys(F.col("file"))).agg(
        F.sum("count").alias("row_count")
    )
    return partition_counts.select(
        *PARTITION_KEYS,
        design.num_plausible_values_expr().alias("imputations"),
        "row_count",
    )


def collect_partition_stats(
    spark: SparkSession, path: str, schema: StructType
) -> dict[Partition, PartitionStats]:
    """Return stats for each partition in ascending key order, tolerating corrupt and partially written files."""
    return {
        partition: stats
        for partition, (stats, _) in collect_partition_stats_with_run_ids(
            spark, path, schema
        ).items()
    }


def collect_partition_stats_with_run_ids(
    spark: SparkSession, path: str, schema: StructType, scope: tuple = ()
) -> dict[Partition, tuple[PartitionStats, str | None]]:
    """Like `collect_partition_stats` within `scope`, plus the run ID if one run wrote all of a partition's files."""
    readable_df = read_dataset(spark, path, schema, skip_damaged=True)
    file_counts = readable_df.groupBy(*PARTITION_KEYS, "_metadata.file_path").agg(
        F.count("*").alias("rows")
    )
    file_counts = file_counts.withColumn("run", F.lit(None).cast("string"))
    if is_partitioned(spark, path):
        run_id = F.regexp_extract("_metadata.file_name", RUN_ID_PATTERN, 1).alias("run")
        listed_files = list_files(spark, path).select(
            *_parse_partition_keys(F.col("_metadata.file_path")), run_id
        )
        file_counts = file_counts.unionByName(
            listed_files.withColumn("rows", F.lit(0)), allowMissingColumns=True
        )
    agg_exprs = (
        "sum(rows)",
        "count_if(rows > 0) >= count_if(rows = 0)",
        "IF(min(run) = max(run), min(run), NULL)",
    )
    stats_df = (
        file_counts.filter(in_scope(scope))
        .groupBy(*PARTITION_KEYS)
        .agg(*map(F.expr, agg_exprs))
    )
    return {
        Partition(*row[:3]): (PartitionStats(*row[3:5]), row[5] or None)
        for row in collect_partition_rows(stats_df)
    }


def soft_delete_partitions(
    spark: SparkSession, dataset: str, partitions: Collection[Partition]
) -> None:
    """Remove partitions from a dataset by moving their files to `{dataset}.withdrawn`, which readers never scan."""
    if not partitions:
        return
    root = resolve_dataset_path(spark, dataset)[0]
    to_delete = set(partitions)
    leaf_paths = files.find(spark, root, "/".join(f"{key}=*" for key in PARTITION_KEYS))
    delete_flags = {
        tuple(path.split("/")[-3:]): parse_partition_scope(path) in to_delete
        for path in leaf_paths
    }
    retained_prefixes = {
        leaf[:depth]
        for leaf, should_delete in delete_flags.items()
        if not should_delete
        for depth in (1, 2)
    }
    prefixes_to_move = {
        next(leaf[:n] for n in (1, 2, 3) if leaf[:n] not in retained_prefixes)
        for leaf, should_delete in delete_flags.items()
        if should_delete
    }
    archive_path = f"{dataset.rstrip('/')}.withdrawn/{uuid.uuid4().hex}"
    for folder in map("/".join, sorted(prefixes_to_move)):
        files.rename(spark, f"{root}/{folder}", f"{archive_path}/{folder}")


def parse_partition_scope(path: str) -> tuple:
    """Parse the leading partition values from a dataset path, such as `(2018,)` for one cycle's directory."""
    match = PARTITION_PATH_PATTERN.search(path.rstrip("/"))
    if not match:
        return ()
    cycle, *names = (
        folder.partition("=")[2]
        for folder in match[0].split("/")[1 : len(PARTITION_KEYS) + 1]
    )
    return int(cycle), *(
        "" if name == HIVE_DEFAULT_PARTITION else unquote(name) for name in names
    )


def in_scope(scope: tuple) -> Column:
    """Build a predicate that matches rows whose leading partition values equal `scope`."""
    return F.expr(
        " AND ".join(
            [
                "true",
                *(
                    f"{key} = {sql_literal(value)}"
                    for key, value in zip(PARTITION_KEYS, scope)
                ),
            ]
        )
    )


def collect_partition_rows(df: DataFrame) -> list[Row]:
    """Collect and sort a DataFrame that has one row per partition and the partition keys as its first columns."""
    rows = df.take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise DataCheckError(f"The dataset has more than {MAX_PARTITIONS} partitions")
    if null_keys := [row[:3] for row in rows if None in row[:3]]:
        raise DataCheckError(
            f"Some rows lack a cycle, country or region, for example {null_keys[0]}"
        )
    return sorted(rows)


def in_partitions(partitions: Iterable[Partition]) -> Column:
    """Build a predicate on the partition keys only, so that a scan prunes all other partitions.

    Multi-column predicates cannot be pushed down to the Parquet reader. Each key therefore also gets its own IN
    filter, which enables row group skipping in unpartitioned tables.
    """
    key_literals = [tuple(map(sql_literal, partition)) for partition in partitions]
    column_filters = (
        f"{name} IN ({', '.join(dict.fromkeys(values))})"
        for name, values in zip(PARTITION_KEYS, zip(*key_literals))
    )
    tuples_sql = ", ".join(f"({', '.join(key)})" for key in key_literals)
    return F.expr(
        " AND ".join(
            [*column_filters, f"({', '.join(PARTITION_KEYS)}) IN ({tuples_sql})"]
        )
        if key_literals
        else "false"
    )


def _parse_partition_keys(file_uri: Column) -> list[Column]:
    def unescape(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    key_columns = []
    for field in PARTITION_SCHEMA:
        raw_value = F.regexp_extract(
            unescape(file_uri), f"(?s).*/{field.name}=([^/]*)/", 1
        )
        value = F.when(raw_value == HIVE_DEFAULT_PARTITION, "").otherwise(
            unescape(raw_value)
        )
        key_columns.append(value.try_cast(field.dataType).alias(field.name))
    return key_columns
