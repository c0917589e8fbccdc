"""Read and write Parquet datasets, either partitioned by cycle, country and region or as unpartitioned exports."""

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from crosswave.design import PARTITION_KEYS
from crosswave.errors import SPARK_ERRORS
from crosswave.functions.sql import sql_literal
from crosswave.operators.columns import Selector, require_columns, select_columns
from crosswave.runtime import estimate_task_count
from crosswave.sources import files
from crosswave.sources.layouts import BUCKET_KEY, FileLayout, temporary_table_name
from crosswave.sources.versions import (
    get_current_version_path,
    new_version,
    staged_overwrite,
)

# Published datasets are written once and read often, so they use a high zstd level.
ARCHIVE_COMPRESSION_LEVEL = 10
WORKING_COMPRESSION_LEVEL = 1

# Number of doubles that fit in a Parquet page of the default size (1 MB).
PAGE_ROWS = 131_072

KEY_SUFFIXES = ("_id", "_oid", "_uid")

SCHEMA_FILE = "_schema.json"

# Matches the suffix of a path inside a dataset: a cycle, country or region partition, or a single file.
PARTITION_PATH_PATTERN = re.compile(
    r"/cycle=[^/]*(/country=[^/]*(/region=[^/]*(/[^/]+)?)?)?$"
)

PARTITION_SCHEMA = StructType(
    [
        StructField("cycle", IntegerType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
    ]
)


def parquet_options(schema: StructType, level: int) -> dict[str, str]:
    """Return Parquet writer options for the given zstd compression level.

    zstd resets its match tables for every page, which at high levels costs more than compressing a small page.
    Dictionary encoding is therefore limited to non-key string columns, and the v2 page format is used, which
    delta-encodes keys and skips compression for the pages of all-null columns. Above `WORKING_COMPRESSION_LEVEL`,
    the page row limit is also raised from Parquet's default of 20,000 so that pages fill up.
    """
    string_columns = (
        field.name for field in schema if isinstance(field.dataType, StringType)
    )
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": str(level),
        "parquet.writer.version": "v2",
        **(
            {"parquet.page.row.count.limit": str(PAGE_ROWS)}
            if level > WORKING_COMPRESSION_LEVEL
            else {}
        ),
        "parquet.enable.dictionary": "false",
        **{
            f"parquet.enable.dictionary#{name}": "true"
            for name in string_columns
            if not name.endswith(KEY_SUFFIXES)
        },
    }


def rebalance_by_partition(df: DataFrame) -> DataFrame:
    """Shuffle rows by partition key before writing. Spark coalesces small partitions and splits skewed ones."""
    return df.hint("rebalance", *PARTITION_KEYS)


def write_partitioned(
    df: DataFrame,
    path: str,
    *,
    level: int = ARCHIVE_COMPRESSION_LEVEL,
    cluster_by: str | None = None,
) -> None:
    """Write a full dataset and publish it through `new_version`. Partition keys must not be null.

    With `cluster_by` (e.g. a sample fraction), each file and row group holds a narrow range of that column, so filters
    on it skip most of the data. `df` is then scanned three times, twice for the partition and clustering columns only.
    """
    spark = df.sparkSession
    shuffled_df = rebalance_by_partition(df)
    layout = FileLayout()
    if cluster_by:
        partition_count, row_count = (
            df.groupBy(*PARTITION_KEYS)
            .count()
            .selectExpr("count(*)", "nvl(sum(count), 0)")
            .first()
        )
        layout = layout.clustered(cluster_by, row_count, partition_count)
        shuffled_df = df.repartitionByRange(
            estimate_task_count(spark, row_count), *PARTITION_KEYS, cluster_by
        )
    with new_version(spark, path) as version_dir:
        write_version(shuffled_df, version_dir, layout, level=level)


def write_version(
    df: DataFrame,
    version_dir: str,
    layout: FileLayout,
    *,
    level: int = ARCHIVE_COMPRESSION_LEVEL,
) -> None:
    """Write `df` to an empty version directory. Rows must already be co-located by partition, and by bucket if any."""
    spark = df.sparkSession
    if layout.buckets:
        writer = (
            _partition_writer(df, level)
            .options(**layout.writer_options)
            .bucketBy(layout.buckets, BUCKET_KEY)
        )
        with temporary_table_name(spark) as table_name:
            sorted_writer = writer.sortBy(layout.cluster_by or "student_uid")
            sorted_writer.saveAsTable(
                table_name,
                format="parquet",
                path=files.qualify_path(spark, version_dir),
            )
    else:
        sorted_df = (
            df.sortWithinPartitions(*PARTITION_KEYS, layout.cluster_by)
            if layout.cluster_by
            else df
        )
        _partition_writer(sorted_df, level).options(**layout.writer_options).mode(
            "append"
        ).parquet(version_dir)
    layout.record(spark, version_dir)
    write_schema_file(spark, version_dir, df.schema)


def replace_partitions(
    df: DataFrame,
    path: str,
    *,
    level: int = ARCHIVE_COMPRESSION_LEVEL,
    pre_shuffled: bool = False,
    run_id: str | None = None,
) -> None:
    """Overwrite the current version's partitions that `df` has rows for, leaving all other files untouched.

    New files are staged and only committed once every task has finished. Set `pre_shuffled` to skip the shuffle
    when rows are already co-located by partition. `run_id`, if given, is included in the output file names.
    """
    version_dir = get_current_version_path(df.sparkSession, path)
    options = {
        "partitionOverwriteMode": "dynamic",
        "mapreduce.output.basename": f"part-{run_id}" if run_id else "part",
    }
    writer = _partition_writer(
        df if pre_shuffled else rebalance_by_partition(df), level
    )
    writer.options(**options).mode("overwrite").parquet(version_dir)
    write_schema_file(df.sparkSession, version_dir, df.schema)


def write_compact(
    df: DataFrame, path: str, *, delta_columns: Sequence[str] = (), level: int = 3
) -> None:
    """Write an unpartitioned zstd Parquet export, replacing any existing one through `staged_overwrite`.

    `delta_columns` use delta encoding instead of dictionary encoding,
    which works well for keys with long common prefixes.
    """
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": str(level),
    }
    if delta_columns:
        options["parquet.writer.version"] = "v2"
        options.update(
            {f"parquet.enable.dictionary#{name}": "false" for name in delta_columns}
        )
    with staged_overwrite(df.sparkSession, path) as staging_dir:
        df.write.mode("append").options(**options).parquet(staging_dir)


def resolve_dataset_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Resolve a dataset root, partition or file path to the current version. Return (version root, resolved path)."""
    root = PARTITION_PATH_PATTERN.sub("", path.rstrip("/"))
    version_dir = get_current_version_path(spark, root)
    return version_dir, version_dir + path.rstrip("/").removeprefix(root)


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains partition directories or points inside one."""
    return files.has_child(
        spark, resolve_dataset_path(spark, path)[0], f"{PARTITION_KEYS[0]}=*"
    )


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read a dataset, or one of its partitions or files, preserving partition values exactly as written.

    By default Spark would infer a region named "007" as the number 7 and read an empty name as null. It would also
    garble values written by tools that percent-encode non-ASCII characters in paths. Partition pruning still applies.
    """
    root, path = resolve_dataset_path(spark, path)
    schema = schema or read_stored_schema(spark, path)
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", skip_damaged)
    if not is_partitioned(spark, root):
        return reader.parquet(path)
    df = reader.option("basePath", root).parquet(path)
    return df.withColumns(
        {name: _decode_partition_key(spark, root, name) for name in PARTITION_KEYS[1:]}
    )


def read_stored_schema(
    spark: SparkSession, path: str, *, skip_damaged: bool = False
) -> StructType:
    """Read a dataset's schema from its first file or, with `skip_damaged`, from its first readable file.

    Raises an error if the files are not in partition directories and lack the partition key columns.
    """
    _, path = resolve_dataset_path(spark, path)
    partitioned = is_partitioned(spark, path)
    if not partitioned and files.exists(spark, f"{path}/{SCHEMA_FILE}"):
        return StructType.fromJson(
            json.loads(files.read_text(spark, f"{path}/{SCHEMA_FILE}"))
        )
    candidates = [path]
    if skip_damaged and partitioned:
        candidates += sorted(map(unquote, list_files(spark, path).inputFiles()))
    for candidate in candidates:
        try:
            schema = spark.read.parquet(candidate).schema
            break
        except SPARK_ERRORS:
            if candidate == candidates[-1]:
                raise
    if not partitioned:
        require_columns(schema.names, PARTITION_KEYS, path)
        return schema
    return StructType(
        [
            *(field for field in schema if field.name not in PARTITION_KEYS),
            *PARTITION_SCHEMA,
        ]
    )


def write_schema_file(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write a schema file if the dataset has no partitions, so it stays readable without a data file to infer from."""
    if not is_partitioned(spark, path):
        files.write_text(spark, f"{path}/{SCHEMA_FILE}", schema.json())


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per data file under `path`, recursively. Files are only opened if `content` is selected."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(resolve_dataset_path(spark, path)[1])
    )


def scan_partitioned(
    spark: SparkSession,
    path: str,
    columns: Sequence[Selector],
    *,
    exclude: Sequence[Selector] = (),
    where: Column | None = None,
) -> DataFrame:
    """Read the selected rows and column families, with partition and column pruning."""
    df = read_dataset(spark, path)
    return select_columns(df if where is None else df.filter(where), columns, exclude)


def _decode_partition_key(spark: SparkSession, root: str, key: str) -> Column:
    """Return a partition column with percent-encoded UTF-8 values repaired, since Spark decodes them byte by byte."""
    parent_glob = "".join(
        f"{name}=*/" for name in PARTITION_KEYS[: PARTITION_KEYS.index(key)]
    )
    encoded_values = {
        path.rpartition(f"/{key}=")[2]
        for path in files.find(spark, root, f"{parent_glob}{key}=*%[C-Fc-f]*")
    }
    when_clauses = "".join(
        f"WHEN {key} = {sql_literal(unquote(v, 'latin-1'))} THEN {sql_literal(unquote(v))} "
        for v in encoded_values
    )
    return F.expr(
        f"CASE {when_clauses}WHEN {key} IS NULL THEN '' ELSE {key} END"
        if when_clauses
        else f"coalesce({key}, '')"
    )


def _partition_writer(df: DataFrame, level: int) -> DataFrameWriter:
    return df.write.options(**parquet_options(df.schema, level)).partitionBy(
        *PARTITION_KEYS
    )
