"""Append-only streams. Spark's file sink logs the files of each micro-batch, which gives exactly-once output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.streaming import StreamingQuery

from crosswave.design import PARTITION_KEYS
from crosswave.harmonize import demographics, geography, identifiers
from crosswave.operators.reshape import pivot_plausible_values, union_by_name
from crosswave.sources import datasets, files
from crosswave.sources.deliveries import LAYOUT_CYCLES, Layout, union_answers
from crosswave.sources.manifest import Manifest
from crosswave.sources.tables import assessments_schema, read_table, table_path
from crosswave.streaming.arrivals import AVAILABLE_NOW, TriggerConfig

HARMONIZED_COLUMNS = {
    "cycle": "int",
    "row_id": "bigint",
    "country_iso": "string",
    "country": "string",
    "economy": "string",
    "stratum_id": "string",
    "school_id": "string",
    "student_id": "string",
    "age": "double",
    "sex": "string",
    "immigrant_generation": "string",
    "speaks_test_language_at_home": "boolean",
}

QUARANTINE_CONDITION = (
    "country IS NULL OR stratum_id IS NULL OR school_id IS NULL OR student_id IS NULL"
)


def start_harmonize_stream(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    manifest: Manifest | None = None,
) -> list[StreamingQuery]:
    """Harmonize the IDs and demographics of raw records as they arrive in the three tables of `source`.

    Records are written to `{destination}/accepted`, partitioned by cycle, or to `{destination}/quarantine` if the
    country or an ID is null. Regions and grades depend on the full dataset, so they are left to the batch build.
    Pass the alias `manifest` if a delivery has renamed columns.
    """
    layouts = [
        Layout(
            name,
            cycles,
            pace.read(
                spark, table_path(source, name), read_table(spark, source, name).schema
            ),
        )
        for name, cycles in LAYOUT_CYCLES.items()
    ]
    input_columns = ["economy_iso", *identifiers.ID_INPUTS, *demographics.INPUTS]
    harmonized_df = (
        union_answers(layouts, input_columns, manifest=manifest)
        .transform(
            geography.resolve_geography, read_table(spark, source, "territories")
        )
        .transform(identifiers.normalize_ids)
        .transform(demographics.harmonize_demographics)
        .select(*HARMONIZED_COLUMNS)
    )
    accepted_writer = pace.writer(
        harmonized_df.filter(f"NOT ({QUARANTINE_CONDITION})"), f"{checkpoint}/accepted"
    ).partitionBy("cycle")
    quarantine_writer = pace.writer(
        harmonized_df.filter(QUARANTINE_CONDITION), f"{checkpoint}/quarantine"
    )
    return [
        accepted_writer.start(f"{destination}/accepted", "parquet", compression="zstd"),
        quarantine_writer.start(
            f"{destination}/quarantine", "parquet", compression="zstd"
        ),
    ]


def read_harmonized(spark: SparkSession, destination: str) -> DataFrame:
    """Read all records written by `start_harmonize_stream`, adding an `is_quarantined` flag."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in HARMONIZED_COLUMNS.items()
    )
    return union_by_name(
        spark.read.schema(schema)
        .parquet(f"{destination}/{folder}")
        .select(
            *HARMONIZED_COLUMNS, F.lit(folder == "quarantine").alias("is_quarantined")
        )
        for folder in ("accepted", "quarantine")
    )


def start_pivot_stream(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Reshape incoming wide rows to long format and append them to a partitioned dataset. Late data overwrites nothing.

    The schema is fixed when the stream starts: the published dataset schema plus any extra columns already in `source`.
    """
    schema = DataType.fromDDL(assessments_schema())
    if files.exists(spark, source) and not datasets.list_files(spark, source).isEmpty():
        extra_fields = (
            field
            for field in datasets.read_stored_schema(spark, source)
            if field.name not in schema.names
        )
        schema = StructType([*schema, *extra_fields])
    long_df = pivot_plausible_values(
        datasets.rebalance_by_partition(pace.read(spark, source, schema))
    )
    datasets.write_schema_file(spark, destination, long_df.schema)
    options = datasets.parquet_options(
        long_df.schema, datasets.WORKING_COMPRESSION_LEVEL
    )
    return (
        pace.writer(long_df, checkpoint)
        .partitionBy(*PARTITION_KEYS)
        .start(destination, "parquet", **options)
    )
