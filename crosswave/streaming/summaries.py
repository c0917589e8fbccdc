"""Streaming aggregations that maintain summary tables. State holds additive sums per group, never student rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosswave.design import COVARIATES, GEO_UNIT_COLUMNS
from crosswave.estimation import replicates
from crosswave.estimation.analyses import COUNTRY_CYCLE
from crosswave.reports import coverage
from crosswave.sources.tables import assessments_schema
from crosswave.streaming.arrivals import AVAILABLE_NOW, TriggerConfig

COVERAGE_SCHEMA = (
    "cycle int, country string, economy string, region string, variable string, "
    "students bigint, answered bigint, coverage double"
)
MEANS_SCHEMA = (
    "cycle int, country string, students bigint, "
    "estimate double, sampling_variance double, imputation_variance double, std_error double"
)


def start_coverage_stream(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that updates each covariate's coverage per cycle and geographic unit as wide rows arrive."""
    counts_df = coverage.count_non_null(
        pace.read(spark, source, assessments_schema()),
        ["cycle", *GEO_UNIT_COLUMNS],
        COVARIATES,
    )
    write_batch = _make_batch_writer(
        lambda state_df: coverage.coverage_by_variable(state_df, COVARIATES),
        destination,
    )
    return (
        pace.writer(counts_df, checkpoint)
        .outputMode("complete")
        .foreachBatch(write_batch)
        .start()
    )


def start_means_stream(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    scale: str = "math",
) -> StreamingQuery:
    """Start a stream that updates each country's mean score and replicate-weight standard error as wide rows arrive."""
    students_df = replicates.select_scored_students(
        pace.read(spark, source, assessments_schema()), scale, COUNTRY_CYCLE
    )
    sums_df = replicates.replicate_sums(students_df, COUNTRY_CYCLE)

    def estimate_means(state_df: DataFrame) -> DataFrame:
        return replicates.pool_variance(
            replicates.fit_from_sums(state_df),
            [*COUNTRY_CYCLE, "students"],
            "intercept",
        )

    return (
        pace.writer(sums_df, checkpoint)
        .outputMode("complete")
        .foreachBatch(_make_batch_writer(estimate_means, destination))
        .start()
    )


def read_summary(spark: SparkSession, destination: str, schema: str) -> DataFrame:
    """Read a summary table, with its columns in the order of `schema`."""
    return (
        spark.read.schema(schema)
        .parquet(destination)
        .select(*(column_ddl.split()[0] for column_ddl in schema.split(",")))
    )


def _make_batch_writer(
    finalize: Callable[[DataFrame], DataFrame], destination: str
) -> Callable[[DataFrame, int], None]:
    """Build an idempotent `foreachBatch` function that overwrites the summary from the full aggregation state.

    Files are staged first and then swapped in.
    """

    def write_batch(state_df: DataFrame, _batch_id: int) -> None:
        writer = (
            finalize(state_df)
            .repartition("cycle")
            .write.option("partitionOverwriteMode", "dynamic")
        )
        writer.mode("overwrite").partitionBy("cycle").parquet(destination)

    return write_batch
