"""Ingestion of the per-student status indices that are released after a cycle as CSV or SAS files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave import design
from crosswave.functions.ids import zero_pad
from crosswave.runtime import pin_as_table
from crosswave.sources.csv import read_csv
from crosswave.sources.datasets import write_compact
from crosswave.sources.sas import read_sas

TREND_SCHEMA = (
    "row_id bigint, release_year int, nth_cycle int, cnt string, schoolid string, studentid string, "
    "escs_trend double, hisei_trend double, homepos_trend double"
)
BACKPORT_SCHEMA = (
    "row_id bigint, cnt string, schoolid string, studentid string, escs_trend double"
)


def ingest_trend_csv(
    spark: SparkSession,
    path: str,
    first_ordinal: int = 4,
    *,
    multiline: bool | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Load the rescaled indices for cycles from `first_ordinal` onward, with the standard student key columns.

    Large files are read in parallel; see `read_csv` for `multiline`. A record that does not match the schema raises an
    error unless a `quarantine` directory is given, in which case it is written there with its `file` and the valid
    records are loaded.
    """
    df = read_csv(
        spark,
        path,
        TREND_SCHEMA,
        multiline=multiline,
        rejects="rejected" if quarantine else None,
    )
    if quarantine:
        parsed_df = pin_as_table(df, "parsed")
        write_compact(
            parsed_df.filter("rejected IS NOT NULL").select("rejected.*"), quarantine
        )
        df = parsed_df.filter("rejected IS NULL")
    index_columns = (
        F.col(f"{index}_trend").alias(index) for index in ("escs", "hisei", "homepos")
    )
    return df.filter(F.col("nth_cycle") >= first_ordinal).select(
        *_standard_key_columns(), *index_columns
    )


def ingest_sas_backports(spark: SparkSession, folder: str) -> DataFrame:
    """Load per-cycle SAS files of backported status scores, parsing the cycle year from each file name."""
    year_pattern = "|".join(map(str, design.CYCLES))
    cycle = F.regexp_extract(
        "file_name", f"(?<![0-9])({year_pattern})(?![0-9])", 1
    ).try_cast("int")
    df = read_sas(spark, folder, BACKPORT_SCHEMA).withColumn("cycle", cycle)
    return df.withColumn("nth_cycle", design.cycle_ordinal_expr()).select(
        *_standard_key_columns(), F.col("escs_trend").alias("escs")
    )


def _standard_key_columns() -> list:
    return [
        "row_id",
        "nth_cycle",
        F.col("cnt").alias("economy_iso"),
        zero_pad("schoolid").alias("school_oid"),
        zero_pad("studentid").alias("student_oid"),
    ]
