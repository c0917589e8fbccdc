"""Access to the named input tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from crosswave import design


def table_path(folder: str, name: str) -> str:
    """Return a table's path, `{name}.parquet`, which may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named table."""
    return spark.read.parquet(table_path(folder, name))


def assessments_schema() -> str:
    """Return the DDL schema of a published wide dataset, for readers that may start before any file exists."""
    columns = [
        "student_uid string, school_uid string, stratum_uid string, cycle int",
        "country_iso string, country string, economy_iso string, economy string, region_iso string, region string",
        "grade_lead double, age double, sex string, immigrant_generation string, speaks_test_language_at_home boolean",
        "mothers_isced string, fathers_isced string, highest_isei double, escs double",
        "parental_education_by_country double",
        *(
            f"{name} double"
            for scale in design.SCALES
            for name in design.plausible_value_columns(scale)
        ),
        *(
            f"{name} double"
            for domain in design.DOMAINS
            for name in design.all_weight_columns(domain)
        ),
    ]
    return ", ".join(columns)
