"""Extract a study dataset from the stored wide dataset, using only its published metadata to select rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave.design import PARTITION_KEYS, GEO_UNIT_COLUMNS
from crosswave.operators.columns import affix_selector, select_columns
from crosswave.plans.metadata import read_coverage, read_memberships
from crosswave.reports.coverage import filter_usable_cells
from crosswave.reports.subsets import subset_by_membership
from crosswave.runtime import materialize
from crosswave.sources.datasets import read_dataset, write_compact
from crosswave.sources.partitions import in_partitions, collect_partition_rows

LEADING_COLUMNS = (
    "student_uid",
    "cycle",
    "country_iso",
    *GEO_UNIT_COLUMNS,
    "usable_cycles",
)


def extract_study_dataset(
    spark: SparkSession,
    dataset: str,
    metadata: str,
    output: str,
    variables: Sequence[str],
    *,
    threshold: float,
    least_cycles: int,
    organization: str,
    joined_by: int,
) -> DataFrame:
    """Write the students eligible for a trend study of `variables` to `output`, and return the written data.

    A cycle is usable for a unit if the published coverage of every variable is at least `threshold`. The extract keeps
    the usable cycles of units with at least `least_cycles` of them, in countries that joined `organization` by the year
    `joined_by` and are still members. It contains `variables` plus all scores and weights, and overwrites any existing
    extract. Partition pruning ensures that only the relevant files are read.
    """
    usable_cells_df = filter_usable_cells(
        read_coverage(spark, metadata), variables, threshold
    )
    eligible_cells_df = materialize(
        usable_cells_df.filter(F.col("usable_cycles") >= least_cycles)
    )
    partitions = collect_partition_rows(
        eligible_cells_df.select(*PARTITION_KEYS).distinct()
    )
    students_df = (
        read_dataset(spark, dataset)
        .filter(in_partitions(partitions))
        .join(eligible_cells_df, ["cycle", *GEO_UNIT_COLUMNS])
    )
    member_students_df = subset_by_membership(
        students_df, read_memberships(spark, metadata), organization, joined_by
    )
    extract_df = select_columns(
        member_students_df,
        [*LEADING_COLUMNS, *variables, affix_selector("pv"), affix_selector("w_")],
    )
    write_compact(extract_df, output)
    return spark.read.schema(extract_df.schema).parquet(output)
