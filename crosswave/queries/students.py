"""Queries that filter, sample and enrich the students in the published wide dataset."""

from pyspark.sql import DataFrame, SparkSession

from crosswave import design
from crosswave.design import DOMAINS, PARTITION_KEYS
from crosswave.operators.ranking import nth_per_group
from crosswave.operators.reshape import pivot_plausible_values
from crosswave.operators.sampling import (
    FRACTION_WEIGHTS,
    in_sample,
    with_sample_fractions,
)
from crosswave.reports import levels, subsets
from crosswave.runtime import broadcast_if_small
from crosswave.sources.tables import read_table

HOME_LANGUAGE = "speaks_test_language_at_home"
LITERACY_WEIGHT = design.final_weight_column("literacy")

SUBSET_COLUMNS = (
    "student_uid",
    "cycle",
    "country_iso",
    "country",
    "region",
    *(f"pv1{domain}" for domain in DOMAINS),
    *map(design.final_weight_column, DOMAINS),
)


def subset_by_membership(
    spark: SparkSession,
    folder: str,
    organization: str = "Meridian Union",
    joined_by: int = 2000,
) -> DataFrame:
    """Return students from countries that joined an organization by a given year and are still members."""
    students = read_table(spark, folder, "assessments")
    memberships = read_table(spark, folder, "memberships")
    return subsets.subset_by_membership(
        students.select(*SUBSET_COLUMNS), memberships, organization, joined_by
    )


def subset_covered_always(spark: SparkSession, folder: str) -> DataFrame:
    """Return students from countries with at least 50% home language coverage in every cycle and region."""
    students = read_table(spark, folder, "assessments").select(
        *SUBSET_COLUMNS, HOME_LANGUAGE, "economy"
    )
    return subsets.subset_covered_always(students, HOME_LANGUAGE).select(
        *SUBSET_COLUMNS, HOME_LANGUAGE
    )


def subset_covered_k_of_n(spark: SparkSession, folder: str) -> DataFrame:
    """Return students from countries with at least 50% home language coverage in six or more of the eight cycles."""
    students = read_table(spark, folder, "assessments").select(
        *SUBSET_COLUMNS, HOME_LANGUAGE, "economy"
    )
    filtered = subsets.subset_covered_k_of_n(students, HOME_LANGUAGE, cycles=6)
    return filtered.select(*SUBSET_COLUMNS, HOME_LANGUAGE, "covered_cycles")


def subset_geo_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per student and geographic reporting level that the student belongs to."""
    columns = [
        "student_uid",
        "cycle",
        *design.GEO_UNIT_COLUMNS,
        "pv1math",
        design.final_weight_column("math"),
    ]
    return subsets.stack_geo_levels(
        read_table(spark, folder, "assessments").select(*columns)
    ).select("level", *columns)


def sample_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's cumulative share of the stratum weight per domain, with students in random order."""
    students = read_table(spark, folder, "assessments").select(
        "student_uid", "stratum_uid", *FRACTION_WEIGHTS.values()
    )
    return with_sample_fractions(
        students, "stratum_uid", "student_uid", FRACTION_WEIGHTS
    )


def nested_subsamples(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each student is in the nested stratified samples of at most 10%, 25% and 50% of the weight."""
    students = read_table(spark, folder, "assessments").select(
        "student_uid", "stratum_uid", LITERACY_WEIGHT
    )
    with_fractions = with_sample_fractions(
        students, "stratum_uid", "student_uid", {"f_literacy": LITERACY_WEIGHT}
    )
    flags = (
        in_sample("f_literacy", percent / 100).alias(f"in_{percent}")
        for percent in (10, 25, 50)
    )
    return with_fractions.select(*students.columns, *flags)


def denormalize_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Join each student to the responses from their school's latest questionnaire."""
    student_cols = ["student_uid", "school_uid", "cycle", "country"]
    school_cols = ["form_id", "school_type", "enrolment", "w_school_base"]
    students = read_table(spark, folder, "assessments").select(*student_cols)
    return levels.denormalize_schools(
        students, read_table(spark, folder, "schools"), school_cols
    ).select(*student_cols, *school_cols)


def attach_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Add the weighted mean socio-economic status of each student's school, stratum and country."""
    students = read_table(spark, folder, "assessments").select(
        "student_uid",
        "school_uid",
        "stratum_uid",
        "cycle",
        "country_iso",
        "escs",
        LITERACY_WEIGHT,
    )
    return levels.attach_group_means(students, "escs", LITERACY_WEIGHT).select(
        "student_uid",
        "school_uid",
        "escs",
        "school_students",
        "school_escs",
        "stratum_escs",
        "country_escs",
    )


def trace_students(
    spark: SparkSession, folder: str, positions: tuple[int, ...] = (2, 10, 133)
) -> DataFrame:
    """Spot-check the pivot by returning the long rows and wide values of a few students per partition.

    Students are selected using only the key columns, which keeps the score columns out of the sort.
    """
    wide_df = read_table(spark, folder, "assessments")
    student_keys = wide_df.select(*PARTITION_KEYS, "student_uid")
    selected_keys = nth_per_group(
        student_keys, PARTITION_KEYS, ["student_uid"], positions, "student_no"
    )
    selected_students = wide_df.join(
        broadcast_if_small(selected_keys.select("student_uid", "student_no")),
        "student_uid",
    )
    wide_cols = ["pv1math", "escs", design.final_weight_column("math")]
    long_df = pivot_plausible_values(
        selected_students,
        DOMAINS,
        [*PARTITION_KEYS, "student_no", "student_uid", *wide_cols],
    )
    return long_df.select(
        *PARTITION_KEYS, "student_no", "i", "student_uid", *DOMAINS, *wide_cols
    )
