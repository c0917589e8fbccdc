"""Queries that run each harmonization step in isolation on all raw records, plus related data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crosswave.harmonize import (
    demographics,
    education,
    geography,
    grade,
    identifiers,
    measures,
)
from crosswave.operators import checks
from crosswave.plans import side_tables
from crosswave.reports import recodes
from crosswave.runtime import create_scratch_dir
from crosswave.sources import deliveries
from crosswave.sources.deliveries import RECORD_KEY, read_answers, read_layouts
from crosswave.sources.manifest import Manifest
from crosswave.sources.tables import read_table

CANONICAL_TYPES = {
    "economy_id": "string",
    "economy_iso": "string",
    "cntschid": "string",
    "cntstuid": "string",
    "stratum": "string",
    "lang_of_test": "string",
    "gender": "string",
    "home_language": "string",
    "student_birthplace": "string",
    "progn": "string",
    "grade": "double",
    "pared": "double",
    "mmins": "double",
}


def scan_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and non-null values for each manifest, score and weight column loaded from each raw cycle."""
    return deliveries.build_load_report(
        read_layouts(spark, folder), _load_manifest(spark, folder)
    )


def align_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw records with columns mapped to their canonical names by the alias manifest."""
    return deliveries.align_aliases(
        read_layouts(spark, folder),
        _load_manifest(spark, folder).columns,
        CANONICAL_TYPES,
    )


def resolve_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the canonical country and economy of each raw record."""
    geography_df = _read_with_geography(spark, folder, ["economy_iso"])
    return geography_df.select(
        *RECORD_KEY, "nth_cycle", "country_iso", "country", "economy_iso", "economy"
    )


def harmonize_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each raw record to a region whose boundaries are consistent across cycles."""
    geography_df = _read_with_geography(spark, folder, geography.INPUTS)
    regions_df = geography.harmonize_regions(
        geography_df, read_table(spark, folder, "subnations")
    )
    return regions_df.select(
        *RECORD_KEY, "country_iso", "country", "economy", "region", "region_iso"
    )


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each raw record's stratum, school and student IDs, keeping the original IDs alongside."""
    ids_df = identifiers.normalize_ids(
        read_answers(spark, folder, identifiers.ID_INPUTS)
    )
    return ids_df.select(
        *RECORD_KEY,
        "school_oid",
        "student_oid",
        "stratum_id",
        "school_id",
        "student_id",
        "stratum",
    )


def hierarchical_uids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six hierarchical, globally unique keys of each raw record."""
    return _read_with_identifiers(spark, folder).select(
        *RECORD_KEY, *identifiers.UID_PARTS
    )


def harmonize_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw record's plausible values under canonical scale names."""
    return measures.harmonize_outcomes(
        read_layouts(spark, folder), _load_manifest(spark, folder)
    )


def harmonize_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw record's final weight and 80 replicate weights for each of the three domains."""
    return measures.harmonize_weights(read_layouts(spark, folder))


def relative_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw record's grade relative to the modal grade of its country and cycle."""
    grades_df = grade.with_relative_grade(
        _read_with_identifiers(spark, folder, grade.INPUTS)
    )
    return grades_df.select(
        *RECORD_KEY, "country", "modal_grade", "grade_lead", "grade_lag"
    )


def classify_programmes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each raw record into a school track based on its programme name."""
    return grade.classify_programmes(read_answers(spark, folder, ["progn"]))


def harmonize_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonize the age, sex, immigrant generation and home language of each raw record."""
    responses_df = read_answers(spark, folder, demographics.INPUTS)
    return demographics.harmonize_demographics(responses_df).select(
        *RECORD_KEY, *demographics.OUTPUTS
    )


def harmonize_education(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonize parental education as ISCED levels and years of schooling. Publishes the crosswalk as a side effect."""
    students_df = _read_with_identifiers(spark, folder, education.INPUTS)
    crosswalk_df = side_tables.publish_crosswalk(
        education.fit_crosswalk(
            education.decode_isced_levels(students_df), years="pared"
        ),
        f"{create_scratch_dir(spark, 'education')}/years_of_schooling",
    )
    harmonized_df = education.harmonize_education(
        students_df, read_table(spark, folder, "isced_years"), crosswalk_df
    )
    return harmonized_df.select(*RECORD_KEY, *education.OUTPUTS)


def audit_recodes(spark: SparkSession, folder: str) -> DataFrame:
    """Report how raw sex, home language, immigrant generation and parental education labels are recoded per cycle."""
    return recodes.audit_recodes(read_answers(spark, folder, recodes.INPUTS))


def split_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Split each coded item of the 2015-2022 cycles into either a valid response or a missing-value reason."""
    output_dir = create_scratch_dir(spark, "sentinels")
    side_tables.split_sentinels(
        read_table(spark, folder, "students_2015_2022"), output_dir
    )
    return side_tables.read_coded_items(spark, output_dir)


def check_student_uids(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Report null or duplicate student keys in the raw records. If `strict`, raise on any violation."""
    violations_df = checks.check_unique_key(
        _read_with_identifiers(spark, folder), "student_uid", ["cycle"], "row_id"
    )
    if strict:
        checks.expect_no_findings(
            violations_df, "Some raw records have no key of their own"
        )
    return violations_df


def check_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Report raw economy codes with no country code, no country name, or no name distinct from their country's."""
    return geography.check_geography(
        _read_with_geography(spark, folder, ["economy_iso"])
    )


def _load_manifest(spark: SparkSession, folder: str) -> Manifest:
    return Manifest.from_table(read_table(spark, folder, "cycle_aliases"))


def _read_with_geography(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    return geography.resolve_geography(
        read_answers(spark, folder, columns), read_table(spark, folder, "territories")
    )


def _read_with_identifiers(
    spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return identifiers.with_student_identifiers(
        read_answers(spark, folder, [*identifiers.INPUTS, *extra_columns]),
        read_table(spark, folder, "territories"),
        read_table(spark, folder, "subnations"),
    )
