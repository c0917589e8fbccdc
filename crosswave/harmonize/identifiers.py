"""Build globally unique keys from raw IDs, which are only unique within an economy or a stratum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.functions.ids import clean_id, build_hierarchical_keys
from crosswave.functions.recodes import switch_on_cycle
from crosswave.harmonize import geography

ID_INPUTS = ("economy_id", "stratum_id", "stratum", "school_oid", "student_oid")
INPUTS = (*geography.INPUTS, *ID_INPUTS)

# Each key appends one column to the previous key, with the cycle as the root.
UID_PARTS = {
    "country_uid": "country_iso",
    "economy_uid": "economy_iso",
    "region_uid": "region_iso",
    "stratum_uid": "stratum_id",
    "school_uid": "school_id",
    "student_uid": "student_id",
}


def normalize_ids(students: DataFrame) -> DataFrame:
    """Strip the economy prefixes that some cycles add to stratum, school and student IDs, and zero-pad the rest.

    The raw IDs are preserved in `school_oid` and `student_oid`. A missing stratum label is derived from the
    numeric economy code and the school ID prefix, which encodes the stratum in the first cycle.
    """
    return students.withColumns(
        {
            "stratum_id": switch_on_cycle(
                {
                    2000: clean_id("stratum_id", pad=True),
                    (2003, 2006, 2009): clean_id("stratum_id", tail=4, pad=True),
                },
                default=clean_id("stratum_id", digits=True, tail=4, pad=True),
            ),
            "school_id": switch_on_cycle(
                {
                    2000: clean_id("school_oid", tail=3, pad=True),
                    (2003, 2006, 2009): F.col("school_oid"),
                    2012: clean_id("school_oid", tail=5),
                },
                default=clean_id("school_oid", tail=4, pad=True),
            ),
            "student_id": switch_on_cycle(
                {(2015, 2018, 2022): clean_id("student_oid", tail=5)},
                F.col("student_oid"),
            ),
            "stratum": F.expr(
                "coalesce(stratum, concat(economy_id, ': ', left(school_oid, 2)))"
            ),
        }
    )


def with_hierarchical_uids(students: DataFrame) -> DataFrame:
    """Add the six hierarchical keys, such as `2015/XDR/XDR/XDR-C/00012/00123/04567` for a student."""
    return students.withColumns(build_hierarchical_keys(F.col("cycle"), UID_PARTS))


def with_student_identifiers(
    students: DataFrame, territories: DataFrame, subnations: DataFrame
) -> DataFrame:
    """Add geography, regions, normalized IDs and hierarchical keys."""
    with_regions = geography.harmonize_regions(
        geography.resolve_geography(students, territories), subnations
    )
    return with_hierarchical_uids(normalize_ids(with_regions))
