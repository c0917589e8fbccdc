"""Denormalize school, stratum and country data onto student rows, so analysts can query one flat table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.operators.joins import join_group_summary, join_by_key
from crosswave.operators.ranking import first_per_key
from crosswave.runtime import materialize

# Grouping keys for each level, from finest to coarsest. Each level is fully nested within the next.
NESTED_LEVELS = {
    "school": ("school_uid",),
    "stratum": ("stratum_uid",),
    "country": ("cycle", "country_iso"),
}


def get_latest_forms(schools: DataFrame) -> DataFrame:
    """Return each school's latest questionnaire. Null timestamps rank as oldest; ties go to the highest `form_id`."""
    latest_first = [F.desc_nulls_last("submitted_at"), F.desc("form_id")]
    return first_per_key(
        schools.dropna(subset=["school_uid"]), ["school_uid"], latest_first
    )


def denormalize_schools(
    students: DataFrame, schools: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the latest form of each student's school, or nulls if the school submitted no form."""
    return join_by_key(
        students,
        get_latest_forms(schools).select("school_uid", *columns),
        ["school_uid"],
    )


def attach_group_means(
    students: DataFrame,
    value_col: str,
    weight_col: str,
    levels: Mapping[str, Sequence[str]] = NESTED_LEVELS,
) -> DataFrame:
    """Add the weighted mean `{level}_{value_col}` for each nested level, and the student count at the finest level.

    Students are aggregated once, at the finest level. Coarser levels are rolled up from those sums and joined
    back to them, so the student table is joined only once, on a key more granular than country.
    """
    (finest_level, finest_key), *coarser_levels = levels.items()
    valid_weight = F.when(
        F.col(value_col).isNotNull() & (F.col(weight_col) > 0), F.col(weight_col)
    )
    sums = materialize(
        students.groupBy(*(name for key in levels.values() for name in key)).agg(
            F.count("*").alias(f"{finest_level}_students"),
            F.sum(valid_weight).alias("_weight"),
            F.sum(valid_weight * F.col(value_col)).alias("_total"),
        )
    )
    group_means = sums.withColumn(
        f"{finest_level}_{value_col}", F.try_divide("_total", "_weight")
    )
    for level, key in coarser_levels:
        mean = F.try_divide(F.sum("_total"), F.sum("_weight")).alias(
            f"{level}_{value_col}"
        )
        group_means = join_group_summary(group_means, sums.groupBy(*key).agg(mean), key)
    group_stats = group_means.select(
        *finest_key,
        f"{finest_level}_students",
        *(f"{level}_{value_col}" for level in levels),
    )
    return join_by_key(students, group_stats, finest_key)
