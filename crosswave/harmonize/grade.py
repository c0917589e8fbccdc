"""Derive each student's grade relative to the modal grade, and the track of their study programme."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.functions.recodes import switch_on_cycle, classify_text
from crosswave.operators.aggregates import group_mode
from crosswave.operators.joins import join_group_summary

INPUTS = ("grade",)

# Later cycles already report the grade relative to the country's modal grade.
ABSOLUTE_GRADE_CYCLES = (2000, 2003, 2006, 2009)

# Keywords that identify the general, technical, artistic and vocational secondary education tracks.
TRACK_KEYWORDS = {
    "ASO": ("general", "regular", "reg."),
    "TSO": ("technical", "techn."),
    "KSO": ("artistic", "art."),
    "BSO": ("vocational", "voc."),
}


def with_relative_grade(students: DataFrame) -> DataFrame:
    """Add `modal_grade` and the number of grades a student is ahead (`grade_lead`) or behind (`grade_lag`).

    Requires student identifiers: the mode is computed per cycle and country, with `student_uid` as the tiebreaker.
    """
    group_cols = ["cycle", "country"]
    absolute_grades = students.filter(F.col("cycle").isin(*ABSOLUTE_GRADE_CYCLES))
    modes = group_mode(
        absolute_grades,
        group_cols,
        "grade",
        [F.asc_nulls_last("student_uid"), "row_id"],
    )
    grade_lead = switch_on_cycle(
        {ABSOLUTE_GRADE_CYCLES: F.col("grade") - F.col("modal_grade")},
        default=F.col("grade"),
    )
    with_modes = join_group_summary(
        students, modes.withColumnRenamed("grade", "modal_grade"), group_cols
    )
    return with_modes.withColumn("grade_lead", grade_lead).withColumn(
        "grade_lag", grade_lag()
    )


def grade_lag() -> Column:
    """Return the negative of `grade_lead`. Subtracting from zero avoids the -0.0 that negation can produce."""
    return 0.0 - F.col("grade_lead")


def classify_programmes(students: DataFrame) -> DataFrame:
    """Add `track` by keyword matching on the free-text programme name `progn`. The last listed match takes precedence."""
    return students.withColumn("track", classify_text("progn", TRACK_KEYWORDS))
