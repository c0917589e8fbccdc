"""Optional built-in stages that run after the core stages of a wide build. They also serve as custom stage examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave import design
from crosswave.harmonize import class_time
from crosswave.plans.provenance import Origin
from crosswave.plans.stages import Stage
from crosswave.reports.levels import attach_group_means

# Tolerance for floating-point error in a weighted mean.
TOLERANCE = 1e-9

CLASS_TIME_STAGE = Stage(
    "class time",
    {
        "known_minutes": Origin(
            "mmins",
            True,
            True,
            "Weekly math minutes as reported, or periods times their length",
        ),
        "class_learning_time_math": Origin(
            "mmins", True, False, "The same, with 2006 drawn within the answer's band"
        ),
    },
    process=lambda raw, harmonized: class_time.harmonize_class_time(raw),
    rules={"only banded answers are drawn": f"""IF(cycle = {class_time.BANDED_CYCLE},
            known_minutes IS NULL, known_minutes <=> class_learning_time_math)"""},
    answers=class_time.INPUTS,
)

SCHOOL_WEIGHT_STAGE = Stage(
    "school weight",
    {
        "w_school_base": Origin(
            "scweight",
            True,
            True,
            "School weight, which was delivered in 2000 and 2003 only",
        )
    },
    process=lambda raw, harmonized: raw.filter("cycle IN (2000, 2003)").select(
        "student_uid", "w_school_base"
    ),
    rules={"no weight is negative": "w_school_base >= 0"},
    numbers={"w_school_base": {2000: "wnrschbw", 2003: "scweight"}},
)


def _add_school_escs(raw: DataFrame, harmonized: DataFrame) -> DataFrame:
    return attach_group_means(
        harmonized,
        "escs",
        design.final_weight_column("literacy"),
        {"school": ["school_uid"]},
    )


def _find_out_of_range_schools(raw: DataFrame, harmonized: DataFrame) -> DataFrame:
    min_max_exprs = F.min("escs").alias("low"), F.max("escs").alias("high")
    school_ranges_df = harmonized.groupBy("school_uid", "school_escs").agg(
        *min_max_exprs
    )
    margin = TOLERANCE * (1 + F.abs("school_escs"))
    return school_ranges_df.filter(
        ~F.col("school_escs").between(F.col("low") - margin, F.col("high") + margin)
    )


SCHOOL_STATUS_STAGE = Stage(
    "school status",
    {
        "school_escs": Origin(
            "escs", False, False, "The school's mean status, under the literacy weights"
        )
    },
    process=_add_school_escs,
    verify=_find_out_of_range_schools,
    keeps_rows=True,
)

BUILTIN_STAGES = {
    stage.name.replace(" ", "_"): stage
    for stage in (CLASS_TIME_STAGE, SCHOOL_WEIGHT_STAGE, SCHOOL_STATUS_STAGE)
}
