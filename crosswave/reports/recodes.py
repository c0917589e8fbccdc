"""Audit how raw responses map to harmonized values, to detect labels that changed between cycles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswave.harmonize import demographics, education
from crosswave.operators.joins import join_group_summary
from crosswave.operators.reshape import unpivot_rows
from crosswave.runtime import materialize

INPUTS = (*demographics.INPUTS, "misced", "fisced")

# Source expression for each audited variable. The first cycle derives immigrant generation from three responses.
RECODE_SOURCES = {
    "sex": "raw_sex",
    "speaks_test_language_at_home": "home_language",
    "immigrant_generation": "IF(cycle > 2000, immig, NULL)",
    "mothers_isced": "misced",
    "fathers_isced": "fisced",
}


def audit_recodes(records: DataFrame) -> DataFrame:
    """Return the `harmonized_value`, `students` count and `share` per cycle, `variable` and non-null `raw_value`.

    A null harmonized value means the response is lost in recoding. `first_cycle` is the earliest cycle containing
    the raw value, and `meaning_varies` flags raw values that map to a different value in another cycle.
    """
    recoded = education.decode_isced_levels(
        demographics.harmonize_demographics(records.withColumn("raw_sex", F.col("sex")))
    )
    unpivot_exprs = {
        name: {"raw_value": raw_expr, "harmonized_value": f"string({name})"}
        for name, raw_expr in RECODE_SOURCES.items()
    }
    responses = unpivot_rows(recoded, ["cycle"], "variable", unpivot_exprs).dropna(
        subset=["raw_value"]
    )
    counts = materialize(
        responses.groupBy(*responses.columns).agg(F.count("*").alias("students"))
    )
    totals = counts.groupBy("cycle", "variable").agg(F.sum("students").alias("answers"))
    raw_value_window = Window.partitionBy("variable", "raw_value")
    harmonized_struct = F.struct("harmonized_value")
    return join_group_summary(counts, totals, ["cycle", "variable"]).select(
        *counts.columns,
        (F.col("students") / F.col("answers")).alias("share"),
        F.min("cycle").over(raw_value_window).alias("first_cycle"),
        (
            F.min(harmonized_struct).over(raw_value_window)
            != F.max(harmonized_struct).over(raw_value_window)
        ).alias("meaning_varies"),
    )
