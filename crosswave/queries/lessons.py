"""Queries for weekly math class time, in minutes."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.harmonize import class_time, class_time_model
from crosswave.harmonize.class_time import BANDED_CYCLE, DONOR_CYCLE
from crosswave.operators.aggregates import bin_shares, summarize_numeric
from crosswave.operators.quantiles import empirical_distribution
from crosswave.runtime import materialize
from crosswave.sources.deliveries import read_answers


def class_minutes_ecdf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the empirical CDF of class minutes reported in 2003, per economy and band."""
    donors = class_time.select_donors(
        read_answers(spark, folder, class_time.INPUTS, [DONOR_CYCLE])
    )
    distribution = empirical_distribution(donors, class_time.DONOR_POOL_KEYS, "mmins")
    return distribution.withColumnsRenamed({"economy_iso": "cnt", "rows": "students"})


def class_minutes_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute student counts and shares in fixed bins of class minutes, for each cycle that collected minutes."""
    students = read_answers(spark, folder, ["mmins"], class_time.MINUTE_CYCLES)
    return bin_shares(
        students, ["cycle"], "mmins", class_time.COMPARISON_BREAKS
    ).withColumnRenamed("rows", "students")


def draw_class_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Impute class minutes for each 2006 student by sampling from 2003 donors in the same economy and band."""
    students = read_answers(
        spark, folder, class_time.INPUTS, [DONOR_CYCLE, BANDED_CYCLE]
    )
    imputed = class_time.impute_class_minutes(students)
    return imputed.selectExpr(
        "row_id", "economy_iso AS cnt", "band", "donors", "minutes"
    )


def harmonize_class_time(spark: SparkSession, folder: str) -> DataFrame:
    """Derive weekly minutes for all cycles from reported minutes, minutes imputed from bands, and class periods."""
    return class_time.harmonize_class_time(
        read_answers(spark, folder, class_time.INPUTS)
    )


def predict_class_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict 2006 class minutes from band and background variables with a random forest trained on 2003 and 2009."""
    students = read_answers(
        spark,
        folder,
        class_time_model.INPUTS,
        [*class_time_model.TRAINING_CYCLES, BANDED_CYCLE],
    )
    predictions = class_time_model.predict_class_minutes(students)
    return predictions.selectExpr("row_id", "economy_iso AS cnt", "band", "minutes")


def class_minutes_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the bias, error and spread of three band-to-minutes imputation methods on a 2003/2009 holdout set."""
    students = read_answers(
        spark, folder, class_time_model.INPUTS, class_time_model.TRAINING_CYCLES
    )
    return class_time_model.compare_on_holdout(students)


def class_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics of harmonized minutes per cycle, to detect discontinuities where `basis` changes."""
    harmonized = materialize(
        harmonize_class_time(spark, folder).select(
            "cycle", "basis", "class_learning_time_math"
        )
    )
    return summarize_numeric(
        harmonized, ["cycle", "basis"], ["class_learning_time_math"]
    ).drop("variable")
