import numpy as np
import pandas as pd
import pytest

from crosswave.harmonize import class_time, class_time_model
from crosswave.queries import lessons
from crosswave.runtime import TASK_ROWS_SETTING
from crosswave.sources.deliveries import read_answers
from tests.support import to_pandas

ANSWER_CODES = {
    "No lessons": 1,
    "Under 2 hours": 2,
    "2 to 4 hours": 3,
    "Over 4 hours": 4,
}


def bin_minutes(minutes: pd.Series) -> pd.Series:
    return pd.cut(
        minutes, [-np.inf, 30, 59, 119, 239, np.inf], labels=[1, 0, 2, 3, 4]
    ).astype(float)


def test_imputation_uses_donors_from_same_economy_and_band(spark, awkward):
    raw = pd.read_parquet(f"{awkward}/students_2003_2012.parquet").set_index("row_id")
    donors = raw[raw["cycle"] == 2003]
    imputed_rows = lessons.draw_class_minutes(spark, awkward).collect()
    assert sorted(row.row_id for row in imputed_rows) == sorted(
        raw.index[raw["cycle"] == 2006]
    )
    for row in imputed_rows:
        donor_pool = donors["mmins"][
            (donors["cnt"] == row.cnt) & (bin_minutes(donors["mmins"]) == row.band)
        ]
        assert (row.band, row.donors) == (
            ANSWER_CODES.get(raw["st31q04"][row.row_id]),
            len(donor_pool),
        )
        assert (
            row.minutes is None
            if donor_pool.empty
            else donor_pool.min() <= row.minutes <= donor_pool.max()
        )


def test_imputed_minutes_follow_donor_distribution(spark):
    students_df = spark.range(6000).selectExpr(
        "id AS row_id",
        "IF(id < 3000, 2003, 2006) AS cycle",
        "'A' AS economy_iso",
        "240 + pow(id % 30, 2) AS mmins",
        "'Over 4 hours' AS math_time_answer",
    )
    imputed = to_pandas(class_time.impute_class_minutes(students_df), "row_id")
    rerun = to_pandas(
        class_time.impute_class_minutes(students_df.repartition(3)), "row_id"
    )
    assert imputed["minutes"].tolist() == rerun["minutes"].tolist()
    for minutes in (250, 400, 900):
        assert (imputed["minutes"] <= minutes).mean() == pytest.approx(
            (imputed["mmins"] <= minutes).mean(), abs=0.04
        )


def test_harmonized_class_time_uses_cycle_specific_source_columns(spark, awkward):
    harmonized = to_pandas(
        lessons.harmonize_class_time(spark, awkward), "cycle", "row_id"
    )
    tables = (
        pd.read_parquet(f"{awkward}/students_{years}.parquet")
        for years in ("2000", "2003_2012", "2015_2022")
    )
    raw = pd.concat(table.filter(regex="cycle|row_id|mmins|period") for table in tables)
    raw = raw.sort_values(["cycle", "row_id"])
    periods = raw["math_periods"].mask(raw["math_periods"].isin(range(95, 100)))
    period_minutes = raw["period_minutes"].mask(
        raw["period_minutes"].isin(range(995, 1000))
    )
    expected = np.select(
        [raw["cycle"] >= 2015, raw["cycle"] != 2006],
        [periods * period_minutes, raw["mmins"]],
        np.nan,
    )
    np.testing.assert_array_equal(harmonized["known_minutes"], expected)

    expected[raw["cycle"] == 2006] = to_pandas(
        lessons.draw_class_minutes(spark, awkward), "row_id"
    )["minutes"]
    np.testing.assert_array_equal(harmonized["class_learning_time_math"], expected)
    assert harmonized.groupby("basis")["cycle"].min().to_dict() == {
        "reported": 2000,
        "drawn": 2006,
        "periods": 2015,
    }


def test_random_forest_outperforms_band_means_on_holdout(spark):
    students_df = spark.range(8000).selectExpr(
        "id",
        "id AS row_id",
        "2003 AS cycle",
        "string(id % 7) AS economy_iso",
        "15.5D AS age",
        "9D AS grade",
        "nullif('Male', IF(id % 9 = 0, 'Male', '')) AS sex",
        "IF(id % 11 = 0, NULL, hash(id) / 2e9) AS escs",
        "double(NULL) AS hisei",
        "IF(id % 3 = 0, 'Voc. school', NULL) AS progn",
        "double(IF(id % 2 = 0, 150, 300) + 8 * (id % 7) + 15 * nvl(escs, 0) - IF(id % 3 = 0, 12, 0)) AS mmins",
    )
    labeled_df = class_time_model.select_training_students(students_df)
    model = class_time_model.train_minutes_model(labeled_df.where("id % 5 > 0"))
    holdout = to_pandas(model.predict(labeled_df.where("id % 5 = 0")))
    mse = ((holdout["minutes"] - holdout["mmins"]) ** 2).mean()
    assert mse < 0.2 * holdout.groupby("band")["mmins"].var().mean()


def test_predictions_stay_in_reported_band_and_are_invariant_to_row_order_and_task_size(
    spark, awkward, settings
):
    predicted = to_pandas(lessons.predict_class_minutes(spark, awkward), "row_id")
    assert predicted["row_id"].is_unique
    np.testing.assert_array_equal(bin_minutes(predicted["minutes"]), predicted["band"])
    settings({TASK_ROWS_SETTING: 5})
    shuffled_df = (
        read_answers(spark, awkward, class_time_model.INPUTS)
        .repartition(3, "age")
        .sortWithinPartitions("escs")
    )
    rerun = to_pandas(class_time_model.predict_class_minutes(shuffled_df), "row_id")
    np.testing.assert_allclose(rerun["minutes"], predicted["minutes"], rtol=1e-12)


def test_donor_draws_preserve_variance_and_random_forest_has_lower_rmse_on_holdout(
    spark, sample_tables
):
    metrics = to_pandas(
        lessons.class_minutes_holdout(spark, str(sample_tables / "sf0.1")).where(
            "band = 3"
        )
    )
    draw_metrics, forest_metrics = (
        metrics.set_index("method").loc[method] for method in ("draw", "forest")
    )
    assert draw_metrics["sd"] == pytest.approx(draw_metrics["true_sd"], rel=0.15)
    assert forest_metrics["rmse"] < draw_metrics["rmse"]
    assert (metrics["bias"].abs() < 0.15 * metrics["true_sd"]).all()


def test_summary_matches_pandas_describe(spark, awkward):
    harmonized = to_pandas(lessons.harmonize_class_time(spark, awkward))
    summary = to_pandas(lessons.class_time_summary(spark, awkward), "cycle")
    expected = harmonized.groupby("cycle")["class_learning_time_math"].describe()
    np.testing.assert_allclose(
        summary[["non_null", "mean", "sd", "minimum", "q1", "q2", "q3", "maximum"]],
        expected,
    )
