"""Imputation is stochastic, so these tests check invariants that hold for any draw, and accuracy on masked values."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from crosswave import design
from crosswave.imputation.categorical import impute_categorical
from crosswave.operators.reshape import pivot_plausible_values
from crosswave.queries import imputations
from crosswave.runtime import TASK_ROWS_SETTING
from tests.support import assert_imputed_within_group, to_pandas

LEVELS = ("low", "middle", "high")
RANKS = {
    **{
        label: rank
        for labels in (("a", "b", "stray"), LEVELS, design.ISCED_LEVELS)
        for rank, label in enumerate(labels)
    },
    **{label: label == design.NATIVE for label in design.GENERATIONS},
}


def encode_answers(answers: pd.Series) -> pd.Series:
    return answers.map(lambda answer: RANKS.get(answer, answer)).astype(float)


@pytest.fixture(scope="module")
def truth() -> pd.DataFrame:
    """Generate ground truth from one latent trait, with a hot key, a null key, and groups of one to three rows."""
    rng = np.random.default_rng(3)
    groups = (
        ["hot"] * 6000
        + [None] * 300
        + ["one", "two", "two", "three", "three", "three"]
        + ["blank"] * 5
    )
    latent_trait = rng.normal(size=len(groups))
    noisy_traits = latent_trait + 0.5 * rng.normal(size=(4, len(groups)))
    return pd.DataFrame(
        {
            "id": np.arange(len(groups)),
            "g": groups,
            "x": 500 + 100 * latent_trait,
            "number": noisy_traits[0],
            "flag": noisy_traits[1] > -0.5,
            "label": np.array(["a", "b", "stray"])[
                np.digitize(noisy_traits[2], [0, 1.2])
            ],
            "level": np.array(LEVELS)[np.digitize(noisy_traits[3], [-0.6, 0.4])],
        }
    )


def assert_recovers_true_values(
    truth: pd.DataFrame, before: pd.DataFrame, after: pd.DataFrame, target_col: str
) -> None:
    """Assert that imputed values match the masked values in mean and standard deviation, and correlate with them."""
    is_masked = before[target_col].isna() & (truth["g"] == "hot")
    true_values = encode_answers(truth[target_col][is_masked])
    imputed_values = encode_answers(after[target_col][is_masked])
    assert abs(imputed_values.mean() - true_values.mean()) < 0.1 * true_values.std()
    assert imputed_values.std() == pytest.approx(true_values.std(), rel=0.1)
    assert imputed_values.corr(true_values) > 0.38


def test_free_text_is_imputed_within_group(spark):
    df = spark.range(400).selectExpr(
        "id", "1 AS g", "id / 9 AS x", "IF(id % 4 = 0, NULL, string(id % 150)) AS y"
    )
    imputed_df = impute_categorical(df, ["g"], ["id"], "y", ["x"])
    assert_imputed_within_group(
        to_pandas(df, "id"), to_pandas(imputed_df, "id"), ["g"], "y"
    )


@pytest.mark.parametrize(
    "query",
    [
        imputations.impute_pmm,
        imputations.impute_binary,
        imputations.impute_nominal,
        imputations.impute_ordinal,
    ],
)
def test_imputation_preserves_correlation_with_socioeconomic_status(
    spark, sample_tables, query
):
    after = to_pandas(query(spark, str(sample_tables / "sf0.1")), "student_uid")
    before = pd.read_parquet(sample_tables / "sf0.1/assessments.parquet").sort_values(
        "student_uid", ignore_index=True
    )
    target_col = after.columns[-1]
    assert_imputed_within_group(before, after, design.PARTITION_KEYS, target_col)
    assert (
        after["was_filled"] == (before[target_col].isna() & after[target_col].notna())
    ).all()

    was_filled = after["was_filled"]
    values = encode_answers(after[target_col])
    status = before["highest_isei" if target_col == "escs" else "escs"]
    assert values[was_filled].corr(status) == pytest.approx(
        values[~was_filled].corr(status), rel=0.25
    )


def test_pmm_outperforms_random_donors_on_holdout(spark, sample_tables):
    holdout = to_pandas(
        imputations.imputation_holdout(spark, str(sample_tables / "sf0.1")),
        "student_uid",
    )
    groups = holdout.groupby(list(design.PARTITION_KEYS))
    assert (holdout["is_hidden"] == (groups.cumcount() % 5 == 4)).all()
    assert (holdout["filled_escs"].notna() == holdout["is_hidden"]).all()
    random_donor_mse = 2 * groups["true_escs"].transform("var").mean()
    assert (
        (holdout["filled_escs"] - holdout["true_escs"]) ** 2
    ).mean() < 0.6 * random_donor_mse


def test_separate_chains_impute_different_values_per_student(spark, sample_tables):
    result = to_pandas(
        imputations.impute_separate_chains(spark, str(sample_tables / "sf0.1"))
    )
    wide = pd.read_parquet(sample_tables / "sf0.1" / "assessments.parquet")
    imputed = result[
        result["student_uid"].isin(wide["student_uid"][wide["escs"].isna()])
    ].dropna(subset="escs")
    assert len(result) == wide["cycle"].map(design.num_plausible_values).sum()
    assert (imputed.groupby("student_uid")["escs"].nunique() > 1).mean() > 0.95
    assert imputed["escs"].corr(imputed["highest_isei"]) > 0.85 * wide["escs"].corr(
        wide["highest_isei"]
    )
