"""Tests for the multilevel model against a full-covariance reference likelihood, using synthetic student data."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from crosswave import design
from crosswave.estimation.multilevel import VARIANCE_COLUMNS, fit_multilevel_model
from crosswave.queries import estimates
from tests.support import run_sql, to_pandas

SCORES = design.plausible_value_columns("math")


def make_synthetic_cycle(
    cycle: int, school_sizes: list[list[int]], std_devs: tuple[float, float, float]
) -> pd.DataFrame:
    """Generate a cycle from per-country school sizes and the country, school and student standard deviations."""
    rng = np.random.default_rng(cycle)
    country = np.repeat(np.arange(len(school_sizes)), list(map(sum, school_sizes)))
    school = np.repeat(
        np.arange(sum(map(len, school_sizes))), np.concatenate(school_sizes)
    )
    escs = rng.normal(size=school.max() + 1)[school] + rng.normal(size=len(school))
    random_effects = sum(
        rng.normal(0, std, len(school))[ids]
        for std, ids in zip(std_devs, (country, school))
    )
    scores = {
        name: rng.normal(500 + 20 * escs + random_effects, std_devs[2])
        for name in SCORES
    }
    keys = {
        "cycle": np.int32(cycle),
        "country_iso": country.astype(str),
        "school_uid": school.astype(str),
    }
    return pd.DataFrame({**keys, "escs": escs, **scores})


def grid_search_fit(pdf: pd.DataFrame, score_column: str) -> list[float]:
    """Return the intercept, slope, slope variance and three variance components from a coarse-to-fine grid search."""
    x = np.column_stack([np.ones(len(pdf)), pdf["escs"]])
    y = pdf[score_column].to_numpy()
    same_cluster_masks = [
        np.equal.outer(*[pdf[key].to_numpy()] * 2)
        for key in ("country_iso", "school_uid")
    ]

    def fit_gls(std_ratios: tuple) -> tuple[float, list[float]]:
        covariance = np.eye(len(y)) + np.tensordot(
            np.square(std_ratios), same_cluster_masks, 1
        )
        precision = np.linalg.inv(covariance)
        unscaled_beta_cov = np.linalg.inv(x.T @ precision @ x)
        beta = unscaled_beta_cov @ x.T @ precision @ y
        variance = (y - x @ beta) @ precision @ (y - x @ beta) / len(y)
        deviance = len(y) * np.log(variance) + np.linalg.slogdet(covariance)[1]
        return deviance, [
            *beta,
            *(variance * np.r_[unscaled_beta_cov[1, 1], np.square(std_ratios), 1]),
        ]

    best = (2.0, 2.0)
    for step in 0.5 ** np.arange(20):
        best = min(
            product(*(center + step * np.arange(-2, 3) for center in best)),
            key=lambda ratios: fit_gls(ratios)[0],
        )
    return fit_gls(best)[1]


def fit_model(spark, *cycles: pd.DataFrame, predictors=("escs",)) -> pd.DataFrame:
    wide_df = spark.createDataFrame(
        pa.Table.from_pandas(
            pd.concat(cycles).sample(frac=1, random_state=1), None, False
        )
    )
    return to_pandas(
        fit_multilevel_model(wide_df, "math", predictors), "cycle"
    ).set_index("cycle")


def test_estimates_match_full_likelihood_grid_search(spark):
    unbalanced_sizes = [[1, 2, 7, 2], [3, 3], [9], [1, 1, 4]]
    cycles = [
        make_synthetic_cycle(2000, unbalanced_sizes, (60, 40, 50)),
        make_synthetic_cycle(2003, unbalanced_sizes, (0, 0, 50)),
    ]
    cycles.append(make_synthetic_cycle(2006, [[4, 2, 6, 3]], (0, 80, 30)))
    result = fit_model(spark, *cycles)
    for pdf in cycles:
        fits = np.array(
            [grid_search_fit(pdf, score_column) for score_column in SCORES[:5]]
        )
        std_error = np.sqrt(fits[:, 2].mean() + 1.2 * fits[:, 1].var(ddof=1))
        actual = result.loc[
            pdf["cycle"][0], ["intercept", "escs", "escs_std_error", *VARIANCE_COLUMNS]
        ]
        np.testing.assert_allclose(
            actual,
            [*fits[:, :2].mean(axis=0), std_error, *fits[:, 3:].mean(axis=0)],
            1e-4,
            1e-3,
        )
    assert result.loc[2006, "country_variance"] == 0


def test_balanced_intercept_only_model_matches_closed_form(spark):
    pdf = make_synthetic_cycle(2018, [[50] * 20] * 10, (40, 30, 70))
    pdf[SCORES] = pdf[[SCORES[0]] * 10].to_numpy()
    y = pdf[SCORES[0]]
    school_mean, country_mean = (
        y.groupby(pdf[key]).transform("mean") for key in ("school_uid", "country_iso")
    )
    ms_within = ((y - school_mean) ** 2).sum() / (200 * 49)
    ms_school = ((school_mean - country_mean) ** 2).sum() / (10 * 19)
    ms_country = ((country_mean - y.mean()) ** 2).sum() / 10
    expected = [
        10_000,
        200,
        10,
        y.mean(),
        (ms_country - ms_school) / 1000,
        (ms_school - ms_within) / 50,
        ms_within,
    ]
    assert list(fit_model(spark, pdf, predictors=()).loc[2018]) == pytest.approx(
        expected, rel=1e-8
    )


def test_estimates_are_null_without_finite_unique_maximum(spark):
    school_sizes = [[3, 4], [5, 2]]
    std_devs = (50, 50, 50)
    too_few_students = make_synthetic_cycle(2000, [[1, 2], [1, 1]], std_devs)
    one_school_per_country = make_synthetic_cycle(2003, [[5], [5]], std_devs)
    constant_escs = make_synthetic_cycle(2006, school_sizes, std_devs).assign(escs=0.1)
    perfect_fit = make_synthetic_cycle(2009, school_sizes, std_devs).assign(
        pv3math=lambda pdf: 400 + 7 * pdf["escs"]
    )
    zero_residual_variance = make_synthetic_cycle(2012, school_sizes, (50, 50, 0))
    missing_scores = make_synthetic_cycle(2015, school_sizes, std_devs).assign(
        pv10math=np.nan
    )
    cycles = (
        too_few_students,
        one_school_per_country,
        constant_escs,
        perfect_fit,
        zero_residual_variance,
        missing_scores,
    )
    result = fit_model(spark, *cycles)
    assert list(result["students"]) == [5, 10, 14, 14, 14]
    assert result.loc[:, "intercept":].isna().all(axis=None)


def test_query_counts_only_students_with_escs_and_all_scores(spark, awkward):
    expected_counts = run_sql(
        awkward,
        f"""SELECT cycle, count(*) AS students, count(DISTINCT school_uid) AS schools,
                   count(DISTINCT country_iso) AS countries
            FROM assessments WHERE escs + {"+".join(SCORES[:5])} + IF(cycle < 2015, 0, {"+".join(SCORES)}) IS NOT NULL
            GROUP BY cycle ORDER BY cycle""",
    ).to_pandas()
    result = to_pandas(estimates.multilevel_score_model(spark, awkward), "cycle")
    pd.testing.assert_frame_equal(result[expected_counts.columns], expected_counts)
    assert (result["slope_std_error"] > 0).all() and (
        result["student_variance"] > 1000
    ).all()
