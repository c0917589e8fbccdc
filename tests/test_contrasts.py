"""Check contrasts by factor level and joint tests against reference fits and known distributions, on synthetic data."""

import math
from dataclasses import replace

import numpy as np
import pytest
from crosswave.estimation.wald import WaldTest, f_survival_function, wald_test
from crosswave.queries import estimates
from tests.support import to_pandas
from tests.test_factor_models import RESULT_COLUMNS, make_synthetic_students


def make_tracked_students():
    """Generate students with a steeper ESCS slope in one track and three age bands that have no effect on scores."""
    students = make_synthetic_students(600)
    score_cols = [name for name in students if name.startswith("pv")]
    students[score_cols] = students[score_cols].add(
        150 * students["escs"] * (students["track"] == "b"), axis=0
    )
    return students.assign(band=np.digitize(students["age"], [15.9, 16.1]))


def simulate_fits(rng: np.random.Generator, draws: int, terms: int) -> np.ndarray:
    """Simulate correlated estimates under the null hypothesis; plausible values add about a third to the variance."""
    final_estimates = (
        rng.normal(size=terms)
        + 0.5 * rng.normal(size=terms)
        + 0.5 * rng.normal(size=(draws, 1, terms))
    )
    replicate_estimates = final_estimates + 0.5 * rng.normal(size=(80, terms))
    return np.concatenate([final_estimates, replicate_estimates], axis=1) @ np.tri(
        terms
    )


def test_rank_deficient_groups_are_retained_with_null_statistics(spark, awkward):
    gaps = to_pandas(estimates.gaps_by_cycle(spark, awkward), "country", "cycle")
    joint_tests = to_pandas(
        estimates.joint_effect_tests(spark, awkward), "country"
    ).query("effect == 'escs'")
    first_cycle = gaps.query("term == 'escs'").drop_duplicates("country")
    assert list(joint_tests["country"]) == list(
        first_cycle["country"]
    ) and 0 < joint_tests["p_value"].count() < len(joint_tests)
    np.testing.assert_allclose(
        joint_tests["f_statistic"],
        (first_cycle["estimate"] / first_cycle["std_error"]) ** 2,
        rtol=1e-6,
    )


def test_wald_statistic_matches_matrix_formula():
    fits = simulate_fits(np.random.default_rng(1), draws=5, terms=3)
    deviations = fits[:, 1:] - fits[:, :1]
    mean = fits[:, 0].mean(axis=0)
    precision = (
        np.linalg.inv(
            np.mean([deviation.T @ deviation / 20 for deviation in deviations], axis=0)
        )
        * 78
        / 80
    )
    variance_increase = 1.2 * np.trace(np.cov(fits[:, 0].T) @ precision) / 3
    statistic = mean @ precision @ mean / (3 * (1 + variance_increase))
    dof = 1 / (1 / 78 + 1 / (4 + 8 * (1 + (1 - 2 / 12) / variance_increase) ** 2))
    assert wald_test(fits)[:3] == pytest.approx((statistic, dof, variance_increase))


@pytest.mark.parametrize(("draws", "terms"), [(5, 1), (5, 7), (10, 20)])
def test_type_i_error_rate_is_near_five_percent(draws, terms):
    rng = np.random.default_rng(2)
    rejected = [
        wald_test(simulate_fits(rng, draws, terms)).p_value < 0.05 for _ in range(3000)
    ]
    assert 0.035 < np.mean(rejected) < 0.065


def test_wald_test_is_undefined_for_missing_constant_or_collinear_estimates():
    fits = simulate_fits(np.random.default_rng(3), draws=5, terms=2)
    for degenerate_fits in (
        fits[:1],
        fits * [1, np.nan],
        fits * [1, 0] + 7,
        fits[..., [0, 1, 0]],
    ):
        assert wald_test(degenerate_fits) == WaldTest()


@pytest.mark.parametrize("statistic", [0, 1e-4, 0.7, 3, 40, 1e5])
def test_f_survival_function_matches_closed_forms(statistic):
    assert f_survival_function(statistic, 2, 37.5) == pytest.approx(
        (1 + statistic / 18.75) ** -18.75, rel=1e-9, abs=0
    )
    assert f_survival_function(statistic, 1, 1) == pytest.approx(
        1 - 2 / math.pi * math.atan(math.sqrt(statistic))
    )
    assert f_survival_function(statistic, 9, 2) == pytest.approx(
        1 - (9 * statistic / (9 * statistic + 2)) ** 4.5
    )
