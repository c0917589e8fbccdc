"""Joint Wald test for a small set of estimates computed across replicate weights and plausible values."""

import math
from typing import NamedTuple

import numpy as np

from crosswave import design
from crosswave.estimation.grams import SINGULAR
from crosswave.estimation.replicates import NEGLIGIBLE_VARIANCE


class WaldTest(NamedTuple):
    """F test result. `variance_increase` is the imputation variance relative to the sampling variance."""

    f_statistic: float | None = None
    denominator_df: float | None = None
    variance_increase: float | None = None
    p_value: float | None = None


def wald_test(fits: np.ndarray) -> WaldTest:
    """Test that all estimates are zero. `fits` is indexed by plausible value, weight (final weight first) and term.

    Uses the D1 statistic of Li, Raghunathan and Rubin (1991), which is stable with more terms than plausible values.
    It is adjusted for a covariance estimated from few replicates (Korn and Graubard, 1990), and the two degrees of
    freedom are combined harmonically, as Barnard and Rubin (1999) do for one estimate, so the p-value is approximate.
    Returns an empty result if a fit is missing, there is only one plausible value, or the sampling covariance is singular.
    """
    num_imputations, num_replicates, num_terms = fits[:, 1:].shape
    if num_imputations < 2 or num_terms > num_replicates or not np.isfinite(fits).all():
        return WaldTest()
    deviations = (fits[:, 1:] - fits[:, :1]).reshape(-1, num_terms) / (
        1 - design.FAY_FACTOR
    )
    sampling_cov = deviations.T @ deviations / len(deviations)
    if sampling_cov.diagonal().min() < NEGLIGIBLE_VARIANCE:
        return WaldTest()
    std_errors = np.sqrt(sampling_cov.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(
        sampling_cov / np.outer(std_errors, std_errors)
    )
    if eigenvalues[0] < SINGULAR:
        return WaldTest()

    # The inverse of an estimated covariance is biased upward, which would inflate the variance increase and the statistic.
    sampling_dof = num_replicates - num_terms + 1
    between_dof = num_terms * (num_imputations - 1)
    whitened = (
        (fits[:, 0] / std_errors)
        @ eigenvectors
        / np.sqrt(eigenvalues * num_replicates / sampling_dof)
    )
    variance_increase = float(
        (1 + 1 / num_imputations) * whitened.var(axis=0, ddof=1).mean()
    )
    statistic = float(np.square(whitened.mean(axis=0)).mean()) / (1 + variance_increase)
    if between_dof > 4:
        inverse_dof = variance_increase**2 / (
            4 * variance_increase**2
            + (between_dof - 4) * (variance_increase + 1 - 2 / between_dof) ** 2
        )
    else:
        inverse_dof = (
            2
            * variance_increase**2
            / (between_dof * (1 + 1 / num_terms) * (variance_increase + 1) ** 2)
        )
    dof = 1 / (1 / sampling_dof + inverse_dof)
    return WaldTest(
        statistic,
        dof,
        variance_increase,
        f_survival_function(statistic, num_terms, dof),
    )


def f_survival_function(
    statistic: float, numerator_dof: float, denominator_dof: float
) -> float:
    """Return the upper-tail probability of the F distribution at `statistic`."""
    x = denominator_dof / (denominator_dof + numerator_dof * statistic)
    return _incomplete_beta(x, denominator_dof / 2, numerator_dof / 2)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function by hypergeometric series, reflecting so that terms decrease."""
    if not 0 < x < 1:
        return x
    is_reflected = x > (a + 1) / (a + b + 2)
    if is_reflected:
        x, a, b = 1 - x, b, a
    total, term, n = 0.0, 1.0, 0
    while total + term > total:
        total = total + term
        term = term * x * (a + b + n) / (a + 1 + n)
        n = n + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    value = total / a * math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta)
    return 1 - value if is_reflected else value
