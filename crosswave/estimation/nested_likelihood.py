"""Maximum likelihood for a normal model with nested country and school effects, from sums per school size class.

Given the ratios of the school and country variances to the student variance, generalized least squares yields the
coefficients and the student variance. Only the two ratios are therefore optimized, in nested one-dimensional searches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# The deviance can have several local minima, so its derivative is first evaluated on this grid, including the boundary.
VARIANCE_RATIO_GRID = np.r_[0, 2.0 ** np.arange(-30, 46)]
MAX_ROOT_STEPS = 100
ROOT_TOLERANCE = 1e-10
# A sum of squares below this fraction of its total is treated as rounding error.
EPSILON = 1e-12


@dataclass(frozen=True)
class SizeClasses:
    """Sufficient statistics for classes of schools with the same `size` and `country`.

    `schools` is the number of schools in each class. `means` holds each class's mean of school means, and `between`
    the scatter matrix of the school means around it. `within` is the pooled scatter matrix of all students around
    their school means. Each has one column per predictor, followed by the outcome.
    """

    country: np.ndarray
    size: np.ndarray
    schools: np.ndarray
    means: np.ndarray
    between: np.ndarray
    within: np.ndarray

    @property
    def grand_mean(self) -> np.ndarray:
        """The means over all students."""
        return np.average(self.means, axis=0, weights=self.size * self.schools)

    def has_maximum(self) -> bool:
        """Return whether the predictors are linearly independent and leave some residual variance within schools."""
        student_counts = self.size * self.schools
        deviations = self.means - self.grand_mean
        total = (
            self.within
            + np.tensordot(self.size, self.between, 1)
            + (deviations.T * student_counts) @ deviations
        )
        if not (total.diagonal() > EPSILON**2 * (student_counts @ self.means**2)).all():
            return False
        scale = np.outer(np.sqrt(total.diagonal()), np.sqrt(total.diagonal()))
        within = self.within / scale
        explained = (
            within[-1, :-1]
            @ np.linalg.pinv(within[:-1, :-1], EPSILON)
            @ within[:-1, -1]
        )
        min_eigenvalue = np.linalg.eigvalsh((total / scale)[:-1, :-1]).min(initial=1)
        return min(min_eigenvalue, within[-1, -1] - explained) > EPSILON

    def maximize(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Estimate the coefficients, their sampling variances, and the country, school and student variances."""

        def profile_deviance(school_ratios: np.ndarray) -> np.ndarray:
            return np.transpose(
                [
                    _ConditionalLikelihood(self, ratio).deviance_and_slope()
                    for ratio in school_ratios
                ]
            )

        likelihood = _ConditionalLikelihood(
            self, _find_minimizing_ratio(profile_deviance)
        )
        country_ratio, fit = likelihood.best_fit()
        student_variance = fit.squares / likelihood.students
        back_transform = np.eye(len(self.grand_mean))
        back_transform[0, 1:] = -self.grand_mean[:-1]
        coefficients = back_transform @ -fit.contrast[:-1]
        coefficients[0] += self.grand_mean[-1]
        covariance = (
            student_variance
            * back_transform
            @ np.linalg.inv(fit.products[:-1, :-1])
            @ back_transform.T
        )
        return (
            coefficients,
            covariance.diagonal().copy(),
            student_variance * np.array([country_ratio, likelihood.ratio, 1]),
        )


class _LeastSquaresFit(NamedTuple):
    """Least squares fit at given variance ratios. `contrast` maps the constant, predictors and outcome to the residual."""

    deviance: np.ndarray
    slope: np.ndarray
    products: np.ndarray
    contrast: np.ndarray
    squares: np.ndarray


class _ConditionalLikelihood:
    """The likelihood at a fixed school ratio, with each country summarized by its `weight` and weighted mean `centre`."""

    def __init__(self, classes: SizeClasses, ratio: float):
        self.classes = classes
        self.ratio = ratio
        self.students = classes.size @ classes.schools
        self.precision = classes.size / (1 + ratio * classes.size)
        weights = classes.schools * self.precision
        means = np.column_stack(
            [np.ones(len(weights)), classes.means - classes.grand_mean]
        )
        country_sums = np.column_stack(
            [np.bincount(classes.country, weights * column) for column in means.T]
        )
        self.weight = country_sums[:, 0]
        self.centre = country_sums / country_sums[:, :1]
        self.offsets = means - self.centre[classes.country]
        self.inside = (self.offsets.T * weights) @ self.offsets
        self.inside[1:, 1:] += classes.within + np.tensordot(
            self.precision, classes.between, 1
        )

    def fits(self, country_ratios: np.ndarray) -> _LeastSquaresFit:
        """Return one fit per country ratio, including the derivative of the deviance with respect to that ratio."""
        scaled_weights = np.outer(country_ratios, self.weight)
        precision = self.weight / (1 + scaled_weights)
        cross_products = (
            self.inside + (self.centre.T * precision[:, None]) @ self.centre
        )
        coefficients = np.linalg.solve(
            cross_products[:, :-1, :-1], cross_products[:, :-1, -1:]
        )[..., 0]
        contrast = np.column_stack([-coefficients, np.ones(len(coefficients))])
        residuals = contrast @ self.centre.T
        rss = (contrast @ self.inside * contrast).sum(axis=1) + (
            precision * residuals**2
        ).sum(axis=1)
        slope = precision.sum(axis=1) - self.students / rss * (
            (precision * residuals) ** 2
        ).sum(axis=1)
        return _LeastSquaresFit(
            self.students * np.log(rss) + np.log1p(scaled_weights).sum(axis=1),
            slope,
            cross_products,
            contrast,
            rss,
        )

    def best_fit(self) -> tuple[float, _LeastSquaresFit]:
        """Return the country ratio that minimizes the deviance, and the corresponding fit."""
        country_ratio = _find_minimizing_ratio(lambda ratios: self.fits(ratios)[:2])
        return country_ratio, _LeastSquaresFit(
            *(field[0] for field in self.fits(np.array([country_ratio])))
        )

    def deviance_and_slope(self) -> tuple[float, float]:
        """Return the deviance (up to a constant) at the optimal country ratio, and its derivative in the school ratio."""
        classes, (country_ratio, fit) = self.classes, self.best_fit()
        residual_factor = (1 / (1 + country_ratio * self.weight))[classes.country]
        residuals = (
            self.offsets @ fit.contrast
            + residual_factor * (self.centre @ fit.contrast)[classes.country]
        )
        class_rss = (
            classes.schools * residuals**2
            + classes.between @ fit.contrast[1:] @ fit.contrast[1:]
        )
        log_det_slope = classes.schools @ (
            self.precision - country_ratio * residual_factor * self.precision**2
        )
        slope = log_det_slope - self.students / fit.squares * (
            self.precision**2 @ class_rss
        )
        return (
            fit.deviance + classes.schools @ np.log1p(self.ratio * classes.size),
            slope,
        )


def _find_minimizing_ratio(objective: Callable[[np.ndarray], np.ndarray]) -> float:
    """Return the ratio that minimizes `objective`, which maps an array of ratios to its values and derivatives."""
    slopes = objective(VARIANCE_RATIO_GRID)[1]
    candidates = [0.0]
    for index in np.flatnonzero((slopes[:-1] < 0) & (slopes[1:] >= 0)):
        # Illinois method: secant steps that keep the root bracketed.
        (previous, current), (previous_slope, current_slope) = (
            VARIANCE_RATIO_GRID[index : index + 2],
            slopes[index : index + 2],
        )
        for _ in range(MAX_ROOT_STEPS):
            if (
                current_slope == 0
                or abs(current - previous) <= ROOT_TOLERANCE * current
            ):
                break
            trial = (previous * current_slope - current * previous_slope) / (
                current_slope - previous_slope
            )
            trial_slope = objective(np.array([trial]))[1][0]
            previous, previous_slope = (
                (current, current_slope)
                if trial_slope * current_slope < 0
                else (previous, previous_slope / 2)
            )
            current, current_slope = trial, trial_slope
        candidates.append(current)
    return candidates[np.argmin(objective(np.array(candidates))[0])]
