import numpy as np
import pandas as pd
import pytest

from crosswave.errors import SPARK_ERRORS
from crosswave.estimation.logit import fit_logit, fit_simple_logit
from crosswave.queries import imputations
from tests.support import collect_row_set


def test_convergence_error_includes_group_key(spark):
    df = spark.range(200).selectExpr(
        "id", "'North' AS g", "id / 9 AS x", "id + 30 * (id % 5) > 150 AS y"
    )
    with pytest.raises(SPARK_ERRORS, match=r"did not converge in the group \(North\)"):
        fit_logit(df, ["g"], ["id"], "y", ["x"], max_steps=2).collect()


def assert_maximizes_likelihood(
    x: np.ndarray, y: np.ndarray, intercept: float, slope: float
) -> None:
    design_matrix = np.column_stack([np.ones(len(x)), x])
    probs = np.exp(-np.logaddexp(0, -design_matrix @ [intercept, slope]))
    newton_step = np.linalg.solve(
        (design_matrix.T * probs * (1 - probs)) @ design_matrix,
        design_matrix.T @ (y - probs),
    )
    assert np.abs(newton_step).max() < 1e-7 * max(1, abs(intercept), abs(slope))


def test_language_logit_maximizes_likelihood_when_classes_overlap(spark, sample_tables):
    wide_pdf = pd.read_parquet(sample_tables / "sf0.01" / "assessments.parquet")
    groups = wide_pdf.rename(columns={"speaks_test_language_at_home": "y"}).groupby(
        ["cycle", "country", "region"]
    )
    fits = imputations.fit_language_logit(
        spark, str(sample_tables / "sf0.01")
    ).collect()
    assert len(fits) == len(groups)
    for fit in fits:
        group_pdf = groups.get_group(tuple(fit)[:3]).dropna(subset=["y", "escs"])
        x = group_pdf["escs"].to_numpy()
        y = group_pdf["y"].to_numpy(bool)
        has_overlap = (x[y][:, None] > x[~y]).any() and (x[y][:, None] < x[~y]).any()
        assert (fit.students, fit.has_fit) == (len(group_pdf), has_overlap)
        if has_overlap:
            assert_maximizes_likelihood(x, y, fit.intercept, fit.slope)
        else:
            assert (fit.intercept, fit.slope) == (None, None)


def test_quasi_separated_or_degenerate_groups_have_no_fit(spark):
    groups = {
        "touching": [(0.0, False), (1.0, False), (1.0, True), (2.0, True)],
        "constant": [(1.0, False), (1.0, True)],
        "one class": [(0.0, True), (1.0, True)],
        "nobody": [(None, True), (1.0, None)],
    }
    rows = [
        (name, n, x, y)
        for name, observations in groups.items()
        for n, (x, y) in enumerate(observations)
    ]
    fits_df = fit_simple_logit(
        spark.createDataFrame(rows, "g string, n int, x double, y boolean"),
        ["g"],
        ["n"],
        "y",
        "x",
    )
    assert collect_row_set(fits_df) == {
        (name, count, False, None, None) for name, count in zip(groups, (4, 2, 2, 0))
    }


def test_group_converges_when_each_block_is_separable(spark, pretend_large):
    x = np.linspace(-1, 1, 40)
    y = x > 0
    y[[18, 21]] = True, False
    pretend_large(task_rows=4)
    df = spark.createDataFrame(pd.DataFrame({"g": 1, "n": range(40), "x": x, "y": y}))
    fit = fit_simple_logit(df, ["g"], ["n"], "y", "x").first()
    assert_maximizes_likelihood(x, y, fit.intercept, fit.slope)


@pytest.mark.parametrize(
    "levels", [None, ["c", "b", "rare", "a"]], ids=["multinomial", "proportional odds"]
)
def test_splitting_group_does_not_change_fit(spark, pretend_large, levels):
    df = spark.range(3000).selectExpr(
        "id",
        "IF(id < 2700, 'hot', NULL) AS g",
        "IF(id % 13 = 0, NULL, hash(id) / 1e9) AS x",
        "nvl(x, 0) + hash(id, 1) / 1e9 AS latent",
        "CASE WHEN id = 5 THEN 'rare' WHEN latent > 1 THEN 'a' WHEN latent > 0 THEN 'b' ELSE 'c' END AS y",
    )

    def fit_coefficients() -> dict:
        fits_df = fit_logit(df, ["g"], ["id"], "y", ["x"], levels=levels, ridge=0.1)
        return {row.g: row.coefficients for row in fits_df.collect()}

    baseline = fit_coefficients()
    pretend_large(task_rows=500)
    assert fit_coefficients() == {
        group: pytest.approx(values, abs=1e-7) for group, values in baseline.items()
    }
