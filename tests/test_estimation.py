import numpy as np
import pandas as pd
import pytest

from crosswave import design
from crosswave.estimation import analyses, calibration, replicates
from crosswave.queries import estimates
from crosswave.sources.tables import read_table
from tests.support import assert_same_rows, collect_row_set, to_pandas


def pooled_least_squares(
    design_matrices: list[np.ndarray], scores: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each term's estimate, sampling variance and imputation variance from one fit per plausible value and weight."""
    fits = np.full(
        (len(design_matrices), weights.shape[1], design_matrices[0].shape[1]), np.nan
    )
    for i, x in enumerate(design_matrices):
        for replicate, sqrt_weights in enumerate(np.sqrt(np.nan_to_num(weights.T))):
            solution, _, rank, _ = np.linalg.lstsq(
                x * sqrt_weights[:, None], scores[:, i] * sqrt_weights, rcond=1e-9
            )
            if rank == x.shape[1]:
                fits[i, replicate] = solution
    sampling_variance = (((fits[:, 1:] - fits[:, :1]) ** 2).sum(axis=1) / 20).mean(
        axis=0
    )
    return np.column_stack(
        [
            fits[:, 0].mean(axis=0),
            sampling_variance,
            (1 + 1 / len(fits)) * fits[:, 0].var(axis=0, ddof=1),
        ]
    )


def test_multiple_regression_matches_reference_fits(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    wide = pd.read_parquet(f"{data_dir}/assessments.parquet")
    terms = pd.DataFrame(
        {
            "intercept": 1.0,
            "escs": wide["escs"],
            "female": wide["sex"].map({"Female": 1.0, "Male": 0.0}),
            "test_language": wide["speaks_test_language_at_home"].astype(float),
        }
    )
    actual = (
        to_pandas(estimates.multiple_regression(spark, data_dir))
        .set_index(["cycle", "country", "term"])
        .sort_index()
    )
    num_groups = 0
    for (cycle, country), group in wide[terms.notna().all(axis=1)].groupby(
        ["cycle", "country"]
    ):
        score_cols = design.plausible_value_columns("literacy")[
            : design.num_plausible_values(cycle)
        ]
        complete_cases = group[group["w_literacy_student_final"] > 0].dropna(
            subset=score_cols
        )
        if not complete_cases.empty:
            num_groups += 1
            design_matrices = [terms.loc[complete_cases.index].to_numpy()] * len(
                score_cols
            )
            weights = complete_cases[design.all_weight_columns("literacy")].to_numpy()
            rows = actual.loc[cycle, country].loc[terms.columns]
            assert (rows["students"] == len(complete_cases)).all()
            expected = pooled_least_squares(
                design_matrices, complete_cases[score_cols].to_numpy(), weights
            )
            np.testing.assert_allclose(
                rows[list(replicates.ESTIMATE_COLUMNS[:3])], expected, 1e-6, 1e-8
            )
    assert len(actual) == 4 * num_groups
    assert actual["estimate"].isna().any() and actual["std_error"].notna().any()


def test_regression_is_numerically_stable_with_large_predictor_offset(spark, awkward):
    wide_df = read_table(spark, awkward, "assessments")
    baseline_df, shifted_df = (
        analyses.regression_intervals(
            wide_df, "math", {"x": f"rint(escs * 64) + {shift}"}
        ).where("term = 'x'")
        for shift in (0, 1e9)
    )
    assert_same_rows(shifted_df, baseline_df)


def test_predictors_may_differ_between_plausible_values(spark, awkward):
    wide_df = read_table(spark, awkward, "assessments").where(
        "cycle = 2012 AND country = 'Dravenne'"
    )
    long_df = wide_df.selectExpr(
        "student_uid", "explode(sequence(1, 5)) AS i"
    ).selectExpr(
        "*",
        "hash(student_uid, i) / 1e9 AS x",
        "hash(i, student_uid) / 1e8 + 30 * x AS math",
    )
    actual = to_pandas(
        analyses.imputed_regression(long_df, wide_df, "math", ["x"]), "term"
    )

    students = to_pandas(wide_df.where("w_math_student_final > 0")).set_index(
        "student_uid"
    )
    values = (
        to_pandas(long_df).pivot(index="student_uid", columns="i").loc[students.index]
    )
    design_matrices = [
        np.column_stack([np.ones(len(values)), values["x"][i]]) for i in range(1, 6)
    ]
    expected = pooled_least_squares(
        design_matrices,
        values["math"].to_numpy(),
        students[design.all_weight_columns("math")].to_numpy(),
    )
    np.testing.assert_allclose(
        actual[list(replicates.ESTIMATE_COLUMNS[:3])], expected, 1e-8
    )


def test_pooled_variance_matches_hand_computed_values(spark):
    fits = [
        ("whole", i, r, final_estimate + (r > 0))
        for i, final_estimate in enumerate([10.0, 12.0], 1)
        for r in range(81)
    ]
    fits += [
        ("gap", i, r, None if (i, r) == (2, 80) else value) for _, i, r, value in fits
    ]
    pooled_df = replicates.pool_variance(
        spark.createDataFrame(fits, ["g", "i", "replicate", "b"]), ["g"], "b"
    )
    assert collect_row_set(pooled_df) == {
        ("whole", 11.0, 4.0, 3.0, 7**0.5),
        ("gap", 11.0, None, 3.0, None),
    }


def test_approximate_percentiles_are_within_rank_error_bound(spark, sample_tables):
    wide = pd.read_parquet(sample_tables / "sf0.01" / "assessments.parquet")
    actual = estimates.approx_score_quantiles(
        spark, str(sample_tables / "sf0.01")
    ).collect()
    assert len(actual) == 8 * 3 * 3
    for row in actual:
        score_cols = design.plausible_value_columns(row.domain)[
            : design.num_plausible_values(row.cycle)
        ]
        scores = (
            wide.loc[wide["cycle"] == row.cycle, score_cols].melt()["value"].dropna()
        )
        assert row.scores == len(scores)
        assert (scores < row.score).sum() <= (row.percent / 100 + 0.001) * len(
            scores
        ) + 1
        assert (scores <= row.score).sum() >= (row.percent / 100 - 0.001) * len(
            scores
        ) - 1


def collect_calibrations(spark, escs_pairs: list[tuple]) -> dict:
    pairs_df = spark.createDataFrame(
        escs_pairs, "escs_prev double, escs_curr double"
    ).selectExpr("*", "5 AS nth_cycle", "0.1D AS hisei_prev", "escs_curr AS hisei_curr")
    return {
        (row.measure, row.scope): tuple(row)[2:]
        for row in calibration.calibrate_releases(pairs_df).collect()
    }


def test_calibration_matches_hand_computed_values(spark):
    actual = collect_calibrations(
        spark, [(1.0, 2.0), (2.0, 3.0), (3.0, 5.0), (4.0, 6.0), (5.0, None)]
    )
    expected = (4, 0.5, 1.4, 0.98**0.5, 0.1**0.5, 1.5, 3**-0.5, (10 / 3) ** 0.5)
    assert actual["escs", "all"] == actual["escs", "2012"] == pytest.approx(expected)
    assert actual["escs", "2015"] == (0, *[None] * 7)
    assert actual["hisei", "all"][:5] == (4, None, None, None, None)


def test_sigma_ratio_is_null_for_perfect_fit_or_empty_input(spark):
    perfect_fit = collect_calibrations(
        spark, [(x / 7, 0.3 + x / 3) for x in range(50)]
    )["escs", "all"]
    assert (perfect_fit[4], perfect_fit[7]) == (0, None)
    assert list(collect_calibrations(spark, []).values()) == [(0, *[None] * 7)] * 6
