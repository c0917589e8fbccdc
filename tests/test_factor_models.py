"""Check formula-based models against least squares on explicit design matrices, using synthetic students."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from crosswave import design
from crosswave.estimation import analyses, descriptives
from crosswave.estimation.catalogued import CatalogEntry, catalog_means
from crosswave.operators.reshape import pivot_plausible_values
from crosswave.sources.datasets import (
    WORKING_COMPRESSION_LEVEL,
    read_dataset,
    write_partitioned,
)
from crosswave.sources.tables import read_table
from tests.support import collect_row_set, to_pandas

RESULT_COLUMNS = ["students", "estimate", "sampling_variance", "imputation_variance"]


def make_synthetic_students(size: int = 300) -> pd.DataFrame:
    rng = np.random.default_rng(1)
    covariates = {
        "cycle": rng.choice(np.int32([2015, 2018]), size),
        "country": "A",
        "escs": rng.normal(size=size),
        "age": rng.normal(16, 0.3, size),
        "track": rng.choice(["b", "B", "a:=", "é", ""], size),
        "sex": rng.choice(design.SEXES, size),
    }
    scores = {
        name: rng.normal(500 + 30 * covariates["escs"], 80)
        for name in design.plausible_value_columns("literacy")
    }
    return pd.DataFrame(
        covariates
        | scores
        | {
            name: rng.uniform(1, 3, size)
            for name in design.all_weight_columns("literacy")
        }
    )


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def test_custom_scale_uses_its_domain_weights(spark, awkward, tmp_path):
    wide_df = read_table(spark, awkward, "assessments").where(
        "cycle = 2000 AND country = 'Dravenne'"
    )
    scale_exprs = [
        f"pv{i}science AS pv{i}{scale}"
        for i in range(1, 11)
        for scale in ("science_system_earth", "geology")
    ]
    with pytest.raises(ValueError, match="domain of the scale geology"):
        design.get_scale_domain(wide_df.selectExpr("*", *scale_exprs), "geology")
    annotated_df = design.with_scale_domains(
        wide_df.selectExpr("*", *scale_exprs), {"geology": "science"}
    )
    write_partitioned(annotated_df, str(tmp_path), level=WORKING_COMPRESSION_LEVEL)
    stored_df = read_dataset(spark, str(tmp_path))
    scales = ["science", "science_system_earth", "geology"]
    means = to_pandas(analyses.mean_intervals(stored_df, domains=scales))
    assert (
        len(means) == 3
        and np.ptp(means[["estimate", "std_error"]].to_numpy(), axis=0).max() < 1e-9
    )
    assert (
        len(
            collect_row_set(
                descriptives.weighted_means(stored_df, ["cycle"], scales).selectExpr(
                    "round(pooled_mean, 6)"
                )
            )
        )
        == 1
    )


def test_catalog_means_match_hand_computed_values(spark):
    wide_df = spark.sql(
        """VALUES (2000, 'A', 10D, 12D, NULL, 1D, 3D), (2000, 'A', 20D, 22D, NULL, 1D, 1D),
                  (2003, 'A', 50D, 50D, 50D, 1D, 1D), (2006, 'A', 30D, 30D, 30D, 1D, 1D),
                  (2006, 'A', 99D, 99D, NULL, 1D, 1D), (2009, 'A', 70D, 70D, 70D, 1D, 1D)
           AS t(cycle, country, pv1art, pv2art, pv3art, weight, half1)"""
    )
    entry_specs = [(2000, True, 2), (2003, False, 2), (2006, True, 3)]
    catalog = [
        CatalogEntry(year, "art", "arts", False, linked, "weight", "half", num_pvs, 1)
        for year, linked, num_pvs in entry_specs
    ]
    means = to_pandas(catalog_means(wide_df, catalog), "cycle")
    np.testing.assert_allclose(
        means[RESULT_COLUMNS], [[2, 16, 2.5**2 / 0.25, 3], [1, 50, 0, 0], [1, 30, 0, 0]]
    )
    trends = means[["previous_cycle", "score_change", "change_std_error"]]
    np.testing.assert_allclose(
        trends, [[np.nan] * 3, [np.nan] * 3, [2000, 14, 28**0.5]]
    )
    assert catalog_means(wide_df.drop("half1"), catalog).toArrow().shape == (
        0,
        means.shape[1],
    )
