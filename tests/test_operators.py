import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crosswave import design
from crosswave.errors import MissingColumnError
from crosswave.operators import columns, joins, quantiles, ranking, reshape, weighted
from tests.support import collect_row_set, to_pandas


@pytest.fixture(params=["groups fit a task", "groups are split"])
def either_size(request, pretend_large):
    if request.param == "groups are split":
        pretend_large(task_rows=50)


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data: a hot key with close and tied values, a null key, a single-row group and an all-null group."""
    rng = np.random.default_rng(0)
    groups = {
        "hot": np.concatenate(
            [1e6 + rng.random(500), np.full(300, 1e6 + 0.5), [np.nan] * 20]
        ),
        None: np.concatenate([rng.normal(size=90) * 1e3, [0.0, -0.0, 1e300, -1e-300]]),
        "single": [7.0],
        "empty": [np.nan, np.nan],
    }
    pdf = pd.concat(
        pd.DataFrame({"g": name, "x": values}) for name, values in groups.items()
    )
    return pdf.assign(id=rng.permutation(len(pdf))).reset_index(drop=True)


def to_spark_df(spark, pdf: pd.DataFrame):
    rows = pdf.astype(object).where(pdf.notna(), None).values.tolist()
    return spark.createDataFrame(rows, "g string, x double, id long")


def test_running_total_matches_pandas_cumsum(spark, skewed, either_size):
    result_df = ranking.with_running_total(
        to_spark_df(spark, skewed), ["g"], ["id"], F.col("id") % 3, "total"
    )
    sorted_pdf = skewed.sort_values("id")
    expected = (sorted_pdf["id"] % 3).groupby(sorted_pdf["g"], dropna=False).cumsum()
    assert to_pandas(result_df, "id")["total"].tolist() == expected.tolist()


def test_exact_quantiles_match_numpy(spark, skewed, either_size):
    probs = {"lowest": 0, "p10": 0.1, "p50": 0.5, "p97": 0.97, "highest": 1}
    actual = {
        row.g: row
        for row in quantiles.exact_quantiles(
            to_spark_df(spark, skewed), ["g"], "x", probs
        ).collect()
    }
    assert tuple(actual.pop("empty"))[1:] == (2, 0, *[None] * 5)
    assert set(actual) == {"hot", None, "single"}
    for group, row in actual.items():
        values = skewed["x"][
            skewed["g"].isna() if group is None else skewed["g"] == group
        ]
        assert (row.rows, row.non_null) == (len(values), values.count())
        np.testing.assert_allclose(
            [row[name] for name in probs],
            np.nanquantile(values, [*probs.values()]),
            1e-14,
        )


def test_exact_quantiles_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [("a", x) for x in (1.0, 2.0, 4.0, 10.0, None)], "g string, x double"
    )
    actual = quantiles.exact_quantiles(
        df, ["g"], "x", {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    ).first()
    assert tuple(actual) == pytest.approx(("a", 5, 4, 1.3, 3.0, 8.2))


def test_draw_quantiles_interpolates_between_sorted_donors(spark, either_size):
    donors_df = spark.createDataFrame(
        [("a", float(n * n), n) for n in range(101)] + [(None, 1.0, 200)],
        ["g", "x", "id"],
    )
    recipients_df = spark.createDataFrame(
        [("a", 0.0), ("a", 0.125), ("a", 1.0), ("b", 0.5), (None, 0.5)], ["g", "u"]
    )
    result_df = quantiles.draw_quantiles(
        recipients_df, donors_df, ["g"], "x", "id", F.col("u")
    )
    assert collect_row_set(result_df, "g", "donors", "drawn") == {
        *(("a", 101, value) for value in (0.0, 156.5, 10000.0)),
        *((group, 0, None) for group in ("b", None)),
    }


def test_weighted_sums_match_exploded_aggregation(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    df = spark.range(6000, numPartitions=1).selectExpr(
        "nullif(id % 2500, 7) AS g",
        "IF(id % 5 = 0, NULL, id / 7) AS x",
        "array(1D, id * 0.5D, IF(id % 2 = 0, NULL, 2D)) AS w",
    )
    actual_df = weighted.weighted_sums(
        df, ["g"], "w", {"total": [], "square": ["x", "x"]}
    )
    expected_df = (
        df.selectExpr("g", "x", "posexplode(w) AS (weight, v)")
        .groupBy("g", "weight")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("sum(v) AS total"),
            F.expr("sum(v * x * x) AS square"),
        )
        .fillna(0, ["total", "square"])
    )
    pd.testing.assert_frame_equal(
        to_pandas(actual_df, "g", "weight"), to_pandas(expected_df, "g", "weight")
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right_df = spark.createDataFrame([(None, 3), ("a", 4)], "k string, y int")
    assert collect_row_set(joins.join_null_safe(left_df, right_df, ["k"])) == {
        (None, 1, 3),
        ("a", 2, 4),
    }
    assert collect_row_set(joins.join_by_key(left_df, right_df, ["k"])) == {
        (None, 1, None),
        ("a", 2, 4),
    }
    assert collect_row_set(joins.find_orphans(left_df, right_df, ["k"])) == {(None, 1)}


def test_lookup_join_uses_first_entry_even_if_null(spark):
    lookup_df = spark.createDataFrame(
        [(2, "a", "late"), (1, "a", None), (3, "b", "B")],
        "line int, k string, name string",
    )
    codes_df = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    assert sorted(joins.join_lookup(codes_df, lookup_df, "k", "line").collect()) == [
        ("a", None),
        ("b", "B"),
        ("c", None),
    ]


def test_one_to_one_join_returns_null_for_duplicate_keys(spark):
    keys_df = spark.createDataFrame([("none",), ("one",), ("two",)], "k string")
    values_df = spark.createDataFrame(
        [("one", 1), ("two", 2), ("two", 2)], "k string, x int"
    )
    assert collect_row_set(joins.join_one_to_one(keys_df, values_df, ["k"])) == {
        ("none", None, 0),
        ("one", 1, 1),
        ("two", None, 2),
    }


def test_affix_selectors_ignore_case_and_missing_columns_raise(spark):
    df = spark.createDataFrame(
        [], "id int, pv1math int, pv1math1 int, w_math_final int, w_science_final int"
    )
    include = ["id", columns.affix_selector("PV", "MATH"), columns.affix_selector("W_")]
    exclude = [columns.affix_selector("W_SCIENCE")]
    assert columns.select_columns(df, include, exclude).columns == [
        "id",
        "pv1math",
        "w_math_final",
    ]
    assert columns.select_columns(df, ["id", "nope"], strict=False).columns == ["id"]
    with pytest.raises(MissingColumnError, match="nope"):
        columns.select_columns(df, ["id", "nope"])


def test_rename_uses_first_match_and_invalid_cast_returns_null(spark):
    df = spark.createDataFrame([("1", "x")], "w_read string, f_read string")
    renamed_df = columns.rename_columns(df, {"^w_": "weight_", "read": "literacy"})
    assert renamed_df.columns == ["weight_read", "f_literacy"]
    assert collect_row_set(
        columns.cast_columns(df, {"w_read": "int", "f_read": "int"})
    ) == {(1, None)}


def test_pivot_row_count_depends_on_cycle(spark):
    schema = "cycle int, " + ", ".join(
        f"{name} double" for name in design.plausible_value_columns("math")
    )
    wide_df = spark.createDataFrame(
        [(2012, *map(float, range(1, 11))), (2015, *[None] * 10)], schema
    )
    assert collect_row_set(reshape.pivot_plausible_values(wide_df, ["math"])) == {
        *((2012, i, float(i)) for i in range(1, 6)),
        *((2015, i, None) for i in range(1, 11)),
    }
    with pytest.raises(MissingColumnError, match="pv7math"):
        reshape.pivot_plausible_values(wide_df.drop("pv7math"), ["math"])
