from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosswave.design import ISCED_LEVELS
from crosswave.functions import ids, numbers, recodes
from crosswave.functions.sql import sql_literal, quote_identifier
from tests.support import column


def make_text_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_zero_pad_does_not_truncate(spark):
    assert column(
        make_text_df(spark, "42", "1234567", "", None), ids.zero_pad("text")
    ) == ["00042", "1234567", "00000", None]


def test_clean_id_keeps_trailing_ascii_digits(spark):
    cleaned = ids.clean_id("text", digits=True, tail=4, pad=True)
    assert column(make_text_df(spark, "XDR0112", "9X87654", "X٣", None), cleaned) == [
        "00112",
        "07654",
        "00000",
        None,
    ]


def test_parse_id_accepts_only_plain_digits(spark):
    df = make_text_df(spark, "00042", "+42", " 42", "42\n", "4.0", "1234567890", "")
    assert column(df, ids.parse_id(F.col("text"))) == [42, *[None] * 6]


def test_null_key_component_propagates_to_child_keys(spark):
    df = spark.createDataFrame(
        [(2015, "XDR", None, "1")], "cycle int, a string, b string, c string"
    )
    keys = ids.build_hierarchical_keys(
        F.col("cycle"), {"a_uid": "a", "b_uid": "b", "c_uid": "c"}
    )
    assert tuple(df.withColumns(keys).select(*keys).first()) == ("2015/XDR", None, None)


def test_ordinal_max_uses_rank_instead_of_lexicographic_order(spark):
    pairs = [
        ("None", "ISCED 2"),
        (None, "None"),
        (None, None),
        ("isced 1", None),
        ("ISCED 5B", "ISCED 5A, 6"),
    ]
    parents_df = spark.createDataFrame(pairs, "a string, b string")
    max_level = recodes.ordinal_max(["a", "b"], ISCED_LEVELS)
    assert column(parents_df, max_level) == [
        "ISCED 2",
        "None",
        None,
        None,
        "ISCED 5A, 6",
    ]


def test_classify_text_returns_last_match_and_treats_dots_literally(spark):
    df = make_text_df(spark, "VOC. and general", "x" * 5000 + "\nGeneral", "vocX", None)
    keywords = {"first": ["general"], "second": ["voc."]}
    assert column(df, recodes.classify_text("text", keywords)) == [
        "second",
        "first",
        None,
        None,
    ]


def test_rounded_share_rounds_half_to_even(spark):
    counts = [
        (count, total) for total in (8, 40, 125, 200, 999) for count in range(total + 1)
    ]
    shares = column(
        spark.createDataFrame([*counts, (0, 0)], "a long, n long"),
        numbers.rounded_share("a", "n"),
    )
    assert shares == [
        *(round(Fraction(100 * count, total)) / 100 for count, total in counts),
        0,
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([(1.0, 1.0), (None, 100.0), (3.0, 3.0), (9.0, None)], 2.5), ([(1.0, 0.0)], None)],
)
def test_weighted_mean_ignores_nulls_and_zero_weights(spark, rows, expected):
    df = spark.createDataFrame(rows, "x double, w double")
    assert column(df, numbers.weighted_mean(F.col("x"), F.col("w"))) == [expected]


def test_null_counts_as_one_distinct_value(spark):
    assert column(
        make_text_df(spark, None, None), numbers.count_distinct_with_null("text")
    ) == [1]
    assert column(
        make_text_df(spark, "x", None, "x"), numbers.count_distinct_with_null("text")
    ) == [2]


def test_random_draws_are_uniform_and_uncorrelated_across_salts(spark):
    first, second = (
        np.array(column(spark.range(20_000), numbers.uniform(1, salt, "id")))
        for salt in "ab"
    )
    assert np.abs(np.sort(first) - np.linspace(0, 1, len(first))).max() < 0.015
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.03


def test_sql_quoting_round_trips_special_characters(spark):
    text = "it's a \\ `test`"
    assert spark.range(1).selectExpr(
        f"{sql_literal(text)} AS {quote_identifier(text)}"
    ).first().asDict() == {text: text}
