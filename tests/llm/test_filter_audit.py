import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crosswave.llm import queries, queries_sql
from crosswave.llm.filter_audit import (
    DuplicateFilter,
    evaluate_filters,
    compute_filter_attribution,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    write_source_tables,
    to_spark_df,
    generate_text,
    collect_sorted,
)
from tests.support import assert_same_rows, collect_row_set, run_sql


def make_labels(ids: list, quality: list, toxic: list) -> pa.Table:
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    return pa.table([ids, quality, toxic], schema=schema)


def test_audit_matches_reference_sql_for_every_filter_order(spark, tmp_path):
    long_texts = [generate_text(n, 199 + n % 3) for n in range(9)]
    noisy_texts = [text.upper() + " #" for text in long_texts[:3]] + [
        "a b " * 150 + "$",
        generate_text(9, 100_000),
        "ABC" + "d" * 97,
    ]
    texts = [*long_texts, *noisy_texts, *EDGE_CASE_TEXTS] * 2
    languages = [("en", "de", None, "", "en")[n % 5] for n in range(len(texts))]
    labels = make_labels([*range(0, 60, 2)], [1, 0, None] * 10, [1, None, 0, 0, 1] * 6)
    data_dir = write_source_tables(
        tmp_path, documents=make_documents(texts, lang=languages), labels=labels
    )
    expected = run_sql(data_dir, queries_sql.FILTER_STEPS)
    assert expected.num_rows == 3 * 120 * 5
    assert_same_rows(queries.filter_interactions(spark, data_dir), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_source_tables(
        tmp_path, documents=make_documents([], lang=[]), labels=make_labels([], [], [])
    )
    assert queries.filter_interactions(spark, data_dir).collect() == []


def test_attribution_matches_hand_computed_example(spark):
    # Rows 0-2 fail only `low`, 3 fails both, 4 and 5 fail only `high`, and 6 passes.
    filters = {"low": F.expr("id <= 3"), "high": F.expr("nullif(id, 6) >= 3")}
    attribution = compute_filter_attribution(
        evaluate_filters(spark.range(7), filters, key="id"),
        filters,
        losses={"odd": F.expr("id % 2 = 1")},
    )
    assert collect_row_set(attribution.shapley_values()) == {
        ("", "low", 4, 3.5),
        ("", "high", 3, 2.5),
    }
    assert attribution.audit_orders([("high", "low")]).collect() == [
        ("", "high,low", 1, 4, 3, 0, 2, 2, 5, "high"),
        ("", "high,low", 2, 1, 3, 1, 3, 1, 7, "low"),
    ]
    with pytest.raises(ValueError, match="unknown or repeated"):
        attribution.audit_orders([("low", "low")])


@pytest.mark.parametrize("count", [1, 4, 7])
def test_shapley_values_equal_mean_removals_over_all_orders(spark, count):
    masks = random.Random(count).choices(range(2**count), k=40)
    filter_names = [f"f{bit}" for bit in range(count)]
    orders = list(permutations(range(count)))
    removals = Counter(
        next((bit for bit in order if mask >> bit & 1), None)
        for order in orders
        for mask in masks
    )
    rows = collect_sorted(
        compute_filter_attribution(
            to_spark_df(spark, pa.table({"failed": masks})), filter_names
        ).shapley_values(),
        "filter_name",
    )
    assert [row["shapley_value"] for row in rows] == pytest.approx(
        [removals[n] / len(orders) for n in range(count)]
    )


def test_duplicate_filter_handles_null_keys_duplicate_keys_and_column_collisions(spark):
    texts = ["a", "a", "a", "a", None, "", "b"]
    ids = [1, 1, 2, None, 3, 4, None]
    df = to_spark_df(
        spark,
        make_documents(
            texts, ids, row=list("0123456"), Failed=texts, first=texts, number=texts
        ),
    )
    result_df = evaluate_filters(
        df,
        {"copy": DuplicateFilter(F.col("text"))},
        keep=["row", "Failed", "first", "number"],
    )
    assert result_df.columns == ["doc_id", "row", "first", "number", "failed"]
    assert [row["failed"] for row in collect_sorted(result_df, "row")] == [
        0,
        0,
        1,
        1,
        0,
        1,
        0,
    ]


def test_duplicate_filter_distributes_skewed_text_across_tasks(
    spark, pretend_large, settings
):
    pretend_large(task_rows=100)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'common', string(id)) AS text"
    )
    rows = (
        evaluate_filters(df, {"copy": DuplicateFilter(F.col("text"))})
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sum(row.failed for row in rows) == 1999
    assert max(Counter(row.task for row in rows).values()) < 1000
