from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosswave.llm import mixing, queries
from crosswave.llm.mixing import (
    mix_sources,
    compute_temperature_weights,
    truncate_to_budget,
)
from crosswave.llm.pfair import deadline_sql, release_time_sql
from crosswave.runtime import TASK_ROWS_SETTING
from tests.llm.support import (
    make_documents,
    write_source_tables,
    to_spark_df,
    collect_sorted,
)
from tests.support import get_physical_plan, get_shuffle_inputs


def make_documents_with_sources(sizes: dict, ids: list | None = None):
    sources = list(Counter(sizes).elements())
    return make_documents([""] * len(sources), ids, source=sources)


def earliest_deadline_first(weights: dict[str, int], num_slots: int) -> list[str]:
    period = sum(weights.values())
    scheduled_counts = Counter()
    order = []
    for slot in range(num_slots):
        released = [
            source
            for source in sorted(weights)
            if scheduled_counts[source] * period // weights[source] <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: -(
                    -(scheduled_counts[source] + 1) * period // weights[source]
                ),
            )
        )
        scheduled_counts[order[-1]] += 1
    return order


def test_mix_matches_sequential_schedule_with_lag_under_one_block(
    spark, pretend_large, monkeypatch
):
    plans = []
    original_pin_as_table = mixing.pin_as_table
    monkeypatch.setattr(
        mixing,
        "pin_as_table",
        lambda df, purpose: plans.append(get_physical_plan(df))
        or original_pin_as_table(df, purpose),
    )
    weights = {"a": 37, "b": 11, "c": 3, "d": 1, "e": 1}
    documents_df = to_spark_df(
        spark,
        make_documents_with_sources({"a": 3000, "b": 330, "c": 300, "d": 90, "e": 90}),
    )
    result_df = mix_sources(documents_df, weights, block_size=3)
    rows = collect_sorted(result_df, "position")
    mix_rows = [row for row in rows if row["in_mix"]]
    assert [row["position"] for row in mix_rows] == list(range(len(mix_rows)))
    assert sum(row["source"] == "b" for row in mix_rows) == 330
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert sorted(row["doc_id"] for row in rows) == list(range(3810))

    order = [row["source"] for row in mix_rows[::3]]
    assert order + ["b"] == earliest_deadline_first(weights, len(order) + 1)
    for source, weight in weights.items():
        assert np.abs(np.cumsum((np.array(order) == source) - weight / 53)).max() < 1
    assert not any(
        keyword in plan
        for plan in (*plans, get_physical_plan(result_df))
        for keyword in ("Python", "Pandas", "Arrow")
    )

    pretend_large(task_rows=2)
    assert (
        collect_sorted(
            mix_sources(documents_df.repartition(5), weights, block_size=3), "position"
        )
        == rows
    )


def test_token_proportions_hold_when_one_source_has_longer_rows(spark):
    tokens_expr = (
        "IF(source = 'long', 20 + doc_id % 21, nullif(doc_id % 5, 4)) AS tokens"
    )
    df = to_spark_df(
        spark, make_documents_with_sources({"long": 200, "short": 3000})
    ).selectExpr("*", tokens_expr)
    rows = collect_sorted(
        mix_sources(df, {"long": 1, "short": 3}, size="tokens", block_size=50),
        "position",
    )
    assert len({row["position"] for row in rows}) == 3200
    mix_rows = [row for row in rows if row["in_mix"]]
    sizes, is_long = np.array(
        [(row["tokens"] or 1, row["source"] == "long") for row in mix_rows]
    ).T
    assert (is_long == 0).sum() == 3000
    assert np.abs(np.cumsum(sizes * (is_long - 1 / 4))).max() < 50 + 40


def test_null_key_rows_are_numbered_across_multiple_tasks(spark, settings):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    settings({TASK_ROWS_SETTING: 200, **no_coalesce_conf})
    df = spark.range(3000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'a' AS source"
    )
    rows = collect_sorted(
        mix_sources(df, {"a": 1}).withColumn("task", F.spark_partition_id()), "position"
    )
    assert [row["position"] for row in rows] == list(range(3000))
    assert max(Counter(row["task"] for row in rows).values()) < 500


def test_handles_unlisted_sources_nulls_and_duplicate_rows(spark):
    table = make_documents_with_sources(
        {"a": 4, None: 1, "unlisted": 1, "muted": 2}, [1, 1, None, None, 2, 3, 4, 5]
    )
    df = to_spark_df(spark, table).selectExpr("*", "7 AS lane", "8 AS Slot", "9 AS row")
    rows = collect_sorted(
        mix_sources(df, {"a": 200, None: 100, "muted": 0, "absent": 1}), "position"
    )
    assert [row["in_mix"] for row in rows] == [True] * 6 + [False] * 2
    assert [row["position"] for row in rows] == [0, 1, 2, 3, 4, 5, None, None]
    assert [row["source"] == "a" for row in rows[:6]].count(True) == 4
    assert {(row["lane"], row["row"]) for row in rows} == {(7, 9)}


def test_temperature_weights_downweight_only_dominant_sources(spark):
    sizes = {
        "hot": 1600,
        "a": 200,
        "b": 100,
        "c": 80,
        None: 10,
        **{f"tiny{n}": 1 for n in range(10)},
    }
    weights_df = compute_temperature_weights(
        to_spark_df(spark, make_documents_with_sources(sizes))
    )
    weighted_mean_size = sum(size**2 for size in sizes.values()) / sum(sizes.values())
    assert dict(weights_df.collect()) == {
        **sizes,
        "hot": round((1600 * weighted_mean_size) ** 0.5),
    }


def test_single_row_sources_barely_reduce_large_sources_and_block_size_scales_with_corpus(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_SLOTS", 1000)
    df = spark.range(52_000).selectExpr(
        "id AS doc_id", "string(IF(id < 50000, id % 5, id)) AS source"
    )
    mix_pdf = mixing.build_balanced_mix(df).where("in_mix").toArrow().to_pandas()
    source_counts = mix_pdf["source"].value_counts()
    assert len(source_counts) == 2005 and source_counts[:5].min() > 9500
    assert (
        mix_pdf["slot"].max() < 1000 + 2005
        and mix_pdf.groupby("slot").size().max() == 52
    )


def test_dominant_source_is_downsampled_and_long_tail_is_fully_retained(spark):
    tail_sizes = {f"small{n}": 8 for n in range(1000)}
    df = to_spark_df(spark, make_documents_with_sources({"hot": 4000, **tail_sizes}))
    rows = collect_sorted(mix_sources(df, compute_temperature_weights(df)), "position")
    source_counts = Counter(row["source"] for row in rows if row["in_mix"])
    hot_count = source_counts.pop("hot")
    assert source_counts == tail_sizes
    assert 2314 <= hot_count <= 2340
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert len({row["position"] for row in rows}) == 12_000


def test_sources_up_to_weighted_mean_size_lose_no_rows_to_rounding(spark, tmp_path):
    sizes = {f"s{n}": 170 + n for n in range(60)}
    mix_df = queries.source_mix(
        spark,
        write_source_tables(tmp_path, documents=make_documents_with_sources(sizes)),
    ).where("in_mix")
    source_counts = dict(mix_df.groupBy("source").count().collect())
    small_source_sizes = {source: size for source, size in sizes.items() if size < 200}
    assert {
        source: source_counts[source] for source in small_source_sizes
    } == small_source_sizes


@pytest.mark.parametrize("task_rows", [37, 500])
def test_chunked_schedule_matches_sequential_schedule(spark, pretend_large, task_rows):
    sizes = {"hot": 9000, **{f"s{n}": 1 + n % 90 for n in range(110)}}
    df = to_spark_df(
        spark,
        make_documents_with_sources(
            {f"{size:04}{source}": size for source, size in sizes.items()}
        ),
    )
    pretend_large(task_rows)
    weights_df = compute_temperature_weights(df)
    order = [
        row["source"] for row in collect_sorted(mix_sources(df, weights_df), "position")
    ]
    quotas = dict(weights_df.collect())
    period = sum(quotas.values())
    assert order[:period] == earliest_deadline_first(quotas, period)


def test_release_times_and_deadlines_are_exact_for_very_long_periods(spark):
    block = 7 * 10**10
    quota = 3 * 10**10 + 1
    period = 10**11 + 7
    bounds_df = spark.range(1).selectExpr(
        *(
            bound_sql(str(block), str(quota), period)
            for bound_sql in (release_time_sql, deadline_sql)
        )
    )
    assert tuple(bounds_df.first()) == (
        block * period // quota,
        -(-(block + 1) * period // quota),
    )


def test_weights_dataframe_excludes_unlisted_sources(spark):
    df = to_spark_df(
        spark, make_documents_with_sources({"a": 4, None: 2, "unlisted": 1, "muted": 1})
    )
    weights_df = spark.sql(
        "VALUES ('a', 2), (NULL, 1), ('muted', 0) AS weights(source, weight)"
    )
    rows = collect_sorted(mix_sources(df, weights_df), "position")
    assert [row["position"] for row in rows] == [0, 1, 2, 3, 4, 5, None, None]
    assert Counter(row["source"] for row in rows if row["in_mix"]) == {"a": 4, None: 2}


def test_weights_dict_with_long_period_matches_sequential_schedule(spark):
    weights = {"a": 10_007, "b": 3001, "c": 1}
    mix_rows = collect_sorted(
        mix_sources(
            to_spark_df(spark, make_documents_with_sources(weights)), weights
        ).where("in_mix"),
        "position",
    )
    assert [row["source"] for row in mix_rows] == earliest_deadline_first(
        weights, sum(weights.values())
    )


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="eights must"):
        mix_sources(to_spark_df(spark, make_documents_with_sources({"a": 1})), weights)


@pytest.mark.parametrize("sizes", [{}, {None: 3}], ids=["empty", "no sources"])
def test_handles_empty_table_and_all_null_sources(spark, tmp_path, sizes):
    rows = collect_sorted(
        queries.source_mix(
            spark,
            write_source_tables(tmp_path, documents=make_documents_with_sources(sizes)),
        ),
        "position",
    )
    assert [(row["position"], row["in_mix"]) for row in rows] == [
        (n, True) for n in range(sum(sizes.values()))
    ]


@pytest.mark.parametrize(
    ("budget", "kept", "task_rows"),
    [(0, 0, 100), (11, 3, 100), (12, 5, 2), (113, 7, 100)],
)
def test_truncate_keeps_longest_prefix_within_budget(
    spark, pretend_large, budget, kept, task_rows
):
    pretend_large(task_rows=task_rows)
    rows = [(0, 5), (1, None), (2, -3), (4, 3), (4, 4), (7, 100), (8, 1), (None, 1)]
    mix_df = spark.createDataFrame(rows[::-1], "position long, units long").withColumn(
        "place", F.lit("mine")
    )
    result_df = truncate_to_budget(mix_df, "units", budget)
    assert sorted(map(tuple, result_df.collect())) == [
        (*row, "mine") for row in rows[:kept]
    ]
    assert get_shuffle_inputs(result_df) == []


def test_truncate_handles_empty_mix(spark):
    assert (
        truncate_to_budget(spark.range(0).toDF("position"), F.lit(1), 0).collect() == []
    )
