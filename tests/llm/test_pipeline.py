import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from crosswave.llm.pieces import decode_pieces, load_vocabulary
from crosswave.runtime import pin_as_table
from tests.llm.support import (
    make_documents,
    write_source_tables,
    to_spark_df,
    generate_text,
    collect_sorted,
)
from tests.support import get_data_file_mtimes, get_shuffle_inputs

# The email address is synthetic.
TEXT_WITH_PII = generate_text(1000, 50) + " jo@example.com"
TOKEN_COLUMNS = ["position", "piece_ids", "score", "alternatives", "round_trip"]


def make_corpus(texts: list, ids: list | None, **columns: list):
    table = make_documents(texts, ids, **columns)
    return table.append_column("n_chars", pc.utf8_length(table["text"]).cast("int64"))


def test_each_stage_transforms_rows_and_preserves_input_columns(spark):
    clean_texts = [generate_text(n, 50, ("en", "de")[n % 2]) for n in range(120)]
    texts = [
        *clean_texts,
        TEXT_WITH_PII,
        clean_texts[0].upper(),
        clean_texts[1],
        None,
        "",
        "404",
    ]
    colliding_columns = dict.fromkeys(
        ["row", "score", "position", "in_mix", "fingerprint", "spans"],
        ["mine"] * len(texts),
    )
    table = make_corpus(
        texts,
        [*range(120), None, 200, 1, 201, 202, 203],
        lang=["en", "de"] * 60 + [None] * 6,
        source=["hot"] * 90 + ["a"] * 15 + ["b"] * 15 + [None] * 6,
        **colliding_columns,
    )
    docs_df = to_spark_df(spark, table)
    stage_rows = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = pin_as_table(stage(spark, docs_df, ""), name)
        stage_rows[name] = docs_df.collect()
        assert docs_df.dtypes == to_spark_df(spark, table).dtypes
        assert {
            row[column] for row in stage_rows[name] for column in colliding_columns
        } == {"mine"}

    assert Counter(row.text for row in stage_rows["language_id"]) == Counter(texts[:-3])
    assert Counter(row.text for row in stage_rows["simhash_dedup"]) == Counter(
        [*clean_texts, TEXT_WITH_PII]
    )
    assert Counter(row.text for row in stage_rows["pii"]) == Counter(
        [*clean_texts, TEXT_WITH_PII.replace("jo@example.com", "[EMAIL]")]
    )
    assert all(row.n_chars == len(row.text) for row in stage_rows["pii"])
    source_counts = Counter(row.source for row in stage_rows["source_mix"])
    assert (source_counts["a"], source_counts["b"], source_counts[None]) == (
        15,
        15,
        1,
    ) and 80 <= source_counts["hot"] <= 86

    decoded_df = decode_pieces(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, ""), load_vocabulary()
    )
    round_trip_rows = (
        decoded_df.filter("round_trip").select("doc_id", "decoded").collect()
    )
    assert dict(round_trip_rows) == {
        row.doc_id: row.text for row in stage_rows["source_mix"]
    }


@pytest.mark.parametrize("rows", [0, 2])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, rows):
    table = make_corpus([None, ""], None, lang=["en", None], source=[None, "a"]).slice(
        0, rows
    )
    result = corpus_pipeline.run(spark, write_source_tables(tmp_path, documents=table))
    assert result.columns == [*table.drop_columns("text").column_names, *TOKEN_COLUMNS]
    assert result.collect() == []


def test_output_follows_mix_order_and_rerun_recomputes_only_changed_stages(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    texts = [generate_text(n, 100_000 if n == 7 else 30 + n % 50) for n in range(300)]
    data_dir = write_source_tables(
        tmp_path,
        documents=make_corpus(
            texts, None, lang=["en"] * 300, source=list("aabbc") * 60
        ),
    )
    output_dir, pii_mtimes = tmp_path / "output", []
    for weights in ({"a": 2, "b": 2, "c": 1}, {"a": 7, "b": 2, "c": 1}):
        rows = collect_sorted(
            corpus_pipeline.run(
                spark, data_dir, weights=weights, destination=str(output_dir)
            ),
            "position",
        )
        assert [row["position"] for row in rows] == list(range(len(rows)))
        assert sum(row["source"] == "a" for row in rows) == 120 and all(
            row["round_trip"] for row in rows
        )
        for source, weight in weights.items():
            deviations = [
                (row["source"] == source) - weight / sum(weights.values())
                for row in rows
            ]
            assert np.abs(np.cumsum(deviations)).max() < 1
        pii_mtimes.append(get_data_file_mtimes(output_dir / "pii"))
    assert (
        len(get_data_file_mtimes(output_dir / "source_mix")) > 8
        and pii_mtimes[0] == pii_mtimes[1]
    )

    all_mtimes = get_data_file_mtimes(output_dir)
    corpus_pipeline.run(spark, data_dir, weights=weights, destination=str(output_dir))
    assert get_data_file_mtimes(output_dir) == all_mtimes

    budget = sum(len(row["piece_ids"]) for row in rows[:41]) - 1
    truncated_df = corpus_pipeline.run(
        spark,
        data_dir,
        weights=weights,
        token_budget=budget,
        destination=str(output_dir),
    )
    assert (
        collect_sorted(truncated_df, "position") == rows[:40]
        and get_data_file_mtimes(output_dir) == all_mtimes
    )


def test_near_duplicate_removal_shuffles_text_once(spark, pretend_large):
    pretend_large(task_rows=1000)
    deduped_df = corpus_pipeline.drop_near_duplicate_documents(
        spark, to_spark_df(spark, make_documents(["a b", "a b", "c"])), ""
    )
    assert (
        sum(
            bool(re.search(r"\b(row|first|text)#", columns))
            for columns in get_shuffle_inputs(deduped_df)
        )
        == 1
    )


def test_token_budget_truncates_stored_output_without_retokenizing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    data_dir = write_source_tables(
        tmp_path,
        documents=make_corpus([generate_text(n, 20 + n) for n in range(10)], None),
    )
    output_dir = str(tmp_path / "output")
    rows = collect_sorted(
        corpus_pipeline.run(spark, data_dir, destination=output_dir), "position"
    )
    mtimes = get_data_file_mtimes(output_dir)
    budget = sum(len(row["piece_ids"]) for row in rows[:4])
    truncated_df = corpus_pipeline.run(
        spark, data_dir, token_budget=budget, destination=output_dir
    )
    assert (
        collect_sorted(truncated_df, "position") == rows[:4]
        and get_data_file_mtimes(output_dir) == mtimes
    )
