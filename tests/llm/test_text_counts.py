import re

from crosswave.llm.text_counts import with_text_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    to_spark_df,
    generate_text,
    collect_sorted,
)


def test_counts_match_regex_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 150_000),
        " a A a\n",
        " a A a\n",
        generate_text(2, 150_000).upper(),
        *EDGE_CASE_TEXTS,
    ]
    counts_df = with_text_counts(
        to_spark_df(spark, make_documents(texts, words=texts), 1)
    ).drop("text")
    for text, row in zip(
        (text or "" for text in texts), collect_sorted(counts_df, "doc_id"), strict=True
    ):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert [*row.values()][1:] == [
            len(words),
            len(set(words)),
            len(re.findall("[A-Z]", text)),
            len(text),
        ]


def test_empty_input_returns_no_rows(spark):
    assert with_text_counts(to_spark_df(spark, make_documents([]))).collect() == []
