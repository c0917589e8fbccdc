import math
import re
import zlib
from collections import Counter

import pytest

from crosswave.llm import queries
from crosswave.llm.language import (
    filter_languages,
    fit_language_model,
    identify_language,
)
from crosswave.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    write_source_tables,
    to_spark_df,
    generate_text,
    collect_sorted,
)


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES] * 10
    texts = [
        generate_text(seed, 600, language) for seed, language in enumerate(languages)
    ]
    return fit_language_model(
        to_spark_df(
            spark,
            make_documents(
                [*texts, None, "12", "abc"], lang=[*languages, "xx", "yy", None]
            ),
        )
    )


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    rows = (
        queries.predicted_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_scores_match_naive_bayes_without_hashing_or_chunking(spark, monkeypatch):
    monkeypatch.setattr("crosswave.llm.language.CHARACTERS_AT_ONCE", 5)
    training = {"x": ["abab, ba", "Bab"], "y": ["cab 12 ac"]}
    texts = ["ab", "CA!", "bac zz"]

    def ngrams(text: str) -> list[str]:
        normalized = re.sub("[^a-z]+", " ", f" {text.lower()} ")
        return [
            normalized[max(end - length, 0) : end]
            for end in range(1, len(normalized) + 1)
            for length in (1, 2, 3, 4)
        ]

    counts = {
        language: Counter(gram for text in samples for gram in ngrams(text))
        for language, samples in training.items()
    }

    def joint_probability(language: str, text: str) -> float:
        gram_languages = [
            language if gram in counts["x"] + counts["y"] else "x"
            for gram in ngrams(text)
        ]
        likelihoods = (
            (counts[lang][gram] + 0.1) / (counts[lang].total() + 0.1 * 2**17)
            for lang, gram in zip(gram_languages, ngrams(text))
        )
        return len(training[language]) / 3 * math.prod(likelihoods) ** 0.25

    model = fit_language_model(
        to_spark_df(
            spark, make_documents(training["x"] + training["y"], lang=["x", "x", "y"])
        )
    )
    for row in identify_language(
        to_spark_df(spark, make_documents(texts)), model
    ).collect():
        probabilities = {
            language: joint_probability(language, row.text) for language in training
        }
        assert row.lang_pred == max(probabilities, key=probabilities.get)
        unknown_probability = 0.01 * 2 ** (-17 * len(ngrams(row.text)) / 4)
        assert row.score == pytest.approx(
            max(probabilities.values())
            / (sum(probabilities.values()) + unknown_probability),
            rel=1e-5,
        )


def test_edge_case_texts_get_a_known_language_unless_they_have_no_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "漢字", generate_text(99, 200_000, "fr").upper()]
    result_df = identify_language(
        to_spark_df(spark, make_documents(texts, Score=texts)), model
    )
    rows = collect_sorted(result_df, "doc_id")
    assert (model.languages, result_df.columns) == (
        ["de", "en", "fr"],
        ["doc_id", "text", "lang_pred", "score"],
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in model.languages
            if has_letter
            else (row["lang_pred"], row["score"]) == ("und", 0)
        )
    assert (rows[-1]["lang_pred"], rows[-1]["score"]) == ("fr", 1)


def test_filter_returns_unmodified_rows_in_requested_languages(spark, model):
    texts = [
        generate_text(70, 20, "de"),
        generate_text(71, 20, "en"),
        None,
        "404",
        "漢字",
        "щука жёлудь юрта " * 50,
    ]
    df = to_spark_df(spark, make_documents(texts, score=texts, lang_pred=texts))
    assert filter_languages(df, model).collect() == df.take(2)
    assert filter_languages(df, model, languages=["de"]).collect() == df.take(1)


def test_language_is_undetermined_without_training_labels(spark, tmp_path):
    for texts in ([], ["some text"]):
        data_dir = write_source_tables(
            tmp_path, documents=make_documents(texts, lang=[None] * len(texts))
        )
        assert [
            row[2:] for row in queries.predicted_languages(spark, data_dir).collect()
        ] == [("und", 0)] * len(texts)


def test_single_and_multi_pass_predictions_match_for_300_languages(spark, monkeypatch):
    texts = [chr(0x4E00 + n) * (9 + n % 5) for n in range(300)]
    labels = [f"l{n:03}" for n in range(300)]
    model = fit_language_model(
        to_spark_df(
            spark,
            make_documents([*texts, texts[0]], lang=[*labels, "twin of the first"]),
        )
    )
    df = to_spark_df(
        spark, make_documents([*texts, texts[1][:1] + texts[299][:1], None])
    )
    multi_pass_rows = collect_sorted(identify_language(df, model), "doc_id")
    assert [row["lang_pred"] for row in multi_pass_rows[:300]] == labels
    assert multi_pass_rows[0]["score"] == pytest.approx(0.5, abs=1e-3)

    monkeypatch.setattr("crosswave.llm.language.LANGUAGES_PER_PASS", 301)
    assert collect_sorted(identify_language(df, model), "doc_id") == list(
        map(pytest.approx, multi_pass_rows)
    )
