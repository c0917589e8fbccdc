import copy
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from crosswave.llm import lattice, pieces, queries
from crosswave.llm.lattice import Lattice
from crosswave.llm.pieces import (
    decode_pieces,
    encode_pieces,
    load_vocabulary,
    get_segmentation_ids,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    write_source_tables,
    to_spark_df,
    generate_text,
    count_python_stages,
    collect_sorted,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory) -> str:
    """Write the default vocabulary as a unigram model with synthetic log probabilities and return its path."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(pieces.default_model_file()).read_bytes()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(
        model.pieces, np.random.default_rng(0).uniform(-12, -4, len(model.pieces))
    ):
        piece.score = score if piece.type == piece.NORMAL else 0
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def with_ranked_segmentations(encoded_df, n_best: int):
    return encoded_df.withColumn(
        "ranked",
        F.array_compact(F.array(*map(get_segmentation_ids, range(1, n_best + 1)))),
    )


def enumerate_segmentation_scores(
    data: bytes, scores: dict[bytes, float]
) -> list[float]:
    prefixes = (
        data[:length] for length in range(1, len(data) + 1) if data[:length] in scores
    )
    return (
        [
            scores[prefix] + suffix_score
            for prefix in prefixes
            for suffix_score in enumerate_segmentation_scores(
                data[len(prefix) :], scores
            )
        ]
        if data
        else [0.0]
    )


def test_n_best_matches_exhaustive_enumeration(spark, unigram_file):
    vocabulary = load_vocabulary(unigram_file)
    texts = ["a", "the the", "an  end ", "über uns", "hi to you", "thering"]
    scores = dict(zip(vocabulary.spellings.to_pylist()[259:], vocabulary.scores[259:]))
    encoded_df = with_ranked_segmentations(
        encode_pieces(to_spark_df(spark, make_documents(texts)), vocabulary, n_best=7),
        7,
    )
    for row in collect_sorted(encoded_df, "doc_id"):
        expected = sorted(
            enumerate_segmentation_scores(f" {row['text']}".encode(), scores),
            reverse=True,
        )[:7]
        assert [
            row["score"],
            *(alternative["score"] for alternative in row["alternatives"]),
        ] == pytest.approx(expected)
        assert [vocabulary.scores[ids].sum() for ids in row["ranked"]] == pytest.approx(
            expected
        )
        assert len(set(map(tuple, row["ranked"]))) == len(expected)


def test_unigram_n_best_matches_sentencepiece(spark, unigram_file):
    texts = [
        " ".join(dict.fromkeys(generate_text(n, 8, language).split()))
        for n in range(8)
        for language in ("en", "de", "fr")
    ]
    texts += ["Two\nlines\twith 😀 and  gaps ", " x"]
    vocabulary = load_vocabulary(unigram_file)
    processor = SentencePieceProcessor(model_file=unigram_file)
    for row in collect_sorted(
        with_ranked_segmentations(
            encode_pieces(to_spark_df(spark, make_documents(texts)), vocabulary), 4
        ),
        "doc_id",
    ):
        expected = processor.nbest_encode(row["text"], nbest_size=4)
        assert row["piece_ids"] == expected[0]
        scores = [vocabulary.scores[ids].sum() for ids in row["ranked"]]
        assert scores == pytest.approx(
            [vocabulary.scores[ids].sum() for ids in expected], abs=1e-3
        )


def test_bpe_best_segmentation_matches_sentencepiece(spark, vocabulary, sample_tables):
    processor = SentencePieceProcessor(model_file=pieces.default_model_file())
    rng = random.Random(1)
    texts = pq.read_table(sample_tables / "sf0.01/documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        processor.decode(rng.choices(range(259, len(processor)), k=30))
        for _ in range(2000)
    ]
    texts += [
        "".join(rng.choice(" aelos=-.\n") * rng.randint(1, 20) for _ in range(9))
        for _ in range(2000)
    ]
    rows = collect_sorted(
        encode_pieces(to_spark_df(spark, make_documents(texts)), vocabulary), "doc_id"
    )
    assert [row["piece_ids"] for row in rows] == processor.encode(texts)
    assert [row["score"] for row in rows] == pytest.approx(
        [vocabulary.scores[row["piece_ids"]].sum() for row in rows]
    )


def test_every_segmentation_decodes_to_original_text(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", generate_text(1, 150_000), " " * 500]
    encoded_df = with_ranked_segmentations(
        encode_pieces(
            to_spark_df(spark, make_documents(texts, SCORE=texts, row=texts)),
            vocabulary,
        ),
        4,
    )
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "row",
        "piece_ids",
        "score",
        "alternatives",
        "ranked",
    ]
    rows = collect_sorted(
        decode_pieces(
            encoded_df.withColumn("piece_ids", F.explode("ranked")), vocabulary
        ),
        "doc_id",
    )
    processor = SentencePieceProcessor(model_file=pieces.default_model_file())
    assert {row["doc_id"] for row in rows} == set(range(len(texts)))
    for row in rows:
        assert (
            row["decoded"] == processor.decode(row["piece_ids"]) == (row["text"] or "")
        )
    assert [
        (row["piece_ids"], row["score"], row["alternatives"]) for row in rows[:2]
    ] == [([], 0, [])] * 2


@settings(deadline=None, database=None)
@given(
    words=st.lists(
        st.text("abeth é😀\n", min_size=1, max_size=12), min_size=1, max_size=4
    )
)
def test_ranked_paths_return_viterbi_path_then_smallest_margin_alternative(
    vocabulary, words
):
    word_lattice = Lattice(vocabulary, pa.array(words))
    best = word_lattice.best_paths().to_pydict()
    paths = iter(word_lattice.ranked_paths(0, len(words), 2))
    assert next(paths) == (0, best["pieces"])
    assert next(paths, [np.inf])[0] == min(best["margin"])


@pytest.mark.parametrize("window_bytes, few_edges", [(1, 0), (7, 10**6), (50, 8)])
def test_windowing_and_pruning_preserve_best_paths(
    vocabulary, monkeypatch, window_bytes, few_edges
):
    words = pa.array(
        [
            " " * 70,
            "a" * 45,
            "=" * 33,
            "привет" * 6,
            "😀漢\U00020000é" * 4,
            " internationalization",
            "x",
        ]
    )
    unpruned = Lattice(vocabulary, words, ways=100)
    monkeypatch.setattr(lattice, "WINDOW_BYTES", window_bytes)
    monkeypatch.setattr(lattice, "FEW_EDGES", few_edges)
    pruned = Lattice(vocabulary, words, ways=3)
    assert len(pruned.end) < len(unpruned.end)
    assert pruned.best_paths() == unpruned.best_paths()
    for word_index in range(len(words)):
        assert pruned.ranked_paths(
            word_index, word_index + 1, 3
        ) == unpruned.ranked_paths(word_index, word_index + 1, 3)


def test_long_text_without_spaces_matches_sentencepiece_with_bounded_edge_count(
    vocabulary,
):
    processor = SentencePieceProcessor(model_file=pieces.default_model_file())
    for text in ("-" * 70_001, "".join(random.Random(2).choices("acgt", k=140_000))):
        word_lattice = Lattice(vocabulary, pa.array([f" {text}"]))
        assert word_lattice.best_paths()["pieces"].to_pylist() == [
            processor.encode(text)
        ]
        assert len(word_lattice.end) <= 2 * (len(text) + 1)


def test_round_trip_check_accepts_edge_cases_and_detects_corrupted_piece(
    spark, vocabulary
):
    df = to_spark_df(spark, make_documents([*EDGE_CASE_TEXTS, "the"]))
    assert all(
        row["round_trip"]
        for row in collect_sorted(encode_pieces(df, vocabulary, verify=True), "doc_id")
    )
    corrupted_vocabulary = copy.copy(vocabulary)
    # Deliberately misspell one piece so that its round trip fails.
    corrupted_vocabulary.spellings = pa.array(
        [
            b" teh" if piece == b" the" else piece
            for piece in vocabulary.spellings.to_pylist()
        ]
    )
    rows = collect_sorted(
        encode_pieces(df, corrupted_vocabulary, verify=True), "doc_id"
    )
    assert [row["text"] for row in rows if not row["round_trip"]] == ["the"]


def test_decode_skips_null_control_and_out_of_range_ids(spark, vocabulary):
    id_lists = [
        None,
        [],
        [1, 272, None, -5, 10**6, 2],
        [int(vocabulary.byte_ids[0xC3])],
    ]
    table = pa.table(
        {"n": range(4), "piece_ids": pa.array(id_lists, pa.list_(pa.int32()))}
    )
    decoded = collect_sorted(decode_pieces(to_spark_df(spark, table), vocabulary), "n")
    assert [row["decoded"] for row in decoded] == [None, "", "the", "\ufffd"]


def test_query_avoids_shuffle_and_handles_empty_table(spark, tmp_path):
    result_df = queries.piece_segmentations(
        spark,
        write_source_tables(
            tmp_path, documents=make_documents([None, "", "some text"])
        ),
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert count_python_stages(result_df) == 1
    assert [
        (row["n_pieces"], row["round_trip"])
        for row in collect_sorted(result_df, "doc_id")
    ] == [(0, 1), (0, 1), (2, 1)]
    assert (
        queries.piece_segmentations(
            spark, write_source_tables(tmp_path, documents=make_documents([]))
        ).collect()
        == []
    )
