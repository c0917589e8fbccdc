"""SentencePiece N-best encoding and decoding. Neither operation requires a shuffle."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.frames import broadcast_model
from crosswave.llm.lattice import Lattice, Vocabulary
from crosswave.llm.texts import (
    BATCH_BYTES,
    sizes_to_offsets,
    from_byte_view,
    byte_view,
    limit_batch_bytes,
    to_list_array,
    slice_by_bytes,
    sum_by_text,
    with_text_features,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
LATTICE_BYTES = 1 << 18
ENCODING_SCHEMA = (
    "piece_ids array<int>, score double, "
    "alternatives array<struct<score: double, start: int, end: int, piece_ids: array<int>>>"
)


def default_model_file() -> str:
    """Return the path to `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file. It is broadcast to executors, so they do not need access to the file."""
    return Vocabulary(model_file or default_model_file())


def encode_pieces(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    n_best: int = 4,
    verify: bool = False,
) -> DataFrame:
    """Add the `n_best` most probable segmentations of each full text.

    `piece_ids` is the best segmentation and `score` is its natural log probability. `alternatives` lists the rest,
    best first, each as the IDs that replace `piece_ids[start:end]`; use `get_segmentation_ids` to expand one. A text
    may have fewer than `n_best` segmentations. Tie-breaking depends only on the text. A null or empty text has no
    pieces and a score of 0. Texts are not normalised, so every segmentation decodes to exactly the input text.
    With `verify`, the best segmentation is decoded in the same pass and `round_trip` says whether it matches the input.
    Existing columns with the same names, such as `score`, are overwritten. Duplicate rows are preserved, and empty
    input gives empty output.

    For a unigram model, the results match SentencePiece's N-best segmentations. For a BPE model, the best one matches
    SentencePiece's output, and each alternative's score includes `DEVIATION_PENALTY` per deviation from it.
    The only difference is U+2581, which is encoded as bytes here but converted to a space by SentencePiece.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> list:
        ids, *other_columns = _encode(texts, broadcast_vocab.value, n_best)
        if verify:
            other_columns.append(
                pc.equal(_decode(ids, broadcast_vocab.value), texts.cast(pa.binary()))
            )
        return [ids, *other_columns]

    return with_text_features(
        df,
        text,
        encode_batch,
        f"{ENCODING_SCHEMA}, round_trip boolean" if verify else ENCODING_SCHEMA,
        BATCH_BYTES,
    )


def get_segmentation_ids(rank: int) -> Column:
    """Return all piece IDs of the segmentation at 1-based `rank` in `encode_pieces` output, or null if absent."""
    best_ids = F.col("piece_ids")
    if rank == 1:
        return best_ids
    alternative = F.get("alternatives", rank - 2)
    return F.concat(
        F.slice(best_ids, 1, alternative["start"]),
        alternative["piece_ids"],
        F.slice(best_ids, alternative["end"] + 1, F.size(best_ids)),
    )


def decode_pieces(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids: str = "piece_ids",
    name: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each ID list. A null list decodes to null.

    Null, control and unknown IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    limit_batch_bytes(df.sparkSession)
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode(batch, broadcast_vocab.value) for batch in batches)

    decoded = F.make_valid_utf8(decode_batches(F.col(ids)).cast("string"))
    return df.withColumn(name, F.when(F.col(ids).isNotNull(), decoded))


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> tuple:
    """Return the best piece IDs, their score and the alternative segmentations for each text.

    Every lattice path crosses every word boundary, so the forward pass runs once per distinct word. Deviating from
    the best path within a word costs at least that word's margin. The N best paths therefore differ only in the
    N - 1 words with the smallest margins, and the backward search can skip all other words.
    """
    words, text_offsets = vocabulary.split(texts)
    if not len(words):
        return (
            to_list_array(np.empty(0, np.int32), text_offsets),
            np.zeros(len(texts)),
            [[]] * len(texts),
        )
    dict_encoded = words.dictionary_encode()
    chunks = (
        dict_encoded.dictionary[rows]
        for rows in slice_by_bytes(dict_encoded.dictionary, LATTICE_BYTES)
    )
    best_paths = pa.concat_batches(
        [Lattice(vocabulary, chunk, n_best).best_paths() for chunk in chunks]
    ).take(dict_encoded.indices)
    ids = best_paths["pieces"].values.to_numpy()
    word_offsets = best_paths["pieces"].offsets.to_numpy()
    scores = sum_by_text(best_paths["score"].to_numpy(), text_offsets)
    margins = best_paths["margin"].to_numpy()

    candidate_words = [
        low + np.sort(margins[low:high].argsort(kind="stable")[: n_best - 1])
        for low, high in pairwise(text_offsets)
    ]
    lattice = Lattice(vocabulary, words.take(np.concatenate(candidate_words)), n_best)
    word_ranges = pairwise(
        sizes_to_offsets(
            [len(word_indices) for word_indices in candidate_words]
        ).tolist()
    )
    alternatives = []
    for word_indices, word_range, score, base_offset in zip(
        candidate_words,
        word_ranges,
        scores.tolist(),
        word_offsets[text_offsets].tolist(),
    ):
        (_, best_path), *other_paths = lattice.ranked_paths(*word_range, n_best)
        starts = (word_offsets[word_indices] - base_offset).tolist()
        alternatives.append(
            [
                (
                    score - loss,
                    *_compute_splice(ids[base_offset:], starts, best_path, path),
                )
                for loss, path in other_paths
            ]
        )
    return to_list_array(ids, word_offsets[text_offsets]), scores, alternatives


def _compute_splice(
    ids: np.ndarray,
    starts: list[int],
    old_path: list[list[int]],
    new_path: list[list[int]],
) -> tuple:
    """Return a single `(start, end, replacement)` edit to `ids` that resegments the words beginning at `starts`."""
    changes = [
        (start, old, new)
        for start, old, new in zip(starts, old_path, new_path)
        if old != new
    ]
    splice_start = end = changes[0][0]
    replacement = []
    for start, old, new in changes:
        replacement += ids[end:start].tolist() + new
        end = start + len(old)
    return splice_start, end, replacement


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    data, offsets = byte_view(vocabulary.spellings.take(valid_ids).fill_null(b""))
    texts = from_byte_view(
        data,
        offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    if vocabulary.adds_space:
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
    return texts
