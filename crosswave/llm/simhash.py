"""Near-duplicate detection with SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.components import connected_components
from crosswave.llm.frames import pack_row, unpack_row, with_group_minimum
from crosswave.llm.hamming import find_hamming_edges
from crosswave.llm.texts import (
    sizes_to_offsets,
    byte_view,
    offsets_to_text_indices,
    split_words,
    with_text_features,
)
from crosswave.runtime import pin_as_table

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def with_fingerprint(
    df: DataFrame, *, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a long `fingerprint` column: the bitwise strict majority of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count once per occurrence. A text with
    fewer than `shingle_words` words forms a single shingle. A null text, or one with no words, has fingerprint zero.
    """
    return with_text_features(
        df,
        text,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
    )


def near_duplicate_groups(
    df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `key`, `fingerprint` and `component_id` (the minimum key in its connected component) for each input row.

    Fingerprints are linked when their Hamming distance is at most `max_distance`, with no false negatives. Only
    distinct fingerprints are searched, so exact duplicates add no search cost, and no text is shuffled. A row with a
    null key is linked normally but never supplies the component id. Other columns are dropped, and an empty input
    gives an empty result.
    """
    rows = _with_component_roots(df, F.col(key), text, shingle_words, max_distance)
    labelled = with_group_minimum(
        rows, "root", "member", "component_id", spread_by="member"
    )
    return labelled.select(F.col("member").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest key (nulls last) from each group found by `near_duplicate_groups`.

    Ties on the key are broken by a hash of the text. If both key and text are equal, an arbitrary row is kept.
    """
    row_id = F.struct(
        F.col(key).isNull().alias("last"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("digest"),
    )
    rows = _with_component_roots(df, row_id, text, shingle_words, max_distance)
    representatives = rows.groupBy("root").agg(
        F.to_json(F.min("member")).alias("member")
    )
    # Each task deduplicates before the only shuffle of the texts, so a heavily duplicated row cannot skew the join.
    # Serialising the join key gives it the same type on both sides, which lets the join reuse that shuffle.
    deduplicated = df.select(
        pack_row(), F.to_json(row_id).alias("member")
    ).dropDuplicates(["member"])
    return unpack_row(deduplicated.join(representatives, "member", "left_semi"))


def _with_component_roots(
    df: DataFrame, member: Column, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `member` and `fingerprint`, with the minimum fingerprint in its component as `root`."""
    texts = df.select(member.alias("member"), F.col(text).alias("text"))
    rows = pin_as_table(
        with_fingerprint(texts, shingle_words=shingle_words).drop("text"),
        "fingerprints",
    )
    codes = pin_as_table(rows.select("fingerprint").distinct(), "codes")
    roots = connected_components(find_hamming_edges(codes, max_distance)).toDF(
        "fingerprint", "linked"
    )
    combined = rows.unionByName(roots, allowMissingColumns=True)
    labelled = with_group_minimum(
        combined,
        "fingerprint",
        F.least("linked", "fingerprint"),
        "root",
        spread_by="member",
    )
    return labelled.filter("linked IS NULL").drop("linked")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_offsets = split_words(texts)
    data, byte_offsets = byte_view(pc.binary_join_element_wise(words, b"", b" "))
    word_counts = np.diff(word_offsets)
    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = sizes_to_offsets(counts)
    text_idx = offsets_to_text_indices(shingle_offsets)
    start = np.arange(len(text_idx)) + (word_offsets - shingle_offsets)[text_idx]
    end = np.minimum(start + shingle_words, word_offsets[text_idx + 1])
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, memoryview(byte_offsets[start]), memoryview(byte_offsets[end] - 1)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_idx)
    )

    votes = np.zeros((len(texts), 64), np.int64)
    for byte, values in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            votes[counts > 0, 8 * byte + bit] = np.add.reduceat(
                (values >> bit) & 1, shingle_offsets[:-1][counts > 0]
            )
    return (
        np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
