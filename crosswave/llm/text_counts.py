"""Text statistics commonly used by quality filters, computed in a single pass over each full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crosswave.llm.texts import byte_view, with_text_features

COUNTS_SCHEMA = "words long, distinct_words long, capitals long, code_points long"


def with_text_counts(df: DataFrame, *, text: str = "text") -> DataFrame:
    """Add or replace the count columns `words`, `distinct_words`, `capitals` (A-Z) and `code_points`.

    Words are split on ASCII whitespace and are case-sensitive. A null text is treated as empty, so its counts are zero.
    Texts may be any length, duplicate rows are preserved, and an empty input gives an empty result. No shuffle occurs.
    """
    return with_text_features(df, text, _compute_counts, COUNTS_SCHEMA)


def _compute_counts(texts: pa.Array) -> list[np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_idx = pc.list_parent_indices(tokens).to_numpy()[is_word]
    text_word_keys = np.sort(
        text_idx << 32
        | tokens.flatten().dictionary_encode().indices.to_numpy()[is_word]
    )
    distinct_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) != 0]
    data, offsets = byte_view(texts)
    uppercase_positions = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    return [
        np.bincount(text_idx, minlength=len(texts)),
        np.bincount(distinct_keys >> 32, minlength=len(texts)),
        np.diff(uppercase_positions.searchsorted(offsets)),
        pc.utf8_length(texts).to_numpy(),
    ]
