"""Helpers for processing full texts as Arrow and NumPy arrays, in size-bounded slices of rows.

Per-text items (bytes, words, n-grams) are stored in one flat array with `offsets`: the items of
text `i` are `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from crosswave.functions.sql import quote_identifier
from crosswave.llm.frames import exclude_names

WHITESPACE = b" \t\n\v\f\r"
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 19


def sanitize_text(name: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits short rows. With documents, it keeps several 64 MB copies per task in off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def with_text_features(
    df: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to arrays of texts. Only the text column is sent to Python."""
    limit_batch_bytes(df.sparkSession)
    result_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                columns = zip(compute(texts[row_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(values, f.type) for values, f in columns], fields=fields
                )

    # Wrapping the UDF in a generator blocks predicate pushdown, which would evaluate the UDF a second time.
    features = F.inline(F.array(compute_features(sanitize_text(text))))
    return df.select(
        *map(quote_identifier, exclude_names(df.columns, result_type.names)), features
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices with about `target_bytes` of text each. Individual texts are never split."""
    slice_ids = byte_view(texts)[1][:-1] // target_bytes
    return [
        slice(*span)
        for span in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
        )
    ]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Group flat values into an Arrow list array with one list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII `separators`, returning the words and their per-text offsets."""
    data, offsets = byte_view(pc.ascii_lower(texts))
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = is_word_byte[data]
    is_word_start = in_word & ~lag_within_text(in_word, offsets)
    word_bytes = data[in_word]
    words = from_byte_view(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each item's previous value within the same text, or zero at the start of a text."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:] = values
    shifted[offsets] = 0
    return shifted[:-1]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert per-text item counts to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each text, returning zero for texts with no values."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums
