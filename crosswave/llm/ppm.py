"""Language model scoring using prediction by partial matching (PPM), with a unigram word baseline.

The model is a trie of byte contexts, pretrained on the corpus. Each byte is predicted from its longest context. If it
was never seen in that context, the model codes an escape and backs off to the next shorter context, excluding the
bytes seen in the longer one. Escapes are estimated with method C: the escape count is the number of distinct bytes.

The trie grows with the corpus, so it is never pruned or collected to the driver. It is stored as one table per depth,
where each row packs a context and the next byte into a long. A node has at most 256 children, so there are no hot keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.llm.features import (
    MAX_BROADCAST_BYTES,
    FeatureTable,
    count_features,
    sum_feature_values,
)
from crosswave.llm.texts import byte_view, split_words
from crosswave.runtime import pin_as_table

ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the context at the start of a text and marks the end of the text.
BOUNDARY_BYTE = 0xFF
MAX_ORDER = 6


def score_texts(
    df: DataFrame,
    train: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    order: int = 4,
    smoothing: float = 0.1,
    common_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Train on the rows where `train` is true, then score the full ASCII-lowercased text of every row.

    Returns one row per input row, including duplicates, with `key` and the following columns:

    - `held_out`: whether `train` is false or null.
    - `n_tokens`: the number of words split on ASCII whitespace, plus one end token. `n_known` counts the tokens
      seen in training, and `train_tokens` is the total number of training tokens.
    - `base_score`: the log10 probability of the tokens under a unigram model with additive `smoothing`.
    - `score`: the log10 probability of the text and its end marker under PPM with contexts of up to `order` bytes.
    - `bits_per_byte`: `score` expressed as a code length per byte, counting the end marker as a byte.

    A null text is treated as empty, so only its end marker is scored. With no training rows, all bytes are equally
    likely. Empty input gives empty output.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")
    is_training = F.coalesce(train, F.lit(False)).alias("train")
    docs_df = df.select(F.col(key).alias("key"), is_training, F.col(text).alias("text"))

    extract_ngrams = partial(_extract_byte_ngrams, order=order)
    ngram_counts_df = count_features(
        docs_df, "text", F.col("train"), extract_ngrams, "long"
    )
    model_df = pin_as_table(
        log_probabilities(ngram_counts_df, order).withColumn("symbols", F.lit(1.0)),
        "model",
    )

    word_counts_df = count_features(
        docs_df, "text", F.col("train"), split_words, "binary"
    )
    total_words, vocab_size = word_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    num_end_tokens = docs_df.filter("train").count()
    word_values_df = word_counts_df.select(
        "feature",
        "uses",
        F.lit(1.0).alias("words"),
        F.signum("count").alias("known"),
        F.log10(F.col("count") + smoothing).alias("log_counts"),
    )

    lookups = [
        FeatureTable(extract_ngrams, model_df),
        FeatureTable(split_words, word_values_df),
    ]
    denominator = (
        total_words
        + num_end_tokens
        + smoothing * (vocab_size + min(num_end_tokens, 1) + 1)
    )
    num_tokens = F.col("words").cast("long") + 1
    base_score = (
        F.col("log_counts")
        + F.log10(F.lit(num_end_tokens + smoothing))
        - num_tokens * F.log10(F.lit(denominator))
    )
    return sum_feature_values(docs_df, lookups, common_bytes).select(
        F.col("key").alias(key),
        (~F.col("train")).alias("held_out"),
        num_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + min(num_end_tokens, 1)).alias("n_known"),
        F.lit(total_words + num_end_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        F.expr("-score / log10(2) / symbols").alias("bits_per_byte"),
    )


def log_probabilities(ngram_counts_df: DataFrame, order: int) -> DataFrame:
    """Compute `score`, the log10 probability of the last byte, for each counted n-gram of `order + 1` bytes.

    N-grams with a zero count are scored but do not affect the model. The trie is processed top-down. Each node gets
    its context's `total` count and number of `distinct` bytes, plus `escaped`, its log probability after escaping
    from that context. A context includes every byte seen in a longer one, so exclusion only needs one level.
    """
    context_window = Window.partitionBy(F.shiftright("feature", 8))
    is_seen = F.col("count") > 0
    context_stats = {
        "total": F.sum("count").over(context_window),
        "distinct": F.count_if(is_seen).over(context_window),
    }

    def get_suffix(length: int) -> Column:
        return F.col("feature").bitwiseAND(
            F.lit(ALPHABET_SIZE**length - 1).cast("long")
        )

    def get_nodes(depth: int) -> DataFrame:
        aggregates = F.sum("uses").alias("uses"), F.sum("count").alias("count")
        return (
            ngram_counts_df
            if depth == order
            else ngram_counts_df.groupBy(get_suffix(depth + 1).alias("feature")).agg(
                *aggregates
            )
        )

    level_df = (
        get_nodes(0)
        .withColumns(context_stats)
        .withColumn("escaped", -F.log10(ALPHABET_SIZE - F.col("distinct")))
    )
    for depth in range(1, order + 1):
        backoff_df = level_df.select(
            F.col("feature").alias("suffix"),
            F.struct("count", *context_stats, "escaped").alias("short"),
        )
        excluded = F.sum(F.when(is_seen, F.col("short.count")).otherwise(0)).over(
            context_window
        )
        joined_df = (
            get_nodes(depth)
            .withColumn("suffix", get_suffix(depth))
            .join(backoff_df, "suffix")
        )
        remaining_stats = F.col("short.total") - F.col("excluded"), F.col(
            "short.distinct"
        ) - F.col("distinct")
        backoff_log_prob = _context_log_prob(
            F.col("short.count"), *remaining_stats, F.col("short.escaped")
        )
        level_df = joined_df.withColumns(
            {**context_stats, "excluded": excluded}
        ).withColumn("escaped", backoff_log_prob)
    score = _context_log_prob(
        F.col("count"), F.col("total"), F.col("distinct"), F.col("escaped")
    )
    return level_df.select("feature", "uses", score.alias("score"))


def _context_log_prob(
    count: Column, total: Column, distinct: Column, backoff_log_prob: Column
) -> Column:
    """Return a byte's log10 probability in a context, backing off if unseen. Escaping an empty context has no cost."""
    return (
        F.when(count > 0, F.log10(F.try_divide(count, total + distinct)))
        .when(
            distinct > 0,
            F.log10(F.try_divide(distinct, total + distinct)) + backoff_log_prob,
        )
        .otherwise(backoff_log_prob)
    )


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each lowercased byte and end marker with its `order` preceding bytes into a big-endian integer."""
    data, offsets = byte_view(pc.ascii_lower(texts))
    padded = np.concatenate(
        [np.zeros(8, np.uint8), np.insert(data, offsets[1:], BOUNDARY_BYTE)]
    )
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], ">i8", padded, offset=1, strides=(1,)).astype(
        np.int64
    )
    for depth in range(order):
        indices_to_pad = (offsets[:-1] + depth)[np.diff(offsets) > depth]
        ngrams[indices_to_pad] |= -1 << 8 * (depth + 1)
    ngrams &= ALPHABET_SIZE ** (order + 1) - 1
    return pa.array(ngrams), offsets
