"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.frames import pack_row, broadcast_model, unpack_row
from crosswave.llm.texts import (
    sizes_to_offsets,
    byte_view,
    limit_batch_bytes,
    offsets_to_text_indices,
    lag_within_text,
    slice_by_bytes,
    sum_by_text,
    sanitize_text,
    with_text_features,
)
from crosswave.runtime import pin_as_table

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
# Limits the size of the broadcast matrix, which takes half a megabyte per language.
LANGUAGES_PER_PASS = 256
LANGUAGES_PER_TASK = 32
CHARACTERS_AT_ONCE = 1 << 19
# The prior odds that a text is in none of the trained languages, in which case all n-grams are equally likely.
UNKNOWN_ODDS = 0.01
EVIDENCE_COLUMNS = ("best", "total", "unknown")
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class _ModelShard:
    """A sorted subset of the languages, each with a log prior and a row of n-gram bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model backed by materialized `counts` per language and n-gram bucket.

    `size` is the number of languages, and `largest` is the highest total n-gram count of any language.
    """

    counts: DataFrame
    size: int
    largest: int
    smoothing: float

    @property
    def languages(self) -> list[str]:
        """The languages in sorted order."""
        return [name for names in self._passes() for name in names]

    def matrices(self) -> Iterator[_ModelShard]:
        """The matrix of log probabilities, `LANGUAGES_PER_PASS` rows at a time."""
        totals = _to_dense_counts(
            self.counts.groupBy("bucket").agg(F.sum("count")).toArrow().columns
        )
        # N-grams unseen in training score the same for all languages. Smoothing alone would favour the smallest one.
        unseen_log_prob = np.log(
            self.smoothing / (self.largest + self.smoothing * NUM_BUCKETS)
        )
        for names in self._passes():
            grouped = self.counts.filter(
                F.col("language").between(names[0], names[-1])
            ).groupBy("language")
            shard_counts = (
                grouped.agg(F.collect_list(F.struct("bucket", "count")))
                .toArrow()
                .sort_by("language")
            )
            shard = _ModelShard(
                names, np.empty(len(names)), np.empty((len(names), NUM_BUCKETS), "f4")
            )
            for row, sparse_counts in enumerate(shard_counts.columns[1]):
                ngrams, (num_texts,) = np.split(
                    _to_dense_counts(sparse_counts.values.flatten()), [NUM_BUCKETS]
                )
                smoothed = np.log(
                    (ngrams + self.smoothing)
                    / (ngrams.sum() + self.smoothing * NUM_BUCKETS)
                )
                shard.log_priors[row] = np.log(num_texts / totals[NUM_BUCKETS])
                shard.log_probabilities[row] = np.where(
                    totals[:NUM_BUCKETS] > 0, smoothed, unseen_log_prob
                )
            yield shard

    def _passes(self) -> Iterator[list[str]]:
        remaining = all_languages = self.counts.filter(
            F.col("bucket") == NUM_BUCKETS
        ).select("language")
        for _ in range(0, self.size, LANGUAGES_PER_PASS):
            names = [
                row.language
                for row in remaining.orderBy("language").take(LANGUAGES_PER_PASS)
            ]
            remaining = all_languages.filter(F.col("language") > names[-1])
            yield names


def fit_language_model(
    df: DataFrame, *, text: str = "text", label: str = "lang", smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model for any number of languages by counting n-grams in labelled rows that contain at least one letter.

    Counts are partially aggregated before the shuffle, so a dominant language does not become a hot key. Rows are not
    deduplicated. If no rows qualify, as with empty input, the model has no languages.
    """
    limit_batch_bytes(df.sparkSession)
    rows = df.select(
        F.col(label).cast("string").alias("language"), sanitize_text(text).alias("text")
    )
    labelled = rows.dropna(subset="language").filter(
        F.col("text").rlike(LETTER_PATTERN)
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "language string, bucket long, count long"
    )
    counts = pin_as_table(
        partial_counts.groupBy("language", "bucket").agg(F.sum("count").alias("count")),
        "ngrams",
    )
    sizes = (
        counts.filter(F.col("bucket") < NUM_BUCKETS)
        .groupBy("language")
        .agg(F.sum("count").alias("ngrams"))
    )
    return LanguageModel(
        counts, *sizes.selectExpr("count(*)", "nvl(max(ngrams), 0)").first(), smoothing
    )


def identify_language(
    df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the most probable language `lang_pred` and its probability `score`, replacing columns with those names.

    A text that resembles no trained language still gets the closest one, but with a score near 0. Ties go to the
    language that sorts first. A text that is null or has no letters gets `und` and 0, as does every text if the
    model has no languages. The input is not shuffled. A model that is too large for one broadcast is applied in
    multiple passes with the same result, materializing the rows between passes.
    """
    neg_inf = F.lit(-np.inf)
    rows = df.select(
        pack_row(),
        F.expr("string(NULL) AS leader"),
        *(neg_inf.alias(name) for name in EVIDENCE_COLUMNS),
    )
    for shard in model.matrices():
        broadcast_shard = broadcast_model(df.sparkSession, shard)
        schema = "language string, evidence double, all_evidence double, unknown double"
        rows = with_text_features(
            rows, f"row.{text}", partial(_predict, broadcast_shard), schema
        ).selectExpr(
            "row",
            "IF(evidence > best, language, leader) AS leader",
            "greatest(best, evidence) AS best",
            f"{_log_add_exp_sql('total', 'all_evidence')} AS total",
            "unknown",
        )
        if model.size > LANGUAGES_PER_PASS:
            rows = pin_as_table(rows, "languages")
            broadcast_shard.destroy()
    score_expr = f"IF(leader IS NULL, 0D, exp(best - {_log_add_exp_sql('total', 'unknown')})) AS score"
    scored = rows.selectExpr(
        "row", f"nvl(leader, '{UNDETERMINED}') AS lang_pred", score_expr
    )
    return unpack_row(scored, "lang_pred", "score")


def filter_languages(
    df: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (by default, any trained language) with at least `min_score`.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.size:
        return df.filter(sanitize_text(text).rlike(LETTER_PATTERN))
    scored = identify_language(df.select(pack_row()), model, text=f"row.{text}")
    is_allowed = (
        F.lit(True) if languages is None else F.col("lang_pred").isin(*languages)
    )
    return unpack_row(
        scored.filter(
            is_allowed
            & (F.col("lang_pred") != UNDETERMINED)
            & (F.col("score") >= min_score)
        )
    )


def _log_add_exp_sql(left: str, right: str) -> str:
    return f"(greatest({left}, {right}) + log1p(exp(-abs({left} - {right}))))"


def _to_dense_counts(buckets_and_counts: Sequence[pa.Array]) -> np.ndarray:
    return np.bincount(
        *(column.to_numpy() for column in buckets_and_counts), minlength=NUM_BUCKETS + 1
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language and bucket. The extra bucket `NUM_BUCKETS` holds the text count."""
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            used = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(used)),
                    "bucket": used,
                    "count": counts[used],
                }
            )

    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = totals.setdefault(language, np.zeros(NUM_BUCKETS + 1, np.int64))
            counts[NUM_BUCKETS] += len(texts)
            for row_slice in slice_by_bytes(texts):
                for buckets, _ in _hash_ngrams(
                    *_normalize_code_points(texts[row_slice])
                ):
                    counts[:NUM_BUCKETS] += np.bincount(
                        buckets.ravel(), minlength=NUM_BUCKETS
                    )
            if len(totals) > LANGUAGES_PER_TASK:
                yield from flush()
    yield from flush()


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and text offsets, collapsing each run of ASCII non-letters into one space."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer(
        byte_view(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    mask = ~(is_separator & lag_within_text(is_separator, offsets))
    return np.where(is_separator, np.uint32(ord(" ")), code_points)[
        mask
    ], sizes_to_offsets(sum_by_text(mask, offsets))


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket of the n-gram ending at each character (one row per n-gram length) and the text offsets.

    Results are yielded in chunks, so the memory used for hashes does not grow with text length.
    """
    for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
        context_start = max(start - MAX_NGRAM_LENGTH + 1, 0)
        end = min(start + CHARACTERS_AT_ONCE, len(code_points))
        hashes = np.zeros((MAX_NGRAM_LENGTH + 1, end - context_start), np.uint32)
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            prefix_hash = lag_within_text(
                hashes[length - 1], offsets.clip(context_start, end) - context_start
            )
            hashes[length] = (
                (prefix_hash ^ (prefix_hash >> 15)) + code_points[context_start:end]
            ) * GOLDEN_RATIO_32
        yield hashes[1:, start - context_start :] >> (32 - BUCKET_BITS), offsets.clip(
            start, end
        ) - start


def _log_likelihoods(
    buckets: np.ndarray, offsets: np.ndarray, shard: _ModelShard
) -> np.ndarray:
    """Multiply the sparse n-gram count matrix (one row per text) by the shard's log probability matrix."""
    row_starts = (np.arange(len(offsets)) * NUM_BUCKETS).astype(
        np.min_scalar_type(len(offsets) * NUM_BUCKETS)
    )
    flat_indices, counts = np.unique(
        buckets + row_starts[offsets_to_text_indices(offsets)], return_counts=True
    )
    row_offsets = np.searchsorted(flat_indices, row_starts)
    columns = (flat_indices % NUM_BUCKETS).astype(np.intp)
    return np.column_stack(
        [
            sum_by_text(counts * row[columns], row_offsets)
            for row in shard.log_probabilities
        ]
    )


def _predict(shared: Broadcast, texts: pa.Array) -> tuple:
    """Score texts against one broadcast model shard.

    Returns the best language, its log score, the log-sum-exp over the shard, and the unknown-language log score.
    """
    shard, (code_points, offsets) = shared.value, _normalize_code_points(texts)
    log_likelihoods = sum(
        _log_likelihoods(*chunk, shard) for chunk in _hash_ngrams(code_points, offsets)
    )
    # Each character is counted once per n-gram length, so rescale to avoid overconfident scores.
    log_scores = log_likelihoods / MAX_NGRAM_LENGTH + shard.log_priors
    unknown_log_scores = np.log(UNKNOWN_ODDS) - np.log(NUM_BUCKETS) * np.diff(offsets)
    best_languages = pa.array(shard.languages).take(log_scores.argmax(axis=1))
    predictions = pc.if_else(
        pc.match_substring_regex(texts, LETTER_PATTERN), best_languages, None
    )
    return (
        predictions,
        log_scores.max(axis=1),
        np.logaddexp.reduce(log_scores, axis=1),
        unknown_log_scores,
    )
