"""Count text features across a corpus, and sum their values from a lookup table for each text.

A word or n-gram table grows with the corpus, and its most frequent entries are heavily skewed join keys. Those
entries are therefore broadcast, up to a size limit, and only the remaining rare ones use a shuffle join. The
threshold affects performance but not the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.texts import (
    limit_batch_bytes,
    to_list_array,
    slice_by_bytes,
    sum_by_text,
    sanitize_text,
    with_text_features,
)
from crosswave.runtime import pin_as_table

MAX_BROADCAST_BYTES = 16 << 20
FEATURE_SLICE_BYTES = 2 << 20

# Maps an array of texts to a flat array of their features, including duplicates, and the per-text offsets.
Extractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class FeatureTable:
    """A materialized table with one row per `feature`, its corpus frequency (`uses`), and double columns to sum."""

    extract: Extractor
    table: DataFrame

    @property
    def names(self) -> list[str]:
        """Names of the value columns to sum."""
        return [name for name in self.table.columns if name not in ("feature", "uses")]


def count_features(
    df: DataFrame, text_col: str, is_train: Column, extractor: Extractor, data_type: str
) -> DataFrame:
    """Return a materialized table of each `feature`'s frequency in all rows (`uses`) and training rows (`count`)."""
    limit_batch_bytes(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], FEATURE_SLICE_BYTES):
                features, offsets = extractor(batch["text"][row_slice])
                encoded = features.dictionary_encode()
                indices = encoded.indices.to_numpy()
                is_held_out = np.repeat(
                    ~batch["train"][row_slice].to_numpy(zero_copy_only=False),
                    np.diff(offsets),
                )
                total_counts = np.bincount(indices)
                train_counts = total_counts - np.bincount(
                    indices[is_held_out], minlength=len(total_counts)
                )
                yield pa.record_batch(
                    {
                        "feature": encoded.dictionary,
                        "uses": total_counts,
                        "count": train_counts,
                    }
                )

    texts = df.select(
        sanitize_text(text_col).alias("text"),
        F.coalesce(is_train, F.lit(False)).alias("train"),
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"feature {data_type}, uses long, count long"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )
    return pin_as_table(totals, "features")


def is_frequent_feature(table: DataFrame, max_bytes: int) -> Column:
    """Return a predicate on `uses` that selects the most frequent features, up to `max_bytes` in total."""
    frequency_bucket = F.floor(4 * F.log2("uses"))
    row_bytes = 8 * len(table.columns) + F.octet_length(F.col("feature").cast("string"))
    remaining_bytes = max_bytes
    for bucket, bucket_bytes in sorted(
        table.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - bucket_bytes) < 0:
            return frequency_bucket > bucket
    return F.lit(True)


def sum_feature_values(
    df: DataFrame,
    lookups: list[FeatureTable],
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace the `text` column with the sums of each lookup's values over the text's features."""
    df = _with_frequent_feature_sums(df, lookups, broadcast_bytes)
    # Materialize the row IDs so that a task retry cannot change them.
    result = pinned = pin_as_table(
        df.drop("text").withColumn("_row", F.monotonically_increasing_id()), "sums"
    )
    for index, lookup in enumerate(lookups):
        rare_features = pinned.select(
            "_row", F.explode(f"_rare{index}").alias("feature")
        ).join(lookup.table, "feature")
        sums = rare_features.groupBy("_row").agg(
            *(F.sum(name).alias(f"_{name}") for name in lookup.names)
        )
        totals = {
            name: F.col(name) + F.coalesce(f"_{name}", F.lit(0.0))
            for name in lookup.names
        }
        result = (
            result.join(sums, "_row", "left")
            .withColumns(totals)
            .drop(f"_rare{index}", *sums.columns[1:])
        )
    return result.drop("_row")


def _with_frequent_feature_sums(
    df: DataFrame, lookups: list[FeatureTable], broadcast_bytes: int
) -> DataFrame:
    """For each lookup, add the sums over each text's frequent features and an array of its rare features.

    All lookups run in a single pass, so each task sends its texts to Python once and uses only one Python worker.
    """
    extractors = [lookup.extract for lookup in lookups]
    tables = []
    fields = []
    for index, lookup in enumerate(lookups):
        frequent = lookup.table.filter(
            is_frequent_feature(lookup.table, broadcast_bytes)
        ).select("feature", *lookup.names)
        tables.append(
            [column.combine_chunks() for column in frequent.toArrow().columns]
        )
        fields += [f"{name} double" for name in lookup.names]
        fields.append(f"_rare{index} array<{dict(frequent.dtypes)['feature']}>")
    broadcast_tables = df.sparkSession.sparkContext.broadcast(tables)

    def sum_frequent_features(texts: pa.Array) -> list:
        results = []
        for extractor, (vocabulary, *columns) in zip(
            extractors, broadcast_tables.value
        ):
            features, offsets = extractor(texts)
            indices = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
            rare_positions = np.flatnonzero(indices < 0)
            results += [
                sum_by_text(np.append(column.to_numpy(), 0.0)[indices], offsets)
                for column in columns
            ]
            results.append(
                to_list_array(
                    features.take(rare_positions),
                    np.searchsorted(rare_positions, offsets),
                )
            )
        return results

    return with_text_features(
        df, "text", sum_frequent_features, ", ".join(fields), FEATURE_SLICE_BYTES
    )
