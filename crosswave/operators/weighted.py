"""Vectorized weighted sums of column products over many weights at once."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

# A task flushes its partial sums once it has buffered this many per weight.
MAX_BUFFERED_SUMS = 100_000


def weighted_sums(
    df: DataFrame,
    by: Sequence[str],
    weights_col: str,
    products: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute the row count (`rows`) and the weighted sum of each named column product per group and `weight` index.

    `weights_col` must contain equal-length arrays. Null weights and factors are treated as zero. A group's sums
    in each batch take one matrix multiplication, which is much cheaper than exploding each row by weight. Tasks
    emit only partial sums per group, which Spark then aggregates. Streaming DataFrames are also supported.
    """
    factor_cols = list(
        dict.fromkeys(factor for product in products.values() for factor in product)
    )
    input_df = df.select(*by, weights_col, *factor_cols)
    key_fields = list(to_arrow_schema(input_df.schema))[: len(by)]
    sum_fields = [(name, pa.float64()) for name in products]
    schema = pa.schema(
        [*key_fields, ("weight", pa.int32()), ("rows", pa.int64()), *sum_fields]
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, sums in _batch_sums(
                batch, by, weights_col, list(products.values())
            ):
                totals[key] = totals.get(key, 0) + sums
            if len(totals) * (len(products) + 1) >= MAX_BUFFERED_SUMS:
                yield _to_record_batch(totals, schema)
                totals = {}
        if totals:
            yield _to_record_batch(totals, schema)

    partial_sums_df = input_df.mapInArrow(
        aggregate_partition, from_arrow_schema(schema)
    )
    return partial_sums_df.groupBy(*by, "weight").agg(
        *(F.expr(f"sum(`{name}`) AS `{name}`") for name in ("rows", *products))
    )


def iter_batch_groups(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Iterate over the key and row indices of each group in a batch."""
    indexed_table = pa.table(
        {**{name: batch[name] for name in by}, "_row": np.arange(len(batch))}
    )
    groups = indexed_table.group_by(list(by), use_threads=False).aggregate(
        [("_row", "list")]
    )
    return zip(
        zip(*(groups[name].to_pylist() for name in by)), groups["_row_list"].to_numpy()
    )


def _batch_sums(
    batch: pa.RecordBatch,
    by: Sequence[str],
    weights_col: str,
    products: Sequence[Sequence[str]],
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each group's key and a matrix with one column per weight, holding the row count followed by each sum."""
    weight_matrix = (
        batch[weights_col].flatten().fill_null(0).to_numpy().reshape(len(batch), -1)
    )
    product_matrix = np.ones((len(products), len(batch)))
    for product_row, factor_cols in zip(product_matrix, products):
        for factor in factor_cols:
            product_row *= batch[factor].fill_null(0).to_numpy()
    for key, row_indices in iter_batch_groups(batch, by):
        counts = np.full(weight_matrix.shape[1], len(row_indices))
        yield key, np.vstack(
            [counts, product_matrix[:, row_indices] @ weight_matrix[row_indices]]
        )


def _to_record_batch(
    totals: Mapping[tuple, np.ndarray], schema: pa.Schema
) -> pa.RecordBatch:
    counts, *sums = np.hstack(list(totals.values()))
    group_indices, weight_indices = np.divmod(
        np.arange(len(counts), dtype=np.int32), len(counts) // len(totals)
    )
    key_arrays = (
        pa.array(values, field.type).take(group_indices)
        for values, field in zip(zip(*totals), schema)
    )
    return pa.record_batch(
        [*key_arrays, weight_indices, counts.astype(np.int64), *sums], schema=schema
    )
