"""Document ranges for exact search: clusters of similar vectors across a table, with upper bounds on their scores.

A range holds the vectors nearest to one pivot. Like a block within a task, it records the maximum and minimum weight
of each term, so a query can prune it before any shuffle. Pivots are chosen from a bounded sample, but bounds are
computed from all rows, so the sample affects only how much is pruned and never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.frames import broadcast_model
from crosswave.llm.vectors import TILE_COMPONENTS, as_matrix
from crosswave.runtime import pin_as_table

SAMPLE_PER_PIVOT = 8
NO_LOWER_BOUND = np.iinfo(np.int64).min


@dataclass(frozen=True)
class RangeStats:
    """Document count and per-term maximum and minimum weights for each range. Each matrix is at most 2 MB."""

    sizes: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on document scores for each query and range."""
        dtype = select_exact_dtype(np.vstack([self.highest, self.lowest]), queries)
        positive, negative = (
            part.astype(dtype) for part in (queries.clip(min=0), queries.clip(max=0))
        )
        return (
            positive @ self.highest.T.astype(dtype)
            + negative @ self.lowest.T.astype(dtype)
        ).astype(np.int64)

    def to_search(
        self, queries: np.ndarray, k: int, thresholds: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, range) index pairs to search.

        Without `thresholds`, each query gets the range with the highest bound among those that can yield `k` scores.
        Given the `thresholds` from that first pass, it gets every other range whose bound reaches its threshold.
        """
        upper_bounds = self.bounds(queries)
        query_indices = np.arange(len(queries))
        initial_ranges = np.where(self.sizes > k, upper_bounds, NO_LOWER_BOUND).argmax(
            axis=1
        )
        if thresholds is None:
            return query_indices, initial_ranges
        is_candidate = (upper_bounds >= thresholds[:, None]) & (self.sizes > 0)
        is_candidate[query_indices, initial_ranges] = False
        return np.nonzero(is_candidate)


def select_exact_dtype(documents: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum of these integer inner products exactly."""
    max_magnitude = (
        np.abs(documents, dtype=float).max()
        * np.abs(queries, dtype=float).sum(axis=1).max()
    )
    if max_magnitude >= 2**63:
        raise OverflowError("The vectors' weights are too large for 64-bit scores")
    return (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else np.int64
    )


def partition_into_ranges(
    documents_df: DataFrame, num_rows: int, dim: int, target_range_size: int
) -> tuple[DataFrame, RangeStats]:
    """Assign each document to a range (`cell`), materialise the result and compute per-range statistics.

    The input has about `num_rows` rows of `id` and an integer `vector` of length `dim`. Ranges hold
    `target_range_size` documents on average, or more if the pivot sample would otherwise exceed one tile.
    """
    num_pivots = max(
        1,
        min(num_rows // target_range_size, TILE_COMPONENTS // dim // SAMPLE_PER_PIVOT),
    )
    sample = (
        documents_df.orderBy(F.xxhash64("id"))
        .limit(SAMPLE_PER_PIVOT * num_pivots)
        .toArrow()
    )
    pivots = _farthest_point_sample(
        as_matrix(sample["vector"], dim).astype(np.float32), num_pivots
    )
    broadcast_pivots = broadcast_model(documents_df.sparkSession, pivots)

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half_squared_norms = (broadcast_pivots.value**2).sum(axis=1) / 2
        for batch in _split_batches(batches, len(half_squared_norms)):
            similarity = (
                as_matrix(batch["vector"], dim).astype(np.float32)
                @ broadcast_pivots.value.T
                - half_squared_norms
            )
            yield batch.append_column(
                "cell", pa.array(similarity.argmax(axis=1), pa.int32())
            )

    assigned_df = pin_as_table(
        documents_df.mapInArrow(assign_ranges, "id long, vector array<long>, cell int"),
        "ranges",
    )
    grouped_terms = assigned_df.select("cell", F.posexplode("vector")).groupBy(
        "cell", "pos"
    )
    range_indices, term_indices, *aggregates = map(
        np.array,
        grouped_terms.agg(F.count("*"), F.max("col"), F.min("col")).toArrow().columns,
    )
    stats = np.zeros((3, len(pivots), dim), np.int64)
    stats[:, range_indices, term_indices] = aggregates
    return assigned_df, RangeStats(stats[0, :, 0], *stats[1:])


def route_queries(queries_df: DataFrame, range_stats: RangeStats, k: int) -> DataFrame:
    """Explode each query into one row per `cell` from `RangeStats.to_search`, using any `floor` as its threshold."""
    broadcast_stats = broadcast_model(queries_df.sparkSession, range_stats)
    dim = range_stats.highest.shape[1]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(broadcast_stats.value.sizes)):
            thresholds = (
                batch["floor"].to_numpy() if "floor" in batch.column_names else None
            )
            query_indices, range_indices = broadcast_stats.value.to_search(
                as_matrix(batch["vector"], dim), k, thresholds
            )
            offsets = pa.array(
                query_indices.searchsorted(np.arange(len(batch) + 1)), pa.int32()
            )
            yield batch.append_column(
                "cell",
                pa.ListArray.from_arrays(offsets, pa.array(range_indices, pa.int32())),
            )

    routed_df = queries_df.mapInArrow(
        route_batches, f"{queries_df.schema.toNullable().toDDL()}, cell array<int>"
    )
    return routed_df.withColumn("cell", F.explode("cell"))


def _farthest_point_sample(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to `num_pivots` distinct rows by farthest-point sampling, so that each cluster gets its own pivot."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]), sample.dtype)
    selected = [0]
    squared_norms = (sample**2).sum(axis=1)
    distances = np.full(len(sample), np.inf)
    for _ in range(num_pivots - 1):
        distances = np.minimum(
            distances,
            squared_norms
            - 2 * (sample @ sample[selected[-1]])
            + squared_norms[selected[-1]],
        )
        selected.append(distances.argmax())
    return np.unique(sample[selected], axis=0)


def _split_batches(
    batches: Iterator[pa.RecordBatch], num_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a rows-by-ranges matrix fits in one tile (`TILE_COMPONENTS` values)."""
    batch_size = max(1, TILE_COMPONENTS // num_ranges)
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )
