"""Search a table of vectors for a set of queries, in tiles that each fit in a single task."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.frames import long_array
from crosswave.operators.ranking import head_per_group
from crosswave.runtime import MAX_TASKS

# Target number of vector components on each side of a tile (16 MB as doubles).
TILE_COMPONENTS = 1 << 21
TILE_KEYS = ("cell", "shard", "batch")


@dataclass(frozen=True)
class Vectors:
    """Distinct ids in ascending order, their vectors as matrix rows, and optional per-query minimum scores."""

    ids: np.ndarray
    matrix: np.ndarray
    floors: np.ndarray | None = None

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dim: int) -> "Vectors":
        """Build from the `id`, `vector` and optional `floor` columns, keeping the smallest vector for each id."""
        ids = table["id"].to_numpy()
        matrix = as_matrix(table["vector"], dim)
        order = (
            np.arange(len(ids))
            if len(np.unique(ids)) == len(ids)
            else np.lexsort(matrix.T[::-1])
        )
        unique_ids, first_idx = np.unique(ids[order], return_index=True)
        min_scores = (
            table["floor"].to_numpy()[order[first_idx]]
            if "floor" in table.column_names
            else None
        )
        return cls(unique_ids, matrix[order[first_idx]], min_scores)


# Takes a tile's candidates, its queries and k. Returns the query ids, candidate ids and scores of each query's top k.
TileSearch = Callable[
    [Vectors, Vectors, int], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def select_finite_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Select a long `id` and a `vector` of doubles from rows where both are non-null and all components are finite."""
    vectors = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    return vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('infinity'))"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padded or truncated to `dim` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def search_tiles(
    candidates: DataFrame,
    queries: DataFrame,
    search: TileSearch,
    k: int,
    score_type: str,
    tile_components: int,
) -> DataFrame:
    """Return each query's top `k` candidates within its cells, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must have `cell`, `id` and `vector`, and are scanned twice. Cells must be numbered from 0 and few enough
    to collect their sizes on the driver. A cell's candidates are hash-partitioned into shards and its queries into
    batches, each of about `tile_components` components, and every batch is paired with every shard. This keeps large or
    hot cells from overloading a task. Within a cell, duplicate ids are reduced to their lexicographically smallest
    vector. A query's `floor` (minimum score), if present, is passed to `search`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (candidate_counts, candidate_dim), (query_counts, query_dim) = _collect_cell_sizes(
        candidates
    ), _collect_cell_sizes(queries)
    dim = max(candidate_dim, query_dim, 1)
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    batch_rows = max(1, tile_components // dim)
    shard_rows = min(batch_rows, 1 + sum(candidate_counts.values()) // cores)
    cells = range(max(candidate_counts | query_counts, default=0) + 1)
    shard_counts = [
        max(1, math.ceil(candidate_counts.get(cell, 0) / shard_rows)) for cell in cells
    ]
    batch_counts = [
        max(1, math.ceil(query_counts.get(cell, 0) / batch_rows)) for cell in cells
    ]
    replicated_rows = sum(
        candidate_counts.get(cell, 0) * batch_counts[cell] for cell in cells
    )
    num_tasks = min(MAX_TASKS, max(2 * cores, replicated_rows // batch_rows))

    def group_by_tile(
        df: DataFrame,
        hash_col: str,
        hash_counts: list[int],
        replica_col: str,
        replica_counts: list[int],
    ):
        hashed = df.withColumn(
            hash_col, F.pmod(F.xxhash64("id"), _lookup_by_cell(hash_counts))
        )
        replicated = hashed.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), _lookup_by_cell(replica_counts) - 1)),
        )
        value_cols = [name for name in ("id", "vector", "floor") if name in df.columns]
        return (
            replicated.select(*TILE_KEYS, *value_cols)
            .repartition(num_tasks, *TILE_KEYS)
            .groupBy(*TILE_KEYS)
        )

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema(
            {
                "query_id": "int64",
                "vec_id": "int64",
                "score": left["vector"].type.value_type,
            }
        )
        if not len(left) or not len(right):
            return schema.empty_table()
        return pa.table(
            list(search(Vectors.of(left, dim), Vectors.of(right, dim), k)),
            schema=schema,
        )

    matches = (
        group_by_tile(candidates, "shard", shard_counts, "batch", batch_counts)
        .cogroup(group_by_tile(queries, "batch", batch_counts, "shard", shard_counts))
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
    )
    return top_k_per_query(matches, k)


def top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Keep and rank each query's `k` highest-scoring matches, breaking ties by the smaller id."""
    ranked = head_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _collect_cell_sizes(df: DataFrame) -> tuple[dict[int, int], int]:
    """Return the row count per cell and the maximum vector dimension."""
    cell_stats = df.groupBy("cell").agg(F.count("*"), F.max(F.size("vector"))).collect()
    return {cell: count for cell, count, _ in cell_stats}, max(
        (dim for *_, dim in cell_stats), default=0
    )


def _lookup_by_cell(values: list[int]) -> Column:
    return long_array(values)[F.col("cell")]
