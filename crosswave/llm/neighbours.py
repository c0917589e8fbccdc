"""Approximate nearest neighbour search by inner product, using learned partitions."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.functions.numbers import uniform
from crosswave.llm.frames import broadcast_model
from crosswave.llm.router import Classifier, Router, fit_partition_classifier
from crosswave.llm.texts import to_list_array
from crosswave.llm.vectors import (
    TILE_COMPONENTS,
    Vectors,
    as_matrix,
    select_finite_vectors,
    search_tiles,
)
from crosswave.operators.ranking import head_per_group
from crosswave.runtime import pin_as_table

MAX_SCORES_PER_BATCH = 1 << 20
MAX_TUNING_FRACTION = 0.2


@dataclass(frozen=True)
class PartitionIndex:
    """A router and a materialized table with the `cell`, `id` and `vector` of every valid row.

    `recall` is the fraction of true neighbours that held-out queries found by probing their top `probes` cells.
    """

    router: Router
    rows: DataFrame
    probes: int
    recall: float


def build_index(
    df: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    fan_out: int = 64,
    cell_rows: int = 2048,
    sample_rows: int = 8192,
    tuning_queries: int = 256,
    target_recall: float = 0.95,
    seed: int = 1,
) -> PartitionIndex:
    """Train a router, assign each row to a cell, and tune the number of cells to probe per query.

    The vector space is split into `fan_out` partitions. If these average at least twice `cell_rows` rows, each is
    split in a separate task into up to `fan_out` cells of that size. Each classifier is trained on at most
    `sample_rows` rows, which should allow about 100 per partition. Up to `tuning_queries` held-out rows are searched
    against all rows by brute force, and the probe count is chosen to reach `target_recall` on their `k` nearest
    neighbours.

    Rows are filtered by `select_finite_vectors`, and zero vectors are also dropped. Duplicate rows are returned once,
    but an ID with several different vectors can be returned from each of their cells.
    """
    valid_df = _filter_nonzero_vectors(df, key, vector)
    row_count = max(valid_df.count(), 1)
    with_random = valid_df.withColumn("draw", uniform(seed, "sample", "id"))
    is_held_out = F.col("draw") > 1 - min(
        tuning_queries / row_count, MAX_TUNING_FRACTION
    )
    train_df = with_random.filter(~is_held_out)
    # Downsample before the sort and limit so that tasks do not each send their full top N to a single node.
    downsampled = train_df.filter(F.col("draw") * row_count <= 2 * sample_rows + 100)
    sample = downsampled.orderBy("draw").limit(sample_rows).toArrow()["vector"]
    dim = pc.max(pc.list_value_length(sample)).as_py() or 1
    top_classifier = fit_partition_classifier(as_matrix(sample, dim), fan_out)
    router = Router(top_classifier, [Classifier.single(dim)] * top_classifier.parts)
    if row_count >= 2 * cell_rows * top_classifier.parts:
        sample_rate = min(top_classifier.parts * sample_rows / row_count, 1.0)
        router = _refine_router(
            router,
            train_df.filter(F.col("draw") <= sample_rate),
            fan_out,
            sample_rate * cell_rows,
            sample_rows,
        )

    indexed_df = pin_as_table(_with_cell(valid_df, router), "index")
    held_out_queries = Vectors.of(
        with_random.filter(is_held_out).orderBy("draw").limit(tuning_queries).toArrow(),
        dim,
    )
    return PartitionIndex(
        router,
        indexed_df,
        *_tune_num_probes(router, indexed_df, held_out_queries, k, target_recall),
    )


def search_index(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's `k` nearest rows in its most probable cells, as `query_id`, `rank`, `vec_id` and `score`.

    The score is the inner product of the original vectors, summed in component order in double precision. Shorter
    vectors are zero-padded. A query never matches its own ID, and ties are broken by the smaller ID. Enough cells are
    probed to return `k` rows if the index has that many. Invalid queries return no rows, and an empty index gives an
    empty result.
    """
    cell_sizes = dict(index.rows.groupBy("cell").count().collect())
    min_rows_probed = np.cumsum(
        sorted(cell_sizes.get(cell, 0) for cell in range(index.router.cells))
    )
    num_probes = max(index.probes, 1 + int(np.searchsorted(min_rows_probed, k + 1)))
    router_bc = broadcast_model(queries.sparkSession, index.router)

    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        cells = router_bc.value.likeliest(
            as_matrix(vectors, router_bc.value.width), num_probes
        )
        return to_list_array(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1])

    routed = pin_as_table(
        _filter_nonzero_vectors(queries, key, vector).withColumn(
            "cells", route("vector")
        ),
        "queries",
    )
    query_cells = routed.withColumn("cell", F.explode("cells"))
    return search_tiles(index.rows, query_cells, _rerank, k, "double", tile_components)


def measure_recall(
    results: DataFrame,
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Return the recall@k of `results` against a brute-force search, or 1 if there are no true neighbours."""
    inputs = (
        _filter_nonzero_vectors(df, key, vector).withColumn("cell", F.lit(0))
        for df in (corpus, queries)
    )
    ground_truth = search_tiles(*inputs, _rerank, k, "double", TILE_COMPONENTS)
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[0]


def _filter_nonzero_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return select_finite_vectors(df, key, vector).filter("exists(vector, x -> x != 0)")


def _with_cell(df: DataFrame, router: Router) -> DataFrame:
    router_bc = broadcast_model(df.sparkSession, router)

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            router_bc.value.place(as_matrix(vectors, router_bc.value.width)), pa.int32()
        )

    return df.withColumn("cell", assign_cell("vector"))


def _refine_router(
    router: Router,
    sample: DataFrame,
    fan_out: int,
    sampled_cell_rows: float,
    sample_rows: int,
) -> Router:
    """Return a router with each top-level partition split into cells of about `sampled_cell_rows` sampled rows."""

    def fit_partition(rows: pa.Table) -> pa.Table:
        matrix = as_matrix(rows.sort_by("draw")["vector"][:sample_rows], router.width)
        classifier = fit_partition_classifier(
            matrix, min(fan_out, int(len(rows) / sampled_cell_rows))
        )
        return pa.table(
            {
                "cell": rows["cell"][:1],
                "weights": [classifier.weights.astype(np.float32).ravel()],
            }
        )

    grouped = (
        _with_cell(sample, router).repartition(router.cells, "cell").groupBy("cell")
    )
    leaf_classifiers = list(router.below)
    for partition, weights in grouped.applyInArrow(
        fit_partition, "cell int, weights array<float>"
    ).collect():
        leaf_classifiers[partition] = Classifier(
            np.array(weights, np.float32).reshape(router.width + 1, -1)
        )
    return Router(router.top, leaf_classifiers)


def _tune_num_probes(
    router: Router,
    indexed_df: DataFrame,
    queries: Vectors,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the minimum probe count that reaches `target_recall`, and the recall achieved.

    Falls back to probing all cells if there are no neighbours to tune on.
    """
    queries_bc = broadcast_model(indexed_df.sparkSession, queries)
    dim = router.width

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_ids, neighbour_ids, scores = _rerank(
                Vectors.of(batch, dim), queries_bc.value, k
            )
            cells = batch["cell"].take(pc.index_in(neighbour_ids, batch["id"]))
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "id": neighbour_ids,
                    "score": scores,
                    "cell": cells,
                }
            )

    scored = indexed_df.mapInArrow(
        score_batches, "query_id long, id long, score double, cell int"
    )
    nearest = head_per_group(
        scored, ["query_id"], [F.desc("score"), "id"], k, "rank"
    ).toArrow()
    if not len(nearest):
        return router.cells, 1.0
    cell_ranks = router.likeliest(queries.matrix, router.cells).argsort(axis=1)
    required_probes = (
        1
        + cell_ranks[
            np.searchsorted(queries.ids, nearest["query_id"].to_numpy()),
            nearest["cell"].to_numpy(),
        ]
    )
    num_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return num_probes, float((required_probes <= num_probes).mean())


def _rerank(candidates: Vectors, queries: Vectors, k: int) -> tuple[np.ndarray, ...]:
    """Shortlist by matrix product, then rescore with a fixed summation order so that identical vectors tie exactly."""
    columns = np.ascontiguousarray(candidates.matrix.T)
    results = []
    tolerance = 2 * len(columns) * np.finfo(float).eps * np.abs(columns).max()
    num_batches = 1 + len(queries.ids) * len(candidates.ids) // MAX_SCORES_PER_BATCH
    for batch in np.array_split(np.arange(len(queries.ids)), num_batches):
        query_matrix = queries.matrix[batch]
        is_not_self = queries.ids[batch, None] != candidates.ids
        approx_scores = np.where(is_not_self, query_matrix @ columns, -np.inf)
        kth = max(len(candidates.ids) - k, 0)
        min_scores = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - tolerance * np.abs(query_matrix).sum(axis=1)
        query_idx, candidate_idx = np.nonzero(
            is_not_self & (approx_scores >= min_scores[:, None])
        )
        scores = sum(
            (
                left[query_idx] * right[candidate_idx]
                for left, right in zip(query_matrix.T, columns)
            ),
            0.0,
        )
        order = np.lexsort((candidate_idx, -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (
                queries.ids[batch][query_idx[top_k]],
                candidates.ids[candidate_idx[top_k]],
                scores[top_k],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))
