"""Exact top-k search by inner product with block-max pruning (Mallia et al., 2024).

Each vector is treated as a document whose terms are its dimensions, with integer weights. Documents are split into
small blocks, and each block stores the maximum and minimum weight of every term. These give an upper bound on a
query's score in the block, so blocks are scored in descending bound order until the bound is below the k-th best score.

The same pruning is applied to ranges of the whole table before the shuffle. A query is first routed to its most
promising range, and then only to ranges whose upper bound reaches the k-th score found there. That score is used as
the minimum score (`floor`) when searching those ranges.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.ranges import (
    NO_LOWER_BOUND,
    select_exact_dtype,
    partition_into_ranges,
    route_queries,
)
from crosswave.llm.vectors import (
    TILE_COMPONENTS,
    Vectors,
    top_k_per_query,
    select_finite_vectors,
    search_tiles,
)
from crosswave.runtime import pin_as_table

DOCUMENTS_PER_RANGE = 4096
DOCUMENTS_PER_BLOCK = 16
MAX_BLOCKS_PER_BATCH = 64


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
    range_documents: int = DOCUMENTS_PER_RANGE,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return up to `k` top matches per query by integer inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Components are quantised to `floor(scale * x)`. A query never matches its own id, and ties go to the smaller id.
    Rows are filtered by `select_finite_vectors`, which keeps zero vectors. Duplicate ids are reduced to their
    lexicographically smallest vector, and short vectors are zero-padded. Weights large enough that a score could
    overflow 64 bits raise an error. The result is empty if either input is empty, and other columns are never read.
    `range_documents` and `tile_components` affect only the execution plan: even a large or hot range is searched in
    tiles that each fit in a task.
    """
    inputs = [select_finite_vectors(df, key, vector) for df in (candidates, queries)]
    num_candidates, max_dim = (
        inputs[0].agg(F.count("*"), F.max(F.size("vector"))).first()
    )
    dim = max_dim or 1
    quantized = F.concat(
        F.transform("vector", lambda x: F.floor(scale * x)),
        F.array_repeat(F.lit(0).cast("long"), dim),
    )
    documents, query_vectors = (
        pin_as_table(
            df.groupBy("id").agg(F.min(F.slice(quantized, 1, dim)).alias("vector")),
            "weights",
        )
        for df in inputs
    )
    partitioned, ranges = partition_into_ranges(
        documents, num_candidates, dim, range_documents
    )

    def search(df: DataFrame) -> DataFrame:
        return search_tiles(
            partitioned,
            route_queries(df, ranges, k),
            _search_blocks,
            k,
            "long",
            tile_components,
        )

    first_pass = pin_as_table(search(query_vectors), "found")
    min_scores = first_pass.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    second_pass = search(
        query_vectors.join(min_scores, "id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(NO_LOWER_BOUND))
        )
    )
    return top_k_per_query(first_pass.union(second_pass).drop("rank"), k)


class BlockIndex:
    """A blocked forward index of document weights, with each block's minimum and maximum weight per term.

    Documents are sorted by their largest-magnitude term, so that similar ones share a block and bounds are tight.
    """

    def __init__(self, documents: Vectors):
        top_terms = np.abs(documents.matrix).argmax(axis=1)
        order = np.lexsort(
            (documents.matrix[np.arange(len(top_terms)), top_terms], top_terms)
        )
        # Pad the last block with copies of the last document, which leaves its bounds unchanged.
        slots = np.pad(order, (0, -len(order) % DOCUMENTS_PER_BLOCK), "edge").reshape(
            -1, DOCUMENTS_PER_BLOCK
        )
        self.is_real = np.arange(slots.size).reshape(slots.shape) < len(order)
        self.ids = documents.ids[slots]
        self.forward = documents.matrix[slots]
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, query_id: int, k: int, min_score: int = NO_LOWER_BOUND
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` documents that score at least `min_score`, excluding `query_id`.

        Blocks are scored in batches of increasing size to reduce interpreter overhead. A block whose upper bound
        equals the k-th score is still scored, since it may win the tie-break.
        """
        upper_bounds = self.highest @ query.clip(min=0) + self.lowest @ query.clip(
            max=0
        )
        pending = np.argsort(-upper_bounds)
        ids, scores = self.ids[0, :0], upper_bounds[:0]
        batch_size = 1
        while len(pending := pending[upper_bounds[pending] >= min_score]):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = min(2 * batch_size, MAX_BLOCKS_PER_BATCH)
            self.blocks_scored += len(blocks)
            batch_scores = self.forward[blocks] @ query
            if batch_scores.max() < min_score:
                continue
            eligible = (
                self.is_real[blocks]
                & (self.ids[blocks] != query_id)
                & (batch_scores >= min_score)
            )
            ids = np.append(ids, self.ids[blocks][eligible])
            scores = np.append(scores, batch_scores[eligible])
            top_idx = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_idx], scores[top_idx]
            if len(ids) == k:
                min_score = scores[-1]
        return ids, scores


def _search_blocks(
    candidates: Vectors, queries: Vectors, k: int
) -> tuple[np.ndarray, ...]:
    dtype = select_exact_dtype(candidates.matrix, queries.matrix)
    index = BlockIndex(Vectors(candidates.ids, candidates.matrix.astype(dtype)))
    min_scores = (
        np.full(len(queries.ids), NO_LOWER_BOUND)
        if queries.floors is None
        else queries.floors
    )
    query_rows = zip(queries.matrix.astype(dtype), queries.ids, min_scores)
    ids, scores = zip(
        *(
            index.search(query, query_id, k, min_score)
            for query, query_id, min_score in query_rows
        )
    )
    return (
        queries.ids.repeat(list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(scores).astype(np.int64),
    )
