"""Exact weighted percentiles for every plausible value and replicate weight, in groups of any size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswave import design
from crosswave.estimation.replicates import PLAUSIBLE_VALUE_INDICES
from crosswave.operators.joins import join_null_safe
from crosswave.operators.quantiles import histogram_bin
from crosswave.operators.ranking import with_running_total
from crosswave.operators.weighted import weighted_sums
from crosswave.runtime import (
    TASK_OVERSUBSCRIPTION,
    broadcast_if_small,
    materialize,
    estimate_task_count,
    task_rows,
)

# Tolerance for rounding error when comparing a cumulative weight share with its target.
SHARE_TOLERANCE = 1e-9
RESULT_COLUMNS = ("i", "replicate", "percentile", "score")


def replicate_percentiles(
    students_df: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the weighted percentile `score` per group, `i`, `replicate` and `percentile` (which must be above 0).

    The result is the lowest score whose cumulative weight share reaches the percentile. `students_df` is the output of
    `select_scored_students`, and each group's row count is added as `students`. Null weights count as 0, and the score
    is null if the weights sum to 0. A group that fits in one task is sorted in memory. For a larger group, a weighted
    histogram locates the bins containing the percentiles, and only their scores are sorted. Both give the same result.
    """
    spark = students_df.sparkSession
    group_cols = [*by, "students"]
    scores = F.slice(
        F.array(*(f"score{i}" for i in PLAUSIBLE_VALUE_INDICES)),
        1,
        design.num_plausible_values_expr(),
    ).alias("scores")
    sizes_df = materialize(students_df.groupBy(*by).agg(F.count("*").alias("students")))
    max_group_size, total_rows = sizes_df.selectExpr(
        "coalesce(max(students), 0)", "coalesce(sum(students), 0)"
    ).first()
    sized_df = join_null_safe(
        students_df.select(*by, scores, "weights"),
        broadcast_if_small(sizes_df, pinned=True),
        by,
    )
    fits_in_task = F.col("students") <= task_rows(spark)

    def compute_group_percentiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        result_arrays = _sorted_percentiles(
            *_batches_to_matrices(chain([first_batch], batches)), np.array(percentiles)
        )
        keys = first_batch.select(group_cols).take(np.zeros(len(result_arrays[0]), int))
        yield pa.record_batch(
            [*keys.columns, *result_arrays], [*group_cols, *RESULT_COLUMNS]
        )

    schema = sized_df.selectExpr(
        *group_cols,
        *(f"0 AS {name}" for name in RESULT_COLUMNS[:-1]),
        "double(NULL) AS score",
    ).schema
    small_groups_df = sized_df.where(fits_in_task).repartition(
        TASK_OVERSUBSCRIPTION * estimate_task_count(spark, total_rows), *group_cols
    )
    result_df = small_groups_df.groupBy(*group_cols).applyInArrow(
        compute_group_percentiles, schema.toNullable()
    )
    if max_group_size > task_rows(spark):
        result_df = result_df.unionByName(
            _histogram_percentiles(
                sized_df.where(~fits_in_task), group_cols, percentiles
            )
        )
    return result_df


def _batches_to_matrices(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Copy a group's scores and weights into matrices with one column per student, without retaining the batches."""
    matrices, offset = {}, 0
    for batch in batches:
        for name in ("scores", "weights"):
            values = (
                batch[name].flatten().fill_null(0).to_numpy().reshape(len(batch), -1).T
            )
            if name not in matrices:
                matrices[name] = np.empty(
                    (len(values), batch["students"][0].as_py()), values.dtype
                )
            matrices[name][:, offset : offset + len(batch)] = values
        offset += len(batch)
    return matrices["scores"][:, :offset], matrices["weights"][:, :offset]


def _sorted_percentiles(
    scores: np.ndarray, weights: np.ndarray, percentiles: np.ndarray
) -> list[pa.Array]:
    results = np.full((len(scores), len(weights), len(percentiles)), np.nan)
    chunks = np.array_split(np.arange(len(weights)), 1 + weights.size // 2**20)
    for pv_results, pv_scores in zip(results, scores):
        order = np.argsort(pv_scores)
        for chunk in chunks:
            cumulative_weights = weights[chunk][:, order].cumsum(axis=1)
            thresholds = cumulative_weights[:, -1:] * (
                percentiles / 100 - SHARE_TOLERANCE
            )
            positions = (cumulative_weights[:, None] < thresholds[..., None]).sum(
                axis=2
            )
            pv_results[chunk] = np.where(
                thresholds > 0, pv_scores[order[positions]], np.nan
            )
    i, replicate, percentile_index = np.indices(results.shape, np.int32).reshape(3, -1)
    return [
        i + 1,
        replicate,
        percentiles.astype(np.int32)[percentile_index],
        pa.array(results.ravel(), from_pandas=True),
    ]


def _histogram_percentiles(
    students_df: DataFrame, group_cols: list[str], percentiles: Sequence[int]
) -> DataFrame:
    exploded_df = students_df.select(
        *group_cols, "weights", F.posexplode("scores").alias("i", "score")
    )
    binned_df = exploded_df.withColumns(
        {"i": F.col("i") + 1, "bar": histogram_bin(F.col("score"))}
    )
    bin_keys = [*group_cols, "i", "bar"]
    result_keys = [*group_cols, "i", "replicate", "percentile"]

    running_window = Window.partitionBy(*group_cols, "i", "weight").orderBy("bar")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold = F.col("total") * (F.col("percentile") / 100 - SHARE_TOLERANCE)
    target = F.struct(
        F.col("weight").alias("replicate"),
        "percentile",
        (threshold - F.col("below")).alias("missing"),
    )
    target_bins_df = (
        weighted_sums(binned_df, bin_keys, "weights", {"mass": []})
        .withColumns(
            {
                "upto": F.sum("mass").over(running_window),
                "total": F.sum("mass").over(full_window),
            }
        )
        .withColumns(
            {
                "below": F.lag("upto", default=0.0).over(running_window),
                "place": F.row_number().over(running_window),
            }
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .where(
            F.when(
                threshold > 0,
                (F.col("below") < threshold) & (threshold <= F.col("upto")),
            ).otherwise(F.col("place") == 1)
        )
        .groupBy(*bin_keys)
        .agg(F.collect_list(target).alias("wishes"))
    )
    candidates_df = materialize(
        join_null_safe(binned_df, broadcast_if_small(target_bins_df), bin_keys, "inner")
        .select("*", F.inline("wishes"))
        .groupBy(*result_keys, "missing", "score")
        .agg(F.expr("sum(coalesce(weights[replicate], 0D)) AS mass"))
    )
    # If rounding leaves the bin's total just below the threshold, fall back to its highest score with a positive weight.
    score_sql = "coalesce(min(IF(mass > 0 AND upto >= missing, score, NULL)), max(IF(mass > 0, score, NULL))) AS score"
    cumulative_df = with_running_total(
        candidates_df, result_keys, ["score"], F.col("mass"), "upto"
    )
    return cumulative_df.groupBy(*result_keys).agg(F.expr(score_sql))
