"""Sort full rows into mix order with as few shuffles as possible.

The mix is scheduled on keys alone, and its positions are split into one range (`stretch`) per task. Each source's rows
are ordered by a random sort key (`draw`), so the rows in one range cover their own interval of sort keys. These
sort key bounds route every row to its task, where it is joined with its exact position.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.llm.frames import pack_row, unpack_row
from crosswave.llm.mixing import build_balanced_mix, random_sort_key, mix_sources
from crosswave.runtime import MAX_TASKS, broadcast_if_small, pin_as_table


def interleave(
    df: DataFrame,
    weights: Mapping[str | None, int] | DataFrame | None = None,
    *,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return the rows selected by `mix_sources`, or by `build_balanced_mix` if `weights` is None, in mix order.

    The result has exactly the input columns, whatever their names, and empty input gives empty output. Full rows of any
    size are shuffled once if the bounds table (about one row per source and task) can be broadcast, and twice if not.

    Rows with duplicate or null keys each get their own position. If such rows straddle a range boundary, the bounds
    cannot separate them, so the mix is scheduled on full rows instead. That needs more shuffles but gives the same mix.
    """

    def build_mix(rows: DataFrame) -> DataFrame:
        return (
            build_balanced_mix(rows, key="key")
            if weights is None
            else mix_sources(rows, weights, key="key")
        )

    packed = df.select(
        F.col(key).alias("key"),
        F.col(source).cast("string").alias("source"),
        pack_row(),
    )
    rows = packed.withColumn("draw", random_sort_key("key"))
    num_tasks = _choose_task_count(df)
    keys = build_mix(rows.drop("row")).select(
        "source", "draw", F.expr("IF(in_mix, position, NULL) AS position")
    )
    schedule = _with_range_id(pin_as_table(keys, "places"), num_tasks)
    bound_aggs = F.min("draw").alias("low"), F.max("draw").alias("high")
    bounds = pin_as_table(
        schedule.groupBy("source", "stretch").agg(*bound_aggs), "spans"
    )
    if _has_sort_key_collision(bounds):
        return unpack_row(build_mix(rows).filter("in_mix").orderBy("position"))

    def rank_within_range(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("stretch").orderBy("draw", "source")
        return input_df.repartitionById(num_tasks, "stretch").withColumn(
            "rank", F.row_number().over(window)
        )

    routed = _assign_rows_to_ranges(rows, bounds.dropna(subset=["stretch"]), num_tasks)
    positions = rank_within_range(schedule.dropna(subset=["stretch"])).select(
        "stretch", "rank", "position"
    )
    # Both sides are already co-partitioned by `stretch`, so this join needs no shuffle.
    joined = rank_within_range(routed).join(
        positions.hint("shuffle_hash"), ["stretch", "rank"]
    )
    return unpack_row(joined.sortWithinPartitions("position"))


def _choose_task_count(df: DataFrame) -> int:
    """Return the larger of the shuffle partition count and the input partition count (capped at `MAX_TASKS`).

    This keeps each task from handling more data than a regular shuffle or scan task.
    """
    max_partition_id = (
        df.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0]
        or 0
    )
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        min(max_partition_id + 1, MAX_TASKS),
    )


def _with_range_id(schedule: DataFrame, num_tasks: int) -> DataFrame:
    range_size = (schedule.agg(F.max("position")).first()[0] or 0) // num_tasks + 1
    return schedule.withColumn("stretch", F.expr(f"int(position DIV {range_size})"))


def _has_sort_key_collision(bounds: DataFrame) -> bool:
    endpoints = bounds.select(
        "source", F.explode(F.array_distinct(F.array("low", "high"))).alias("draw")
    )
    return not endpoints.groupBy("source", "draw").count().filter("count > 1").isEmpty()


def _assign_rows_to_ranges(
    rows: DataFrame, bounds: DataFrame, num_tasks: int
) -> DataFrame:
    """Return the rows whose sort key falls within the bounds of a range, along with that range's ID (`stretch`).

    The leading bits of the sort key split each source into bins of a few ranges, so no source becomes a hot join key.
    """

    def get_bin(sort_key_col: str) -> Column:
        return F.shiftright(sort_key_col, 64 - max(1, num_tasks.bit_length() - 2))

    bins = F.explode(F.sequence(get_bin("low"), get_bin("high"))).alias("lot")
    routes = broadcast_if_small(
        bounds.select(F.col("source").alias("owner"), bins, "low", "high", "stretch")
    )
    is_in_range = (get_bin("draw") == F.col("lot")) & F.expr(
        "source <=> owner AND draw BETWEEN low AND high"
    )
    return rows.join(routes, is_in_range).select("stretch", "source", "draw", "row")
