"""Interleave sources in proportion to target weights using Pfair scheduling (Baruah et al., 1996).

Each source is split into blocks, and one block is scheduled per slot. For a source with share w, block k (zero-based)
is released at slot floor(k / w) and has deadline ceil((k + 1) / w). Scheduling released blocks earliest deadline first
meets every deadline, so each source stays within one block of its target share at every point in the mix.

With integer weights the schedule is periodic, with a period equal to the sum of the weights. `pfair` computes a
single period, and every block's slot is derived from it arithmetically. No Python runs on the executors.
"""

import math
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.functions.numbers import seeded_hash
from crosswave.llm.frames import long_array, pack_row, unpack_row
from crosswave.llm.pfair import (
    Cohort,
    deadline_sql,
    build_period_schedule,
    release_time_sql,
)
from crosswave.operators.ranking import with_row_number, with_running_total
from crosswave.runtime import (
    TASK_OVERSUBSCRIPTION,
    broadcast_if_small,
    pin_as_table,
    task_rows,
)

MIX_SEED = 1
MIN_BUCKET_BITS = 8
# Keeps the schedule for one period small enough to broadcast.
MAX_SLOTS = 1 << 20
RESULT_COLUMNS = (
    "target_share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


def compute_temperature_weights(
    df: DataFrame, *, source: str = "source", power: float = 0.5, block_size: int = 1
) -> DataFrame:
    """Return a `weight` per `source`, including null, that downsamples dominant sources in `mix_sources`.

    A weight is the target number of blocks from that source. Sources up to the typical size contribute all their
    rows, while a source x times that size contributes `x ** power` times the typical size. The typical size is the
    row-weighted mean source size, which is robust to a long tail of tiny sources. With the default power, the mix
    drops at most 4/27 of the corpus.
    """
    source_counts = pin_as_table(
        df.groupBy(F.col(source).cast("string").alias("source")).count(), "sizes"
    )
    typical_size = (
        source_counts.selectExpr("sum(pow(count, 2)) / sum(count)").first()[0] or 1.0
    )
    scaled_count = F.round(
        typical_size * (F.col("count") / typical_size) ** power
    ).cast("long")
    return source_counts.select(
        "source", F.ceil(F.least("count", scaled_count) / block_size).alias("weight")
    )


def build_balanced_mix(
    df: DataFrame, *, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Run `mix_sources` with weights from `compute_temperature_weights`.

    Uses the smallest block size that fits the corpus into `MAX_SLOTS` blocks, so the schedule's size and cost do not
    grow with the row count. Only each source's last block can be partial and take a slot beyond that limit.
    """
    block_size = max(1, math.ceil(df.count() / MAX_SLOTS))
    weights = compute_temperature_weights(df, source=source, block_size=block_size)
    return mix_sources(df, weights, key=key, source=source, block_size=block_size)


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add each row's zero-based `position` in the order in which a sorted table was written to Parquet.

    Spark orders input files by size, so on read the original order survives only in the file names and the row
    indexes within each file. It is recovered from those without a shuffle. A DataFrame that is not file-backed is
    first materialized in its current order. Any existing `position` column is overwritten.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_position(pin_as_table(df, "ordered"))
    rows = df.select(
        pack_row(),
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("index"),
    )
    rows = rows.withColumn("file", F.xxhash64("path"))
    file_sizes = rows.groupBy("file", "path", F.length("path").alias("digits")).agg(
        (F.max("index") + 1).alias("size")
    )
    file_end_offsets = with_running_total(
        pin_as_table(file_sizes, "files"), [], ["digits", "path"], F.col("size"), "upto"
    )
    with_offsets = rows.join(
        broadcast_if_small(
            file_end_offsets.selectExpr("file", "upto - size AS earlier")
        ),
        "file",
    )
    return unpack_row(
        with_offsets.withColumn("position", F.expr("earlier + index")), "position"
    )


def truncate_to_budget(
    df: DataFrame, size: Column | str, budget: int, *, position: str = "position"
) -> DataFrame:
    """Return the longest prefix of a mix whose total `size` (e.g. token count) is at most `budget`.

    Any prefix of a mix preserves the target shares. Rows are never split or skipped: the result ends before the first
    row that exceeds the budget. Rows with the same position are kept or dropped together, and rows with a null
    position are dropped. A null or negative size counts as 0, and empty input gives empty output. Only positions and
    sizes are shuffled.
    """
    if budget < 0:
        raise ValueError("The budget must be at least 0")
    positioned = df.filter(F.col(position).isNotNull())
    sizes = positioned.select(
        F.col(position).alias("place"), F.greatest(size, F.lit(0)).alias("units")
    )
    size_by_position = pin_as_table(
        sizes.groupBy("place").agg(F.sum("units").alias("units")), "budget"
    )
    running_totals = with_running_total(
        size_by_position, [], ["place"], F.col("units"), "spent"
    )
    cutoff = (
        running_totals.filter(F.col("spent") > budget).agg(F.min("place")).first()[0]
    )
    return positioned if cutoff is None else positioned.filter(F.col(position) < cutoff)


def mix_sources(
    df: DataFrame,
    weights: Mapping[str | None, int] | DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    size: str | None = None,
    block_size: int = 1,
    max_idle: float = 0.01,
    seed: int = MIX_SEED,
) -> DataFrame:
    """Assign each row a position in a weighted mix. To read the mix, filter on `in_mix` and order by `position`.

    `weights` are integers, such as percentages. In a mapping, the weight for None is shared by the null source and
    all unlisted sources. A DataFrame of `source` and `weight` can list any number of sources and treats null like any
    other. Scheduling cost grows with the sum of the weights; a mapping's weights are first divided by their GCD.

    Each source is randomly ordered by a hash of `key` and split into blocks of `block_size`; its last block may be
    partial. Rows with duplicate or null keys get distinct positions, but their relative order is nondeterministic.

    Shares, blocks and positions are measured in rows, or in the integer units of the `size` column, such as tokens.
    A size that is null or below 1 counts as 1. Rows are never split: each belongs to the block in which it starts, so
    a source can exceed its share by one block plus the remainder of one row.

    Adds the source's `target_share`, the row's `block` with its `release`, `deadline` and `slot`, and a unique
    `position`. The mix ends at the first slot where exhausted sources account for more than `max_idle` of the total
    weight; until then their slots are left empty. Later rows are still scheduled but have `in_mix` set to false. Rows
    from sources with no weight also have `in_mix` set to false, with nulls in the other added columns. Existing
    columns with these names are overwritten, and empty input gives empty output.
    """
    if block_size < 1 or not 0 <= max_idle < 1:
        raise ValueError(
            "block_size must be positive, and max_idle at least 0 and below 1"
        )
    units = (F.greatest(F.col(size), F.lit(1)) if size else F.lit(1)).cast("long")
    sort_key = random_sort_key(key, seed)
    source_name = F.col(source).cast("string")
    packed = df.select(
        pack_row(),
        source_name.alias("name"),
        units.alias("units"),
        sort_key.alias("draw"),
    )
    rows, lanes, cohorts = (
        _assign_lanes_from_table
        if isinstance(weights, DataFrame)
        else _assign_lanes_from_mapping
    )(packed, weights)
    period = sum(cohort.lanes * cohort.quota for cohort in cohorts)
    schedule = broadcast_if_small(
        pin_as_table(build_period_schedule(df.sparkSession, cohorts), "period"),
        pinned=True,
    )
    ranked, lane_sizes = _rank_within_lanes(rows, key)

    def with_slots(blocks: DataFrame) -> DataFrame:
        scheduled = blocks.withColumn("turn", F.expr("block % quota")).join(
            schedule, ["lane", "turn"], "left"
        )
        return scheduled.withColumn(
            "slot", F.expr(f"block DIV quota * {period} + offset")
        )

    first_missing_block = F.expr(
        f"(coalesce(units, 0) + {block_size - 1}) DIV {block_size}"
    )
    exhaustion_slots = with_slots(
        lanes.join(lane_sizes, "lane", "left").withColumn("block", first_missing_block)
    )
    cutoff_slot = _find_cutoff_slot(exhaustion_slots, max_idle * period)
    result_columns = {
        "target_share": F.expr(f"quota / {period}D"),
        "block": F.when(F.col("quota").isNotNull(), F.col("block")),
        "release": F.expr(release_time_sql("block", "quota", period)),
        "deadline": F.expr(deadline_sql("block", "quota", period)),
        "position": F.expr(f"slot * {block_size} + number % {block_size}"),
        "in_mix": F.coalesce(F.col("slot") < cutoff_slot, F.lit(False)),
    }
    blocks = ranked.withColumn("block", F.expr(f"number DIV {block_size}"))
    return unpack_row(with_slots(blocks).withColumns(result_columns), *RESULT_COLUMNS)


def random_sort_key(key: str, seed: int = MIX_SEED) -> Column:
    """Return the seeded hash that orders rows within a source. Rows with lower values come first."""
    return seeded_hash(seed, "mix", key)


def _assign_lanes_from_mapping(
    rows: DataFrame, weights: Mapping[str | None, int]
) -> tuple[DataFrame, DataFrame, list[Cohort]]:
    """Assign each row to a lane (scheduling queue), with lanes ordered by source name.

    Returns the rows with `lane` and `quota` added, the lanes with a nonzero quota, and their cohorts.
    """
    source_names = sorted(name for name in weights if name is not None)
    quotas = _divide_by_gcd(
        [weights.get(None, 0), *(weights[name] for name in source_names)]
    )
    lane = F.coalesce(
        F.array_position(F.lit(source_names).cast("array<string>"), F.col("name")),
        F.lit(0),
    )
    quota = F.nullif(long_array(quotas)[F.col("lane").cast("int")], F.lit(0))
    lanes = (
        rows.sparkSession.range(len(quotas), numPartitions=1)
        .toDF("lane")
        .withColumn("quota", quota)
        .dropna()
    )
    cohorts = [
        Cohort(first_lane, 1, weight)
        for first_lane, weight in enumerate(quotas)
        if weight
    ]
    return rows.withColumn("lane", lane).withColumn("quota", quota), lanes, cohorts


def _assign_lanes_from_table(
    rows: DataFrame, weights: DataFrame
) -> tuple[DataFrame, DataFrame, list[Cohort]]:
    """Like `_assign_lanes_from_mapping`, but with one lane per source, ordered by weight and then name.

    Only distinct weights are collected to the driver. Weights summing to n have at most `sqrt(2 * n)` distinct
    positive values.
    """
    weight_by_source = weights.groupBy(
        F.col("source").cast("string").alias("source")
    ).agg(F.sum("weight").alias("quota"))
    quotas = pin_as_table(weight_by_source, "quotas")
    count_by_quota = dict(quotas.groupBy("quota").count().collect())
    _validate_weights(list(count_by_quota))
    cohorts, first_lane = [], 1
    for quota in sorted(count_by_quota.keys() - {0}):
        cohorts.append(Cohort(first_lane, count_by_quota[quota], quota))
        first_lane += count_by_quota[quota]
    lanes = pin_as_table(
        with_row_number(quotas.filter("quota > 0"), [], ["quota", "source"], "lane"),
        "lanes",
    )
    joined = rows.join(
        broadcast_if_small(lanes, pinned=True), F.expr("name <=> source"), "left"
    )
    return joined.fillna({"lane": 0}), lanes, cohorts


def _validate_weights(weights: list[int]) -> None:
    if any(not isinstance(weight, int) or weight < 0 for weight in weights):
        raise ValueError("Weights must be whole numbers of at least 0")


def _divide_by_gcd(weights: list[int]) -> list[int]:
    _validate_weights(weights)
    divisor = math.gcd(*weights) or 1
    return [weight // divisor for weight in weights]


def _rank_within_lanes(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows with `number` (the sum of preceding units in the lane, by `draw`) and each lane's total `units`.

    The leading bits of `draw` split each lane into buckets (`lot`) small enough for one task. A running total is
    computed within each bucket and offset by the sizes of the lane's preceding buckets. Duplicate keys hash to the
    same `draw`, so a bucket they skew is split further by input partition.
    """
    bucket_bits = max(
        MIN_BUCKET_BITS,
        (
            TASK_OVERSUBSCRIPTION * rows.count() // task_rows(rows.sparkSession)
        ).bit_length(),
    )
    bucketed = rows.withColumn("lot", F.shiftright("draw", 64 - bucket_bits))
    total_units = F.sum("units").alias("units")
    bucket_sizes = pin_as_table(
        bucketed.groupBy("lane", "lot").agg(F.count("*").alias("rows"), total_units),
        "lots",
    )
    preceding_units = F.sum("units").over(
        Window.partitionBy("lane").orderBy("lot")
    ) - F.col("units")
    offsets = broadcast_if_small(
        bucket_sizes.select("lane", "lot", preceding_units.alias("earlier")),
        pinned=True,
    )
    tiebreakers = {"key": F.col("row")[key], "origin": F.spark_partition_id()}
    running_totals = with_running_total(
        bucketed.withColumns(tiebreakers),
        ["lane", "lot"],
        ["draw", *tiebreakers],
        F.col("units"),
        "so_far",
        group_sizes=bucket_sizes,
    )
    ranked = running_totals.join(offsets, ["lane", "lot"]).withColumn(
        "number", F.expr("earlier + so_far - units")
    )
    return ranked, bucket_sizes.groupBy("lane").agg(total_units)


def _find_cutoff_slot(exhaustion_slots: DataFrame, max_idle_quota: float) -> int:
    """Return the first `slot` where the total quota of exhausted lanes exceeds `max_idle_quota`.

    An empty lane counts as exhausted at its first scheduled slot.
    """
    lanes = pin_as_table(exhaustion_slots.select("slot", "quota"), "ends")
    idle_totals = with_running_total(lanes, [], ["slot"], F.col("quota"), "idle")
    return (
        idle_totals.filter(F.col("idle") > max_idle_quota).agg(F.min("slot")).first()[0]
        or 0
    )
