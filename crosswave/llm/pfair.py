"""Parallel computation of one period of the earliest-deadline-first (EDF) Pfair schedule (Dekel and Sahni, 1984).

The period is split into segments. The first pass schedules each segment assuming no backlog at its start, which is
enough to derive how many blocks are actually served before each segment. The second pass reschedules each segment
from those counts. The result is identical to a sequential run.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave.llm.frames import long_array
from crosswave.runtime import MAX_TASKS, task_rows

MIN_SEGMENT_SLOTS = 10_000
RUN_SLOTS = 64
# For larger periods, multiplying a turn by the period may overflow a long.
MAX_LONG_PERIOD = 2**31


class Cohort(NamedTuple):
    """Consecutive `lanes` starting at `first` that share a positive `quota` and deadlines, served round-robin."""

    first: int
    lanes: int
    quota: int


def release_time_sql(block: str, quota: str, period: int) -> str:
    """Return SQL for a block's release time: the earliest slot in which it can be served."""
    return f"(({block}) DIV {quota} * {period} + {_multiply_sql(f'({block}) % {quota}', period, period)} DIV {quota})"


def deadline_sql(block: str, quota: str, period: int) -> str:
    """Return SQL for a block's deadline: the slot before which it must be served."""
    within_period = f"({_multiply_sql(f'({block}) % {quota} + 1', period, period)} + {quota} - 1) DIV {quota}"
    return f"(({block}) DIV {quota} * {period} + {within_period})"


def build_period_schedule(spark: SparkSession, cohorts: list[Cohort]) -> DataFrame:
    """Return the `offset` of each `turn` of each `lane` in one EDF period. Ties go to the lower lane."""
    period = sum(cohort.lanes * cohort.quota for cohort in cohorts)
    if not period:
        return spark.range(0).selectExpr("id AS lane", "id AS turn", "id AS offset")
    segment_size = min(
        task_rows(spark),
        max(MIN_SEGMENT_SLOTS, -(-period // spark.sparkContext.defaultParallelism)),
    )
    starts = range(0, period, segment_size)
    num_partitions = min(len(starts), MAX_TASKS)
    cohort_arrays = (
        long_array(values).alias(name)
        for name, values in zip(Cohort._fields, zip(*cohorts))
    )
    segment_columns = {
        "cohorts": F.arrays_zip(*cohort_arrays),
        "stop": F.least(F.col("start") + segment_size, F.lit(period)),
    }

    released_sql = f"(({_multiply_sql('start', 'cohort.quota', period)} + {period - 1}) DIV {period} * cohort.lanes)"
    heads_sql = f"transform({_schedule_segment_sql(released_sql, period)}.heads, head -> struct(head.first, head.done))"
    first_pass_df = (
        spark.range(0, starts[-1], segment_size, num_partitions)
        .toDF("start")
        .withColumns(segment_columns)
    )
    first_pass_counts = sorted(
        first_pass_df.selectExpr("stop", f"sort_array({heads_sql}).done").collect()
    )

    served_table = pa.table(
        {
            "start": starts,
            "served": list(
                _served_counts_at_segment_starts(cohorts, period, first_pass_counts)
            ),
        }
    )
    segments_df = (
        spark.createDataFrame(served_table)
        .repartitionByRange(num_partitions, "start")
        .withColumns(segment_columns)
    )
    return (
        segments_df.selectExpr(
            "start",
            f"posexplode({_schedule_segment_sql('served[place]', period)}.runs) AS (run, turns)",
        )
        .selectExpr(
            f"start + run * {RUN_SLOTS} AS opening",
            "posexplode(split(rtrim(string(turns)), ' '))",
        )
        .selectExpr(
            "bigint(substring_index(col, ':', 1)) AS lane",
            "bigint(substring_index(col, ':', -1)) AS turn",
            "opening + pos AS offset",
        )
    )


def _served_counts_at_segment_starts(
    cohorts: list[Cohort], period: int, first_pass_counts: Iterable[tuple]
) -> Iterator[list[int]]:
    """Yield each cohort's served block count at each segment start, correcting `first_pass_counts` for backlog.

    Backlogged blocks can use any slot in a segment, so they only defer the least urgent blocks to the next segment.
    """
    yield (served := [0] * len(cohorts))
    for stop, counts in first_pass_counts:
        prev_served = served
        served = list(counts)
        excess = sum(counts) - stop
        due = [stop * cohort.quota // period for cohort in cohorts]
        deadlines = [
            -(-(block + 1) * period // cohort.quota)
            for block, cohort in zip(due, cohorts)
        ]
        for idx in reversed(sorted(range(len(cohorts)), key=deadlines.__getitem__)):
            deferred = min(
                excess,
                served[idx] - max(prev_served[idx], due[idx] * cohorts[idx].lanes),
            )
            served[idx] -= deferred
            excess -= deferred
        yield served


def _schedule_segment_sql(initial_count: str, period: int) -> str:
    """Return SQL that schedules the slots from `start` to `stop`.

    `initial_count` is SQL for the number of blocks already served to the `cohort` at index `place`. The result holds
    `heads`, each cohort's next block, and `runs`, the served turns in batches of `RUN_SLOTS`. Each run prunes the
    heads it cannot serve: those released after it ends, and those queued behind enough ready heads to fill it.
    Runs are stored as binary `lane:turn` tokens because `aggregate` copies all non-binary values at every step.
    """

    def build_head_sql(cohort: str, served_count: str) -> str:
        block_args = (f"({served_count}) DIV {cohort}.lanes", f"{cohort}.quota", period)
        return f"""named_struct('deadline', {deadline_sql(*block_args)}, 'first', {cohort}.first,
            'release', {release_time_sql(*block_args)}, 'done', {served_count}, 'lanes', {cohort}.lanes, 'quota', {cohort}.quota)"""

    earliest_head = "array_min(filter(run.heads, head -> head.release <= slot))"
    turn_token = "chosen.first + chosen.done % chosen.lanes, ':', chosen.done DIV chosen.lanes, ' '"
    next_run_state = f"""named_struct(
        'heads', transform(run.heads, head -> IF(head.first = chosen.first, {build_head_sql("head", "head.done + 1")}, head)),
        'turns', concat(run.turns, {turn_token}))"""
    cutoff_head = f"try_element_at(filter(state.heads, head -> head.release <= opening), {RUN_SLOTS})"
    is_candidate = (
        f"head.release < opening + {RUN_SLOTS} AND (bar IS NULL OR head <= bar)"
    )
    run_result = f"""aggregate(sequence(opening, least(opening + {RUN_SLOTS}, stop) - 1),
        named_struct('heads', filter(state.heads, head -> {is_candidate}), 'turns', ''),
        (run, slot) -> {_let_sql("chosen", earliest_head, next_run_state)})"""
    next_segment_state = f"""named_struct(
        'heads', sort_array(concat(filter(state.heads, head -> NOT ({is_candidate})), ended.heads)),
        'runs', concat(state.runs, array(binary(ended.turns))))"""
    segment_step = _let_sql(
        "bar", cutoff_head, _let_sql("ended", run_result, next_segment_state)
    )
    initial_heads = f"sort_array(transform(cohorts, (cohort, place) -> {build_head_sql('cohort', initial_count)}))"
    return f"""aggregate(sequence(start, stop - 1, {RUN_SLOTS}),
        named_struct('heads', {initial_heads}, 'runs', CAST(array() AS array<binary>)), (state, opening) -> {segment_step})"""


def _multiply_sql(left: str, right: str | int, period: int) -> str:
    """Return SQL for the exact product of two values up to `period`. Decimals are slow, so prefer longs when safe."""
    return f"CAST({left} AS {'long' if period <= MAX_LONG_PERIOD else 'decimal(19)'}) * {right}"


def _let_sql(name: str, value: str, body: str) -> str:
    """Return SQL for `body` with `value` evaluated once as `name`. `aggregate` avoids the deep copy of `transform`."""
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"
