"""Repair the structure of chat transcripts: an optional system turn, then pairs of a user and an assistant turn.

Spark sorts the turns, detects faults and encodes each conversation as a pattern with one character per turn. Only
patterns are passed to `alignment`. Long conversations are split into segments whose transition summaries are merged
by tree aggregation. The best path is selected at the root and propagated down, so each segment can then be repaired
independently.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from crosswave.functions.recodes import apply_rules, recode_levels
from crosswave.functions.sql import quote_identifier
from crosswave.llm.alignment import (
    BLANK,
    EDIT_COSTS,
    DUPLICATE,
    END,
    START,
    TRUNCATED_COST,
    Aligner,
    trace_best_path,
    summarize_runs,
)
from crosswave.llm.frames import exclude_names, with_group_minimum
from crosswave.operators.joins import join_null_safe
from crosswave.operators.ranking import with_row_number
from crosswave.runtime import broadcast_if_small, pin_as_table

SEGMENT_TURNS = 512
PATTERN_CACHE_SIZE = 1024
RESULT_COLUMNS = (
    "number",
    "fault",
    "is_illegal",
    "edit",
    "cost",
    "position",
    "repaired_role",
    "is_last",
)
FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"

CORE_COLUMNS = ("conversation", "turn", "role", "text")
SORT_COLUMNS = CORE_COLUMNS[1:]
SEGMENT_KEYS = ("long_id", "segment")
SEGMENTED_COLUMNS = (
    *CORE_COLUMNS,
    "others",
    "number",
    "initial",
    "before",
    "pattern",
    "place",
    "entry",
    "leave",
    "offset",
)


def repair_conversations(
    df: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Compute the minimum-cost edits that make every conversation well formed.

    Returns one row per input row and per inserted turn. Turns are sorted by `turn`, role and text, with nulls first.
    The following columns are added, overwriting any input columns of the same name:

    - `number`: the 1-based row number in that order. An inserted turn takes the number of the next row, or of the
      last row if none follows.
    - `fault`: the first match among 'blank' (including null), 'duplicate' (the same role and text appeared earlier,
      which includes identical rows) and 'truncated' (does not end in `.`, `!` or `?`), or null.
    - `is_illegal`: whether the transition from the previous row's role initial is invalid. Any transition to or from
      a null role is invalid.
    - `edit` and its `cost`: K keeps the row (0), R reassigns its role (3), D deletes it (4; required for blank and
      duplicate rows), and I inserts an empty turn (3). Retaining a truncated row costs an extra 3. Ties go to the
      lexicographically smallest edit script.
    - `position` (0-based) and `repaired_role`: both null for a deleted row. Edits are ordered by `number` and
      `position`, nulls first, and `is_last` flags the final one.

    Inserted turns are null in all other columns. Rows with a null conversation ID are treated as one conversation.
    Text may be any length, and empty input produces empty output. Conversations longer than `segment_turns` are
    distributed across tasks without affecting the result; the rest need a single shuffle.
    """
    if segment_turns < 2:
        raise ValueError("segment_turns must be at least 2")
    input_cols = (conversation, turn, role, text)
    passthrough = F.struct(
        F.lit(True).alias("_present"),
        *map(quote_identifier, exclude_names(df.columns, [*input_cols, "_present"])),
    )
    initial = F.substring("role", 1, 1)
    turns = df.select(
        *(
            F.col(quote_identifier(name)).alias(core_name)
            for name, core_name in zip(input_cols, CORE_COLUMNS)
        ),
        passthrough.alias("others"),
    )
    turns = turns.withColumn(
        "initial", F.when(initial.isin(*"sua"), initial).otherwise("x")
    )

    long_sizes = (
        turns.groupBy("conversation")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > segment_turns)
    )
    long_conversations = pin_as_table(
        long_sizes.withColumn("long_id", F.monotonically_increasing_id()), "long"
    )
    if long_conversations.isEmpty():
        segmented = _assign_single_segment(turns)
    else:
        flagged = join_null_safe(
            turns, broadcast_if_small(long_conversations, pinned=True), ["conversation"]
        )
        long_segmented = _assign_segments(
            flagged.where("long_id IS NOT NULL"), segment_turns
        )
        segmented = _assign_single_segment(
            flagged.where("long_id IS NULL")
        ).unionByName(long_segmented)

    is_original = F.col("edit") != "I"
    core_names = {
        name.lower(): core_name for name, core_name in zip(input_cols, CORE_COLUMNS)
    }
    insert_defaults = {"conversation": F.col("conversation"), "text": F.lit("")}

    def restore_column(name: str) -> Column:
        core_name = core_names.get(name.lower())
        return (
            F.when(
                is_original, F.col(core_name) if core_name else F.col("others")[name]
            )
            .otherwise(insert_defaults.get(core_name))
            .alias(name)
        )

    return _with_edits(segmented).select(
        *map(restore_column, exclude_names(df.columns, RESULT_COLUMNS)), *RESULT_COLUMNS
    )


def apply_repairs(
    edits: DataFrame, *, turn: str = "turn", role: str = "role"
) -> DataFrame:
    """Apply the edits from `repair_conversations`, returning the original columns with turns renumbered from 0."""
    retained = edits.where("edit != 'D'").withColumns(
        {turn: F.col("position"), role: F.col("repaired_role")}
    )
    return retained.drop(*exclude_names(RESULT_COLUMNS, [turn, role]))


def build_repair_report(
    edits: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    text: str = "text",
) -> DataFrame:
    """Summarize the faults and edits from `repair_conversations`, with one row per conversation.

    Reports the number of `gaps` in the turn numbers, the row count per fault type, the number of `illegal` role
    transitions, the total `cost`, the edit script as `audit`, and `repaired_sha256`, the digest of the repaired turns
    formatted as `role:text` lines. A digest must be computed sequentially, so each conversation is streamed through a
    single task, which buffers only its edit script.
    """
    line = F.concat(
        F.expr("IF(position > 0, '\\n', '')"),
        "repaired_role",
        F.lit(":"),
        quote_identifier(text),
    ).cast("binary")
    sorted_edits = edits.repartition(
        quote_identifier(conversation)
    ).sortWithinPartitions(quote_identifier(conversation), "number", "position")
    steps = sorted_edits.select(
        *(
            F.col(quote_identifier(conversation)).alias("conversation"),
            F.col(quote_identifier(turn)).cast("long").alias("turn"),
        ),
        *("fault", "is_illegal", "cost", "edit", line.alias("line"), "is_last"),
    )
    schema = StructType(
        [*steps.schema[:-3], *DataType.fromDDL("audit string, repaired_sha256 string")]
    )
    gap_count_sql = "try_subtract(max(turn) - count(DISTINCT turn), min(turn) - 1)"
    report = (
        steps.mapInArrow(_with_digests, schema)
        .groupBy("conversation")
        .agg(
            F.expr(f"IF(count(turn) = 0, 0, {gap_count_sql}) AS gaps"),
            *(
                F.count_if(F.col("fault") == fault).alias(fault)
                for fault in FAULT_TYPES
            ),
            F.count_if("is_illegal").alias("illegal"),
            F.sum("cost").alias("cost"),
            *(F.max(name).alias(name) for name in ("audit", "repaired_sha256")),
        )
    )
    return report.withColumnRenamed("conversation", conversation)


def _encode_turn(is_duplicate: Column) -> Column:
    rules = [
        (~F.coalesce(F.col("text").rlike(NON_WHITESPACE_PATTERN), F.lit(False)), BLANK),
        (is_duplicate, DUPLICATE),
        (F.col("text").rlike(SENTENCE_END_PATTERN), F.col("initial")),
    ]
    return apply_rules(rules, default=F.upper("initial"))


def _full_path_columns() -> dict[str, Column]:
    return {"entry": F.lit(START), "leave": F.lit(END), "offset": F.lit(0).cast("long")}


def _assign_single_segment(turns: DataFrame) -> DataFrame:
    """Return `SEGMENTED_COLUMNS`, treating each conversation as a single segment."""
    turn_window = Window.partitionBy("conversation").orderBy(*SORT_COLUMNS)
    numbered = turns.withColumns(
        {
            "number": F.row_number().over(turn_window),
            "before": F.lag("initial").over(turn_window),
        }
    )
    first_occurrence = F.min("number").over(
        Window.partitionBy("conversation", "role", "text")
    )
    pattern_window = Window.partitionBy("conversation").orderBy("number")
    pattern = F.listagg("letter").over(
        pattern_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    encoded = numbered.withColumn(
        "letter", _encode_turn(F.col("number") > first_occurrence)
    )
    segment_cols = {
        "pattern": F.concat(pattern, F.lit(END)),
        "place": F.col("number") - 1,
        **_full_path_columns(),
    }
    return encoded.withColumns(segment_cols).select(*SEGMENTED_COLUMNS)


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments and return `SEGMENTED_COLUMNS`.

    Each row gets its index (`place`) in its segment's `pattern`, plus the best path through that segment.
    """
    turns_with_id = pin_as_table(
        turns.withColumn("copy", F.monotonically_increasing_id()), "turns"
    )
    numbered = with_row_number(
        turns_with_id, ["long_id"], [*SORT_COLUMNS, "copy"], "number"
    )
    segment_exprs = (
        f"(number - 1) DIV {segment_turns} AS segment",
        f"int((number - 1) % {segment_turns}) AS place",
    )
    numbered = pin_as_table(numbered.selectExpr("*", *segment_exprs), "numbered")

    hashed = numbered.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.struct("long_id", "role", "text")), 256))
    )
    encoded = hashed.select(
        *SEGMENT_KEYS,
        "number",
        "size",
        "initial",
        "digest",
        _encode_turn(F.lit(False)).alias("letter"),
    )
    letter_sql = f"IF(number > first AND letter != '{BLANK}', '{DUPLICATE}', letter) || IF(number = size, '{END}', '')"
    patterns = (
        with_group_minimum(encoded, "digest", "number", "first", spread_by="number")
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.expr(f"listagg({letter_sql}) WITHIN GROUP (ORDER BY number) AS pattern"),
            F.expr("listagg(initial) WITHIN GROUP (ORDER BY number) AS initials"),
        )
    )
    segments = pin_as_table(patterns, "segments")
    summary = _apply_row_udf(
        lambda: _with_json_output(Aligner().summary), "string", "pattern"
    )
    paths = _resolve_segment_paths(
        segments.select(*SEGMENT_KEYS, summary.alias("summary")), segment_turns
    )
    previous_initials = segments.selectExpr(
        "long_id", "segment + 1 AS segment", "right(initials, 1) AS previous"
    )
    segmented = numbered.join(
        segments.join(paths, list(SEGMENT_KEYS)).join(
            previous_initials, list(SEGMENT_KEYS), "left"
        ),
        list(SEGMENT_KEYS),
    )
    return segmented.withColumn(
        "before", F.expr("IF(place = 0, previous, substring(initials, place, 1))")
    ).select(*SEGMENTED_COLUMNS)


def _resolve_segment_paths(segments: DataFrame, fan_in: int) -> DataFrame:
    """Recursively merge segment summaries to find each segment's `entry`, `leave` and `offset` on the best path."""
    children = F.expr(
        "sort_array(collect_list(struct(child, summary))).summary AS children"
    )
    keyed_by_parent = segments.selectExpr(
        "long_id", f"segment DIV {fan_in} AS segment", "segment AS child", "summary"
    )
    parents = pin_as_table(
        keyed_by_parent.groupBy(*SEGMENT_KEYS).agg(children), "summaries"
    )

    def merge_summaries(summaries: list[str]) -> dict:
        return summarize_runs([json.loads(summary).get for summary in summaries])

    def trace_child_paths(summaries: list[str], *parent_path) -> list:
        return list(trace_best_path(list(map(json.loads, summaries)), *parent_path))

    if parents.where("segment > 0").isEmpty():
        parent_paths = parents.withColumns(_full_path_columns())
    else:
        merged = parents.select(
            *SEGMENT_KEYS,
            _apply_row_udf(
                lambda: _with_json_output(merge_summaries), "string", "children"
            ).alias("summary"),
        )
        parent_paths = parents.join(
            _resolve_segment_paths(merged, fan_in), list(SEGMENT_KEYS)
        )
    path_type = "array<struct<entry: string, leave: string, offset: long>>"
    child_paths = parent_paths.select(
        *SEGMENT_KEYS,
        F.posexplode(
            _apply_row_udf(
                lambda: trace_child_paths, path_type, "children", *_full_path_columns()
            )
        ),
    )
    return child_paths.selectExpr(
        "long_id", f"segment * {fan_in} + pos AS segment", "col.*"
    )


def _with_edits(segmented: DataFrame) -> DataFrame:
    """Explode each segmented row into one row per edit and add `RESULT_COLUMNS`."""

    def make_edit_lookup() -> Callable:
        cached_edits = lru_cache(PATTERN_CACHE_SIZE)(Aligner().edits)
        return lambda index, *args: cached_edits(*args)[index]

    edit_type = "array<struct<edit: string, new_role: string, advance: int>>"
    edit_arrays = segmented.withColumn(
        "edits",
        _apply_row_udf(
            make_edit_lookup, edit_type, "place", "pattern", "entry", "leave"
        ),
    )
    edits = edit_arrays.select("*", F.posexplode_outer("edits")).select("*", "col.*")
    letter = F.expr("substring(pattern, place + 1, 1)")
    is_original = F.col("edit") != "I"
    is_retained = F.col("edit") != "D"
    fault = F.when(
        is_original,
        apply_rules(
            zip(
                [letter == BLANK, letter == DUPLICATE, letter.isin(*"SUAX")],
                FAULT_TYPES,
            )
        ),
    )
    truncation_penalty = F.when(
        is_retained & (fault == "truncated"), TRUNCATED_COST
    ).otherwise(0)
    return edits.withColumns(
        {
            "number": F.col("number").cast("long"),
            "fault": fault,
            "is_illegal": is_original
            & F.isnotnull("before")
            & ~F.concat("before", "initial").isin(*VALID_ROLE_TRANSITIONS),
            "cost": recode_levels("edit", EDIT_COSTS) + truncation_penalty,
            "position": F.col("offset") + F.col("advance"),
            "repaired_role": F.when(is_retained, F.coalesce("new_role", "role")),
            "is_last": F.expr(
                f"substring(pattern, place + 2, 1) = '{END}' AND pos + 1 = size(edits)"
            ),
        }
    )


def _with_json_output(func: Callable) -> Callable:
    return lambda arg: json.dumps(func(arg))


def _apply_row_udf(
    func_factory: Callable[[], Callable], result_ddl: str, *columns: str
) -> Column:
    """Apply a row-wise function to `columns` as an Arrow UDF. Each task builds its own, so it can hold a cache."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def map_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array(
                list(map(func, *(column.to_pylist() for column in batch.flatten()))),
                arrow_type,
            )

    return map_rows(F.struct(*columns))


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the per-edit columns of sorted batches with an edit script and digest on each conversation's last row."""
    input_cols = ["edit", "line", "is_last"]
    script, hasher = bytearray(), hashlib.sha256()
    for batch in batches:
        scripts = [None] * len(batch)
        digests = [None] * len(batch)
        for index, (edit, line, is_last) in enumerate(
            zip(*(batch[name].to_pylist() for name in input_cols))
        ):
            script += edit.encode()
            hasher.update(line or b"")
            if is_last:
                scripts[index], digests[index] = script.decode(), hasher.hexdigest()
                script, hasher = bytearray(), hashlib.sha256()
        output_batch = batch.drop_columns(input_cols).append_column(
            "audit", pa.array(scripts, pa.string())
        )
        yield output_batch.append_column(
            "repaired_sha256", pa.array(digests, pa.string())
        )
