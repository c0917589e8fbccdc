"""All chat turns in this module are synthetic test data."""

import hashlib
import heapq
import random
import re
from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crosswave.llm import alignment
from crosswave.llm.conversations import (
    repair_conversations,
    build_repair_report,
    apply_repairs,
)
from tests.llm.support import to_spark_df, count_python_stages, collect_sorted
from tests.support import get_physical_plan

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def brute_force_repair(
    turns: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Find the minimum-cost edit script that makes (role, text, defect) turns a well-formed conversation.

    Searches all scripts in order of cost, breaking ties lexicographically.
    """
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, position, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:], script[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:], script[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, repaired
        transitions = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for original_role, text, defect in turns[position : position + 1]:
            transitions.append((4, "D", 1, []))
            if defect in (None, "truncated"):
                transitions.append((3 * bool(defect), "K", 1, [(original_role, text)]))
                transitions += [
                    (3 + 3 * bool(defect), "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, added in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    script + edit,
                    position + consumed,
                    (*repaired, *added),
                ),
            )


def reference_report(rows: list[tuple]) -> tuple:
    """Compute the expected report values for one conversation's (turn, role, text) rows."""
    seen, turns = set(), []
    for _, role, text in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        stripped = (text or "").strip(" \t\n\v\f\r")
        defects = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        turns.append((role or "", text, next(filter(defects.get, defects), None)))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    defect_counts = Counter(defect for _, _, defect in turns)
    cost, script, repaired = brute_force_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(defect_counts[defect] for defect in ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        *(
            cost,
            script,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        ),
    )


def make_random_conversations(lengths: list[int]) -> dict[int | None, list[tuple]]:
    rng = random.Random(5)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]

    def random_text() -> str | None:
        edge_case = rng.choice(
            [None, "", " \t\v", "Again.", "Again.", " ", "Cut off", "Fine!\n ", "好。"]
        )
        return (
            edge_case
            if rng.random() < 0.3
            else f"Line {rng.randrange(1000)}{rng.choice('..?,')}"
        )

    def random_turn(index: int) -> int | None:
        return None if rng.random() < 0.05 else index + rng.choice([0, 0, 0, 1])

    return {
        n
        or None: [
            (random_turn(k), rng.choice(roles), random_text()) for k in range(size)
        ]
        for n, size in enumerate(lengths)
    }


def make_conversations_df(spark, conversations: dict):
    return to_spark_df(
        spark,
        make_turns_table(
            [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
        ),
    )


@pytest.mark.parametrize("piece_turns", [2, 16])
def test_banded_alignment_finds_lexicographically_smallest_min_cost_script(
    monkeypatch, piece_turns
):
    monkeypatch.setattr(alignment, "PIECE_TURNS", piece_turns)
    rng = random.Random(1)
    aligner = alignment.Aligner()
    patterns = [
        pattern
        for length in range(1, 5)
        for pattern in product("suaxSUb", repeat=length)
    ]
    for pattern in patterns + [
        rng.choices("suuuaaaxSUAXbd", k=rng.randint(5, 50)) for _ in range(150)
    ]:
        turns = [
            (
                c.lower(),
                "",
                "blank" if c in "bd" else "truncated" if c.isupper() else None,
            )
            for c in pattern
        ]
        edits = aligner.edits(
            "".join(pattern) + alignment.END, alignment.START, alignment.END
        )
        assert (
            "".join(edit for turn_edits in edits for edit, _, _ in turn_edits)
            == brute_force_repair(turns)[1]
        ), pattern


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("assistant", "Well,"),
        ("user", "And?"),
    ]
    edits_df = repair_conversations(
        make_conversations_df(
            spark, {7: [(2 * n, *row) for n, row in enumerate(messages)]}
        )
    )
    assert build_repair_report(edits_df).first()[:8] == (7, 4, 0, 1, 1, 1, 10, "KKDKKI")
    expected = [*messages[:2], *messages[3:], ("assistant", "")]
    assert apply_repairs(edits_df).orderBy("turn").collect() == [
        (7, n, *row) for n, row in enumerate(expected)
    ]


@pytest.mark.parametrize("segment_turns", [512, 5], ids=["whole", "three levels"])
def test_reports_match_brute_force_search(spark, pretend_large, segment_turns):
    pretend_large(task_rows=50)
    conversations = make_random_conversations(
        [12, 110, 25, 26, *(1 + n % 9 for n in range(150))]
    )
    edits_df = repair_conversations(
        make_conversations_df(spark, conversations), segment_turns=segment_turns
    )
    edits_df = to_spark_df(spark, edits_df.toArrow())
    actual = {row[0]: row[1:] for row in build_repair_report(edits_df).collect()}
    assert actual == {
        conv_id: reference_report(rows) for conv_id, rows in conversations.items()
    }

    repaired = collect_sorted(apply_repairs(edits_df), "turn")
    for conv_id in conversations:
        turns = [row for row in repaired if row["conv_id"] == conv_id]
        assert [row["turn"] for row in turns] == list(range(len(turns)))
        assert re.fullmatch("(s?(ua)+)?", "".join(row["role"][0] for row in turns))


def test_skewed_conversation_is_repaired_across_multiple_tasks(
    spark, pretend_large, settings
):
    pretend_large(task_rows=500)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(12_000).selectExpr(
        "IF(id < 4000, 0, id DIV 4) AS conv_id",
        "greatest(id, 2000) AS turn",
        "IF(id % 2 = 0 OR id < 2000, 'user', 'assistant') AS role",
        "concat('Line ', greatest(id, 2000), '.') AS text",
    )
    edits = (
        repair_conversations(df, segment_turns=64)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.edit for row in edits) == {"K": 10_000, "D": 2000}
    assert max(Counter(row.task for row in edits if row.conv_id == 0).values()) < 1000


def test_short_conversations_use_one_shuffle_and_one_python_stage(spark):
    edits_df = repair_conversations(
        make_conversations_df(spark, make_random_conversations([3, 4]))
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(edits_df), re.MULTILINE))
        == count_python_stages(edits_df)
        == 1
    )


def test_preserves_extra_columns_and_very_long_texts(spark):
    long_text = "word " * 2_000_000 + "end."
    conversations_df = make_conversations_df(
        spark, {1: [(0, "assistant", long_text)]}
    ).toDF("chat", "step", "speaker", "said")
    df = conversations_df.selectExpr(
        "*", "'mine' AS text", "'mine' AS pattern", "'mine' AS others", "'gone' AS Edit"
    )
    edits_df = repair_conversations(
        df, conversation="chat", turn="step", role="speaker", text="said"
    )
    assert apply_repairs(edits_df, turn="step", role="speaker").orderBy(
        "step"
    ).collect() == [
        (1, 0, "user", "", None, None, None),
        (1, 1, "assistant", long_text, "mine", "mine", "mine"),
    ]


def test_empty_table_produces_no_edits(spark):
    edits_df = repair_conversations(make_conversations_df(spark, {}))
    assert edits_df.collect() == build_repair_report(edits_df).collect() == []
