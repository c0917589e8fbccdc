"""Find the minimum-cost edits that make turns alternate between user and assistant, after at most one system turn.

Turns are aligned against the alternating string of role initials at every feasible length (Wagner and Fischer,
1974). The best cost so far bounds which lengths are tried and which diagonals of each dynamic programming (DP) table
are computed (Ukkonen, 1985). An edit script has one letter per edit: D (delete), I (insert), K (keep) or R (reassign
role). Ties in cost go to the lexicographically smallest script.

A pattern encodes each turn as one character: `BLANK`, `DUPLICATE`, or the role initial (x for other roles), in upper
case if the turn is truncated. A state is the last role initial of the repaired conversation so far. A run is a
sequence of consecutive turns. Insertions are attached to the following turn, so no edit script of a run is a prefix
of another, and the optimal path through two runs is composed of optimal paths through each.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

EDIT_COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
BLANK, DUPLICATE = "b", "d"
START, END = "", "$"
STATES = (START, "s", "u", "a")
ROLES = {"u": "user", "a": "assistant"}

# Alignment time is cubic in the number of turns, so longer runs are split into chunks and their paths chained.
PIECE_TURNS = 16
CHUNK_CACHE_SIZE = 1 << 14

# Maps each reachable exit state of a run to (cost, edit script, number of repaired turns).
BestPaths = dict[str, tuple[int, str, int]]
# Maps each entry state to a run's best paths, with each edit script replaced by its single-digit sort rank.
TransitionSummary = dict[str, BestPaths]


class Aligner:
    """Aligns patterns of any length, caching results per chunk. A conversation's last pattern ends with `END`."""

    def __init__(self):
        self._piece = lru_cache(CHUNK_CACHE_SIZE)(align_chunk)

    def summary(self, pattern: str) -> TransitionSummary:
        """Return the transition summary needed to combine this run with the rest of the conversation."""
        return summarize_runs(self._pieces(pattern))

    def edits(
        self, pattern: str, entry: str, leave: str
    ) -> list[list[tuple[str, str | None, int | None]]]:
        """Return each turn's edits on the best path between two states, as (edit, new role, repaired position)."""
        edits_by_turn = [[] for _ in pattern.removesuffix(END)]
        state = entry
        position = 0
        turn_index = 0
        for edit in chain_paths(self._pieces(pattern), entry)[leave][1]:
            if edit != "D":
                state = (
                    pattern[turn_index].lower()
                    if edit == "K"
                    else "a" if state == "u" else "u"
                )
            step = (
                edit,
                ROLES[state] if edit in "IR" else None,
                None if edit == "D" else position,
            )
            edits_by_turn[min(turn_index, len(edits_by_turn) - 1)].append(step)
            position = position + (edit != "D")
            turn_index = turn_index + (edit != "I")
        return edits_by_turn

    def _pieces(self, pattern: str) -> list[Callable[[str], BestPaths]]:
        return [
            partial(self._piece, pattern[i : i + PIECE_TURNS])
            for i in range(0, len(pattern), PIECE_TURNS)
        ]


def chain_paths(runs: Iterable[Callable[[str], BestPaths]], entry: str) -> BestPaths:
    """Return the best paths from `entry` through consecutive runs, each a function from entry state to best paths."""
    paths = {entry: (0, "", 0)}
    for run in runs:
        previous_paths, paths = paths, {}
        for state, (cost, script, length) in previous_paths.items():
            for leave, (run_cost, run_script, run_length) in run(state).items():
                path = cost + run_cost, script + run_script, length + run_length
                paths[leave] = min(paths.get(leave, path), path)
    return paths


def summarize_runs(runs: list[Callable[[str], BestPaths]]) -> TransitionSummary:
    """Combine consecutive runs into one transition summary, whose size is independent of the number of turns."""
    summary = {}
    for entry in STATES:
        paths = sorted(chain_paths(runs, entry).items(), key=lambda item: item[1][1])
        summary[entry] = {
            leave: (cost, str(rank), length)
            for rank, (leave, (cost, _, length)) in enumerate(paths)
        }
    return summary


def trace_best_path(
    summaries: list[TransitionSummary], entry: str, leave: str, offset: int
) -> Iterator[tuple[str, str, int]]:
    """Yield each run's entry state, exit state and repaired turn offset along the best path between two states."""
    ranks = chain_paths([summary.get for summary in summaries], entry)[leave][1]
    for summary, rank in zip(summaries, ranks):
        leave, length = next(
            (state, path[2])
            for state, path in summary[entry].items()
            if path[1] == rank
        )
        yield entry, leave, offset
        entry, offset = leave, offset + length


def align_chunk(pattern: str, entry: str) -> BestPaths:
    """Return the best path from `entry` through a short chunk of turns to each reachable exit state."""
    turns = pattern.removesuffix(END)
    is_final = pattern.endswith(END)
    # An optimal alignment never inserts more than one turn before an existing turn, or more than two at the end.
    alternating = ("au" if entry == "u" else "ua") * (_count_usable_turns(turns) + 1)
    templates = [alternating, "s" + alternating] if entry == START else [alternating]
    targets: dict[str, list[str]] = {}
    for target in dict.fromkeys(
        template[:length]
        for template in templates
        for length in range(len(template) + 1)
    ):
        leave = (entry + target)[-1:]
        if not is_final or leave in (START, "a"):
            targets.setdefault(END if is_final else leave, []).append(target)
    paths = {
        leave: _find_best_alignment(turns, candidates, is_final)
        for leave, candidates in targets.items()
    }
    return {leave: path for leave, path in paths.items() if path[0] < math.inf}


def _count_usable_turns(turns: str) -> int:
    return len(turns) - turns.count(BLANK) - turns.count(DUPLICATE)


def _find_best_alignment(
    turns: str, targets: list[str], is_final: bool
) -> tuple[float, str, int]:
    num_usable = _count_usable_turns(turns)
    num_truncated = sum(map(str.isupper, turns))
    base_cost = (
        EDIT_COSTS["D"] * (len(turns) - num_usable) + TRUNCATED_COST * num_truncated
    )

    def min_indel_cost(length_diff: int) -> int:
        """Return a lower bound on the extra cost of changing the number of turns by `length_diff`."""
        insertions = max(length_diff, 0)
        deletions = max(-length_diff, 0)
        return (
            EDIT_COSTS["I"] * insertions
            + EDIT_COSTS["D"] * deletions
            - TRUNCATED_COST * min(deletions, num_truncated)
        )

    def align(target: str, slack: float) -> tuple[float, str, int]:
        length_diff = len(target) - num_usable
        band = [
            d
            for d in range(-num_usable, len(target) + 1)
            if min_indel_cost(d) + min_indel_cost(length_diff - d) <= slack
        ]
        return *_wagner_fischer(turns, target, band, is_final), len(target)

    candidates = sorted(
        (min_indel_cost(len(target) - num_usable), target) for target in targets
    )
    best = align(candidates[0][1], candidates[0][0])
    for lower_bound, target in candidates:
        if base_cost + lower_bound > best[0]:
            break
        best = min(best, align(target, best[0] - base_cost))
    return best


def _wagner_fischer(
    turns: str, target: str, band: list[int], is_final: bool
) -> tuple[float, str]:
    """Return the minimum cost and lexicographically smallest edit script of a banded alignment.

    `band` lists the allowed diagonals, each defined as the remaining target length minus the remaining usable turns.
    The DP table is filled backwards so that the traceback visits edits in order and can break ties lexicographically.
    """
    size = len(target)
    num_usable = 0
    backpointers = []
    # A system turn cannot be created by an insertion or a role change.
    penalty = [math.inf if initial == "s" else 0 for initial in target + END]
    next_row = [
        EDIT_COSTS["I"] * (size - j) + penalty[j] if is_final or j == size else math.inf
        for j in range(size + 1)
    ]
    next_row.append(math.inf)
    for turn in reversed(turns):
        retain_cost = (
            math.inf if turn in (BLANK, DUPLICATE) else TRUNCATED_COST * turn.isupper()
        )
        num_usable += retain_cost < math.inf
        row, row_edits = [math.inf] * (size + 2), {}
        for j in range(
            min(size, size - num_usable - band[0]),
            max(0, size - num_usable - band[-1]) - 1,
            -1,
        ):
            edit, edit_cost = (
                ("K", EDIT_COSTS["K"])
                if turn.lower() == target[j : j + 1]
                else ("R", EDIT_COSTS["R"] + penalty[j])
            )
            row[j], row_edits[j] = min(
                (EDIT_COSTS["D"] + next_row[j], "D"),
                (EDIT_COSTS["I"] + penalty[j] + row[j + 1], "I"),
                (edit_cost + retain_cost + next_row[j + 1], edit),
            )
        next_row = row
        backpointers.append(row_edits)
    if next_row[0] == math.inf:
        return math.inf, ""

    script, j = "", 0
    for row_edits in reversed(backpointers):
        while row_edits[j] == "I":
            script, j = script + "I", j + 1
        script, j = script + row_edits[j], j + (row_edits[j] != "D")
    return next_row[0], script + "I" * (size - j)
