"""Measure overlap between corpus filters: the rows each removes in any order, and its Shapley share of all removals.

The filters are modelled as a cooperative game in which a coalition's worth is the number of rows that fail any of
its members. The potential function (Hart and Mas-Colell, 1989) is computed bottom-up from the empty coalition, and a
filter's Shapley value is the potential of all filters minus the potential without that filter. The rows removed at
each step of a filter order are the difference in worth between two coalitions.

The filters are therefore evaluated only once, regardless of the number of orders. A coalition is represented as a
bitmask, with bit n for filter n.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.functions.sql import quote_identifier
from crosswave.llm.frames import unpack_row, with_group_minimum
from crosswave.runtime import pin_as_table

# The per-coalition arrays double in size with each additional filter.
MAX_FILTERS = 10
STEP_TYPE = "array<struct<filter_order: string, step: int, filter_name: string, own: int, earlier: int>>"


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that fails a row if any row with a smaller key has the same `value`, even if that row is filtered out.

    Null values are treated as empty strings. Null keys sort last, and rows with equal keys do not fail each other.
    """

    value: Column


def evaluate_filters(
    df: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    *,
    key: str = "doc_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return `key`, the `keep` columns and a bitmask of `failed` filters for every input row, including duplicates.

    A filter is a predicate that is true for failing rows; a null result passes. `failed` overwrites a `keep` column
    of the same name. Text of any length is read once and never shuffled: `DuplicateFilter` compares SHA-256 digests,
    and skewed digests are distributed across tasks. Empty input produces empty output.
    """
    _validate_filter_count(filters)
    failed_mask, digests = F.lit(0), {}
    for bit, rule in enumerate(filters.values()):
        if isinstance(rule, DuplicateFilter):
            value = F.coalesce(rule.value.cast("string"), F.lit(""))
            digests[bit] = F.unhex(F.sha2(value, 256)).alias(f"digest{bit}")
        else:
            failed_mask += F.when(rule, 1 << bit).otherwise(0)
    passthrough = F.struct(*map(quote_identifier, dict.fromkeys([key, *keep]))).alias(
        "row"
    )
    result = df.select(passthrough, failed_mask.alias("failed"), *digests.values())
    row_key = F.col("row")[key]
    if digests:
        result = pin_as_table(
            result.withColumn("number", F.monotonically_increasing_id()), "verdicts"
        )
    for bit in digests:
        result = with_group_minimum(
            result, f"digest{bit}", row_key, "first", spread_by="number"
        )
        is_duplicate = F.isnotnull("first") & ~row_key.eqNullSafe(F.col("first"))
        result = result.withColumn(
            "failed", F.col("failed") + F.when(is_duplicate, 1 << bit).otherwise(0)
        ).drop("first")
    return unpack_row(result, "failed")


@dataclass(frozen=True)
class FilterAttribution:
    """Coalition statistics for attributing removed rows to `filters` in each subset (`part`) of a corpus.

    `table` has one row per `part`, with its row count (`rows`) and arrays indexed by coalition bitmask: `worth`, the
    worth within each category of `losses`, and `potential`, which is multiplied by `scale` to keep it an integer.
    """

    table: DataFrame
    filters: tuple[str, ...]
    losses: tuple[str, ...]
    scale: int

    def shapley_values(self) -> DataFrame:
        """Return the `fail` count and `shapley_value` (mean removals over all orders) per `part` and `filter_name`."""
        per_filter = self.table.select(
            "*", F.posexplode(F.lit(list(self.filters))).alias("bit", "filter_name")
        )
        metrics = (
            "worth[own] AS fail",
            f"{self._marginal('potential')} / {self.scale} AS shapley_value",
        )
        return per_filter.withColumn("own", F.expr("shiftleft(1, bit)")).selectExpr(
            "part", "filter_name", *metrics
        )

    def audit_orders(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ","
    ) -> DataFrame:
        """Return one row per `part`, `filter_order` and 1-based `step`, by default for every filter permutation.

        Counts the rows `kept` after the step, `removed` by it, `redundant` (failing its filter but already removed),
        failing only its filter (`unique_fails`), and removed in each category of `losses`. `shapley` is the filter's
        removals summed over all permutations, including those not in `orders`.
        """
        masks = {name: 1 << bit for bit, name in enumerate(self.filters)}
        steps = []
        for order in permutations(self.filters) if orders is None else orders:
            if len(masks.keys() & order) < len(order):
                raise ValueError(f"The order {order} has an unknown or repeated filter")
            for position, name in enumerate(order):
                labels = {
                    "filter_order": separator.join(order),
                    "step": position + 1,
                    "filter_name": name,
                }
                steps.append(
                    {
                        **labels,
                        "own": masks[name],
                        "earlier": sum(map(masks.get, order[:position])),
                    }
                )

        def step_delta(array_sql: str) -> str:
            return f"({array_sql}[earlier | own] - {array_sql}[earlier])"

        return self.table.select(
            "*", F.inline(F.from_json(F.lit(json.dumps(steps)), STEP_TYPE))
        ).selectExpr(
            *("part", "filter_order", "step"),
            "rows - worth[earlier | own] AS kept",
            f"{step_delta('worth')} AS removed",
            f"worth[own] - {step_delta('worth')} AS redundant",
            f"{self._marginal('worth')} AS unique_fails",
            *(
                f"{step_delta(f'losses[{index}]')} AS {quote_identifier(name)}"
                for index, name in enumerate(self.losses)
            ),
            f"{self._marginal('potential')} * {math.factorial(len(masks)) // self.scale} AS shapley",
            "filter_name",
        )

    def _marginal(self, array_sql: str) -> str:
        """Return SQL for the marginal contribution of filter `own` to the coalition of all other filters."""
        full_mask = 2 ** len(self.filters) - 1
        return f"({array_sql}[{full_mask}] - {array_sql}[{full_mask} - own])"


def compute_filter_attribution(
    filter_results: DataFrame,
    filters: Iterable[str],
    *,
    part: str | None = None,
    losses: Mapping[str, Column] | None = None,
) -> FilterAttribution:
    """Compute coalition worths and potentials per `part` from the output of `evaluate_filters`, without collecting.

    `losses` maps names to predicates for row categories whose removals are counted separately, such as rows labelled
    good; a null result counts as false. A null or unspecified `part` becomes the empty string. Duplicate rows are each
    counted, and empty input produces no parts. Rows are pre-aggregated by part and failure bitmask before the shuffle
    to avoid skew.
    """
    names, losses = tuple(filters), losses or {}
    _validate_filter_count(names)
    full_mask = 2 ** len(names) - 1
    scale = math.lcm(*range(1, len(names) + 1))
    part_label = (
        F.coalesce(F.col(part).cast("string"), F.lit("")) if part else F.lit("")
    )
    loss_flags = F.array(*losses.values()).alias("kinds")
    counts = F.array(
        F.count("*"),
        *(F.count_if(F.col("kinds")[index]) for index in range(len(losses))),
    )
    mask_counts = (
        filter_results.select(part_label.alias("part"), "failed", loss_flags)
        .groupBy("part", "failed")
        .agg(counts.alias("counts"))
    )
    part_counts = mask_counts.groupBy("part").agg(
        F.expr("sum(counts[0]) AS rows"),
        F.expr("collect_list(struct(failed, counts)) AS cells"),
    )

    def worth_sql(count_index: int) -> str:
        return f"""transform(sequence(0, {full_mask}), coalition ->
            aggregate(cells, 0L, (total, cell) -> total + IF((cell.failed & coalition) > 0, cell.counts[{count_index}], 0)))"""

    # A coalition's worth equals the sum of its members' marginal contributions to the potential, so its potential
    # can be derived from those of the subsets with one member removed.
    subset_sum_sql = f"""aggregate(sequence(0, {len(names) - 1}), 0L, (total, bit) ->
        total + IF(getbit(coalition, bit) = 1, known[coalition - shiftleft(1, bit)], 0))"""
    potential_sql = f"""aggregate(sequence(1, {full_mask}), array(0L), (known, coalition) ->
        concat(known, array(({scale} * worth[coalition] + {subset_sum_sql}) DIV bit_count(coalition))))"""
    losses_sql = ", ".join(
        worth_sql(count_index) for count_index in range(1, len(losses) + 1)
    )
    worths = part_counts.selectExpr(
        "part", "rows", f"{worth_sql(0)} AS worth", f"array({losses_sql}) AS losses"
    )
    return FilterAttribution(
        worths.withColumn("potential", F.expr(potential_sql)),
        names,
        tuple(losses),
        scale,
    )


def _validate_filter_count(filters: Sequence[str] | Mapping) -> None:
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"There must be between 1 and {MAX_FILTERS} filters")
