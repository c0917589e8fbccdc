"""Means and trends for the scales in a catalog, using the weights and plausible values that it specifies."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswave.estimation.analyses import COUNTRY_CYCLE, pooled_intervals
from crosswave.estimation.replicates import ESTIMATE_COLUMNS
from crosswave.functions.sql import quote_identifier, quote_identifiers
from crosswave.operators.reshape import union_by_name, unpivot_rows
from crosswave.operators.weighted import weighted_sums

CATALOG_SCHEMA = (
    "cycle int, scale string, domain string, is_major boolean, is_linked boolean"
)
SUMS_SCHEMA = "cycle int, country string, weight int, scale string, total double, sums array<double>"


class CatalogEntry(NamedTuple):
    """A catalog row: a scale in one cycle, with its counts of plausible values and replicate weights."""

    cycle: int
    scale: str
    domain: str | None
    is_major: bool
    is_linked: bool
    final_weights: str | None
    replicate_weights: str | None
    pvs: int
    rws: int

    @property
    def scores(self) -> list[str]:
        """Column names of the plausible values."""
        return [f"pv{i}{self.scale}" for i in range(1, self.pvs + 1)]

    @property
    def weights(self) -> tuple[str, ...]:
        """Column names of the final weight, followed by the replicate weights."""
        return self.final_weights, *(
            f"{self.replicate_weights}{r}" for r in range(1, self.rws + 1)
        )

    def lacks(self, columns: Collection[str]) -> list[str]:
        """Return the column groups ('scores', 'weights') that have any column missing from `columns`."""
        return [
            group
            for group in ("scores", "weights")
            if not all(name in columns for name in getattr(self, group))
        ]


def catalog_means(wide: DataFrame, catalog: Sequence[CatalogEntry]) -> DataFrame:
    """Estimate means and trends per cycle, country and catalog scale.

    Each row has the `students` count and the six `replicates.ESTIMATE_COLUMNS`. Linked rows also have the
    `score_change` and `change_std_error` since the country's `previous_cycle` with a linked row.
    Entries with missing score or weight columns are skipped. Those that share weights are aggregated in one scan.
    """
    spark = wide.sparkSession
    columns = set(wide.columns)
    entries_by_weights = {}
    for entry in catalog:
        if not entry.lacks(columns):
            entries_by_weights.setdefault(entry.weights, []).append(entry)
    sum_dfs = [
        _compute_score_sums(wide, weights, entries)
        for weights, entries in entries_by_weights.items()
    ]
    sums = union_by_name(sum_dfs or [spark.createDataFrame([], SUMS_SCHEMA)])

    group_keys = [*COUNTRY_CYCLE, "scale"]
    student_count = F.max(F.expr("IF(weight = 0, bigint(total), 0)")).over(
        Window.partitionBy(*group_keys)
    )
    per_pv = (
        sums.withColumn("students", student_count)
        .filter("students > 0 AND weight > 0")
        .select("*", F.posexplode("sums"))
    )
    means = per_pv.selectExpr(
        "*", "pos + 1 AS i", "weight - 1 AS replicate", "try_divide(col, total) AS mean"
    )
    catalog_df = spark.createDataFrame(
        list({entry[:5] for entry in catalog}), CATALOG_SCHEMA
    )
    pooled = pooled_intervals(means, [*group_keys, "students"], "mean").join(
        catalog_df, ["cycle", "scale"]
    )

    cycle_window = Window.partitionBy("country", "scale", "is_linked").orderBy("cycle")
    trend_exprs = {
        "previous_cycle": F.lag("cycle").over(cycle_window),
        "score_change": F.col("estimate") - F.lag("estimate").over(cycle_window),
        "change_std_error": F.hypot("std_error", F.lag("std_error").over(cycle_window)),
    }
    linked_trend_columns = (
        F.when(F.col("is_linked"), expr).alias(name)
        for name, expr in trend_exprs.items()
    )
    return pooled.select(
        *group_keys,
        "domain",
        "is_major",
        "is_linked",
        "students",
        *ESTIMATE_COLUMNS,
        *linked_trend_columns,
    )


def _compute_score_sums(
    wide: DataFrame, weights: Sequence[str], catalog: Sequence[CatalogEntry]
) -> DataFrame:
    """Compute the `total` weight and score `sums` of complete cases per scale and `weight`. Weight 0 is unweighted."""
    select_exprs, products, unpivot_spec = [], {}, {}
    for index, scale in enumerate(dict.fromkeys(entry.scale for entry in catalog)):
        scale_entries = [entry for entry in catalog if entry.scale == scale]
        num_pvs = f"CASE cycle {' '.join(f'WHEN {entry.cycle} THEN {entry.pvs}' for entry in scale_entries)} ELSE 0 END"
        scores = dict(
            enumerate(
                map(
                    quote_identifier,
                    max((entry.scores for entry in scale_entries), key=len),
                ),
                1,
            )
        )
        is_complete = "".join(
            f" AND ({i} > {num_pvs} OR {name} IS NOT NULL)"
            for i, name in scores.items()
        )
        select_exprs.append(f"tinyint({num_pvs} > 0{is_complete}) AS counts{index}")
        select_exprs += [f"{name} AS score{index}_{i}" for i, name in scores.items()]
        score_sums = {
            f"sum{index}_{i}": [f"counts{index}", f"score{index}_{i}"] for i in scores
        }
        products |= {f"total{index}": [f"counts{index}"], **score_sums}
        unpivot_spec[scale] = {
            "total": f"total{index}",
            "sums": f"slice(array({', '.join(score_sums)}), 1, {num_pvs})",
        }

    students = wide.filter(
        F.col("cycle").isin(*{entry.cycle for entry in catalog})
        & (F.col(quote_identifier(weights[0])) > 0)
    )
    projected = students.selectExpr(
        *COUNTRY_CYCLE,
        f"array(1D, {quote_identifiers(weights)}) AS weights",
        *select_exprs,
    )
    sums = weighted_sums(projected, COUNTRY_CYCLE, "weights", products)
    return unpivot_rows(sums, [*COUNTRY_CYCLE, "weight"], "scale", unpivot_spec)
