"""Reshaping between wide and long formats. Only `complete_grid` shuffles, and only aggregated rows."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave import design
from crosswave.functions.sql import sql_literal, quote_identifier
from crosswave.operators.columns import require_columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_rows(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    row_specs: Mapping[str | int, Mapping[str, str]],
) -> DataFrame:
    """Unpivot into several value columns at once.

    Each input row produces one row per entry in `row_specs`. The entry's key is stored in `label_col`, and its
    value maps output columns to SQL expressions.
    """
    value_cols = list(next(iter(row_specs.values())))
    structs = (
        "struct("
        + ", ".join(
            [
                f"{sql_literal(key)} AS {quote_identifier(label_col)}",
                *(f"{exprs[name]} AS {quote_identifier(name)}" for name in value_cols),
            ]
        )
        + ")"
        for key, exprs in row_specs.items()
    )
    return df.selectExpr(
        *map(quote_identifier, id_cols), f"inline(array({', '.join(structs)}))"
    )


def pivot_plausible_values(
    wide_df: DataFrame,
    scales: Sequence[str] | None = None,
    id_cols: Sequence[str] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per student and plausible value `i`, with a column per scale (default: all scales present).

    `i` runs up to the number of plausible values in the student's cycle, even if the scores are null.
    `id_cols` (default: all columns that are not unpivoted) are repeated on each row and must include `cycle`.

    If `order` is given, rows are sorted within partitions before unpivoting. Spark propagates that ordering to the
    long rows, so a write partitioned by the leading `order` columns does not need another sort.
    """
    scales = scales or design.infer_scales(wide_df.columns)
    pv_cols = [
        name for scale in scales for name in design.plausible_value_columns(scale)
    ]
    require_columns(wide_df.columns, pv_cols, "The wide dataset")
    if id_cols is None:
        id_cols = [name for name in wide_df.columns if name not in pv_cols]
    exprs_by_draw = {
        i: {scale: quote_identifier(f"pv{i}{scale}") for scale in scales}
        for i in range(1, design.MAX_PLAUSIBLE_VALUES + 1)
    }
    if order:
        when_clauses = {
            scale: " ".join(
                f"WHEN {i} THEN {exprs[scale]}" for i, exprs in exprs_by_draw.items()
            )
            for scale in scales
        }
        score_exprs = (
            f"CASE _draw {sql} END AS {quote_identifier(scale)}"
            for scale, sql in when_clauses.items()
        )
        return _repeat_per_draw_sorted(wide_df, order).selectExpr(
            *map(quote_identifier, id_cols), "_draw AS i", *score_exprs
        )
    return unpivot_rows(wide_df, id_cols, "i", exprs_by_draw).filter(
        F.col("i") <= design.num_plausible_values_expr()
    )


def _repeat_per_draw_sorted(wide_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort within partitions, then repeat each student row once per `_draw`.

    Spark preserves output ordering through a broadcast join, but not through `explode`. The `observe` call prevents
    the optimizer from eliminating the sort, which it would treat as redundant directly before a join.
    """
    draw_counts_df = wide_df.sparkSession.sql(
        f"SELECT explode(array({design.MIN_PLAUSIBLE_VALUES}, {design.MAX_PLAUSIBLE_VALUES})) AS _draws"
    )
    draws_df = draw_counts_df.selectExpr(
        "_draws", "explode(sequence(1, _draws)) AS _draw"
    )
    students_df = wide_df.sortWithinPartitions(*order).observe(
        f"pivoted_{uuid.uuid4().hex}", F.count("*").alias("students")
    )
    return students_df.join(
        F.broadcast(draws_df), design.num_plausible_values_expr() == F.col("_draws")
    )


def unpivot_scores(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    scales: Sequence[str],
    label_col: str = "scale",
) -> DataFrame:
    """Unpivot to one row per student, scale and plausible value, with the value in `score`. Null scores are kept."""
    return union_by_name(
        wide_df.select(
            *id_cols,
            F.lit(scale).alias(label_col),
            F.posexplode(F.array(design.plausible_value_columns(scale))),
        )
        .filter(F.col("pos") < design.num_plausible_values_expr())
        .select(*id_cols, label_col, F.col("col").alias("score"))
        for scale in scales
    )


def complete_grid(
    df: DataFrame,
    unit_cols: Sequence[str],
    count_cols: Sequence[str],
    cycles: Sequence[int] = design.CYCLES,
) -> DataFrame:
    """Sum `count_cols` per unit and cycle, zero-filling the cycles in which a unit has no rows."""
    exploded_df = df.withColumnRenamed("cycle", "_seen_in").withColumn(
        "cycle", F.explode(F.lit(list(cycles)))
    )
    sum_exprs = (
        F.expr(
            f"sum(IF(_seen_in = cycle, {quote_identifier(name)}, 0)) AS {quote_identifier(name)}"
        )
        for name in count_cols
    )
    return exploded_df.groupBy("cycle", *unit_cols).agg(*sum_exprs)


def add_country_rows(df: DataFrame) -> DataFrame:
    """Emit each row twice: unchanged at `level` 'region', and keyed by its country at `level` 'country'."""
    id_cols = [name for name in df.columns if name not in ("economy", "region")]
    exprs_by_level = {
        "region": {"economy": "economy", "region": "region"},
        "country": {"economy": "country", "region": "country"},
    }
    return unpivot_rows(df, id_cols, "level", exprs_by_level)
