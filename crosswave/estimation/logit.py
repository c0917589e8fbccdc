"""Logistic, multinomial and proportional-odds regression, fitted for all groups in parallel."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crosswave.estimation import likelihoods
from crosswave.estimation.likelihoods import (
    MAX_NEWTON_STEPS,
    Derivatives,
    Model,
    ProportionalOdds,
    Search,
)
from crosswave.functions.numbers import to_single_precision
from crosswave.functions.recodes import level_rank
from crosswave.functions.sql import quote_identifier
from crosswave.operators.blocks import (
    BLOCK_KEY,
    Blocks,
    kept_for_passes,
    per_block,
    sum_arrays,
)
from crosswave.operators.joins import join_group_summary, join_null_safe
from crosswave.runtime import materialize, pin_as_table

SOLVER_STATE_SCHEMA = pa.schema(
    {
        "group_id": pa.int64(),
        "blocks": pa.int32(),
        "class_count": pa.int32(),
        "best": pa.list_(pa.float64()),
        "step": pa.list_(pa.float64()),
        "value": pa.float64(),
        "converged": pa.bool_(),
    }
)
PARTIAL_SCHEMA = pa.schema(
    {"group_id": pa.int64(), "derivatives": pa.list_(pa.float64())}
)


def standardize_predictors(predictors: Sequence[str]) -> list[str]:
    """Return SQL that standardizes the predictors with `fit_logit`'s `centres` and `scales`. Nulls are mean-imputed."""
    return [
        f"coalesce(try_divide(double({quote_identifier(name)}) - centres[{index}], scales[{index}]), 0D)"
        for index, name in enumerate(predictors)
    ]


def fit_logit(
    df: DataFrame,
    by: Sequence[str],
    key: Sequence[str],
    target: str,
    predictors: Sequence[str],
    *,
    levels: Sequence[str] | None = None,
    ridge: float = 0.0,
    tolerance: float = 1e-13,
    max_steps: int = MAX_NEWTON_STEPS,
) -> DataFrame:
    """Fit `target` on `predictors` by unweighted maximum likelihood, in each group where the target is observed.

    Given `levels` in ascending order, fits a proportional-odds model; otherwise every label is an unordered class.
    Returns each group's observed `classes` and its `coefficients` on the scale of `standardize_predictors`, laid out
    as in `crosswave.estimation.likelihoods`. The coefficients are null for a single-class group. A fit that has not
    converged after `max_steps` raises an error that names its group.

    A single-block group is fitted within one task. A larger group is warm-started from the fit of its first block
    and then takes Newton steps on derivatives summed over all blocks, so it also reaches the exact maximum.
    """
    class_order = level_rank(target, levels) if levels else F.col(target)
    observed_df = df.withColumn("_order", class_order).dropna(subset=["_order"])
    features = [
        F.expr(sql).alias(f"x{index}")
        for index, sql in enumerate(standardize_predictors(predictors))
    ]
    outcome = (F.array_position("classes", F.col(target)) - 1).alias("y")
    blocks = Blocks(_profile_groups(observed_df, by, target, predictors), by)
    has_multiple_classes = F.size("classes") > 1
    assigned_df = blocks.deal(observed_df, key, ["classes", "centres", "scales"]).where(
        has_multiple_classes
    )
    training_df = blocks.gather(
        assigned_df.select(*BLOCK_KEY, "blocks", outcome, *features)
    )

    solver = _Newton(bool(levels), len(predictors) + 1, ridge, tolerance, max_steps)
    modelled_groups_df = blocks.groups.where(has_multiple_classes)
    first_blocks_df = modelled_groups_df.selectExpr(
        "group_id", "blocks", "size(classes) AS class_count", "0 AS block"
    )
    states_df = blocks.run(
        solver.fit_block,
        training_df.where("block = 0"),
        first_blocks_df,
        from_arrow_schema(SOLVER_STATE_SCHEMA),
    )
    if blocks.has_split_groups:
        states_df = _fit_distributed_groups(
            blocks, training_df.where("blocks > 1"), solver, materialize(states_df)
        )

    convergence_error = F.raise_error(
        F.format_string(
            "The fit did not converge in the group (%s)", F.concat_ws(", ", *by)
        )
    )
    coefficients = F.when(~F.col("converged"), convergence_error).otherwise(
        F.zip_with("best", "step", lambda a, b: a + b)
    )
    fitted_df = blocks.groups.join(states_df, "group_id", "left")
    return fitted_df.select(
        *by, "classes", "centres", "scales", coefficients.alias("coefficients")
    )


def fit_simple_logit(
    df: DataFrame, by: Sequence[str], key: Sequence[str], target: str, predictor: str
) -> DataFrame:
    """Fit an unpenalized logistic regression of a boolean on one predictor, per group.

    `students` counts the complete cases. The likelihood has a finite maximum if and only if the two classes overlap
    on the predictor; `has_fit` indicates whether they do.
    """
    positives, negatives = (
        f"IF({prefix}{quote_identifier(target)}, {quote_identifier(predictor)}, NULL)"
        for prefix in ("", "NOT ")
    )
    groups_df = materialize(
        df.groupBy(*by).agg(
            F.expr(
                f"count({quote_identifier(target)}, {quote_identifier(predictor)}) AS students"
            ),
            F.expr(
                f"coalesce(max({positives}) > min({negatives}) AND max({negatives}) > min({positives}), false) AS has_fit"
            ),
        )
    )
    training_df = join_group_summary(
        df.dropna(subset=[predictor]),
        groups_df.where("has_fit").select(*by),
        by,
        "left_semi",
    )
    coefficients_df = fit_logit(training_df, by, key, target, [predictor]).selectExpr(
        *map(quote_identifier, by),
        "coefficients[0] - coefficients[1] * centres[0] / scales[0] AS intercept",
        "coefficients[1] / scales[0] AS slope",
    )
    return join_null_safe(groups_df, coefficients_df, by)


def _profile_groups(
    observed_df: DataFrame, by: Sequence[str], target: str, predictors: Sequence[str]
) -> DataFrame:
    """Compute each group's row count and sorted classes, and each predictor's centre (mean) and scale (range / 4)."""
    indices = range(len(predictors))
    class_stats_df = observed_df.groupBy(*by, "_order", target).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(
                f"{agg_name}(double({quote_identifier(name)})) AS _{agg_name}_{index}"
            )
            for index, name in enumerate(predictors)
            for agg_name in ("count", "sum", "min", "max")
        ),
    )
    means = (
        F.expr(f"try_divide(sum(_sum_{index}), sum(_count_{index}))")
        for index in indices
    )
    return class_stats_df.groupBy(*by).agg(
        F.sum("rows").alias("rows"),
        F.expr(
            f"sort_array(collect_list(struct(_order, {quote_identifier(target)} AS label))).label AS classes"
        ),
        F.array(*map(to_single_precision, means)).alias("centres"),
        F.array(
            *(
                F.expr(f"(max(_max_{index}) - min(_min_{index})) / 4")
                for index in indices
            )
        ).alias("scales"),
    )


def _fit_distributed_groups(
    blocks: Blocks, training_df: DataFrame, solver: "_Newton", states_df: DataFrame
) -> DataFrame:
    """Take one Newton step per pass for all unconverged multi-block groups, until all converge or `max_steps` is hit."""
    is_pending = F.expr("blocks > 1 AND NOT converged")
    with kept_for_passes(training_df) as cached_df:
        for _ in range(solver.max_steps):
            pending_df = states_df.where(is_pending)
            if pending_df.isEmpty():
                break
            block_states_df = per_block(pending_df)
            partials_df = blocks.run(
                solver.differentiate_block,
                cached_df,
                block_states_df,
                from_arrow_schema(PARTIAL_SCHEMA),
            )
            summed_df = pending_df.join(
                sum_arrays(partials_df, "group_id", "derivatives", "derivatives"),
                "group_id",
            )
            updated_df = summed_df.mapInArrow(solver.advance, states_df.schema)
            states_df = pin_as_table(
                states_df.where(~is_pending).unionByName(updated_df), "fits"
            )
    return states_df


@dataclass(frozen=True)
class _Newton:
    """Executor-side steps of the Newton solver: fit a block, compute a block's derivatives, and update the state."""

    is_ordered: bool
    width: int
    ridge: float
    tolerance: float
    max_steps: int

    def fit_block(self, rows: pa.Table, states: pa.Table) -> pa.Table:
        results = []
        for state in states.to_pylist():
            model, (x, y) = self._model(state), self._arrays(rows)
            uniform_start = model.start(np.ones(model.classes), self.width)
            search = Search(uniform_start, np.zeros(len(uniform_start)))
            if len(np.unique(y)) == model.classes:
                search = likelihoods.maximize(
                    model, x, y, self._precision(model), self.tolerance, self.max_steps
                )
            if state["blocks"] > 1:
                # A block may be separable even if its group is not; its diverging fit would be a poor warm start.
                is_stable = search.converged and np.abs(search.trial).max() < 20
                search = Search(
                    search.trial if is_stable else uniform_start,
                    np.zeros(len(uniform_start)),
                )
            results.append({**state, **search._asdict()})
        return pa.Table.from_pylist(results, SOLVER_STATE_SCHEMA)

    def differentiate_block(self, rows: pa.Table, states: pa.Table) -> pa.Table:
        results = []
        for state in states.to_pylist():
            derivatives = likelihoods.block_derivatives(
                self._model(state), self._search(state).trial, *self._arrays(rows)
            )
            results.append(
                {"group_id": state["group_id"], "derivatives": derivatives.flat()}
            )
        return pa.Table.from_pylist(results, PARTIAL_SCHEMA)

    def advance(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for state in batch.to_pylist():
                model = self._model(state)
                derivatives, _ = Derivatives.from_flat(
                    model, self.width, np.array(state["derivatives"])
                )
                search = self._search(state).advance(
                    model, derivatives, self._precision(model), self.tolerance
                )
                results.append({**state, **search._asdict()})
            yield pa.RecordBatch.from_pylist(results, SOLVER_STATE_SCHEMA)

    def _model(self, state: dict) -> Model:
        num_classes = state["class_count"]
        return (
            ProportionalOdds(num_classes)
            if self.is_ordered
            else likelihoods.unordered_model(num_classes, self.width)
        )

    def _arrays(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        predictors = (rows[f"x{index}"].to_numpy() for index in range(self.width - 1))
        return np.vstack([np.ones(len(rows)), *predictors]), rows["y"].to_numpy()

    def _precision(self, model: Model) -> np.ndarray:
        return self.ridge * model.is_slope(self.width)

    @staticmethod
    def _search(state: dict) -> Search:
        return Search(np.array(state["best"]), np.array(state["step"]), state["value"])
