"""Contrasts for formula-based models: simple effects at each factor level, and joint tests of whole effects.

Both depend on the covariance of the coefficients, so they cannot be derived from the output of `factor_model`. They are
computed from the fits for every weight and plausible value, and need no additional pass over the student data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from crosswave import design
from crosswave.estimation.analyses import pooled_intervals
from crosswave.estimation.factor_models import coefficient_arrays
from crosswave.estimation.formulas import Formula
from crosswave.estimation.wald import WaldTest, wald_test
from crosswave.functions.sql import sql_literal, quote_identifier


def effects_by_level(
    dataset: DataFrame,
    scale: str,
    formula: Formula,
    factor: str,
    by: Sequence[str] = ("country",),
) -> DataFrame:
    """Estimate the simple effects of the terms that interact with `factor` at each level, including the baseline.

    Returns one row per group, level and `term`, such as `sex=Male` in 2018, with the whole group's `students` count
    and the six `replicates.ESTIMATE_COLUMNS`. These are the estimates the term would have with that level as baseline.
    Other interacting predictors are held at their baseline, or at zero. Students are included as in `factor_fits`.
    """
    if factor in by:
        raise ValueError(f"{factor} has one level per group, since the groups go by it")
    keys = [*map(quote_identifier, by), "students", "i", "replicate"]
    level_effects_sql = f"inline({formula.at_each_level(factor, '_coefficients')}) AS ({quote_identifier(factor)}, term, coefficient)"
    fits = coefficient_arrays(dataset, scale, formula, by).selectExpr(
        *keys, level_effects_sql
    )
    return pooled_intervals(fits, [*by, factor, "term", "students"], "coefficient")


def effect_tests(
    dataset: DataFrame, scale: str, formula: Formula, by: Sequence[str] = ("country",)
) -> DataFrame:
    """Compute a `WaldTest` per group and `effect`, such as `cycle:sex`, of whether its `terms` are jointly zero.

    Testing an interaction shows whether a gap varies at all, and does not depend on the baselines. A predictor that is
    part of an interaction is tested at the baselines of the other predictors in it. A single-level factor has no terms
    and produces no row. The statistics are null if a fit has no unique solution, or if the terms are collinear across
    the replicates.

    Each task holds one effect's coefficients for the 81 weights and 10 plausible values, regardless of group size.
    """
    effects = [effect for effect in formula.effects if effect]
    if not effects:
        raise ValueError("The formula has no predictor to test")
    map_entries = (
        f"{sql_literal(':'.join(effect))}, {formula.part(effect, '_coefficients')}"
        for effect in effects
    )
    explode_effects_sql = (
        f"explode(map({', '.join(map_entries)})) AS (effect, coefficients)"
    )
    fits = coefficient_arrays(dataset, scale, formula, by)
    per_effect = fits.selectExpr(
        *map(quote_identifier, by), "students", "i", "replicate", explode_effects_sql
    )
    testable_effects = per_effect.withColumn("terms", F.size("coefficients")).filter(
        "terms > 0"
    )
    keys = [*by, "effect", "students", "terms"]

    def run_wald_test(table: pa.Table) -> pa.Table:
        coefficients = table.sort_by([("i", "ascending"), ("replicate", "ascending")])[
            "coefficients"
        ].combine_chunks()
        values = coefficients.flatten().fill_null(np.nan).to_numpy()
        stats = wald_test(
            values.reshape(-1, design.NUM_REPLICATES + 1, len(coefficients[0]))
        )._asdict()
        key_columns = {name: table[name][:1] for name in keys}
        return pa.table(
            key_columns
            | {name: pa.array([value], pa.float64()) for name, value in stats.items()}
        )

    stat_fields = (StructField(name, DoubleType()) for name in WaldTest._fields)
    return testable_effects.groupBy(*keys).applyInArrow(
        run_wald_test,
        StructType([*testable_effects.select(*keys).schema, *stat_fields]),
    )
