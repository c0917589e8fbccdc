"""Calibrate the old socioeconomic status scales against the new ones, using the two cycles released on both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave import design
from crosswave.functions.ids import drop_prefix, parse_id
from crosswave.functions.recodes import switch_on_cycle
from crosswave.operators.joins import join_versions
from crosswave.operators.ranking import head_per_group
from crosswave.operators.reshape import unpivot_rows

INPUTS = ("economy_iso", "school_oid", "student_oid", "escs", "hisei")

OVERLAP_CYCLES = (2012, 2015)

# Length of the raw id prefix that the releases omit, per cycle.
SCHOOL_PREFIX_LENGTH = {2012: 2, 2015: 3}
STUDENT_PREFIX_LENGTH = {2012: 0, 2015: 3}

PAIR_KEY = ("nth_cycle", "cnt", "schoolid", "studentid")
PAIR_VALUES = ("escs_prev", "escs_curr", "hisei_prev", "hisei_curr", "homepos_trend")
MEASURES = ("escs", "hisei")


def load_release_versions(
    students: DataFrame, trend_scores: DataFrame
) -> dict[str, DataFrame]:
    """Return the three published versions of the student indices, each keyed by `PAIR_KEY` with integer ids.

    Old values come from the student data (`delivered`), except the 2012 `escs`, which comes from `old_release`.
    """

    def select_with_join_key(
        df: DataFrame, school_id: Column, student_id: Column, *value_exprs: str
    ) -> DataFrame:
        parsed = df.withColumns(
            {"schoolid": parse_id(school_id), "studentid": parse_id(student_id)}
        )
        return parsed.selectExpr(*PAIR_KEY, "row_id", *value_exprs).dropna(
            subset=PAIR_KEY
        )

    def select_release(condition: str, *value_exprs: str) -> DataFrame:
        return select_with_join_key(
            trend_scores.filter(condition),
            F.col("schoolid"),
            F.col("studentid"),
            *value_exprs,
        )

    first_ordinal, second_ordinal = map(design.cycle_ordinal, OVERLAP_CYCLES)
    overlap_students = students.filter(F.col("cycle").isin(*OVERLAP_CYCLES))
    return {
        "delivered": select_with_join_key(
            overlap_students.withColumns(
                {"nth_cycle": design.cycle_ordinal_expr(), "cnt": F.col("economy_iso")}
            ),
            switch_on_cycle(
                {
                    cycle: drop_prefix("school_oid", n)
                    for cycle, n in SCHOOL_PREFIX_LENGTH.items()
                }
            ),
            switch_on_cycle(
                {
                    cycle: drop_prefix("student_oid", n)
                    for cycle, n in STUDENT_PREFIX_LENGTH.items()
                }
            ),
            "hisei AS hisei_prev",
            f"IF(nth_cycle = {second_ordinal}, escs, NULL) AS escs_delivered",
        ),
        "old_release": select_release(
            f"release_year = 2012 AND nth_cycle = {first_ordinal}",
            "escs_trend AS escs_released",
        ),
        "new_release": select_release(
            f"release_year = 2022 AND nth_cycle IN ({first_ordinal}, {second_ordinal})",
            "escs_trend AS escs_curr",
            "hisei_trend AS hisei_curr",
            "homepos_trend",
        ),
    }


def join_releases(versions: dict[str, DataFrame]) -> DataFrame:
    """Outer-join the `load_release_versions` into one row per student, with old (`_prev`) and new (`_curr`) indices."""
    joined = join_versions(list(versions.values()), PAIR_KEY, "row_id")
    return joined.withColumn(
        "escs_prev", F.coalesce("escs_released", "escs_delivered")
    ).select(*PAIR_KEY, *PAIR_VALUES)


def fit_linear(y: str, x: str) -> dict[str, str]:
    """Return SQL aggregates for the least squares fit of `y` on `x` over complete pairs; null where undefined."""
    x_varies, y_varies = (
        f"min(IF({other} IS NULL, NULL, {column})) < max(IF({other} IS NULL, NULL, {column}))"
        for column, other in ((x, y), (y, x))
    )
    regr_args = f"({y}, {x})"
    r_squared = f"try_divide(pow(regr_sxy{regr_args}, 2), regr_sxx{regr_args} * regr_syy{regr_args})"
    residual_ss = f"IF({y_varies} AND {r_squared} < 1 - 1e-14, regr_syy{regr_args} * (1 - {r_squared}), 0D)"
    return {
        "pairs": f"regr_count{regr_args}",
        "intercept": f"IF({x_varies}, regr_intercept{regr_args}, NULL)",
        "slope": f"IF({x_varies}, regr_slope{regr_args}, NULL)",
        "correlation": f"IF({x_varies} AND {y_varies}, sqrt({r_squared}), NULL)",
        "sigma": f"IF({x_varies}, sqrt(try_divide({residual_ss}, regr_count{regr_args} - 2)), NULL)",
    }


def fit_offset(y: str, x: str) -> dict[str, str]:
    """Return SQL aggregates for the offset model, in which `y` is `x` plus a constant."""
    return {"mean_offset": f"avg({y} - {x})", "offset_sigma": f"stddev_samp({y} - {x})"}


def calibrate_releases(pairs: DataFrame) -> DataFrame:
    """Fit the linear and offset models per `measure` and `scope`: each overlapping cycle, and 'all' for both combined.

    A `sigma_ratio` near 1 means that the offset model fits as well as the linear one.
    """
    scopes = {
        "all": "true",
        **{
            str(cycle): f"nth_cycle = {design.cycle_ordinal(cycle)}"
            for cycle in OVERLAP_CYCLES
        },
    }
    per_measure = unpivot_rows(
        pairs,
        ["nth_cycle"],
        "measure",
        {m: {"x": f"{m}_prev", "y": f"{m}_curr"} for m in MEASURES},
    )
    # Add a null placeholder row per measure, so all six result rows are returned even when there are no pairs.
    placeholders = pairs.sparkSession.range(1).select(
        F.explode(F.lit(list(MEASURES))).alias("measure")
    )
    per_scope = unpivot_rows(
        per_measure.unionByName(placeholders, allowMissingColumns=True),
        ["measure", "x"],
        "scope",
        {
            scope: {"y": f"IF({condition}, y, NULL)"}
            for scope, condition in scopes.items()
        },
    )
    agg_exprs = {**fit_linear("y", "x"), **fit_offset("y", "x")}
    fits = per_scope.groupBy("measure", "scope").agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
    return fits.withColumn("sigma_ratio", F.try_divide("offset_sigma", "sigma"))


def calibration_preview(pairs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first `limit` complete pairs per cycle and economy, numbered in `pair_no`, for scatter plots."""
    complete_pairs = pairs.dropna(subset=PAIR_VALUES)
    return head_per_group(
        complete_pairs,
        ["nth_cycle", "cnt"],
        ["schoolid", "studentid"],
        limit,
        "pair_no",
    )
