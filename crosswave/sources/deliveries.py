"""Read raw student deliveries, which come in a few table layouts, each with its own cycles and column names."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave.design import CYCLES
from crosswave.functions.sql import sql_literal, quote_identifier
from crosswave.operators.columns import (
    affix_selector,
    regex_selector,
    require_columns,
    resolve_columns,
)
from crosswave.operators.reshape import union_by_name
from crosswave.sources.manifest import Aliases, Manifest
from crosswave.sources.tables import read_table

# Maps each raw table to the cycles it contains.
LAYOUT_CYCLES = {
    "students_2000": (2000,),
    "students_2003_2012": (2003, 2006, 2009, 2012),
    "students_2015_2022": (2015, 2018, 2022),
}

# A record is uniquely identified by its cycle and its position in the delivery.
RECORD_KEY = ("cycle", "row_id")

# Plausible values, student weights and school weights are loaded even if the manifest does not list them.
SCORE_AND_WEIGHT_COLUMNS = (
    regex_selector("pv[0-9]+[a-z]+[0-9]?"),
    affix_selector("w_"),
    affix_selector("scweight"),
    affix_selector("wnrschb"),
)

# Answer columns read by harmonization, as name -> (data type, {first cycle it applies to: raw column}).
# An answer with no raw columns uses its own name in every cycle that asked it. The alias manifest overrides both.
ANSWER_SPECS = {
    "economy_iso": ("string", {2000: "cnt"}),
    "economy_id": ("string", {2000: "country", 2015: "cntryid"}),
    "subnatio": ("string", {}),
    "stratum_id": ("string", {}),
    "stratum": ("string", {}),
    "school_oid": ("string", {2000: "schoolid", 2015: "cntschid"}),
    "student_oid": ("string", {2000: "stidstd", 2015: "cntstuid"}),
    "test_language": ("string", {2000: "testlang", 2015: "langtest"}),
    "grade": ("double", {2000: "st02q01", 2003: "st01q01", 2012: "grade"}),
    "age": ("double", {}),
    "sex": ("string", {2000: "st03q01", 2006: "st04q01", 2015: "st004d01t"}),
    "home_language": (
        "string",
        {
            2000: "st17q01",
            2003: "st16q01",
            2006: "st12q01",
            2009: "st19q01",
            2012: "st25q01",
            2015: "st022q01ta",
        },
    ),
    "student_birthplace": ("string", {2000: "st16q01", 2003: None}),
    "mother_birthplace": ("string", {2000: "st16q02", 2003: None}),
    "father_birthplace": ("string", {2000: "st16q03", 2003: None}),
    "immig": ("string", {}),
    "misced": ("string", {}),
    "fisced": ("string", {}),
    "pared": ("double", {}),
    "hisei": ("double", {}),
    "escs": ("double", {}),
    "progn": ("string", {}),
    "mmins": ("double", {}),
    "math_time_answer": ("string", {2006: "st31q04", 2009: None}),
    "math_periods": ("double", {}),
    "period_minutes": ("double", {}),
}

# Answer columns that have a different name in the alias manifest.
MANIFEST_NAMES = {
    "school_oid": "cntschid",
    "student_oid": "cntstuid",
    "test_language": "lang_of_test",
    "sex": "gender",
}


@dataclass(frozen=True)
class Layout:
    """A raw table (batch or streaming) and the cycles it contains."""

    name: str
    cycles: tuple[int, ...]
    rows: DataFrame


def read_layouts(
    spark: SparkSession, folder: str, cycles: Sequence[int] = CYCLES
) -> list[Layout]:
    """Read the raw tables that contain any of `cycles`. Each keeps its own schema because column types drift."""
    layouts = []
    for name, table_cycles in LAYOUT_CYCLES.items():
        selected_cycles = tuple(cycle for cycle in table_cycles if cycle in cycles)
        if selected_cycles:
            df = read_table(spark, folder, name)
            layouts.append(
                Layout(
                    name,
                    selected_cycles,
                    (
                        df
                        if selected_cycles == table_cycles
                        else df.filter(F.col("cycle").isin(*selected_cycles))
                    ),
                )
            )
    return layouts


def union_cycles(
    layouts: Sequence[Layout],
    types: Mapping[str, str],
    resolve_source: Callable[[str, int], str | None],
    *,
    strict: bool,
) -> DataFrame:
    """Union all layouts into one row per raw record, with the record key and the columns in `types`.

    `resolve_source(name, cycle)` returns the raw column for an output column, or None. A raw column missing from its
    table raises an error if `strict` and is null otherwise. Each table is scanned once for all of its cycles.
    """
    dfs = []
    for layout in layouts:
        raw_types = dict(layout.rows.dtypes)
        sources = {
            name: {cycle: resolve_source(name, cycle) for cycle in layout.cycles}
            for name in types
        }
        if strict:
            require_columns(
                raw_types,
                (
                    raw
                    for by_cycle in sources.values()
                    for raw in by_cycle.values()
                    if raw
                ),
                layout.name,
            )
        select_exprs = [
            f"{_select_by_cycle_expr(by_cycle, raw_types, types[name])} AS {quote_identifier(name)}"
            for name, by_cycle in sources.items()
        ]
        dfs.append(layout.rows.selectExpr(*RECORD_KEY, *select_exprs))
    return union_by_name(dfs)


def align_aliases(
    layouts: Sequence[Layout], aliases: Aliases, types: Mapping[str, str]
) -> DataFrame:
    """Union all cycles under canonical column names. A column with no alias falls back to its own name, then to null."""
    return union_cycles(
        layouts,
        types,
        lambda name, cycle: aliases.get(name, {}).get(cycle, name),
        strict=False,
    )


def union_answers(
    layouts: Sequence[Layout],
    names: Iterable[str],
    measures: Aliases | None = None,
    manifest: Manifest | None = None,
) -> DataFrame:
    """Union the named `ANSWER_SPECS` columns and any numeric `measures` across cycles, as input to harmonization.

    Raw columns named by `measures` or `manifest` must exist. Default raw columns may be missing.
    """
    types = {name: ANSWER_SPECS[name][0] for name in names}
    aliases = manifest.columns if manifest else {}
    overrides = {
        name: aliases.get(MANIFEST_NAMES.get(name, name), {}) for name in types
    } | (measures or {})
    for layout in layouts:
        required_columns = (
            raw
            for sources in overrides.values()
            for cycle, raw in sources.items()
            if cycle in layout.cycles
        )
        require_columns(layout.rows.columns, required_columns, layout.name)

    def resolve_source(name: str, cycle: int) -> str | None:
        if cycle in overrides[name] or name not in types:
            return overrides[name].get(cycle)
        renames = [
            raw
            for start_cycle, raw in ANSWER_SPECS[name][1].items()
            if start_cycle <= cycle
        ]
        return renames[-1] if renames else name

    return union_cycles(
        layouts,
        types | dict.fromkeys(measures or {}, "double"),
        resolve_source,
        strict=False,
    )


def read_answers(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    cycles: Sequence[int] = CYCLES,
) -> DataFrame:
    """Read the raw tables in `folder` and apply `union_answers` with the default raw column names."""
    return union_answers(read_layouts(spark, folder, cycles), names)


def get_selected_columns(layout: Layout, cycle: int, manifest: Manifest) -> list[str]:
    """Return a cycle's manifest, score and weight columns. Raises an error if the table lacks a manifest column."""
    available_columns = layout.rows.columns
    manifest_columns = manifest.listed_columns(cycle)
    require_columns(
        available_columns, manifest_columns, f"{layout.name} (cycle {cycle})"
    )
    return resolve_columns(
        available_columns, [*manifest_columns, *SCORE_AND_WEIGHT_COLUMNS]
    )


def scan_cycles(layouts: Sequence[Layout], manifest: Manifest) -> dict[int, DataFrame]:
    """Return one DataFrame per cycle with the columns from `get_selected_columns`, under their raw names."""
    return {
        cycle: layout.rows.filter(f"cycle = {cycle}").selectExpr(
            *map(quote_identifier, get_selected_columns(layout, cycle, manifest))
        )
        for layout in layouts
        for cycle in layout.cycles
    }


def build_load_report(layouts: Sequence[Layout], manifest: Manifest) -> DataFrame:
    """Count rows and non-null values for each cycle and column that `scan_cycles` loads, scanning each table once."""
    reports = []
    for layout in layouts:
        columns_by_cycle = {
            cycle: get_selected_columns(layout, cycle, manifest)
            for cycle in layout.cycles
        }
        names = list(
            dict.fromkeys(
                name for columns in columns_by_cycle.values() for name in columns
            )
        )
        counts = layout.rows.groupBy("cycle").agg(
            F.count("*").alias("row_count"),
            F.expr(
                "map("
                + ", ".join(
                    f"{sql_literal(name)}, count({quote_identifier(name)})"
                    for name in names
                )
                + ") AS counts"
            ),
        )
        is_selected = " OR ".join(
            f"(cycle = {cycle} AND array_contains(array({', '.join(map(sql_literal, columns))}), raw_column))"
            for cycle, columns in columns_by_cycle.items()
        )
        reports.append(
            counts.selectExpr(
                "cycle", "row_count", "explode(counts) AS (raw_column, non_null)"
            ).filter(is_selected)
        )
    return union_by_name(reports).select("cycle", "raw_column", "row_count", "non_null")


def _select_by_cycle_expr(
    sources: Mapping[int, str | None], raw_types: Mapping[str, str], target_type: str
) -> str:
    """Build the SQL expression for an output column whose raw column may differ between a layout's cycles."""
    exprs = {
        cycle: _cast_expr(raw, raw_types.get(raw), target_type)
        for cycle, raw in sources.items()
    }
    if len(set(exprs.values())) == 1:
        return next(iter(exprs.values()))
    return (
        "CASE cycle "
        + " ".join(f"WHEN {cycle} THEN {expr}" for cycle, expr in exprs.items())
        + " END"
    )


def _cast_expr(raw_column: str | None, raw_type: str | None, target_type: str) -> str:
    if raw_type is None:
        return f"cast(NULL AS {target_type})"
    column = quote_identifier(raw_column)
    if (raw_type, target_type) == ("double", "string"):
        # An ID stored as a double would otherwise be formatted in scientific notation, e.g. 1.2345678E7.
        return f"coalesce(string(try_cast({column} AS bigint)), string(try_cast({column} AS decimal(38, 0))))"
    return column if raw_type == target_type else f"try_cast({column} AS {target_type})"
