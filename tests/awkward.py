"""Generates a small, deliberately corrupted copy of the sample tables. All edge-case strings are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

RETAINED_CODES = ["XDR", "XTU", "QPH", "QZR", "QNO", "QRI"]

# Replacement names that exercise escaping in partition paths and CSV fields.
RENAMES = {
    "Tüvrenya": " Tü/v+re%41nya=\\'",
    "Dravenne: Upland community": '"Up",\nland: NA ',
    "Dravenne: Coastal community": "007",
    "R-T-K (Zhuvane)": "",
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "007",
    "+12",
    "12\n",
    "1234567890",
    "a/b",
    "ARTİSTIC voc.",
    "Ünï ٣",
    "None",
]

STUDENT_TABLES = ("students_2000", "students_2003_2012", "students_2015_2022")

# Non-nullable columns, by table.
REQUIRED_COLUMNS = {
    "assessments": {
        *("student_uid", "school_uid", "stratum_uid", "cycle"),
        *("country_iso", "country", "economy_iso", "economy", "region_iso", "region"),
    },
    **dict.fromkeys(STUDENT_TABLES, {"cycle", "row_id"}),
    "trend_scores": {"row_id", "release_year"},
    "schools": {"form_id"},
    "territories": {"line_no", "kind", "code", "name"},
    "subnations": {"line_no", "match_on"},
    "cycle_aliases": {"name", "kind"},
    "memberships": set(),
    "isced_years": set(),
    "population_totals": set(),
}


def write_edge_case_tables(source: Path, destination: Path) -> None:
    """Write a corrupted copy of each sample table, with its rows in random order."""
    rng = np.random.default_rng(7)
    for table_name, required_columns in REQUIRED_COLUMNS.items():
        table = pq.read_table(source / f"{table_name}.parquet")
        for code_column in {"cnt", "economy_iso"}.intersection(table.column_names):
            table = table.filter(
                pc.is_in(table[code_column], pa.array([*RETAINED_CODES, None]))
            )
        columns = [
            _corrupt_column(
                table, table_name, field, field.name in required_columns, rng
            )
            for field in table.schema
        ]
        table = pa.table(columns, names=table.column_names)
        if not required_columns or table_name == "schools":
            table = pa.concat_tables([table, table.slice(0, 5)])
        pq.write_table(
            table.take(rng.permutation(len(table))),
            destination / f"{table_name}.parquet",
        )


def _corrupt_column(
    table: pa.Table,
    table_name: str,
    field: pa.Field,
    is_required: bool,
    rng: np.random.Generator,
) -> pa.Array:
    values = [RENAMES.get(value, value) for value in table[field.name].to_pylist()]
    is_free_text = table_name in (*STUDENT_TABLES, "trend_scores") or field.name in (
        "sex",
        "immigrant_generation",
    )
    if pa.types.is_string(field.type) and is_free_text:
        values = [
            str(rng.choice(EDGE_CASE_STRINGS)) if rng.random() < 0.03 else value
            for value in values
        ]
    null_rate = (
        0 if is_required else 0.005 if field.name.startswith(("pv", "w_")) else 0.04
    )
    return pa.array(
        [None if rng.random() < null_rate else value for value in values], field.type
    )
