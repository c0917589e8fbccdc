"""Test helpers for comparing results and inspecting query plans and data files."""

import contextlib
import io
import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crosswave.sources.versions import get_current_version_path


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    actual_table, expected_table = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    order = [
        (field.name, "ascending")
        for field in sorted(
            actual_table.schema, key=lambda f: pa.types.is_floating(f.type)
        )
    ]
    actual_table, expected_table = actual_table.sort_by(order), expected_table.sort_by(
        order
    )
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().to_pylist()
                == expected_table[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_table[name].to_numpy(),
                expected_table[name].to_numpy(),
                1e-8,
                1e-9,
                err_msg=name,
            )
        else:
            assert (
                actual_table[name].to_pylist() == expected_table[name].to_pylist()
            ), name


def to_pandas(df: DataFrame, *order: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, optionally sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(order), ignore_index=True) if order else pdf


def column(df: DataFrame, expression) -> list:
    """Collect the values of an expression into a list, in row order."""
    return [row[0] for row in df.select(expression).collect()]


def collect_row_set(df: DataFrame, *columns: str) -> set[tuple]:
    """Collect the given columns (all by default) as a set of row tuples."""
    return set(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a query that only scans and filters, and return the number of rows read by the file scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def get_shuffle_inputs(df: DataFrame) -> list[str]:
    """Return the plan text listing the input columns of each shuffle exchange."""
    return re.findall(
        r"^\(\d+\) Exchange\nInput.*", get_physical_plan(df), re.MULTILINE
    )


def get_current_version_dir(spark: SparkSession, dataset_path: str | Path) -> Path:
    """Return the directory of a dataset's current version."""
    return Path(get_current_version_path(spark, str(dataset_path)))


def assert_imputed_within_group(
    before: pd.DataFrame, after: pd.DataFrame, group_cols, target_col: str
) -> None:
    """Assert that observed values are unchanged and nulls are imputed from the same group, if it has any donors."""
    assert len(after) == len(before)
    for _, original in before[target_col].groupby(
        [before[key].fillna("") for key in group_cols]
    ):
        observed = original.dropna()
        result = after[target_col][original.index]
        assert (result[observed.index] == observed).all()
        assert result.isna().all() if observed.empty else result.isin(observed).all()


def assert_cumulative_weight_shares(
    pdf: pd.DataFrame, stratum_col: str, weight_col: str, fraction_col: str
) -> None:
    """Assert that `fraction_col` is the cumulative share of weight within each stratum and ends at 1."""
    for _, group in pdf.groupby(stratum_col):
        total_weight = group[weight_col].sum()
        assert (
            group[fraction_col].isna()
            == (group[weight_col].isna() | (total_weight == 0))
        ).all()
        ordered = group.dropna(subset=fraction_col).sort_values(
            [fraction_col, weight_col], ascending=[True, False]
        )
        if total_weight > 0:
            assert ordered[fraction_col].iloc[-1] == 1
            np.testing.assert_allclose(
                np.diff(ordered[fraction_col], prepend=0),
                ordered[weight_col] / total_weight,
                atol=1e-12,
            )
