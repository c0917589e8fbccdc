"""Least squares from aggregated sums, solved row by row in SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A term is aliased (collinear) when the preceding terms leave less than this fraction of its sum of squares unexplained.
ALIASING_TOLERANCE = 1e-10


def solve_normal_equations(
    df: DataFrame,
    gram: Sequence[Sequence[str]],
    moments: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Solve `gram` x = `moments` in every row, adding the solution as `output_cols` and an `is_unique` flag.

    `gram` and `moments` hold column names, and only the upper triangle of `gram` is read. An aliased term
    gets the coefficient 0 and sets `is_unique` to false. Gaussian elimination is unrolled into projections
    for each term, which suits the small number of terms in a regression.
    """
    num_terms = len(output_cols)
    matrix_cols = {
        (row, col): f"_cell_{row}_{col}"
        for row in range(num_terms)
        for col in range(row, num_terms + 1)
    }
    inverse_cols = [f"_inverse_{row}" for row in range(num_terms)]

    projections = [
        {
            name: f"coalesce({[*gram[row], moments[row]][col]}, 0D)"
            for (row, col), name in matrix_cols.items()
        }
    ]
    for pivot in range(num_terms):
        diagonal = matrix_cols[pivot, pivot]
        is_independent = f"{diagonal} > {ALIASING_TOLERANCE} * {gram[pivot][pivot]}"
        projections.append(
            {inverse_cols[pivot]: f"IF({is_independent}, 1 / {diagonal}, 0D)"}
        )
        projections.append(
            {
                name: f"{name} - {matrix_cols[pivot, row]} * {inverse_cols[pivot]} * {matrix_cols[pivot, col]}"
                for (row, col), name in matrix_cols.items()
                if row > pivot
            }
        )
    for row in reversed(range(num_terms)):
        solved_terms = "".join(
            f" - {matrix_cols[row, col]} * `{output_cols[col]}`"
            for col in range(row + 1, num_terms)
        )
        projections.append(
            {
                output_cols[
                    row
                ]: f"({matrix_cols[row, num_terms]}{solved_terms}) * {inverse_cols[row]}"
            }
        )
    projections.append(
        {"is_unique": " AND ".join(f"{name} > 0" for name in inverse_cols)}
    )

    for projection in filter(None, projections):
        df = df.withColumns({name: F.expr(sql) for name, sql in projection.items()})
    return df.drop(*matrix_cols.values(), *inverse_cols)
