"""Cluster utilities shared by all jobs: scratch space, checkpointing and size limits."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from crosswave.functions.sql import quote_identifier
from crosswave.sources import files

TASK_ROWS_SETTING = "spark.crosswave.maxGroupRowsPerTask"
BROADCAST_BYTES_SETTING = "spark.crosswave.maxBroadcastBytes"
WAVE_ROWS_SETTING = "spark.crosswave.maxRowsPerWave"

DEFAULT_TASK_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_WAVE_ROWS = 10_000_000_000
MAX_TASKS = 50_000

# Chunks of rows are hash-partitioned across tasks. Oversubscribing makes it unlikely that two large chunks collide.
TASK_OVERSUBSCRIPTION = 3

_active_scope: ContextVar[list[files.TemporaryFolder]] = ContextVar("open_scope")


def task_rows(spark: SparkSession) -> int:
    """The most rows of one group that are handed to a single task. Larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count for CPU-bound work, which Spark's byte-based sizing would underestimate."""
    return min(
        MAX_TASKS,
        max(spark.sparkContext.defaultParallelism, row_count // task_rows(spark)),
    )


def get_max_rows_per_wave(spark: SparkSession) -> int:
    """Return the approximate number of rows a long job writes per commit, which bounds the work lost if it stops."""
    return int(spark.conf.get(WAVE_ROWS_SETTING, str(DEFAULT_WAVE_ROWS)))


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the shared checkpoint directory. It is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, f"{_get_checkpoint_dir(spark)}/crosswave-{purpose}"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables that `pin_as_table` creates in a block or decorated function when it exits, even on error.

    Wrap steps that write their output elsewhere, so that a long job only needs scratch space for one step at a time.
    Scopes can be nested and are thread-local. Results of `materialize` and tables created outside the block are kept.
    """
    temp_dirs = []
    token = _active_scope.set(temp_dirs)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def pin_as_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `materialize` for large, reused results that need column pruning."""
    return make_rolling_materializer(purpose)(df)


def make_rolling_materializer(purpose: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `pin_as_table` variant for loops. Each write deletes the previous table, so nothing may still use it.

    The tables belong to the `scratch_scope` that is active when this is called, so each iteration can open its own.
    """
    temp_dirs, scope = [], _active_scope.get([])

    def materialize_next(df: DataFrame) -> DataFrame:
        temp_dirs.append(
            files.TemporaryFolder(
                df.sparkSession,
                f"{_get_checkpoint_dir(df.sparkSession)}/crosswave-{purpose}",
            )
        )
        scope.append(temp_dirs[-1])
        materialized_df = _write_and_reload(df, temp_dirs[-1].path)
        while len(temp_dirs) > 1:
            temp_dirs.pop(0).remove()
        return materialized_df

    return materialize_next


def broadcast_if_small(df: DataFrame, *, pinned: bool = False) -> DataFrame:
    """Materialize a per-group aggregate for a join to student rows, adding a broadcast hint if it is small enough.

    Set `pinned` if `df` is already materialized. Above the broadcast size limit, the join shuffles both sides
    and adaptive query execution handles skewed keys.
    Tables that scale with the student count should be joined directly: materializing them just to size them is wasteful.
    """
    materialized_df = df if pinned else materialize(df)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of a materialized DataFrame is within the broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_size_expr = " + ".join(_field_size_expr(field) for field in df.schema)
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0] <= max_bytes


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _field_size_expr(field: StructField) -> str:
    name = quote_identifier(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"8 + 2 * coalesce(octet_length(cast({name} AS string)), 0)"
    return "8"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(
        files.make_temporary_folder(spark, f"{tempfile.gettempdir()}/crosswave")
    )
    return sc.getCheckpointDir()
