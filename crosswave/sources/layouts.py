"""Bucketing and clustering of the files within a partition, to speed up downstream reads and joins."""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from crosswave.runtime import task_rows
from crosswave.sources import files

LAYOUT_FILE = "_layout.json"

# Unique within a cycle, which avoids bucket skew.
BUCKET_KEY = "row_id"
# Each partition of a cycle gets one file per bucket. Sizing a bucket at this many tasks' rows avoids small files.
TASKS_PER_BUCKET = 5
# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000

ROW_GROUPS_PER_FILE = 8


@dataclass(frozen=True)
class FileLayout:
    """A dataset's optional number of hash `buckets` on `BUCKET_KEY` and optional sort column.

    Bucketing lets new columns be joined without shuffling the stored rows. With `cluster_by`, files are split into row
    groups of at most `group_rows` rows, so a range filter on that column can skip row groups using their statistics.
    """

    buckets: int | None = None
    cluster_by: str | None = None
    group_rows: int | None = None

    def clustered(
        self, column: str, row_count: int, partition_count: int
    ) -> "FileLayout":
        """Return a copy of this layout clustered by `column`.

        An upper-bound filter reads at most one excess row group per file. Row groups are sized so that this overhead
        is at most an eighth of `row_count`, regardless of partition skew.
        """
        file_count = max(partition_count, 1) * (self.buckets or 1)
        return FileLayout(
            self.buckets,
            column,
            max(1, math.ceil(row_count / file_count / ROW_GROUPS_PER_FILE)),
        )

    @property
    def writer_options(self) -> dict[str, str]:
        """Parquet writer options for this layout."""
        return (
            {"parquet.block.row.count.limit": str(self.group_rows)}
            if self.group_rows
            else {}
        )

    def record(self, spark: SparkSession, version_dir: str) -> None:
        """Write the layout metadata to a version directory, unless this is the default layout."""
        if self != FileLayout():
            files.write_text(
                spark, f"{version_dir}/{LAYOUT_FILE}", json.dumps(asdict(self))
            )

    @classmethod
    def of(cls, spark: SparkSession, version_dir: str) -> "FileLayout":
        """Load the layout that a dataset version was written with."""
        path = f"{version_dir}/{LAYOUT_FILE}"
        return (
            cls(**json.loads(files.read_text(spark, path)))
            if files.exists(spark, path)
            else cls()
        )


def compute_bucket_count(spark: SparkSession, max_cycle_rows: int) -> int:
    """Return the number of buckets for a dataset whose largest cycle has `max_cycle_rows` rows."""
    return min(
        MAX_BUCKETS,
        max(1, math.ceil(max_cycle_rows / (TASKS_PER_BUCKET * task_rows(spark)))),
    )


@contextmanager
def temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, as bucketing needs the catalog. The table is dropped on exit; files remain."""
    table_name = f"crosswave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
