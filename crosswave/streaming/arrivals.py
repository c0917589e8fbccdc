"""File source and trigger helpers for streaming new Parquet files from a directory."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crosswave.sources import files
from crosswave.sources.versions import get_current_version_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: at most `files_per_batch` files per micro-batch, every `interval` (such as "5 minutes").

    Without an interval, the query processes all available files and then stops, which suits scheduled jobs.
    """

    files_per_batch: int = 10_000
    interval: str | None = None

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read a directory or a single file as a stream with an explicit schema.

        For a versioned dataset, the stream reads the version that is current when it starts.
        """
        path = get_current_version_path(spark, path)
        if files.exists(spark, path) and not files.is_folder(spark, path):
            # The file source accepts a single file only as a glob pattern.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(path)
        )

    def writer(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Create a stream writer that uses this trigger and checkpoints to `checkpoint`."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger_options
        )


AVAILABLE_NOW = TriggerConfig()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    queries = list(queries)
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
