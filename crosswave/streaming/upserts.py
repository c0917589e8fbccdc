"""Streaming upserts that maintain one current record per student as releases and redeliveries arrive in any order.

The table is merge-on-read, so an upsert never reads or rewrites it. Each micro-batch is deduplicated by key and
appended as a segment, and readers deduplicate across segments. Record precedence does not depend on arrival order, so
replaying a batch is idempotent. Segments of similar size are compacted periodically, so the segment count grows only
logarithmically with table size.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosswave.functions.ids import zero_pad
from crosswave.operators.ranking import first_per_key
from crosswave.sources import files
from crosswave.sources.releases import TREND_SCHEMA
from crosswave.streaming.arrivals import AVAILABLE_NOW, TriggerConfig

UPSERT_KEY = ("nth_cycle", "cnt", "school_oid", "student_oid")
COLUMNS = (
    *UPSERT_KEY,
    "row_id",
    "release_year",
    "escs_trend",
    "hisei_trend",
    "homepos_trend",
)
TABLE_SCHEMA = (
    "nth_cycle int, cnt string, school_oid string, student_oid string, row_id bigint, release_year int, "
    "escs_trend double, hisei_trend double, homepos_trend double"
)

SEGMENTS_PER_MERGE = 8
COMPLETE_MARKER = "_complete"


class Segment(NamedTuple):
    """A directory with the deduplicated records of the appends with sequence numbers `first` through `last`."""

    first: int
    last: int
    path: str


def start_trend_upserts(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert incoming release records into `destination`. Records with a null key go to `{destination}/quarantine`."""
    writer = pace.writer(pace.read(spark, source, TREND_SCHEMA), checkpoint)
    return writer.foreachBatch(
        lambda batch_df, batch_id: merge_batch(batch_df, batch_id, destination)
    ).start()


def merge_batch(batch_df: DataFrame, batch_id: int, destination: str) -> None:
    """Idempotently upsert a micro-batch, keeping the latest release per key and breaking ties by lowest `row_id`."""
    spark = batch_df.sparkSession
    keyed_df = batch_df.withColumns(
        {"school_oid": zero_pad("schoolid"), "student_oid": zero_pad("studentid")}
    )
    has_complete_key = " AND ".join(f"{name} IS NOT NULL" for name in UPSERT_KEY)
    rejected_df = keyed_df.filter(f"NOT ({has_complete_key})").select(*batch_df.columns)
    rejected_df.write.mode("overwrite").parquet(
        f"{destination}/quarantine/batch={batch_id}"
    )

    sequence_number = 1 + max(
        (segment.last for segment in _list_complete_segments(spark, destination)),
        default=0,
    )
    _write_segment(
        keyed_df.filter(has_complete_key).select(*COLUMNS),
        destination,
        sequence_number,
        sequence_number,
    )
    if to_compact := _select_segments_to_compact(
        spark, list_live_segments(spark, destination)
    ):
        _write_segment(
            _read_segments(spark, to_compact),
            destination,
            to_compact[0].first,
            to_compact[-1].last,
        )


def read_current_records(spark: SparkSession, destination: str) -> DataFrame:
    """Return the current record for each student."""
    return _deduplicate_records(
        _read_segments(spark, list_live_segments(spark, destination))
    )


def list_live_segments(spark: SparkSession, destination: str) -> list[Segment]:
    """List the committed segments that have not been superseded by compaction, oldest first.

    Any other directories under `segments` are obsolete. They are retained for in-flight readers until the table owner
    deletes them.
    """
    live_segments = []
    for segment in sorted(
        _list_complete_segments(spark, destination), key=lambda s: (s.first, -s.last)
    ):
        if not live_segments or segment.last > live_segments[-1].last:
            live_segments.append(segment)
    return live_segments


def _list_complete_segments(spark: SparkSession, destination: str) -> list[Segment]:
    marker_paths = files.find(spark, f"{destination}/segments", f"*/{COMPLETE_MARKER}")
    segment_paths = (
        marker_path.removesuffix(f"/{COMPLETE_MARKER}") for marker_path in marker_paths
    )
    return [
        Segment(*map(int, path.rpartition("/")[2].split("-")[:2]), path)
        for path in segment_paths
    ]


def _select_segments_to_compact(
    spark: SparkSession, segments: list[Segment]
) -> list[Segment]:
    """Return the longest suffix of `segments` whose oldest segment is no larger than the rest combined.

    The result is empty if no such suffix has at least `SEGMENTS_PER_MERGE` segments. A large segment is therefore
    rewritten only after an equal amount of newer data has arrived.
    """
    start_indices = range(len(segments) - SEGMENTS_PER_MERGE + 1)
    sizes = (
        [files.size(spark, segment.path) for segment in segments]
        if start_indices
        else []
    )
    return next(
        (
            segments[start:]
            for start in start_indices
            if sizes[start] <= sum(sizes[start + 1 :])
        ),
        [],
    )


def _write_segment(df: DataFrame, destination: str, first: int, last: int) -> None:
    """Write a deduplicated segment, then its commit marker, so a failure at any point leaves the table consistent."""
    path = f"{destination}/segments/{first:08d}-{last:08d}-{uuid.uuid4().hex}"
    _deduplicate_records(df).write.parquet(path, compression="zstd")
    files.write_text(df.sparkSession, f"{path}/{COMPLETE_MARKER}", "")


def _read_segments(spark: SparkSession, segments: list[Segment]) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(
        *(segment.path for segment in segments)
    )


def _deduplicate_records(df: DataFrame) -> DataFrame:
    return first_per_key(df, UPSERT_KEY, [F.desc("release_year"), "row_id"])
