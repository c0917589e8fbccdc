"""Probe the buckets of a Hamming index locally, so that individual probes are never shuffled.

A bucket key holds a code's bits for one partition, with the partition number in the high bits. Buckets that share
their lowest few bits form a region, whose codes are held by one task. A code is sent to each region within its
threshold as one *visit* row carrying its remaining bit flips, which is expanded into probes only after the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.texts import sizes_to_offsets, offsets_to_text_indices
from crosswave.runtime import MAX_TASKS, TASK_OVERSUBSCRIPTION, broadcast_if_small

PARTITION_SHIFT = 32
ROWS_PER_BATCH = 1 << 20

# Sentinels in the `flips` column: LISTED marks an indexed code, CROWDED a placeholder for a whole oversized bucket.
LISTED, CROWDED = -1, -2


@dataclass(frozen=True)
class Regions:
    """Region layout: the partition `widths`, the bucket `bits` used as region key, and target `codes` per region."""

    widths: tuple[int, ...]
    bits: int
    codes: int

    @classmethod
    def of(
        cls, widths: list[int], total_codes: int, region_size: int, cores: int
    ) -> "Regions":
        """Choose the fewest regions that respect `region_size` and provide at least one region per core."""
        return cls(
            tuple(widths),
            min(
                *widths,
                max(total_codes // region_size, cores // len(widths)).bit_length(),
            ),
            region_size,
        )

    def visits(
        self, buckets: np.ndarray, codes: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each `code` with its nearest `bucket` and remaining `flips` for every region within its threshold."""
        for flips in range(min(self.bits, thresholds.max(initial=-1)) + 1):
            masks = _bit_flip_masks(range(self.bits), flips)
            eligible = np.flatnonzero(thresholds >= flips)
            for chunk in np.array_split(
                eligible, 1 + len(eligible) * len(masks) // ROWS_PER_BATCH
            ):
                nearest = (buckets[chunk, None] ^ masks).ravel()
                row_idx = chunk.repeat(len(masks))
                yield pa.record_batch(
                    {
                        "bucket": nearest,
                        "code": codes[row_idx],
                        "flips": thresholds[row_idx] - flips,
                    }
                )

    def probe(
        self,
        entries: DataFrame,
        hot_buckets: DataFrame,
        visits: DataFrame,
        max_distance: int,
    ) -> DataFrame:
        """Match `visits` against `entries`, pairing each `code` with every smaller `leader` within `max_distance` bits.

        Codes in `hot_buckets` are excluded from the index to bound task memory. A probe that hits such a `bucket` is
        returned with a null leader. Visits are streamed, and salted in regions whose hot buckets hold many codes.
        """
        region = (
            F.col("bucket")
            .bitwiseAND(-1 << PARTITION_SHIFT | (1 << self.bits) - 1)
            .alias("region")
        )
        salt_counts = hot_buckets.groupBy(region).agg(
            F.ceil(F.sum("count") / self.codes).alias("lots")
        )
        hot_regions = broadcast_if_small(salt_counts.filter("lots > 1"), pinned=True)
        num_salts = F.coalesce("lots", F.lit(1))
        indexed = entries.join(hot_buckets, "bucket", "left_anti").selectExpr(
            "bucket", "code", f"{LISTED}L AS flips"
        )
        index = indexed.union(hot_buckets.selectExpr("bucket", "0L", f"{CROWDED}L"))
        build_df, probe_df = (
            df.select("*", region).join(hot_regions, "region", "left")
            for df in (index, visits)
        )
        salted = build_df.withColumn(
            "lot", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).unionByName(probe_df.withColumn("lot", F.pmod(F.hash("code"), num_salts)))
        num_tasks = min(
            MAX_TASKS, TASK_OVERSUBSCRIPTION * len(self.widths) << self.bits
        )
        shuffled = salted.select(
            "region", "lot", "flips", "bucket", "code"
        ).repartition(num_tasks, "region", "lot")
        return shuffled.sortWithinPartitions("region", "lot", "flips").mapInArrow(
            lambda batches: self._probe_sorted(batches, max_distance),
            "bucket long, code long, leader long",
        )

    def _probe_sorted(
        self, batches: Iterator[pa.RecordBatch], max_distance: int
    ) -> Iterator[pa.RecordBatch]:
        for (region, _), region_chunks in groupby(
            _iter_key_groups(batches), lambda chunk: tuple(chunk[:2, 0])
        ):
            index, bit_positions = None, range(
                self.bits, self.widths[region >> PARTITION_SHIFT]
            )
            for max_flips, chunks in groupby(
                region_chunks, lambda chunk: max(chunk[2, 0], LISTED)
            ):
                if max_flips == LISTED:
                    index = _BucketIndex(
                        *np.hstack([chunk[2:].copy() for chunk in chunks])
                    )
                elif index:
                    masks = np.concatenate(
                        [
                            _bit_flip_masks(bit_positions, flips)
                            for flips in range(max_flips + 1)
                        ]
                    )
                    for chunk in chunks:
                        yield from index.probe(chunk[3:], masks, max_distance)


class _BucketIndex:
    """In-memory index of one region's codes, keyed by bucket."""

    def __init__(self, row_types: np.ndarray, buckets: np.ndarray, codes: np.ndarray):
        order = buckets.argsort()
        self.codes = codes[order]
        self.is_crowd = row_types[order] == CROWDED
        self.buckets, self.starts, self.sizes = np.unique(
            buckets[order], return_index=True, return_counts=True
        )
        self.largest = self.sizes.max()

    def probe(
        self, visits: np.ndarray, masks: np.ndarray, max_distance: int
    ) -> Iterator[pa.RecordBatch]:
        """Verify each query code against all codes in the buckets reached by applying the bit-flip `masks`."""
        max_candidates = visits.shape[1] * len(masks) * self.largest
        for nearest, query_codes in np.array_split(
            visits, 1 + max_candidates // ROWS_PER_BATCH, axis=1
        ):
            buckets = (nearest[:, None] ^ masks).ravel()
            bucket_idx = self.buckets.searchsorted(buckets).clip(
                max=len(self.buckets) - 1
            )
            offsets = sizes_to_offsets(
                self.sizes[bucket_idx] * (self.buckets[bucket_idx] == buckets)
            )
            probe_idx = offsets_to_text_indices(offsets)
            entry_idx = (
                np.arange(len(probe_idx))
                + (self.starts[bucket_idx] - offsets[:-1])[probe_idx]
            )
            code = query_codes[probe_idx // len(masks)]
            candidate = self.codes[entry_idx]
            is_hot = self.is_crowd[entry_idx]
            is_match = is_hot | (
                (candidate < code)
                & (hamming_distances(candidate, code) <= max_distance)
            )
            leaders = pa.array(candidate[is_match], mask=is_hot[is_match])
            yield pa.record_batch(
                {
                    "bucket": buckets[probe_idx[is_match]],
                    "code": code[is_match],
                    "leader": leaders,
                }
            )


def hamming_distances(codes: np.ndarray, others: np.ndarray | np.int64) -> np.ndarray:
    """Return the element-wise Hamming distance between `codes` and `others`."""
    return np.bitwise_count((codes ^ others).view(np.uint64))


def _bit_flip_masks(bit_positions: range, flips: int) -> np.ndarray:
    return np.fromiter(
        map(sum, combinations([1 << position for position in bit_positions], flips)),
        np.int64,
    )


def _iter_key_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each batch as matrices with one row per column, split wherever any of the first three columns changes."""
    for batch in filter(len, batches):
        columns = np.array([column.to_numpy() for column in batch.columns])
        yield from np.split(
            columns, 1 + np.flatnonzero(np.diff(columns[:3]).any(axis=0)), axis=1
        )
