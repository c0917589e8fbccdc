"""Hamming distance search over 64-bit codes, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, summing to `limit - m + 1`. Two codes
within distance `limit` then differ by at most the threshold in some partition. Any such allocation finds every
neighbour, so each code uses the one that minimizes its estimated number of candidates.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.regions import PARTITION_SHIFT, Regions, hamming_distances
from crosswave.runtime import broadcast_if_small, pin_as_table

BITS = 64
SEGMENT_BITS = 11
# A probe costs about as much as verifying this many candidates.
PROBE_COST = 30
SMALL_BUCKET_SIZE = 8
CODES_PER_SHARD = 2048
CODES_PER_REGION = 1 << 21


def find_hamming_edges(
    codes: DataFrame,
    limit: int,
    *,
    shard_codes: int = CODES_PER_SHARD,
    region_codes: int = CODES_PER_REGION,
) -> DataFrame:
    """Return edges (`code`, `leader`) with the same connected components as all pairs within Hamming distance `limit`.

    `codes` must have one column of distinct longs and is scanned several times. Regular buckets are probed and verified
    in the task that holds their region of about `region_codes` codes. Only probes of hot buckets, those far above the
    mean size, are shuffled. Connected codes within a hot bucket form one cluster, and a probe links to each cluster
    once, so a large set of near-duplicates never expands into all pairs. A bucket with more than `shard_codes` codes is
    sharded, and its probes get one salt value per shard, each joined with all the bucket's clusters in a separate task.
    """
    if not 0 <= limit < BITS:
        raise ValueError(f"The distance must be between 0 and {BITS - 1} bits")
    codes = codes.toDF("code")
    total = codes.count()
    partitions = partition_bits(
        _compute_bit_correlations(codes, total), _choose_partition_count(total, limit)
    )
    histograms = _segment_histograms(codes, partitions)
    entries = codes.select("code", F.explode(_bucket_keys(partitions)).alias("bucket"))
    widths = list(map(len, partitions))
    sizes = (
        entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > SMALL_BUCKET_SIZE + 2 * (total >> min(widths)))
    )
    hot_buckets = pin_as_table(
        sizes.withColumn("shards", F.ceil(F.col("count") / shard_codes)), "crowded"
    )
    regions = Regions.of(
        widths, total, region_codes, codes.sparkSession.sparkContext.defaultParallelism
    )

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        estimator = CandidateEstimator(partitions, histograms, total, limit)
        for query_codes in (batch["code"].to_numpy() for batch in batches):
            for partition, thresholds in enumerate(
                allocate_thresholds(estimator.costs(query_codes))
            ):
                buckets = (partition << PARTITION_SHIFT) + _project_bits(
                    query_codes, partitions[partition]
                )
                yield from regions.visits(buckets, query_codes, thresholds)

    hits = regions.probe(
        entries,
        hot_buckets,
        codes.mapInArrow(emit_probes, "bucket long, code long, flips long"),
        limit,
    )
    if hot_buckets.isEmpty():
        return hits.select("code", "leader")
    hits = pin_as_table(hits, "probes")
    clusters = pin_as_table(
        _cluster_hot_buckets(entries, hot_buckets, limit), "buckets"
    )
    is_match = (
        f"leader < code AND bit_count(leader ^ code) <= {limit} + radius "
        f"AND exists(members, member -> bit_count(member ^ code) <= {limit})"
    )
    sharded = broadcast_if_small(hot_buckets.filter("shards > 1"), pinned=True)
    num_salts = F.coalesce("shards", F.lit(1))
    probes = hits.filter("leader IS NULL")
    salted = probes.join(sharded, "bucket", "left").select(
        "bucket", F.pmod(F.hash("code"), num_salts).alias("lot"), "code"
    )
    replicated = clusters.join(sharded, "bucket", "left").withColumn(
        "lot", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    matches = salted.join(replicated, ["bucket", "lot"]).filter(is_match)
    cluster_edges = clusters.filter("radius > 0").select(
        F.explode("members").alias("code"), "leader"
    )
    return (
        hits.select("code", "leader")
        .dropna()
        .union(matches.select("code", "leader"))
        .union(cluster_edges)
    )


def partition_bits(correlations: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Split the bits into `num_partitions` partitions of near-equal width, greedily grouping correlated bits.

    This concentrates the skew in a few partitions, which a code can then avoid by assigning them low thresholds.
    """
    affinity = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        selected = []
        for _ in range(len(unassigned) // remaining):
            selected.append(
                unassigned.pop(
                    int(
                        affinity[np.ix_(unassigned, selected or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(selected)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds per partition and code, using dynamic programming over the partitions.

    `costs[p, i, t]` is the cost of threshold t in partition p for code i, for t up to the limit. Threshold t consumes
    t + 1 units of a budget of `limit + 1`, and threshold -1 costs nothing.
    """
    num_partitions, num_codes, budget = costs.shape
    costs = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_costs = np.tile(np.append(0.0, np.full(budget, np.inf)), (num_codes, 1))
    allocations = np.zeros(costs.shape, int)
    for partition, cost in enumerate(costs):
        options = [
            min_costs[:, used::-1] + cost[:, : used + 1] for used in range(budget + 1)
        ]
        allocations[partition] = np.column_stack(
            [option.argmin(axis=1) for option in options]
        )
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    thresholds = np.zeros((num_partitions, num_codes), int)
    remaining = np.full(num_codes, budget)
    for partition in reversed(range(num_partitions)):
        thresholds[partition] = (
            allocations[partition, np.arange(num_codes), remaining] - 1
        )
        remaining -= thresholds[partition] + 1
    return thresholds


class CandidateEstimator:
    """Estimates a code's candidate count in each partition from exact histograms of the partition's segments."""

    def __init__(
        self,
        partitions: list[list[int]],
        histograms: np.ndarray,
        total: int,
        limit: int,
    ):
        self.partitions = partitions
        self.total = total
        self.limit = limit
        # shares[s, v, d] is the fraction of codes whose segment s differs from v in exactly d bits.
        self.shares = np.zeros((*histograms.shape, limit + 1))
        self.shares[..., 0] = histograms / max(total, 1)
        values = np.arange(1 << SEGMENT_BITS)
        for bit in range(SEGMENT_BITS):
            self.shares[..., 1:] += self.shares[:, values ^ (1 << bit), :-1]

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Return the expected candidate count plus the probe cost, per partition, code and threshold."""
        distance_pmf = np.zeros((len(self.partitions), len(codes), self.limit + 1))
        distance_pmf[..., 0] = 1
        for shares, (partition, bits) in zip(
            self.shares, _split_into_segments(self.partitions)
        ):
            prev_pmf = distance_pmf[partition].copy()
            segment_pmf = shares[_project_bits(codes, bits)]
            for dist in range(self.limit + 1):
                distance_pmf[partition, :, dist] = (
                    prev_pmf[:, dist::-1] * segment_pmf[:, : dist + 1]
                ).sum(axis=1)
        probe_counts = np.array(
            [_hamming_ball_sizes(len(bits), self.limit) for bits in self.partitions]
        )
        return (
            self.total * distance_pmf.cumsum(axis=2)
            + PROBE_COST * probe_counts[:, None, :]
        )


def _choose_partition_count(total: int, limit: int) -> int:
    """Choose between three partitions (fewer probes) and two wider ones (fewer unrelated codes per bucket)."""

    def estimate_cost(num_partitions: int) -> float:
        ball_sizes = _hamming_ball_sizes(BITS // num_partitions, limit)
        num_probes = sum(
            ball_sizes[(limit - partition) // num_partitions]
            for partition in range(num_partitions)
        )
        return num_probes * (PROBE_COST + total / 2 ** (BITS // num_partitions))

    return 2 if limit < 2 else min((3, 2), key=estimate_cost)


def _hamming_ball_sizes(width: int, limit: int) -> np.ndarray:
    return np.cumsum(
        [math.comb(width, distance) for distance in range(limit + 1)], dtype=float
    )


def _project_bits(codes: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(((codes >> bit) & 1) << position for position, bit in enumerate(bits))


def _split_into_segments(partitions: list[list[int]]) -> list[tuple[int, list[int]]]:
    return [
        (partition, bits[start : start + SEGMENT_BITS])
        for partition, bits in enumerate(partitions)
        for start in range(0, len(bits), SEGMENT_BITS)
    ]


def _compute_bit_correlations(codes: DataFrame, total: int) -> np.ndarray:
    def count_cooccurrences(batch: np.ndarray) -> np.ndarray:
        bits = ((batch[:, None] >> np.arange(BITS)) & 1).astype(float)
        return bits.T @ bits

    joint_probs = _sum_over_codes(codes, count_cooccurrences, (BITS, BITS)) / max(
        total, 1
    )
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddevs = np.sqrt(covariances.diagonal().clip(1e-12))
    return covariances / np.outer(stddevs, stddevs)


def _segment_histograms(codes: DataFrame, partitions: list[list[int]]) -> np.ndarray:
    segments = _split_into_segments(partitions)

    def build_histograms(batch: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(_project_bits(batch, bits), minlength=1 << SEGMENT_BITS)
                for _, bits in segments
            ]
        )

    return _sum_over_codes(codes, build_histograms, (len(segments), 1 << SEGMENT_BITS))


def _sum_over_codes(
    codes: DataFrame, summarize: Callable[[np.ndarray], np.ndarray], shape: tuple
) -> np.ndarray:
    """Apply `summarize` to each batch of codes and sum the resulting fixed-shape arrays."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (summarize(batch["code"].to_numpy()) for batch in batches), np.zeros(shape)
        ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(sums), "amount": sums[sums != 0]})

    cells = (
        codes.mapInArrow(sum_partition, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return totals


def _bucket_keys(partitions: list[list[int]]) -> Column:
    """Return the bucket key of `code` for each partition: the partition index followed by the projected bits."""

    def build_key(partition: int, bits: list[int]) -> Column:
        terms = (
            f"getbit(code, {bit}) * {1 << position}L"
            for position, bit in enumerate(bits)
        )
        return F.expr(" + ".join([f"{partition << PARTITION_SHIFT}L", *terms]))

    return F.array(
        *(build_key(partition, bits) for partition, bits in enumerate(partitions))
    )


def _cluster_hot_buckets(
    entries: DataFrame, hot_buckets: DataFrame, limit: int
) -> DataFrame:
    """Cluster connected codes per hot bucket. `leader` is the smallest member and `radius` its largest distance."""
    shard = F.pmod(F.xxhash64("code"), "shards")
    shards = (
        entries.join(hot_buckets, "bucket")
        .groupBy("bucket", shard)
        .agg(F.collect_list("code").alias("codes"))
    )

    def cluster_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, members in zip(batch["bucket"].to_pylist(), batch["codes"]):
                clusters = list(
                    _find_connected_groups(members.values.to_numpy(), limit)
                )
                radii = [
                    int(hamming_distances(cluster, cluster[0]).max())
                    for cluster in clusters
                ]
                columns = [
                    [bucket] * len(clusters),
                    [cluster[0] for cluster in clusters],
                    radii,
                    clusters,
                ]
                yield pa.record_batch(
                    columns, ["bucket", "leader", "radius", "members"]
                )

    return shards.mapInArrow(
        cluster_shards, "bucket long, leader long, radius long, members array<long>"
    )


def _find_connected_groups(codes: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Yield the connected components of one shard by breadth-first search. Each starts with its smallest code."""
    unvisited = np.sort(codes)
    while len(unvisited):
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for code in component:
            is_neighbour = hamming_distances(unvisited, code) <= limit
            component.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
        yield np.array(component)
