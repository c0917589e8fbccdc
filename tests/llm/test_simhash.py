from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from crosswave.llm import hamming, queries
from crosswave.llm.components import connected_components
from crosswave.llm.regions import Regions
from crosswave.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    write_source_tables,
    to_spark_df,
    generate_text,
    collect_sorted,
    split_words,
)
from tests.support import get_physical_plan


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(num_nodes: int, edges: np.ndarray) -> list[int]:
    labels = np.arange(num_nodes)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        np.minimum.at(labels, edges.ravel(), previous_labels[edges[:, ::-1].ravel()])
    return labels.tolist()


def find_near_pairs(codes: np.ndarray, max_distance: int) -> np.ndarray:
    return np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= max_distance)


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    words = generate_text(1, 1500).split()
    truncated_texts = [" ".join(words[: 1500 - 12 * step]) for step in range(25)]
    duplicates = [generate_text(n % 20, 30) for n in range(40)]
    texts = [
        *truncated_texts,
        *EDGE_CASE_TEXTS,
        *duplicates,
        "a b c d " * 50,
        "A\nB",
        "a b",
        generate_text(2, 20_000),
    ]
    codes = np.array([reference_simhash(text) for text in texts], np.uint64)
    rows = collect_sorted(
        queries.simhash_components(
            spark, write_source_tables(tmp_path, documents=make_documents(texts))
        ),
        "doc_id",
    )
    assert [row["fingerprint"] for row in rows] == [f"{code:016x}" for code in codes]
    assert [row["component_id"] for row in rows] == reference_connected_components(
        len(texts), find_near_pairs(codes, 4)
    )
    assert len({row["component_id"] for row in rows[:25]}) < len(set(codes[:25]))


@pytest.mark.parametrize("limit", [0, 4])
def test_hamming_edges_match_all_pairs_components_with_fewer_rows(spark, limit):
    rng = np.random.default_rng(limit)

    def make_flip_masks(num_masks: int, num_flips: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            np.uint64(1)
            << rng.integers(64, size=(num_masks, num_flips), dtype=np.uint64),
            axis=1,
        )

    random_codes = rng.integers(2**64, size=600, dtype=np.uint64)
    dense_cluster = random_codes[0] ^ make_flip_masks(1200, 3)
    chain = np.bitwise_xor.accumulate(make_flip_masks(40, 4))
    codes = np.unique(
        np.concatenate(
            [
                random_codes,
                random_codes ^ make_flip_masks(600, 4),
                random_codes ^ make_flip_masks(600, 5),
                dense_cluster,
                chain,
            ]
        )
    )
    codes_df = to_spark_df(spark, pa.table({"x": codes.view(np.int64)}))
    edges = hamming.find_hamming_edges(
        codes_df, limit, shard_codes=200, region_codes=150
    ).toArrow()
    edge_indices = np.searchsorted(
        codes,
        np.column_stack([endpoints.to_numpy().view(np.uint64) for endpoints in edges]),
    )
    assert reference_connected_components(
        len(codes), edge_indices
    ) == reference_connected_components(len(codes), find_near_pairs(codes, limit))
    assert len(edge_indices) < len(find_near_pairs(codes, limit)) / 4


def test_shuffles_few_region_visits_per_code_instead_of_every_probe(spark, monkeypatch):
    random_codes = np.random.default_rng(3).integers(2**63, size=5000)
    original_probe = Regions.probe
    visit_counts = []

    def probe_spy(regions, entries, dense_regions, visits, max_distance):
        visit_counts.append(visits.count())
        return original_probe(regions, entries, dense_regions, visits, max_distance)

    monkeypatch.setattr(Regions, "probe", probe_spy)
    near_duplicates = random_codes ^ sum(1 << bit for bit in (0, 1, 30, 62))
    edges_df = hamming.find_hamming_edges(
        to_spark_df(spark, pa.table({"x": np.append(random_codes, near_duplicates)})), 4
    )
    assert set(map(tuple, edges_df.collect())) == set(
        zip(
            np.maximum(random_codes, near_duplicates),
            np.minimum(random_codes, near_duplicates),
        )
    )
    assert visit_counts[0] <= 7 * 10_000


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(3, 50, 5)).cumsum(axis=2)
    thresholds = hamming.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for code_index, chosen in enumerate(thresholds.T):
        total_costs = {
            allocation: sum(
                costs[p, code_index, t] for p, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert total_costs[tuple(chosen)] == pytest.approx(min(total_costs.values()))


def test_threshold_allocation_skips_constant_bit_partition():
    partitions = [list(range(21)), list(range(21, 42)), list(range(42, 64))]
    histograms = np.full((6, 2048), 10**6 / 2048)
    histograms[:2] = 10**6 * (np.arange(2048) == 0)
    costs = hamming.CandidateEstimator(partitions, histograms, 10**6, 4).costs(
        np.array([1 << 50])
    )
    assert hamming.allocate_thresholds(costs).ravel().tolist() == [-1, 2, 1]


def test_correlated_bits_share_a_partition():
    is_correlated = np.arange(64) % 4 == 1
    partitions = hamming.partition_bits(
        -0.8 * np.outer(is_correlated, is_correlated), 3
    )
    assert sorted(bit for bits in partitions for bit in bits) == list(range(64))
    assert set(np.flatnonzero(is_correlated)) <= set(partitions[0])


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = np.random.default_rng(2).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 300)),
        (7, 7),
        (900, 900),
        (901, None),
        (500, 100),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )


def test_dedup_keeps_one_full_row_per_group_with_null_and_duplicate_keys(spark):
    first, second, third = (generate_text(n, 40) for n in range(3))
    texts = [first, first, first.upper(), first, second, third, None, ""]
    ids = [5, 5, 6, None, None, 5, 9, 8]
    docs_df = to_spark_df(
        spark, make_documents(texts, ids, fingerprint=texts, row=texts, member=texts)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(5, first), (5, third), (8, ""), (None, second)]
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "member").collect()), key=str
    ) == sorted(expected, key=str)
    groups = near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups), key=str) == [
        *[(5, 5)] * 3,
        (6, 5),
        (8, 8),
        (9, 8),
        (None, 5),
        (None, None),
    ]


def test_heavily_duplicated_row_is_deduplicated_before_text_join(spark, pretend_large):
    pretend_large(task_rows=1000)
    texts = [generate_text(n, 20) for n in range(200)] + [generate_text(200, 20)] * 100
    deduped_df = drop_near_duplicates(
        to_spark_df(spark, make_documents(texts, [*range(200), *[None] * 100]))
    )
    plan = get_physical_plan(deduped_df)
    assert plan.index("LeftSemi") < plan.index("partial_first")
    assert [row["text"] for row in collect_sorted(deduped_df, "doc_id")] == texts[:201]


def test_empty_input_returns_no_components(spark, tmp_path):
    assert (
        queries.simhash_components(
            spark, write_source_tables(tmp_path, documents=make_documents([]))
        ).collect()
        == []
    )
