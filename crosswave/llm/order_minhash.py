"""Order MinHash document fingerprints, which are sensitive to edit distance (Marçais et al., 2019).

Standard MinHash treats a text as a set of k-mers, so it cannot detect repeated or reordered passages. Order MinHash
tags each k-mer with its occurrence number. Each hash function selects the few tagged k-mers with the smallest hashes,
which are then hashed together in text order. Two texts agree on an entry only if they select the same k-mers in the
same order.

Each hash function ranks the k-mers in its own bin ahead of all others, as in Dahlgaard et al. (2017). The ordering is
still random, but a long text fills every bin, so each of its k-mers is ranked once instead of once per hash function.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.texts import (
    from_byte_view,
    byte_view,
    lag_within_text,
    with_text_features,
)

ENTRY_BYTES = 2
KMERS_AT_ONCE = 1 << 15
KMER_MULTIPLIER = np.uint32(0x9E3779B1)
# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Each selected k-mer is packed into a uint64: a borrowed-from-another-bin flag, a 31-bit rank, then a 32-bit position.
BORROWED_FLAG = np.uint64(1 << 63)
LOW_32_BITS_MASK = np.uint64(2**32 - 1)
EMPTY_SLOT = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class SketchConfig:
    """Parameters for a fingerprint of `entries` hashes, each over `picks` k-mers of `kmer_bytes` UTF-8 bytes.

    Increasing `picks` raises sensitivity to order, and increasing `entries` makes the similarity estimate more precise.
    Fingerprints are only comparable if they were computed with the same config.
    """

    kmer_bytes: int = 8
    picks: int = 2
    entries: int = 64
    seed: int = 1

    def __post_init__(self):
        if min(self.kmer_bytes, self.picks, self.entries) < 1 or self.seed < 0:
            raise ValueError(
                "kmer_bytes, picks and entries must be positive, and the seed at least 0"
            )


def with_order_minhash(
    df: DataFrame,
    *,
    text: str = "text",
    name: str = "fingerprint",
    sketch: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Add a binary fingerprint of each full text as column `name`, overwriting it if present. Requires no shuffle.

    A k-mer ends at every byte, so the leading k-mers are shorter and even a single character has its own fingerprint.
    Null text is treated as empty, and identical texts get identical fingerprints, including in duplicate rows. Rank
    ties are broken by the earlier k-mer. Long texts need about 16 bytes of memory per input byte. Empty input gives
    empty output.
    """
    return with_text_features(
        df,
        text,
        lambda texts: [_compute_fingerprints(texts, sketch)],
        f"`{name}` binary",
        KMERS_AT_ONCE,
    )


def minhash_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two fingerprints: 1 for identical texts, near 0 for unrelated ones.

    The result is null if either fingerprint is null or their lengths differ.
    """
    starts = F.sequence(F.lit(1), F.octet_length(left), F.lit(ENTRY_BYTES))
    matching = F.filter(
        starts,
        lambda pos: F.substring(left, pos, ENTRY_BYTES)
        == F.substring(right, pos, ENTRY_BYTES),
    )
    return F.when(
        F.octet_length(left) == F.octet_length(right),
        F.size(matching) * ENTRY_BYTES / F.octet_length(left),
    )


def _compute_fingerprints(texts: pa.Array, sketch: SketchConfig) -> pa.Array:
    data, offsets = byte_view(texts)
    kmers = np.zeros(len(data), np.uint32)
    for _ in range(sketch.kmer_bytes):
        kmers = lag_within_text(kmers, offsets) * KMER_MULTIPLIER + data + 1

    min_hashes = np.full((sketch.picks, len(texts) * sketch.entries), EMPTY_SLOT)
    for text_idx, position, tagged_kmers in _enumerate_kmer_occurrences(kmers, offsets):
        hashes = _mix_hash(tagged_kmers ^ _mix_hash(np.array([sketch.seed], np.uint64)))
        bin_idx = ((hashes & LOW_32_BITS_MASK) * sketch.entries >> 32).view(np.int64)
        min_hashes = _merge_min_hashes(
            min_hashes,
            text_idx * sketch.entries + bin_idx,
            hashes >> 33 << 32 | position,
        )

        is_underfilled = (min_hashes[-1] >= BORROWED_FLAG).reshape(
            len(texts), sketch.entries
        )
        donors = np.flatnonzero(is_underfilled.any(axis=1)[text_idx])
        donor_idx, entry_idx = np.nonzero(
            is_underfilled[text_idx[donors]]
            & (bin_idx[donors, None] != np.arange(sketch.entries))
        )
        borrowed = donors[donor_idx]
        rank = _mix_hash(hashes[borrowed] + entry_idx.astype(np.uint64)) >> 33
        min_hashes = _merge_min_hashes(
            min_hashes,
            text_idx[borrowed] * sketch.entries + entry_idx,
            BORROWED_FLAG | rank << 32 | position[borrowed],
        )

    digests = np.zeros(min_hashes.shape[1], np.uint64)
    for position in np.sort(min_hashes & LOW_32_BITS_MASK, axis=0):
        is_filled = position != LOW_32_BITS_MASK
        digests[is_filled] = _mix_hash(digests[is_filled] ^ kmers[position[is_filled]])
    fingerprint_bytes = digests.astype(f">u{ENTRY_BYTES}").view(np.uint8)
    return from_byte_view(
        fingerprint_bytes, np.arange(len(texts) + 1) * sketch.entries * ENTRY_BYTES
    )


def _enumerate_kmer_occurrences(
    kmers: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each k-mer's text index, its position, and its hash packed with its occurrence number within that text.

    A single sort by hash and position groups the occurrences, which are then yielded in chunks.
    """
    text_idx_by_position = np.arange(
        len(offsets) - 1, dtype=np.min_scalar_type(len(offsets))
    ).repeat(np.diff(offsets))
    sorted_keys = (
        np.column_stack([np.arange(len(kmers), dtype="<u4"), kmers]).view("<u8").ravel()
    )
    sorted_keys.sort()
    for start in range(0, len(sorted_keys), KMERS_AT_ONCE):
        chunk = sorted_keys[start : start + KMERS_AT_ONCE]
        position = chunk & LOW_32_BITS_MASK
        kmer = chunk & ~LOW_32_BITS_MASK
        text_idx = text_idx_by_position[position.view(np.int64)].astype(np.int64)
        sorted_idx = np.arange(start, start + len(chunk))
        run_starts = np.empty_like(sorted_idx)
        run_starts[0] = sorted_keys.searchsorted(
            kmer[0] | np.uint64(offsets[text_idx[0]])
        )
        run_starts[1:] = sorted_idx[1:] * (
            (kmer[1:] != kmer[:-1]) | (text_idx[1:] != text_idx[:-1])
        )
        yield text_idx, position, kmer | (
            sorted_idx - np.maximum.accumulate(run_starts)
        ).view(np.uint64)


def _merge_min_hashes(
    min_hashes: np.ndarray, columns: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Merge `candidates` into the given `columns` of `min_hashes`, keeping each column's smallest values, ascending."""
    if not len(candidates):
        return min_hashes
    min_candidates = np.full_like(min_hashes, EMPTY_SLOT)
    for row in min_candidates:
        np.minimum.at(row, columns, candidates)
        candidates = np.where(candidates == row[columns], EMPTY_SLOT, candidates)
    return np.sort(np.concatenate([min_hashes, min_candidates]), axis=0)[
        : len(min_hashes)
    ]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    increment, multiplier_1, multiplier_2 = map(np.uint64, SPLITMIX)
    values = values + increment
    values = (values ^ values >> 30) * multiplier_1
    values = (values ^ values >> 27) * multiplier_2
    return values ^ values >> 31
