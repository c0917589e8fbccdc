import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from crosswave.llm.order_minhash import (
    SketchConfig,
    minhash_similarity,
    with_order_minhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    to_spark_df,
    generate_text,
    collect_sorted,
)
from tests.support import get_physical_plan

HIGH_PRECISION_SKETCH = SketchConfig(entries=2048)


def splitmix(value: int) -> int:
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def numbered_kmers(text: str | None, kmer_size: int) -> list[tuple[bytes, int]]:
    data = (text or "").encode()
    occurrences = Counter()
    kmers = []
    for end in range(1, len(data) + 1):
        kmer = data[max(0, end - kmer_size) : end]
        kmers.append((kmer, occurrences[kmer]))
        occurrences[kmer] += 1
    return kmers


def reference_fingerprint(text: str | None, sketch: SketchConfig) -> bytes:
    """Compute the fingerprint by brute force, ranking every k-mer under every hash function."""
    elements = []
    for kmer, occurrence in numbered_kmers(text, sketch.kmer_bytes):
        kmer_hash = (
            sum(
                (byte + 1) * 0x9E3779B1**power
                for power, byte in enumerate(reversed(kmer))
            )
            % 2**32
        )
        elements.append(
            (
                kmer_hash,
                splitmix((kmer_hash << 32 | occurrence) ^ splitmix(sketch.seed)),
            )
        )
    entries = []
    for entry in range(sketch.entries):
        ranks = [
            (
                (0, element_hash >> 33)
                if element_hash % 2**32 * sketch.entries >> 32 == entry
                else (1, splitmix(element_hash + entry) >> 33)
            )
            for _, element_hash in elements
        ]
        digest = 0
        for position in sorted(
            sorted(range(len(ranks)), key=ranks.__getitem__)[: sketch.picks]
        ):
            digest = splitmix(digest ^ elements[position][0])
        entries.append((digest % 2**16).to_bytes(2))
    return b"".join(entries)


def compute_similarities(
    spark,
    text: str,
    other_texts: list[str],
    sketch: SketchConfig = HIGH_PRECISION_SKETCH,
) -> list[float]:
    pairs_df = to_spark_df(
        spark, make_documents([text] * len(other_texts), other=other_texts)
    )
    fingerprints_df = with_order_minhash(
        with_order_minhash(pairs_df, sketch=sketch),
        text="other",
        name="second",
        sketch=sketch,
    )
    return [
        row["near"]
        for row in collect_sorted(
            fingerprints_df.withColumn(
                "near", minhash_similarity("fingerprint", "second")
            ),
            "doc_id",
        )
    ]


@pytest.mark.parametrize(
    "sketch", [SketchConfig(), SketchConfig(kmer_bytes=3, picks=4, entries=7, seed=9)]
)
@pytest.mark.parametrize("at_once", [50, 1 << 15])
def test_fingerprints_match_brute_force_reference(spark, monkeypatch, sketch, at_once):
    monkeypatch.setattr("crosswave.llm.order_minhash.KMERS_AT_ONCE", at_once)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 3**n, "fr") for n in range(7)),
        "ab" * 300,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted(
        with_order_minhash(to_spark_df(spark, make_documents(texts)), sketch=sketch),
        "doc_id",
    )
    assert [row["fingerprint"] for row in rows] == [
        reference_fingerprint(text, sketch) for text in texts
    ]


def test_similarity_estimates_fraction_of_kmer_pairs_shared_in_same_order(spark):
    rng = random.Random(3)
    parts = ["".join(rng.choices("abcdefghijklmnop", k=100)) for _ in range(4)]
    text = "".join(parts[:3])
    other_texts = [
        "".join(parts[n] for n in order)
        for order in ((2, 1, 0), (0, 1, 3), (1, 2, 0), (0, 1, 2, 0, 1, 2))
    ]

    def exact_similarity(other_text: str) -> float:
        left_positions, right_positions = (
            {kmer: position for position, kmer in enumerate(numbered_kmers(side, 8))}
            for side in (text, other_text)
        )
        shared_positions = [
            right_positions[kmer] for kmer in left_positions if kmer in right_positions
        ]
        return sum(a < b for a, b in combinations(shared_positions, 2)) / len(
            list(combinations(left_positions | right_positions, 2))
        )

    assert compute_similarities(spark, text, other_texts) == pytest.approx(
        list(map(exact_similarity, other_texts)), abs=0.05
    )


def test_similarity_decreases_as_edits_increase(spark):
    text = generate_text(1, 2000)
    edited_texts = [
        "".join("#" if n % interval == 0 else char for n, char in enumerate(text))
        for interval in (1000, 200, 60, 20)
    ]
    similarities = compute_similarities(
        spark, text, [text, *edited_texts, generate_text(2, 2000, "de")]
    )
    assert similarities[0] == 1 and similarities[-1] < 0.01
    assert all(previous > current for previous, current in pairwise(similarities))


def test_detecting_reordered_passages_requires_multiple_kmers_per_entry(spark):
    first = generate_text(1, 1000)
    second = generate_text(2, 1000, "de")
    assert (
        compute_similarities(
            spark, first + second, [second + first], SketchConfig(picks=1, entries=512)
        )[0]
        > 0.95
    )
    assert compute_similarities(spark, first + second, [second + first])[
        0
    ] == pytest.approx(0.5, abs=0.06)


def test_very_long_text_is_not_truncated(spark):
    text = generate_text(1, 500_000)
    self_similarity, changed_suffix_similarity = compute_similarities(
        spark, text, [text, text[: -len(text) // 4] + "z" * (len(text) // 4)]
    )
    assert self_similarity == 1 and changed_suffix_similarity == pytest.approx(
        0.6**2, abs=0.05
    )


def test_preserves_rows_and_columns_without_shuffle(spark):
    df = to_spark_df(
        spark,
        make_documents(
            ["a", "a", None, ""],
            [1, 1, None, 2],
            Fingerprint=list("wxyz"),
            picks=list("wxyz"),
        ),
    )
    result_df = with_order_minhash(df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "picks",
        "fingerprint",
    ] and "Exchange" not in get_physical_plan(result_df)
    original, duplicate, null, empty = (
        row["fingerprint"] for row in collect_sorted(result_df, "picks")
    )
    assert original == duplicate != null == empty
    assert with_order_minhash(df.limit(0)).collect() == []


def test_similarity_is_null_for_incomparable_fingerprints(spark):
    two_entry_fingerprint = F.lit(b"abcd")
    null_fingerprint = F.lit(None).cast("binary")
    similarity_cols = (
        minhash_similarity(two_entry_fingerprint, other)
        for other in (F.lit(b"abzz"), F.lit(b"ab"), null_fingerprint)
    )
    assert spark.range(1).select(*similarity_cols).first() == (0.5, None, None)
    with pytest.raises(ValueError, match="must be positive"):
        SketchConfig(picks=0)
