"""Detect license notices with an exact set-similarity join between text blocks and templates (Xiao et al., 2008).

A block matches a template if it contains enough of the template's distinct words, in any order. Words are ranked
by ascending corpus frequency. Two sets with an overlap of k words must share one of their first `size - k + 1`
words, so only those prefixes are joined (prefix filtering). Length and positional filters then prune pairs that
cannot reach k, and the remaining candidates are verified. None of the filters produces false negatives.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.features import count_features
from crosswave.llm.texts import (
    sizes_to_offsets,
    to_list_array,
    split_words,
    with_text_features,
)
from crosswave.runtime import pin_as_table

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Limits the size of the broadcast template index.
MAX_TEMPLATE_WORDS = 1_000_000
PASSAGES_SCHEMA = "n_words long, passages array<struct<first_word: long, stride: long, before: int, words: array<int>>>"


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice and the label assigned to its matches.

    `unless` lists exclusion words that indicate a related license; a notice containing one does not get this label.
    Set `exact` to label only verbatim matches, as needed for short identifiers whose words are ambiguous on their own.
    """

    label: str
    wording: str
    unless: str = ""
    exact: bool = False


# Maps common SPDX identifier prefixes to license family labels.
SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2": "apache-2",
    "BSD": "bsd",
    "0BSD": "bsd",
    "ISC": "isc",
    "Zlib": "zlib",
    "BSL": "boost",
    "MPL": "mpl",
    "EPL": "epl",
    "GPL": "gpl",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "GFDL": "gfdl",
    "CC0": "cc0",
    "Unlicense": "unlicense",
}

# Common short notices, plus the standard headers and grant clauses of widely used licenses.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate("apache-1", "Apache License, Version 1", exact=True),
    LicenseTemplate("apache-1", "Apache Software License, Version 1", exact=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", exact=True),
    LicenseTemplate("apache-2", "Apache License 2.0", exact=True),
    LicenseTemplate("apache-2", "apache.org/licenses/LICENSE-2.0", exact=True),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose without fee",
    ),
    LicenseTemplate(
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote",
    ),
    LicenseTemplate("boost", "Boost Software License", exact=True),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("mpl", "mozilla.org/MPL/2.0", exact=True),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate(
        "gpl", "GNU General Public License", unless="lesser library affero"
    ),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("lgpl", "GNU Library General Public License", exact=True),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("cc-by", "CC BY 4.0", exact=True),
    LicenseTemplate("cc-by", "CC BY 3.0", exact=True),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution",
        "noncommercial non noderivatives noderivs no sharealike share",
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nc-nd", "CC BY-NC-ND", exact=True),
    LicenseTemplate("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    LicenseTemplate("cc-by-nc-sa", "CC BY-NC-SA", exact=True),
    LicenseTemplate("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives",
        unless="noncommercial non",
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        unless="noncommercial non",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {name}", exact=True)
        for name, label in SPDX_LABELS.items()
    ),
)


def scan_licenses(
    df: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    *,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """Return `key`, `n_words`, `matches`, `labels` and the best `score` for each input row, including duplicates.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. A template's stride is its word count
    rounded up to a power of two. Blocks are sliding windows of two strides that start at every word, so a notice of
    up to that length is fully contained in some block regardless of its position or line breaks.

    `matches` lists every block containing at least a `threshold` fraction of a template's words. Each match has the
    block's zero-based `first_word`, the `template` index and `label`, the `containment`, a `contradicted` flag, and
    `verbatim`, which holds the block's start offset if an exact copy starts there, so each copy is listed once.
    A match is contradicted if an `unless` word occurs within the span of matched words or directly next to it, even
    outside the block, or if the template is `exact` and the match is not verbatim.

    `labels` is sorted. Both `labels` and `score` ignore contradicted matches. Text with no matches, including null or
    empty text, gets empty lists and a score of 0. Other input columns are dropped. Empty input gives empty output.
    """
    template_tokens = [_tokenize_text(template.wording) for template in templates]
    if (
        not template_tokens
        or not all(template_tokens)
        or sum(map(len, template_tokens)) > MAX_TEMPLATE_WORDS
        or not 0 < threshold <= 1
    ):
        raise ValueError(
            f"Needs a threshold in (0, 1] and templates with 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    vocabulary = _sort_vocabulary_by_frequency(docs, templates)
    encoded_templates = _encode_templates(templates, vocabulary, threshold)
    # Materialize the generated row IDs so that task retries cannot change them.
    with_passages = with_text_features(
        docs,
        "text",
        partial(
            _find_candidate_passages,
            vocabulary,
            _group_prefix_words_by_stride(encoded_templates),
        ),
        PASSAGES_SCHEMA,
    )
    materialized = pin_as_table(
        with_passages.drop("text").withColumn("row", F.monotonically_increasing_id()),
        "passages",
    )

    matches = _join_blocks(
        materialized.select("row", F.inline("passages")),
        df.sparkSession.createDataFrame(encoded_templates),
    )
    matches_per_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    valid_matches_sql = "filter(matches, match -> NOT match.contradicted)"
    return (
        materialized.join(matches_per_row, "row", "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
        .select(
            F.col("key").alias(key),
            "n_words",
            "matches",
            F.expr(f"array_sort(array_distinct({valid_matches_sql}.label))").alias(
                "labels"
            ),
            F.expr(f"coalesce(array_max({valid_matches_sql}.containment), 0D)").alias(
                "score"
            ),
        )
    )


def _tokenize_text(text: str) -> list[bytes]:
    return split_words(pa.array([text]), SEPARATORS)[0].to_pylist()


def _lookup_word_ranks(
    vocabulary: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index (-1 if out of vocabulary) and the word offsets of the texts."""
    words, text_offsets = split_words(texts, SEPARATORS)
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy(), text_offsets


def _sort_vocabulary_by_frequency(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> pa.Array:
    """Return the template words by ascending corpus frequency. Other words cannot contribute to an overlap."""
    words = pa.array(
        sorted(
            {
                word
                for template in templates
                for word in _tokenize_text(f"{template.wording} {template.unless}")
            }
        )
    )

    def extract_word_ids(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        word_ids, text_offsets = _lookup_word_ranks(words, texts)
        return pa.array(word_ids[word_ids >= 0]), np.searchsorted(
            np.flatnonzero(word_ids >= 0), text_offsets
        )

    word_counts = dict(
        count_features(docs, "text", F.lit(True), extract_word_ids, "int")
        .select("feature", "uses")
        .collect()
    )
    return words.take(
        sorted(range(len(words)), key=lambda word_id: word_counts.get(word_id, 0))
    )


def _encode_templates(
    templates: Sequence[LicenseTemplate], vocabulary: pa.Array, threshold: float
) -> pa.Table:
    """Encode each template as word ranks: the original sequence, the sorted set, and that set's prefix."""
    rank_by_word = {word: rank for rank, word in enumerate(vocabulary.to_pylist())}
    records = []
    for index, template in enumerate(templates):
        word_ranks = np.array(
            [rank_by_word[word] for word in _tokenize_text(template.wording)], np.int32
        )
        distinct_ranks = np.unique(word_ranks)
        min_overlap = max(1, math.ceil(threshold * len(distinct_ranks) - 1e-9))
        records.append(
            {
                "template": index,
                "label": template.label,
                "stride": 1 << (len(word_ranks) - 1).bit_length(),
                "wording": word_ranks,
                "wanted": distinct_ranks,
                "needed": min_overlap,
                "prefix": distinct_ranks[: len(distinct_ranks) - min_overlap + 1],
                "exact": template.exact,
                "unless": np.array(
                    [rank_by_word[word] for word in _tokenize_text(template.unless)],
                    np.int32,
                ),
            }
        )
    return pa.Table.from_pylist(records)


def _group_prefix_words_by_stride(encoded_templates: pa.Table) -> dict[int, list[int]]:
    by_stride = {}
    for template in encoded_templates.to_pylist():
        by_stride.setdefault(template["stride"], []).extend(template["prefix"])
    return by_stride


def _find_candidate_passages(
    vocabulary: pa.Array, prefix_words: dict[int, list[int]], texts: pa.Array
) -> tuple:
    """Return each text's word count and its passages that contain a template prefix word. No others can match.

    A passage spans three strides, so it covers every block starting in its first stride without a copy per block.
    """
    ranks, text_offsets = _lookup_word_ranks(vocabulary, texts)
    in_vocab_positions = np.flatnonzero(ranks >= 0)
    candidates = []
    for stride, words in prefix_words.items():
        hits = in_vocab_positions[np.isin(ranks[in_vocab_positions], words)]
        text_idx = np.searchsorted(text_offsets, hits, side="right") - 1
        first_word = (hits - text_offsets[text_idx]) // stride * stride
        for start in (
            first_word,
            np.maximum(first_word - stride, 0),
            np.maximum(first_word - 2 * stride, 0),
        ):
            candidates.append(
                np.column_stack([text_idx, start, np.full(len(hits), stride)])
            )
    text_idx, first_word, stride = np.unique(np.concatenate(candidates), axis=0).T
    sizes = np.minimum(3 * stride, np.diff(text_offsets)[text_idx] - first_word)
    passage_offsets = sizes_to_offsets(sizes)
    words = ranks[
        np.arange(passage_offsets[-1])
        + np.repeat(text_offsets[text_idx] + first_word - passage_offsets[:-1], sizes)
    ]
    previous_word = np.where(
        first_word > 0, ranks[text_offsets[text_idx] + first_word - 1], -1
    )
    fields = {
        "first_word": first_word,
        "stride": stride,
        "before": previous_word,
        "words": to_list_array(words, passage_offsets),
    }
    passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return np.diff(text_offsets), to_list_array(
        passages, np.searchsorted(text_idx, np.arange(len(text_offsets)))
    )


def _join_blocks(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return (`row`, `match`) pairs. Templates are broadcast so that common words or notices do not cause join skew."""
    min_overlap_by_stride = templates.groupBy("stride").agg(
        F.min("needed").alias("least")
    )
    block_columns = {
        "first_word": F.expr("first_word + shift"),
        "words": F.expr("slice(words, shift + 1, 2 * int(stride))"),
        "framed": F.expr(
            "slice(concat(array(before), words), shift + 1, 2 * int(stride) + 2)"
        ),
    }
    probes = (
        passages.join(F.broadcast(min_overlap_by_stride), "stride")
        .filter("size(array_distinct(array_remove(words, -1))) >= least")
        .withColumn(
            "shift", F.expr("explode(sequence(0, least(int(stride), size(words)) - 1))")
        )
        .withColumns(block_columns)
        .withColumn(
            "held", F.expr("sort_array(array_distinct(array_remove(words, -1)))")
        )
        .selectExpr(
            "*",
            "posexplode(slice(held, 1, greatest(size(held) - int(least) + 1, 0))) AS (held_at, word)",
        )
    )
    postings = templates.selectExpr(
        "template",
        "stride",
        "needed",
        "size(wanted) AS size",
        "posexplode(prefix) AS (wanted_at, word)",
    )
    candidates = (
        probes.join(F.broadcast(postings), ["stride", "word"])
        .filter("size(held) >= needed")
        .filter("least(size(held) - held_at, size - wanted_at) >= needed")
        .join(
            F.broadcast(
                templates.select(
                    "template", "label", "wording", "wanted", "unless", "exact"
                )
            ),
            "template",
        )
        .withColumn("shared", F.array_intersect("held", "wanted"))
    )
    in_template = "transform(words, each -> array_contains(wanted, each))"
    span_start = f"array_position({in_template}, true)"
    span_end = f"size(words) + 1 - array_position(reverse({in_template}), true)"
    span_with_context = F.expr(
        f"slice(framed, int({span_start}), int({span_end} - {span_start}) + 3)"
    )
    is_verbatim = "slice(words, 1, size(wording)) = wording"
    is_contradicted = F.arrays_overlap(span_with_context, "unless") | F.expr(
        f"exact AND NOT {is_verbatim}"
    )
    match = F.struct(
        "first_word",
        "template",
        "label",
        F.expr("size(shared) / size").alias("containment"),
        is_contradicted.alias("contradicted"),
        F.expr(f"IF({is_verbatim}, array(first_word), array())").alias("verbatim"),
    )
    # A pair can join on several prefix words. Deduplicate by keeping only the row for its rarest shared word.
    return candidates.filter(
        "size(shared) >= needed AND array_min(shared) = word"
    ).select("row", match.alias("match"))
