"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output, and the source directory. All but the last preserve the
input columns, whatever their names. No stage truncates long texts, and empty input produces empty output.
"""

import hashlib
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave.functions.numbers import table_checksum_sql
from crosswave.llm.interleaving import interleave
from crosswave.llm.language import filter_languages, fit_language_model
from crosswave.llm.mixing import with_stored_position, truncate_to_budget
from crosswave.llm.pieces import encode_pieces, load_vocabulary
from crosswave.llm.pii import mask_pii
from crosswave.llm.simhash import drop_near_duplicates
from crosswave.runtime import make_rolling_materializer, scratch_scope
from crosswave.sources import files
from crosswave.sources.datasets import list_files
from crosswave.sources.tables import read_table, table_path
from crosswave.sources.versions import get_current_version_path, new_version

Weights = Mapping[str | None, int]

INPUTS_FILE = "_inputs"


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents, and drop documents that are unlikely in every language.

    Null, empty and letterless texts are dropped. Unlabelled and duplicate rows are scored like any other.
    """
    return filter_languages(docs, fit_language_model(docs))


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each cluster linked by a Hamming distance of at most four.

    Null and empty texts form one cluster. Null ids sort last, a hash of the text breaks ties between equal ids, and
    exact duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders such as `[EMAIL]`, and recompute `n_chars` for the redacted texts.

    All rows are kept, including duplicates. Texts without such data, including null and empty ones, are unchanged.
    """
    return mask_pii(docs, length="n_chars")


def balance_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Sample documents to match the source `weights`, in interleaved order. By default, downweight dominant sources.

    A null source is treated as a separate source, or shares the weight given for None. Rows with duplicate or null
    ids each get their own position.
    """
    return interleave(docs, weights)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its four best SentencePiece segmentations, and number the rows in stored order.

    Adds a unique zero-based `position`, `piece_ids`, their `score`, the `alternatives`, and a `round_trip` flag for
    the best segmentation, overwriting any columns with those names. Null text is treated as empty, and duplicate
    rows are kept.
    """
    return encode_pieces(
        with_stored_position(docs), load_vocabulary(), n_best=4, verify=True
    ).drop("text")


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_dedup", drop_near_duplicate_documents),
    ("pii", redact_documents),
    ("source_mix", balance_sources),
    ("sentencepiece", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    weights: Weights | None = None,
    token_budget: int | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Order the result by `position` to get the interleaved mix.

    `weights` are the sources' target shares as integers. Each stage's output is materialized as Parquet: in the shared
    directory until the next stage is written, or permanently as a version of `{destination}/{stage}`. A later run
    reuses the stages there that were built from the same files and weights, so it resumes where an earlier one stopped.

    With a `token_budget`, the result is the longest prefix of the mix that fits within that many tokens. Truncation is
    applied to the stored last stage, so changing the budget does not recompute any stage in `destination`.
    """
    docs = read_table(spark, sf_dir, "documents")
    materialize = make_rolling_materializer("stage")
    inputs = (
        _listing_digest(spark, table_path(sf_dir, "documents")) if destination else None
    )
    for name, stage in STAGES:
        options = {"weights": weights} if stage is balance_sources else {}
        compute = partial(stage, spark, docs, sf_dir, **options)
        with scratch_scope():
            if destination:
                version_path = _get_or_compute_version(
                    spark, f"{destination}/{name}", compute, repr((inputs, options))
                )
                docs, inputs = (
                    spark.read.parquet(version_path),
                    version_path.rpartition("/")[2],
                )
            else:
                docs = materialize(compute())
    return (
        docs
        if token_budget is None
        else truncate_to_budget(docs, F.size("piece_ids"), token_budget)
    )


def _listing_digest(spark: SparkSession, path: str) -> str:
    return str(
        list_files(spark, path)
        .selectExpr(table_checksum_sql(["path", "length", "modificationTime"]))
        .first()[0]
    )


def _get_or_compute_version(
    spark: SparkSession, dataset: str, compute: Callable[[], DataFrame], inputs: str
) -> str:
    """Return the current version's path, first computing a new version unless the current one matches `inputs`."""
    digest = hashlib.sha256(inputs.encode()).hexdigest()
    marker = f"{get_current_version_path(spark, dataset)}/{INPUTS_FILE}"
    if not files.exists(spark, marker) or files.read_text(spark, marker) != digest:
        with new_version(spark, dataset) as version_path:
            compute().write.mode("append").parquet(version_path)
            files.write_text(spark, f"{version_path}/{INPUTS_FILE}", digest)
    return get_current_version_path(spark, dataset)
