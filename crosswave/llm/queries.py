"""Predefined queries that apply each corpus operator to a full table in a source folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave.llm.filter_audit import (
    DuplicateFilter,
    evaluate_filters,
    compute_filter_attribution,
)
from crosswave.llm.language import fit_language_model, identify_language
from crosswave.llm.licenses import LICENSE_TEMPLATES, scan_licenses
from crosswave.llm.mixing import build_balanced_mix
from crosswave.llm.neighbours import build_index, search_index
from crosswave.llm.pieces import encode_pieces, load_vocabulary
from crosswave.llm.pii import find_pii
from crosswave.llm.ppm import score_texts
from crosswave.llm.simhash import near_duplicate_groups
from crosswave.llm.text_counts import with_text_counts
from crosswave.llm.topk import exact_top_k
from crosswave.llm.urls import filter_urls
from crosswave.sources.tables import read_table

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
BASE_PII_KINDS = ("email", "ip", "card", "phone")
BASE_LICENSE_NOTICES = (
    "under the MIT license",
    "Apache License, Version 2",
    "CC BY-NC",
)


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    encoded_df = encode_pieces(
        _read_texts(spark, folder), load_vocabulary(), n_best=4, verify=True
    )
    return encoded_df.drop("text").withColumn("n_pieces", F.size("piece_ids"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum document ID in its near-duplicate connected component."""
    groups_df = near_duplicate_groups(_read_texts(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using `URL_RULES`, falling back to models trained on them."""
    return filter_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of `BASE_PII_KINDS` spans, plus all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_pii(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th embedding, using a learned partition index."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return search_index(
        build_index(embeddings_df, k=20), embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a fair interleaving of sources that downweights the dominant ones."""
    return build_balanced_mix(
        read_table(spark, folder, "documents").select("doc_id", "source")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document positions of exact `BASE_LICENSE_NOTICES` matches and the labels of all fuzzy matches."""
    template_ids = [
        index
        for index, template in enumerate(LICENSE_TEMPLATES)
        if template.wording in BASE_LICENSE_NOTICES
    ]
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(template_ids)
        & (F.size(match["verbatim"]) > 0),
    )
    starts = F.flatten(base_matches["verbatim"])
    return scan_licenses(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a PPM model and a unigram word model, both trained on 90% of the documents."""
    return score_texts(_read_texts(spark, folder), train=_assign_fold(10) != 0)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 75% of the documents."""
    documents_df = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_model(documents_df.filter("NOT held_out"))
    return identify_language(
        documents_df.select("doc_id", "held_out", "text"), model
    ).drop("text")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five inner products for every 50th embedding, with components quantised in steps of 1/256."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return exact_top_k(embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), k=5)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, good and toxic documents removed by each ordering of five common filters, per language.

    The filters reject short texts (A), repetitive texts (B), texts with many capitals (C), texts with symbols (D)
    and exact duplicates (E).
    """
    documents_df = with_text_counts(
        read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    )
    filters = {
        "A": F.expr("words < 200"),
        "B": F.expr("2 * distinct_words < words"),
        "C": F.expr("100 * capitals > 3 * code_points"),
        "D": F.col("text").rlike("[#$%&*|]"),
        "E": DuplicateFilter(F.col("text")),
    }
    labels_by_doc = read_table(spark, folder, "labels").groupBy("doc_id")
    labels_df = labels_by_doc.agg(
        F.expr("bool_or(quality = 1) AS is_good"),
        F.expr("bool_or(toxic = 1) AS is_toxic"),
    )
    filter_results_df = evaluate_filters(documents_df, filters, keep=["lang"]).join(
        labels_df, "doc_id", "left"
    )
    losses = {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")}
    return compute_filter_attribution(
        filter_results_df, filters, part="lang", losses=losses
    ).audit_orders(separator="")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
