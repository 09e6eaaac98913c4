"""Predefined queries that run each text operator on its full input table in a data directory.

Models are trained on the documents that are not ``held_out`` and then score all documents, so each
result also shows how the model performs on unseen text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.llm.bpe import Vocabulary, encode_documents, vocabulary_path
from shelfcast.llm.credentials import STRONG_KINDS, find_credentials
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.inputs import (
    CLASSIFIER_HOLDOUT,
    LANGUAGE_HOLDOUT,
    LANGUAGE_MODEL_HOLDOUT,
    WORD_VOCABULARY,
    read_text_table,
)
from shelfcast.llm.language_id import fit_language_identifier
from shelfcast.llm.language_model import fit_language_model
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_duplicates import near_duplicate_groups
from shelfcast.llm.permutation_index import build_index
from shelfcast.llm.quality import fit_quality
from shelfcast.llm.toxicity import fit_toxicity
from shelfcast.operators.joins import left_join_lookup

TOXICITY_THRESHOLD = 0.5
# Set low because dropping a good document is worse than keeping a poor one.
QUALITY_THRESHOLD = 0.3
QUERY_EVERY, N_NEIGHBOURS = 20, 20


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the spans of its offending sentences."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _training_labels(spark, data_dir, "toxic"))
    scored = docs.select(
        "doc_id", model.assess("text", TOXICITY_THRESHOLD).alias("verdict")
    )
    return _apply_threshold(
        scored.select("doc_id", "verdict.*"), TOXICITY_THRESHOLD, "offending"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_quality(docs, _training_labels(spark, data_dir, "quality"))
    return _apply_threshold(
        docs.select("doc_id", model.score("text").alias("score")), QUALITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity, along with a unigram baseline."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_language_model(LANGUAGE_MODEL_HOLDOUT.training_rows(docs))
    return model.score(docs).select(
        "doc_id",
        LANGUAGE_MODEL_HOLDOUT.is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_training_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its calibrated confidence."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_language_identifier(LANGUAGE_HOLDOUT.training_rows(docs))
    return docs.select("doc_id", model.predict("text").alias("prediction")).select(
        "doc_id",
        LANGUAGE_HOLDOUT.is_held_out().alias("held_out"),
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, and spans for all findings.

    A strong finding's span covers the full match, so for an assignment it includes the key.
    """

    def to_span(finding: Column, index: Column) -> Column:
        is_weak = ~finding["kind"].isin(*STRONG_KINDS)
        return struct(
            when(is_weak, finding["start"])
            .otherwise(finding["match_start"])
            .alias("start"),
            is_weak.alias("is_weak"),
            index.alias("place"),
            finding["kind"].alias("kind"),
            finding["end"].alias("end"),
        )

    def format_spans(findings: Column | str) -> Column:
        sorted_spans = sort_array(transform(findings, to_span))
        spans = transform(
            sorted_spans, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    docs = read_text_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_credentials("text").alias("findings")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(read_text_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return the columns of ``token_digests`` plus the token ``ids``."""
    encoded = encode_documents(
        docs, Vocabulary(vocabulary_path(WORD_VOCABULARY)), decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of every 20th vector, with recall calibrated on a sample."""
    vectors = read_text_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return index.search(
        queries, N_NEIGHBOURS, index.share_for_recall(queries, N_NEIGHBOURS)
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams as shingles."""
    docs = read_text_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=2))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the count, closest item and edit distance."""
    docs = read_text_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_text_table(spark, data_dir, "benchmark"))
    match_stats = (
        matches.distinct()
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.min(struct("distance", "item_id")).alias("closest"),
        )
    )
    return left_join_lookup(docs.select("doc_id"), match_stats, ["doc_id"]).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = CLASSIFIER_HOLDOUT.training_rows(
        read_text_table(spark, data_dir, "labels")
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def _apply_threshold(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    held_out = CLASSIFIER_HOLDOUT.is_held_out().alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *extra_cols)
