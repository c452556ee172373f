"""Predefined queries. Each applies one operator to a full table in a data directory and returns a row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.llm.batches import sanitised_text
from silverscreen.llm.bpe import encode_and_decode
from silverscreen.llm.corpus import read_documents, read_table, tokenizer_path
from silverscreen.llm.decontamination import mark_contaminated
from silverscreen.llm.exact_dedup import mark_copies, normalised_text
from silverscreen.llm.examples import is_held_out, training_labels
from silverscreen.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from silverscreen.llm.language import fit_language_model, with_language
from silverscreen.llm.pii import BASE_DETECTORS, with_personal_data
from silverscreen.llm.quality import fit_quality_model, with_quality_score
from silverscreen.llm.token_counts import with_token_counts
from silverscreen.llm.toxicity import (
    MIN_TOXIC_SCORE,
    ToxicityModel,
    fit_toxicity_model,
    with_toxicity,
)

COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
# Favour recall: dropping a good document is considered worse than keeping a low-quality one.
MIN_QUALITY_SCORE = 0.3
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=4, percent=85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return _select_predictions(
        with_quality_score(docs, model), F.col("quality"), MIN_QUALITY_SCORE
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    scored_df = with_toxicity(
        read_documents(spark, data_dir), learned_toxicity(spark, data_dir)
    )
    return _select_predictions(scored_df, F.col("toxicity"), MIN_TOXIC_SCORE)


def learned_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled training documents in `data_dir`."""
    labels = training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict each document's language from its text alone."""
    labels = training_labels(read_table(spark, data_dir, "documents"), "lang")
    docs = read_documents(spark, data_dir)
    return with_language(docs, fit_language_model(docs, labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        "rejected",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using an 85% Jaccard threshold on four-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = with_token_counts(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_MODEL)
    )
    n_bytes = F.octet_length(sanitised_text()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and would leak test data into training."""
    flagged_df = mark_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests for verifying the token IDs and decoded text."""
    round_trip_df = encode_and_decode(
        read_documents(spark, data_dir), tokenizer_path(ENCODING_VOCABULARY)
    )
    return round_trip_df.select("doc_id", *encoding_digests())


def encoding_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of comma-separated `token_ids` and `decoded` text."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, with the digest of its normalised text."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(normalised_text(), 256)
    )
    return mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the base detectors."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return with_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _select_predictions(
    scored_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score"), predicted
    )
