"""Corpus pipeline: filter toxic documents, remove exact and near duplicates, decontaminate, then tokenize.

The cheap filters run first to minimise the input to the similarity join. Each stage is materialised as Parquet in
the session's shared directory before the next one reads it, so losing an executor does not recompute earlier stages.

The stages share executors, which retain much of the memory allocated for their largest batch: on the heap, in Arrow
buffers and in idle Python workers. Every stage therefore processes text in small batches.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from silverscreen.llm.batches import SLICE_SIZE
from silverscreen.llm.bpe import encode_and_decode
from silverscreen.llm.corpus import read_documents, read_table, tokenizer_path
from silverscreen.llm.decontamination import drop_contaminated
from silverscreen.llm.exact_dedup import drop_copies
from silverscreen.llm.jaccard import SimilarityConfig, drop_near_copies
from silverscreen.llm.queries import (
    ENCODING_VOCABULARY,
    encoding_digests,
    learned_toxicity,
)
from silverscreen.llm.toxicity import drop_toxic
from silverscreen.session import using_settings
from silverscreen.staging import scratch_tables, written

# Spark's defaults (64 MB per Arrow batch, 4,096 rows per Parquet batch) suit narrow rows. Oversized texts aren't split.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_SIZE),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

Step = Callable[[SparkSession, DataFrame, str], DataFrame]


def _get_batch_conf(spark: SparkSession) -> dict[str, str]:
    """Return `SMALL_BATCH_CONF`, overridden by any batch sizes already set on the session."""
    return {key: spark.conf.get(key, size) for key, size in SMALL_BATCH_CONF.items()}


def _with_small_batches(stage: Step) -> Step:
    """Set the session's batch sizes before calling the stage. They stay set because its result is evaluated lazily."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, size in _get_batch_conf(spark).items():
            spark.conf.set(key, size)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keep null, empty and duplicate texts."""
    return drop_toxic(docs, learned_toxicity(spark, sf_dir))


@_with_small_batches
def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id. Null counts as empty."""
    return drop_copies(docs)


@_with_small_batches
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster at 80% five-word shingle similarity. Rows with no words or no id are kept."""
    return drop_near_copies(docs, SimilarityConfig(words=5, percent=80))


@_with_small_batches
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Keep null, empty and duplicate texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_small_batches
def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count, and digests of the ids and decoded text. Null counts as empty."""
    encoded_df = encode_and_decode(docs, tokenizer_path(ENCODING_VOCABULARY))
    return encoded_df.select("doc_id", *encoding_digests(), "token_ids")


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, then drop intermediate tables and restore the session config."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with using_settings(spark, _get_batch_conf(spark)), scratch_tables(
        spark
    ) as materialise:
        for _, stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))
