"""Test that each pipeline stage drops only the documents designed to trigger it."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from silverscreen.llm.corpus import tokenizer_path
from silverscreen.llm.queries import ENCODING_VOCABULARY
from tests.llm.building import (
    rows_by_id,
    documents,
    random_words,
    sha256,
    read_input_as_dict,
)

PYTHON_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
PARQUET_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def test_stages_drop_expected_documents_and_encode_the_rest(
    spark, data_dir, tmp_path, monkeypatch
):
    rng = random.Random(2)
    vocabulary = random_words(rng, 300)
    base_texts = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(81)]
    benchmark_item = read_input_as_dict(data_dir, "benchmark", "item_id")[0]
    # The insult is synthetic test data.
    texts = [
        *base_texts[:60],
        *(f"{text} nitwit {text[:40]}" for text in base_texts[60:80]),
    ]
    texts += [
        base_texts[0].replace(" ", "\n"),
        f"{base_texts[1].upper()} more",
        f"{base_texts[80]} {benchmark_item}",
        None,
        "",
    ]
    doc_ids = range(len(texts))
    metadata_columns = {"lang": [None, *["en"] * 84], "source": ["web"] * 85}
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts, **metadata_columns}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table(
            {"doc_id": doc_ids, "toxic": [int(60 <= doc_id < 80) for doc_id in doc_ids]}
        ),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{data_dir}/benchmark.parquet", tmp_path)

    stage_input_ids = []

    def spy_on_stage(stage):
        def wrapper(spark, docs_df, sf_dir):
            assert docs_df.columns == ["doc_id", "text", "lang", "source"]
            stage_input_ids.append(set(rows_by_id(docs_df)))
            return stage(spark, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_rows = rows_by_id(corpus_pipeline.run(spark, str(tmp_path)))

    assert [
        before - after for before, after in zip(stage_input_ids, stage_input_ids[1:])
    ] == [set(range(60, 80)), {80, 84}, {81}, {82}]
    assert encoded_rows.keys() == stage_input_ids[-1]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_VOCABULARY))
    for doc_id, row in encoded_rows.items():
        assert row["token_ids"] == reference_tokenizer.encode(texts[doc_id] or "").ids
        assert row["decoded_sha256"] == sha256(texts[doc_id] or "")


def test_every_stage_handles_empty_input(spark, data_dir):
    docs_df = documents(spark, []).withColumn("token_ids", F.lit("mine"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, data_dir).isEmpty()


def test_limits_arrow_batch_size_without_truncating_long_texts(spark, data_dir):
    def with_batch_size_as_id(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": [batch.nbytes] * len(batch), "text": batch["text"]}
            )

    session = spark.newSession()
    word_counts = [600_000, *[10_000] * 160]
    text_expr = F.repeat(F.lit("word "), F.lit(word_counts)[F.col("id").cast("int")])
    texts_df = session.range(len(word_counts), numPartitions=1).select(
        text_expr.alias("text")
    )
    docs_df = texts_df.mapInArrow(with_batch_size_as_id, "doc_id long, text string")
    rows = (
        corpus_pipeline.bpe_encoding(session, docs_df, data_dir)
        .drop("token_ids")
        .collect()
    )
    assert [row["decoded_sha256"] for row in rows] == [
        sha256("word " * count) for count in word_counts
    ]
    assert max(row["doc_id"] for row in rows) < 3 * 2**20


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_sets_batch_limits_before_processing(spark, data_dir, monkeypatch, name):
    session = spark.newSession()

    def raise_with_batch_limits(*_):
        raise RuntimeError(
            f"{session.conf.get(PYTHON_BYTES)} bytes, {session.conf.get(PARQUET_ROWS)} rows"
        )

    for first_step in (
        "learned_toxicity",
        "drop_copies",
        "drop_near_copies",
        "drop_contaminated",
        "encode_and_decode",
    ):
        monkeypatch.setattr(corpus_pipeline, first_step, raise_with_batch_limits)
    with pytest.raises(RuntimeError, match="^2097152 bytes, 256 rows$"):
        dict(corpus_pipeline.STAGES)[name](session, documents(session, []), data_dir)


def test_run_respects_caller_batch_size_and_restores_config(
    spark, data_dir, monkeypatch
):
    session, recorded_limits = spark.newSession(), []
    session.conf.set(PARQUET_ROWS, "64")

    def get_batch_limits() -> list[str | None]:
        return [session.conf.get(key, None) for key in (PYTHON_BYTES, PARQUET_ROWS)]

    def record_batch_limits(docs_df):
        recorded_limits.append(get_batch_limits())
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "drop_copies", record_batch_limits)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("exact_dedup", corpus_pipeline.exact_dedup)]
    )
    corpus_pipeline.run(session, data_dir)
    assert recorded_limits == [["2097152", "64"]]
    assert get_batch_limits() == [None, "64"]
