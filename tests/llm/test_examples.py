"""Test that training samples are size-limited, stratified and deterministic, and exclude held-out documents."""

import zlib

from pyspark.sql import functions as F

from silverscreen.llm.examples import sample_stratified, training_labels
from tests.comparing import sorted_tuples


def test_sample_keeps_entire_minority_class_and_weights_majority_class(spark):
    grade_expr = F.when(F.col("doc_id") < 50, 1).when(F.col("doc_id") < 4000, 0)
    docs_df = (
        spark.range(5000)
        .toDF("doc_id")
        .withColumns({"text": F.lit(None).cast("string"), "grade": grade_expr})
    )
    sample = sorted_tuples(
        sample_stratified(docs_df, training_labels(docs_df, "grade"), 300),
        "doc_id",
        "text",
        "label",
        "weight",
    )

    train_ids = [
        doc_id for doc_id in range(4000) if zlib.crc32(str(doc_id).encode()) % 5
    ]
    assert 250 <= len(sample) <= 300
    assert {row[0] for row in sample} <= set(train_ids)
    assert [row for row in sample if row[2] == 1] == [
        (doc_id, "", 1, 1.0) for doc_id in train_ids if doc_id < 50
    ]
    assert 0.8 < sum(row[3] for row in sample) / len(train_ids) < 1.2

    repartitioned_df = docs_df.repartition(7)
    assert (
        sorted_tuples(
            sample_stratified(
                repartitioned_df, training_labels(repartitioned_df, "grade"), 300
            )
        )
        == sample
    )
