"""Test that exact deduplication is correct regardless of chunk size or fingerprint collisions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from silverscreen.crosscheck import get_query_sql
from silverscreen.llm import queries
from silverscreen.llm.exact_dedup import (
    POLYNOMIALS,
    drop_copies,
    compute_fingerprints,
    mark_copies,
)
from silverscreen.operators import joins
from silverscreen.session import using_settings
from tests.comparing import assert_same_rows, sorted_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    make_data_dir,
    run_on_documents,
)
from tests.measuring import count_shuffled_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_dedup(texts: list[str]) -> list[tuple]:
    normalised = [re.sub(r"[ \t-\r]+", " ", text) for text in texts]
    return [
        (i, normalised.index(text), normalised.count(text), normalised.index(text) == i)
        for i, text in enumerate(normalised)
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_combined_chunk_hashes_equal_polynomial_hash_of_full_text(spark, chunk_bytes):
    text_bytes = "Größe matters, 日本 too".encode()
    expected_hashes = [
        sum(byte * base**i for i, byte in enumerate(text_bytes)) % prime
        for base, prime in POLYNOMIALS
    ]
    row = compute_fingerprints(
        documents(spark, [(1, "Größe \n matters,\t日本 too")]), chunk_bytes
    ).first()
    assert tuple(row["fingerprint"]) == (len(text_bytes), *expected_hashes)


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_fingerprint_collisions_do_not_merge_distinct_texts(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    # With a polynomial base of 1, all anagrams collide.
    texts = random.Random(1).choices(
        ["same abc", "same  acb", "same acb", "same bca", "other"], k=40
    ) + ["same cab"]
    marked_df = mark_copies(
        documents(spark, enumerate(texts)), chunk_bytes=3, polynomials=[(1, 251)]
    )
    assert sorted_tuples(marked_df, *RESULT_COLUMNS) == reference_dedup(texts)


def test_handles_skewed_duplicate_group(spark):
    text_expr = F.when(F.col("id") % 3 == 1, "the same").otherwise(
        F.col("id").cast("string")
    )
    marked_df = mark_copies(
        spark.range(9000).select(F.col("id").alias("doc_id"), text_expr.alias("text"))
    )
    assert sorted_tuples(marked_df.groupBy("group_size", "kept").count()) == [
        (1, True, 6000),
        (3000, False, 2999),
        (3000, True, 1),
    ]


def test_unique_texts_are_not_shuffled_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch
):
    docs_df = documents(
        spark, [(doc_id, f"text {max(doc_id, 20)}") for doc_id in range(5000)]
    )

    def measure_shuffled_rows(max_broadcast_rows: int) -> int:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
        retained_ids = []
        n_rows = count_shuffled_rows(
            spark,
            lambda: retained_ids.extend(column_values(drop_copies(docs_df), "doc_id")),
        )
        assert retained_ids == [0, *range(21, 5000)]
        return n_rows

    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffled_rows(0) - measure_shuffled_rows(1000) < 500


def test_handles_null_and_duplicate_ids(spark):
    docs_df = documents(
        spark,
        [
            (None, "a"),
            (5, "a"),
            (5, "a"),
            (5, "b"),
            (3, "b"),
            (None, "c"),
            (7, None),
            (8, ""),
        ],
    )
    assert sorted_tuples(mark_copies(docs_df), "text", *RESULT_COLUMNS) == [
        (None, 7, 7, 2, True),
        ("", 8, 7, 2, False),
        ("a", None, 5, 3, False),
        ("a", 5, 5, 3, True),
        ("a", 5, 5, 3, True),
        ("b", 3, 3, 2, True),
        ("b", 5, 3, 2, False),
        ("c", None, None, 1, True),
    ]
    assert sorted_tuples(drop_copies(docs_df)) == [
        (None, "c"),
        (3, "b"),
        (5, "a"),
        (7, None),
    ]


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    long_text = EDGE_CASE_TEXTS[-1]
    variants = [
        long_text.replace(" ", "\n"),
        long_text[:-2] + "x ",
        "X",
        "x ",
        "x ",
        "two spaces",
    ]
    for input_dir in (
        data_dir,
        make_data_dir(tmp_path, EDGE_CASE_TEXTS * 2 + variants),
    ):
        expected = run_on_documents(get_query_sql(queries.exact_copies), input_dir)
        assert_same_rows(queries.exact_copies(spark, input_dir).toArrow(), expected)
