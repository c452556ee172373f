"""Tests that token counts match SentencePiece."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverscreen.llm import queries
from silverscreen.llm.corpus import tokenizer_path
from silverscreen.llm.token_counts import count_merges, load_counter, with_token_counts
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    column_values,
    read_input_as_dict,
)


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(queries.COUNTING_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model_path):
    return load_counter(model_path)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 1, "cd": 0}) == 2
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\nthean.,1é"), min_size=1, max_size=5))
def test_counts_match_sentencepiece_for_arbitrary_texts(counter, library, texts):
    assert counter.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_every_vocabulary_piece(counter, library):
    pieces = [library.id_to_piece(piece_id) * 2 for piece_id in range(len(library))]
    assert counter.count(pieces).tolist() == list(map(len, library.encode(pieces)))


def test_counts_match_sentencepiece_for_edge_case_texts(awkward, model_path, library):
    expected = [len(library.encode(text or "")) for text in EDGE_CASE_TEXTS]
    assert column_values(with_token_counts(awkward, model_path), "n_tokens") == expected


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, model_path, library):
    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert column_values(
        with_token_counts(invalid_utf8_df, model_path), "n_tokens"
    ) == [len(library.encode("a�b"))]


def test_query_counts_tokens_for_every_document(spark, data_dir, library):
    counts = {
        doc_id: (len(text.encode()), len(library.encode(text)))
        for doc_id, text in read_input_as_dict(data_dir, "documents").items()
    }
    expected = {
        doc_id: (doc_id, n_bytes, n_tokens, n_tokens > 4096)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    }
    assert rows_by_id(queries.token_counts(spark, data_dir)) == expected
