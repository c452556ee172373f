"""Test BPE encoding and decoding against the tokenizers library, and the merge trees against a naive reference."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from silverscreen.llm import queries
from silverscreen.llm.bpe import decode, encode, load_codec
from silverscreen.llm.corpus import tokenizer_path
from silverscreen.llm.merge_trees import MergeRules, merge_vectorised, merge_single_word
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    column_values,
    sha256,
    read_input_as_dict,
)

MERGES = [(0, 0, 3), (0, 1, 4), (3, 3, 5), (1, 2, 6), (4, 2, 7), (3, 0, 8), (2, 5, 9)]


@pytest.fixture(scope="module")
def vocabulary_path():
    return tokenizer_path(queries.ENCODING_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(vocabulary_path)


@pytest.fixture(scope="module")
def codec(vocabulary_path):
    return load_codec(vocabulary_path)


def reference_bpe_merge(word: list[int]) -> list[int]:
    for left, right, merged_id in MERGES:
        for i, pair in enumerate(pairwise(word)):
            if pair == (left, right):
                return reference_bpe_merge([*word[:i], merged_id, *word[i + 2 :]])
    return word


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 1, 2]), min_size=1, max_size=16), min_size=1
    )
)
def test_vectorised_and_single_word_merges_match_reference(words):
    rules = MergeRules(MERGES, 10)
    padded = np.array([word + [rules.blank] * (16 - len(word)) for word in words])
    for word, vectorised_result in zip(words, merge_vectorised(padded, rules).tolist()):
        assert [
            symbol for symbol in vectorised_result if symbol != rules.blank
        ] == reference_bpe_merge(word)
        assert merge_single_word(word, rules) == vectorised_result[: len(word)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" \n\t'sthe1.é\x1c\x85"), min_size=1, max_size=5))
def test_encode_matches_library_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(token_ids).to_pylist() == texts


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_library(codec, library, token_ids):
    decoded = codec.decode(pa.array([token_ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(token_ids, skip_special_tokens=False)]


def test_pre_tokenization_matches_library_across_code_points(codec, library):
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # An apostrophe starts a contraction after a letter or number, but is grouped with any other preceding character.
    texts = [
        "'s ".join(chars[offset : offset + 64]) + "'s"
        for offset in range(0, len(chars), 64)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_decode_ignores_null_lists_and_null_or_negative_ids(codec):
    assert codec.decode(
        pa.array([None, [], [None, 64, -1]], pa.list_(pa.int32()))
    ).to_pylist() == ["", "", "a"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(tokenizer_path("word_bpe_49k.json"))


def test_edge_case_texts_match_library_and_round_trip(
    awkward, vocabulary_path, library
):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded_df = encode(awkward, vocabulary_path)
    assert column_values(encoded_df, "token_ids") == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert column_values(decode(encoded_df, vocabulary_path), "decoded") == texts


def test_query_encodes_every_document(spark, data_dir, library):
    def compute_digests(text: str) -> tuple:
        token_ids = library.encode(text, add_special_tokens=False).ids
        return (
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(library.decode(token_ids, skip_special_tokens=False)),
        )

    expected = {
        doc_id: (doc_id, *compute_digests(text))
        for doc_id, text in read_input_as_dict(data_dir, "documents").items()
    }
    assert rows_by_id(queries.bpe_round_trip(spark, data_dir)) == expected
