"""Byte-level BPE encoding and decoding.

The vocabulary is a JSON file in the `tokenizers` format, and the output matches that library's. The merge algorithm
is implemented in `merge_trees`.
"""

import json
import sys
import unicodedata
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from silverscreen.llm.batches import (
    WordCache,
    lengths_to_offsets,
    to_string_list,
    sanitised_text,
    with_arrow_columns,
)
from silverscreen.llm.merge_trees import MergeRules, merge_words

# Byte-level pre-tokenization splits text into contractions, letters, numbers, other symbols and whitespace.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a vocabulary file. All others map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

ID_BYTES = np.dtype(np.int32).itemsize


def encode(docs_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenize the full text into `token_ids`, with no truncation, padding or added special tokens.

    Null and empty texts produce an empty array. A special token's string in the text is encoded as that token. Rows
    are encoded independently, including duplicates. Other columns pass through; an existing `token_ids` is replaced.
    """
    codec = load_codec(vocabulary_path)
    return with_arrow_columns(
        docs_df,
        sanitised_text(),
        lambda texts: [codec.encode(texts)],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, keeping special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    codec = load_codec(vocabulary_path)
    return with_arrow_columns(
        encoded_df,
        F.col("token_ids"),
        lambda ids: [codec.decode(ids)],
        "decoded string",
    )


def encode_and_decode(docs_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Run `encode` followed by `decode` in one Python worker instead of two."""
    codec = load_codec(vocabulary_path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return with_arrow_columns(
        docs_df, sanitised_text(), round_trip, "token_ids array<int>, decoded string"
    )


def load_codec(vocabulary_path: str) -> "Codec":
    """Load a codec from a vocabulary file. Raise `ValueError` if the vocabulary is not plain byte-level BPE."""
    spec = json.loads(Path(vocabulary_path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{vocabulary_path} is not a plain byte-level BPE vocabulary")
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    return Codec(
        spec["model"]["vocab"],
        merges,
        {token["content"]: token["id"] for token in spec["added_tokens"]},
    )


class Codec:
    """Converts batches of texts to token ids and back. BPE merges are cached per distinct word."""

    def __init__(
        self, ids: dict[str, int], merges: list[list[str]], special_ids: dict[str, int]
    ) -> None:
        unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(unprintable, start=256)
        )
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        vocab_size = max(id_to_bytes) + 1

        self._byte_ids = np.array(
            [ids[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)],
            dtype=np.int32,
        )
        # The extra entry at the end is empty and is used for unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(vocab_size + 1)],
            pa.binary(),
        )
        self._rules = MergeRules(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges],
            vocab_size,
        )
        self._special_ids = {
            token: np.int32(token_id).tobytes()
            for token, token_id in special_ids.items()
        }
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._word = regex.compile(PRETOKENIZER_PATTERN)
        self._too_new = _unsupported_unicode_class()
        compat_pattern = regex.sub(
            r"\\p\{[LN]\}",
            lambda match: f"[{match[0]}--{self._too_new}]",
            PRETOKENIZER_PATTERN,
        )
        self._word_of_known_characters = regex.compile(compat_pattern, regex.VERSION1)
        self._word_ids = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, word_offsets = [], [0]
        unsupported_mask = pc.match_substring_regex(texts, self._too_new).to_pylist()
        for text, has_unsupported in zip(
            to_string_list(texts), unsupported_mask, strict=True
        ):
            word_pattern = (
                self._word_of_known_characters if has_unsupported else self._word
            )
            for part in self._special.split(text):
                words += (
                    [part] if part in self._special_ids else word_pattern.findall(part)
                )
            word_offsets.append(len(words))
        word_ids = self._word_ids(words)
        packed = [
            b"".join(word_ids[start:end]) for start, end in pairwise(word_offsets)
        ]
        offsets = lengths_to_offsets([len(ids) // ID_BYTES for ids in packed])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), dtype=np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        text_bytes = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids, packed as bytes for low memory use and fast concatenation."""
        word_bytes = [word.encode() for word in words]
        symbols = self._byte_ids[np.frombuffer(b"".join(word_bytes), dtype=np.uint8)]
        ids, offsets = merge_words(
            symbols, np.array([len(word) for word in word_bytes]), self._rules
        )
        packed = ids.tobytes()
        spans = pairwise((offsets * ID_BYTES).tolist())
        return [
            self._special_ids.get(word) or packed[a:b]
            for word, (a, b) in zip(words, spans, strict=True)
        ]


@cache
def _unsupported_unicode_class() -> str:
    """Build a regex class of letters and numbers that `tokenizers` treats as symbols due to its older Unicode data."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    new_chars = (
        char
        for char in regex.findall(r"[\p{L}\p{N}]", all_chars)
        if unicodedata.category(char) == "Cn"
    )
    # The maximum code point is never a letter, and including it keeps the class non-empty.
    codes = [
        *(
            ord(char)
            for char in new_chars
            if len(pre_tokenizer.pre_tokenize_str(f"!{char}")) == 1
        ),
        sys.maxunicode,
    ]
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            spec.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, model_options))
        )
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
    )
