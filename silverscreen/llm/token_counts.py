"""Token counting for SentencePiece BPE models without materialising the tokens.

A text starts as one symbol per character. Adjacent symbols are merged in rank order, using a min-heap of pairs over
a linked list of symbols. Each merge removes one symbol, so the token count is the initial symbols minus the merges.
"""

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from silverscreen.llm.batches import (
    WordCache,
    to_code_points,
    lengths_to_offsets,
    to_string_list,
    sanitised_text,
    with_arrow_columns,
)

# SentencePiece replaces spaces with this character and prepends one to every text.
SPACE_MARKER = "▁"
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
# Test input for detecting models that normalise text, trim whitespace or lack byte fallback.
PROBE_TEXT = "  Untokenizable ﬁgures:\t１２  \U0010fffd\n "


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count of the full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and strings such as `<s>` are treated as plain text. Rows are counted
    independently, including duplicates. Other columns pass through, and an existing `n_tokens` column is overwritten.
    """
    counter = load_counter(model_path)
    return with_arrow_columns(
        docs,
        sanitised_text(),
        lambda texts: [counter.count(to_string_list(texts))],
        "n_tokens long",
    )


def load_counter(model_path: str) -> "TokenCounter":
    """Build a counter from a SentencePiece model, which must use BPE with byte fallback and no normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    counter = TokenCounter(
        {
            model.id_to_piece(piece_id): -model.get_score(piece_id)
            for piece_id in piece_ids
        }
    )
    if model.normalize(PROBE_TEXT) != _escape_spaces(PROBE_TEXT) or counter.count(
        [PROBE_TEXT]
    )[0] != len(model.encode(PROBE_TEXT)):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and without normalisation"
        )
    return counter


def count_merges(segment: str, ranks: dict[str, float]) -> int:
    """Count the BPE merges in `segment`, merging the lowest rank first and the leftmost pair on ties.

    Symbols are identified by start offset. The heap uses lazy deletion: stale pairs are skipped when popped.
    """
    size, get_rank = len(segment), ranks.get
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(segment[i : i + 2])) is not None
    ]
    heapify(heap)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    n_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_start[left]
        if next_start[right] != end:
            continue
        n_merges += 1
        next_start[left], prev_start[end] = end, left
        # Point the removed symbol past the end so that any pair starting at it is skipped as stale above.
        next_start[right] = size
        if left and (rank := get_rank(segment[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], end))
        if (
            end < size
            and (rank := get_rank(segment[left : next_start[end]])) is not None
        ):
            heappush(heap, (rank, left, next_start[end]))
    return n_merges


class TokenCounter:
    """BPE token counter built from the merge rank of each vocabulary piece.

    A merge cannot span two characters that are never adjacent in any piece. Texts are split at these boundaries into
    segments (mostly words), and the merge count is cached for each distinct segment.
    """

    def __init__(self, ranks: dict[str, float]) -> None:
        bigrams = {piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)}
        bigram_codes = to_code_points("".join(bigrams))
        single_char_codes = to_code_points(
            "".join(piece for piece in ranks if len(piece) == 1)
        )
        alphabet = np.unique(bigram_codes)
        # Character ID 0 is reserved for out-of-vocabulary characters, and 1 for characters that never merge.
        self._letters = np.zeros(
            max(single_char_codes.max(initial=0), alphabet.max(initial=0)) + 2,
            dtype=np.int32,
        )
        self._letters[single_char_codes] = 1
        self._letters[alphabet] = np.arange(2, len(alphabet) + 2)
        self._joinable = np.zeros((len(alphabet) + 2,) * 2, dtype=bool)
        self._joinable[
            self._letters[bigram_codes[0::2]], self._letters[bigram_codes[1::2]]
        ] = True
        self._merges = WordCache(
            lambda segments: [count_merges(segment, ranks) for segment in segments]
        )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        escaped_texts = [_escape_spaces(text) for text in texts]
        text_offsets = lengths_to_offsets([len(text) for text in escaped_texts])
        joined_text = "".join(escaped_texts)
        code_points = to_code_points(joined_text)
        char_ids = self._letters.take(code_points, mode="clip")
        n_bytes = sum(
            (code_points >= boundary for boundary in UTF8_LENGTH_BOUNDARIES),
            start=np.uint8(1),
        )

        is_split_point = np.ones(len(code_points) + 1, dtype=bool)
        is_split_point[1:-1] = ~self._joinable.take(
            char_ids[:-1] * len(self._joinable) + char_ids[1:]
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        buffers = pa.py_buffer(lengths_to_offsets(n_bytes)[split_points]), pa.py_buffer(
            joined_text.encode()
        )
        segments = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, *buffers
        ).dictionary_encode()
        n_merges = np.array(
            self._merges(to_string_list(segments.dictionary)), dtype=np.int64
        )[segments.indices.to_numpy()]

        # Byte fallback: an out-of-vocabulary character becomes one symbol per UTF-8 byte.
        n_symbols = np.where(char_ids == 0, n_bytes, 1)
        return np.diff(lengths_to_offsets(n_symbols)[text_offsets]) - np.diff(
            lengths_to_offsets(n_merges)[np.searchsorted(split_points, text_offsets)]
        )


def _escape_spaces(text: str) -> str:
    return SPACE_MARKER + text.replace(" ", SPACE_MARKER) if text else ""
