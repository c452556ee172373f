"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i stores the rank of the pair starting at symbol i, with i packed into the low bits. Each internal node stores
the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates three leaves.
"""

from collections.abc import Sequence

import numpy as np

from silverscreen.llm.batches import lengths_to_offsets

# Minimum words per tree size needed to amortise NumPy's call overhead. Smaller groups are merged one word at a time.
MIN_VECTORISED_WORDS = 24


class MergeRules:
    """Ranked BPE merge rules, each given as (left id, right id, merged id)."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], vocab_size: int) -> None:
        # Sentinels: `blank` is the id of an empty slot, and `never` is the rank of a pair with no merge rule.
        self.blank, self.never = vocab_size, len(merges)
        self.results = np.array([result for _, _, result in merges], dtype=np.int32)
        self._ranks = {
            self._pair(left, right): rank
            for rank, (left, right, _) in enumerate(merges)
        }
        rank_table = np.array(
            [
                *sorted(self._ranks.items()),
                (self._pair(self.blank, self.blank), self.never),
            ]
        )
        self._sorted_pairs, self._sorted_ranks = rank_table.T.copy()

    def rank(self, left: int, right: int) -> int:
        """Return the merge rank of a pair, or `never` if it has no rule."""
        return self._ranks.get(self._pair(left, right), self.never)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Vectorised version of `rank`."""
        pairs = self._pair(left.astype(np.int64), right)
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs,
            self._sorted_ranks[indices],
            self.never,
        )

    def _pair(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        return left * (self.blank + 1) + right


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each word of a flattened array. Return the merged symbols and the new word offsets."""
    merged = symbols.copy()
    offsets = lengths_to_offsets(lengths)
    depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for depth in np.unique(depths[depths > 0]).tolist():
        word_indices = np.flatnonzero(depths == depth)
        if len(word_indices) < MIN_VECTORISED_WORDS:
            for word_slice in map(
                slice, offsets[word_indices], offsets[word_indices + 1]
            ):
                merged[word_slice] = merge_single_word(
                    symbols[word_slice].tolist(), rules
                )
        else:
            columns = np.arange(2**depth)
            in_word = columns < lengths[word_indices, None]
            positions = (offsets[word_indices, None] + columns)[in_word]
            padded = np.full(in_word.shape, rules.blank, dtype=np.int32)
            padded[in_word] = symbols[positions]
            merged[positions] = merge_vectorised(padded, rules)[in_word]
    is_symbol = merged != rules.blank
    return merged[is_symbol], lengths_to_offsets(is_symbol)[offsets]


def merge_single_word(word: list[int], rules: MergeRules) -> list[int]:
    """Apply merges to one word. Each merge overwrites the left symbol and sets the right one to `rules.blank`."""
    size = len(word)
    depth = (size - 1).bit_length()
    width = 2**depth
    symbols = [*word, rules.blank]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    tree = [rules.never << depth] * (2 * width)

    def update(pos: int) -> None:
        node = width + pos
        min_key = rules.rank(symbols[pos], symbols[next_pos[pos]]) << depth | pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    for pos in range(size):
        update(pos)
    while (rank := tree[1] >> depth) < rules.never:
        left = tree[1] & (width - 1)
        right = next_pos[left]
        symbols[left], symbols[right] = rules.results.item(rank), rules.blank
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (max(prev_pos[left], 0), right, left):
            update(pos)
    return symbols[:size]


def merge_vectorised(words: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Vectorised `merge_single_word` over the rows of a matrix whose width is a power of two.

    Each iteration applies one merge per unfinished word. All arrays allocate `2 * width` slots per word, so the same
    base offset indexes its tree, symbols and linked-list pointers.
    """
    n_words, width = words.shape
    depth = width.bit_length() - 1
    padded = np.full((n_words, 2 * width), rules.blank, dtype=np.int32)
    padded[:, :width] = words
    trees = np.zeros(padded.shape, dtype=np.int64)
    trees[:, width:] = rules.ranks(
        words, padded[:, 1 : width + 1]
    ) << depth | np.arange(width)
    for level_start in (2**level for level in reversed(range(depth))):
        children = trees[:, 2 * level_start : 4 * level_start]
        trees[:, level_start : 2 * level_start] = np.minimum(
            children[:, 0::2], children[:, 1::2]
        )

    symbols, tree = padded.ravel(), trees.ravel()
    next_pos = np.arange(1, padded.size + 1)
    prev_pos = np.arange(-1, padded.size - 1)
    base_offsets = np.arange(0, padded.size, 2 * width)
    while len(
        base_offsets := base_offsets[tree[base_offsets + 1] >> depth < rules.never]
    ):
        roots = tree[base_offsets + 1]
        left = base_offsets + (roots & (width - 1))
        right = next_pos[left]
        successor = next_pos[right]
        predecessor = np.maximum(prev_pos[left], base_offsets)
        symbols[left], symbols[right] = rules.results[roots >> depth], rules.blank
        next_pos[left], prev_pos[successor] = successor, left

        tree[right + width] = rules.never << depth
        for pos in (predecessor, left):
            tree[pos + width] = rules.ranks(
                symbols[pos], symbols[next_pos[pos]]
            ) << depth | (pos - base_offsets)
        nodes = np.stack([predecessor, left, right]) + width
        for _ in range(depth):
            min_keys = np.minimum(tree[nodes], tree[nodes ^ 1])
            nodes = (nodes + base_offsets) >> 1
            tree[nodes] = min_keys
    return padded[:, :width]
