"""Word shingle sets as 64-bit hashes, and counts of the shingles exclusive to each document.

Two distinct shingles in a pair of documents have a hash collision probability of 2 ** -64.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverscreen.llm.batches import (
    mix64,
    lengths_to_offsets,
    run_start_mask,
    iter_slices,
    to_string_list,
    sanitised_text,
    with_arrow_columns,
    split_words,
)

# Size of a shingle set's bitmap sketch, in 64-bit words.
SKETCH_WORDS = 16
# Target number of shingles a task holds in memory when counting exclusive shingles.
SHINGLES_PER_FRAGMENT = 1_500_000


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, along with per-text offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words yields one shingle,
    or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_string_list(words.distinct.cast(pa.binary()))),
        np.uint64,
    )
    # Zero-pad each text so that short texts fill a shingle and no shingle crosses a text boundary.
    padded = np.zeros(len(words.part_no) + len(texts) * (width - 1), dtype=np.uint64)
    padded[np.arange(len(words.part_no)) + words.text_no * (width - 1)] = word_hashes[
        words.part_no
    ]
    shingle_hashes = np.zeros(len(padded) - width + 1, dtype=np.uint64)
    for shift in range(width):
        shingle_hashes = mix64(
            shingle_hashes + padded[shift : shift + len(shingle_hashes)]
        )

    def deduplicate_shingles(start: int, n_words: int) -> np.ndarray:
        sorted_hashes = np.sort(
            shingle_hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        return sorted_hashes[run_start_mask(sorted_hashes)]

    word_counts = np.bincount(words.text_no, minlength=len(texts))
    shingle_sets = list(
        map(
            deduplicate_shingles,
            lengths_to_offsets(word_counts + width - 1).tolist(),
            word_counts.tolist(),
        )
    )
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def with_set_digests(docs: DataFrame, width: int) -> DataFrame:
    """Add each shingle set's `size` and a 128-bit digest (`sum_1`, `sum_2`) that is identical for equal sets."""

    def compute_digests(texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = compute_shingle_sets(texts, width)
        prefix_sums = (
            np.cumulative_sum(values, include_initial=True)
            for values in (shingles, mix64(shingles))
        )
        return [
            np.diff(offsets),
            *(
                np.diff(prefix_sum[offsets]).view(np.int64)
                for prefix_sum in prefix_sums
            ),
        ]

    return with_arrow_columns(
        docs, sanitised_text(), compute_digests, "size long, sum_1 long, sum_2 long"
    )


def with_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Add each text's `shingles` and their `sketch`, a bitmap in which each shingle flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., "Bitmap Filter", 2017).
    """

    def build_sketch(shingles: np.ndarray) -> np.ndarray:
        flip_counts = np.bincount(
            shingles % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS
        )
        return np.packbits(flip_counts & 1).view(np.int64)

    def compute_sets_and_sketches(texts: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(texts, width)
        signed_hashes = shingles.view(np.int64)
        return [
            pa.ListArray.from_arrays(offsets, signed_hashes),
            [
                build_sketch(signed_hashes[start:end])
                for start, end in pairwise(offsets)
            ],
        ]

    return with_arrow_columns(
        docs,
        sanitised_text(),
        compute_sets_and_sketches,
        "shingles array<long>, sketch array<long>",
    )


def count_exclusive_shingles(
    docs: DataFrame, width: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return `n_private`, a lower bound on the number of shingles exclusive to each `doc_id`, omitting zero counts.

    Only shingles in the first `sample_fraction` of the hash range are counted, and hashes are truncated to 32 bits.
    Both can lower the bound but never raise it. Shingles are shuffled by hash range (`fragment`), then counts by
    document ID bucket (`home`), both as packed arrays. Shingles are deduplicated within each batch before the shuffle.
    """
    n_fragments = max(
        1, math.ceil(total_shingles * sample_fraction / SHINGLES_PER_FRAGMENT)
    )
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def assign_fragments(shingles: np.ndarray) -> np.ndarray:
        return (shingles // (max_hash // n_fragments)).astype(np.int64)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingles, doc_ids = _shingles_up_to(batch, width, max_hash)
            is_singleton = _singleton_mask(shingles)
            singletons = shingles[is_singleton]
            shared = shingles[run_start_mask(shingles) & ~is_singleton]
            fragments = np.unique(assign_fragments(shingles))
            yield pa.record_batch(
                {
                    "fragment": fragments,
                    "single": _to_list_array(
                        singletons.astype(np.int32),
                        assign_fragments(singletons),
                        fragments,
                    ),
                    "owners": _to_list_array(
                        doc_ids[is_singleton], assign_fragments(singletons), fragments
                    ),
                    "shared": _to_list_array(
                        shared.astype(np.int32), assign_fragments(shared), fragments
                    ),
                }
            )

    def count_exclusive_in_fragment(fragment: pa.Table) -> pa.Table:
        singletons, doc_ids, shared = _flatten_list_columns(
            fragment, "single", "owners", "shared"
        )
        shingles = np.concatenate([singletons, shared])
        order = np.argsort(shingles)
        unique_ids, counts = np.unique(
            doc_ids[
                order[_singleton_mask(shingles[order]) & (order < len(singletons))]
            ],
            return_counts=True,
        )
        buckets = (mix64(unique_ids.view(np.uint64)) % n_fragments).astype(np.int64)
        bucket_order = np.argsort(buckets, kind="stable")
        unique_buckets = np.unique(buckets)
        list_arrays = (
            _to_list_array(values[bucket_order], buckets[bucket_order], unique_buckets)
            for values in (unique_ids, counts.astype(np.int32))
        )
        return pa.table(
            [unique_buckets, *list_arrays], names=["home", "owners", "counts"]
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        doc_ids, counts = _flatten_list_columns(bucket, "owners", "counts")
        unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
        return pa.table(
            {
                "doc_id": unique_ids,
                "n_private": np.bincount(inverse, counts).astype(np.int64),
            }
        )

    docs_with_id = docs.select(
        F.col("doc_id").cast("long"), sanitised_text().alias("text")
    ).filter(F.col("doc_id").isNotNull())
    fragments_df = docs_with_id.mapInArrow(
        partition_shingles,
        "fragment long, single array<int>, owners array<long>, shared array<int>",
    )
    partial_counts_df = fragments_df.groupBy("fragment").applyInArrow(
        count_exclusive_in_fragment, "home long, owners array<long>, counts array<int>"
    )
    return partial_counts_df.groupBy("home").applyInArrow(
        sum_partial_counts, "doc_id long, n_private long"
    )


def _to_list_array(
    values: np.ndarray, sorted_group_ids: np.ndarray, groups: np.ndarray
) -> pa.Array:
    """Pack `values` into one list per entry in `groups`, given each value's group ID in ascending order."""
    return pa.ListArray.from_arrays(
        np.append(np.searchsorted(sorted_group_ids, groups), len(values)), values
    )


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _shingles_up_to(
    batch: pa.RecordBatch, width: int, max_hash: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes <= `max_hash` in ascending order, along with their document IDs."""
    shingle_chunks, doc_id_chunks = [], []
    for row_slice in iter_slices(batch["text"]):
        shingles, offsets = compute_shingle_sets(batch["text"][row_slice], width)
        in_range = shingles <= max_hash
        shingle_chunks.append(shingles[in_range])
        doc_id_chunks.append(
            np.repeat(batch["doc_id"][row_slice].to_numpy(), np.diff(offsets))[in_range]
        )
    shingles = np.concatenate(shingle_chunks)
    order = np.argsort(shingles)
    return shingles[order], np.concatenate(doc_id_chunks)[order]


def _singleton_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(sorted_values)
    return is_run_start & np.roll(is_run_start, -1)
