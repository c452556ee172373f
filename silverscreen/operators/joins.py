"""Joins that tolerate heavily skewed keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 50 MB of narrow rows in a hash table.
MAX_BROADCAST_ROWS = 500_000
# Maximum Bloom filter blocks, and 64-bit words per block. Caps the filter at about 50 MB for any number of keys.
FILTER_BLOCKS = 2**20
BLOOM_FILTER_WORDS = 4


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most `MAX_BROADCAST_ROWS` rows. Larger ones use a shuffle join.

    Counting executes the query plan, so `rows` should be materialised, cached or otherwise cheap to read.
    """
    return F.broadcast(rows) if _is_broadcastable(rows) else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table of any size, splitting the rows of a hot key across tasks.

    Null keys never match. Spark broadcasts the lookup if it is small at runtime, and otherwise splits the skewed
    partitions of `rows`. Skew join handling applies only if both sides come directly from a shuffle, which a
    lookup that was just grouped by the join keys does not. The null-safe comparison is hashed differently from the
    grouping and so forces a separate shuffle of the lookup.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(
        lookup.dropna(subset=list(keys)).withColumnsRenamed(aliases),
        join_conditions,
        how,
    ).drop(*aliases.values())


def join_lookup_prefiltered(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner `join_lookup` optimised for mostly unmatched rows, very few of which are shuffled."""
    if _is_broadcastable(lookup):
        return join_lookup(rows, F.broadcast(lookup), keys, "inner")
    return join_lookup(
        apply_bloom_filter(rows, lookup.select(*keys)), lookup, keys, "inner"
    )


def semi_join_null_safe(
    rows: DataFrame, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys` with null-safe equality, or anti-join with `how="anti"`.

    Used to match a delivery against a table's history. A small key set is broadcast, so the history is filtered
    without a shuffle. For a larger one, only the rows that pass `apply_bloom_filter` are shuffled.
    """
    renamed_keys = keys.withColumnsRenamed(
        {name: f"_key_{name}" for name in keys.columns}
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns
    ]
    if _is_broadcastable(keys):
        return rows.join(F.broadcast(renamed_keys), join_conditions, how)
    joined = apply_bloom_filter(rows, keys).join(renamed_keys, join_conditions, how)
    return (
        joined.union(apply_bloom_filter(rows, keys, "anti"))
        if how == "anti"
        else joined
    )


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Return the rows that match `keys` on its columns, plus false positives. With `how="anti"`, return the rest.

    `rows` is not shuffled: it is joined to a broadcast Bloom filter in which a key sets one bit in each word of one
    block. The false positive rate is 0.1% at 10 million keys, 8% at 50 million, and over 50% beyond 150 million.
    """
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        # Equal values of different types have different hashes, so no row can be ruled out.
        return rows.filter(F.lit(how != "anti"))
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    block_index = F.pmod(
        F.shiftright(key_hash, 6 * BLOOM_FILTER_WORDS), F.lit(FILTER_BLOCKS)
    )
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_FILTER_WORDS)
    ]
    blocks = keys.groupBy(block_index).agg(
        *(F.bit_or(F.call_function("shiftleft", one, bit)) for bit in bit_positions)
    )
    block_col, *word_cols = (f"_{uuid.uuid4().hex}" for _ in blocks.columns)
    bit_checks = [
        F.getbit(word_col, bit) == 1
        for word_col, bit in zip(word_cols, bit_positions, strict=True)
    ]
    return rows.join(
        F.broadcast(blocks.toDF(block_col, *word_cols)),
        [block_index == F.col(block_col), *bit_checks],
        how,
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    return rows.count() <= MAX_BROADCAST_ROWS
