"""Exact text deduplication after whitespace normalisation.

A text's fingerprint is a polynomial hash of its bytes, evaluated modulo two primes. The hash is composable:
h(a + b) = h(a) + base ** len(a) * h(b). Large texts can therefore be split into chunks, hashed in separate tasks,
and combined by summing the shifted hashes. Fingerprints only identify candidate groups: each member is then compared
with the group leader chunk by chunk, so a hash collision never merges different texts.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverscreen.llm.batches import iter_slices, sanitised_text
from silverscreen.llm.rows import (
    row_key,
    apply_dedup_decisions,
    join_results,
    with_group_leaders,
)
from silverscreen.operators.joins import join_lookup_prefiltered
from silverscreen.staging import scratch_tables, written

# (base, prime modulus) for each polynomial hash.
POLYNOMIALS = ((742_938_285, 2_147_483_647), (1_343_714_438, 2_147_483_629))
CHUNK_BYTES = 2**16
# Avoids int64 overflow: the dot product of a chunk's bytes and the 31-bit powers must fit in 63 bits.
MAX_CHUNK_BYTES = 2**24
# Approximate group members per lane (join salt). The leader's chunks are replicated to every lane.
MEMBERS_PER_LANE = 32
MAX_LANES = 4096

Polynomials = Sequence[tuple[int, int]]


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to a single space. Null is treated as empty."""
    # Nearly all runs are already a single space, so the pattern skips those to avoid needless replacements.
    return F.regexp_replace(
        sanitised_text(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def mark_copies(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Flag exact duplicates by adding `keep_id` (the smallest id with the same text), `group_size` and `kept`.

    Null and empty texts are equal, and null ids sort last. Rows with the same id and text each count towards
    `group_size` and get the same result, while one id with two texts is treated as two documents. Existing columns
    with these three names are overwritten; all others pass through.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "keep_id": F.coalesce(result["keep_id"], F.col("doc_id")),
            "group_size": F.coalesce(result["group_size"], F.lit(1)),
            "kept": F.coalesce(result["kept"], F.lit(True)),
        }

    return join_results(
        docs,
        row_key(),
        _find_duplicate_groups(docs, chunk_bytes, polynomials),
        build_output_columns,
    )


def drop_copies(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Keep exactly one row from each duplicate group found by `mark_copies`, preserving all columns."""
    return apply_dedup_decisions(
        docs, row_key(), _find_duplicate_groups(docs, chunk_bytes, POLYNOMIALS)
    )


def compute_fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return each document's `key`, row count (`rows`) and `fingerprint`. The result is independent of chunk size."""
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {MAX_CHUNK_BYTES}")
    keyed = docs.select(row_key().alias("key"), "text")
    is_large = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_bytes
    rebalanced_chunks = _split_into_chunks(keyed.filter(is_large), chunk_bytes).hint(
        "rebalance", "key", "offset"
    )
    chunks = _split_into_chunks(keyed.filter(~is_large), chunk_bytes).union(
        rebalanced_chunks
    )

    hashes = _shifted_hashes(F.col("chunk"), F.col("offset"), chunk_bytes, polynomials)
    hashed = chunks.select(
        "key", "offset", F.length("chunk").alias("length"), hashes.alias("hashes")
    )
    hash_sums = [
        (F.sum(F.col("hashes")[i]) % prime).alias(f"hash_{i}")
        for i, (_, prime) in enumerate(polynomials)
    ]
    fingerprint = F.struct(F.sum("length").alias("length"), *hash_sums)
    distinct_chunks = hashed.groupBy(hashed.columns).count()
    return distinct_chunks.groupBy("key").agg(
        F.max("count").alias("rows"), fingerprint.alias("fingerprint")
    )


def _find_duplicate_groups(
    docs: DataFrame, chunk_bytes: int, polynomials: Polynomials
) -> DataFrame:
    """Return a materialised table of the documents whose text appears in more than one row."""
    with scratch_tables(docs.sparkSession) as stage:
        pending, confirmed = (
            stage(compute_fingerprints(docs, chunk_bytes, polynomials)),
            [],
        )
        while True:
            groups = stage(
                with_group_leaders(pending, "fingerprint").filter(
                    F.col("group_size") > 1
                )
            )
            collisions = stage(_find_hash_collisions(docs, groups, chunk_bytes))
            if collisions.isEmpty():
                break
            # Hash collision: regroup the members that differ from their leader in the next iteration.
            members = groups.select(pending.columns)
            confirmed.append(
                with_group_leaders(
                    members.join(collisions, "key", "anti"), "fingerprint"
                )
            )
            pending = members.join(collisions, "key", "semi")
        duplicates = reduce(DataFrame.unionByName, confirmed, groups)
        decision_columns = F.col("leader.doc_id").alias("keep_id"), (
            F.col("key") == F.col("leader")
        ).alias("kept")
        return written(
            duplicates.select("key", "rows", "group_size", *decision_columns)
        )


def _find_hash_collisions(
    docs: DataFrame, groups: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of members with a chunk that differs from their leader's. Lengths are already known to match."""
    n_salts = F.least(F.ceil(F.col("group_size") / MEMBERS_PER_LANE), F.lit(MAX_LANES))

    def get_chunks(condition: Column) -> DataFrame:
        members = groups.filter(condition).select("key", "leader", "group_size")
        return _split_into_chunks(
            join_lookup_prefiltered(
                docs.select(row_key().alias("key"), "text"), members, ["key"]
            ),
            chunk_bytes,
        )

    is_leader = F.col("key") == F.col("leader")
    salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    member_salt = F.pmod(F.xxhash64("key"), n_salts)
    expected = get_chunks(is_leader).select(
        "leader", "offset", salts.alias("lane"), F.col("chunk").alias("expected")
    )
    actual = get_chunks(~is_leader).select(
        "leader", "offset", member_salt.alias("lane"), "chunk", "key"
    )
    joined = actual.join(expected.hint("merge"), ["leader", "offset", "lane"])
    return joined.filter(F.col("chunk") != F.col("expected")).select("key").distinct()


def _split_into_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Replace `text` with one (`offset`, `chunk`) row per chunk of normalised bytes. An empty text yields one chunk."""
    content = F.col("text")
    offsets = F.sequence(
        F.lit(0), F.greatest(F.length(content) - 1, F.lit(0)), F.lit(chunk_bytes)
    )

    def extract_chunk(offset: Column) -> Column:
        return F.struct(
            offset.alias("offset"),
            F.substring(content, offset + 1, chunk_bytes).alias("chunk"),
        )

    encoded = df.withColumn("text", normalised_text().cast("binary"))
    return encoded.select("*", F.inline(F.transform(offsets, extract_chunk))).drop(
        "text"
    )


def _shifted_hashes(
    chunk: Column, offset: Column, chunk_bytes: int, polynomials: Polynomials
) -> Column:
    """Compute a chunk's contribution to each polynomial hash of its text: the chunk hash shifted by its byte offset."""

    @F.arrow_udf("array<long>")
    def shifted_hashes(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        power_tables = [
            _modular_powers(base, prime, chunk_bytes) for base, prime in polynomials
        ]

        def hash_chunk(content: bytes, start: int) -> list[int]:
            coefficients = np.frombuffer(content, dtype=np.uint8).astype(np.int64)
            return [
                int(powers[: len(content)] @ coefficients)
                * pow(base, start, prime)
                % prime
                for powers, (base, prime) in zip(power_tables, polynomials, strict=True)
            ]

        for chunks, offsets in batches:
            for part in iter_slices(chunks):
                yield pa.array(
                    map(
                        hash_chunk, chunks[part].to_pylist(), offsets[part].to_pylist()
                    ),
                    pa.list_(pa.int64()),
                )

    return shifted_hashes(chunk, offset)


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, dtype=np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers
