"""Exact Jaccard similarity self-join on word shingle sets, using vertical partitioning.

Shingles are globally ordered by ascending frequency, and the ordering is partitioned into fragments. Each document
is stored as one segment per fragment. A pair's overlap is computed per fragment and then summed (Rong et al.,
"Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", ICDE 2017).

The following optimisations prune candidate pairs without introducing false negatives:

- Identical sets are deduplicated and represented by their smallest id.
- Documents with too many exclusive shingles cannot reach the threshold and are filtered out early.
- Shingles that occur in exactly the same documents are collapsed into a cohort, a single weighted element.
- Prefix filtering: similar documents share a cohort early in the ordering, so only those form candidate buckets.
- In large buckets, all members are first compared with one hub. Pairs that are then already connected are skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverscreen.llm.batches import mix64
from silverscreen.llm.rows import (
    filter_by_keys,
    row_key,
    apply_dedup_decisions,
    with_group_leaders,
)
from silverscreen.llm.shingles import (
    SKETCH_WORDS,
    count_exclusive_shingles,
    with_set_digests,
    with_shingle_sets,
)
from silverscreen.operators.components import find_connected_components
from silverscreen.operators.joins import join_lookup
from silverscreen.staging import Stage, scratch_tables, written

# Hub comparisons stop once bucket members average at most this many unresolved pairs.
MAX_OPEN_PAIRS = 8
# Approximate bucket members per lane (join salt) when distributing the remaining comparisons.
MEMBERS_PER_LANE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria: the shingle length in `words` and the minimum Jaccard similarity in `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be 1 or more, and percent between 1 and 100")

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with `overlap` shingles in common meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def is_possible(self, overlap: Column, size: Column) -> Column:
        """Check whether a set sharing at most `overlap` shingles could meet the threshold with any other set."""
        return self.is_reached(overlap, size, overlap)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, the smallest id in its connected component.

    Null texts and texts without words have an empty set, which matches nothing. Rows that share an id are treated
    as one document, using the largest set. Rows with a null id are dropped, and other columns are ignored.
    """
    return _compute_clusters(docs, similarity).select(
        F.col("key").alias("doc_id"), "n_shingles", "component_id"
    )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per cluster found by `cluster_near_duplicates`. Rows with a null id are always kept."""
    decisions = _compute_clusters(docs, similarity).withColumn(
        "kept", F.col("key") == F.col("component_id")
    )
    return apply_dedup_decisions(docs, F.col("doc_id"), decisions)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    The first table has `low`, `high`, `overlap` and `jaccard`, and identifies each set by its smallest id. The second
    maps `doc_id` to that id as `set_id`; a document without words maps to itself. Nulls and duplicate ids are handled
    as in `cluster_near_duplicates`. A group of n near-duplicates yields up to n^2 pairs, while clustering needs few.
    """
    with scratch_tables(docs.sparkSession) as stage:
        index = _SimilarityIndex(docs, similarity, stage)
        matches = index.verify(index.open_pairs(stage(index.open_buckets(None))))
        membership = index.members.select(
            F.col("key").alias("doc_id"), F.col("leader").alias("set_id")
        )
        return written(matches), written(membership)


def _compute_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with scratch_tables(docs.sparkSession) as stage:
        index = _SimilarityIndex(docs, similarity, stage)
        roots, prev_n_pairs = None, math.inf
        while True:
            buckets = stage(index.open_buckets(roots))
            n_members, n_pairs = buckets.agg(
                F.count("*"), F.sum(F.col("n_outsiders").cast("double"))
            ).first()
            if (
                not n_members
                or n_pairs <= MAX_OPEN_PAIRS * n_members
                or 2 * n_pairs > prev_n_pairs
            ):
                break
            roots, prev_n_pairs = (
                _merge_components(roots, index.verify(index.hub_pairs(buckets)), stage),
                n_pairs,
            )
        roots = _merge_components(roots, index.verify(index.open_pairs(buckets)), stage)
        with_roots = join_lookup(
            index.members, roots.withColumnRenamed("node", "leader"), ["leader"]
        )
        component = F.coalesce("root", "leader").alias("component_id")
        return written(
            with_roots.select(
                "key", "rows", F.col("digest.size").alias("n_shingles"), component
            )
        )


class _SimilarityIndex:
    """Staged tables used to generate and verify candidate pairs.

    members   each document `key` and the `leader` that represents its set
    sets      the shingles and sketch of each leader that could have a match
    cohorts   one row per such leader and cohort, with its shingle count (`weight`) and inclusive suffix size (`rest`)
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, stage: Stage
    ) -> None:
        self._similarity = similarity
        valid_docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
            F.col("doc_id").isNotNull()
        )
        self.members = stage(
            with_group_leaders(stage(self._digests(valid_docs)), "digest")
        )
        candidates = filter_by_keys(
            valid_docs, row_key(), stage(self._suspects(valid_docs))
        ).dropDuplicates(["doc_id"])
        sets = with_shingle_sets(candidates, similarity.words).withColumn(
            "size", F.size("shingles").cast("long")
        )
        self._sets = stage(sets.drop("text"))
        self._cohorts = stage(self._ordered_cohorts())

    def open_buckets(self, roots: DataFrame | None) -> DataFrame:
        """Return members of buckets that span multiple components. `is_outsider` flags those not in the largest one."""
        size, suffix_size = F.col("size"), F.col("rest")
        prefixes = self._cohorts.filter(
            self._similarity.is_possible(suffix_size, size)
        ).select("cohort", "doc_id", "size", "rest")
        members = prefixes.withColumn("component", F.col("doc_id"))
        if roots is not None:
            with_roots = join_lookup(
                prefixes, roots.withColumnRenamed("node", "doc_id"), ["doc_id"]
            )
            members = with_roots.select(
                *prefixes.columns, F.coalesce("root", "doc_id").alias("component")
            )
        component_stats = members.groupBy("cohort", "component").agg(
            F.count("*").alias("n"), F.min(size).alias("smallest")
        )
        buckets = component_stats.groupBy("cohort").agg(
            F.max(F.struct("n", "component"))["component"].alias("largest"),
            F.min("smallest").alias("smallest"),
            F.sum("n").alias("n_members"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
        )
        bucket_members = join_lookup(
            members, buckets.filter(F.col("n_outsiders") > 0), ["cohort"], "inner"
        )
        candidates = bucket_members.filter(
            self._similarity.is_reached(suffix_size, size, F.col("smallest"))
        )
        return candidates.withColumn(
            "is_outsider", F.col("component") != F.col("largest")
        ).drop("largest", "smallest")

    def hub_pairs(self, buckets: DataFrame) -> DataFrame:
        """Pair each member with its bucket's hub: the outsider that minimises prefix size minus suffix size."""
        hub_rank = F.struct(
            (F.col("size") - 2 * F.col("rest")).alias("loss"),
            _member_struct().alias("member"),
        )
        hubs = (
            buckets.filter("is_outsider")
            .groupBy("cohort")
            .agg(F.min(hub_rank)["member"].alias("b"))
        )
        pairs = join_lookup(
            buckets.select("cohort", _member_struct().alias("a")),
            hubs,
            ["cohort"],
            "inner",
        )
        return pairs.filter(self._may_link())

    def open_pairs(self, buckets: DataFrame) -> DataFrame:
        """Pair each bucket's outsiders with its other members, pruning pairs by size and sketch bounds."""
        n_salts = F.ceil(F.col("n_members") / MEMBERS_PER_LANE)
        with_sketches = buckets.join(self._sets.select("doc_id", "sketch"), "doc_id")
        member = _member_struct("is_outsider", "sketch")
        members = with_sketches.select(
            "cohort",
            F.pmod(F.xxhash64("doc_id"), n_salts).alias("lane"),
            member.alias("a"),
        )
        salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane")
        outsiders = with_sketches.filter("is_outsider").select(
            "cohort", salts, member.alias("b")
        )

        a, b = F.col("a"), F.col("b")
        hamming_distance = sum(
            F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i]))
            for i in range(SKETCH_WORDS)
        )
        max_overlap = F.shiftright(a["size"] + b["size"] - hamming_distance, 1)
        return members.join(outsiders, ["cohort", "lane"]).filter(
            (~a["is_outsider"] | (a["doc_id"] < b["doc_id"]))
            & self._may_link()
            & self._similarity.is_reached(max_overlap, a["size"], b["size"])
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of each candidate pair (`a`, `b`) and return those that meet the threshold."""
        endpoints = [F.struct(f"{side}.doc_id", f"{side}.size") for side in "ab"]
        low = F.least(*endpoints)
        high = F.greatest(*endpoints)
        pairs = candidates.select(
            low["doc_id"], high["doc_id"], low["size"], high["size"]
        )
        pairs = pairs.toDF("low", "high", "low_size", "high_size").distinct()

        segments = self._cohorts.groupBy("doc_id", "fragment").agg(
            F.collect_list(F.struct("cohort", "weight")).alias("segment")
        )
        for side, join_keys in (("low", ["low"]), ("high", ["high", "fragment"])):
            lookup = segments.select(
                F.col("doc_id").alias(side),
                "fragment",
                F.col("segment").alias(f"{side}_segment"),
            )
            pairs = join_lookup(pairs, lookup, join_keys, "inner")
        fragment_overlap = F.arrow_udf(_segment_overlaps, "long")(
            "low_segment", "high_segment"
        )
        totals = pairs.groupBy("low", "high", "low_size", "high_size").agg(
            F.sum(fragment_overlap).alias("overlap")
        )

        overlap = F.col("overlap")
        sizes = (F.col("low_size"), F.col("high_size"))
        jaccard = (overlap / (sum(sizes) - overlap)).alias("jaccard")
        return totals.filter(self._similarity.is_reached(overlap, *sizes)).select(
            "low", "high", "overlap", jaccard
        )

    def _may_link(self) -> Column:
        """Check that a pair spans two components and passes the positional filter.

        If the bucket's cohort is the first one the pair shares, their overlap is at most the smaller suffix size.
        """
        a, b = F.col("a"), F.col("b")
        can_meet_threshold = self._similarity.is_reached(
            F.least(a["rest"], b["rest"]), a["size"], b["size"]
        )
        return (a["component"] != b["component"]) & can_meet_threshold

    def _digests(self, docs: DataFrame) -> DataFrame:
        # Empty sets must not match anything, so use the document id to make their digests unique.
        sum_1 = (
            F.when(F.col("size") == 0, F.col("doc_id"))
            .otherwise(F.col("sum_1"))
            .alias("sum_1")
        )
        version = F.struct(
            F.struct("size", sum_1, "sum_2").alias("digest"), row_key().alias("row")
        )
        digests = with_set_digests(docs, self._similarity.words).select(
            "doc_id", version.alias("version")
        )
        deduplicated = digests.groupBy("doc_id").agg(
            F.max("version").alias("version"), F.count("*").alias("rows")
        )
        return deduplicated.select(F.col("doc_id").alias("key"), "rows", "version.*")

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return the row keys of leaders that are not ruled out by their exclusive shingle count."""
        size = F.col("digest.size")
        total_shingles = self.members.agg(F.sum(size * F.col("rows"))).first()[0] or 0
        # Sampling twice the allowed fraction of exclusive shingles is enough to prune nearly all unique documents.
        sample_fraction = min(1.0, 2 * (101 - self._similarity.percent) / 100)
        exclusive_counts = count_exclusive_shingles(
            docs, self._similarity.words, sample_fraction, total_shingles
        )
        leaders = self.members.filter((F.col("key") == F.col("leader")) & (size > 0))
        with_counts = leaders.join(
            exclusive_counts, F.col("key") == F.col("doc_id"), "left"
        )
        # Ignore the count for ids with multiple rows, as it may come from a text other than the selected one.
        n_exclusive = F.when(F.col("rows") == 1, F.col("n_private"))
        can_meet_threshold = self._similarity.is_possible(
            size - F.coalesce(n_exclusive, F.lit(0)), size
        )
        return with_counts.filter(can_meet_threshold).select(F.col("row").alias("key"))

    def _ordered_cohorts(self) -> DataFrame:
        shingles = self._sets.select("doc_id", F.explode("shingles").alias("shingle"))
        cohort_aggs = F.count("*").alias("frequency"), F.bit_xor(
            F.xxhash64("doc_id")
        ).alias("cohort")
        shared_shingles = (
            shingles.groupBy("shingle").agg(*cohort_aggs).filter(F.col("frequency") > 1)
        )
        with_cohorts = join_lookup(shingles, shared_shingles, ["shingle"], "inner")
        weighted = with_cohorts.groupBy("doc_id", "frequency", "cohort").agg(
            F.count("*").alias("weight")
        )
        suffix_window = Window.partitionBy("doc_id").orderBy(
            F.desc("frequency"), F.desc("cohort")
        )
        return weighted.join(self._sets.select("doc_id", "size"), "doc_id").select(
            "doc_id",
            "size",
            # Start a new fragment each time the frequency doubles. By Zipf's law, this roughly balances their volume.
            F.floor(F.log2("frequency")).alias("fragment"),
            "cohort",
            "weight",
            F.sum("weight")
            .over(suffix_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("rest"),
        )


def _member_struct(*extra_columns: str) -> Column:
    return F.struct("doc_id", "size", "rest", "component", *extra_columns)


def _segment_overlaps(segments: pa.Array, other_segments: pa.Array) -> pa.Array:
    """Return the total weight of the shared cohorts for each pair of segments."""

    def flatten_cohorts(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row_ids = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        return row_ids, lists.flatten().field("cohort").to_numpy().view(
            np.uint64
        ) ^ mix64(row_ids.astype(np.uint64))

    (row_ids, cohorts), (_, other_cohorts) = flatten_cohorts(segments), flatten_cohorts(
        other_segments
    )
    weights = segments.flatten().field("weight").to_numpy() * np.isin(
        cohorts, other_cohorts, assume_unique=True
    )
    return pa.array(np.bincount(row_ids, weights, len(segments)).astype(np.int64))


def _merge_components(
    roots: DataFrame | None, edges: DataFrame, stage: Stage
) -> DataFrame:
    """Recompute connected components after adding `edges` to the existing components in `roots`."""
    graph = edges.select("high", "low")
    if roots is not None:
        graph = graph.union(roots)
    return find_connected_components(
        graph.hint("rebalance", "low").mapInArrow(
            _contract_edges, "high long, low long"
        ),
        stage,
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs with the same connectivity to reduce passes over the full graph."""
    endpoints = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    while np.any((edge_roots := root[edges])[0] != edge_roots[1]):
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while np.any(root != root[root]):
            root = root[root]
    yield pa.record_batch({"high": nodes, "low": nodes[root]})
