"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from silverscreen.llm import jaccard, queries, shingles
from silverscreen.llm.jaccard import (
    SimilarityConfig,
    drop_near_copies,
    find_similar_pairs,
    cluster_near_duplicates,
)
from silverscreen.operators import joins
from tests.comparing import sorted_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_input_as_dict,
)


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        b" ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_percent: int
) -> list[tuple[int, int, int]]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n
        and 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def brute_force_clusters(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingle_set(text, similarity.words) for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, similarity.percent):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if root == high else root
            for doc_id, root in component_ids.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], ["the"], random_words(rng, 1), [words[i], "of"]]
        )
    return words


def make_near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate groups of edited copies, a chain of sliding windows, and unrelated texts that share a passage."""
    rng = random.Random(seed)
    shared_passage = random_words(rng, 60)
    chain_words = random_words(rng, 220)
    originals = [random_words(rng, size) for size in (12, 40, 90, 90, 300)]
    texts = [
        edited(rng, original, rng.randrange(6))
        for original in originals
        for _ in range(30)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 120, 4)]
    texts += [shared_passage + random_words(rng, rng.randrange(25)) for _ in range(40)]
    texts += [rng.choices("ab", k=rng.randrange(12)) for _ in range(60)]
    rng.shuffle(texts)
    return {i - 20: " ".join(words) for i, words in enumerate(texts)}


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(5, 80), SimilarityConfig(1, 40)],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(shingles, "SHINGLES_PER_FRAGMENT", 500)
    monkeypatch.setattr(jaccard, "MEMBERS_PER_LANE", 4)
    texts = make_near_duplicate_texts(similarity.words)
    clusters_df = cluster_near_duplicates(documents(spark, texts.items()), similarity)
    assert sorted_tuples(clusters_df) == brute_force_clusters(texts, similarity)


def test_deduplication_matches_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    texts = make_near_duplicate_texts(9)
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, _, component_id in brute_force_clusters(texts, SimilarityConfig())
        if doc_id == component_id
    ]
    assert sorted_tuples(drop_near_copies(documents(spark, texts.items()))) == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts(7)
    shingle_sets = {doc_id: shingle_set(text, 5) for doc_id, text in texts.items()}
    min_id_by_set = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }
    pairs_df, membership_df = find_similar_pairs(documents(spark, texts.items()))
    assert sorted_tuples(membership_df) == [
        (
            doc_id,
            min_id_by_set[shingle_sets[doc_id]] if shingle_sets[doc_id] else doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]
    assert sorted_tuples(
        pairs_df, "low", "high", "overlap"
    ) == brute_force_similar_pairs(
        {doc_id: doc_shingles for doc_shingles, doc_id in min_id_by_set.items()}, 80
    )


def test_clustering_handles_threshold_boundary_casing_and_edge_cases(spark):
    words = [f"w{i}" for i in range(24)]
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; 17 of 21 falls below it.
    boundary_texts = [
        " ".join(words[:20]),
        " ".join(words[:23]),
        " x".join(words[:20]),
        " x".join(words),
    ]
    texts = dict(
        enumerate(
            [
                *boundary_texts,
                "A b",
                "a\tB ",
                "É",
                "é",
                "a b a",
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    actual = sorted_tuples(
        cluster_near_duplicates(
            documents(spark, texts.items()), SimilarityConfig(4, 85)
        )
    )
    assert [component_id for _, _, component_id in actual[:9]] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]
    assert actual == brute_force_clusters(texts, SimilarityConfig(4, 85))


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    original_verify = jaccard._SimilarityIndex.verify
    candidate_counts = []

    def verify_spy(index, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(index, candidates)

    monkeypatch.setattr(jaccard._SimilarityIndex, "verify", verify_spy)
    base_text = " ".join(random_words(random.Random(0), 80))
    clusters_df = cluster_near_duplicates(
        documents(
            spark, [(doc_id, f"{base_text} visit {doc_id}") for doc_id in range(3000)]
        )
    )
    assert sorted_tuples(clusters_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(candidate_counts) < 3000


def test_deduplication_handles_null_and_duplicate_ids(spark):
    docs_df = documents(
        spark,
        [
            (None, "a b"),
            (4, "a b"),
            (4, "a b"),
            (6, "A b"),
            (6, "A b"),
            (7, ""),
            (8, None),
        ],
    )
    assert sorted_tuples(drop_near_copies(docs_df)) == [
        (None, "a b"),
        (4, "a b"),
        (7, ""),
        (8, None),
    ]


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        read_input_as_dict(data_dir, "documents"), SimilarityConfig(4, 85)
    )
    assert sorted_tuples(queries.near_copy_classes(spark, data_dir)) == expected
