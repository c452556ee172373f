"""Tests for sketch estimates against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from silverscreen.reports.sketches import (
    PERCENTS,
    distinct_estimates,
    frequent_movies,
    quantile_estimates,
)
from tests.building import movie, movie_bronze, movie_row
from tests.comparing import sorted_tuples


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build rows with more distinct IDs than any sketch can hold, a few near the frequency threshold, and one hot key."""
    rng = random.Random(7)
    movie_ids = [
        *range(40_000),
        *(-frequency for frequency in range(20, 120, 5) for _ in range(frequency)),
        *[417] * 20_000,
        None,
    ]
    rng.shuffle(movie_ids)
    budgets = [None, math.nan, math.inf, -1.0, 0.0, 5e6]

    def make_document(movie_id: int | None) -> dict:
        revenue = 1.0 if movie_id == 417 else rng.lognormvariate(15, 2)
        return movie(
            movie_id,
            Budget=rng.choice(budgets),
            Revenue=revenue,
            RunTime=rng.randrange(-5, 200),
        )

    random_rows = [
        movie_row(make_document(movie_id), feed=rng.choice("aab"))
        for movie_id in movie_ids
    ]
    return [
        *random_rows,
        movie_row(None, feed="only nulls"),
        movie_row(movie(1, Budget=None), feed="one row"),
    ]


@pytest.fixture(scope="module")
def bronze(spark, rows):
    return movie_bronze(spark, rows).repartition(5)


def test_distinct_counts_are_within_five_percent(bronze, rows):
    estimates = distinct_estimates(bronze).collect()
    assert {row.datasource for row in estimates} == {
        "a",
        "b",
        "only nulls",
        "one row",
        None,
    }
    for datasource, row_count, approx_movies, approx_documents in estimates:
        documents = [
            document
            for row_source, _, document, _ in rows
            if datasource in (None, row_source)
        ]
        assert row_count == len(documents)
        movie_ids = {document["id"] for document in documents if document} - {None}
        assert approx_movies == pytest.approx(len(movie_ids), rel=0.05)
        assert approx_documents == pytest.approx(
            len({str(document) for document in documents if document}), rel=0.05
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(bronze, rows):
    values = defaultdict(list)
    for datasource, _, document, _ in rows:
        for field in ("budget", "revenue", "runtime"):
            if (
                document
                and document[field] is not None
                and math.isfinite(document[field])
            ):
                values[datasource, field].append(document[field])

    estimates = sorted_tuples(quantile_estimates(bronze))

    assert [row[:3] for row in estimates] == [
        (*key, percentile) for key in sorted(values) for percentile in PERCENTS
    ]
    assert estimates == sorted(estimates, key=lambda row: (*row[:2], row[4]))
    for datasource, field, percentile, count, estimate in estimates:
        sorted_values = sorted(values[datasource, field])
        assert count == len(sorted_values)
        assert estimate in sorted_values
        assert bisect_left(sorted_values, estimate) <= count * (percentile + 1) / 100
        assert bisect_right(sorted_values, estimate) >= count * (percentile - 1) / 100


def test_finds_all_frequent_movies_with_bounded_count_error(bronze, rows):
    exact_counts = Counter(
        document["id"]
        for _, _, document, _ in rows
        if document and document["id"] is not None
    )
    total = exact_counts.total()
    heavy_hitters = frequent_movies(bronze).collect()
    assert {
        movie_id for movie_id, count in exact_counts.items() if count >= total / 1000
    } <= {row.id for row in heavy_hitters}
    for movie_id, approx_rows, total_rows in heavy_hitters:
        assert total_rows == total
        assert exact_counts[movie_id] >= total / 2000
        assert abs(approx_rows - exact_counts[movie_id]) <= total / 2000
