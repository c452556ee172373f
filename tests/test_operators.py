"""Tests for the DataFrame operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverscreen.operators.components import find_connected_components
from silverscreen.operators.dedup import (
    count_copies,
    get_latest_records,
    find_missing_copies,
)
from silverscreen.operators.joins import join_lookup
from silverscreen.operators.ordering import (
    RANGE_BUCKET,
    exact_medians,
    with_row_number,
    bucket_by_range,
    with_neighbours,
)
from silverscreen.operators.quality import complete_rows, split
from silverscreen.session import using_settings
from tests.building import make_df
from tests.comparing import sorted_tuples

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)
small_rows = st.lists(st.tuples(st.none() | st.integers(-3, 3)), max_size=20)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small test data spans all shuffle partitions, as large data would."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@few_examples
@given(rows=small_rows)
def test_split_routes_each_row_to_exactly_one_output(spark, rows):
    result = split(make_df(spark, "number int", rows), F.col("number") >= 0)
    assert sorted_tuples(result.undetermined) + sorted_tuples(
        result.quarantined
    ) + sorted_tuples(result.clean) == sorted_tuples(make_df(spark, "number int", rows))


@few_examples
@given(wanted=small_rows, present=small_rows)
def test_find_missing_copies_returns_multiset_difference(spark, wanted, present):
    missing_df = find_missing_copies(
        make_df(spark, "number int", wanted),
        make_df(spark, "number int", present),
        chunk=2,
    )
    assert Counter(sorted_tuples(missing_df)) == Counter(wanted) - Counter(present)


def test_complete_rows_matches_dropna_count(spark):
    df = make_df(
        spark,
        "text string, price float",
        [("", 1.0), ("", 1.0), (None, 1.0), ("NaN", 2.0), ("a", None)],
    )
    df = df.union(make_df(spark, "text string, price float", [("a", float("nan"))]))
    counts_df = count_copies(df)
    assert (
        counts_df.agg(complete_rows(counts_df, df.columns)).first()[0]
        == df.dropna().count()
        == 3
    )


def test_get_latest_records_keeps_one_whole_row_per_key(spark):
    df = make_df(
        spark,
        "id int, time int, text string",
        [(1, 1, "z"), (1, 2, None), (None, 1, "a"), (1, None, "y")],
    )
    assert sorted_tuples(
        get_latest_records(df, ["id"], ["time"], rows=F.count("*"))
    ) == [(None, 1, "a", 1), (1, 2, None, 3)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_lookup_matches_plain_join(spark, how):
    df = make_df(
        spark, "key int, mine int", [(1, 1), (1, 2), (2, 3), (0, 4), (None, 5)]
    )
    lookup_df = make_df(
        spark, "key int, theirs int", [(1, 7), (1, 8), (None, 9), (3, 9)]
    )
    assert sorted_tuples(join_lookup(df, lookup_df, ["key"], how)) == sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, 5, 5, 5, rng.randrange(100)]), row_id)
        for row_id in range(500)
    ]
    numbered_df = with_row_number(
        make_df(spark, "key int, unique int", rows),
        [F.desc_nulls_last("key"), "unique"],
        "place",
    )
    expected = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert sorted_tuples(numbered_df, "place", "key", "unique") == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]


def test_medians_are_exact(spark, many_partitions):
    rng = random.Random(3)
    groups = {
        size: [float(rng.randrange(20)) for _ in range(size)]
        for size in (1, 2, 3, 10, 301, 400)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    df = make_df(
        spark,
        "group int, value double, unique int",
        [(*row, n) for n, row in enumerate(rows)],
    )
    expected = [(group, statistics.median(values)) for group, values in groups.items()]
    assert sorted_tuples(exact_medians(df, "group", "value", "unique")) == expected


def test_with_neighbours_spans_range_buckets_of_skewed_group(spark, many_partitions):
    rng = random.Random(4)
    groups = {
        group: [rng.choice([None, time]) for time in range(rng.randrange(1, 6))]
        for group in range(40)
    }
    groups[20] = [time if time in (3, 4, 590) else None for time in range(600)]
    rows = [
        (group, time, value)
        for group, values in groups.items()
        for time, value in enumerate(values)
    ]
    bucketed_df = bucket_by_range(
        make_df(spark, "owner int, time int, value int", rows), ["owner", "time"]
    )
    assert (
        max(size for _, size in bucketed_df.groupBy(RANGE_BUCKET).count().collect())
        < len(rows) / 4
    )

    def first_non_null(values: list) -> int | None:
        return next((value for value in values if value is not None), None)

    expected = [
        (
            group,
            time,
            time + 1,
            len(values),
            first_non_null(values[:time][::-1]),
            first_non_null(values[time + 1 :]),
        )
        for group, values in groups.items()
        for time in range(len(values))
    ]
    result_df = with_neighbours(bucketed_df, "owner", ["time"], F.col("value"))
    assert (
        sorted_tuples(
            result_df,
            "owner",
            "time",
            "position",
            "group_size",
            "previous",
            "following",
        )
        == expected
    )


def test_find_connected_components_handles_long_chains(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(200, 300), 100)),
        (300, 300),
        (-2, -1),
        (-1, -2),
    ]
    edges += [(999, leaf) for leaf in range(700, 800)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    component_by_node: dict[int, set[int]] = {}
    for edge in edges:
        component = set(edge).union(
            *(component_by_node.get(endpoint, ()) for endpoint in edge)
        )
        component_by_node |= dict.fromkeys(component, component)
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        sorted_tuples(
            find_connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )
