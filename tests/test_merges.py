"""Tests for merges and idempotent appends."""

import random

import pytest
from pyspark.sql import functions as F

from silverscreen.functions.casts import digest
from silverscreen.operators.appends import append_missing_copies, write_documents
from silverscreen.operators.merge import (
    AmbiguousMergeError,
    delete_rows,
    update_matched,
)
from silverscreen.operators.statuses import merge_load_statuses
from silverscreen.sources.tables import Table, TableSpec
from tests.building import at, with_injected_failure, make_df
from tests.comparing import sorted_tuples

ROWS = TableSpec("rows", "payload int, status string, day int", ("day",))
SOURCE = "payload int, status string"


def filled(lake, rows: list[tuple], spec: TableSpec = ROWS) -> Table:
    lake[spec].overwrite(make_df(lake.spark, spec.columns, rows))
    return lake[spec]


def merge_outcomes_by_sign(table: Table, **options) -> None:
    payload = F.col("payload")
    merge_load_statuses(
        table,
        digest(payload.cast("string")),
        payload,
        lambda value: value >= 0,
        **options
    )


def test_update_matched_updates_all_matching_rows_and_preserves_others(spark, lake):
    table = filled(
        lake,
        [
            (None, "a", 1),
            (1, "a", 1),
            (1, "b", 2),
            (2, "a", 2),
            (3, "same", 3),
            (4, "a", 1),
        ],
    )
    unchanged_partition_path = table.folders["3",]
    update_matched(
        table,
        make_df(
            spark, SOURCE, [(1, "x"), (3, "same"), (4, None), (9, "x"), (None, "x")]
        ),
        ["payload"],
    )
    assert sorted_tuples(table.read()) == [
        (None, "a", 1),
        (1, "x", 1),
        (1, "x", 2),
        (2, "a", 2),
        (3, "same", 3),
        (4, None, 1),
    ]
    assert table.folders["3",] == unchanged_partition_path


def test_update_matched_skips_rows_that_fail_its_condition(spark, lake):
    table = filled(
        lake,
        [(1, None, 1), (1, "a", 1), (1, "b", 1)],
        TableSpec("unpartitioned", ROWS.columns),
    )
    update_matched(
        table,
        make_df(spark, SOURCE, [(1, "x")]),
        ["payload"],
        only=F.col("status") == "b",
    )
    assert sorted_tuples(table.read()) == [(1, None, 1), (1, "a", 1), (1, "x", 1)]


def test_duplicate_source_keys_raise_only_when_matched(spark, lake):
    table = filled(lake, [(1, "a", 1), (2, "a", 2)])
    with pytest.raises(AmbiguousMergeError):
        update_matched(
            table, make_df(spark, SOURCE, [(1, "x"), (2, "x"), (2, "x")]), ["payload"]
        )
    assert sorted_tuples(table.read()) == [(1, "a", 1), (2, "a", 2)]
    update_matched(
        table, make_df(spark, SOURCE, [(1, "x"), (9, "x"), (9, "y")]), ["payload"]
    )
    assert sorted_tuples(table.read()) == [(1, "x", 1), (2, "a", 2)]


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_keys": 0}], ids=["broadcast", "shuffled"]
)
def test_status_merge_updates_all_duplicates_of_new_rows_and_is_idempotent(
    spark, lake, options
):
    rng = random.Random(1)
    payloads = [None, *range(-30, 30)]
    rows = [
        (rng.choice(payloads), rng.choice(["new", "loaded", "edited"]), day % 5)
        for day in range(150)
    ]
    rows += [
        (100, "new", 0),
        (100, "edited", 5),
        (100, "loaded", 6),
        (101, "edited", 6),
        (None, "new", 6),
    ]
    table = filled(lake, rows)
    unchanged_partition_path = table.folders["6",]

    merge_outcomes_by_sign(table, **options)

    new_payloads = {
        payload
        for payload, status, _ in rows
        if status == "new" and payload is not None
    }
    expected = [
        (p, ("loaded" if p >= 0 else "quarantined") if p in new_payloads else s, day)
        for p, s, day in rows
    ]
    assert sorted_tuples(table.read()) == sorted_tuples(
        make_df(spark, ROWS.columns, expected)
    )
    assert table.folders["6",] == unchanged_partition_path
    partition_paths = dict(table.folders)
    merge_outcomes_by_sign(table, **options)
    assert table.folders == partition_paths


def test_failed_status_merge_leaves_all_partitions_unchanged(lake):
    rows = [(1, "new", 1), (2, "new", 2)]
    table = filled(lake, rows)
    payload = F.col("payload")
    with pytest.raises(Exception, match="made-up failure"):
        merge_load_statuses(
            table,
            digest(payload.cast("string")),
            payload,
            lambda value: with_injected_failure("day", value == 2) > 0,
        )
    assert (
        sorted_tuples(table.read()) == sorted_tuples(lake.reopen()[ROWS].read()) == rows
    )


def test_delete_can_empty_a_partition_without_rewriting_unaffected_partitions(lake):
    table = filled(
        lake, [(1, "a", 1), (2, "a", 1), (1, "a", 2), (1, "a", None), (3, "a", 3)]
    )
    unchanged_partition_path = table.folders["3",]
    delete_condition = F.col("payload") == 1
    delete_rows(
        table,
        table.read_files().filter(delete_condition),
        lambda df: df.filter(~delete_condition),
    )
    assert (
        sorted_tuples(table.read())
        == sorted_tuples(lake.reopen()[ROWS].read())
        == [(2, "a", 1), (3, "a", 3)]
    )
    assert table.folders["3",] == unchanged_partition_path


def test_write_documents_skips_existing_keys_and_counts_all_input_rows(spark, lake):
    table = lake[TableSpec("documents", "document_key binary, run int")]

    def write_batch(keys: list[bytes], run_id: int, **options) -> dict:
        batch_df = make_df(
            spark, "document_key binary, run int", [(key, run_id) for key in keys]
        )
        is_valid = F.col("document_key") != F.lit(b"bad")
        return write_documents(
            table,
            batch_df,
            only=is_valid,
            counts=[F.count("*").alias("seen")],
            **options
        )

    assert write_batch([b"a", b"bad"], 1) == {"seen": 2, "stored_rows": 1}
    assert write_batch([b"a", b"b"], 2) == {"seen": 2, "stored_rows": 1}
    assert write_batch([], 3) == {"seen": 0, "stored_rows": 0}
    assert sorted_tuples(table.read()) == [(b"a", 1), (b"b", 2)]
    assert write_batch([b"b"], 4, replace=True) == {"seen": 1, "stored_rows": 1}
    assert sorted_tuples(table.read()) == [(b"b", 4)]


def test_retry_completes_partial_append_and_preserves_duplicates(spark, lake):
    spec = TableSpec("copies", "payload int, ingesttime timestamp")
    table = filled(lake, [(1, at(0)), (1, at(1)), (None, at(1))], spec)
    batch_df = make_df(
        spark, spec.columns, [(1, at(1))] * 3 + [(None, at(1))] * 2 + [(2, at(2))]
    )
    for _ in range(2):
        append_missing_copies(table, batch_df, batch_df)
        assert sorted_tuples(table.read(), "payload") == [(None,)] * 2 + [(1,)] * 4 + [
            (2,)
        ]
