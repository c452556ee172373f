"""Tests for table read consistency after successful writes, failed writes and session restarts."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from silverscreen.sources.catalog import drop_table
from silverscreen.sources.folders import needs_rebalance, read_folder, write_folder
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.tables import TableSpec
from tests.building import data_files, with_injected_failure, make_df
from tests.comparing import sorted_tuples

COLUMNS = "number int, part string"
UNPARTITIONED = TableSpec("plain", COLUMNS)
PARTITIONED = TableSpec("parted", COLUMNS, ("part",))
parametrize_table_specs = pytest.mark.parametrize(
    "spec", [UNPARTITIONED, PARTITIONED], ids=lambda spec: spec.name
)


def assert_table_rows(lake: Lakehouse, spec: TableSpec, expected: list[tuple]) -> None:
    """Assert the table's rows when read by name, by path, through SQL and after reopening it from storage."""
    assert sorted_tuples(lake[spec].read()) == expected
    assert sorted_tuples(lake[spec].read_files()) == expected
    assert sorted_tuples(lake.sql(f"SELECT * FROM {spec.name}")) == expected
    assert sorted_tuples(lake.reopen()[spec].read()) == expected


@parametrize_table_specs
def test_table_is_empty_before_and_after_empty_write(spark, lake, spec):
    assert not lake[spec].exists
    assert (
        sorted_tuples(lake[spec].read()) == sorted_tuples(lake[spec].read_files()) == []
    )
    lake[spec].overwrite(make_df(spark, COLUMNS, []))
    assert_table_rows(lake, spec, [])


@parametrize_table_specs
def test_append_adds_rows_and_overwrite_can_read_its_target(spark, lake, spec):
    table = lake[spec]
    table.append(make_df(spark, COLUMNS, [(1, "a")]))
    table.append(make_df(spark, COLUMNS, [(1, "a"), (2, None)]))
    assert_table_rows(lake, spec, [(1, "a"), (1, "a"), (2, None)])
    table.overwrite(
        table.read_files().filter("number = 2").withColumn("number", F.lit(3))
    )
    assert_table_rows(lake, spec, [(3, None)])


@parametrize_table_specs
@pytest.mark.parametrize("write", ["overwrite", "replace_partitions", "append"])
def test_failed_write_leaves_table_unchanged(spark, lake, spec, write):
    rows = [(1, "a"), (2, "b")]
    lake[spec].overwrite(make_df(spark, COLUMNS, rows))
    failing_df = (
        lake[spec]
        .read_files()
        .withColumn(
            "number", with_injected_failure("number", F.col("part") == "b") + 10
        )
    )
    with pytest.raises(Exception, match="made-up failure"):
        getattr(lake[spec], write)(failing_df, regroup=False)
    assert_table_rows(lake, spec, rows)

    reopened_lake = lake.reopen()
    reopened_lake[spec].overwrite(make_df(spark, COLUMNS, [(5, "c")]))
    assert sorted_tuples(reopened_lake[spec].read()) == [(5, "c")]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, lake):
    table = lake[PARTITIONED]
    special_chars = "it's 50% a/b=c"
    table.overwrite(
        make_df(spark, COLUMNS, [(1, "kept"), (2, None), (3, special_chars)])
    )
    original_folders = dict(table.folders)
    untouched_files = data_files(original_folders["kept",])

    table.replace_partitions(
        make_df(spark, COLUMNS, [(4, None), (5, special_chars), (6, "added")])
    )
    table.append(make_df(spark, COLUMNS, [(7, None), (8, "later")]))

    assert_table_rows(
        lake,
        PARTITIONED,
        [
            (1, "kept"),
            (4, None),
            (5, special_chars),
            (6, "added"),
            (7, None),
            (8, "later"),
        ],
    )
    assert data_files(table.folders["kept",]) == untouched_files
    assert table.superseded_folders() == sorted(
        [original_folders[None,], original_folders[special_chars,]]
    )
    assert sorted_tuples(
        table.read_files(
            table.partitions_of(make_df(spark, COLUMNS, [(0, special_chars)]))
        )
    ) == [(5, special_chars)]


@parametrize_table_specs
def test_reads_before_and_after_append_are_isolated_in_one_query(spark, lake, spec):
    table = lake[spec]
    table.append(make_df(spark, COLUMNS, [(1, "a")]))
    count_before_df = table.read_files().agg(F.count("*"))
    table.append(make_df(spark, COLUMNS, [(2, "a")]))
    assert sorted_tuples(
        count_before_df.union(table.read_files().agg(F.count("*")))
    ) == [(1,), (2,)]


def write_uncommitted_task_output(folder: str) -> None:
    """Copy the folder's data files into `_temporary` to simulate completed task output left by a killed job."""
    root = Path(folder.removeprefix("file:"))
    for file in data_files(folder):
        task_dir = (
            root
            / "_temporary/0/task_202402010000_0001_m_000000"
            / file.parent.relative_to(root)
        )
        task_dir.mkdir(parents=True, exist_ok=True)
        (task_dir / f"killed-{file.name}").write_bytes(file.read_bytes())


@parametrize_table_specs
def test_append_ignores_uncommitted_task_output(spark, lake, spec):
    lake[spec].overwrite(make_df(spark, COLUMNS, [(1, "a")]))
    write_uncommitted_task_output(f"{lake[spec].path}/snapshot=000001-full")
    reopened_lake = lake.reopen()
    reopened_lake[spec].append(make_df(spark, COLUMNS, [(2, "a")]))
    assert sorted_tuples(reopened_lake[spec].read()) == [(1, "a"), (2, "a")]


def test_write_folder_ignores_uncommitted_task_output(spark, tmp_path):
    path = str(tmp_path / "export")
    write_folder(make_df(spark, COLUMNS, [(1, "a")]), path)
    write_uncommitted_task_output(path)
    write_folder(make_df(spark, COLUMNS, [(2, "a")]), path)
    assert sorted_tuples(read_folder(spark, path, COLUMNS)) == [(1, "a"), (2, "a")]


def test_superseded_folders_excludes_in_progress_snapshot(spark, lake):
    table = lake[UNPARTITIONED]
    for number in (1, 2):
        table.overwrite(make_df(spark, COLUMNS, [(number, "a")]))
    Path(table.path.removeprefix("file:"), "snapshot=000003-full").mkdir()
    assert lake.reopen()[UNPARTITIONED].superseded_folders() == [
        f"{table.path}/snapshot=000001-full"
    ]


def test_overwrite_rejects_schema_mismatch(spark, lake):
    with pytest.raises(TypeError, match="number:int"):
        lake[UNPARTITIONED].overwrite(
            make_df(spark, "number bigint, part string", [(1, "a")])
        )


def test_writer_with_stale_snapshot_is_rejected(spark, lake):
    lake[PARTITIONED].overwrite(make_df(spark, COLUMNS, [(1, "a")]))
    lake.reopen()[PARTITIONED].overwrite(make_df(spark, COLUMNS, [(2, "a")]))
    for write in (
        lake[PARTITIONED].overwrite,
        lake[PARTITIONED].replace_partitions,
        lake[PARTITIONED].append,
    ):
        with pytest.raises(RuntimeError, match="another writer"):
            write(make_df(spark, COLUMNS, [(3, "a")]))
    assert sorted_tuples(lake.reopen()[PARTITIONED].read()) == [(2, "a")]


def test_drop_table_preserves_data_files(spark, lake):
    lake[UNPARTITIONED].overwrite(make_df(spark, COLUMNS, [(1, "a")]))
    drop_table(spark, lake[UNPARTITIONED].name)
    with pytest.raises(AnalysisException):
        lake[UNPARTITIONED].read()
    assert sorted_tuples(lake.reopen()[UNPARTITIONED].read()) == [(1, "a")]


def test_attach_does_not_drop_managed_table_with_same_name(spark, lake):
    make_df(spark, COLUMNS, [(1, "a")]).write.saveAsTable(f"{lake.database}.managed")
    with pytest.raises(ValueError, match="not an external table"):
        lake.attach("managed", lake.path("elsewhere"), COLUMNS)
    assert sorted_tuples(lake.sql("SELECT * FROM managed")) == [(1, "a")]


def test_root_may_contain_spaces(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "my lake"), "spaced")
    lake[PARTITIONED].overwrite(make_df(spark, COLUMNS, [(1, "a")]))
    assert_table_rows(lake, PARTITIONED, [(1, "a")])


def test_needs_rebalance_only_when_tasks_span_many_output_partitions(spark):
    df = spark.range(0, 2000, 1, 4)
    assert needs_rebalance(df.withColumn("part", F.col("id") % 20), ["part"])
    assert not needs_rebalance(
        df.withColumn("part", F.floor(F.col("id") / 100)), ["part"]
    )
    assert not needs_rebalance(df.limit(0), ["id"])


def test_write_folder_drops_excluded_columns_on_append_and_overwrite(spark, tmp_path):
    path = str(tmp_path / "export")
    df = make_df(
        spark, "number int, secret string, part string", [(1, "s", "a"), (2, "s", None)]
    )
    for mode in ("append", "overwrite", "append"):
        write_folder(df, path, ["part"], ["secret", "no_such_column"], mode)
    assert spark.read.parquet(path).columns == ["number", "part"]
    assert sorted_tuples(read_folder(spark, path, COLUMNS)) == [
        (1, "a"),
        (1, "a"),
        (2, None),
        (2, None),
    ]
    assert sorted_tuples(
        read_folder(spark, str(Path(path) / "part=a"), "number int")
    ) == [(1,), (1,)]
