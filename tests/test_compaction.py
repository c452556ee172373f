"""Tests that compaction rewrites a table's files without changing its data."""

from silverscreen.plans.compaction import compact
from silverscreen.sources.tables import TableSpec
from tests.building import data_files, make_df
from tests.comparing import sorted_tuples


def test_compacts_appended_files_into_single_file(spark, lake):
    table = lake[TableSpec("appended", "number int")]
    compact(table)
    for number in (1, 1, None):
        table.append(make_df(spark, "number int", [(number,)]))
    compact(table)
    assert sorted_tuples(table.read()) == [(None,), (1,), (1,)]
    assert len(data_files(table.folders[()])) == 1
