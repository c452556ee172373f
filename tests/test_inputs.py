"""Small inputs are repartitioned across all cores; large inputs are not shuffled just for parallelism."""

import pytest

from silverscreen.layout import TRACKER_BRONZE
from silverscreen.plans.tracker.ingest import scratch_with_bronze
from silverscreen.session import using_settings
from silverscreen.sources import inputs
from tests.building import add_input_file, data_files, tracker_row


@pytest.fixture
def every_input_is_large(monkeypatch):
    monkeypatch.setattr(inputs, "SCAN_TASK_BYTES", 1)


def count_parsing_tasks(spark, data_dir: str) -> int:
    return inputs.read_for_parsing(
        spark, data_dir, "tracker_raw"
    ).rdd.getNumPartitions()


def test_small_input_is_parsed_on_all_cores(spark, data_dir, monkeypatch):
    monkeypatch.setattr(inputs, "PARSE_TASK_BYTES", 1)
    assert count_parsing_tasks(spark, data_dir) == spark.sparkContext.defaultParallelism


def test_large_input_is_parsed_without_repartitioning(
    spark, data_dir, monkeypatch, every_input_is_large
):
    monkeypatch.setattr(inputs, "PARSE_TASK_BYTES", 1)
    assert count_parsing_tasks(spark, data_dir) == 1


@pytest.mark.parametrize(
    ("dates", "files"), [(2, 4), (30, 30)], ids=["in order", "scattered"]
)
def test_large_input_is_repartitioned_only_if_not_clustered_by_date(
    spark, tmp_path, every_input_is_large, dates, files
):
    for _ in range(2):
        add_input_file(
            tmp_path,
            "tracker_bronze",
            [tracker_row("text", day=day) for day in range(dates)],
        )
    with using_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        bronze_table = scratch_with_bronze(spark, str(tmp_path))[TRACKER_BRONZE]
    assert bronze_table.read().count() == 2 * dates
    assert len(data_files(bronze_table.path)) == files
