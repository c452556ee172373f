"""Tests for session settings, parallel execution and staging of intermediate results."""

import threading
from types import SimpleNamespace

import pytest

from silverscreen.session import run_in_parallel, using_settings
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.staging import cached, checkpoint, shared_folder, written


def test_settings_are_restored_after_exception(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), using_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("made.up", None) is None


def test_parallel_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def run_step(row_count: int) -> int:
        barrier.wait()
        return spark.range(row_count).count()

    assert run_in_parallel(spark, lambda: run_step(3), lambda: run_step(1)) == [3, 1]


def test_parallel_step_error_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in written(spark.range(3)).inputFiles())
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir in Lakehouse.scratch(spark).root


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(3)) as df:
        assert df.is_cached
    assert not df.is_cached
