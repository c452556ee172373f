"""Materialize, checkpoint and cache intermediate results in ways that tolerate executor loss."""

import atexit
import itertools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from silverscreen.session import using_settings
from silverscreen.sources.folders import resolve_hadoop_path

# A function that writes a DataFrame to storage and reads it back.
Stage = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def written(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory to truncate lineage and give Spark accurate size statistics."""
    return _materialize(scratch_path(rows.sparkSession), rows)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `written` whose tables are deleted on exit and must not be read afterwards."""
    scratch_dir = scratch_path(spark)
    table_ids = itertools.count()
    try:
        yield lambda rows: _materialize(f"{scratch_dir}/{next(table_ids)}", rows)
    finally:
        file_system, path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, so that executor loss can't change any partition's contents."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lineage is preserved, so lost blocks can be recomputed.

    Pass `eager=True` if the first consumers run concurrently, as each would otherwise start computing the rows.
    """
    if rows.is_cached:
        yield rows
        return
    with using_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def _materialize(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="silverscreen-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
