"""Deduplication across micro-batches, and idempotent aggregation of batches replayed after a failure.

On a stream, `dropDuplicates` shuffles every row, so all duplicates of a hot key would end up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Duplicates of one key are distributed across at most this many tasks.
SALT_BUCKETS = 128


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first batch containing it. Suits narrow rows, as state stores every column.

    Using an aggregation combines duplicates before the shuffle. `current_timestamp` is fixed per micro-batch,
    even on replay, so a row is new as long as only one batch timestamp has been seen for it.
    """
    grouped = df.withColumn("_batch_time", F.current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, with a salted first pass to reduce skew. Suits wide rows: state stores only keys."""
    salted_df = df.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


def running_total(column: str) -> Column:
    """Return an aggregate that adds a key's batch value to its stored total, except on replay (same `batch_id`)."""
    return F.when(F.min("batch_id") == F.max("batch_id"), F.max(column)).otherwise(
        F.sum(column)
    )
