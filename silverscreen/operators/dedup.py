"""Skew-tolerant deduplication. Rows are aggregated before the shuffle, so even a third of them may be identical."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverscreen.operators.quality import total


def count_copies(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in `copies`."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def dedup_counts() -> list[Column]:
    """Return aggregates over the result of `count_copies`: the row counts before and after deduplication."""
    return [total("copies").alias("total_rows"), F.count("*").alias("distinct_rows")]


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the row that sorts last by `order_by` for each key. Named per-key aggregates add or replace columns."""
    payload_cols = [
        name for name in rows.columns if name not in (*keys, *order_by, *aggregates)
    ]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *payload_cols)).alias("greatest"), *agg_exprs
    )
    return latest.select(*keys, "greatest.*", *aggregates)


def find_missing_copies(
    source: DataFrame, existing: DataFrame, chunk: int = 100_000
) -> DataFrame:
    """Return the rows of `source` that are missing from `existing`, counting duplicates (a multiset difference).

    Equivalent to `exceptAll`, which would materialise all duplicates of a row in the memory of one task. Here they
    are first distributed across tasks in chunks.
    """
    columns = source.columns
    signed_counts = source.withColumn("_count", F.lit(1)).unionByName(
        existing.select(*columns, F.lit(-1).alias("_count"))
    )
    missing_counts = (
        signed_counts.groupBy(*columns)
        .agg(F.sum("_count").alias("_count"))
        .filter(F.col("_count") > 0)
    )
    chunks = missing_counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_count", F.lit(chunk)))
    )
    copy_numbers = F.sequence("_first", F.least("_count", F.col("_first") + chunk - 1))
    return (
        chunks.hint("rebalance")
        .withColumn("_number", F.explode(copy_numbers))
        .select(*columns)
    )
