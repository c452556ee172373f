"""Order-dependent operations without a window that pulls a whole table or a whole group into one task.

Rows are range-partitioned into buckets by the sort order. Each bucket is processed independently, and cross-bucket
values come from a summary with one row per bucket.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverscreen.staging import checkpoint

RANGE_BUCKET = "_slice"


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. End `order_by` with a unique column, so that ties can be split."""
    # Checkpoint to fix the range partitions: their bounds are sampled and could differ on recomputation.
    ordered = checkpoint(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    # The id holds the partition id in its upper bits and the row's index within the partition in the lower 33.
    partition_id = F.shiftright("_place", 33).cast("int")
    row_index = F.col("_place").bitwiseAND(2**33 - 1)
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return ordered.withColumn(output_col, partition_offset + row_index).drop("_place")


def exact_medians(
    df: DataFrame, group_col: str, value_col: str, tie_breaker: str
) -> DataFrame:
    """Compute the median of each group's non-null values by rank. The built-in `median` holds a group in memory."""
    ranked = with_row_number(
        df.filter(F.isnotnull(value_col)), [group_col, value_col, tie_breaker], "_rank"
    )
    rank_bounds_sum = F.min("_rank") + F.max("_rank")
    median_ranks = ranked.groupBy(group_col).agg(
        F.array(
            F.shiftright(rank_bounds_sum, 1), F.shiftright(rank_bounds_sum + 1, 1)
        ).alias("ranks")
    )
    median_rows = ranked.join(
        median_ranks.select(F.explode("ranks").alias("_rank")), "_rank", "left_semi"
    )
    return median_rows.groupBy(group_col).agg(F.avg(value_col).alias(value_col))


def bucket_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `RANGE_BUCKET`, which splits the sort order into ranges of similar size regardless of the value distribution."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_BUCKET, F.spark_partition_id()
        )
    )


def with_neighbours(
    df: DataFrame, group_col: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add each row's position and neighbouring values within its ordered group.

    Adds `position` (1-based), `group_size`, and the nearest non-null `value` before and after the row as `previous`
    and `following`. Requires a `RANGE_BUCKET` that is non-decreasing in the sort order, and a non-null `group_col`.
    """
    with_value = df.withColumn("_value", value)
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(*order_by))
    bucket_stats = with_value.groupBy(group_col, RANGE_BUCKET).agg(
        F.count("*").alias("size"),
        F.min_by("_value", sort_key).alias("first"),
        F.max_by("_value", sort_key).alias("last"),
    )
    group_window = Window.partitionBy(group_col).orderBy(RANGE_BUCKET)
    bucket_context = bucket_stats.select(
        group_col,
        RANGE_BUCKET,
        (F.sum("size").over(group_window) - F.col("size")).alias("_rows_before"),
        F.sum("size").over(Window.partitionBy(group_col)).alias("group_size"),
        _nearest_non_null("lag", "last", [group_col], [RANGE_BUCKET]).alias(
            "_value_before"
        ),
        _nearest_non_null("lead", "first", [group_col], [RANGE_BUCKET]).alias(
            "_value_after"
        ),
    )
    bucket_window = Window.partitionBy(group_col, RANGE_BUCKET).orderBy(*order_by)
    return with_value.join(bucket_context, [group_col, RANGE_BUCKET]).select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(bucket_window)).alias("position"),
        "group_size",
        F.coalesce(
            _nearest_non_null("lag", "_value", [group_col, RANGE_BUCKET], order_by),
            "_value_before",
        ).alias("previous"),
        F.coalesce(
            _nearest_non_null("lead", "_value", [group_col, RANGE_BUCKET], order_by),
            "_value_after",
        ).alias("following"),
    )


def _nearest_non_null(
    function_name: str,
    value_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> Column:
    """Build a `lag` or `lead` expression with IGNORE NULLS, which is only available through SQL."""
    return F.expr(
        f"{function_name}(`{value_col}`) IGNORE NULLS OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
    )
