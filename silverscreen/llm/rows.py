"""Helpers for row keys, skew-safe grouping and joining results back to documents."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverscreen.llm.batches import sanitised_text
from silverscreen.operators.joins import broadcast_if_small, semi_join_null_safe

# Number of salt buckets used to spread a group's rows across tasks.
NUM_SALT_BUCKETS = 256


def row_key() -> Column:
    """Build a key that identifies a document even if its ID is null or reused for other text. Sorts by ID, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(sanitised_text()).alias("version"),
    )


def join_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` to the documents and add `build_columns(result)`, overwriting columns with the same names.

    `results` must be materialised, with at most one narrow row per `key`. Unmatched documents get a null result.
    """
    result_col = unique_column_name()
    key_col = unique_column_name()
    lookup_df = broadcast_if_small(results.select(F.struct("*").alias(result_col)))
    # Precompute the join key so that a shuffle join can prune the text column if the caller doesn't select it.
    joined_df = docs.withColumn(key_col, key).join(
        lookup_df, F.col(key_col) == F.col(result_col)["key"], "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
        result_col, key_col
    )


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi join the documents to the `key` column of a materialised table, or anti join them with `how="anti"`."""
    key_col = unique_column_name()
    return semi_join_null_safe(
        docs.withColumn(key_col, key), keys.select(F.col("key").alias(key_col)), how
    ).drop(key_col)


def apply_dedup_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one row per retained document. `decisions` holds a `kept` flag and a `rows` count for each `key`.

    Documents without a decision are retained. Only keys with multiple rows go through `dropDuplicates`.
    """
    unique_df = filter_by_keys(
        docs, key, decisions.filter(~F.col("kept") | (F.col("rows") > 1)), "anti"
    )
    duplicate_keys = decisions.filter(F.col("kept") & (F.col("rows") > 1))
    if duplicate_keys.isEmpty():
        return unique_df
    key_col = unique_column_name()
    deduplicated_df = (
        filter_by_keys(docs, key, duplicate_keys)
        .withColumn(key_col, key)
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_df.union(deduplicated_df)


def with_group_leaders(members: DataFrame, group_col: str) -> DataFrame:
    """Add each group's minimum `key` as `leader` and the sum of its `rows` as `group_size`.

    Both the aggregation and the join back are salted to avoid skew, so no single task processes all of a large group.
    """
    salted_df = members.withColumn(
        "salt", F.pmod(F.xxhash64("key"), F.lit(NUM_SALT_BUCKETS))
    )
    partials_df = salted_df.groupBy(group_col, "salt").agg(
        F.min("key").alias("leader"), F.sum("rows").alias("group_size")
    )
    window = Window.partitionBy(group_col)
    totals_df = partials_df.withColumns(
        {
            "leader": F.min("leader").over(window),
            "group_size": F.sum("group_size").over(window),
        }
    )
    return salted_df.join(totals_df, [group_col, "salt"]).drop("salt")


def unique_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
