"""Merges into stored tables. Each is atomic and rewrites only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverscreen.operators.joins import join_lookup
from silverscreen.sources.folders import Partition, rebalance_for_write
from silverscreen.sources.tables import Table
from silverscreen.staging import cached

# Takes the existing rows and the source rows, and returns the rows to write.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match one target row, leaving the merge result undefined."""


def update_matched(
    table: Table, source: DataFrame, keys: Sequence[str], only: Column | None = None
) -> None:
    """Update the table rows that match on `keys` with the source's non-key columns. Nothing is inserted or deleted.

    Null keys never match. Table rows that don't satisfy `only` are left unchanged and excluded from the join. Raises
    `AmbiguousMergeError`, before anything is written, if a table row has multiple matches.
    """
    is_eligible = F.lit(True) if only is None else F.coalesce(only, F.lit(False))
    update_cols = [name for name in source.columns if name not in keys]
    source_by_key = source.groupBy(*keys).agg(
        F.count("*").alias("_matches"), F.max(F.struct(*update_cols)).alias("_update")
    )
    with cached(source_by_key) as updates:
        partition_stats = (
            join_lookup(table.read_files().filter(is_eligible), updates, keys, "inner")
            .groupBy(table.partition_of_row().alias("name"))
            .agg(
                F.max("_matches").alias("matches"),
                F.bool_or(F.struct(*update_cols) != F.col("_update")).alias("changes"),
            )
            .collect()
        )
        if any(partition.matches > 1 for partition in partition_stats):
            raise AmbiguousMergeError(
                f"several source rows match one row of {table.name} on {', '.join(keys)}"
            )
        if changed_partitions := {
            tuple(partition.name) for partition in partition_stats if partition.changes
        }:
            target = table.read_files(changed_partitions)
            assignments = {
                name: F.coalesce("_update", F.struct(*update_cols))[name]
                for name in update_cols
            }
            updated = (
                join_lookup(target.filter(is_eligible), updates, keys)
                .withColumns(assignments)
                .select(*target.columns)
            )
            merged = target.filter(~is_eligible).unionByName(
                rebalance_for_write(updated, table.partition_by)
            )
            table.replace_partitions(merged, regroup=False)


def merge_partitions(
    table: Table, source: DataFrame, merge_fn: Combine
) -> set[Partition]:
    """Overwrite the partitions present in `source` with `merge_fn(existing_rows, source)`, and return them.

    `merge_fn` must not move rows between partitions or leave a partition empty.
    """
    with cached(source):
        affected_partitions = table.partitions_of(source)
        if affected_partitions:
            table.replace_partitions(
                merge_fn(table.read_files(affected_partitions), source)
            )
    return affected_partitions


def delete_rows(
    table: Table, to_delete: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite each partition containing a row of `to_delete` with `filter_fn(existing_rows)`, even if that is empty."""
    if affected_partitions := table.partitions_of(to_delete):
        table.replace_partitions(
            filter_fn(table.read_files(affected_partitions)),
            regroup=False,
            also=affected_partitions,
        )
