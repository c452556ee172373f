"""Write load statuses back to bronze.

The status depends only on the payload, so new rows need no join. Previously processed rows are filtered by the new
rows' keys as they are scanned. Usually few have a stale status, and bronze is rewritten without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from silverscreen.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_lookup,
    join_lookup_prefiltered,
)
from silverscreen.operators.lineage import NEW
from silverscreen.operators.quality import status_from_rule
from silverscreen.sources.tables import Table
from silverscreen.staging import cached, scratch_tables


def merge_load_statuses(
    bronze: Table,
    key: Column,
    subject: Column,
    rule: Callable[[Column], Column],
    max_broadcast_keys: int = MAX_BROADCAST_ROWS,
) -> None:
    """Mark each new row, and every row with the same payload, as loaded or quarantined based on `rule(subject)`.

    `key` is a hash of the payload, and `subject` is the part that the rule validates. Rows with a null subject
    are left unchanged. Only partitions with a status change are rewritten, and the rewrite is all-or-nothing.
    """
    helper_columns = {
        "_key": key,
        "_subject": subject,
        "_partition": bronze.partition_of_row(),
    }
    target_status = status_from_rule(rule(F.col("_subject")))
    is_new = F.col("status") == NEW
    is_pending = is_new & F.isnotnull("_subject")

    def write_statuses(df: DataFrame, should_update: Column, regroup: bool) -> None:
        status = F.when(should_update, target_status).otherwise(F.col("status"))
        bronze.replace_partitions(df.withColumn("status", status), regroup)

    all_rows = bronze.read_files().withColumns(helper_columns)
    pending_partitions = bronze.partitions_of(all_rows.filter(is_pending))
    if not pending_partitions:
        return
    if all_rows.filter(~is_new).isEmpty():
        write_statuses(
            bronze.read_files(pending_partitions).withColumns(helper_columns),
            is_pending,
            regroup=False,
        )
        return

    pending_rows = (
        bronze.read_files(pending_partitions)
        .withColumns(helper_columns)
        .filter(is_pending)
    )
    processed_rows = all_rows.filter(~is_new & F.isnotnull("_subject"))
    observation = Observation()
    aggregates = F.count("*").alias("keys"), F.collect_set("_partition").alias(
        "partitions"
    )
    with scratch_tables(bronze.spark) as stage:
        with cached(
            pending_rows.select("_key", target_status.alias("_due")).distinct()
        ) as target_statuses:
            stale_keys = stage(
                find_stale_status_keys(processed_rows, target_statuses).observe(
                    observation, *aggregates
                )
            )
        can_broadcast = observation.get["keys"] <= max_broadcast_keys
        stale_lookup = stale_keys.withColumn("_found", F.lit(True))
        affected_rows = bronze.read_files(
            pending_partitions | set(map(tuple, observation.get["partitions"]))
        ).withColumns(helper_columns)
        joined = join_lookup(
            affected_rows,
            F.broadcast(stale_lookup) if can_broadcast else stale_lookup,
            ["_key", "_partition"],
        )
        write_statuses(
            joined, is_pending | F.isnotnull("_found"), regroup=not can_broadcast
        )


def find_stale_status_keys(
    processed_rows: DataFrame, target_statuses: DataFrame
) -> DataFrame:
    """Return the distinct (key, partition) pairs of processed rows whose status differs from the target status."""
    joined = join_lookup_prefiltered(
        processed_rows.select("_key", "_partition", "status"), target_statuses, ["_key"]
    )
    return (
        joined.filter(F.col("status") != F.col("_due"))
        .select("_key", "_partition")
        .distinct()
    )
