"""Erase the readings of users no longer in the user lookup from the tables and their underlying files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import digest
from silverscreen.layout import TRACKER_BRONZE, TRACKER_SILVER
from silverscreen.operators.joins import broadcast_if_small, join_lookup
from silverscreen.operators.merge import delete_rows
from silverscreen.operators.readings import build_user_device_lookup, parse_devices
from silverscreen.plans.tracker.ingest import scratch_with_bronze
from silverscreen.plans.tracker.silver import append_clean
from silverscreen.registry import query
from silverscreen.session import run_in_parallel
from silverscreen.sources.inputs import read_input
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.tables import Table
from silverscreen.staging import written

ERASED_TABLES = {"bronze": TRACKER_BRONZE, "silver": TRACKER_SILVER}


def with_retention_flag(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Add a `stays` flag: true if the message has no device id, or it matches a current user's id or device."""
    user_devices = build_user_device_lookup(users)
    known_ids = user_devices.select(
        digest(F.col("device_text")).alias("_id"), F.lit(True).alias("_is_user")
    )
    known_devices = user_devices.select(
        F.col("paired_device").alias("device_id"), F.lit(True).alias("_is_paired")
    )

    parsed = parse_devices(messages.select("value", F.struct("*").alias("_row")))
    keyed = parsed.select(
        "_row", "device_id", digest(F.col("device_text")).alias("_id")
    )
    with_user_match = join_lookup(
        keyed, broadcast_if_small(known_ids.distinct()), ["_id"]
    )
    with_device_match = join_lookup(
        with_user_match, broadcast_if_small(known_devices.distinct()), ["device_id"]
    )
    return with_device_match.select(
        "_row.*", F.coalesce("_is_user", "_is_paired", F.isnull("_id")).alias("stays")
    )


def erase_former_users(
    lake: Lakehouse, users: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Delete readings whose id matches no one in `users` from tracker bronze and silver. Safe to rerun.

    Returns per-partition row counts before and after, and the superseded folders that may still hold erased readings.
    Superseded folders written by this run are removed here. This job does not own those from earlier runs, so the
    erasure is complete only once the caller has removed them.
    """
    tables = {name: lake[spec] for name, spec in ERASED_TABLES.items()}
    audit_reports = run_in_parallel(
        lake.spark,
        *(
            partial(_erase_from_table, name, table, users)
            for name, table in tables.items()
        )
    )
    remaining_folders = [
        folder for table in tables.values() for folder in table.remove_own_superseded()
    ]
    return reduce(DataFrame.unionByName, audit_reports), remaining_folders


@query
def tracker_wearer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase unknown users' readings from a copy of bronze and its silver table, and return per-partition audit counts.

    Readings must be deleted when an account is closed, and the counts show that no other rows were removed.
    """
    lake = scratch_with_bronze(spark, data_dir)
    append_clean(lake, lake[TRACKER_BRONZE].read_files())
    return erase_former_users(lake, read_input(spark, data_dir, "tracker_users"))[0]


def _erase_from_table(name: str, table: Table, users: DataFrame) -> DataFrame:
    [partition_col] = table.partition_by
    count_exprs = F.count("*").alias("rows_before"), F.count_if(~F.col("stays")).alias(
        "rows_erased"
    )
    counts_before = written(
        with_retention_flag(table.read_files(), users)
        .groupBy(partition_col)
        .agg(*count_exprs)
    )
    affected_partitions = counts_before.filter(F.col("rows_erased") > 0)
    delete_rows(
        table,
        affected_partitions,
        lambda df: with_retention_flag(df, users).filter("stays"),
    )
    counts_after = (
        table.read_files().groupBy(F.col(partition_col).alias("date_after")).count()
    )
    return counts_before.join(
        counts_after, F.col(partition_col).eqNullSafe(F.col("date_after")), "left"
    ).select(
        F.lit(name).alias("table_name"),
        F.col(partition_col).alias("partition_date"),
        "rows_before",
        "rows_erased",
        F.coalesce("count", F.lit(0)).alias("rows_after"),
    )
