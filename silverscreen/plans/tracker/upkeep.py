"""Incremental upserts and backfills that rewrite only the affected date partitions, and exports of readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.layout import TRACKER_READINGS, TRACKER_SILVER
from silverscreen.operators.dedup import get_latest_records
from silverscreen.operators.lineage import LOADED, NEW, filter_by_status
from silverscreen.operators.merge import merge_partitions
from silverscreen.operators.readings import (
    READING_COLUMNS,
    filter_clean_readings,
    parse_readings,
    parse_timestamped_readings,
)
from silverscreen.plans.tracker.silver import append_clean
from silverscreen.registry import query
from silverscreen.sources.folders import read_folder, write_folder
from silverscreen.sources.inputs import read_for_parsing
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.staging import scratch_path

# The raw payload and the user's name are personally identifiable, so exports exclude them.
PII_COLUMNS = ("value", "name")
_READING_KEY = ["device_id", "eventtime", "p_eventdate"]


def seed_readings(lake: Lakehouse, bronze_df: DataFrame) -> None:
    """Overwrite `tracker_readings` with the most recently ingested bronze row per device and event time."""
    readings_df = parse_timestamped_readings(bronze_df).select(
        *READING_COLUMNS, "ingesttime"
    )
    latest_df = get_latest_records(readings_df, _READING_KEY, ["ingesttime", "value"])
    lake[TRACKER_READINGS].overwrite(
        latest_df.withColumn("outcome", F.lit("unchanged"))
    )


def upsert_readings(lake: Lakehouse, messages_df: DataFrame) -> None:
    """Upsert the latest message per device and event time into `tracker_readings`, so corrections count only once.

    `outcome` records the effect of a row's latest message: inserted, updated, or unchanged for a duplicate.
    """
    order_by = ["received_at", "message_id"]
    updates_df = get_latest_records(
        parse_timestamped_readings(messages_df).select(*READING_COLUMNS, *order_by),
        _READING_KEY,
        order_by,
    ).drop(*order_by)
    merge_partitions(lake[TRACKER_READINGS], updates_df, _merge_updates)


def backfill(lake: Lakehouse, bronze_df: DataFrame) -> DataFrame:
    """Rebuild and deduplicate the silver partitions that have new bronze rows. Other partitions are not rewritten.

    Returns one row per silver date: whether it was `rebuilt`, its row counts before and after, and its total steps.
    """
    silver_table = lake[TRACKER_SILVER]
    before_df = silver_table.read_files().select(
        "p_eventdate", F.lit(False).alias("after")
    )
    late_df = filter_clean_readings(
        parse_readings(filter_by_status(bronze_df, NEW))
    ).select(*silver_table.schema.names)
    rebuilt_partitions = merge_partitions(
        silver_table,
        late_df,
        lambda stored_df, new_df: get_latest_records(
            stored_df.unionByName(new_df), READING_COLUMNS, ["ingesttime"]
        ),
    )
    in_rebuilt_dates = (
        F.col("p_eventdate")
        .cast("string")
        .isin([date for (date,) in rebuilt_partitions if date])
    )
    is_rebuilt = F.when(
        F.isnull("p_eventdate"), (None,) in rebuilt_partitions
    ).otherwise(in_rebuilt_dates)
    after_df = silver_table.read_files().select(
        "p_eventdate", F.lit(True).alias("after"), "steps"
    )
    return (
        after_df.unionByName(before_df, allowMissingColumns=True)
        .groupBy("p_eventdate")
        .agg(
            is_rebuilt.alias("rebuilt"),
            F.count_if(~F.col("after")).alias("rows_before"),
            F.count_if("after").alias("rows_after"),
            F.sum("steps").alias("steps_after"),
        )
    )


def export_readings(
    bronze_df: DataFrame,
    path: str,
    mode: str = "append",
    partition_column: str = "p_eventdate",
    exclude_columns: Sequence[str] = PII_COLUMNS,
) -> None:
    """Parse every row and write the readings as plain partitioned Parquet, for use outside the lakehouse."""
    write_folder(
        parse_readings(bronze_df).select(*READING_COLUMNS),
        path,
        [partition_column],
        exclude_columns,
        mode,
    )


@query
def tracker_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed one reading per device and event time from bronze, upsert the pending messages, and return the result.

    Trackers resend readings, sometimes with corrections, and only the latest version should count.
    """
    lake = Lakehouse.scratch(spark)
    seed_readings(lake, read_for_parsing(spark, data_dir, "tracker_bronze"))
    upsert_readings(lake, read_for_parsing(spark, data_dir, "tracker_raw"))
    return (
        lake[TRACKER_READINGS]
        .read()
        .select("device_id", "eventtime", "steps", "name", "outcome")
    )


@query
def tracker_partition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed silver from the loaded bronze rows, backfill the partitions that have new rows, and report on each date.

    Readings can arrive days late, and rewriting the whole silver table for them would be wasteful.
    """
    lake = Lakehouse.scratch(spark)
    bronze_df = read_for_parsing(spark, data_dir, "tracker_bronze")
    append_clean(lake, filter_by_status(bronze_df, LOADED))
    return backfill(lake, bronze_df)


@query
def tracker_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded readings without PII columns, append the new ones, and return the exported rows.

    The output is plain Parquet partitioned by event date, so it can be shared outside the lakehouse.
    """
    bronze_df = read_for_parsing(spark, data_dir, "tracker_bronze")
    path = scratch_path(spark)
    export_readings(filter_by_status(bronze_df, LOADED), path, mode="overwrite")
    export_readings(filter_by_status(bronze_df, NEW), path, mode="append")
    return read_folder(
        spark, path, "device_id int, steps int, eventtime timestamp, p_eventdate date"
    )


def _merge_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    payload_columns = ["value", "steps", "name"]
    merged_df = stored.join(
        updates.select(*_READING_KEY, F.struct(*payload_columns).alias("update")),
        _READING_KEY,
        "full",
    )
    outcome = (
        F.when(F.isnull("update"), F.col("outcome"))
        .when(F.isnull("value"), "inserted")
        .when(F.col("value") != F.col("update.value"), "updated")
        .otherwise("unchanged")
    )
    latest_payload = F.coalesce("update", F.struct(*payload_columns))
    return merged_df.withColumns(
        {"outcome": outcome} | {name: latest_payload[name] for name in payload_columns}
    )
