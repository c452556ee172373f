"""Load tracker silver from bronze: one typed reading per message with a device id, partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import utc_date
from silverscreen.layout import TRACKER_BRONZE, TRACKER_QUARANTINE, TRACKER_SILVER
from silverscreen.operators.appends import append_missing_copies
from silverscreen.operators.lineage import NEW, QUARANTINED, filter_by_status
from silverscreen.operators.readings import (
    READING_COLUMNS,
    filter_clean_readings,
    has_device,
    parse_readings,
)
from silverscreen.plans.tracker.ingest import (
    TRACKER_SOURCE,
    ingest_messages,
    scratch_with_bronze,
)
from silverscreen.plans.tracker.repair import append_repaired, repair_devices
from silverscreen.plans.tracker.status import write_back_status
from silverscreen.registry import query
from silverscreen.sources.inputs import read_for_parsing, read_input
from silverscreen.sources.lakehouse import Lakehouse


def append_clean(lake: Lakehouse, bronze: DataFrame) -> None:
    """Append readings with a numeric device id to silver, skipping those written by an earlier attempt."""
    # Rows with a null value stay new indefinitely. Keeping them would widen the time range compared against silver.
    messages = bronze.filter(F.isnotnull("value"))
    readings = filter_clean_readings(parse_readings(messages))
    append_missing_copies(
        lake[TRACKER_SILVER], readings, messages, among=~F.col("repaired")
    )


def quarantine_readings(lake: Lakehouse, bronze: DataFrame) -> None:
    """Append bronze rows without a numeric device id to the quarantine table, preserving the raw device id."""
    quarantined = (
        parse_readings(bronze)
        .filter(~has_device())
        .withColumn("device_id", F.col("device_text"))
    )
    append_missing_copies(lake[TRACKER_QUARANTINE], quarantined, bronze)


def load_silver(lake: Lakehouse) -> None:
    """Append new, clean bronze rows to silver and update the bronze statuses. Rerun to resume after a failure."""
    bronze = lake[TRACKER_BRONZE]
    append_clean(lake, filter_by_status(bronze.read_files(), NEW))
    write_back_status(bronze)


def load_messages(
    lake: Lakehouse,
    messages: DataFrame,
    users: DataFrame,
    datasource: str = TRACKER_SOURCE,
) -> None:
    """Run the full tracker pipeline: ingest, load clean readings, and load those that the user lookup can repair.

    Ingest dates before both the last repair and the earliest new row are not retried; use `reprocess_quarantine`.
    """
    bronze = lake[TRACKER_BRONZE]
    ingest_messages(lake, messages, datasource)
    start_date = _first_pending_date(lake)
    load_silver(lake)
    quarantined = filter_by_status(
        bronze.read_files([(day,) for (day,) in bronze.folders if day >= start_date]),
        QUARANTINED,
    )
    append_repaired(lake, repair_devices(quarantined, users), quarantined)


@query
def tracker_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tracker pipeline on pending messages and return silver, including both clean and repaired readings.

    Some trackers send a user id instead of a device id; the user lookup recovers those readings.
    """
    lake = Lakehouse.scratch(spark)
    load_messages(
        lake,
        read_for_parsing(spark, data_dir, "tracker_raw"),
        read_input(spark, data_dir, "tracker_users"),
    )
    return lake[TRACKER_SILVER].read_files().select(*READING_COLUMNS)


@query
def tracker_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse new rows from the existing bronze table and return the resulting silver readings.

    Silver is partitioned by event date because downstream queries filter on it.
    """
    lake = Lakehouse.scratch(spark)
    append_clean(
        lake, filter_by_status(read_for_parsing(spark, data_dir, "tracker_bronze"), NEW)
    )
    return lake[TRACKER_SILVER].read_files().select(*READING_COLUMNS)


@query
def tracker_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new rows from the existing bronze table that have no valid numeric device id.

    The raw device id is preserved because the repair step needs it.
    """
    lake = Lakehouse.scratch(spark)
    quarantine_readings(
        lake, filter_by_status(read_for_parsing(spark, data_dir, "tracker_bronze"), NEW)
    )
    return lake[TRACKER_QUARANTINE].read().select(*READING_COLUMNS)


@query
def tracker_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load before its status update, rerun it, and count silver readings per device and day.

    Silver retains duplicate messages by design, so the restart can't simply deduplicate; it appends missing copies.
    """
    interrupted_lake = scratch_with_bronze(spark, data_dir)
    append_clean(
        interrupted_lake,
        filter_by_status(interrupted_lake[TRACKER_BRONZE].read_files(), NEW),
    )

    lake = interrupted_lake.reopen()
    load_silver(lake)
    by_device_day = lake[TRACKER_SILVER].read().groupBy("device_id", "p_eventdate")
    return by_device_day.agg(
        F.count("*").alias("readings"), F.sum("steps").alias("steps")
    )


def _first_pending_date(lake: Lakehouse) -> str:
    """Return the earliest ingest date that may have rows pending user lookup, or "" if nothing has been repaired."""
    if not lake[TRACKER_SILVER].exists:
        return ""
    last_repair_date = (
        lake[TRACKER_SILVER]
        .read_files()
        .filter("repaired")
        .agg(utc_date(F.max("ingesttime")))
        .first()[0]
    )
    bronze = lake[TRACKER_BRONZE]
    pending_partitions = bronze.partitions_of(
        filter_by_status(bronze.read_files(), NEW).filter(F.isnotnull("value"))
    )
    return min([str(last_repair_date or ""), *(day for (day,) in pending_partitions)])
