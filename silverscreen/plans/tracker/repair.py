"""Repair readings: resolve devices by user lookup or user name, and impute step counts from neighbouring readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import trim_to_null
from silverscreen.layout import TRACKER_BRONZE, TRACKER_SILVER
from silverscreen.operators.appends import read_ingest_time_range
from silverscreen.operators.dedup import count_copies
from silverscreen.operators.joins import join_lookup
from silverscreen.operators.lineage import QUARANTINED, REPAIRED, filter_by_status
from silverscreen.operators.merge import update_matched
from silverscreen.operators.ordering import bucket_by_range, with_neighbours
from silverscreen.operators.readings import (
    READING_COLUMNS,
    devices_by_user,
    has_device,
    build_user_device_lookup,
    parse_readings,
    parse_timestamped_readings,
)
from silverscreen.plans.tracker.ingest import scratch_with_bronze
from silverscreen.registry import query
from silverscreen.sources.inputs import (
    SCHEMAS,
    input_path,
    read_for_parsing,
    read_input,
)
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.staging import written


def repair_devices(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve user ids in quarantined readings to device ids, returning one row per matching lookup row.

    Run `audit_user_lookup` first to find users that would cause join fan-out or a null device id.
    """
    matched = join_lookup(
        parse_readings(filter_by_status(bronze, QUARANTINED)),
        build_user_device_lookup(users),
        ["device_text"],
        "inner",
    )
    return matched.withColumn("device_id", F.col("paired_device"))


def repair_devices_in_tables(
    spark: SparkSession, bronze_table: str, user_table: str
) -> DataFrame:
    """Run `repair_devices` on two catalog tables."""
    return repair_devices(spark.table(bronze_table), spark.table(user_table)).select(
        *READING_COLUMNS
    )


def append_repaired(lake: Lakehouse, readings: DataFrame, bronze: DataFrame) -> None:
    """Append repaired readings to silver, skipping bronze rows that an earlier run already repaired.

    Rows are keyed by payload, source and ingest time. The device id is excluded because the lookup may have changed.
    """
    silver = lake[TRACKER_SILVER]
    already_repaired = read_ingest_time_range(silver, bronze, among=F.col("repaired"))
    to_append = readings.join(
        already_repaired, ["value", "datasource", "ingesttime"], "anti"
    )
    silver.append(to_append.withColumn("repaired", F.lit(True)))


def reprocess_quarantine(lake: Lakehouse, users: DataFrame) -> DataFrame:
    """Load the quarantined readings whose user has exactly one device, and mark them as repaired in bronze.

    Returns every previously quarantined row with its new `status` and either its device id or a failure `reason`.
    """
    bronze = lake[TRACKER_BRONZE]
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.isnull("device_text"), "no_id")
        .when(F.isnull("devices"), "unknown_user")
        .when(F.col("devices") == 0, "no_device")
        .when(F.col("devices") > 1, "ambiguous")
    )
    status = F.when(F.isnull("only_device"), QUARANTINED).otherwise(REPAIRED)
    quarantined = parse_readings(filter_by_status(bronze.read_files(), QUARANTINED))
    classified = written(
        join_lookup(quarantined, devices_by_user(users), ["device_text"])
        .withColumns(
            {"status": status, "reason": reason, "device_id": F.col("only_device")}
        )
        .select(*READING_COLUMNS, "datasource", "ingesttime", "status", "reason")
    )
    repaired = filter_by_status(classified, REPAIRED)
    append_repaired(lake, repaired, repaired)
    update_matched(
        bronze,
        repaired.select("value", "status").distinct(),
        ["value"],
        F.col("status") == QUARANTINED,
    )
    return classified.select("value", "ingesttime", "status", "reason", "device_id")


def suggest_devices_by_name(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Suggest devices for distinct parseable messages that have no device id and that the user lookup can't resolve.

    `device_id` is the device that sent all other readings with the same user name, or null if there is no unique match.
    """
    # Readings with a device only need (name, device_id), so null the other columns to aggregate before the shuffle.
    unresolved_cols = [
        F.when(~has_device(), F.col(name)).alias(name)
        for name in ("value", "device_text")
    ]
    message_counts = written(
        count_copies(
            parse_readings(bronze)
            .filter("readable")
            .select("name", "device_id", *unresolved_cols)
        )
    )
    name_device_pairs = message_counts.filter(
        has_device() & trim_to_null(F.col("name")).isNotNull()
    )
    unique_device = F.when(F.min("device_id") == F.max("device_id"), F.min("device_id"))
    device_by_name = name_device_pairs.groupBy("name").agg(
        unique_device.alias("device_id")
    )
    joined = join_lookup(
        message_counts.filter(~has_device()), devices_by_user(users), ["device_text"]
    )
    unresolved = joined.filter(F.isnull("only_device")).select(
        "value", "name", "copies"
    )
    return join_lookup(unresolved, device_by_name, ["name"]).select(
        "value", "name", "device_id", "copies"
    )


def impute_steps(bronze: DataFrame) -> DataFrame:
    """Impute missing and negative step counts with the mean of the device's previous and next valid readings.

    Messages are deduplicated by device and event time, keeping the maximum count. Readings are processed in
    equal-sized range buckets to avoid skew from the factory default id that many trackers share.
    """
    readings = (
        parse_timestamped_readings(bronze)
        .groupBy("device_id", "eventtime")
        .agg(F.max("steps").alias("raw_steps"))
    )
    valid_steps = F.when(F.col("raw_steps") >= 0, F.col("raw_steps").cast("double"))
    bucketed = bucket_by_range(readings, ["device_id", "eventtime"])
    invalid = with_neighbours(bucketed, "device_id", ["eventtime"], valid_steps).filter(
        valid_steps.isNull()
    )
    imputed_steps = F.coalesce(
        (F.col("previous") + F.col("following")) / 2, "previous", "following"
    )
    return invalid.select(
        "device_id", "eventtime", "raw_steps", imputed_steps.alias("repaired_steps")
    )


@query
def tracker_device_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined readings from the existing bronze table with device ids resolved from the user lookup.

    These readings are valid except that they contain a user id instead of a device id.
    """
    lake = Lakehouse.scratch(spark)
    bronze_table, user_table = (
        lake.attach(name, input_path(data_dir, name), SCHEMAS[name])
        for name in ("tracker_bronze", "tracker_users")
    )
    return repair_devices_in_tables(spark, bronze_table, user_table)


@query
def tracker_quarantine_closeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantined rows in a copy of bronze, and return each with its status and any failure reason.

    Repaired rows are marked so that only rows that still need attention remain quarantined.
    """
    return reprocess_quarantine(
        scratch_with_bronze(spark, data_dir),
        read_input(spark, data_dir, "tracker_users"),
    )


@query
def tracker_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that the user lookup can't repair, with a device id inferred from the user's name.

    These are only suggestions, since two users may share a name. No table is modified.
    """
    bronze = read_for_parsing(spark, data_dir, "tracker_bronze")
    return suggest_devices_by_name(bronze, read_input(spark, data_dir, "tracker_users"))


@query
def tracker_steps_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a missing or negative step count, with a value imputed from adjacent readings in time.

    Dropping these readings would understate daily activity.
    """
    return impute_steps(read_for_parsing(spark, data_dir, "tracker_bronze"))
