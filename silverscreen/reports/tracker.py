"""Data quality reports on the tracker messages and the user lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import SECONDS_PER_DAY, epoch_hours
from silverscreen.functions.readings import TIME_PART_KEYS
from silverscreen.operators.dedup import count_copies
from silverscreen.operators.joins import join_lookup
from silverscreen.operators.lineage import NEW, QUARANTINED, filter_by_status
from silverscreen.operators.quality import total
from silverscreen.operators.readings import (
    devices_by_user,
    has_device,
    is_valid_step_reading,
    parse_devices,
    parse_readings,
    parse_timestamped_readings,
)
from silverscreen.registry import query
from silverscreen.sources.inputs import read_for_parsing, read_input
from silverscreen.staging import written

LATE_AFTER_SECONDS = SECONDS_PER_DAY


def message_quality(bronze_df: DataFrame) -> DataFrame:
    """Count all messages, unparseable messages, and parsed messages failing each check, per hub and ingest date."""
    event_time = F.col("eventtime")
    failure_conditions = {
        "no_device": ~has_device(),
        "bad_steps": F.isnull("steps") | (F.col("steps") < 0),
        "no_time": event_time.isNull(),
        "clock_mismatch": (F.col("day") != F.dayofmonth("p_eventdate"))
        | (F.col("month") != F.month("p_eventdate"))
        | (F.col("hour") != F.pmod(epoch_hours(event_time), F.lit(24))),
        "late": F.unix_micros("ingesttime") - F.unix_micros(event_time)
        > LATE_AFTER_SECONDS * 1_000_000,
        "ahead": event_time > F.col("ingesttime"),
    }
    return (
        parse_readings(bronze_df, TIME_PART_KEYS)
        .groupBy("datasource", "p_ingestdate")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            *(
                F.count_if(F.col("readable") & condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )


def audit_user_lookup(users: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return users with no device, multiple devices or duplicate rows, and count their new or quarantined readings."""
    device_count = F.col("devices")
    problem = F.when(device_count == 0, "no_device").when(
        device_count > 1, "several_devices"
    )
    problem = problem.when(F.col("lookup_rows") > 1, "repeated").alias("problem")
    checked_users_df = devices_by_user(users).select(
        "device_text", problem, "lookup_rows", "devices"
    )
    readings_df = parse_devices(filter_by_status(bronze_df, NEW, QUARANTINED))
    pending_counts_df = readings_df.groupBy("device_text").agg(
        F.count("*").alias("waiting_readings")
    )
    audit_df = checked_users_df.filter(F.isnotnull("problem")).join(
        pending_counts_df, "device_text", "left"
    )
    return audit_df.fillna({"waiting_readings": 0}).withColumnRenamed(
        "device_text", "user_id"
    )


def reconcile_messages(bronze_df: DataFrame, users: DataFrame) -> DataFrame:
    """Count clean, repairable and unmatched (`stranded`) messages and the resulting silver rows per ingest date.

    The silver count exceeds clean plus repairable if the lookup table has multiple rows for a user.
    """
    is_clean = F.col("clean")
    copies = F.col("copies")
    lookup_rows = F.col("lookup_rows")
    user_id = F.when(~has_device(), F.col("device_text")).alias("device_text")
    message_counts_df = count_copies(
        parse_devices(bronze_df).select(
            "p_ingestdate", has_device().alias("clean"), user_id
        )
    )
    return (
        join_lookup(message_counts_df, devices_by_user(users), ["device_text"])
        .groupBy("p_ingestdate")
        .agg(
            F.sum(copies).alias("messages"),
            total(F.when(is_clean, copies)).alias("clean"),
            total(F.when(lookup_rows.isNotNull(), copies)).alias("repairable"),
            total(F.when(~is_clean & lookup_rows.isNull(), copies)).alias("stranded"),
            total(F.when(is_clean, copies).otherwise(copies * lookup_rows)).alias(
                "silver_rows"
            ),
        )
    )


def step_spikes(
    bronze_df: DataFrame, spike_factor: int = 10, min_baseline_count: int = 5
) -> DataFrame:
    """Return distinct readings above `spike_factor` times `usual_steps`, the mean of the device's other readings.

    Devices with fewer than `min_baseline_count` other readings have no baseline yet and are skipped.
    """
    valid_df = parse_timestamped_readings(bronze_df).filter(is_valid_step_reading())
    readings_df = written(valid_df.select("device_id", "eventtime", "steps").distinct())
    device_stats_df = readings_df.groupBy("device_id").agg(
        (F.count("*") - 1).alias("others"), F.sum("steps").alias("total")
    )
    steps = F.col("steps")
    baseline_count = F.col("others")
    baseline_sum = F.col("total") - F.col("steps")
    joined_df = join_lookup(
        readings_df,
        device_stats_df.filter(baseline_count >= min_baseline_count),
        ["device_id"],
        "inner",
    )
    spikes_df = joined_df.filter(steps * baseline_count > spike_factor * baseline_sum)
    return spikes_df.select(
        *readings_df.columns, (baseline_sum / baseline_count).alias("usual_steps")
    )


@query
def tracker_step_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find step counts far above a device's baseline, which pass validation but would distort its daily totals."""
    return step_spikes(read_for_parsing(spark, data_dir, "tracker_bronze"))


@query
def tracker_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's tracker messages into clean, repairable and unmatched, with the silver row count.

    Silver can have more or fewer rows than expected, and this report explains the difference.
    """
    bronze_df = read_for_parsing(spark, data_dir, "tracker_bronze")
    return reconcile_messages(bronze_df, read_input(spark, data_dir, "tracker_users"))


@query
def tracker_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracker messages that are unparseable, missing a device, invalid or late, per hub and day.

    An issue that is limited to one hub or starts on a specific day can be traced to its root cause.
    """
    return message_quality(read_for_parsing(spark, data_dir, "tracker_bronze"))


@query
def tracker_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the user lookup before a repair, to find users that would cause join fan-out or resolve to no device."""
    users_df = read_input(spark, data_dir, "tracker_users")
    return audit_user_lookup(
        users_df, read_for_parsing(spark, data_dir, "tracker_bronze")
    )
