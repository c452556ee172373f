"""Daily step statistics per device, computed from deduplicated messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverscreen.functions.casts import digest
from silverscreen.layout import TRACKER_DAILY_STEPS
from silverscreen.operators.joins import join_lookup
from silverscreen.operators.readings import (
    has_device,
    is_valid_step_reading,
    build_user_device_lookup,
    parse_readings,
)
from silverscreen.registry import query
from silverscreen.sources.inputs import read_for_parsing, read_input
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.staging import written


def build_daily_steps(lake: Lakehouse, bronze: DataFrame, users: DataFrame) -> None:
    """Replace `tracker_daily_steps`. A reading that sends a user id counts for each device of that user."""
    readings = written(_distinct_valid_readings(bronze))
    matched = join_lookup(
        readings.filter(~has_device()),
        build_user_device_lookup(users).dropna().distinct(),
        ["device_text"],
        "inner",
    )
    resolved = matched.withColumn("device_id", F.col("paired_device")).drop(
        "paired_device"
    )
    device_readings = readings.filter(has_device()).unionByName(resolved)
    daily_stats = device_readings.groupBy("device_id", "p_eventdate").agg(
        F.count("*").alias("readings"),
        F.sum("steps").alias("total_steps"),
        F.avg("steps").alias("mean_steps"),
        F.max("steps").alias("max_steps"),
        F.stddev_samp("steps").alias("stddev_steps"),
    )
    lake[TRACKER_DAILY_STEPS].overwrite(daily_stats)


def step_trends(bronze: DataFrame) -> DataFrame:
    """Return daily steps per device, with the change since the previous active day and a seven-day rolling mean.

    The windows run over daily totals, so even a high-volume device contributes only one row per day.
    """
    by_device_day = (
        _distinct_valid_readings(bronze)
        .filter(has_device())
        .groupBy("device_id", "p_eventdate")
    )
    day = F.unix_date("p_eventdate")
    steps = F.col("total_steps")
    device_window = Window.partitionBy("device_id").orderBy(day)
    return by_device_day.agg(F.sum("steps").alias("total_steps")).select(
        "*",
        (day - F.lag(day).over(device_window)).alias("days_since_previous"),
        (steps - F.lag(steps).over(device_window)).alias("steps_change"),
        F.avg(steps).over(device_window.rangeBetween(-6, 0)).alias("week_mean"),
    )


@query
def tracker_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the count, total, mean, maximum and standard deviation of steps per device and day.

    Dashboards read this small aggregate table instead of the raw messages. Duplicate messages are counted once.
    """
    lake = Lakehouse.scratch(spark)
    bronze = read_for_parsing(spark, data_dir, "tracker_bronze")
    build_daily_steps(lake, bronze, read_input(spark, data_dir, "tracker_users"))
    return lake[TRACKER_DAILY_STEPS].read()


@query
def tracker_step_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's daily steps with the change since its previous active day and a seven-day rolling mean.

    Days on which a tracker was not worn are excluded rather than counted as zero steps.
    """
    return step_trends(read_for_parsing(spark, data_dir, "tracker_bronze"))


def _distinct_valid_readings(bronze: DataFrame) -> DataFrame:
    """Return one row per distinct valid message. `device_text` is kept only when it is not a numeric device id."""
    readings = parse_readings(bronze).filter(is_valid_step_reading())
    user_id = F.when(~has_device(), F.col("device_text")).alias("device_text")
    projected = readings.select(
        digest(F.col("value")).alias("text_key"),
        "device_id",
        user_id,
        "p_eventdate",
        "steps",
    )
    return projected.distinct().drop("text_key")
