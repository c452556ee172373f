"""Parse tracker messages into typed readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverscreen.functions.casts import utc_date
from silverscreen.functions.readings import device_number, event_time, sent_reading
from silverscreen.operators.columns import (
    with_column_evaluated_once,
    with_fields_evaluated_once,
)

READING_COLUMNS = ("value", "device_id", "steps", "eventtime", "name", "p_eventdate")


def parse_readings(messages: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Parse `value` and add the reading's fields to each row.

    `readable` indicates whether the value is a single valid JSON object. `device_text` is the raw device id, and
    `device_id` its numeric value, if any. Also adds `steps`, `eventtime`, `name`, any `extra_keys` and `p_eventdate`.
    """
    reading = F.col("_reading")
    fields = F.struct(
        reading.isNotNull().alias("readable"),
        reading["device_id"].alias("device_text"),
        device_number(reading["device_id"]).alias("device_id"),
        event_time(reading["time"]).alias("eventtime"),
        *(reading[key].alias(key) for key in ("steps", "name", *extra_keys)),
    )
    parsed = messages.withColumn(
        "_reading", sent_reading("time", "name", "device_id", "steps", *extra_keys)
    )
    return (
        with_fields_evaluated_once(parsed, fields)
        .drop("_reading")
        .withColumn("p_eventdate", utc_date(F.col("eventtime")))
    )


def parse_devices(messages: DataFrame) -> DataFrame:
    """Parse only `device_text` and `device_id`, in the same way as `parse_readings`."""
    parsed = with_column_evaluated_once(
        messages, "device_text", sent_reading("device_id")["device_id"]
    )
    return parsed.withColumn("device_id", device_number(F.col("device_text")))


def has_device() -> Column:
    """Return the validation rule for the tracker load: a reading is clean if it has a numeric device id."""
    return F.col("device_id").isNotNull()


def filter_clean_readings(readings: DataFrame) -> DataFrame:
    """Return the parsed readings that can be loaded to silver without repair."""
    return readings.filter(has_device()).withColumn("repaired", F.lit(False))


def parse_timestamped_readings(messages: DataFrame) -> DataFrame:
    """Parse messages and keep those with both a device id and an event time."""
    return parse_readings(messages).filter(
        has_device() & F.col("eventtime").isNotNull()
    )


def is_valid_step_reading() -> Column:
    """Return whether a reading is valid for step statistics: it has an event time and non-negative steps."""
    return F.col("eventtime").isNotNull() & (F.col("steps") >= 0)


def build_user_device_lookup(users: DataFrame) -> DataFrame:
    """Map user ids to `paired_device` without deduplicating, using the readings' `device_text` as the join key."""
    paired_device = device_number(F.col("device_id")).alias("paired_device")
    return users.filter(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("device_text"), paired_device
    )


def devices_by_user(users: DataFrame) -> DataFrame:
    """Count `lookup_rows` and distinct `devices` per user, and set `only_device` if there is exactly one device."""
    device_counts = (
        build_user_device_lookup(users)
        .groupBy("device_text")
        .agg(
            F.count("*").alias("lookup_rows"),
            F.count_distinct("paired_device").alias("devices"),
            F.min("paired_device").alias("only_device"),
        )
    )
    return device_counts.withColumn(
        "only_device", F.when(F.col("devices") == 1, F.col("only_device"))
    )
