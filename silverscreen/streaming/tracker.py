"""Streaming ingestion and live metrics for step tracker data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverscreen.functions.casts import digest, hour_start
from silverscreen.functions.readings import names_a_device
from silverscreen.operators.joins import join_lookup
from silverscreen.operators.lineage import QUARANTINED, REPAIRED
from silverscreen.operators.quality import CLEAN, split
from silverscreen.operators.readings import (
    devices_by_user,
    has_device,
    is_valid_step_reading,
    parse_readings,
)
from silverscreen.registry import query
from silverscreen.sources.inputs import read_input
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.staging import cached
from silverscreen.streaming import tables
from silverscreen.streaming.repeats import (
    deduplicate_rows,
    deduplicate_by_key,
    running_total,
)
from silverscreen.streaming.runner import AVAILABLE_NOW, Pace, run_once, start_stream
from silverscreen.streaming.tables import BatchAppender, with_batch_id


def start_reading_load(
    lake: Lakehouse, messages: DataFrame, users: DataFrame, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that deduplicates messages by message ID and routes them to silver or quarantine.

    A message with a user ID in place of a device ID is repaired if that user has exactly one device. `users` must be
    unchanged when a failed stream restarts, so that the replayed batch is routed identically.
    """
    silver_appender = BatchAppender(lake[tables.TRACKER_SILVER], ["message_id"])
    quarantine_appender = BatchAppender(lake[tables.TRACKER_QUARANTINE], ["message_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only the quarantine table needs the raw payload.
        parsed_df = parse_readings(batch_df).withColumn(
            "value", F.when(~has_device(), F.col("value"))
        )
        with cached(parsed_df, eager=True) as readings_df:
            clean_df, missing_device_df, _ = split(readings_df, has_device())
            joined_df = join_lookup(
                missing_device_df, devices_by_user(users), ["device_text"]
            )
            repaired_df, unresolved_df, _ = split(
                joined_df.withColumn("device_id", F.col("only_device")), has_device()
            )
            valid_df = _with_route(clean_df, CLEAN).unionByName(
                _with_route(repaired_df, REPAIRED), allowMissingColumns=True
            )
            silver_appender.append(valid_df, batch_id)
            quarantine_appender.append(
                _with_route(unresolved_df, QUARANTINED), batch_id
            )

    deduplicated_df = deduplicate_by_key(
        messages.select("message_id", "value"), ["message_id"]
    )
    return start_stream(lake, "reading_load", deduplicated_df, write_batch, pace)


def start_hourly_steps(
    lake: Lakehouse, messages: DataFrame, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain hourly aggregates by event time. Late readings update their hour, and duplicates are counted once.

    Streaming queries don't support distinct counts, so each reading is exploded into two fact rows: one for its
    payload hash and one for its device. After deduplication, ordinary counts of these rows are exact distinct counts.
    """
    additive_aggs = {
        "readings": F.count("text"),
        "devices": F.count("device"),
        "total_steps": F.sum("steps"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = lake[tables.HOURLY_STEPS]
        batch_totals_df = batch_df.groupBy("hour_start").agg(
            *(agg_expr.alias(name) for name, agg_expr in additive_aggs.items()),
            F.max("steps").alias("max_steps")
        )
        grouped_by_hour = (
            table.read_files()
            .unionByName(with_batch_id(batch_totals_df, batch_id))
            .groupBy("hour_start")
        )
        max_aggs = (F.max(name).alias(name) for name in ("max_steps", "batch_id"))
        table.overwrite(
            grouped_by_hour.agg(
                *(running_total(name).alias(name) for name in additive_aggs), *max_aggs
            )
        )

    readings_df = parse_readings(messages).filter(
        has_device() & is_valid_step_reading()
    )
    reading_fact = F.struct(
        digest(F.col("value")).alias("text"),
        F.lit(None).cast("int").alias("device"),
        "steps",
    )
    device_fact = F.struct(
        F.lit(None).alias("text"),
        F.col("device_id").alias("device"),
        F.lit(None).alias("steps"),
    )
    facts_df = readings_df.select(
        hour_start(F.col("eventtime")).alias("hour_start"),
        F.inline(F.array(reading_fact, device_fact)),
    )
    return start_stream(
        lake, "hourly_steps", deduplicate_rows(facts_df), write_batch, pace
    )


def start_quarantine_rate(
    lake: Lakehouse,
    messages: DataFrame,
    length: str = "6 hours",
    slide: str = "1 hour",
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the fraction of messages without a device ID over sliding arrival-time windows.

    The state store and the output table hold one row per window, regardless of message volume.
    """
    rates_df = (
        messages.select(
            "received_at", (~names_a_device(F.col("value"))).alias("failed")
        )
        .groupBy(F.window("received_at", length, slide))
        .agg(F.count("*").alias("messages"), F.count_if("failed").alias("quarantined"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "messages",
            "quarantined",
            (F.col("quarantined") / F.col("messages")).alias("quarantined_share"),
        )
    )
    table = lake[tables.QUARANTINE_RATE]
    return start_stream(
        lake,
        "quarantine_rate",
        rates_df,
        lambda batch_df, _: table.overwrite(batch_df),
        pace,
        "complete",
    )


def routed_messages(lake: Lakehouse) -> DataFrame:
    """Return the union of the messages loaded into silver and quarantine so far."""
    silver_df = lake[tables.TRACKER_SILVER].read()
    quarantine_df = lake[tables.TRACKER_QUARANTINE].read()
    routed_df = silver_df.unionByName(quarantine_df, allowMissingColumns=True)
    return routed_df.select(
        "message_id", "route", "device_id", "steps", "eventtime", "p_eventdate"
    )


def hourly_steps(lake: Lakehouse) -> DataFrame:
    """Return the current hourly aggregates."""
    return lake[tables.HOURLY_STEPS].read().drop("batch_id")


def quarantine_rates(lake: Lakehouse) -> DataFrame:
    """Return the current validation failure rate for each window."""
    return lake[tables.QUARANTINE_RATE].read()


@query
def stream_tracker_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available messages into silver and quarantine, and return each message with its route.

    Readings are repaired on ingestion, so quarantine holds only those the user lookup can't resolve.
    """
    start_query = partial(
        start_reading_load, users=read_input(spark, data_dir, "tracker_users")
    )
    return routed_messages(
        run_once(spark, data_dir, "tracker_raw", start_query, spread=False)
    )


@query
def stream_tracker_hourly_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available messages and return hourly totals of readings, devices and steps.

    Readings can arrive days late, so hourly windows are never finalised and late data updates them.
    """
    return hourly_steps(run_once(spark, data_dir, "tracker_raw", start_hourly_steps))


@query
def stream_quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available messages and return the validation failure rate for each six-hour window.

    A rising rate is an early sign of a broken hub or firmware.
    """
    return quarantine_rates(
        run_once(spark, data_dir, "tracker_raw", start_quarantine_rate)
    )


def _with_route(readings_df: DataFrame, route: str) -> DataFrame:
    return readings_df.withColumn("route", F.lit(route))
