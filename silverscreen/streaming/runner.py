"""Run streaming queries that can be stopped and resumed at any point.

Spark replays an uncommitted micro-batch with the same ID and the same rows. Every batch writer here is
idempotent, which gives the loads exactly-once semantics.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from silverscreen.session import using_settings
from silverscreen.sources.folders import size_in_bytes
from silverscreen.sources.inputs import (
    input_path,
    repartition_for_parsing,
    stream_input,
)
from silverscreen.sources.lakehouse import Lakehouse

# Duplicates can arrive arbitrarily late, so no watermark can evict state. RocksDB keeps it on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
INPUT_BYTES_PER_PARTITION = 2**18


@dataclass(frozen=True)
class Pace:
    """Trigger and state partitioning settings for a streaming query.

    With an `interval` such as "1 minute" the query keeps running; otherwise it processes available data and stops.
    `partitions` is the state partition count, fixed at first start. It defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = Pace()


def start_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    config: Pace,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `write_batch`, checkpointed under the lakehouse root."""

    def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE, but the writers need it to split hot keys and skewed partitions.
        with using_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_batch_with_aqe
    )
    writer = (
        writer.trigger(processingTime=config.interval)
        if config.interval
        else writer.trigger(availableNow=True)
    )
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(config.partitions)}
        if config.partitions
        else {}
    )
    with using_settings(lake.spark, STATE_SETTINGS | shuffle_settings):
        return writer.start(
            queryName=f"{lake.database}.{name}",
            checkpointLocation=lake.path(f"_streams/{name}"),
        )


def await_all(streams: Sequence[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    active_streams = list(streams)
    try:
        while active_streams:
            active_streams = [
                stream
                for stream in active_streams
                if not stream.awaitTermination(timeout=1)
            ]
    finally:
        for stream in active_streams:
            stream.stop()


def run_once(
    spark: SparkSession,
    data_dir: str,
    input_name: str,
    start_query: Callable[..., StreamingQuery],
    spread: bool = True,
) -> Lakehouse:
    """Stream a whole input into a scratch lakehouse. The input is bounded, so small inputs get few state partitions.

    Pass `spread=False` to skip repartitioning if the stream parses no JSON before its first shuffle.
    """
    lake = Lakehouse.scratch(spark)
    path = input_path(data_dir, input_name)
    target_partitions = math.ceil(
        (size_in_bytes(spark, path) + 1) / INPUT_BYTES_PER_PARTITION
    )
    config = Pace(
        partitions=min(
            target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    )
    stream_df = stream_input(spark, data_dir, input_name)
    start_query(
        lake,
        repartition_for_parsing(stream_df, path) if spread else stream_df,
        pace=config,
    ).awaitTermination()
    return lake
