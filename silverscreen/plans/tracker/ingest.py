"""Ingest raw tracker messages into bronze unparsed, so malformed messages can be inspected and replayed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from silverscreen.layout import TRACKER_BRONZE
from silverscreen.operators.lineage import with_ingest_metadata
from silverscreen.registry import query
from silverscreen.sources.inputs import copy_input, input_path, read_input
from silverscreen.sources.lakehouse import Lakehouse

TRACKER_SOURCE = "tracker.example"


def ingest_messages(
    lake: Lakehouse,
    messages: DataFrame,
    datasource: str = TRACKER_SOURCE,
    ingest_time: datetime | None = None,
) -> None:
    """Append the `value` of every message to the bronze partition for the ingest date."""
    lake[TRACKER_BRONZE].append(
        with_ingest_metadata(messages, datasource, ingest_time), regroup=False
    )


def scratch_with_bronze(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse with a copy of the existing bronze table, for jobs that update statuses."""
    lake = Lakehouse.scratch(spark)
    bronze = read_input(spark, data_dir, "tracker_bronze")
    copy_input(lake[TRACKER_BRONZE], bronze, input_path(data_dir, "tracker_bronze"))
    return lake


@query
def tracker_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending tracker messages and return bronze: one row per message, with raw payload and ingest metadata.

    Parsing is deferred, so a message that can't be parsed today can still be replayed later.
    """
    lake = Lakehouse.scratch(spark)
    ingest_messages(lake, read_input(spark, data_dir, "tracker_raw"))
    return lake[TRACKER_BRONZE].read()
