"""Sink tables for the streaming queries. Each table is written only by its own stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverscreen import layout
from silverscreen.functions.movies import DOCUMENT
from silverscreen.operators.joins import semi_join_null_safe
from silverscreen.sources.tables import Table, TableSpec


def _batch_table_spec(name: str, schema_ddl: str, *partition_by: str) -> TableSpec:
    return TableSpec(name, f"batch_id bigint, {schema_ddl}", partition_by)


_MOVIES = f"movies {DOCUMENT.simpleString()}"
_READING = (
    "message_id bigint, route string, steps int, eventtime timestamp, name string"
)

# Append-only tables. `batch_id` is the micro-batch that inserted the row.
FILE_BRONZE = _batch_table_spec(
    "stream_movie_bronze", layout.MOVIE_BRONZE.columns, "p_ingestdate"
)
CORRUPT_FILES = _batch_table_spec("stream_corrupt_files", layout.CORRUPT_FILES.columns)
MOVIE_SILVER = _batch_table_spec("stream_movie_silver", layout.MOVIE_SILVER.columns)
MOVIE_QUARANTINE = _batch_table_spec(
    "stream_movie_quarantine", f"document_key binary, {_MOVIES}, verdict string"
)
MOVIE_GENRE = _batch_table_spec("stream_movie_genre", layout.MOVIE_GENRE.columns)
TRACKER_QUARANTINE = _batch_table_spec(
    "stream_tracker_quarantine", f"{_READING}, value string, p_eventdate date"
)
TRACKER_SILVER = _batch_table_spec(
    "stream_tracker_silver",
    f"{_READING}, device_id int, p_eventdate date",
    "p_eventdate",
)
MOVIE_CHANGES = _batch_table_spec(
    "stream_movie_changes",
    f"id bigint, line_id bigint, sent_at timestamp, {_MOVIES}, deliveries bigint",
)
# View over `MOVIE_CHANGES` with the latest row per movie.
LATEST_MOVIES = "stream_latest_movies"

# Small tables overwritten by every micro-batch. `batch_id` is the last batch merged into the row.
HOURLY_STEPS = TableSpec(
    "stream_hourly_steps",
    "hour_start timestamp, readings bigint, devices bigint, total_steps bigint, max_steps int, batch_id bigint",
)
QUARANTINE_RATE = TableSpec(
    "stream_quarantine_rate",
    "window_start timestamp, window_end timestamp, messages bigint, quarantined bigint, quarantined_share double",
)


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` column."""
    return rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


class BatchAppender:
    """Idempotently appends the micro-batches of one stream run to a table. `key` identifies a row within a batch.

    Only a run's first batch can be a replay, so only that batch is anti-joined against the rows already written.
    """

    def __init__(self, table: Table, key: Sequence[str]) -> None:
        self.table = table
        self._key = key
        self._may_be_replay = table.exists

    def append(self, rows: DataFrame, batch_id: int, regroup: bool = True) -> None:
        """Append a micro-batch, skipping rows already written by an earlier attempt."""
        if self._may_be_replay:
            existing_df = self.table.read_files().filter(F.col("batch_id") == batch_id)
            rows = semi_join_null_safe(rows, existing_df.select(*self._key), "anti")
        self.table.append(with_batch_id(rows, batch_id), regroup)
        self._may_be_replay = False
