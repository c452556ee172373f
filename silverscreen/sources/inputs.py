"""Readers for the input tables, each stored as a `<name>.parquet` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from silverscreen.functions.movies import DOCUMENT
from silverscreen.operators.documents import migrate_legacy_bronze
from silverscreen.sources.folders import needs_rebalance, read_folder, size_in_bytes
from silverscreen.sources.tables import Table

SCHEMAS = {
    "movie_files": "file_name string, modified_at timestamp, content string",
    "movie_lines": "line_id bigint, sent_at timestamp, value string",
    "movie_bronze": f"datasource string, ingesttime timestamp, movies {DOCUMENT.simpleString()}, status string",
    "tracker_raw": "message_id bigint, received_at timestamp, value string",
    "tracker_bronze": "datasource string, ingesttime timestamp, status string, value string, p_ingestdate date",
    "tracker_users": "user_id string, device_id string",
}

# Never skip files because of their age, and process a backlog in micro-batches of bounded size.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(2**38)}

# Spark's default minimum split size for a Parquet scan task.
SCAN_TASK_BYTES = 4 * 2**20
# This much Parquet decompresses to enough JSON to justify a separate parsing task.
PARSE_TASK_BYTES = 128 * 2**10


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema."""
    return read_folder(spark, input_path(data_dir, name), SCHEMAS[name])


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input and repartition it for JSON parsing if needed."""
    return repartition_for_parsing(
        read_input(spark, data_dir, name), input_path(data_dir, name)
    )


def read_movie_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy movie bronze table and migrate it to the bronze schema used by the jobs."""
    return migrate_legacy_bronze(read_input(spark, data_dir, "movie_bronze"))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(input_path(data_dir, f"{{{name}}}"))


def repartition_for_parsing(rows: DataFrame, path: str) -> DataFrame:
    """Repartition a small input, since parsing costs far more than scanning. Larger inputs are not shuffled."""
    spark = rows.sparkSession
    if not _has_low_scan_parallelism(spark, path):
        return rows
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        size_in_bytes(spark, path) // PARSE_TASK_BYTES,
    )
    return rows.repartition(num_partitions) if num_partitions > 1 else rows


def copy_input(table: Table, rows: DataFrame, path: str) -> None:
    """Overwrite a partitioned table with rows read from `path`. Large, already clustered inputs skip the shuffle."""
    table.overwrite(
        rows,
        regroup=_has_low_scan_parallelism(table.spark, path)
        or needs_rebalance(rows, table.partition_by),
    )


def _has_low_scan_parallelism(spark: SparkSession, path: str) -> bool:
    """Return whether the Parquet data is so small that a scan would use fewer than two thirds of the cores."""
    return (
        1.5 * size_in_bytes(spark, path) / SCAN_TASK_BYTES
        < spark.sparkContext.defaultParallelism
    )
