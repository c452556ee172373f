"""Read, write and inspect plain Parquet directories on any Hadoop-compatible file system."""

import secrets
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A partition is identified by its partition column values as strings. An unpartitioned table has only `()`.
Partition = tuple[str | None, ...]

# The placeholder Spark uses in directory names for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A shuffle is worth its cost if the tasks would otherwise write more files than this on average.
MAX_FILES_PER_TASK = 10


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def find_partitions(
    spark: SparkSession, base_path: str, partition_by: Sequence[str]
) -> dict[Partition, str]:
    """Discover the partitions under `base_path` and map each to its path."""
    if not partition_by:
        return {(): base_path}

    def parse_partition(path: str) -> Partition:
        raw_values = (
            segment.partition("=")[2]
            for segment in path.split("/")[-len(partition_by) :]
        )
        return tuple(
            None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            for value in raw_values
        )

    pattern = "/".join([base_path, *(f"{column}=*" for column in partition_by)])
    return {parse_partition(path): path for path in find_paths(spark, pattern)}


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance for a partitioned write: small partitions get one file each, large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def needs_rebalance(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether writing without a rebalance would create many small files. Reads only the partition columns."""
    output_files_df = rows.select(
        F.spark_partition_id().alias("task"), *partition_by
    ).distinct()
    return output_files_df.agg(
        F.count("*") > MAX_FILES_PER_TASK * F.approx_count_distinct("task")
    ).first()[0]


def write_options() -> dict[str, str]:
    """Return the options that make a write safe regardless of cluster defaults."""
    return {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # Use a unique staging directory, or an append would also commit partial output left by a killed process.
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31)),
    }


def write_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    exclude_columns: Sequence[str] = (),
    mode: str = "append",
    regroup: bool = True,
) -> None:
    """Write rows as Parquet with the given save mode, dropping any `exclude_columns` that are present.

    Pass `regroup=False` to skip the rebalance shuffle if each task already holds rows for only a few partitions.
    """
    output_df = rows.drop(*exclude_columns)
    writer = (
        rebalance_for_write(output_df, partition_by) if regroup else output_df
    ).write.options(**write_options())
    writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory. The explicit schema avoids an inference job and allows the directory to be empty."""
    return spark.read.schema(schema).parquet(path)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return a location's Hadoop `FileSystem` and `Path`. PySpark has no public API to list or size directories."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
