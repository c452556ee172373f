"""Read the landing directory as one row per file: `file_name`, `modified_at` and `content`.

Files are read whole because multiline JSON is not splittable. Parsing is deferred so that corrupt files can be
preserved as received. Large numbers of small files are best compacted into Parquet first; a path ending in
`.parquet` is treated as such a compacted directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.sources.folders import read_folder
from silverscreen.sources.inputs import (
    FILE_STREAM_OPTIONS,
    SCHEMAS,
    repartition_for_parsing,
)

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing(spark: SparkSession, path: str, name_part: str = "") -> DataFrame:
    """Read the landing files whose name contains `name_part`. Other files are not opened."""
    if path.rstrip("/").endswith(".parquet"):
        compacted_df = read_folder(spark, path, SCHEMAS["movie_files"])
        return repartition_for_parsing(
            compacted_df.filter(F.col("file_name").contains(name_part)), path
        )
    files_df = _as_landing(_read_files(spark, path, name_part))
    return files_df.unionByName(_list_empty_files(spark, path, name_part))


def stream_landing(spark: SparkSession, path: str, name_part: str = "") -> DataFrame:
    """Stream the landing files whose name contains `name_part`. See `skipped_by_stream` for empty files."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE)
        .options(**FILE_STREAM_OPTIONS)
    )
    files_df = _as_landing(reader.option("pathGlobFilter", f"*{name_part}*").load(path))
    return files_df.withMetadata("file_name", {"folder": path, "name_part": name_part})


def skipped_by_stream(landing_df: DataFrame) -> DataFrame | None:
    """Return the empty files currently in a `stream_landing` source, or None for other streams, which skip nothing."""
    source_metadata = landing_df.schema["file_name"].metadata
    if "folder" not in source_metadata:
        return None
    return _list_empty_files(
        landing_df.sparkSession, source_metadata["folder"], source_metadata["name_part"]
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as `file_name`, `line_id` (unique within this read), `sent_at` and `value`."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_modification_time").alias("sent_at"),
        "value",
    )


def _as_landing(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("content"),
    )


def _read_files(spark: SparkSession, path: str, name_part: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{name_part}*")
        .load(path)
    )


def _list_empty_files(spark: SparkSession, path: str, name_part: str) -> DataFrame:
    """Find empty files, which Spark lists but returns no rows for. They are failed deliveries and must be reported.

    The scan's file listing is converted to a Dataset inside the JVM. PySpark's `inputFiles` would copy it to Python.
    """
    files_df = _read_files(spark, path, name_part)
    jvm = spark._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listing_df = DataFrame(uris.toDF(), spark).select(
        F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))).alias("path"),
        F.lit(None).cast("timestamp").alias("modificationTime"),
        F.lit("").alias("content"),
    )
    return _as_landing(listing_df).join(_as_landing(files_df), "file_name", "anti")
