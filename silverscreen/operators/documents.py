"""Extract movie documents from files, feed lines and bronze rows into the `movies` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverscreen.functions.casts import utc_date
from silverscreen.functions.json_text import is_object
from silverscreen.functions.movies import (
    document_key,
    file_documents,
    file_is_readable,
    line_document,
    line_has_document,
)
from silverscreen.operators.columns import with_column_evaluated_once
from silverscreen.operators.dedup import get_latest_records

# The case-sensitive substring of a file name that identifies a movie delivery.
DELIVERY_FILE_MARKER = "movie_"


def is_delivery() -> Column:
    """Check whether `file_name` identifies a movie delivery."""
    return F.col("file_name").contains(DELIVERY_FILE_MARKER)


def parse_deliveries(landing: DataFrame) -> DataFrame:
    """Explode readable deliveries into one row per record, nulls included: `file_name`, 1-based `record_no`, `movies`."""
    records = landing.filter(is_delivery()).select(
        "file_name", F.posexplode(file_documents()).alias("index", "movies")
    )
    record_no = (F.col("index") + 1).cast("bigint").alias("record_no")
    return records.select(
        "file_name", record_no, "movies", document_key().alias("document_key")
    )


def find_corrupt_files(landing: DataFrame) -> DataFrame:
    """Return the delivery files that are not a single valid JSON object."""
    return landing.filter(is_delivery() & ~file_is_readable())


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse the feed lines that contain a document, adding `movies` and its `document_key`."""
    parsed = with_column_evaluated_once(lines, "movies", line_document())
    return parsed.filter(F.isnotnull("movies")).withColumn(
        "document_key", document_key()
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the feed lines without a document, with a `verdict`: no_document for a valid JSON object, else corrupt."""
    reject_reason = F.when(is_object(F.col("value")), "no_document").otherwise(
        "corrupt"
    )
    return lines.filter(~line_has_document()).withColumn("verdict", reject_reason)


def parse_catalogue_updates(lines: DataFrame) -> DataFrame:
    """Parse the feed lines that contain a document with an `id`."""
    return filter_with_id(parse_valid_lines(lines)).select(
        "id", "sent_at", "line_id", "movies", "document_key"
    )


def migrate_legacy_bronze(bronze: DataFrame) -> DataFrame:
    """Add the missing ingest columns to a bronze table with the legacy schema (datasource, ingesttime, movies, status)."""
    ingest_cols = {
        "document_key": document_key(),
        "file_name": F.lit(None).cast("string"),
        "record_no": F.lit(None).cast("bigint"),
        "p_ingestdate": utc_date(F.col("ingesttime")),
    }
    return bronze.withColumns(
        {name: expr for name, expr in ingest_cols.items() if name not in bronze.columns}
    )


def filter_with_id(documents: DataFrame) -> DataFrame:
    """Return the rows whose document has a non-null id, adding it as the `id` column."""
    return documents.withColumn("id", F.col("movies.id")).filter(
        F.col("id").isNotNull()
    )


def get_current_documents(bronze: DataFrame) -> DataFrame:
    """Return each movie's latest document by `ingesttime`, breaking ties by the greatest `movies` value."""
    return get_latest_records(
        filter_with_id(bronze).select("id", "ingesttime", "movies"),
        ["id"],
        ["ingesttime", "movies"],
    )
