"""Lineage metadata and processing status of bronze rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverscreen.functions.casts import utc_date

# The statuses of a bronze row.
NEW = "new"
LOADED = "loaded"
QUARANTINED = "quarantined"
REPAIRED = "repaired"


def with_ingest_metadata(
    df: DataFrame, datasource: str, ingest_time: datetime | None = None
) -> DataFrame:
    """Mark rows as newly ingested from `datasource`. All share one timestamp: `ingest_time`, or the start of the write."""
    timestamp = F.lit(ingest_time) if ingest_time else F.current_timestamp()
    return df.withColumns(
        {
            "datasource": F.lit(datasource),
            "ingesttime": timestamp,
            "status": F.lit(NEW),
            "p_ingestdate": utc_date(timestamp),
        }
    )


def filter_by_status(bronze: DataFrame, *statuses: str) -> DataFrame:
    """Return the rows whose `status` exactly matches one of `statuses`."""
    return bronze.filter(F.col("status").isin(*statuses))
