"""Status updates for tracker bronze. The table has no primary key, so the raw `value` is the merge key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import digest
from silverscreen.functions.readings import names_a_device
from silverscreen.layout import TRACKER_BRONZE
from silverscreen.operators.lineage import NEW, filter_by_status
from silverscreen.operators.merge import update_matched
from silverscreen.operators.quality import status_from_rule
from silverscreen.operators.statuses import merge_load_statuses
from silverscreen.plans.tracker.ingest import scratch_with_bronze
from silverscreen.registry import query
from silverscreen.sources.tables import Table
from silverscreen.staging import written


def write_back_status(bronze: Table) -> None:
    """Mark every bronze copy of a new message as loaded or quarantined. Rows with a null value are left unchanged.

    For a table at a custom location, pass `Table(spark, TRACKER_BRONZE, location)`.
    """
    merge_load_statuses(
        bronze, key=digest(F.col("value")), subject=F.col("value"), rule=names_a_device
    )


def find_merge_conflicts(bronze: DataFrame, source: DataFrame) -> DataFrame:
    """Return bronze values matched by multiple source rows, with source and target row counts and ingest time range."""
    combined = source.select("value", F.lit(True).alias("in_source")).unionByName(
        bronze.select("value", F.lit(False).alias("in_source"), "ingesttime"),
        allowMissingColumns=True,
    )
    counts_by_value = combined.groupBy("value").agg(
        F.count_if("in_source").alias("source_rows"),
        F.count_if(~F.col("in_source")).alias("target_rows"),
        F.min("ingesttime").alias("first_ingested"),
        F.max("ingesttime").alias("last_ingested"),
    )
    return counts_by_value.filter(
        F.isnotnull("value") & (F.col("source_rows") > 1) & (F.col("target_rows") > 0)
    )


def merge_unless_ambiguous(bronze: Table, source: DataFrame) -> DataFrame:
    """Merge the source `status` into bronze on `value`. If there are conflicts, skip the merge and return them."""
    conflicts = written(find_merge_conflicts(bronze.read_files(), source))
    if conflicts.isEmpty():
        update_matched(bronze, source, ["value"])
    return conflicts


@query
def tracker_status_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write load statuses back to a copy of tracker bronze, and return every row with its resulting status.

    The status determines which rows the next load can skip and which rows the repair step must process.
    """
    bronze = scratch_with_bronze(spark, data_dir)[TRACKER_BRONZE]
    write_back_status(bronze)
    return bronze.read()


@query
def status_merge_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to merge the new rows' statuses without deduplicating first, and return the conflicting values.

    The merge is nondeterministic when multiple source rows match the same bronze row.
    """
    bronze = scratch_with_bronze(spark, data_dir)[TRACKER_BRONZE]
    status = status_from_rule(names_a_device(F.col("value"))).alias("status")
    return merge_unless_ambiguous(
        bronze, filter_by_status(bronze.read_files(), NEW).select("value", status)
    )
