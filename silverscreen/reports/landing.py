"""Audits of the landing files and the changes that loading them would make."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.json_text import (
    is_object,
    list_length,
    members,
    extract_json_objects,
)
from silverscreen.functions.movies import DOCUMENT_JSON, FILE_KEY
from silverscreen.layout import CORRUPT_FILES, MOVIE_BRONZE
from silverscreen.operators.columns import with_column_evaluated_once
from silverscreen.operators.documents import (
    parse_deliveries,
    is_delivery,
    find_corrupt_files,
    filter_with_id,
)
from silverscreen.operators.lineage import LOADED, NEW, QUARANTINED
from silverscreen.plans.movies.ingest import ingest_files
from silverscreen.plans.movies.silver import write_back_status
from silverscreen.registry import query
from silverscreen.sources.inputs import input_path, read_for_parsing, read_movie_bronze
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.tables import Table


def audit_files(lake: Lakehouse, landing_df: DataFrame) -> DataFrame:
    """Classify each file as skipped, corrupt, empty or accepted. Overwrites `corrupt_files` with the corrupt ones."""
    lake[CORRUPT_FILES].overwrite(find_corrupt_files(landing_df))
    content = F.col("content")
    records = F.col("records")
    record_count = F.when(
        is_delivery() & is_object(content), list_length(content, FILE_KEY)
    )
    file_status = (
        F.when(~is_delivery(), "skipped")
        .when(records.isNull(), "corrupt")
        .when(records == 0, "empty")
    )
    return with_column_evaluated_once(landing_df, "records", record_count).select(
        "file_name",
        file_status.otherwise("accepted").alias("verdict"),
        F.octet_length(content).cast("bigint").alias("size_bytes"),
        F.coalesce(records, F.lit(0)).cast("bigint").alias("records"),
    )


def schema_drift(landing_df: DataFrame) -> DataFrame:
    """List each observed field and JSON type with its counts, first-seen time and whether the schema has the field."""
    file_columns = ["file_name", "modified_at"]
    documents = F.explode(extract_json_objects(F.col("content"), FILE_KEY)).alias(
        "document"
    )
    return (
        landing_df.filter(is_delivery())
        .select(*file_columns, documents)
        .select(*file_columns, F.inline(members(F.col("document"))))
        .groupBy(F.col("key").alias("field_name"), "json_type")
        .agg(
            F.count("*").alias("document_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
        )
        .withColumn("is_known", F.col("field_name").isin(DOCUMENT_JSON.names))
    )


def refresh_diff(bronze_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Count each movie's distinct documents in bronze, in the landing folder and in both, and classify the change."""

    def tag_source(documents_df: DataFrame, is_new: bool) -> DataFrame:
        return filter_with_id(documents_df).select(
            "id", "document_key", F.lit(is_new).alias("is_new")
        )

    old_count = F.count_if("old")
    new_count = F.count_if("new")
    shared_count = F.count_if(F.col("old") & F.col("new"))
    change_kind = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .when((old_count == shared_count) & (new_count == shared_count), "same")
    )
    return (
        tag_source(bronze_df, False)
        .unionByName(tag_source(parse_deliveries(landing_df), True))
        .groupBy("id", "document_key")
        .agg(F.bool_or(~F.col("is_new")).alias("old"), F.bool_or("is_new").alias("new"))
        .groupBy("id")
        .agg(
            change_kind.otherwise("changed").alias("change_kind"),
            old_count.alias("old_documents"),
            new_count.alias("new_documents"),
            shared_count.alias("shared_documents"),
        )
    )


def file_load_stats(bronze_table: Table) -> DataFrame:
    """Count each source file's bronze rows by status and the documents first seen in it, in file name order."""
    return bronze_table.spark.sql(f"""
        WITH received AS (
            SELECT file_name, count(*) AS records, count_if(status = '{LOADED}') AS loaded,
                   count_if(status = '{QUARANTINED}') AS quarantined, count_if(status = '{NEW}') AS undecided
            FROM {bronze_table.name} WHERE file_name IS NOT NULL GROUP BY file_name
        ), introduced AS (
            SELECT file_name, count(*) AS first_seen
            FROM (SELECT min(file_name) AS file_name FROM {bronze_table.name} GROUP BY document_key)
            GROUP BY file_name
        )
        SELECT received.*, coalesce(first_seen, 0) AS first_seen FROM received LEFT JOIN introduced USING (file_name)
    """)


@query
def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every landing file to detect skipped, corrupt and empty deliveries."""
    return audit_files(
        Lakehouse.scratch(spark), read_for_parsing(spark, data_dir, "movie_files")
    )


@query
def landing_file_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load results per source file, to find files with invalid rows or no new documents."""
    lake = Lakehouse.scratch(spark)
    ingest_files(lake, input_path(data_dir, "movie_files"))
    write_back_status(lake)
    return file_load_stats(lake[MOVIE_BRONZE])


@query
def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in the landing documents, and when each first appeared.

    A new field or a changed type would otherwise be silently dropped or read as null.
    """
    return schema_drift(read_for_parsing(spark, data_dir, "movie_files"))


@query
def movie_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List which movies a full refresh from the landing files would add, remove, change or leave unchanged.

    Run it before the refresh: an incomplete landing folder shows up as many removals.
    """
    return refresh_diff(
        read_movie_bronze(spark, data_dir),
        read_for_parsing(spark, data_dir, "movie_files"),
    )
