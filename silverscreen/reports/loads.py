"""Row count reconciliation and bronze status audits for the movie loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverscreen.functions.movies import (
    MIN_BUDGET,
    int_budget,
    movie_id,
    movie_title,
    runtime_is_valid,
)
from silverscreen.operators.dedup import count_copies, dedup_counts
from silverscreen.operators.lineage import NEW, filter_by_status
from silverscreen.operators.ordering import with_row_number
from silverscreen.operators.quality import (
    complete_rows,
    has_value,
    status_from_rule,
    validation_counts,
)
from silverscreen.plans.genres.bridge import BRIDGE_COLUMNS, get_genre_lists, genre_rows
from silverscreen.plans.movies.silver import SILVER_COLUMNS, to_silver_schema
from silverscreen.registry import query
from silverscreen.session import run_in_parallel
from silverscreen.sources.inputs import read_movie_bronze
from silverscreen.staging import cached


def load_counts(bronze_df: DataFrame) -> DataFrame:
    """Return one row of counts: new rows, complete rows, distinct documents, and runtime and budget rule results."""
    # The text columns are only checked for nulls, so replace them with flags to reduce shuffle size.
    not_null_flags = {
        name: F.when(F.isnotnull(name), True) for name in ("title", "overview")
    }
    documents_df = count_copies(
        to_silver_schema(filter_by_status(bronze_df, NEW)).withColumns(not_null_flags)
    )
    total_rows, distinct_rows = dedup_counts()
    return documents_df.agg(
        total_rows,
        complete_rows(documents_df, SILVER_COLUMNS),
        distinct_rows,
        *validation_counts(F.col("valid"), "runtime_"),
        *validation_counts(F.col("budget") >= MIN_BUDGET, "budget_"),
    )


def missing_fields(bronze_df: DataFrame) -> DataFrame:
    """Count new rows and their distinct documents, grouped by which silver columns are null or NaN.

    Complete rows have an empty string in `missing_fields`.
    """
    movies_df = to_silver_schema(filter_by_status(bronze_df, NEW))
    missing_columns = F.concat_ws(
        ",", *(F.when(~has_value(movies_df, name), name) for name in SILVER_COLUMNS)
    )
    documents_df = count_copies(
        movies_df.select("document_key", missing_columns.alias("missing_fields"))
    )
    return documents_df.groupBy("missing_fields").agg(*dedup_counts())


def reconcile_layers(bronze_df: DataFrame) -> DataFrame:
    """Count bronze rows by load outcome per ingest date. Each document is attributed to its first ingest date."""
    rows_df = bronze_df.select(
        F.col("p_ingestdate").alias("ingest_date"),
        "document_key",
        runtime_is_valid().alias("valid"),
    )
    bronze_counts_df = rows_df.groupBy("ingest_date").agg(
        F.count("*").alias("bronze_rows")
    )
    first_seen_df = rows_df.groupBy("document_key", "valid").agg(
        F.min("ingest_date").alias("ingest_date")
    )
    validation_counts_df = first_seen_df.groupBy("ingest_date").agg(
        *validation_counts(F.col("valid"))
    )
    silver_rows = F.col("clean") + F.col("quarantined")
    totals = {
        "repeats": F.col("bronze_rows") - silver_rows - F.col("undetermined"),
        # The unpartitioned window is safe: it has one row per calendar day, regardless of the size of bronze.
        "silver_rows_to_date": F.sum(silver_rows).over(Window.orderBy("ingest_date")),
    }
    return (
        bronze_counts_df.join(validation_counts_df, "ingest_date", "left")
        .fillna(0)
        .withColumns(totals)
    )


def audit_statuses(bronze_df: DataFrame) -> DataFrame:
    """Return documents with a row whose status contradicts the runtime rule, or with only some rows processed."""
    expected_status = status_from_rule(runtime_is_valid())
    status = F.col("status")
    new_rows = F.col("new_rows")
    finding = F.when(F.col("wrong_rows") > 0, "wrong").when(
        new_rows.between(1, F.col("copies") - 1), "partly_done"
    )
    return (
        bronze_df.groupBy(
            "document_key",
            "movies.id",
            "movies.title",
            "movies.runtime",
            expected_status.alias("expected_status"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.count_if(status == NEW).alias("new_rows"),
            F.count_if((status != NEW) & (status != expected_status)).alias(
                "wrong_rows"
            ),
        )
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
        .drop("document_key")
    )


def join_fan_out(bronze_df: DataFrame) -> DataFrame:
    """Count each genre's rows in genre silver, in a join of those rows to their documents, and in the bridge table.

    The join size is computed without running the join: k copies of a document give k * k rows per genre entry.
    """
    copies = F.col("copies")
    return (
        genre_rows(get_genre_lists(filter_by_status(bronze_df, NEW)))
        .groupBy(*BRIDGE_COLUMNS)
        .agg(F.sum(copies).alias("rows"), F.sum(copies * copies).alias("pairs"))
        .groupBy("genre_id")
        .agg(
            F.sum("rows").alias("genre_rows"),
            F.sum("pairs").alias("joined_rows"),
            F.count("*").alias("bridge_rows"),
        )
    )


def sorted_listing(silver_df: DataFrame, descending: bool = False) -> DataFrame:
    """Add a `list_position` row number ordered by movie id. Null ids sort first, or last if descending."""
    sort_order = (
        F.desc_nulls_last("movie_id") if descending else F.asc_nulls_first("movie_id")
    )
    return with_row_number(silver_df, [sort_order, "document_key"], "list_position")


@query
def movie_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected control totals for a load of the new bronze rows.

    The counts must reconcile, and a sudden change in any of them indicates a bad delivery.
    """
    return load_counts(read_movie_bronze(spark, data_dir))


@query
def movie_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new rows by combination of missing fields, to explain the gap between total and complete rows."""
    return missing_fields(read_movie_bronze(spark, data_dir))


@query
def movie_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's bronze rows into clean, quarantined, undetermined and duplicate rows.

    This explains why silver has fewer rows than bronze for each day.
    """
    return reconcile_layers(read_movie_bronze(spark, data_dir))


@query
def bronze_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose statuses indicate an interrupted run or a manual edit.

    Loads rely on the status, so an incorrect one causes a document to be skipped or repaired unnecessarily.
    """
    return audit_statuses(read_movie_bronze(spark, data_dir))


@query
def bridge_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fan-out per genre that joining genre rows to whole documents would cause.

    A document with k copies gives k * k rows per entry, which is why the bridge table is built without that join.
    """
    return join_fan_out(read_movie_bronze(spark, data_dir))


@query
def silver_sorted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new documents' budget rows by ascending movie id and their language rows by descending movie id.

    Rows are numbered so that a listing of any size can be paginated.
    """

    def get_listing_columns(listing_name: str) -> list[Column | str]:
        return [
            F.lit(listing_name).alias("listing"),
            "list_position",
            "movie_id",
            "movie_title",
        ]

    new_df = filter_by_status(read_movie_bronze(spark, data_dir), NEW)
    documents_df = new_df.select(
        movie_id(), movie_title(), int_budget().alias("budget"), "document_key"
    ).distinct()
    with cached(documents_df, eager=True) as cached_df:
        budgets_df, languages_df = run_in_parallel(
            spark,
            lambda: sorted_listing(cached_df.filter(F.isnotnull("budget"))),
            lambda: sorted_listing(cached_df, descending=True),
        )
    return budgets_df.select(*get_listing_columns("budget")).unionByName(
        languages_df.select(*get_listing_columns("language"))
    )
