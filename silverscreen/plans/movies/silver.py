"""Load movie silver from bronze: typed columns, one row per distinct document, and no negative runtimes.

A load has three idempotent steps: write the clean documents, update the bronze statuses, and repair and append
the quarantined documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import to_int
from silverscreen.functions.movies import (
    int_budget,
    int_runtime,
    movie_id,
    repaired_runtime,
    runtime_is_valid,
    runtime_rule,
)
from silverscreen.layout import MOVIE_BRONZE, MOVIE_SILVER, MOVIE_VALIDATION
from silverscreen.operators.appends import write_documents
from silverscreen.operators.dedup import count_copies, dedup_counts
from silverscreen.operators.lineage import NEW, QUARANTINED, REPAIRED, filter_by_status
from silverscreen.operators.merge import update_matched
from silverscreen.operators.quality import (
    CLEAN,
    complete_rows,
    log_metrics,
    verdict,
    validation_counts,
)
from silverscreen.operators.statuses import merge_load_statuses
from silverscreen.plans.movies.ingest import ingest_files, scratch_with_bronze
from silverscreen.registry import query
from silverscreen.sources.inputs import input_path, read_movie_bronze
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.tables import TableSpec

SILVER_COLUMNS = (
    "movie_id",
    "title",
    "overview",
    "budget",
    "revenue",
    "runtime",
    "price",
)


def to_silver_schema(bronze: DataFrame, repair: bool = False) -> DataFrame:
    """Map bronze rows to the silver schema, with `valid` from the runtime rule. `repair` uses the absolute runtime."""
    return bronze.select(
        movie_id(),
        "movies.title",
        "movies.overview",
        int_budget().alias("budget"),
        to_int(F.col("movies.revenue")).alias("revenue"),
        (repaired_runtime() if repair else int_runtime()).alias("runtime"),
        F.col("movies.price").cast("float").alias("price"),
        "document_key",
        runtime_is_valid().alias("valid"),
        *(["extras"] if "extras" in bronze.columns else []),
    )


def load_clean(
    lake: Lakehouse,
    bronze: DataFrame,
    replace: bool = True,
    silver: TableSpec = MOVIE_SILVER,
) -> dict:
    """Overwrite silver with new documents with a valid runtime, or append the missing ones. Returns control counts."""
    if replace:
        lake[silver].begin_replacement()
    movies = _deduplicate_documents(
        to_silver_schema(filter_by_status(bronze, NEW))
    ).withColumn("repaired", F.lit(False))
    metrics = write_documents(
        lake[silver],
        movies,
        only=F.col("valid"),
        counts=_control_counts(movies),
        replace=replace,
    )
    return log_metrics("movie silver", metrics)


def write_back_status(lake: Lakehouse, bronze: TableSpec = MOVIE_BRONZE) -> None:
    """Mark every bronze copy of a new document as loaded or quarantined. It stays new if the rule evaluates to null."""
    merge_load_statuses(
        lake[bronze],
        key=F.col("document_key"),
        subject=int_runtime(),
        rule=runtime_rule,
    )


def load_repaired(
    lake: Lakehouse, bronze: DataFrame, silver: TableSpec = MOVIE_SILVER
) -> dict:
    """Repair the runtimes of quarantined documents and append those missing from silver. Bronze is not modified."""
    repaired = _deduplicate_documents(
        to_silver_schema(filter_by_status(bronze, QUARANTINED), repair=True)
    )
    return log_metrics(
        "runtime repair",
        write_documents(lake[silver], repaired.withColumn("repaired", F.lit(True))),
    )


def extend_silver(lake: Lakehouse, bronze: DataFrame) -> dict:
    """Append new documents missing from silver, both clean and repaired, in one write. Needs no older bronze rows."""
    is_valid = F.col("valid")
    movies = _deduplicate_documents(
        to_silver_schema(filter_by_status(bronze, NEW), repair=True)
    ).withColumn("repaired", ~is_valid)
    metrics = write_documents(
        lake[MOVIE_SILVER],
        movies,
        only=is_valid.isNotNull(),
        counts=_control_counts(movies),
    )
    return log_metrics("movie silver", metrics)


def mark_repaired(lake: Lakehouse) -> None:
    """Mark quarantined bronze rows as repaired if their repaired version is in silver, so later loads skip them."""
    status_updates = (
        lake[MOVIE_SILVER]
        .read_files()
        .filter("repaired")
        .select("document_key", F.lit(REPAIRED).alias("status"))
    )
    update_matched(
        lake[MOVIE_BRONZE],
        status_updates,
        ["document_key"],
        only=F.col("status") == QUARANTINED,
    )


def load_silver(
    lake: Lakehouse,
    replace: bool = True,
    bronze: TableSpec = MOVIE_BRONZE,
    silver: TableSpec = MOVIE_SILVER,
) -> dict:
    """Run all three load steps on an entire bronze table, and return the control counts of the first step."""
    counts = load_clean(lake, lake[bronze].read_files(), replace, silver)
    write_back_status(lake, bronze)
    load_repaired(lake, lake[bronze].read_files(), silver)
    return counts


def resume_silver(lake: Lakehouse) -> None:
    """Resume an interrupted overwrite of silver from any step, including rows ingested since the interruption.

    The silver table tracks whether the initial overwrite was committed. If so, this only appends, because
    overwriting again from the remaining new rows would drop the rows already loaded.
    """
    load_silver(lake, replace=lake[MOVIE_SILVER].awaits_replacement)


def validate_runtimes(lake: Lakehouse, bronze: DataFrame) -> None:
    """Write validation results for new documents, partitioned by verdict. Non-clean rows keep the full document."""
    validation_result = verdict(runtime_is_valid())
    validated = filter_by_status(bronze, NEW).select(
        movie_id(),
        "movies.title",
        F.col("movies.runtime").alias("raw_runtime"),
        "document_key",
        F.when(validation_result != CLEAN, F.col("movies")).alias("movies"),
        validation_result.alias("verdict"),
    )
    lake[MOVIE_VALIDATION].overwrite(count_copies(validated), regroup=False)


@query
def movie_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline from the landing files through bronze and quarantine, and return movie silver.

    Analysts get deduplicated documents with typed columns and no negative runtimes.
    """
    lake = Lakehouse.scratch(spark)
    ingest_files(lake, input_path(data_dir, "movie_files"))
    load_silver(lake)
    return lake[MOVIE_SILVER].read_files().select(*SILVER_COLUMNS)


@query
def movie_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new, clean documents from the existing bronze table and return movie silver.

    This runs only the first step of the main pipeline, which loads documents with a non-negative runtime.
    """
    lake = Lakehouse.scratch(spark)
    load_clean(lake, read_movie_bronze(spark, data_dir))
    return lake[MOVIE_SILVER].read().select(*SILVER_COLUMNS)


@query
def movie_runtime_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new documents for which the runtime rule is false or null, with their number of copies.

    The full documents are stored to help investigate why they were excluded from silver.
    """
    lake = Lakehouse.scratch(spark)
    validate_runtimes(lake, read_movie_bronze(spark, data_dir))
    rejected = lake[MOVIE_VALIDATION].read().filter(F.col("verdict") != CLEAN)
    return rejected.select("movie_id", "title", "raw_runtime", "verdict", "copies")


@query
def movie_status_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write load statuses back to a copy of bronze, and return every row with its resulting status.

    The status determines which rows the next load can skip and which rows the repair step must process.
    """
    lake = scratch_with_bronze(spark, data_dir)
    write_back_status(lake)
    bronze = lake[MOVIE_BRONZE].read()
    return bronze.select(
        "datasource",
        "ingesttime",
        "movies.id",
        "movies.title",
        "movies.runtime",
        "status",
    )


@query
def movie_runtime_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined documents from the existing bronze table and return the resulting silver rows.

    A negative runtime is treated as a sign error, so the movie is loaded with the absolute value rather than dropped.
    """
    lake = Lakehouse.scratch(spark)
    load_repaired(lake, read_movie_bronze(spark, data_dir))
    return lake[MOVIE_SILVER].read().select(*SILVER_COLUMNS)


@query
def movie_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load before its repair step, resume from persisted state, and return silver with each row's origin.

    Restarting from the beginning would overwrite silver from the remaining new rows and lose the clean ones.
    """
    interrupted_lake = scratch_with_bronze(spark, data_dir)
    load_clean(interrupted_lake, interrupted_lake[MOVIE_BRONZE].read_files())
    write_back_status(interrupted_lake)

    lake = interrupted_lake.reopen()
    resume_silver(lake)
    origin = F.when(F.col("repaired"), "repaired").otherwise("clean").alias("origin")
    return lake[MOVIE_SILVER].read().select("movie_id", "title", "runtime", origin)


def _deduplicate_documents(movies: DataFrame) -> DataFrame:
    """Deduplicate documents and count their `copies`. Equal `extras` may be serialized differently; any one is kept."""
    extras = [F.first("extras").alias("extras")] if "extras" in movies.columns else []
    return movies.groupBy(movies.drop("extras").columns).agg(
        F.count("*").alias("copies"), *extras
    )


def _control_counts(movies: DataFrame) -> list[Column]:
    return [
        *dedup_counts(),
        complete_rows(movies, SILVER_COLUMNS),
        *validation_counts(F.col("valid")),
    ]
