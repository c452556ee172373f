"""Budget silver: one row per distinct document with a budget, clamped to the minimum budget."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.movies import (
    budget_is_valid,
    int_budget,
    movie_id,
    movie_title,
    clamp_to_min_budget,
)
from silverscreen.layout import BUDGET_QUARANTINE, BUDGET_SILVER
from silverscreen.operators.appends import write_documents
from silverscreen.operators.dedup import count_copies, dedup_counts
from silverscreen.operators.lineage import NEW, filter_by_status
from silverscreen.operators.quality import log_metrics, split, validation_counts
from silverscreen.plans.movies.ingest import ingest_files
from silverscreen.registry import query
from silverscreen.sources.inputs import input_path, read_movie_bronze
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.staging import cached

# Default ingest time cutoff for the first batch of the rerun query.
FIRST_DELIVERY_END = datetime(2024, 2, 12, tzinfo=UTC)


def load_budgets(
    lake: Lakehouse, bronze: DataFrame, load_run: int = 1, replace: bool = False
) -> dict:
    """Append new documents to budget silver, or overwrite it if `replace` is set. Return the load metrics.

    Budgets below the minimum are written unchanged to `budget_quarantine` and clamped in silver. Each table receives
    only the documents it is missing, tagged with `load_run`, so rerunning or resuming a load is idempotent.
    """
    is_valid = F.col("valid")
    with cached(_distinct_budgets(bronze, load_run)) as budgets:
        metrics = write_documents(
            lake[BUDGET_SILVER],
            budgets,
            only=is_valid.isNotNull(),
            counts=_control_counts(),
            replace=replace,
        )
        write_documents(
            lake[BUDGET_QUARANTINE],
            _with_raw_budget(split(budgets, is_valid).quarantined),
            replace=replace,
        )
    return log_metrics("budget silver", metrics)


def quarantine_budgets(lake: Lakehouse, bronze: DataFrame, load_run: int = 1) -> dict:
    """Load only `budget_quarantine`, in the same way as `load_budgets`. Return the load metrics."""
    budgets = _with_raw_budget(_distinct_budgets(bronze, load_run))
    metrics = write_documents(
        lake[BUDGET_QUARANTINE], budgets, only=~F.col("valid"), counts=_control_counts()
    )
    return log_metrics("budget quarantine", metrics)


@query
def budget_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the budget job on the landing files and return budget silver, with both clean and repaired rows.

    Budgets below one million are treated as invalid: they are quarantined and loaded as one million.
    """
    lake = Lakehouse.scratch(spark)
    load_budgets(lake, ingest_files(lake, input_path(data_dir, "movie_files")))
    return lake[BUDGET_SILVER].read().select("movie_id", "movie_title", "budget")


@query
def budget_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new documents in the existing bronze table whose budget is below the minimum, with the raw budget.

    Silver stores only the clamped value, so this table preserves the original amount.
    """
    lake = Lakehouse.scratch(spark)
    quarantine_budgets(lake, read_movie_bronze(spark, data_dir))
    return lake[BUDGET_QUARANTINE].read().select("movie_id", "movie_title", "budget")


@query
def budget_silver_rerun(
    spark: SparkSession, data_dir: str, first_end: datetime = FIRST_DELIVERY_END
) -> DataFrame:
    """Load the rows ingested before `first_end`, then all rows twice, and report which run added each document.

    Overlapping batches and job retries must not create duplicate budgets.
    """
    lake = Lakehouse.scratch(spark)
    bronze = read_movie_bronze(spark, data_dir)
    for load_run, batch in enumerate(
        [bronze.filter(F.col("ingesttime") < first_end), bronze, bronze], start=1
    ):
        load_budgets(lake, batch, load_run)
    return lake[BUDGET_SILVER].read().drop("document_key")


def _distinct_budgets(bronze: DataFrame, load_run: int) -> DataFrame:
    """Deduplicate the new documents, keeping the original budget in `delivered` and the clamped one in `budget`."""
    typed = filter_by_status(bronze, NEW).select(
        movie_id(),
        movie_title(),
        int_budget().alias("delivered"),
        "document_key",
        budget_is_valid().alias("valid"),
    )
    return count_copies(typed).withColumns(
        {
            "budget": clamp_to_min_budget(F.col("delivered")),
            "repaired": ~F.col("valid"),
            "load_run": F.lit(load_run),
        }
    )


def _with_raw_budget(budgets: DataFrame) -> DataFrame:
    return budgets.withColumn("budget", F.col("delivered"))


def _control_counts() -> list[Column]:
    return [*dedup_counts(), *validation_counts(F.col("valid"))]
