"""Full refresh of all movie tables from the landing folder, and incremental load from new bronze rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen import layout
from silverscreen.operators.lineage import NEW, filter_by_status
from silverscreen.plans.genres.bridge import build_bridge, extend_genres, load_genres
from silverscreen.plans.movies.budget import load_budgets
from silverscreen.plans.movies.ingest import LANDING_SOURCE, ingest_files, ingest_lines
from silverscreen.plans.movies.language import load_languages
from silverscreen.plans.movies.silver import (
    extend_silver,
    load_silver,
    write_back_status,
)
from silverscreen.registry import query
from silverscreen.session import run_in_parallel
from silverscreen.sources.inputs import input_path, read_for_parsing
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.tables import TableSpec

# Tables that an incremental load appends to.
GROWING_TABLES = {
    "bronze": layout.MOVIE_BRONZE,
    "movie_silver": layout.MOVIE_SILVER,
    "budget_silver": layout.BUDGET_SILVER,
    "budget_quarantine": layout.BUDGET_QUARANTINE,
    "language_silver": layout.LANGUAGE_SILVER,
    "genre_silver": layout.GENRE_SILVER,
    "movie_genre": layout.MOVIE_GENRE,
}
REFRESHED_TABLES = GROWING_TABLES | {"corrupt_files": layout.CORRUPT_FILES}


def full_refresh(
    lake: Lakehouse, landing_path: str, datasource: str = LANDING_SOURCE
) -> DataFrame:
    """Overwrite and register all eight tables under the lakehouse root, and return their row counts."""
    # This is a snapshot as of ingestion, so the movie load's status updates don't hide rows from the other loads.
    bronze = ingest_files(lake, landing_path, datasource)

    def rebuild_genres() -> None:
        load_genres(lake, bronze)
        build_bridge(lake)

    run_in_parallel(
        lake.spark,
        lambda: load_silver(lake, replace=True),
        lambda: load_budgets(lake, bronze, replace=True),
        lambda: load_languages(lake, bronze, replace=True),
        rebuild_genres,
    )
    return get_row_counts(lake, REFRESHED_TABLES)


def load_new_rows(lake: Lakehouse, load_run: int) -> None:
    """Incrementally load new bronze rows into the movie, budget, language and genre tables, keeping existing rows.

    Only ingest date partitions with new rows are loaded. Statuses are updated last and each table appends only
    missing rows, so the load can be rerun to resume after a failure.
    """
    bronze = lake[layout.MOVIE_BRONZE]
    new_rows = filter_by_status(
        bronze.read_files(
            bronze.partitions_of(filter_by_status(bronze.read_files(), NEW))
        ),
        NEW,
    )
    append_to_tables(lake, new_rows, load_run)
    write_back_status(lake)


def append_to_tables(lake: Lakehouse, new_rows: DataFrame, load_run: int) -> None:
    """Append new bronze rows to the movie, budget, language and genre tables without modifying bronze."""
    run_in_parallel(
        lake.spark,
        lambda: extend_silver(lake, new_rows),
        lambda: load_budgets(lake, new_rows, load_run),
        lambda: load_languages(lake, new_rows, load_run),
        lambda: extend_genres(lake, new_rows),
    )


def get_row_counts(lake: Lakehouse, tables: Mapping[str, TableSpec]) -> DataFrame:
    """Return the `table_name` and current `row_count` of each table."""
    row_counts = [
        lake[spec]
        .read_files()
        .select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, spec in tables.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)


@query
def movie_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and all movie, budget, language and genre tables from the landing files, and return row counts.

    All tables are built from a single ingestion, so they are consistent with each other.
    """
    return full_refresh(Lakehouse.scratch(spark), input_path(data_dir, "movie_files"))


@query
def movie_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the update feed after a full refresh, and return each table's row count before and after.

    This is the daily incremental run: it appends new rows and preserves previously loaded data.
    """
    lake = Lakehouse.scratch(spark)
    counts_before = full_refresh(lake, input_path(data_dir, "movie_files")).toDF(
        "table_name", "rows_before"
    )
    ingest_lines(lake, read_for_parsing(spark, data_dir, "movie_lines"))
    load_new_rows(lake, load_run=2)
    return counts_before.join(
        get_row_counts(lake, GROWING_TABLES).toDF("table_name", "rows_after"),
        "table_name",
    )
