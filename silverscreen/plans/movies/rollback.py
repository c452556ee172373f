"""Roll back a feed, leaving every table as if the feed had never been ingested."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen import layout
from silverscreen.operators.joins import semi_join_null_safe
from silverscreen.operators.lineage import NEW
from silverscreen.operators.merge import delete_rows
from silverscreen.plans.genres.bridge import BRIDGE_COLUMNS, genre_rows
from silverscreen.plans.movies.ingest import scratch_with_bronze
from silverscreen.plans.movies.refresh import append_to_tables
from silverscreen.registry import query
from silverscreen.session import run_in_parallel
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.tables import TableSpec
from silverscreen.staging import written

FAULTY_FEED = "feed-01.example"
# Tables with one row per distinct document.
DOCUMENT_TABLES = (
    layout.MOVIE_SILVER,
    layout.BUDGET_SILVER,
    layout.BUDGET_QUARANTINE,
    layout.LANGUAGE_SILVER,
)


def roll_back_feed(lake: Lakehouse, datasource: str) -> DataFrame:
    """Delete a feed's bronze rows and any downstream rows that came only from that feed.

    Bronze determines which rows to delete and is modified last, so an interrupted rollback is safe to rerun. Returns
    the rows deleted from the downstream tables, with their `table_name`.
    """
    bronze = lake[layout.MOVIE_BRONZE].read_files()
    is_from_feed = F.col("datasource").eqNullSafe(datasource)

    def find_exclusive_keys(df: DataFrame, *columns: str) -> DataFrame:
        feed_keys = df.filter(is_from_feed).select(*columns).distinct()
        # Semi-join on the first column, which is narrow, to keep unrelated historical rows out of the shuffle.
        other_feed_rows = semi_join_null_safe(
            df.filter(~is_from_feed), feed_keys.select(columns[0])
        )
        return written(feed_keys.subtract(other_feed_rows.select(*columns).distinct()))

    def delete_by_keys(spec: TableSpec, keys: DataFrame) -> DataFrame:
        to_delete = semi_join_null_safe(lake[spec].read_files(), keys)
        delete_rows(
            lake[spec], to_delete, lambda df: semi_join_null_safe(df, keys, "anti")
        )
        return _deletion_report_rows(spec, to_delete)

    def delete_bridge_rows(pairs: DataFrame) -> DataFrame:
        table = lake[layout.MOVIE_GENRE]
        movie_ids = pairs.select("movie_id")
        candidates = semi_join_null_safe(table.read_files(), movie_ids)
        to_delete = candidates.intersect(pairs)
        delete_rows(
            table,
            to_delete,
            lambda df: semi_join_null_safe(df, movie_ids, "anti").union(
                candidates.subtract(pairs)
            ),
        )
        return _deletion_report_rows(layout.MOVIE_GENRE, to_delete)

    def delete_feed_rows(spec: TableSpec) -> DataFrame:
        to_delete = lake[spec].read_files().filter(is_from_feed)
        delete_rows(lake[spec], to_delete, lambda df: df.filter(~is_from_feed))
        return to_delete

    document_keys = find_exclusive_keys(bronze, "document_key")
    deletion_reports = run_in_parallel(
        lake.spark,
        *(partial(delete_by_keys, spec, document_keys) for spec in DOCUMENT_TABLES),
        lambda: _deletion_report_rows(
            layout.GENRE_SILVER, delete_feed_rows(layout.GENRE_SILVER)
        ),
        lambda: delete_bridge_rows(
            find_exclusive_keys(genre_rows(bronze), *BRIDGE_COLUMNS)
        ),
    )
    delete_feed_rows(layout.MOVIE_BRONZE)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), deletion_reports
    )


@query
def movie_feed_rollback(
    spark: SparkSession, data_dir: str, datasource: str = FAULTY_FEED
) -> DataFrame:
    """Build the movie tables from a copy of bronze, roll back one feed, and return the deleted rows.

    Data from the faulty feed is removed, but movies that other feeds also delivered are retained.
    """
    lake = scratch_with_bronze(spark, data_dir)
    append_to_tables(
        lake,
        lake[layout.MOVIE_BRONZE].read_files().withColumn("status", F.lit(NEW)),
        load_run=1,
    )
    return roll_back_feed(lake, datasource)


def _deletion_report_rows(spec: TableSpec, deleted_rows: DataFrame) -> DataFrame:
    renamed = deleted_rows.withColumnRenamed("title", "movie_title")
    return renamed.select(
        F.lit(spec.name).alias("table_name"),
        *(c for c in BRIDGE_COLUMNS if c in renamed.columns),
    )
