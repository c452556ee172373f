"""The movie catalogue: each movie's current document and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.layout import MOVIE_CURRENT
from silverscreen.operators.dedup import get_latest_records
from silverscreen.operators.documents import (
    parse_catalogue_updates,
    get_current_documents,
)
from silverscreen.operators.joins import semi_join_null_safe
from silverscreen.operators.ordering import (
    RANGE_BUCKET,
    bucket_by_range,
    with_neighbours,
)
from silverscreen.registry import query
from silverscreen.sources.inputs import read_for_parsing, read_movie_bronze
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.staging import cached, written

SUMMARY_FIELDS = (
    "movies.title",
    "movies.budget",
    "movies.revenue",
    "movies.runtime",
    "movies.price",
)


def seed_catalogue(lake: Lakehouse, bronze: DataFrame) -> None:
    """Overwrite `movie_current` with each movie's current bronze document, using its ingest time as `as_of`."""
    snapshot = get_current_documents(bronze).withColumns(
        {"as_of": F.col("ingesttime"), "outcome": F.lit("untouched")}
    )
    lake[MOVIE_CURRENT].overwrite(snapshot)


def upsert_movies(lake: Lakehouse, lines: DataFrame) -> None:
    """Upsert each movie's latest feed line into `movie_current`, unless the stored document is at least as recent.

    `outcome` records the result of a row's last update: inserted, updated, or stale for a late-arriving update. Only
    movies with an update are joined; all other rows are copied unchanged.
    """
    table = lake[MOVIE_CURRENT]
    latest_updates = get_latest_records(
        parse_catalogue_updates(lines).drop("document_key"),
        ["id"],
        ["sent_at", "line_id"],
    )
    with cached(
        latest_updates.select("id", "sent_at", F.col("movies").alias("update"))
    ) as updates:
        matched, unmatched = (
            semi_join_null_safe(table.read_files(), updates.select("id"), how)
            for how in ("semi", "anti")
        )
        table.overwrite(
            unmatched.unionByName(
                _merge_latest(matched, updates).select(*unmatched.columns)
            )
        )


def build_version_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing each movie's consecutive identical documents into one version.

    Each version is valid until the next starts. A movie's lines can span many range buckets, so a skewed movie id
    is spread across many tasks.
    """
    order_by = ["sent_at", "line_id"]
    updates = parse_catalogue_updates(lines).select(
        "id", *order_by, "document_key", F.struct(*SUMMARY_FIELDS).alias("fields")
    )
    # Cache the input because range bucketing reads it twice, first to sample it.
    with cached(updates):
        bucketed = bucket_by_range(updates, ["id", *order_by])
    sequenced = with_neighbours(bucketed, "id", order_by, F.col("document_key"))
    version_starts = sequenced.filter(
        ~F.col("document_key").eqNullSafe(F.col("previous"))
    ).select(
        "id",
        RANGE_BUCKET,
        "sent_at",
        "fields",
        F.col("position").alias("line_no"),
        F.col("group_size").alias("lines"),
    )
    versions = with_neighbours(
        written(version_starts), "id", ["line_no"], F.struct("line_no", "sent_at")
    )
    return versions.select(
        "id",
        F.col("position").alias("version_no"),
        "fields.*",
        (F.coalesce("following.line_no", F.col("lines") + 1) - F.col("line_no")).alias(
            "deliveries"
        ),
        F.col("sent_at").alias("valid_from"),
        F.col("following.sent_at").alias("valid_to"),
    )


@query
def movie_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current catalogue from bronze, upsert the update feed, and return each movie with its outcome.

    Updates arrive out of order, and a stale update must not overwrite a newer document.
    """
    lake = Lakehouse.scratch(spark)
    seed_catalogue(lake, read_movie_bronze(spark, data_dir))
    upsert_movies(lake, read_for_parsing(spark, data_dir, "movie_lines"))
    return lake[MOVIE_CURRENT].read().select("id", *SUMMARY_FIELDS, "as_of", "outcome")


@query
def movie_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each movie in the update feed, with their validity periods.

    This supports point-in-time queries on the catalogue.
    """
    return build_version_history(read_for_parsing(spark, data_dir, "movie_lines"))


def _merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    is_new = F.col("as_of").isNull()
    is_newer = F.col("sent_at") > F.col("as_of")
    outcome = (
        F.when(is_new, "inserted").when(is_newer, "updated").when(~is_newer, "stale")
    )
    return existing.join(updates, "id", "full").withColumns(
        {
            "movies": F.when(is_new | is_newer, F.col("update")).otherwise(
                F.col("movies")
            ),
            "as_of": F.greatest("as_of", "sent_at"),
            "outcome": outcome.otherwise(F.col("outcome")),
        }
    )
