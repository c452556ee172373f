"""Language silver: the original language of every distinct document, unchanged from the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.movies import movie_id, movie_title
from silverscreen.layout import LANGUAGE_SILVER
from silverscreen.operators.appends import write_documents
from silverscreen.operators.dedup import count_copies, dedup_counts
from silverscreen.operators.documents import DELIVERY_FILE_MARKER, parse_deliveries
from silverscreen.operators.quality import log_metrics
from silverscreen.plans.movies.ingest import ingest_files
from silverscreen.registry import query
from silverscreen.sources.inputs import input_path, read_movie_bronze
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.landing import read_landing

_LISTED = ("movie_id", "movie_title", "originallanguage")


def load_languages(
    lake: Lakehouse, documents: DataFrame, load_run: int = 1, replace: bool = False
) -> dict:
    """Append missing documents to language silver, tagged with `load_run`, or `replace` it. Return the load metrics."""
    typed = documents.select(
        movie_id(), movie_title(), "movies.originallanguage", "document_key"
    )
    languages = count_copies(typed).withColumn("load_run", F.lit(load_run))
    metrics = write_documents(
        lake[LANGUAGE_SILVER], languages, counts=dedup_counts(), replace=replace
    )
    return log_metrics("language silver", metrics)


@query
def language_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the language job on the landing files and return language silver.

    The table has one row per distinct document with its raw language code, for queries that need only the language.
    """
    lake = Lakehouse.scratch(spark)
    load_languages(lake, ingest_files(lake, input_path(data_dir, "movie_files")))
    return lake[LANGUAGE_SILVER].read().select(*_LISTED)


@query
def language_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load language silver from the existing bronze table, append the landing files, and return the appended rows.

    Duplicate documents are skipped, even if their JSON formatting differs.
    """
    lake = Lakehouse.scratch(spark)
    load_languages(lake, read_movie_bronze(spark, data_dir), load_run=1)
    landing = read_landing(
        spark, input_path(data_dir, "movie_files"), DELIVERY_FILE_MARKER
    )
    load_languages(lake, parse_deliveries(landing), load_run=2)
    return lake[LANGUAGE_SILVER].read().filter(F.col("load_run") == 2).select(*_LISTED)
