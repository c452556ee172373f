"""Raw to bronze: ingest every document with lineage metadata, and quarantine malformed input."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.layout import CORRUPT_FILES, MOVIE_BRONZE, REJECTED_LINES
from silverscreen.operators.documents import (
    DELIVERY_FILE_MARKER,
    parse_valid_lines,
    parse_deliveries,
    rejected_lines,
    find_corrupt_files,
)
from silverscreen.operators.lineage import with_ingest_metadata
from silverscreen.registry import query
from silverscreen.session import run_in_parallel
from silverscreen.sources.inputs import (
    copy_input,
    input_path,
    read_for_parsing,
    read_movie_bronze,
)
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.landing import read_landing

LANDING_SOURCE = "landing.example"
FEED_SOURCE = "updates.example"


def ingest_files(
    lake: Lakehouse,
    landing_path: str,
    datasource: str = LANDING_SOURCE,
    ingest_time: datetime | None = None,
) -> DataFrame:
    """Overwrite bronze with the landing folder's documents and return it. Unreadable files go to `corrupt_files`."""
    landing = read_landing(lake.spark, landing_path, DELIVERY_FILE_MARKER)
    bronze_rows = with_ingest_metadata(
        parse_deliveries(landing), datasource, ingest_time
    )
    run_in_parallel(
        lake.spark,
        lambda: lake[MOVIE_BRONZE].overwrite(bronze_rows, regroup=False),
        lambda: lake[CORRUPT_FILES].overwrite(find_corrupt_files(landing)),
    )
    return lake[MOVIE_BRONZE].read_files()


def ingest_lines(
    lake: Lakehouse,
    lines: DataFrame,
    datasource: str = FEED_SOURCE,
    ingest_time: datetime | None = None,
) -> None:
    """Append parsed feed lines to bronze. Lines without a document go to `rejected_lines` with their raw text."""
    file_name = (
        F.col("file_name")
        if "file_name" in lines.columns
        else F.lit(None).cast("string")
    )
    lineage_columns = {"file_name": file_name, "record_no": F.col("line_id")}
    bronze_rows = with_ingest_metadata(
        parse_valid_lines(lines).withColumns(lineage_columns), datasource, ingest_time
    )
    run_in_parallel(
        lake.spark,
        lambda: lake[MOVIE_BRONZE].append(bronze_rows, regroup=False),
        lambda: lake[REJECTED_LINES].append(rejected_lines(lines)),
    )


def scratch_with_bronze(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse with a copy of the existing bronze table, for jobs that update statuses."""
    lake = Lakehouse.scratch(spark)
    copy_input(
        lake[MOVIE_BRONZE],
        read_movie_bronze(spark, data_dir),
        input_path(data_dir, "movie_bronze"),
    )
    return lake


@query
def movie_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files and return bronze: one row per source element, including duplicates and nulls.

    Bronze keeps the nine known fields unconverted, so that every silver table can be rebuilt from it.
    """
    lake = Lakehouse.scratch(spark)
    ingest_files(lake, input_path(data_dir, "movie_files"))
    bronze = lake[MOVIE_BRONZE].read()
    return bronze.select(
        "datasource", "ingesttime", "status", "movies.*", _genre_count()
    ).drop("genres")


@query
def movie_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the update feed and return each line's validation result, with its document if accepted.

    Malformed lines are quarantined with their raw text and do not block other lines.
    """
    lake = Lakehouse.scratch(spark)
    ingest_lines(lake, read_for_parsing(spark, data_dir, "movie_lines"))
    line_id = F.col("record_no").alias("line_id")
    verdict = F.lit("accepted").alias("verdict")
    accepted = (
        lake[MOVIE_BRONZE]
        .read()
        .select(line_id, verdict, "movies.*", _genre_count())
        .drop("overview", "genres")
    )
    return accepted.unionByName(
        lake[REJECTED_LINES].read().select("line_id", "verdict"),
        allowMissingColumns=True,
    )


def _genre_count() -> Column:
    return F.array_size("movies.genres").alias("genre_count")
