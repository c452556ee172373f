"""Recover complete documents from truncated or corrupt landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.movies import FILE_KEY
from silverscreen.functions.salvage import recover_valid_prefix
from silverscreen.layout import CORRUPT_FILES, MOVIE_BRONZE
from silverscreen.operators.columns import with_column_evaluated_once
from silverscreen.operators.documents import (
    DELIVERY_FILE_MARKER,
    parse_deliveries,
    find_corrupt_files,
)
from silverscreen.operators.joins import semi_join_null_safe
from silverscreen.operators.lineage import with_ingest_metadata
from silverscreen.plans.movies.ingest import LANDING_SOURCE
from silverscreen.registry import query
from silverscreen.sources.inputs import input_path
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.landing import read_landing
from silverscreen.sources.tables import Table
from silverscreen.staging import cached


def recover_documents(corrupt_files: DataFrame) -> DataFrame:
    """Return each file's complete array elements up to the first corruption, numbered as in a normal ingestion."""
    recovered = with_column_evaluated_once(
        corrupt_files, "mended", recover_valid_prefix(F.col("content"), FILE_KEY)
    )
    return parse_deliveries(recovered.withColumn("content", F.col("mended"))).filter(
        F.isnotnull("movies")
    )


def recover_corrupt_files(
    lake: Lakehouse, landing_path: str, datasource: str = LANDING_SOURCE
) -> None:
    """Store unparseable landing files in `corrupt_files`, and append their recoverable documents to bronze.

    Documents are keyed by file name and record number, so reruns are idempotent.
    """
    with cached(
        find_corrupt_files(read_landing(lake.spark, landing_path, DELIVERY_FILE_MARKER))
    ) as corrupt_files:

        def append_missing_rows(
            table: Table, df: DataFrame, join_keys: list[str]
        ) -> None:
            existing = semi_join_null_safe(
                table.read_files(), corrupt_files.select("file_name")
            )
            table.append(df.join(existing, join_keys, "anti"), regroup=False)

        append_missing_rows(lake[CORRUPT_FILES], corrupt_files, ["file_name"])
        append_missing_rows(
            lake[MOVIE_BRONZE],
            with_ingest_metadata(recover_documents(corrupt_files), datasource),
            ["file_name", "record_no"],
        )


@query
def landing_file_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete documents from corrupt landing files into bronze, and return them.

    Without recovery, an upload truncated near its end would lose every document in the file.
    """
    lake = Lakehouse.scratch(spark)
    recover_corrupt_files(lake, input_path(data_dir, "movie_files"))
    element_no = F.col("record_no").cast("int").alias("element_no")
    genre_count = F.array_size("movies.genres").alias("genre_count")
    return (
        lake[MOVIE_BRONZE]
        .read()
        .select("file_name", element_no, "movies.*", genre_count)
        .drop("overview", "genres")
    )
