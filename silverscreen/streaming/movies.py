"""Streaming loads for the movie catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverscreen.functions.movies import runtime_is_valid
from silverscreen.layout import MOVIE_BRONZE
from silverscreen.operators.dedup import get_latest_records
from silverscreen.operators.documents import (
    parse_valid_lines,
    migrate_legacy_bronze,
    parse_catalogue_updates,
    parse_deliveries,
    find_corrupt_files,
)
from silverscreen.operators.lineage import NEW, filter_by_status, with_ingest_metadata
from silverscreen.operators.quality import CLEAN, verdict
from silverscreen.plans.genres.bridge import BRIDGE_COLUMNS, genre_rows
from silverscreen.plans.movies.catalogue import SUMMARY_FIELDS
from silverscreen.plans.movies.ingest import LANDING_SOURCE
from silverscreen.plans.movies.silver import to_silver_schema
from silverscreen.registry import query
from silverscreen.sources.catalog import register_view
from silverscreen.sources.inputs import FILE_STREAM_OPTIONS
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.landing import skipped_by_stream
from silverscreen.staging import cached
from silverscreen.streaming import tables
from silverscreen.streaming.repeats import deduplicate_rows, deduplicate_by_key
from silverscreen.streaming.runner import AVAILABLE_NOW, Pace, run_once, start_stream
from silverscreen.streaming.tables import BatchAppender


def start_file_ingest(
    lake: Lakehouse,
    landing: DataFrame,
    datasource: str = LANDING_SOURCE,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the documents from each landing file to bronze, once per file name, and quarantine corrupt files."""
    bronze_sink = BatchAppender(lake[tables.FILE_BRONZE], ["file_name", "record_no"])
    corrupt_sink = BatchAppender(lake[tables.CORRUPT_FILES], ["file_name"])

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        bronze_sink.append(
            with_ingest_metadata(parse_deliveries(files_df), datasource),
            batch_id,
            regroup=False,
        )
        if (empty_files_df := skipped_by_stream(landing)) is not None:
            files_df = files_df.unionByName(
                empty_files_df.join(
                    corrupt_sink.table.read_files(), "file_name", "anti"
                )
            )
        corrupt_sink.append(find_corrupt_files(files_df), batch_id)

    return start_stream(lake, "file_ingest", landing, write_batch, pace)


def stream_ingested_documents(lake: Lakehouse) -> DataFrame:
    """Read the file ingest's bronze table as a stream for `start_silver_load`. Compacted rows are emitted again."""
    bronze_table = lake[tables.FILE_BRONZE]
    reader = lake.spark.readStream.schema(MOVIE_BRONZE.columns).options(
        **FILE_STREAM_OPTIONS
    )
    return reader.option("recursiveFileLookup", True).parquet(f"{bronze_table.path}/*")


def start_silver_load(
    lake: Lakehouse, bronze: DataFrame, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate new documents, repair negative runtimes and append the result to silver.

    Documents that fail the runtime check, or for which it can't be evaluated, are also quarantined in full.
    """
    silver_sink = BatchAppender(lake[tables.MOVIE_SILVER], ["document_key"])
    quarantine_sink = BatchAppender(lake[tables.MOVIE_QUARANTINE], ["document_key"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            silver_df = to_silver_schema(cached_df, repair=True).filter(
                F.isnotnull("valid")
            )
            silver_sink.append(
                silver_df.withColumn("repaired", ~F.col("valid")), batch_id
            )
            validated_df = cached_df.withColumn("verdict", verdict(runtime_is_valid()))
            quarantine_sink.append(
                validated_df.filter(F.col("verdict") != CLEAN), batch_id
            )

    documents_df = migrate_legacy_bronze(filter_by_status(bronze, NEW)).select(
        "document_key", "movies"
    )
    return start_stream(
        lake,
        "movie_silver",
        deduplicate_by_key(documents_df, ["document_key"]),
        write_batch,
        pace,
    )


def start_bridge_load(
    lake: Lakehouse, lines: DataFrame, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each distinct movie-genre pair in the update feed to the bridge table."""
    bridge_sink = BatchAppender(lake[tables.MOVIE_GENRE], BRIDGE_COLUMNS)
    movie_genres_df = genre_rows(parse_valid_lines(lines)).select(*BRIDGE_COLUMNS)
    return start_stream(
        lake,
        "genre_bridge",
        deduplicate_rows(movie_genres_df),
        bridge_sink.append,
        pace,
    )


def start_catalogue_upsert(
    lake: Lakehouse, lines: DataFrame, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each movie's latest document and delivery count, handling out-of-order updates.

    Both are held in streaming state. Each micro-batch appends one row per changed movie, and `latest_movies`
    returns the latest row for each movie. `compact_catalogue` removes the older versions.
    """
    changes_sink = BatchAppender(lake[tables.MOVIE_CHANGES], ["id"])
    updates_df = parse_catalogue_updates(lines).drop("document_key")
    latest_df = get_latest_records(
        updates_df, ["id"], ["sent_at", "line_id"], deliveries=F.count("*")
    )
    register_latest_movies(lake)
    return start_stream(lake, "catalogue_changes", latest_df, changes_sink.append, pace)


def register_latest_movies(lake: Lakehouse) -> str:
    """Register a view of the latest row per movie in the catalogue changelog, and return its name."""
    changelog = lake[tables.MOVIE_CHANGES]
    view = f"{lake.database}.{tables.LATEST_MOVIES}"
    if not changelog.exists:
        changelog.overwrite(changelog.read())
    latest = "max_by(struct(batch_id, line_id, sent_at, movies, deliveries), batch_id) AS newest"
    register_view(
        lake.spark,
        view,
        f"SELECT id, newest.* FROM (SELECT id, {latest} FROM {changelog.name} GROUP BY id)",
    )
    return view


def compact_catalogue(lake: Lakehouse) -> None:
    """Compact the catalogue changelog to the latest row per movie. The stream must be stopped during compaction."""
    lake[tables.MOVIE_CHANGES].overwrite(lake.spark.table(register_latest_movies(lake)))


def ingested_elements(lake: Lakehouse) -> DataFrame:
    """Return the records ingested into bronze so far, each with its source file and position in that file."""
    element_no = F.col("record_no").cast("int").alias("element_no")
    fields = ["movies.id", "movies.title", "movies.budget", "movies.runtime"]
    bronze_df = lake[tables.FILE_BRONZE].read()
    return bronze_df.select(
        "file_name", element_no, *fields, "datasource", "status", "ingesttime"
    )


def loaded_movies(lake: Lakehouse) -> DataFrame:
    """Return the movies loaded into silver so far."""
    return (
        lake[tables.MOVIE_SILVER]
        .read()
        .select("movie_id", "title", "budget", "revenue", "runtime", "repaired")
    )


def loaded_bridge(lake: Lakehouse) -> DataFrame:
    """Return the movie-genre pairs loaded into the bridge table so far."""
    return lake[tables.MOVIE_GENRE].read().select(*BRIDGE_COLUMNS)


def latest_movies(lake: Lakehouse) -> DataFrame:
    """Return the latest upserted record for each movie."""
    catalogue_df = lake.spark.table(register_latest_movies(lake))
    return catalogue_df.select(
        "id", "line_id", "sent_at", *SUMMARY_FIELDS, "deliveries"
    )


@query
def stream_movie_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into bronze and return each record with its source file and position.

    Data becomes available as files land, and each file is read only once.
    """
    return ingested_elements(
        run_once(spark, data_dir, "movie_files", start_file_ingest)
    )


@query
def stream_movie_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the legacy bronze table into movie silver and return the result.

    Each document is loaded on first arrival. Duplicates are dropped no matter how late they arrive.
    """
    return loaded_movies(
        run_once(spark, data_dir, "movie_bronze", start_silver_load, spread=False)
    )


@query
def stream_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update feed into the movie-genre bridge table and return the result.

    New pairs are added incrementally, without rebuilding the table.
    """
    return loaded_bridge(run_once(spark, data_dir, "movie_lines", start_bridge_load))


@query
def stream_movie_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update feed into the catalogue and return the latest record for each movie.

    The latest update is determined by event time (`sent_at`), not arrival order.
    """
    return latest_movies(
        run_once(spark, data_dir, "movie_lines", start_catalogue_upsert)
    )
