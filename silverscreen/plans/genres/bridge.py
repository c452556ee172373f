"""The genre child table and the movie-genre bridge tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import to_int
from silverscreen.functions.movies import genre_ids, movie_id, movie_title
from silverscreen.layout import GENRE_SILVER, MOVIE_GENRE, MOVIE_GENRE_IDS, MOVIE_SILVER
from silverscreen.operators.appends import append_missing_copies
from silverscreen.operators.dedup import count_copies, dedup_counts
from silverscreen.operators.documents import parse_deliveries, filter_with_id
from silverscreen.operators.joins import semi_join_null_safe
from silverscreen.operators.lineage import NEW, filter_by_status
from silverscreen.operators.quality import log_metrics
from silverscreen.plans.movies.ingest import ingest_files
from silverscreen.plans.movies.silver import load_clean
from silverscreen.registry import query
from silverscreen.session import run_in_parallel
from silverscreen.sources.inputs import input_path, read_for_parsing, read_movie_bronze
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.staging import cached, written

BRIDGE_COLUMNS = ("movie_id", "movie_title", "genre_id", "genre_name")


def genre_rows(documents: DataFrame, outer: bool = False) -> DataFrame:
    """Explode genres into one row per entry, with the bridge columns and all input columns except `movies`.

    Documents without genres are dropped, or produce one row with a null genre if `outer` is set.
    """
    inline_fn = F.inline_outer if outer else F.inline
    genre_lists = documents.select(
        "*", movie_id(), movie_title(), "movies.genres"
    ).drop("movies")
    entries = genre_lists.select(
        "*", inline_fn("genres").alias("genre_id", "genre_name")
    ).drop("genres")
    return entries.withColumn("genre_id", to_int(F.col("genre_id")))


def get_genre_lists(documents: DataFrame) -> DataFrame:
    """Deduplicate documents and count their `copies`, keeping only the fields that `genre_rows` needs."""
    required_fields = F.struct("movies.id", "movies.title", "movies.genres").alias(
        "movies"
    )
    return count_copies(documents.select("document_key", required_fields))


def get_movie_genre_pairs(documents: DataFrame) -> DataFrame:
    """Return the distinct (`id`, `genre_id`) pairs across all versions of each movie."""
    return (
        filter_with_id(documents)
        .select("id", F.explode(genre_ids()).alias("genre_id"))
        .distinct()
    )


def load_genres(lake: Lakehouse, bronze: DataFrame) -> None:
    """Overwrite genre silver with the genre entries of the new bronze rows, including duplicates."""
    lake[GENRE_SILVER].overwrite(genre_rows(filter_by_status(bronze, NEW)))


def build_bridge(lake: Lakehouse) -> dict:
    """Overwrite `movie_genre` with deduplicated rows from genre silver, and return the row counts before and after.

    Genre silver already includes each movie's id and title. Joining back to the documents for them would cause
    a many-to-many fan-out between duplicate documents and their genre rows.
    """
    observation = Observation()
    bridge = count_copies(lake[GENRE_SILVER].read_files().select(*BRIDGE_COLUMNS))
    lake[MOVIE_GENRE].overwrite(bridge.observe(observation, *dedup_counts()))
    return log_metrics("movie-genre bridge", observation.get)


def extend_genres(lake: Lakehouse, bronze: DataFrame) -> None:
    """Append all bronze genre entries to genre silver, including duplicates, and add missing rows to the bridge.

    Bronze rows whose entries already exist, because they were loaded earlier but kept the new status, are skipped.
    """
    entries = genre_rows(bronze)
    append_missing_copies(
        lake[GENRE_SILVER], entries, bronze, keys=["document_key", "ingesttime"]
    )
    bridge = lake[MOVIE_GENRE]
    with cached(entries.select(*BRIDGE_COLUMNS).distinct()) as incoming:
        existing = semi_join_null_safe(bridge.read_files(), incoming.select("movie_id"))
        bridge.append(incoming.subtract(existing))


def with_genres(documents: DataFrame, genre_silver: DataFrame) -> DataFrame:
    """Join a table with one row per document, such as any silver table, to each document's distinct genres.

    The genre rows are deduplicated first, so documents that were delivered many times do not fan out the join.
    """
    return documents.join(
        genre_silver.select("document_key", "genre_id", "genre_name").distinct(),
        "document_key",
    )


def sync_movie_genres(lake: Lakehouse, documents: DataFrame) -> DataFrame:
    """Replace the genres of each incoming movie in `movie_genre_ids`, leaving other movies unchanged.

    Return the changed pairs, with `change_kind` set to insert or delete.
    """
    table = lake[MOVIE_GENRE_IDS]
    key_columns = ["id", "genre_id"]
    existing = table.read_files()
    # Keep a null-genre row for incoming movies without genres, so that their existing pairs are deleted.
    pairs = filter_with_id(documents).select(
        "id", F.explode_outer(genre_ids()).alias("genre_id")
    )
    with cached(pairs.distinct()) as incoming:
        source_pairs = incoming.filter(F.isnotnull("genre_id")).withColumn(
            "change_kind", F.lit("insert")
        )
        target_pairs = semi_join_null_safe(existing, incoming.select("id")).withColumn(
            "change_kind", F.lit("delete")
        )
        change_kind = F.when(F.count("*") == 1, F.max("change_kind")).alias(
            "change_kind"
        )
        changes = written(
            source_pairs.unionByName(target_pairs)
            .groupBy(*key_columns)
            .agg(change_kind)
            .filter(F.isnotnull("change_kind"))
        )
    if not changes.isEmpty():
        inserts = changes.filter(F.col("change_kind") == "insert").select(*key_columns)
        table.overwrite(
            semi_join_null_safe(
                existing, changes.select(*key_columns), "anti"
            ).unionByName(inserts)
        )
    return changes


@query
def genre_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genres of the new rows in the existing bronze table and return genre silver.

    With one row per entry, genres can be filtered and joined like any other column.
    """
    lake = Lakehouse.scratch(spark)
    load_genres(lake, read_movie_bronze(spark, data_dir))
    return (
        lake[GENRE_SILVER]
        .read()
        .select("genre_id", "genre_name", "movie_id", "movie_title")
    )


@query
def genre_raw_to_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the genre job on the landing files and return the movie-genre bridge table.

    The bridge is deduplicated, so duplicates do not inflate counts based on it.
    """
    lake = Lakehouse.scratch(spark)
    load_genres(lake, ingest_files(lake, input_path(data_dir, "movie_files")))
    build_bridge(lake)
    return lake[MOVIE_GENRE].read()


@query
def genre_movie_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join movie silver to genre silver on the document key, and return each clean movie's typed columns per genre.

    Joining on movie id instead would give every version of a movie the genres of all its versions.
    """
    lake = Lakehouse.scratch(spark)
    bronze = read_movie_bronze(spark, data_dir)
    run_in_parallel(
        spark, lambda: load_clean(lake, bronze), lambda: load_genres(lake, bronze)
    )
    joined = with_genres(lake[MOVIE_SILVER].read(), lake[GENRE_SILVER].read())
    return joined.select(
        "genre_id", "genre_name", "movie_id", "title", "budget", "revenue", "runtime"
    )


@query
def genre_bridge_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge from the existing bronze table, sync it with the landing files, and return the changes.

    An append-only bridge would retain genres that a supplier has removed.
    """
    lake = Lakehouse.scratch(spark)
    lake[MOVIE_GENRE_IDS].overwrite(
        get_movie_genre_pairs(read_movie_bronze(spark, data_dir))
    )
    return sync_movie_genres(
        lake, parse_deliveries(read_for_parsing(spark, data_dir, "movie_files"))
    )
