"""Derive a canonical name for each genre and use it to fill in blank names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import trim_to_null
from silverscreen.layout import GENRE_DIMENSION
from silverscreen.operators.joins import join_lookup
from silverscreen.operators.lineage import NEW, filter_by_status
from silverscreen.operators.quality import total
from silverscreen.registry import query
from silverscreen.sources.inputs import read_movie_bronze
from silverscreen.sources.lakehouse import Lakehouse


def get_canonical_names(bronze: DataFrame) -> DataFrame:
    """Return each genre's most frequent name (first in sort order on ties) and its spelling, entry and blank counts."""
    name_counts = (
        _explode_genres(bronze)
        .groupBy("genre_id", "name")
        .agg(F.count("*").alias("uses"))
    )
    sort_key = F.when(F.isnotnull("name"), F.struct(-F.col("uses"), "name"))
    return name_counts.groupBy("genre_id").agg(
        F.min_by("name", sort_key).alias("genre_name"),
        F.count("name").alias("spellings"),
        F.sum("uses").alias("entries"),
        total(F.when(F.isnull("name"), F.col("uses"))).alias("blank_entries"),
    )


def build_dimension(lake: Lakehouse, bronze: DataFrame) -> None:
    """Overwrite the genre dimension table."""
    movie_counts = (
        _explode_genres(bronze)
        .groupBy("genre_id")
        .agg(F.count_distinct("id").alias("movie_count"))
    )
    lake[GENRE_DIMENSION].overwrite(
        get_canonical_names(bronze).join(movie_counts, "genre_id")
    )


def repair_names(bronze: DataFrame) -> DataFrame:
    """Return the movie-genre pairs with a blank name in a new row, filled with the canonical name if there is one."""
    unnamed_pairs = (
        _explode_genres(filter_by_status(bronze, NEW))
        .filter(F.isnotnull("id") & F.isnull("name"))
        .drop("name")
        .distinct()
    )
    outcome = (
        F.when(F.isnull("genre_name"), "unknown").otherwise("repaired").alias("outcome")
    )
    return join_lookup(unnamed_pairs, get_canonical_names(bronze), ["genre_id"]).select(
        "id", "genre_id", "genre_name", outcome
    )


@query
def genre_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the genre dimension: one canonical name per genre id, with usage counts.

    Some raw names are blank, padded or lowercase, so they can't be used as labels.
    """
    lake = Lakehouse.scratch(spark)
    build_dimension(lake, read_movie_bronze(spark, data_dir))
    return lake[GENRE_DIMENSION].read()


@query
def genre_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blank genre names of new movies, filled with the canonical name where available.

    Without this repair, filtering by genre name would miss these movies.
    """
    return repair_names(read_movie_bronze(spark, data_dir))


def _explode_genres(bronze: DataFrame) -> DataFrame:
    """Return one row per genre entry with an id: movie `id`, `genre_id` and the trimmed `name` (null if blank)."""
    # Select the two nested fields first for schema pruning; otherwise Spark reads entire documents here.
    entries = bronze.select("movies.id", "movies.genres").select(
        "id", F.inline("genres").alias("genre_id", "name")
    )
    return entries.filter(F.isnotnull("genre_id")).withColumn(
        "name", trim_to_null(F.col("name"))
    )
