"""The gold table: one row per movie, with every repair applied and flagged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.movies import (
    budget_is_valid,
    genre_ids,
    int_budget,
    clamp_to_min_budget,
    repaired_runtime,
)
from silverscreen.layout import MOVIE_GOLD
from silverscreen.operators.documents import get_current_documents
from silverscreen.registry import query
from silverscreen.sources.inputs import read_movie_bronze
from silverscreen.sources.lakehouse import Lakehouse


def build_gold(lake: Lakehouse, bronze: DataFrame) -> None:
    """Overwrite `movie_gold`. All attributes come from each movie's current document, so no silver joins are needed."""
    gold = get_current_documents(bronze).select(
        "id",
        "movies.title",
        "movies.originallanguage",
        "movies.revenue",
        repaired_runtime().alias("runtime"),
        F.coalesce(F.col("movies.runtime") < 0, F.lit(False)).alias("runtime_repaired"),
        clamp_to_min_budget(int_budget()).alias("budget"),
        F.coalesce(~budget_is_valid(), F.lit(False)).alias("budget_repaired"),
        F.array_join(genre_ids().cast("array<string>"), ",").alias("genre_ids"),
    )
    lake[MOVIE_GOLD].overwrite(gold)


@query
def movie_gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table: each movie's title, language, revenue, repaired runtime and budget, and genres.

    Reports need one row per movie, whereas silver has one row per version.
    """
    lake = Lakehouse.scratch(spark)
    build_gold(lake, read_movie_bronze(spark, data_dir))
    return lake[MOVIE_GOLD].read()
