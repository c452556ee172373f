"""Financial and genre reports on the cleaned movie catalogue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverscreen.functions.casts import trim_to_null
from silverscreen.functions.movies import (
    MIN_BUDGET,
    valid_revenue,
    genre_ids,
    int_budget,
    clamp_to_min_budget,
)
from silverscreen.operators.dedup import count_copies
from silverscreen.operators.documents import get_current_documents, filter_with_id
from silverscreen.operators.lineage import NEW, filter_by_status
from silverscreen.operators.ordering import exact_medians
from silverscreen.operators.quality import total
from silverscreen.registry import query
from silverscreen.sources.inputs import read_movie_bronze
from silverscreen.staging import written


def financials_by_genre(bronze_df: DataFrame) -> DataFrame:
    """Aggregate current movies by genre: count, clamped budget, revenue and exact median revenue-to-budget ratio."""
    budget = clamp_to_min_budget(int_budget()).alias("budget")
    revenue = valid_revenue().alias("revenue")
    movies_df = written(
        get_current_documents(bronze_df).select(
            "id", budget, revenue, F.explode(genre_ids()).alias("genre_id")
        )
    )
    returns_df = movies_df.select(
        "genre_id", "id", (F.col("revenue") / F.col("budget")).alias("median_return")
    )
    totals_df = movies_df.groupBy("genre_id").agg(
        F.count("*").alias("movie_count"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
    )
    return totals_df.join(
        exact_medians(returns_df, "genre_id", "median_return", tie_breaker="id"),
        "genre_id",
        "left",
    )


def top_movies_by_revenue(bronze_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` current movies by revenue in each genre, breaking ties by lowest id.

    Spark applies the rank limit within each task before the shuffle, so no task processes an entire genre.
    """
    revenue = valid_revenue().alias("revenue")
    genre_id = F.explode(genre_ids()).alias("genre_id")
    movies_df = (
        get_current_documents(bronze_df)
        .select(genre_id, "id", "movies.title", revenue)
        .filter(F.isnotnull("revenue"))
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("genre_id").orderBy(F.desc("revenue"), "id"))
        .alias("revenue_rank")
    )
    return movies_df.select("genre_id", rank, "id", "title", "revenue").filter(
        F.col("revenue_rank") <= top_n
    )


def genre_overlap(bronze_df: DataFrame) -> DataFrame:
    """Return the shared movie count, per-genre counts and Jaccard similarity for each pair of co-occurring genres.

    Movies are pre-aggregated by genre combination and pairs are generated once per combination, so the cost of
    pairing depends on the genres in use rather than on the number of movies.
    """
    movie_genres_df = filter_with_id(bronze_df).select(
        "id", F.explode(genre_ids()).alias("genre_id")
    )
    genre_sets_df = movie_genres_df.groupBy("id").agg(
        F.sort_array(F.collect_set("genre_id")).alias("genres")
    )
    combinations_df = count_copies(genre_sets_df.select("genres"))
    exploded_df = combinations_df.select(
        "*", F.posexplode("genres").alias("index", "genre_a")
    )
    # Pair each genre with itself too, to get its movie count in the same pass.
    remaining_genres = F.slice("genres", F.col("index") + 1, F.size("genres"))
    pairs_df = exploded_df.select(
        "genre_a", F.explode(remaining_genres).alias("genre_b"), "copies"
    )
    counts_df = pairs_df.groupBy("genre_a", "genre_b").agg(
        F.sum("copies").alias("shared_movies")
    )
    self_pair_count = F.max(
        F.when(F.col("genre_a") == F.col("genre_b"), F.col("shared_movies"))
    )
    genre_totals = {
        f"movies_{side}": self_pair_count.over(Window.partitionBy(f"genre_{side}"))
        for side in ("a", "b")
    }
    jaccard = F.col("shared_movies") / (
        F.col("movies_a") + F.col("movies_b") - F.col("shared_movies")
    )
    return (
        counts_df.withColumns(genre_totals)
        .filter(F.col("genre_a") < F.col("genre_b"))
        .withColumn("overlap", jaccard)
    )


def budget_floor_impact(bronze_df: DataFrame) -> DataFrame:
    """Count new budgets raised to the floor, with budget totals before and after, per original language and 'ALL'."""
    language = F.coalesce(
        F.lower(trim_to_null(F.col("movies.originallanguage"))), F.lit("unknown")
    )
    columns = [
        "document_key",
        language.alias("language_code"),
        int_budget().alias("budget"),
    ]
    budget = F.col("budget")
    impact_df = (
        filter_by_status(bronze_df, NEW)
        .select(*columns)
        .distinct()
        .rollup("language_code")
        .agg(
            F.count("*").alias("document_count"),
            F.count_if(budget.isNull()).alias("undetermined"),
            F.count_if(budget < MIN_BUDGET).alias("raised"),
            total(budget).alias("budget_before"),
            total(clamp_to_min_budget(budget)).alias("budget_after"),
        )
    )
    return impact_df.fillna({"language_code": "ALL"})


@query
def genre_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total budget, total revenue and median return per genre.

    Only each movie's current document is used. The median keeps a few outliers from skewing a genre's return.
    """
    return financials_by_genre(read_movie_bronze(spark, data_dir))


@query
def genre_top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten movies by revenue in each genre.

    Uses the raw revenue values, because the largest overflow silver's 32-bit column.
    """
    return top_movies_by_revenue(read_movie_bronze(spark, data_dir))


@query
def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two genres are assigned to the same movie.

    Totals of genres with a high overlap must not be summed, as that would double-count many movies.
    """
    return genre_overlap(read_movie_bronze(spark, data_dir))


@query
def language_budget_floor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the budget floor adds to the total budget per original language.

    That amount comes from the repair step, not from the source data.
    """
    return budget_floor_impact(read_movie_bronze(spark, data_dir))
