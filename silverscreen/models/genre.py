"""Genre suggestions for movies that have no genres and would otherwise be missing from the bridge table."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.movies import genre_ids
from silverscreen.models.holdout import TEST, TRAIN, data_role, has_role
from silverscreen.operators.documents import get_current_documents
from silverscreen.operators.quality import compute_and_log_metrics
from silverscreen.registry import query
from silverscreen.sources.inputs import read_movie_bronze
from silverscreen.staging import written

# Words are hashed into this many features. The model has one weight per genre and feature.
WORD_FEATURES = 2**15


def suggest_genres(
    bronze: DataFrame, num_features: int = WORD_FEATURES
) -> tuple[DataFrame, dict]:
    """Suggest a genre for every current movie from the words of its whole overview.

    The model is complement naive Bayes, which is robust to class imbalance; a training movie yields one example per
    genre. A movie without words gets the most frequent genre. Returns the suggestions, and the test hit rate for
    the model and for a baseline that always suggests the most frequent genre.
    """
    role = data_role(F.size(genre_ids()) > 0, "suggest").alias("data_role")
    movies = written(
        get_current_documents(bronze).select(
            "id", role, genre_ids().alias("labels"), _tokenize_overview().alias("words")
        )
    )
    genres = _genres_by_frequency(movies.filter(has_role(TRAIN)))
    genres_by_index = F.lit(genres).cast("array<bigint>")
    scored = (
        _classify(movies, genres_by_index, num_features)
        if len(genres) > 1
        else movies.withColumn("prediction", F.lit(0))
    )
    suggestions = scored.withColumn(
        "suggested_genre_id", F.get(genres_by_index, F.col("prediction").cast("int"))
    )

    def is_hit(genre: Column) -> Column:
        return F.when(
            F.size("labels") > 0,
            F.coalesce(F.array_contains("labels", genre), F.lit(False)),
        )

    evaluated = suggestions.withColumn("hit", is_hit(F.col("suggested_genre_id")))
    metrics = compute_and_log_metrics(
        "genre model",
        evaluated.filter(has_role(TEST)),
        F.count("*").alias("test_movies"),
        F.avg(F.col("hit").cast("int")).alias("model_hit_rate"),
        F.avg(is_hit(F.get(genres_by_index, 0)).cast("int")).alias(
            "commonest_hit_rate"
        ),
    )
    return evaluated.select("id", "data_role", "suggested_genre_id", "hit"), metrics


@query
def genre_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a genre classifier on overviews, and return each movie's suggestion and whether it was correct.

    A movie without genres is missing from the bridge table, and so from every report by genre.
    """
    return suggest_genres(read_movie_bronze(spark, data_dir))[0]


def _tokenize_overview() -> Column:
    """Split the overview into lower-case words, in any Unicode script."""
    return F.regexp_extract_all(
        F.lower(F.coalesce("movies.overview", F.lit(""))),
        F.lit(r"[\p{L}\p{M}\p{N}]+"),
        0,
    )


def _genres_by_frequency(movies: DataFrame) -> list[int]:
    genre_counts = (
        movies.select(F.explode("labels").alias("genre_id")).groupBy("genre_id").count()
    )
    return [
        row.genre_id
        for row in genre_counts.orderBy(F.desc("count"), "genre_id").collect()
    ]


def _classify(
    movies: DataFrame, genres_by_index: Column, num_features: int
) -> DataFrame:
    """Add `prediction`, the index of the most likely genre."""
    hashed = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    ).transform(movies)
    examples = hashed.filter(has_role(TRAIN)).select(
        "features", F.explode("labels").alias("genre_id")
    )
    labelled = examples.withColumn(
        "label", F.array_position(genres_by_index, F.col("genre_id")) - 1
    )
    return (
        NaiveBayes(modelType="complement", rawPredictionCol="", probabilityCol="")
        .fit(labelled)
        .transform(hashed)
    )
