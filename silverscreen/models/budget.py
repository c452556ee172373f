"""Regression-based imputation of budgets that are missing or below the minimum, as an improvement on a constant."""

import math

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import INT_MAX, trim_to_null
from silverscreen.functions.movies import (
    MIN_BUDGET,
    MAX_RUNTIME,
    valid_revenue,
    genre_ids,
    repaired_runtime,
)
from silverscreen.models.holdout import TEST, TRAIN, data_role, has_role
from silverscreen.operators.documents import get_current_documents
from silverscreen.operators.quality import compute_and_log_metrics
from silverscreen.registry import query
from silverscreen.sources.inputs import read_movie_bronze
from silverscreen.staging import written

# Languages and genres are hashed into this many features, which bounds the model size regardless of cardinality.
CATEGORY_FEATURES = 256


def estimate_budgets(bronze: DataFrame) -> tuple[DataFrame, dict]:
    """Predict every current movie's budget from its revenue, runtime, language and genres.

    The model is a ridge regression of the log budget, fitted on the training set in one distributed pass.
    Returns the predictions, and the test RMSE in log budget for the model and for a training-mean baseline.
    """
    movies = written(_build_features(get_current_documents(bronze)))
    baseline = movies.filter(has_role(TRAIN)).agg(F.avg("log_budget")).first()[0]
    if baseline is None:
        baseline = math.log(MIN_BUDGET)
        scored = movies.withColumn("prediction", F.lit(baseline))
    else:
        hashed = HashingTF(
            inputCol="categories", outputCol="hashed", numFeatures=CATEGORY_FEATURES
        ).transform(movies)
        feature_cols = [
            "has_revenue",
            "log_revenue",
            "has_runtime",
            "log_runtime",
            "hashed",
        ]
        features = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(hashed)
        regression = LinearRegression(
            labelCol="log_budget", solver="normal", regParam=0.01
        )
        scored = regression.fit(features.filter(has_role(TRAIN))).transform(features)
    clamped_budget = F.least(
        F.greatest(F.exp("prediction"), F.lit(MIN_BUDGET)), F.lit(INT_MAX)
    )
    predictions = scored.select(
        "id", "data_role", "known_budget", clamped_budget.alias("predicted_budget")
    )
    estimates_by_metric = {
        "model_rmse": F.log("predicted_budget"),
        "constant_rmse": F.lit(baseline),
    }
    metrics = compute_and_log_metrics(
        "budget model",
        predictions.filter(has_role(TEST)),
        F.count("*").alias("test_movies"),
        *(
            F.sqrt(F.avg((estimate - F.log("known_budget")) ** 2)).alias(name)
            for name, estimate in estimates_by_metric.items()
        ),
    )
    return predictions, metrics


@query
def budget_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the movies with a valid budget, and return an estimate for every movie.

    An estimate from revenue, runtime, language and genres distorts totals less than imputing the minimum budget.
    """
    return estimate_budgets(read_movie_bronze(spark, data_dir))[0]


def _build_features(movies: DataFrame) -> DataFrame:
    """Build the label and features. Revenue and runtime are log ratios to a typical movie, or 0 when missing."""
    known_budget = F.when(
        F.col("movies.budget").between(MIN_BUDGET, INT_MAX), F.col("movies.budget")
    )
    runtime = F.nullif(repaired_runtime(), F.lit(0))
    runtime_minutes = F.when(
        runtime > MAX_RUNTIME, F.least(runtime / 60, F.lit(MAX_RUNTIME))
    ).otherwise(runtime)
    language = F.concat_ws(
        " ", F.lit("language"), F.lower(trim_to_null(F.col("movies.originallanguage")))
    )
    return movies.select(
        "id",
        data_role(known_budget.isNotNull(), "estimate").alias("data_role"),
        known_budget.alias("known_budget"),
        F.log(known_budget).alias("log_budget"),
        valid_revenue().isNotNull().alias("has_revenue"),
        F.coalesce(F.log(valid_revenue() / 1e7), F.lit(0.0)).alias("log_revenue"),
        runtime_minutes.isNotNull().alias("has_runtime"),
        F.coalesce(F.log(runtime_minutes / 100), F.lit(0.0)).alias("log_runtime"),
        F.array_append(genre_ids().cast("array<string>"), language).alias("categories"),
    )
