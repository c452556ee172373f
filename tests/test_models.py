"""Tests for the imputation models: accuracy on held-out movies and no test-set leakage into training."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from silverscreen.functions.casts import INT_MAX
from silverscreen.functions.movies import MIN_BUDGET
from silverscreen.models.budget import estimate_budgets
from silverscreen.models.genre import WORD_FEATURES, suggest_genres
from silverscreen.operators.documents import get_current_documents
from silverscreen.sources.inputs import read_movie_bronze
from tests.building import COMEDY, movie, movie_bronze, movie_row
from tests.comparing import sorted_tuples, run_sql_with_shared_relations


@pytest.fixture(scope="module")
def bronze(spark, data_dir):
    return get_current_documents(read_movie_bronze(spark, data_dir))


def with_test_movies_changed(bronze_df, field: str, value):
    updated_movie = F.when(
        F.col("movies.id") % 5 == 0, F.col("movies").withField(field, value)
    )
    return bronze_df.withColumn("movies", updated_movie.otherwise(F.col("movies")))


def test_budget_model_beats_constant_baseline_without_label_leakage(bronze):
    predictions_df, metrics = estimate_budgets(bronze)
    rows = predictions_df.collect()
    mean_log_budget = statistics.fmean(
        math.log(row.known_budget) for row in rows if row.data_role == "train"
    )
    held_out = [
        (math.log(row.known_budget), math.log(row.predicted_budget))
        for row in rows
        if row.data_role == "test"
    ]
    model_rmse = math.sqrt(
        statistics.fmean((actual - predicted) ** 2 for actual, predicted in held_out)
    )
    baseline_rmse = math.sqrt(
        statistics.fmean((actual - mean_log_budget) ** 2 for actual, _ in held_out)
    )

    assert model_rmse <= 0.9 * baseline_rmse
    assert metrics == pytest.approx(
        {
            "test_movies": len(held_out),
            "model_rmse": model_rmse,
            "constant_rmse": baseline_rmse,
        }
    )
    rerun_df, _ = estimate_budgets(
        with_test_movies_changed(bronze, "budget", F.lit(2e9))
    )
    assert dict(sorted_tuples(rerun_df, "id", "predicted_budget")) == pytest.approx(
        {row.id: row.predicted_budget for row in rows}
    )


@pytest.mark.parametrize(
    "known", [[], [3e6], [3e6, 3e6], [MIN_BUDGET, INT_MAX]], ids=str
)
def test_budget_estimates_stay_in_range_with_edge_cases_and_little_training_data(
    spark, known
):
    documents = [
        movie(movie_id, Budget=float(budget), Revenue=budget * 2.0)
        for movie_id, budget in enumerate(known, 1)
    ]
    documents += [
        movie(10, Revenue=1e308),
        movie(
            11,
            Budget=999_999.9,
            Revenue=math.nan,
            RunTime=-(2**63),
            OriginalLanguage=None,
            genres=None,
        ),
        movie(12, Budget=math.nan, Revenue=-math.inf, RunTime=0, genres=[None]),
        movie(15, Budget=INT_MAX + 0.5, Revenue=None, RunTime=None),
        movie(None),
        None,
    ]
    rows = (
        estimate_budgets(movie_bronze(spark, map(movie_row, documents)))[0]
        .orderBy("id")
        .collect()
    )
    assert [row.data_role for row in rows] == ["train"] * len(known) + ["test"] + [
        "estimate"
    ] * 3
    assert all(MIN_BUDGET <= row.predicted_budget <= INT_MAX for row in rows)


def test_genre_model_beats_majority_class_baseline_without_label_leakage(
    bronze, data_dir
):
    current_movies = run_sql_with_shared_relations(
        "SELECT id, genre_ids FROM current_movies", data_dir
    ).to_pylist()
    labels = {row["id"]: row["genre_ids"] for row in current_movies}
    [(most_common_genre, _)] = Counter(
        genre for movie_id, genres in labels.items() if movie_id % 5 for genre in genres
    ).most_common(1)

    predictions_df, metrics = suggest_genres(bronze)

    rows = predictions_df.collect()
    assert sorted(row.id for row in rows) == sorted(labels)
    for movie_id, role, genre, hit in rows:
        expected = (
            ("train" if movie_id % 5 else "test", genre in labels[movie_id])
            if labels[movie_id]
            else ("suggest", None)
        )
        assert (role, hit) == expected
    held_out = [row for row in rows if row.data_role == "test"]
    model_accuracy = statistics.fmean(row.hit for row in held_out)
    baseline_accuracy = statistics.fmean(
        most_common_genre in labels[row.id] for row in held_out
    )
    assert model_accuracy >= baseline_accuracy + 0.15
    assert list(metrics.values()) == pytest.approx(
        [len(held_out), model_accuracy, baseline_accuracy]
    )

    unseen_genres = F.array(
        F.struct(
            F.lit(-1).cast("bigint").alias("id"), F.lit("Unheard of").alias("name")
        )
    )
    rerun_df, _ = suggest_genres(
        with_test_movies_changed(bronze, "genres", unseen_genres)
    )
    assert sorted_tuples(rerun_df, "id", "suggested_genre_id") == sorted_tuples(
        predictions_df, "id", "suggested_genre_id"
    )


def test_genre_model_does_not_truncate_long_overviews(spark):
    documents = [
        movie(1, Overview="tears"),
        movie(2, Overview="tears"),
        movie(3, Overview="jokes", genres=[COMEDY]),
    ]
    documents += [
        movie(4, Overview="filler " * 5000 + "JOKES, jokes!", genres=[]),
        movie(6, Overview=None, genres=[]),
    ]
    predictions_df, _ = suggest_genres(movie_bronze(spark, map(movie_row, documents)))
    assert sorted_tuples(
        predictions_df.filter("data_role = 'suggest'"), "id", "suggested_genre_id"
    ) == [(4, 35), (6, 18)]


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], None), ([movie(1, Overview=None, genres=[COMEDY])], 35)],
)
def test_genre_model_handles_zero_or_one_training_class(spark, training, expected):
    predictions_df, _ = suggest_genres(
        movie_bronze(
            spark, map(movie_row, [*training, movie(5), movie(6, genres=None)])
        )
    )
    assert sorted_tuples(predictions_df.filter("id > 1")) == [
        (5, "test", expected, False),
        (6, "suggest", expected, None),
    ]


def test_genre_model_keeps_full_feature_count_with_hundreds_of_genres(
    spark, monkeypatch
):
    feature_counts = []
    monkeypatch.setattr(
        "silverscreen.models.genre.HashingTF",
        lambda **options: feature_counts.append(options["numFeatures"])
        or HashingTF(**options),
    )
    documents = [
        movie(5 * n + 1, Overview=f"a{n} b{n} c{n}", genres=[{"id": n, "name": None}])
        for n in range(300)
    ]
    predictions_df, _ = suggest_genres(movie_bronze(spark, map(movie_row, documents)))
    assert sorted_tuples(predictions_df, "id", "suggested_genre_id") == [
        (5 * n + 1, n) for n in range(300)
    ]
    assert feature_counts == [WORD_FEATURES]
