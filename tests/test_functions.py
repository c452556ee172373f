"""Tests for casts, document keys, timestamp handling and device number parsing."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from silverscreen.functions.casts import (
    INT_MAX,
    INT_MIN,
    abs_to_int,
    finite,
    hour_start,
    to_int,
    utc_date,
)
from silverscreen.functions.movies import genre_ids
from silverscreen.functions.readings import device_number, event_time
from silverscreen.session import using_settings
from tests.building import COMEDY, DRAMA, make_df, movie, movie_bronze, movie_row
from tests.odd_rows import ALL_NULL_MOVIE


def assert_expression_results(
    spark, input_type: str, expression, cases: list[tuple]
) -> None:
    df = make_df(
        spark,
        f"number int, given {input_type}",
        [(i, value) for i, (value, _) in enumerate(cases)],
    )
    results = (
        df.select("number", expression(F.col("given")).alias("result"))
        .toArrow()
        .sort_by("number")
    )
    assert results["result"].to_pylist() == [expected for _, expected in cases]


def test_to_int_truncates_and_returns_null_on_overflow_in_both_ansi_modes(spark):
    double_cases = [
        (999_999.9, 999_999),
        (-0.9, 0),
        (INT_MAX + 0.9, INT_MAX),
        (INT_MIN - 0.9, INT_MIN),
        (None, None),
    ]
    double_cases += [
        (INT_MAX + 1.0, None),
        (INT_MIN - 1.0, None),
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
    ]
    for ansi_enabled in ("true", "false"):
        with using_settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert_expression_results(spark, "double", to_int, double_cases)
            assert_expression_results(
                spark,
                "bigint",
                to_int,
                [(INT_MIN, INT_MIN), (2_787_965_087, None), (-(2**63), None)],
            )


def test_abs_to_int_returns_null_on_overflow(spark):
    cases = [
        (-90, 90),
        (0, 0),
        (-INT_MAX, INT_MAX),
        (INT_MIN, None),
        (-(2**63), None),
        (None, None),
    ]
    assert_expression_results(spark, "bigint", abs_to_int, cases)


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert_expression_results(
        spark,
        "double",
        finite,
        [(-1.5, -1.5), (math.nan, None), (math.inf, None), (-math.inf, None)],
    )


def test_date_and_hour_truncation_use_utc(spark):
    after_midnight = datetime(2024, 3, 10, 0, 10, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999, tzinfo=UTC)
    assert_expression_results(
        spark,
        "timestamp",
        utc_date,
        [(after_midnight, date(2024, 3, 10)), (before_epoch, date(1969, 12, 31))],
    )
    hour_cases = [
        (timestamp, timestamp.replace(minute=0, second=0, microsecond=0))
        for timestamp in (after_midnight, before_epoch)
    ]
    assert_expression_results(spark, "timestamp", hour_start, hour_cases)


def test_event_time_accepts_only_iso_timestamps(spark):
    expected = datetime(2024, 2, 29, 10, tzinfo=UTC)
    valid_inputs = [
        "2024-02-29T10:00:00",
        "2024-02-29 10:00:00Z",
        "2024-02-29T12:30:00+02:30",
        "2024-02-29T09:00:00-0100",
    ]
    invalid_inputs = [
        "2023-02-29T10:00:00",
        "2024-02-29T25:00:00",
        "2024-02-29",
        "2024",
        "now",
        " 2024-02-29T10:00:00",
        "",
    ]
    cases = [(text, expected) for text in valid_inputs] + [
        (text, None) for text in invalid_inputs
    ]
    assert_expression_results(
        spark,
        "string",
        event_time,
        [*cases, ("2024-02-29T10:00:00.25", expected.replace(microsecond=250_000))],
    )


def test_device_number_accepts_only_ascii_32_bit_integers(spark):
    valid_cases = [
        ("7", 7),
        (" +007 ", 7),
        ("-8", -8),
        ("0" * 30 + "5", 5),
        (str(INT_MIN), INT_MIN),
    ]
    invalid_inputs = [
        "",
        " ",
        "x9",
        "7.0",
        "1e3",
        "7\n",
        "\t7",
        "- 7",
        "\u0667",
        str(INT_MAX + 1),
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        device_number,
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_document_key_matches_only_for_equal_documents(spark):
    equal_documents = [
        movie(1, Budget=0.0, Price=math.nan),
        movie(1, Budget=-0.0, Price=math.nan),
    ]
    distinct_documents = [
        movie(1, Title=None, Overview="a"),
        movie(1, Title="a", Overview=None),
        movie(1, Title="", Overview="a"),
        movie(1, genres=None),
        movie(1, genres=[]),
        movie(1, genres=[None]),
        movie(1, genres=[{}]),
        movie(1, genres=[DRAMA, COMEDY]),
        movie(1, genres=[COMEDY, DRAMA]),
        movie(1, Overview="x" * 50_000 + "a"),
        movie(1, Overview="x" * 50_000 + "b"),
        ALL_NULL_MOVIE,
        None,
    ]
    keys_df = movie_bronze(
        spark, map(movie_row, (equal_documents + distinct_documents) * 2)
    ).select("document_key")
    assert keys_df.dropna().distinct().count() == 1 + len(distinct_documents)


def test_genre_ids_are_distinct_sorted_and_never_null(spark):
    genre_lists = [None, [], [None, {}], [COMEDY, None, DRAMA, COMEDY]]
    bronze_df = movie_bronze(
        spark,
        [
            movie_row(movie(movie_id, genres=genres))
            for movie_id, genres in enumerate(genre_lists)
        ],
    )
    assert [
        ids for (ids,) in bronze_df.orderBy("movies.id").select(genre_ids()).collect()
    ] == [[], [], [], [18, 35]]
