"""Tests for movie loads from an on-disk landing directory: output tables, control counts, reruns and restarts."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from silverscreen import layout
from silverscreen.plans.genres.bridge import (
    build_bridge,
    genre_rows,
    get_movie_genre_pairs,
    load_genres,
    sync_movie_genres,
    with_genres,
)
from silverscreen.plans.movies.budget import load_budgets
from silverscreen.plans.movies.catalogue import (
    upsert_movies,
    seed_catalogue,
    build_version_history,
)
from silverscreen.plans.movies.ingest import (
    ingest_files,
    ingest_lines,
    movie_raw_to_bronze,
)
from silverscreen.plans.movies.language import load_languages
from silverscreen.plans.movies.refresh import (
    GROWING_TABLES,
    full_refresh,
    load_new_rows,
    get_row_counts,
)
from silverscreen.plans.movies.silver import (
    load_clean,
    load_repaired,
    load_silver,
    mark_repaired,
    resume_silver,
    validate_runtimes,
    write_back_status,
)
from silverscreen.reports.landing import audit_files
from silverscreen.reports.loads import silver_sorted_listings
from silverscreen.session import using_settings
from silverscreen.sources.landing import read_landing, read_lines
from tests.building import (
    COMEDY,
    DRAMA,
    at,
    landing_file_content,
    with_injected_failure,
    feed_line,
    make_input_df,
    movie,
    movie_bronze,
    movie_row,
)
from tests.comparing import (
    assert_same_rows,
    sorted_tuples,
    run_sql_with_shared_relations,
)

TWO_GENRES = [DRAMA, {"id": 35, "name": ""}]


@pytest.fixture
def landing(tmp_path: Path) -> str:
    """Write ten documents across two files, plus four files that yield no rows. The corrupt files are synthetic."""
    valid_movie = movie(1, Budget=5_000_000.0, genres=TWO_GENRES)
    invalid_movie = movie(
        2,
        RunTime=-90,
        Budget=10.0,
        Revenue=2_787_965_087.8,
        OriginalLanguage="fr",
        genres=TWO_GENRES,
    )
    files = {
        "movie_0.json": landing_file_content(
            valid_movie,
            invalid_movie,
            movie(3, RunTime=None, Budget=None, genres=TWO_GENRES),
            valid_movie,
            movie(4, RunTime=50, OriginalLanguage="fr", genres=[]),
            movie(5, RunTime=51, genres=None),
            invalid_movie,
        ),
        "late movie_100%.json": landing_file_content(
            movie(
                6, RunTime=7, Budget=1_000_000.0, Overview=None, OriginalLanguage=None
            ),
            movie(7, RunTime=0, Budget=999_999.9),
            movie(8, RunTime=-1, Budget=3_000_000.0),
        ),
        "movie_bad.json": '{"movie":[{"Id":10,',
        "movie_no_bytes.json": "",
        "movie_none.json": landing_file_content(),
        "Movie_other.json": landing_file_content(movie(9)),
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, content in files.items():
        (landing_dir / name).write_text(content)
    return str(landing_dir)


def test_full_refresh_populates_every_table(lake, landing):
    row_counts = dict(sorted_tuples(full_refresh(lake, landing)))

    assert row_counts == {
        "bronze": 10,
        "corrupt_files": 2,
        "movie_silver": 7,
        "budget_silver": 7,
        "budget_quarantine": 2,
        "language_silver": 8,
        "genre_silver": 13,
        "movie_genre": 9,
    }
    statuses_df = lake.sql(
        "SELECT status, sort_array(collect_list(movies.id)) FROM movie_bronze GROUP BY status"
    )
    assert dict(sorted_tuples(statuses_df)) == {
        "loaded": [1, 1, 4, 5, 6, 7],
        "quarantined": [2, 2, 8],
        "new": [3],
    }
    corrupt_files = sorted_tuples(
        lake.sql("SELECT file_name, content FROM corrupt_files")
    )
    assert corrupt_files == [
        ("movie_bad.json", '{"movie":[{"Id":10,'),
        ("movie_no_bytes.json", ""),
    ]
    runtimes = lake.sql(
        "SELECT movie_id, runtime FROM movie_silver ORDER BY movie_id DESC"
    ).collect()
    assert runtimes == [(8, 1), (7, 0), (6, 7), (5, 51), (4, 50), (2, 90), (1, 100)]
    budgets_in_millions = sorted_tuples(
        lake.sql("SELECT movie_id, budget / 1000000 FROM budget_silver")
    )
    assert budgets_in_millions == [
        (1, 5),
        (2, 1),
        (4, 2),
        (5, 2),
        (6, 1),
        (7, 1),
        (8, 3),
    ]
    assert sorted_tuples(
        lake.sql("SELECT movie_id, budget FROM budget_quarantine")
    ) == [(2, 10), (7, 999_999)]
    languages = dict(
        sorted_tuples(
            lake.sql("SELECT movie_id, originallanguage FROM language_silver")
        )
    )
    assert languages == {
        1: "en",
        2: "fr",
        3: "en",
        4: "fr",
        5: "en",
        6: None,
        7: "en",
        8: "en",
    }
    bridge_rows = sorted_tuples(
        lake.sql("SELECT genre_id, genre_name, movie_id FROM movie_genre")
    )
    assert bridge_rows == [
        (18, "Drama", movie_id) for movie_id in (1, 2, 3, 6, 7, 8)
    ] + [(35, "", movie_id) for movie_id in (1, 2, 3)]

    assert dict(sorted_tuples(full_refresh(lake.reopen(), landing))) == row_counts


def test_loads_return_and_log_their_control_counts(lake, landing, caplog):
    caplog.set_level(logging.INFO, "silverscreen")
    bronze_df = ingest_files(lake, landing)
    load_genres(lake, bronze_df)
    dedup_counts = {"total_rows": 10, "distinct_rows": 8}
    validation_counts = {"clean": 5, "quarantined": 2, "undetermined": 1}

    assert load_silver(lake) == dedup_counts | validation_counts | {
        "complete_rows": 6,
        "stored_rows": 5,
    }
    assert load_budgets(lake, bronze_df) == dedup_counts | validation_counts | {
        "stored_rows": 7
    }
    assert load_languages(lake, bronze_df) == dedup_counts | {"stored_rows": 8}
    assert build_bridge(lake) == {"total_rows": 13, "distinct_rows": 9}
    assert "movie-genre bridge: total_rows=13, distinct_rows=9" in caplog.messages

    assert (
        load_budgets(lake, bronze_df, 2)["stored_rows"]
        == load_languages(lake, bronze_df, 2)["stored_rows"]
        == 0
    )
    assert sorted_tuples(
        lake[layout.BUDGET_QUARANTINE].read(), "movie_id", "load_run"
    ) == [(2, 1), (7, 1)]


def test_silver_rows_join_to_source_files_and_genres(lake, landing):
    full_refresh(lake, landing)
    lineage_df = lake.sql(
        "SELECT * FROM movie_silver JOIN movie_bronze USING (document_key) WHERE repaired"
    )
    expected = [
        (2, "movie_0.json", 2),
        (2, "movie_0.json", 7),
        (8, "late movie_100%.json", 3),
    ]
    assert sorted_tuples(lineage_df, "movie_id", "file_name", "record_no") == expected

    bridge_df = lake[layout.MOVIE_GENRE].read()
    joined_df = with_genres(
        lake[layout.LANGUAGE_SILVER].read(), lake[layout.GENRE_SILVER].read()
    )
    assert sorted_tuples(joined_df, *bridge_df.columns) == sorted_tuples(bridge_df)


def test_ingest_records_given_source_and_timestamp(lake, landing):
    metadata_df = ingest_files(lake, landing, "supplier", at(0.01)).select(
        "datasource", "ingesttime", "p_ingestdate"
    )
    expected = {
        "datasource": "supplier",
        "ingesttime": at(0.01),
        "p_ingestdate": at().date(),
    }
    assert metadata_df.distinct().toArrow().to_pylist() == [expected]


def test_ingest_defaults_to_one_timestamp_for_all_rows(spark, data_dir):
    [(ingest_time,)] = (
        movie_raw_to_bronze(spark, data_dir).select("ingesttime").distinct().collect()
    )
    assert ingest_time is not None


def test_audit_reports_every_landing_file(spark, lake, landing):
    assert sorted_tuples(
        audit_files(lake, read_landing(spark, landing)),
        "verdict",
        "file_name",
        "records",
    ) == [
        ("accepted", "late movie_100%.json", 3),
        ("accepted", "movie_0.json", 7),
        ("corrupt", "movie_bad.json", 0),
        ("corrupt", "movie_no_bytes.json", 0),
        ("empty", "movie_none.json", 0),
        ("skipped", "Movie_other.json", 0),
    ]
    assert lake[layout.CORRUPT_FILES].read().count() == 2


def test_rejected_feed_lines_are_stored_with_raw_text(spark, lake, tmp_path):
    # The malformed line is synthetic test data.
    lines = [
        feed_line(movie(1)),
        '{"movies": {"Id"',
        '{"heartbeat": 1}',
        "",
        feed_line(movie(1)),
    ]
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    ingest_lines(lake, read_lines(spark, str(tmp_path / "feed.jsonl")))
    assert (
        sorted_tuples(
            lake[layout.MOVIE_BRONZE].read(), "movies.id", "status", "file_name"
        )
        == [(1, "new", "feed.jsonl")] * 2
    )
    rejected_rows = sorted_tuples(
        lake[layout.REJECTED_LINES].read(), "verdict", "value"
    )
    assert rejected_rows == [
        ("corrupt", ""),
        ("corrupt", lines[1]),
        ("no_document", lines[2]),
    ]


@pytest.mark.parametrize("steps_done", range(4))
def test_resumed_load_matches_uninterrupted_load(spark, lake, steps_done):
    rows = [
        movie_row(movie(1)),
        movie_row(movie(1), "quarantined", 1),
        movie_row(movie(3, RunTime=None)),
    ]
    rows += [movie_row(movie(2, RunTime=-5), day=day) for day in (0, 1)]
    rows += [movie_row(movie(4), "loaded"), movie_row(None, "quarantined")]
    bronze_table = lake[layout.MOVIE_BRONZE]
    bronze_table.overwrite(movie_bronze(spark, rows))
    steps = [
        lambda: load_clean(lake, bronze_table.read_files()),
        lambda: write_back_status(lake),
        lambda: load_repaired(lake, bronze_table.read_files()),
    ]
    for step in steps[:steps_done]:
        step()

    reopened_lake = lake.reopen()
    resume_silver(reopened_lake)

    silver_rows = sorted_tuples(
        reopened_lake[layout.MOVIE_SILVER].read(), "movie_id", "runtime", "repaired"
    )
    assert silver_rows == [(None, None, True), (1, 100, False), (2, 5, True)]


@pytest.mark.parametrize("over_older_silver", [False, True])
@pytest.mark.parametrize("steps_done", range(4))
def test_resumed_load_includes_all_movies_after_new_data_arrives(
    spark, lake, steps_done, over_older_silver
):
    if over_older_silver:
        load_clean(
            lake, movie_bronze(spark, [movie_row(movie(1)), movie_row(movie(99))])
        )
    bronze_table = lake[layout.MOVIE_BRONZE]
    bronze_table.overwrite(
        movie_bronze(spark, map(movie_row, [movie(1), movie(2), movie(3, RunTime=-5)]))
    )
    with pytest.raises(Exception, match="made-up failure"):
        load_clean(
            lake,
            bronze_table.read_files().withColumn(
                "movies", with_injected_failure("movies", F.col("movies.id") == 2)
            ),
        )
    steps = [
        lambda: load_clean(lake, bronze_table.read_files()),
        lambda: write_back_status(lake),
        lambda: load_repaired(lake, bronze_table.read_files()),
    ]
    for step in steps[:steps_done]:
        step()
    ingest_lines(
        lake, make_input_df(spark, "movie_lines", [(1, at(), feed_line(movie(4)))])
    )

    reopened_lake = lake.reopen()
    resume_silver(reopened_lake)

    assert sorted_tuples(reopened_lake[layout.MOVIE_SILVER].read(), "movie_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_incremental_load_preserves_genre_rows_of_redelivered_movies(
    spark, lake, landing
):
    full_refresh(lake, landing)
    loaded_movie = movie(1, Budget=5_000_000.0, genres=TWO_GENRES)
    null_runtime_movie = movie(30, RunTime=None, genres=[DRAMA] * 2)
    lines = [
        (line_id, at(), feed_line(document))
        for line_id, document in enumerate([loaded_movie, null_runtime_movie] * 2)
    ]
    ingest_lines(lake, make_input_df(spark, "movie_lines", lines))
    for load_run in (2, 3):
        load_new_rows(lake, load_run)
        silver_rows = sorted_tuples(
            lake[layout.GENRE_SILVER].read(), "movie_id", "genre_id"
        )
        assert len(silver_rows) == 13 + 8
        assert silver_rows == sorted_tuples(
            genre_rows(lake[layout.MOVIE_BRONZE].read()), "movie_id", "genre_id"
        )


def test_incremental_load_preserves_existing_rows_and_is_idempotent(
    spark, lake, landing
):
    full_refresh(lake, landing)
    documents = [movie(5, RunTime=51, genres=None), movie(20, RunTime=-3, Budget=5.0)]
    ingest_lines(
        lake,
        make_input_df(
            spark,
            "movie_lines",
            [
                (line_id, at(), feed_line(document))
                for line_id, document in enumerate(documents)
            ],
        ),
    )
    for load_run in (2, 3):
        load_new_rows(lake, load_run)
        row_counts = dict(sorted_tuples(get_row_counts(lake, GROWING_TABLES)))
        assert [row_counts[name] for name in GROWING_TABLES] == [12, 8, 8, 3, 9, 14, 10]
    assert sorted_tuples(
        lake.sql("SELECT movie_id, load_run FROM budget_silver WHERE load_run > 1")
    ) == [(20, 2)]


def test_repaired_rows_stay_quarantined_until_marked(lake, landing):
    ingest_files(lake, landing)
    load_silver(lake)
    not_loaded_query = (
        "SELECT movies.id, status FROM movie_bronze WHERE status <> 'loaded'"
    )
    assert sorted_tuples(lake.sql(not_loaded_query)) == [
        (2, "quarantined"),
        (2, "quarantined"),
        (3, "new"),
        (8, "quarantined"),
    ]
    mark_repaired(lake)
    assert sorted_tuples(lake.sql(not_loaded_query)) == [
        (2, "repaired"),
        (2, "repaired"),
        (3, "new"),
        (8, "repaired"),
    ]


def test_genre_rows_includes_movies_without_genres_only_in_outer_mode(spark):
    bronze_df = movie_bronze(
        spark, map(movie_row, [movie(1), movie(2, genres=[]), movie(3, genres=None)])
    )
    assert sorted_tuples(genre_rows(bronze_df), "movie_id", "genre_id") == [(1, 18)]
    assert sorted_tuples(genre_rows(bronze_df, outer=True), "movie_id", "genre_id") == [
        (1, 18),
        (2, None),
        (3, None),
    ]


def test_validation_partitions_by_verdict_and_retains_only_non_clean_documents(
    spark, lake
):
    documents = [movie(1), movie(2, RunTime=-1), movie(3, RunTime=None)]
    validate_runtimes(lake, movie_bronze(spark, map(movie_row, documents)))
    partition_paths = lake[layout.MOVIE_VALIDATION].folders
    rows_by_verdict = {
        verdict: sorted_tuples(spark.read.parquet(path), "movie_id", "movies.overview")
        for (verdict,), path in partition_paths.items()
    }
    assert rows_by_verdict == {
        "clean": [(1, None)],
        "quarantined": [(2, "Overview 2")],
        "undetermined": [(3, "Overview 3")],
    }


def test_bridge_sync_applies_changes_idempotently(spark, lake):
    table = lake[layout.MOVIE_GENRE_IDS]
    table.overwrite(
        get_movie_genre_pairs(
            movie_bronze(spark, [movie_row(movie(movie_id)) for movie_id in (1, 2, 3)])
        )
    )
    incoming_df = movie_bronze(
        spark,
        map(movie_row, [movie(1, genres=[COMEDY]), movie(2, genres=None), movie(4)]),
    )

    changes = sorted_tuples(sync_movie_genres(lake, incoming_df))

    assert changes == [
        (1, 18, "delete"),
        (1, 35, "insert"),
        (2, 18, "delete"),
        (4, 18, "insert"),
    ]
    assert sorted_tuples(sync_movie_genres(lake, incoming_df)) == []
    assert sorted_tuples(table.read(), "id", "genre_id") == [(1, 35), (3, 18), (4, 18)]


def test_catalogue_upsert_is_atomic_and_ignores_stale_updates(spark, lake):
    seed_catalogue(
        lake,
        movie_bronze(
            spark, [movie_row(movie(movie_id), day=5) for movie_id in (1, 2, 3)]
        ),
    )
    updates = [(1, 6), (2, 5), (4, 0)]
    lines_df = make_input_df(
        spark,
        "movie_lines",
        [
            (movie_id, at(day), feed_line(movie(movie_id, Title=None)))
            for movie_id, day in updates
        ],
    )
    original_rows = sorted_tuples(lake[layout.MOVIE_CURRENT].read())

    with pytest.raises(Exception, match="made-up failure"):
        upsert_movies(
            lake,
            lines_df.withColumn(
                "value", with_injected_failure("value", F.col("line_id") == 2)
            ),
        )
    assert sorted_tuples(lake[layout.MOVIE_CURRENT].read()) == original_rows

    upsert_movies(lake, lines_df)
    merged_rows = sorted_tuples(
        lake[layout.MOVIE_CURRENT].read(), "id", "outcome", "movies.title"
    )
    assert merged_rows == [
        (1, "updated", None),
        (2, "stale", "Title 2"),
        (3, "untouched", "Title 3"),
        (4, "inserted", None),
    ]


def test_version_history_for_movie_spanning_multiple_partitions(spark):
    price_runs = [(1.0, 1), (2.0, 250), (1.0, 3), (3.0, 1), (1.0, 145)]
    prices = [price for price, run_length in price_runs for _ in range(run_length)]
    lines = [
        (line_id, at(line_id // 100), feed_line(movie(1, Price=price)))
        for line_id, price in enumerate(prices)
    ]
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history = (
            build_version_history(make_input_df(spark, "movie_lines", lines[::-1]))
            .toArrow()
            .sort_by("version_no")
        )
    assert (
        list(
            zip(
                history["price"].to_pylist(),
                history["deliveries"].to_pylist(),
                strict=True,
            )
        )
        == price_runs
    )
    assert history["valid_to"].to_pylist() == [at(0), at(2), at(2), at(2), None]


def test_listings_include_every_document_title(spark, data_dir):
    titles_query = """
        SELECT 'budget' AS listing, movie_id, title AS movie_title FROM new_documents WHERE int_budget IS NOT NULL
        UNION ALL SELECT 'language', movie_id, title FROM new_documents
    """
    assert_same_rows(
        silver_sorted_listings(spark, data_dir).toArrow(),
        run_sql_with_shared_relations(titles_query, data_dir),
    )
