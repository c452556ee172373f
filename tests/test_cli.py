"""End-to-end tests that run CLI jobs in sequence against a lakehouse."""

import pytest

from silverscreen import cli
from silverscreen.registry import all_queries
from silverscreen.sources.inputs import input_path
from tests.building import (
    add_input_file,
    at,
    landing_file_content,
    feed_line,
    movie,
    reading,
)
from tests.comparing import sorted_tuples


@pytest.fixture
def run_job(spark, lake):
    def run(command: str, *args: object) -> None:
        argv = [
            command,
            "--root",
            lake.root,
            "--database",
            lake.database,
            *map(str, args),
        ]
        cli.run(spark, cli.build_parser().parse_args(argv))

    return run


def test_movie_jobs(run_job, lake, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    feed_path = tmp_path / "feed.jsonl"
    landing_dir.mkdir()
    (landing_dir / "movie_1.json").write_text(landing_file_content(movie(1)))
    feed_path.write_text(feed_line(movie(2, RunTime=-77)))

    run_job("refresh-movies", "--landing", landing_dir, "--datasource", "studio")
    run_job("ingest-feed", "--lines", feed_path, "--datasource", "feed")
    run_job("load-movies", "--run-number", 2, "--mark-repaired")
    run_job("build-movie-gold")

    assert sorted_tuples(lake.sql("SELECT datasource, status FROM movie_bronze")) == [
        ("feed", "repaired"),
        ("studio", "loaded"),
    ]
    assert sorted_tuples(lake.sql("SELECT id, runtime FROM movie_gold")) == [
        (1, 100),
        (2, 77),
    ]
    assert sorted_tuples(
        lake.sql("SELECT genre_name, movie_count FROM genre_dimension")
    ) == [("Drama", 2)]
    capsys.readouterr()
    run_job("sql", "SELECT title FROM movie_silver WHERE repaired")
    assert "Title 2" in capsys.readouterr().out


def test_wide_ingest_salvage_and_rollback(run_job, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "movie_1.json").write_text(landing_file_content(movie(1, Rating=4)))
    # Simulate a truncated file.
    (landing_dir / "movie_2.json").write_text(landing_file_content(movie(2))[:-1])

    run_job("ingest-wide", "--landing", landing_dir, "--datasource", "studio")
    run_job("load-wide")
    assert sorted_tuples(
        lake.sql("SELECT movie_id, extras['Rating'] FROM movie_silver_wide")
    ) == [(1, "4")]

    run_job("salvage-landing", "--landing", landing_dir, "--datasource", "studio")
    assert sorted_tuples(lake.sql("SELECT movies.id FROM movie_bronze")) == [(2,)]
    run_job("roll-back", "--datasource", "studio")
    assert sorted_tuples(lake.sql("SELECT movies.id FROM movie_bronze")) == []


def test_tracker_jobs(run_job, lake, tmp_path):
    # The user ID is synthetic test data.
    (tmp_path / "messages.jsonl").write_text(
        "\n".join([reading(7), reading("someone", steps=5), "PING"])
    )
    add_input_file(tmp_path, "tracker_users", [("someone", "7")])
    users_path = input_path(str(tmp_path), "tracker_users")

    run_job(
        "ingest-tracker", "--lines", tmp_path / "messages.jsonl", "--datasource", "hub"
    )
    run_job("load-tracker", "--users", users_path)
    run_job("load-tracker", "--users", users_path)
    run_job("build-tracker-gold", "--users", users_path)

    assert sorted_tuples(lake.sql("SELECT status FROM tracker_bronze")) == [
        ("loaded",),
        ("quarantined",),
        ("repaired",),
    ]
    assert sorted_tuples(lake.sql("SELECT device_id, steps FROM tracker_silver")) == [
        (7, 5),
        (7, 10),
    ]
    assert sorted_tuples(
        lake.sql("SELECT device_id, total_steps FROM tracker_daily_steps")
    ) == [(7, 15)]

    add_input_file(tmp_path / "later", "tracker_users", [])
    run_job(
        "erase-wearers", "--users", input_path(str(tmp_path / "later"), "tracker_users")
    )
    assert sorted_tuples(
        lake.sql(
            "SELECT value FROM tracker_bronze UNION ALL SELECT value FROM tracker_silver"
        )
    ) == [("PING",)]


def test_landing_files_are_streamed_through_bronze_into_silver(run_job, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    run_job("watch-landing", "--landing", landing_dir, "--datasource", "studio")
    for movie_id in (2, 3):
        (landing_dir / f"movie_{movie_id}.json").write_text(
            landing_file_content(movie(1), movie(movie_id, RunTime=-77))
        )
        run_job("watch-landing", "--landing", landing_dir, "--datasource", "studio")
        run_job("compact-table", "stream_movie_bronze")

    assert (
        sorted_tuples(lake.sql("SELECT datasource FROM stream_movie_bronze"))
        == [("studio",)] * 4
    )
    assert sorted_tuples(
        lake.sql("SELECT movie_id, runtime FROM stream_movie_silver")
    ) == [(1, 100), (2, 77), (3, 77)]


def test_feed_and_tracker_streams(run_job, lake, tmp_path):
    add_input_file(tmp_path, "movie_lines", [(1, at(), feed_line(movie(1)))])
    add_input_file(tmp_path, "tracker_raw", [(1, at(), reading(7)), (2, at(), None)])
    add_input_file(tmp_path, "tracker_users", [])

    run_job("watch-feed", "--data", tmp_path)
    run_job(
        "watch-tracker",
        "--data",
        tmp_path,
        "--users",
        input_path(str(tmp_path), "tracker_users"),
    )

    assert sorted_tuples(
        lake.sql("SELECT id, deliveries FROM stream_latest_movies")
    ) == [(1, 1)]
    assert sorted_tuples(
        lake.sql("SELECT movie_id, genre_id FROM stream_movie_genre")
    ) == [(1, 18)]
    assert sorted_tuples(lake.sql("SELECT device_id FROM stream_tracker_silver")) == [
        (7,)
    ]
    assert sorted_tuples(lake.sql("SELECT total_steps FROM stream_hourly_steps")) == [
        (10,)
    ]
    assert (
        sorted_tuples(lake.sql("SELECT quarantined_share FROM stream_quarantine_rate"))
        == [(0.5,)] * 6
    )


def test_query_writes_full_result_and_fails_if_output_exists(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "profile")
    args = cli.build_parser().parse_args(
        ["--output", output_path, "query", "movie_column_profile", "--data", data_dir]
    )
    cli.run(spark, args)
    with pytest.raises(Exception, match="already exists"):
        cli.run(spark, args)
    assert spark.read.parquet(output_path).count() == 9


def test_passes_master_and_config_to_session_builder(spark, lake, monkeypatch, capsys):
    calls = []

    def fake_build_session(*args):
        calls.append(args)
        return spark

    monkeypatch.setattr(cli, "build_session", fake_build_session)
    options = ["--master", "local[2]", "--set", "spark.sql.shuffle.partitions", "3"]
    cli.main(
        [
            *options,
            "sql",
            "--root",
            lake.root,
            "--database",
            lake.database,
            "SELECT 6 * 7 AS answer",
        ]
    )
    assert calls == [("local[2]", {"spark.sql.shuffle.partitions": "3"})]
    assert "42" in capsys.readouterr().out


def test_queries_are_listed(capsys):
    cli.main(["queries"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
