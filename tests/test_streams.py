"""Tests for the streaming jobs, whose output must not depend on arrival order, batch boundaries or failures."""

import random
from collections.abc import Callable
from threading import current_thread, main_thread
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from silverscreen.sources.inputs import read_input, stream_input
from silverscreen.sources.landing import stream_landing
from silverscreen.sources.tables import Table
from silverscreen.streaming import movies, tables, tracker
from silverscreen.streaming.runner import Pace, await_all, start_stream
from tests.building import (
    add_input_file,
    at,
    landing_file_content,
    feed_line,
    movie,
    reading,
)
from tests.comparing import sorted_tuples
from tests.odd_rows import EDGE_CASE_TABLES


class StreamCase(NamedTuple):
    query: Callable
    input_name: str
    start: Callable
    result: Callable
    writes_per_batch: int


STREAMS = [
    StreamCase(
        movies.stream_movie_files_to_bronze,
        "movie_files",
        movies.start_file_ingest,
        movies.ingested_elements,
        2,
    ),
    StreamCase(
        movies.stream_movie_silver,
        "movie_bronze",
        movies.start_silver_load,
        movies.loaded_movies,
        2,
    ),
    StreamCase(
        movies.stream_genre_bridge,
        "movie_lines",
        movies.start_bridge_load,
        movies.loaded_bridge,
        1,
    ),
    StreamCase(
        movies.stream_movie_upsert,
        "movie_lines",
        movies.start_catalogue_upsert,
        movies.latest_movies,
        1,
    ),
    StreamCase(
        tracker.stream_tracker_silver,
        "tracker_raw",
        tracker.start_reading_load,
        tracker.routed_messages,
        2,
    ),
    StreamCase(
        tracker.stream_tracker_hourly_steps,
        "tracker_raw",
        tracker.start_hourly_steps,
        tracker.hourly_steps,
        1,
    ),
    StreamCase(
        tracker.stream_quarantine_rate,
        "tracker_raw",
        tracker.start_quarantine_rate,
        tracker.quarantine_rates,
        1,
    ),
]


def fail_after(table_count: int, monkeypatch: pytest.MonkeyPatch) -> None:
    """Inject a failure after a micro-batch writes to `table_count` tables, before the stream commits the batch."""
    written_tables = []

    def inject_failure(write: Callable) -> Callable:
        def write_then_fail(table: Table, *args, **options) -> None:
            write(table, *args, **options)
            if (
                current_thread() is not main_thread()
                and table.name not in written_tables
            ):
                written_tables.append(table.name)
                if len(written_tables) == table_count:
                    raise RuntimeError("made-up failure")

        return write_then_fail

    for name in ("overwrite", "append"):
        monkeypatch.setattr(Table, name, inject_failure(getattr(Table, name)))


def test_landing_files_are_ingested_exactly_once(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The truncated file is synthetic test data.
    first_batch = {
        "movie_a.json": landing_file_content(movie(1), None),
        "trailer_a.json": landing_file_content(movie(2)),
    }
    later_batch = {
        "movie_b.json": first_batch["movie_a.json"],
        "movie_cut.json": '{"movie": [',
    }
    for files in (first_batch, {"movie_no bytes+.json": ""}, later_batch, {}):
        for name, content in files.items():
            (landing_dir / name).write_text(content)
        movies.start_file_ingest(
            lake, stream_landing(spark, str(landing_dir), "movie_")
        ).awaitTermination()

    elements_df = movies.ingested_elements(lake)
    expected = [
        (name, *element)
        for name in ("movie_a.json", "movie_b.json")
        for element in [(1, 1), (2, None)]
    ]
    assert sorted_tuples(elements_df, "file_name", "element_no", "id") == expected
    assert (
        elements_df.select("file_name", "ingesttime").dropna().distinct().count() == 2
    )
    corrupt_files = sorted_tuples(
        lake[tables.CORRUPT_FILES].read(), "file_name", "content"
    )
    assert corrupt_files == [
        ("movie_cut.json", '{"movie": ['),
        ("movie_no bytes+.json", ""),
    ]


def test_upsert_batch_writes_only_changed_movies(spark, lake, tmp_path):
    for day, count in enumerate([100_000, 200]):
        lines = [
            (movie_id, at(day), feed_line({"Id": movie_id, "RunTime": day}))
            for movie_id in range(count)
        ]
        add_input_file(tmp_path, "movie_lines", lines)
        stream_df = stream_input(spark, str(tmp_path), "movie_lines")
        movies.start_catalogue_upsert(
            lake, stream_df, Pace(partitions=2)
        ).awaitTermination()

    changes = lake[tables.MOVIE_CHANGES]
    expected = [(0, 1, 99_800), (1, 2, 200)]
    assert sorted_tuples(changes.read().groupBy("batch_id").count()) == [
        (0, 100_000),
        (1, 200),
    ]
    assert changes.superseded_folders() == []
    assert (
        sorted_tuples(
            movies.latest_movies(lake).groupBy("runtime", "deliveries").count()
        )
        == expected
    )
    movies.compact_catalogue(lake)
    assert (
        sorted_tuples(changes.read().groupBy("movies.runtime", "deliveries").count())
        == expected
    )


def test_micro_batches_add_no_extra_partitions_to_tracker_silver(spark, lake, tmp_path):
    add_input_file(tmp_path, "tracker_users", [])
    add_input_file(tmp_path, "tracker_raw", [])
    users_df = read_input(spark, str(tmp_path), "tracker_users")
    stream_df = stream_input(spark, str(tmp_path), "tracker_raw")
    query = tracker.start_reading_load(
        lake, stream_df, users_df, Pace(interval="100 milliseconds", partitions=1)
    )
    try:
        for batch_index in range(3):
            add_input_file(tmp_path, "tracker_raw", [(batch_index, at(), reading(7))])
            query.processAllAvailable()
            assert lake[tables.TRACKER_SILVER].read().count() == batch_index + 1
    finally:
        query.stop()
    assert sorted_tuples(lake.sql("SHOW PARTITIONS stream_tracker_silver")) == [
        ("p_eventdate=2024-02-01",)
    ]


def test_late_reading_updates_hourly_aggregate(spark, lake, tmp_path):
    add_input_file(tmp_path, "tracker_raw", [(1, at(), reading(7))])
    config = Pace(interval="100 milliseconds", partitions=1)
    query = tracker.start_hourly_steps(
        lake, stream_input(spark, str(tmp_path), "tracker_raw"), config
    )
    try:
        query.processAllAvailable()
        assert sorted_tuples(
            tracker.hourly_steps(lake), "readings", "devices", "total_steps"
        ) == [(1, 1, 10)]
        add_input_file(
            tmp_path,
            "tracker_raw",
            [(2, at(400), reading(7)), (3, at(400), reading(7, steps=5))],
        )
        query.processAllAvailable()
        assert sorted_tuples(
            tracker.hourly_steps(lake), "readings", "devices", "total_steps"
        ) == [(2, 1, 15)]
    finally:
        query.stop()


def test_await_all_stops_remaining_streams_when_one_fails(spark, lake, tmp_path):
    add_input_file(tmp_path, "tracker_raw", [(1, at(), reading(7))])
    stream_df = stream_input(spark, str(tmp_path), "tracker_raw")
    config = Pace(interval="100 milliseconds")
    healthy_query = start_stream(
        lake, "healthy", stream_df, lambda batch_df, _: None, config
    )
    failing_query = start_stream(
        lake, "broken", stream_df, lambda batch_df, _: 1 / 0, config
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_quarantine_tables_preserve_original_payloads(spark, lake, tmp_path):
    for name, rows in EDGE_CASE_TABLES.items():
        add_input_file(tmp_path, name, rows)
    data_dir = str(tmp_path)
    config = Pace(partitions=1)
    users_df = read_input(spark, data_dir, "tracker_users")
    movies.start_silver_load(
        lake, stream_input(spark, data_dir, "movie_bronze"), config
    ).awaitTermination()
    tracker.start_reading_load(
        lake, stream_input(spark, data_dir, "tracker_raw"), users_df, config
    ).awaitTermination()

    quarantined_df = (
        lake[tables.MOVIE_QUARANTINE].read().filter(F.col("movies.id").isin(1, 2, 3))
    )
    assert sorted_tuples(quarantined_df, "verdict", "movies.runtime") == [
        ("quarantined", -90),
        ("undetermined", None),
    ]
    payloads = {
        value
        for (value,) in sorted_tuples(lake[tables.TRACKER_QUARANTINE].read(), "value")
    }
    assert {
        reading("stranger"),
        reading("two-devices", steps=4),
        "<html></html>",
    } <= payloads
    assert reading("single") not in payloads
