"""Tests for report and repair queries on small inputs with hand-computed expected results."""

from collections import Counter
from datetime import date
from typing import NamedTuple

import pytest

from silverscreen.registry import all_queries
from tests.building import (
    COMEDY,
    DRAMA,
    add_input_file,
    at,
    landing_file_content,
    movie,
    movie_row,
    reading,
    tracker_row,
)

FEB_1, FEB_2 = date(2024, 2, 1), date(2024, 2, 2)
# The user IDs are synthetic test data.
USERS = [
    ("one", "1"),
    ("twice", "2"),
    ("twice", "02"),
    ("both", "3"),
    ("both", "4"),
    ("none", "unpaired"),
    (None, "5"),
]


class Example(NamedTuple):
    inputs: dict[str, list[tuple]]
    rows: list[tuple]


def bronze(*documents: dict | tuple | None) -> dict:
    return {
        "movie_bronze": [
            row if isinstance(row, tuple) else movie_row(row) for row in documents
        ]
    }


def files(**contents: str) -> dict:
    return {
        "movie_files": [(name, at(), content) for name, content in contents.items()]
    }


def tracker_inputs(*values: str | tuple | None) -> dict:
    rows = [row if isinstance(row, tuple) else tracker_row(row) for row in values]
    return {"tracker_bronze": rows, "tracker_users": USERS}


def hour(hour_of_day: int, day: int = 1) -> str:
    return f"2024-02-{day:02d}T{hour_of_day:02d}:00:00"


def genre(genre_id: int, name: str | None) -> dict:
    return {"id": genre_id, "name": name}


EXAMPLES = {
    "movie_unit_repair": Example(
        bronze(
            movie(1, RunTime=-5430, Budget=2.5),
            movie(2, RunTime=1000, Budget=1000.0),
            movie(3, Budget=0.0),
        ),
        [
            (1, "Title 1", "runtime", -5430.0, 91),
            (1, "Title 1", "budget", 2.5, 2_500_000),
        ],
    ),
    "movie_missing_fields": Example(
        bronze(
            movie(1, Title=""),
            *[movie(2, Title=None, Budget=3e9)] * 2,
            movie_row(movie(3, Price=None), "loaded"),
        ),
        [("", 1, 1), ("title,budget", 2, 1)],
    ),
    "landing_file_yield": Example(
        files(
            movie_a=landing_file_content(movie(1), movie(1), None),
            movie_b=landing_file_content(movie(1), movie(2, RunTime=-1)),
        ),
        [("movie_a", 3, 2, 0, 1, 2), ("movie_b", 2, 1, 1, 0, 1)],
    ),
    "tracker_name_repair": Example(
        tracker_inputs(
            *[
                reading(7, name="Ann"),
                reading("?", name="Ann"),
                reading("?", name="Ann"),
                reading("one", name="Ann"),
            ],
            *[
                reading(8, name="Bo"),
                reading(9, name="Bo"),
                reading("both", name="Bo"),
                "PING",
            ],
        ),
        [
            (reading("?", name="Ann"), "Ann", 7, 2),
            (reading("both", name="Bo"), "Bo", None, 1),
        ],
    ),
    "tracker_step_spikes": Example(
        tracker_inputs(
            *(
                reading(device_id, hour(hour_of_day), 10)
                for device_id in (7, 8)
                for hour_of_day in range(5)
            ),
            *[
                reading(7, hour(12), 101),
                reading(8, hour(12), 100),
                reading(9, hour(1), 1),
                reading(9, hour(2), 999),
            ],
        ),
        [(7, at(0.5), 101, 10.0)],
    ),
    "tracker_layer_reconciliation": Example(
        tracker_inputs(
            reading(7), reading("one"), reading("twice"), reading("stranger"), None
        ),
        [(FEB_2, 5, 1, 2, 2, 4)],
    ),
    "genre_financials": Example(
        bronze(
            movie(1, Budget=5.0, Revenue=3e6, genres=[DRAMA, DRAMA]),
            movie(2, Budget=4e6, Revenue=4e6),
            movie_row(movie(2, Revenue=9e9), day=-1),
            movie(3, Budget=None, Revenue=0.0, genres=[DRAMA, COMEDY]),
        ),
        [(18, 3, 5_000_000, 7e6, 2.0), (35, 1, None, None, None)],
    ),
    "genre_top_revenue": Example(
        bronze(
            *map(movie, range(1, 12)),
            movie(12, Revenue=3e9),
            movie(13, Revenue=0.0, genres=[COMEDY]),
        ),
        [
            (18, 1, 12, "Title 12", 3e9),
            *((18, n + 1, n, f"Title {n}", 5e6) for n in range(1, 10)),
        ],
    ),
    "genre_pair_counts": Example(
        bronze(
            movie(1),
            movie(1, genres=[COMEDY]),
            movie(2),
            movie(3, genres=[DRAMA] * 2),
            movie(4, genres=[COMEDY]),
        ),
        [(18, 35, 1, 3, 2, 0.25)],
    ),
    "genre_name_repair": Example(
        bronze(
            movie(1, genres=[genre(18, " "), genre(18, None), genre(99, "")]),
            movie_row(
                movie(
                    2, genres=[genre(18, "drama"), genre(18, " Drama "), genre(18, "")]
                ),
                "loaded",
            ),
        ),
        [(1, 18, "Drama", "repaired"), (1, 99, None, "unknown")],
    ),
    "language_budget_floor_impact": Example(
        bronze(movie(1), movie(1), movie(2, OriginalLanguage=" EN", Budget=-5.9), None),
        [
            ("en", 2, 0, 1, 1_999_995, 3_000_000),
            ("unknown", 1, 1, 0, 0, 0),
            ("ALL", 3, 1, 1, 1_999_995, 3_000_000),
        ],
    ),
    "movie_identity_clusters": Example(
        bronze(
            *[
                movie(1),
                movie(2, Title=" TITLE 1", RunTime=-100),
                movie(3, Overview="overview 2"),
            ],
            *[movie(4, Title="Title 1", RunTime=99), movie(5, Title="Overview 1")],
        ),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    ),
    "movie_refresh_diff": Example(
        bronze(movie(1), movie(2), movie(3))
        | files(
            movie_a=landing_file_content(
                movie(2, Extra=1), movie(3), movie(3, Price=1), movie(4)
            ),
            trailer=landing_file_content(movie(1)),
        ),
        [
            (1, "removed", 1, 0, 0),
            (2, "same", 1, 1, 1),
            (3, "changed", 1, 2, 1),
            (4, "added", 0, 1, 0),
        ],
    ),
    "movie_load_counts": Example(
        bronze(
            *[movie(1, RunTime=0, Budget=1e6)] * 2,
            *[
                movie(2, RunTime=-1, Budget=999_999.9),
                movie(3, Price=float("nan")),
                None,
            ],
            movie_row(movie(4), "loaded"),
        ),
        [(5, 3, 4, 2, 1, 1, 2, 1, 1)],
    ),
    "movie_layer_reconciliation": Example(
        bronze(
            movie(1),
            movie(1),
            None,
            movie_row(movie(1), day=1),
            movie_row(movie(2, RunTime=-1), "loaded", 1.99),
        ),
        [(FEB_1, 3, 1, 0, 1, 1, 1), (FEB_2, 2, 0, 1, 0, 1, 2)],
    ),
    "bronze_status_audit": Example(
        bronze(
            movie(1),
            movie_row(movie(1), "loaded"),
            movie_row(movie(2, RunTime=-1), "loaded"),
            movie(3),
        ),
        [
            (1, "Title 1", 100, "loaded", 2, 1, 0, "partly_done"),
            (2, "Title 2", -1, "quarantined", 1, 0, 1, "wrong"),
        ],
    ),
    "bridge_join_counts": Example(
        bronze(
            *[movie(1)] * 3,
            movie(1, Price=1.0),
            movie(2, genres=[None, genre(2**40, "Epic")]),
        ),
        [(18, 4, 10, 1), (None, 2, 2, 2)],
    ),
    "movie_rule_scorecard": Example(
        bronze(
            movie(1, Budget=None),
            movie(2**31, Budget=None, RunTime=-1, genres=[None]),
            None,
            None,
        ),
        [
            ("feed", "runtime", 1, 1, 2, 0.5),
            ("feed", "budget", 0, 0, 4, None),
            ("feed", "id", 1, 3, 0, 0.75),
            ("feed", "genres", 1, 3, 0, 0.75),
        ],
    ),
    "movie_cast_losses": Example(
        bronze(
            *[movie(1, Budget=-1.5, Revenue=2.0**31)] * 2, movie(2, Revenue=-(2.0**31))
        ),
        [
            (1, "Title 1", "budget", -1.5, -1, "fraction"),
            (1, "Title 1", "revenue", 2.0**31, None, "overflow"),
        ],
    ),
    "movie_id_conflicts": Example(
        bronze(
            movie(1),
            movie(1),
            movie(1, Price=None),
            movie(1, Title="title 1", genres=[]),
            movie(2),
            movie(2),
        ),
        [(1, 3, 4, "title,price,genres")],
    ),
    "tracker_quality_report": Example(
        tracker_inputs(
            *[
                None,
                "PING",
                reading("one", None, None),
                reading(7, hour(0), -1, hour=0),
            ],
            *[reading(7, "2024-01-31T23:59:59", day=1), reading(7, hour(1, day=2))],
        ),
        [("hub", FEB_2, 6, 2, 1, 2, 1, 1, 1, 1)],
    ),
    "tracker_lookup_audit": Example(
        tracker_inputs(
            reading("both"),
            tracker_row(reading("both"), "quarantined"),
            tracker_row(reading("none"), "loaded"),
        ),
        [
            ("twice", "repeated", 2, 1, 0),
            ("both", "several_devices", 2, 2, 2),
            ("none", "no_device", 1, 0, 0),
        ],
    ),
    "tracker_step_trends": Example(
        tracker_inputs(
            *[
                reading(7, hour(1), 10),
                reading(7, hour(1), 10),
                reading("07", hour(2), 20),
                reading(7, hour(3), -1),
            ],
            *[reading(7, hour(1, day=7), 10), reading(7, hour(1, day=8), 0)],
        ),
        [
            (7, FEB_1, 30, None, None, 30.0),
            (7, date(2024, 2, 7), 10, 6, -20, 20.0),
            (7, date(2024, 2, 8), 0, 1, -10, 5.0),
        ],
    ),
    "tracker_steps_repair": Example(
        tracker_inputs(
            *[
                reading(7, hour(0), 10),
                reading(7, hour(0), -9),
                reading(7, hour(6), None),
                reading(7, hour(12), -1),
            ],
            *[
                reading(7, hour(13), 15),
                reading(7, hour(18), None),
                reading(8, hour(0), None),
            ],
        ),
        [
            (7, at(0.25), None, 12.5),
            (7, at(0.5), -1, 12.5),
            (7, at(0.75), None, 15.0),
            (8, at(), None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    for table, rows in EXAMPLES[name].inputs.items():
        add_input_file(tmp_path, table, rows)
    result = all_queries()[name](spark, str(tmp_path)).toArrow().to_pylist()
    assert Counter(tuple(row.values()) for row in result) == Counter(
        EXAMPLES[name].rows
    )
