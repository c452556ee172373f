"""Edge-case input tables. The malformed payloads and user IDs are synthetic test data."""

import math

from silverscreen.plans.movies.rollback import FAULTY_FEED
from tests.building import (
    COMEDY,
    DRAMA,
    at,
    landing_file_content,
    feed_line,
    movie,
    movie_row,
    reading,
    tracker_row,
)

INT_MAX = 2**31 - 1
ALL_NULL_MOVIE = dict.fromkeys(movie(0))

DOCUMENTS = [
    movie(1),
    movie(1),
    movie(1, Price=9.5),
    movie(
        2, RunTime=-90, Budget=10.0, Revenue=2_787_965_087.8, OriginalLanguage=" FR "
    ),
    movie(
        2, RunTime=-90, Budget=10.0, Revenue=2_787_965_087.8, OriginalLanguage=" FR "
    ),
    movie(3, RunTime=None, Budget=None, OriginalLanguage=""),
    movie(4, RunTime=0, Budget=999_999.9, genres=[]),
    movie(5, Budget=1_000_000.5, Revenue=0.0, genres=None),
    movie(6, RunTime=-INT_MAX - 1, Budget=INT_MAX + 0.9, Revenue=-INT_MAX - 1.9),
    movie(7, RunTime=INT_MAX + 1, Budget=INT_MAX + 1.0, Revenue=-5.0),
    movie(8, RunTime=-(2**63), Budget=-0.5),
    movie(9, genres=[DRAMA, COMEDY]),
    movie(9, genres=[COMEDY, DRAMA]),
    movie(
        10,
        genres=[
            None,
            DRAMA,
            DRAMA,
            {"id": None, "name": "Drama"},
            {"id": 2**40, "name": "Epic"},
        ],
    ),
    movie(
        11,
        genres=[
            {"id": 18, "name": " "},
            {"id": 35, "name": " comedy "},
            {"id": 99, "name": None},
        ],
    ),
    movie(12, genres=[None]),
    movie(12, genres=[{"id": None, "name": None}]),
    movie(13, Title="Caf\u00e9", Overview=None),
    movie(13, Title="Cafe\u0301", Overview=""),
    movie(14, Title='"Quoted"\n\\ \U0001f3ac', Overview="long " * 10_000),
    movie(14, Title="\uffee"),
    movie(15, Title=None, Overview="null"),
    movie(15, Title="null", Overview=None),
    movie(16, Title=" TITLE 1 ", RunTime=-100),
    movie(17, Overview="overview 16"),
    movie(18, Title="Overview 17"),
    movie(19, RunTime=-5430, Budget=23.4),
    movie(19, RunTime=1000, Budget=1000.0),
    movie(-20, OriginalLanguage="ALL"),
    movie(INT_MAX + 1),
    movie(2**53 + 1),
    movie(None),
    ALL_NULL_MOVIE,
    None,
    None,
]
# Values that Parquet can represent but JSON can't, plus two documents that differ only by 0.0 vs. -0.0.
BRONZE_ONLY_DOCUMENTS = [
    movie(30, Budget=math.nan, Revenue=math.inf, Price=math.nan),
    movie(30, Budget=math.nan, Revenue=math.inf, Price=math.nan),
    movie(30, Budget=-math.inf, Revenue=math.nan),
    movie(31, Budget=0.0),
    movie(31, Budget=-0.0),
]
LANDING_ONLY_DOCUMENTS = [
    movie(40, Budget="N/A", RunTime=1.5, Price="9.9", Rating={"stars": 4}),
    movie(41, Id="41", Title=1999, Overview=True, genres="Drama", Rating=4),
    movie(
        42,
        RunTime=2**63,
        genres=[7, "Drama", [DRAMA], {"id": "x", "name": 5}, COMEDY],
        Rating=4.0,
    ),
    movie(9, genres=[], title="another key", Rating="4"),
    movie(1, Budget=2_000_000, Tagline=None),
    {},
    7,
    '{"Id": 43}',
    [movie(44)],
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "[]",
    "7",
    "<html></html>",
    '{"a": 1} {"a": 2}',
    '{"a": 1}]',
    "{'a': 1}",
]

MESSAGES = [
    reading("7"),
    reading("7"),
    reading(7, steps=11),
    reading(" +007 ", "2024-02-01 11:00:00", -5),
    reading("7", "2024-02-01T12:00:00.250Z", None, day=1, month=2, hour=12),
    reading("7", "2024-02-02T01:30:00+02:00", 30, day=2, month=2, hour=1),
    reading("7", "2024-02-07T23:59:59", INT_MAX),
    reading("7", "2024-02-07T23:59:58", INT_MAX),
    reading("7", "2024-02-08T00:00:00", 0),
    reading("7", "2024-03-10T02:30:00", "n/a"),
    reading("-8", "1969-12-31T23:30:00", 1.5),
    *(
        reading(
            30, f"2024-02-01T0{hour}:00:00", 65_535 if hour == 5 else hour, name="Sole"
        )
        for hour in range(6)
    ),
    reading("two-devices", name="Sole"),
    reading(31, name=" "),
    reading(None, name=" "),
    reading("9", "2024-02-30T10:00:00"),
    reading("9", "2024-02-01"),
    reading("9", None, INT_MAX + 1, name=None),
    reading(str(INT_MAX + 1)),
    reading("7\n"),
    reading("\u0667"),
    reading(7.5),
    reading(""),
    reading(None),
    reading("single"),
    reading("single"),
    reading("SINGLE"),
    reading("twice", steps=3),
    reading("two-devices", steps=4),
    reading("unpaired"),
    reading("stranger"),
    reading("single", None),
    "{}",
    reading("7")[:-1],
    reading("7") + "x",
    *MALFORMED_PAYLOADS,
    None,
    None,
]

_STATUSES = ["new", "loaded", "quarantined", "new", "NEW"]
_LINES = [
    *map(feed_line, DOCUMENTS + LANDING_ONLY_DOCUMENTS + DOCUMENTS[:3]),
    *MALFORMED_PAYLOADS,
    feed_line(movie(1))[:-1],
    "{}",
]
_RAW = [
    (i, at(1 + i / 50), message)
    for i, message in enumerate([reading(7, steps=None), *MESSAGES[3:]])
]

EDGE_CASE_TABLES = {
    "movie_files": [
        ("movie_1.json", at(0), landing_file_content(*DOCUMENTS)),
        (
            "old_movie_copy",
            at(1),
            landing_file_content(*DOCUMENTS[:6]).replace("\n", "\r\n"),
        ),
        ("movie_strays.json", at(2), landing_file_content(*LANDING_ONLY_DOCUMENTS)),
        (
            "movie_ill_typed.json",
            at(3),
            landing_file_content(LANDING_ONLY_DOCUMENTS[0], movie(45)),
        ),
        ("Movie_2.json", at(3), landing_file_content(movie(50))),
        ("movies-3.json", at(3), "broken"),
        ("movie_cut.json", at(4), landing_file_content(movie(51), movie(52))[:-40]),
        ("movie_none.json", at(4), landing_file_content()),
        ("movie_null.json", at(4), '{"movie": null}'),
        ("movie_object.json", at(4), '{"movie": {"Id": 53}}'),
        ("movie_other.json", at(4), '{"Movie": [{"Id": 54}]}'),
        *(
            (f"movie_bad_{i}.json", at(5), payload)
            for i, payload in enumerate(MALFORMED_PAYLOADS)
        ),
    ],
    "movie_lines": [(100 - i, at(i % 4), line) for i, line in enumerate(_LINES)],
    "movie_bronze": [
        *(
            movie_row(document, "new", 1, FAULTY_FEED)
            for document in DOCUMENTS[2:] + BRONZE_ONLY_DOCUMENTS
        ),
        *(
            movie_row(
                document,
                _STATUSES[i % 5],
                [0, 0.99, 11, 1][i % 4],
                ["a", "A", ""][i % 3],
            )
            for i, document in enumerate(DOCUMENTS)
        ),
        movie_row(movie(60, RunTime=-1), "loaded"),
        movie_row(movie(61), "quarantined"),
        movie_row(movie(62), "new", 11),
    ],
    "tracker_raw": _RAW + _RAW[:4],
    "tracker_bronze": [
        *(
            tracker_row(message, "quarantined", 0.2, "other")
            for message in MESSAGES[2:]
        ),
        *(
            tracker_row(message, _STATUSES[i % 5], 1 + i % 3)
            for i, message in enumerate(MESSAGES * 2)
        ),
        tracker_row("", "new"),
        tracker_row("", "new"),
    ],
    "tracker_users": [
        ("single", "21"),
        ("twice", "22"),
        ("twice", " 022"),
        ("twice", None),
        ("two-devices", "23"),
        ("two-devices", "7"),
        ("unpaired", "unpaired"),
        ("7", "24"),
        ("", "25"),
        (None, "26"),
        ("idle", ""),
    ],
}
