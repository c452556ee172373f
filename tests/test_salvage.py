"""Tests for recovering records from synthetic corrupt files.

Results must match a brute-force reference that tries Python's JSON parser at every closing brace.
"""

import json
import random

import pyarrow.parquet as pq

from silverscreen.functions.movies import DOCUMENT_JSON
from silverscreen.layout import CORRUPT_FILES, MOVIE_BRONZE
from silverscreen.plans.movies.ingest import ingest_files
from silverscreen.plans.movies.salvage import (
    landing_file_salvage,
    recover_corrupt_files,
)
from silverscreen.sources.inputs import input_path
from tests.building import add_input_file, at, landing_file_content, movie
from tests.comparing import sorted_tuples
from tests.plain_json import conform_to_type, load_object


def brute_force_recover(data_dir: str) -> list[tuple]:
    recovered_rows = []
    for file in pq.read_table(input_path(data_dir, "movie_files")).to_pylist():
        name, content = file["file_name"], file["content"]
        if "movie_" not in name or load_object(content) is not None:
            continue
        for candidate in (
            content[: end + 1] + "]}" for end, char in enumerate(content) if char == "}"
        ):
            keys = (
                [key for key, _ in json.loads(candidate, object_pairs_hook=list)]
                if load_object(candidate)
                else []
            )
            if keys[-1:] == ["movie"] and keys.count("movie") == 1:
                elements = json.loads(candidate)["movie"]
                document = conform_to_type(elements[-1], DOCUMENT_JSON)
                genre_count = (
                    None if document["genres"] is None else len(document["genres"])
                )
                recovered_rows.append(
                    (
                        name,
                        len(elements),
                        document["Id"],
                        document["Title"],
                        document["Budget"],
                        genre_count,
                    )
                )
    return sorted(recovered_rows)


def collect_recovered_rows(spark, data_dir: str) -> list[tuple]:
    return sorted_tuples(
        landing_file_salvage(spark, data_dir),
        "file_name",
        "element_no",
        "id",
        "title",
        "budget",
        "genre_count",
    )


def test_recovery_matches_brute_force_on_generated_files(spark, data_dir):
    assert (
        collect_recovered_rows(spark, data_dir) == brute_force_recover(data_dir) != []
    )


def test_recovery_handles_corruption_at_any_offset(spark, tmp_path):
    rng = random.Random(4)
    elements = [
        movie(1, Title='}]"\\'),
        None,
        [movie(2)],
        "{}",
        movie(3, Budget="N/A", genres=None),
        7,
        {},
        movie(4),
    ]
    valid_json = json.dumps(
        {"x": {"movie": [{}]}, 'y"movie': [{}], "movie": elements, "z": [{"Id": 5}]}
    )
    payloads = [valid_json[:offset] for offset in range(len(valid_json))]
    payloads += [
        valid_json[:offset] + rng.choice('",{}[]\\\n') + valid_json[offset:]
        for offset in range(len(valid_json))
    ]
    payloads += [
        '{"movie": null, "movie": [{"Id": 1},',
        '{"movie": [{"Id": 1}], "movie": [{"Id": 2},',
        valid_json * 2,
    ]
    payloads += [
        r'{"\u006Dovie" : [{"Id": 1} {"Id": 2}]}',
        '[{"movie": [{"Id": 1}',
        "<html>{}</html>",
    ]
    payloads += [
        landing_file_content(*({"Id": movie_id} for movie_id in range(600)))[:-5]
    ]
    add_input_file(
        tmp_path,
        "movie_files",
        [(f"movie_{index}", at(), payload) for index, payload in enumerate(payloads)],
    )
    assert collect_recovered_rows(spark, str(tmp_path)) == brute_force_recover(
        str(tmp_path)
    )


def test_recovery_appends_to_bronze_idempotently(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    truncated_json = landing_file_content(movie(2), movie(3))[:-30]
    landing_dir.mkdir()
    (landing_dir / "movie_sound.json").write_text(landing_file_content(movie(1)))
    (landing_dir / "movie_cut.json").write_text(truncated_json)
    ingest_files(lake, str(landing_dir), "studio")
    for _ in range(2):
        recover_corrupt_files(lake, str(landing_dir), "studio")
        bronze_rows = sorted_tuples(
            lake[MOVIE_BRONZE].read(), "movies.id", "file_name", "datasource", "status"
        )
        assert bronze_rows == [
            (1, "movie_sound.json", "studio", "new"),
            (2, "movie_cut.json", "studio", "new"),
        ]
        assert sorted_tuples(lake[CORRUPT_FILES].read(), "content") == [
            (truncated_json,)
        ]
