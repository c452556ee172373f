"""Schema evolution in the wide bronze table: old and new values are preserved and can be loaded into silver."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from silverscreen.functions.extras import get_extra_field, json_string
from silverscreen.functions.movies import DOCUMENT, DOCUMENT_JSON
from silverscreen.layout import MOVIE_BRONZE_WIDE, MOVIE_SILVER_WIDE
from silverscreen.plans.movies.evolution import (
    VIEW_FIELDS,
    bronze_schema_evolution,
    ingest_with_schema_evolution,
    movie_extra_fields_to_silver,
)
from silverscreen.plans.movies.silver import load_silver
from silverscreen.sources.inputs import input_path
from tests.building import (
    add_input_file,
    at,
    data_files,
    landing_file_content,
    movie,
    movie_row,
)
from tests.comparing import sorted_tuples, run_sql_with_shared_relations
from tests.plain_json import conform_to_type, load_object

INT_RANGE = range(-(2**31), 2**31)


def ingest_delivery(lake, landing_dir: Path, *documents: object) -> dict[str, tuple]:
    """Ingest one batch into a reopened lake, simulating a new process, and return the added or widened fields."""
    landing_dir.mkdir()
    (landing_dir / "movie_1.json").write_text(landing_file_content(*documents))
    changes = (
        ingest_with_schema_evolution(lake.reopen(), str(landing_dir))
        .filter("change_kind <> 'kept'")
        .collect()
    )
    return {row.field_name: (row.change_kind, row.type_after) for row in changes}


def test_schema_evolution_widens_only_unknown_fields_without_rewriting_files(
    lake, tmp_path
):
    assert ingest_delivery(lake, tmp_path / "1", movie(1, Rating=4), None) == {
        "Rating": ("added", "bigint")
    }
    initial_files = data_files(lake.path(MOVIE_BRONZE_WIDE.name))
    assert ingest_delivery(lake, tmp_path / "2", movie(2, Studio={"city": "Rome"})) == {
        "Studio": ("added", "string")
    }
    assert ingest_delivery(lake, tmp_path / "3", movie(3, Rating=4.5, RunTime=-7)) == {
        "Rating": ("widened", "double")
    }
    assert sorted_tuples(
        lake.sql("SELECT movies.Rating FROM movie_documents").dropna()
    ) == [(4.0,), (4.5,)]
    mistyped_movie = movie(4, Rating={"stars": 5}, Budget="N/A")
    assert ingest_delivery(lake, tmp_path / "4", mistyped_movie) == {
        "Rating": ("widened", "string")
    }

    assert sorted_tuples(
        lake.sql(
            "SELECT movies.id, movies.budget, movies.Rating, misfits['Budget'] FROM movie_documents"
        )
    ) == [
        (None, None, None, None),
        (1, 2e6, "4", None),
        (2, 2e6, None, None),
        (3, 2e6, "4.5", None),
        (4, None, '{"stars":5}', '"N/A"'),
    ]
    assert initial_files < data_files(lake.path(MOVIE_BRONZE_WIDE.name))
    assert lake[MOVIE_BRONZE_WIDE].superseded_folders() == []

    load_silver(lake, bronze=MOVIE_BRONZE_WIDE, silver=MOVIE_SILVER_WIDE)
    silver_df = lake[MOVIE_SILVER_WIDE].read()
    silver_rows = sorted_tuples(
        silver_df.select(
            "movie_id",
            "runtime",
            get_extra_field("Rating"),
            json_string(get_extra_field("Studio", "city")),
        )
    )
    assert silver_rows == [
        (1, 100, "4", None),
        (2, 100, None, "Rome"),
        (3, 7, "4.5", None),
        (4, 100, '{"stars":5}', None),
    ]
    assert sorted_tuples(
        lake.sql("SELECT extras FROM movie_bronze_wide WHERE status = 'quarantined'")
    ) == [({"Rating": "4.5"},)]


def test_dynamic_and_conflicting_keys_stay_queryable_with_bounded_schema(
    lake, tmp_path
):
    votes_by_user = {f"user{i}": i for i in range(VIEW_FIELDS + 100)}
    extra_fields = {
        "title": "a",
        "note": "c",
        "Note": "d",
        "odd key.": "e",
        "Votes": votes_by_user,
    }
    assert (
        ingest_delivery(lake, tmp_path / "1", movie(1) | extra_fields).keys()
        == extra_fields.keys()
    )
    [row] = lake.sql("SELECT movies, extras FROM movie_documents").collect()
    assert list(row.movies.asDict()) == [*DOCUMENT.names, "Note", "Votes"]
    assert row.movies.title == "Title 1"
    assert {key: json.loads(text) for key, text in row.extras.items()} == extra_fields

    assert (
        ingest_delivery(lake, tmp_path / "2", movie(2) | votes_by_user).keys()
        == votes_by_user.keys()
    )
    assert (
        len(lake.sql("SELECT movies.* FROM movie_documents").columns)
        == len(DOCUMENT) + VIEW_FIELDS
    )


def test_report_counts_existing_and_incoming_rows(spark, data_dir):
    count_query = "SELECT count(title) AS filled FROM documents WHERE origin IN ('bronze', 'file')"
    [expected] = run_sql_with_shared_relations(count_query, data_dir).to_pylist()
    fields = {
        row.field_name: row
        for row in bronze_schema_evolution(spark, data_dir).collect()
    }
    assert (
        {name for name, row in fields.items() if row.change_kind == "kept"}
        == set(DOCUMENT_JSON.names)
        < set(fields)
    )
    assert fields["Title"].filled_rows == expected["filled"]


def test_extras_are_compared_as_json_values(spark, tmp_path):
    extras = [
        '"Rating": {"score": 15, "by": ["a", 0.5]}, "Tagline": "é"',
        r'"Tagline":"\u00e9","Rating":{"by":["\u0061",5e-1],"score":1.50E1},"Restored":null',
        '"Rating": "15", "Tagline": 7, "Restored": "true"',
        '"Rating": 1, "Rating": 15, "Restored": false',
        '"Rating": 150, "Restored": false',
        '"Tagline": null',
    ]
    elements = ",".join(f'{{"Id": 1, "RunTime": -5, {text}}}' for text in extras)
    add_input_file(
        tmp_path, "movie_files", [("movie_1", at(), f'{{"movie": [{elements}]}}')]
    )
    add_input_file(
        tmp_path,
        "movie_bronze",
        [movie_row({"Id": 1, "RunTime": -5}), movie_row(movie(2), "quarantined")],
    )
    silver_df = movie_extra_fields_to_silver(spark, str(tmp_path))
    assert sorted_tuples(
        silver_df, "runtime", "extra_keys", "tagline", "restored", "rating"
    ) == [
        (5, "", None, None, None),
        (5, "Rating,Restored", None, False, 15.0),
        (5, "Rating,Restored", None, False, 150.0),
        (5, "Rating,Restored,Tagline", None, None, None),
        (5, "Rating,Tagline", "é", None, 15.0),
    ]


def test_silver_with_extras_matches_python_reference(spark, data_dir):
    def read_input_rows(name: str) -> list[dict]:
        return pq.read_table(input_path(data_dir, name)).to_pylist()

    pending_movies = [
        row["movies"]
        for row in read_input_rows("movie_bronze")
        if row["status"] == "new"
    ]
    documents = [
        (list(known_fields.values()), {})
        for known_fields in filter(None, pending_movies)
    ]
    for file in read_input_rows("movie_files"):
        elements = (
            (load_object(file["content"]) or {}).get("movie")
            if "movie_" in file["file_name"]
            else None
        )
        for element in filter(None, elements or []):
            extras = {
                key: element[key]
                for key in element.keys() - DOCUMENT_JSON.names
                if element[key] is not None
            }
            documents.append(
                (list(conform_to_type(element, DOCUMENT_JSON).values()), extras)
            )
    distinct_documents = {
        json.dumps(document, sort_keys=True): document for document in documents
    }.values()
    loadable_documents = [
        (known_fields, extras)
        for known_fields, extras in distinct_documents
        if known_fields[5] is not None and known_fields[5] in INT_RANGE
    ]
    expected = Counter(
        (known_fields[1], ",".join(sorted(extras)), extras.get("Tagline"))
        for known_fields, extras in loadable_documents
    )

    silver_df = movie_extra_fields_to_silver(spark, data_dir)
    assert (
        Counter(sorted_tuples(silver_df, "title", "extra_keys", "tagline")) == expected
    )
