"""Checks on the registered queries, with a fixture providing generated, edge-case and empty inputs."""

import inspect

import pyarrow as pa
import pytest
from silverscreen.registry import all_queries
from tests.building import add_input_file
from tests.odd_rows import EDGE_CASE_TABLES

QUERIES = all_queries()
# These queries have no SQL equivalent; each has dedicated tests.
WITHOUT_SQL = {
    "approx_bronze_distinct",
    "approx_movie_quantiles",
    "approx_resent_movies",
    "bronze_schema_evolution",
    "budget_estimate_model",
    "genre_suggestion_model",
    "landing_file_salvage",
    "movie_extra_fields_to_silver",
}


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, rows in EDGE_CASE_TABLES.items():
        add_input_file(edge_case_dir, name, rows[::2])
        add_input_file(edge_case_dir, name, rows[1::2])
        add_input_file(empty_dir, name, [])
    return {"generated": data_dir, "odd": str(edge_case_dir), "empty": str(empty_dir)}


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
