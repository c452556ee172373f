"""Comparing query results with DuckDB's."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from silverscreen.crosscheck import add_shared_ctes
from silverscreen.sources.inputs import SCHEMAS, input_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a complete statement over the input tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(input_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_with_shared_relations(statement: str, data_dir: str) -> pa.Table:
    """Run a statement that may use the shared relations."""
    return run_sql(add_shared_ctes(statement), data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Both hold the same rows equally often, in the expected columns and types. Floats may differ by rounding."""
    actual = actual.select(expected.column_names)
    assert _types(actual) == _types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, as sorted tuples with nulls first."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return sorted((tuple(row) for row in collected), key=_sort_key)


def _types(table: pa.Table) -> list[str]:
    return [
        "timestamp" if pa.types.is_timestamp(kind) else str(kind)
        for kind in table.schema.types
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def plain(column: pa.ChunkedArray) -> list:
        if pa.types.is_temporal(column.type):
            column = column.cast(
                pa.int64() if pa.types.is_timestamp(column.type) else pa.int32()
            )
        return column.to_pylist()

    return sorted(zip(*map(plain, table.columns), strict=True), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    def key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float) and math.isnan(value):
            return (2,)
        return (
            1,
            value if isinstance(value, int | float | str | datetime) else str(value),
        )

    return tuple(map(key, row))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
