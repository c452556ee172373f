"""Builders for small test inputs. All movies, people and devices in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverscreen.operators.documents import migrate_legacy_bronze
from silverscreen.sources.inputs import SCHEMAS, input_path

DRAMA = {"id": 18, "name": "Drama"}
COMEDY = {"id": 35, "name": "Comedy"}


def at(days: float = 0) -> datetime:
    """Return the timestamp `days` days after 2024-02-01 00:00 UTC."""
    return datetime(2024, 2, 1, tzinfo=UTC) + timedelta(days=days)


def movie(number: int | None, **changes: object) -> dict:
    """Build a valid movie document in the supplier's format, overriding fields with `changes`."""
    document = {
        "Id": number,
        "Title": f"Title {number}",
        "Overview": f"Overview {number}",
        "Budget": 2_000_000.0,
        "Revenue": 5_000_000.0,
        "RunTime": 100,
        "Price": 9.9,
        "OriginalLanguage": "en",
        "genres": [DRAMA],
    }
    return document | changes


def landing_file_content(*documents: object) -> str:
    """Serialise documents as the JSON content of a landing file."""
    return json.dumps({"movie": documents}, indent=2)


def feed_line(document: object) -> str:
    """Serialise a document as one JSON line of the update feed."""
    return json.dumps({"movies": document})


def reading(
    device_id: object,
    time: object = "2024-02-01T10:00:00",
    steps: object = 10,
    **extra_fields: object,
) -> str:
    """Build the JSON payload of a tracker message."""
    return json.dumps(
        {"time": time, "name": "Wearer", "device_id": device_id, "steps": steps}
        | extra_fields
    )


def movie_row(
    document: dict | None, status: str = "new", day: float = 0, feed: str = "feed"
) -> tuple:
    """Build a row of the legacy movie bronze table."""
    normalised_document = (
        None
        if document is None
        else {key.lower(): value for key, value in document.items()}
    )
    return feed, at(day), normalised_document, status


def tracker_row(
    value: str | None, status: str = "new", day: float = 1, hub: str = "hub"
) -> tuple:
    """Build a row of the legacy tracker bronze table."""
    return hub, at(day), status, value, at(day).date()


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(
        _to_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def movie_bronze(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `movie_row` tuples, migrated to the bronze schema the movie jobs expect."""
    return migrate_legacy_bronze(make_df(spark, SCHEMAS["movie_bronze"], rows))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, SCHEMAS[table_name], rows)


def add_input_file(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(input_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = file_path.with_name(f".{file_path.name}")
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), temp_path)
    temp_path.rename(file_path)


def with_injected_failure(column: str, condition: Column) -> Column:
    """Return an expression that raises an error for rows matching `condition` and otherwise yields the column."""
    return F.when(condition, F.raise_error("made-up failure")).otherwise(F.col(column))


def data_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files under a local directory."""
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def _to_arrow_table(schema_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
