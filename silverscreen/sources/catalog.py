"""Spark catalog helpers for Parquet directories. All tables are external, so dropping one never deletes its files."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from silverscreen.sources.folders import Partition, write_options


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(location)}"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raises for a managed table, since Spark would also delete its files."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not an external table; choose another database")
    spark.sql(f"DROP TABLE {name}")


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Drop and recreate the table at `location`. Partitions are not visible until added with `add_partitions`."""
    partitioning = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    options = ", ".join(
        f"{_sql_literal(key)} = {_sql_literal(value)}"
        for key, value in write_options().items()
    )
    storage = f"USING parquet OPTIONS ({options}) {partitioning} LOCATION {_sql_literal(location)}"
    drop_table(spark, name)
    spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) {storage}")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view from a query over registered tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def add_partitions(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    paths: Mapping[Partition, str],
) -> None:
    """Register each partition and its location in the catalog."""
    clauses = [
        f"{_partition_clause(columns, partition)} LOCATION {_sql_literal(path)}"
        for partition, path in paths.items()
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def drop_partitions(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Drop partitions from an external table without deleting their files."""
    clauses = [_partition_clause(columns, partition) for partition in partitions]
    if clauses:
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(clauses)}")


def _partition_clause(columns: Sequence[str], partition: Partition) -> str:
    assignments = (
        f"{column} = {_sql_literal(value)}"
        for column, value in zip(columns, partition, strict=True)
    )
    return f"PARTITION ({', '.join(assignments)})"


def _sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
