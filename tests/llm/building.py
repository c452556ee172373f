"""Test data builders for the corpus tests. All texts, insults and personal data in these tests are synthetic."""

import hashlib
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  spaces,\ttabs\r\nand a line end \n",
    "It's 12:30, they'll pay $1,000.50!!! <s> </s> <unk> <0x41> <|endoftext|><|endoftext|> ▁marked",
    "ÀÉÎ ß İstanbul ǅ é ﬁ   \x85\x1c ﻿�\x00",
    "日本語のテキスト。 Привет, мир! مرحبا 👩‍👩‍👧 𝒳 \U0010fffd",
    "a" * 30_001,
    " " * 1_000 + "word " * 60_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from rows, using the given column names and Arrow types."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def make_labelled_documents(
    spark: SparkSession, examples: list[tuple], label_type: pa.DataType = pa.int32()
) -> tuple[DataFrame, DataFrame]:
    """Create the documents and labels DataFrames from (text, label) pairs."""
    labels_df = table(
        spark,
        enumerate(label for _, label in examples),
        doc_id=pa.int64(),
        label=label_type,
    )
    return documents(spark, enumerate(text for text, _ in examples)), labels_df


def column_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def rows_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by `doc_id`, which must be unique."""
    rows = df.collect()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def read_input_as_dict(
    data_dir: str, table_name: str, key: str = "doc_id", value: str = "text"
) -> dict:
    """Read the `key` and `value` columns of an input table into a dict, without using Spark."""
    return {
        row[key]: row[value]
        for row in pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
    }


def run_on_documents(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the documents table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        return connection.sql(statement).to_arrow_table()


def make_data_dir(path: Path, texts: list[str | None]) -> str:
    """Write the texts as a documents table under `path` and return the directory."""
    docs_table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    pq.write_table(docs_table, path / "documents.parquet")
    return str(path)


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words of three to eight letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()
