"""Readers for the corpus tables, each stored as a `<name>.parquet` file or directory under one data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from silverscreen.sources.inputs import input_path, repartition_for_parsing


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "documents"), input_path(data_dir, "documents")
    )


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(tokenizer_dir, file_name)
