"""Projection helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row.

    With `withColumn`, Spark inlines the expression into every filter that it pushes down, so a JSON string would be
    parsed several times. A generator blocks predicate pushdown on its output column, but not on other columns.
    """
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def with_fields_evaluated_once(df: DataFrame, struct: Column) -> DataFrame:
    """Like `with_column_evaluated_once`, but add a column for each field of a struct."""
    return df.select("*", F.inline(F.array(struct)))
