"""Detect and convert values in the wrong unit, which the standard load rules mishandle.

A runtime in seconds passes the runtime rule, and a budget of 23.4 (in millions) is clamped to one million.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.movies import MAX_RUNTIME, movie_id, repaired_runtime
from silverscreen.operators.lineage import NEW, filter_by_status
from silverscreen.registry import query
from silverscreen.sources.inputs import read_movie_bronze

# Positive budgets below this threshold are assumed to be in millions.
BUDGET_IN_MILLIONS_BELOW = 1000


def repair_units(bronze: DataFrame) -> DataFrame:
    """Return one row per distinct new document and field in the wrong unit, with the value converted and rounded.

    Each row includes the `document_key` of the silver rows it would correct. No table is modified.
    """
    runtime = repaired_runtime()
    budget = F.col("movies.budget")
    in_seconds = (runtime > MAX_RUNTIME) & (runtime <= 60 * MAX_RUNTIME)
    in_millions = (budget > 0) & (budget < BUDGET_IN_MILLIONS_BELOW)
    repairs = F.array(
        F.when(in_seconds, _repair_struct("runtime", runtime / 60)),
        F.when(in_millions, _repair_struct("budget", budget * 1e6)),
    )
    affected = filter_by_status(bronze, NEW).filter(in_seconds | in_millions)
    return affected.select(
        "document_key", movie_id(), "movies.title", F.inline(F.array_compact(repairs))
    ).distinct()


@query
def movie_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runtimes given in seconds and budgets given in millions, with their corrected values."""
    return repair_units(read_movie_bronze(spark, data_dir)).drop("document_key")


def _repair_struct(field: str, converted: Column) -> Column:
    return F.struct(
        F.lit(field).alias("field_name"),
        F.col("movies")[field].cast("double").alias("raw_value"),
        F.floor(converted + 0.5).cast("int").alias("repaired_value"),
    )
