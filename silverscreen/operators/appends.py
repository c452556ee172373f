"""Idempotent appends: a rerun or resumed load adds only the rows that are missing from the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from silverscreen.operators.dedup import find_missing_copies
from silverscreen.operators.joins import semi_join_null_safe
from silverscreen.sources.tables import Table
from silverscreen.staging import cached


def write_documents(
    table: Table,
    documents: DataFrame,
    *,
    only: Column | None = None,
    counts: Sequence[Column] = (),
    replace: bool = False,
) -> dict:
    """Write the rows that satisfy `only`: append those with a new `document_key`, or overwrite if `replace` is set.

    `documents` must have one row per key. Returns the `counts` aggregates over all input rows, plus `stored_rows`.
    The metrics are observed during the write, so they need no second pass and task retries aren't double-counted.
    """
    should_write = F.isnull("_held") if only is None else F.isnull("_held") & only
    observation = Observation()

    def filter_new_rows(existing: DataFrame) -> DataFrame:
        flagged = documents.join(
            existing.select("document_key", F.lit(True).alias("_held")),
            "document_key",
            "left",
        )
        return flagged.observe(
            observation,
            *counts,
            F.count(F.when(should_write, True)).alias("stored_rows"),
        ).filter(should_write)

    if replace or not table.exists:
        table.overwrite(filter_new_rows(table.read_files(())))
    else:
        with cached(documents):
            table.append(
                filter_new_rows(
                    semi_join_null_safe(
                        table.read_files(), documents.select("document_key")
                    )
                )
            )
    return observation.get


def append_missing_copies(
    table: Table,
    df: DataFrame,
    bronze: DataFrame,
    among: Column | None = None,
    keys: Sequence[str] = (),
) -> None:
    """Idempotently append the rows of `df` that are missing from the table, preserving duplicate counts.

    `df` is derived from `bronze` and carries its `ingesttime`. It is compared only with existing rows in that time
    range that satisfy `among` and match `bronze` on `keys`. There are none unless an earlier run reached this step.
    """
    to_append = df.select(*table.schema.names)
    if table.exists:
        existing = read_ingest_time_range(table, bronze, among)
        if keys:
            existing = semi_join_null_safe(existing, bronze.select(*keys).distinct())
        if existing.count():
            to_append = find_missing_copies(to_append, existing)
    table.append(to_append)


def read_ingest_time_range(
    table: Table, bronze: DataFrame, among: Column | None = None
) -> DataFrame:
    """Read the table rows that satisfy `among` and fall within the `ingesttime` range of `bronze`."""
    ingest_micros = F.unix_micros("ingesttime")
    start, end = bronze.agg(F.min(ingest_micros), F.max(ingest_micros)).first()
    in_range = F.col("ingesttime").between(
        F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
    )
    return table.read_files().filter(in_range if among is None else in_range & among)
