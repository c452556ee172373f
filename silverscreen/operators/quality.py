"""Three-valued validation, so that rows for which a rule evaluates to null are reported instead of dropped."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from silverscreen.operators.lineage import LOADED, NEW, QUARANTINED

CLEAN = "clean"
UNDETERMINED = "undetermined"

log = logging.getLogger("silverscreen.counts")


class ValidationSplit(NamedTuple):
    """The rows for which a validation rule evaluates to true, false and null."""

    clean: DataFrame
    quarantined: DataFrame
    undetermined: DataFrame


def split(df: DataFrame, rule: Column) -> ValidationSplit:
    """Split rows by a validation rule. Each row appears in exactly one output."""
    return ValidationSplit(df.filter(rule), df.filter(~rule), df.filter(rule.isNull()))


def verdict(rule: Column) -> Column:
    """Return the validation result of a rule: clean, quarantined or undetermined."""
    return F.when(rule, CLEAN).when(~rule, QUARANTINED).otherwise(UNDETERMINED)


def status_from_rule(rule: Column) -> Column:
    """Map the result of a rule to a bronze load status. Undetermined rows stay new."""
    return F.when(rule, LOADED).when(~rule, QUARANTINED).otherwise(NEW)


def validation_counts(rule: Column, prefix: str = "") -> list[Column]:
    """Return aggregates that count the rows for each validation result."""
    conditions = {CLEAN: rule, QUARANTINED: ~rule, UNDETERMINED: rule.isNull()}
    return [
        F.count_if(condition).alias(prefix + name)
        for name, condition in conditions.items()
    ]


def has_value(df: DataFrame, column: str) -> Column:
    """Return whether a column is neither null nor NaN, matching `dropna` semantics."""
    can_be_nan = df.schema[column].dataType in (FloatType(), DoubleType())
    return F.isnotnull(column) & ~F.isnan(column) if can_be_nan else F.isnotnull(column)


def complete_rows(counted_df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an aggregate that sums `copies` over the rows with no null or NaN in the given columns."""
    is_complete = reduce(and_, (has_value(counted_df, name) for name in columns))
    return total(F.when(is_complete, F.col("copies"))).alias("complete_rows")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def log_metrics(job_name: str, metrics: Mapping[str, float | None]) -> dict:
    """Log a job's metrics and return them."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return dict(metrics)


def compute_and_log_metrics(job_name: str, df: DataFrame, *aggregates: Column) -> dict:
    """Compute a job's metrics in one pass, then log and return them."""
    return log_metrics(job_name, df.agg(*aggregates).first().asDict())
