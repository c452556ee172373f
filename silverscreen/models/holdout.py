"""Deterministic train/test split of movies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def data_role(has_label: Column, unlabelled_role: str) -> Column:
    """Hold out labelled rows whose `id` is divisible by 5 for testing. Splitting by id is stable across runs."""
    return F.when(
        has_label, F.when(F.col("id") % 5 == 0, TEST).otherwise(TRAIN)
    ).otherwise(unlabelled_role)


def has_role(role: str) -> Column:
    """Check whether a row's `data_role` equals `role`."""
    return F.col("data_role") == role
