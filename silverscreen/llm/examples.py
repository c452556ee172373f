"""Train/test splitting and size-limited stratified sampling of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverscreen.llm.batches import sanitised_text

FOLDS = 5


def is_held_out() -> Column:
    """Flag test rows, where the CRC-32 of `doc_id` as a string is divisible by `FOLDS`. Null ids are held out too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def training_labels(labelled_docs: DataFrame, label_column: str) -> DataFrame:
    """Select `doc_id` and `label_column` (aliased to `label`) for the documents in the training split."""
    return labelled_docs.filter(~is_held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def sample_stratified(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` labelled documents, returning `doc_id`, the full `text`, `label` and `weight`.

    Classes get equal quotas, capped by their size, and `weight` is the number of documents each example represents.
    Rows with a null label or id are skipped, and duplicate label rows are sampled at most once.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    class_sizes = dict(valid_labels.groupBy("label").count().collect())
    quota = _compute_class_quota(sorted(class_sizes.values()), max_examples)
    weights = [
        F.lit(item)
        for label, size in class_sizes.items()
        for item in (label, max(1.0, size / quota))
    ]
    weighted = valid_labels.withColumn(
        "weight", F.create_map(*weights)[F.col("label")] if class_sizes else F.lit(1.0)
    )
    priority = deterministic_uniform("doc_id") * F.col("weight")
    candidates = weighted.filter(priority < 1).distinct()
    sampled = candidates.orderBy(
        F.col("weight") > 1, priority, "doc_id", "label"
    ).limit(max_examples)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("text", sanitised_text())
    )


def _compute_class_quota(sorted_sizes: list[int], max_examples: int) -> float:
    """Return the per-class sample limit after redistributing smaller classes' unused quota. Sizes must be ascending."""
    for i, size in enumerate(sorted_sizes):
        quota = (max_examples - sum(sorted_sizes[:i])) / (len(sorted_sizes) - i)
        if size > quota:
            return quota
    return max_examples
