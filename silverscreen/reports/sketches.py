"""Approximate statistics from a single pass over bronze. Only fixed-size sketches are shuffled, never rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import finite
from silverscreen.operators.documents import filter_with_id
from silverscreen.registry import query
from silverscreen.sources.inputs import read_movie_bronze

# 2 ** 14 registers give a standard error of 0.8%.
HLL_BITS = 14
QUANTILE_FIELDS = ("budget", "revenue", "runtime")
PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def distinct_estimates(bronze_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct movies and documents per feed. The grand total row has a null `datasource`."""
    sketches_df = bronze_df.groupBy("datasource").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("movies.id", HLL_BITS).alias("ids"),
        F.hll_sketch_agg(
            F.when(F.isnotnull("movies"), F.col("document_key")), HLL_BITS
        ).alias("documents"),
    )
    return sketches_df.rollup("datasource").agg(
        F.sum("rows").alias("bronze_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_movies"),
        F.hll_sketch_estimate(F.hll_union_agg("documents")).alias("approx_documents"),
    )


def quantile_estimates(bronze_df: DataFrame) -> DataFrame:
    """Estimate percentiles of the raw budgets, revenues and runtimes per feed, ignoring non-finite values."""
    numeric_df = bronze_df.select(
        "datasource",
        *(finite(F.col("movies")[name]).alias(name) for name in QUANTILE_FIELDS),
    )
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    percent = F.get(F.lit(list(PERCENTS)), "index").alias("pct")
    return (
        numeric_df.unpivot("datasource", list(QUANTILE_FIELDS), "field_name", "value")
        .filter(F.isnotnull("value"))
        .groupBy("datasource", "field_name")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select("datasource", "field_name", percent, "value_count", "estimate")
    )


def frequent_movies(bronze_df: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return ids that make up at least 1 / `inverse_support` of the rows with an id, with approximate row counts.

    A frequent-items sketch never undercounts, and with m counters it overcounts by at most 3.5 / m of all rows.
    There are therefore no false negatives, and any false positive has a frequency above half the threshold.
    """
    num_counters = 10 * inverse_support
    sketches_df = (
        filter_with_id(bronze_df)
        .select("id", (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    candidates = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * inverse_support})"
    )
    # Group by a constant so that an empty table gives no rows; a global aggregate would have no sketch to read.
    return (
        sketches_df.groupBy(F.lit("all"))
        .agg(candidates.alias("candidates"), F.sum("rows").alias("total_rows"))
        .select(F.inline("candidates").alias("id", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") * inverse_support >= F.col("total_rows"))
    )


@query
def approx_bronze_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct movies and documents, to size a deduplication job before running it."""
    return distinct_estimates(read_movie_bronze(spark, data_dir))


@query
def approx_movie_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distribution of budgets, revenues and runtimes, to assess the validation thresholds."""
    return quantile_estimates(read_movie_bronze(spark, data_dir))


@query
def approx_resent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that are re-sent so often that they would skew joins and merges on bronze."""
    return frequent_movies(read_movie_bronze(spark, data_dir))
