"""Data quality reports on the movie documents by feed, field and movie."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from silverscreen.functions.casts import digest, finite, to_int
from silverscreen.functions.movies import (
    DOCUMENT,
    budget_is_valid,
    genre_ids,
    movie_id,
    runtime_is_valid,
)
from silverscreen.operators.dedup import count_copies
from silverscreen.operators.documents import filter_with_id
from silverscreen.operators.quality import total
from silverscreen.registry import query
from silverscreen.sources.inputs import read_movie_bronze

# Fields stored as 32-bit integers in silver.
INT_FIELDS = ("id", "budget", "revenue", "runtime")


def rule_scorecard(bronze_df: DataFrame) -> DataFrame:
    """Count passed, failed and undetermined rows per feed and rule. The failure rate excludes undetermined rows."""
    rules = {
        "runtime": runtime_is_valid(),
        "budget": budget_is_valid(),
        "id": movie_id().isNotNull(),
        "genres": F.size(genre_ids()) > 0,
    }
    results_df = count_copies(
        bronze_df.select(
            "datasource", *(rule.alias(name) for name, rule in rules.items())
        )
    )
    is_valid = F.col("holds")
    conditions = {
        "passed": is_valid,
        "failed": ~is_valid,
        "undetermined": is_valid.isNull(),
    }
    return (
        results_df.unpivot(["datasource", "copies"], list(rules), "rule_name", "holds")
        .groupBy("datasource", "rule_name")
        .agg(
            *(
                total(F.when(condition, F.col("copies"))).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "fail_share", F.try_divide("failed", F.col("passed") + F.col("failed"))
        )
    )


def find_lossy_casts(bronze_df: DataFrame) -> DataFrame:
    """Return one row per distinct document and field whose value overflows or is truncated when cast to int."""

    def detect_cast_loss(field_name: str) -> Column:
        raw_value = F.col("movies")[field_name]
        int_value = to_int(raw_value)
        details = F.struct(
            F.lit(field_name).alias("field_name"),
            raw_value.cast("double").alias("raw_value"),
            int_value.alias("int_value"),
            F.when(int_value.isNull(), "overflow").otherwise("fraction").alias("loss"),
        )
        return F.when(~int_value.eqNullSafe(raw_value), details)

    losses = [detect_cast_loss(name) for name in INT_FIELDS]
    affected_df = bronze_df.filter(F.coalesce(*losses).isNotNull())
    exploded_df = affected_df.select(
        "document_key", "movies.id", "movies.title", F.inline(F.array(*losses))
    )
    return exploded_df.filter(F.isnotnull("loss")).distinct().drop("document_key")


def column_profile(bronze_df: DataFrame) -> DataFrame:
    """Return each document field's null count, exact distinct count, and minimum and maximum value or length."""
    value_counts_df = count_copies(
        bronze_df.select(
            F.inline(F.array(*(_normalize_for_profiling(field) for field in DOCUMENT)))
        )
    )
    # Add a zero-count row per field so that every field is reported even if the table is empty.
    fields_df = bronze_df.sparkSession.sql("SELECT 0L AS copies").withColumn(
        "field_name", F.explode(F.lit(DOCUMENT.names))
    )
    is_not_null = F.isnotnull("measure")
    return (
        value_counts_df.unionByName(fields_df, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            total(F.when(~is_not_null, F.col("copies"))).alias("null_rows"),
            total(F.when(is_not_null, F.col("copies"))).alias("filled_rows"),
            F.count_if(is_not_null).alias("distinct_values"),
            F.min(finite(F.col("measure"))).alias("smallest"),
            F.max(finite(F.col("measure"))).alias("largest"),
        )
    )


def find_id_conflicts(bronze_df: DataFrame) -> DataFrame:
    """Return the movie ids that have multiple distinct documents, with the fields that differ between them."""
    versions_df = count_copies(
        filter_with_id(bronze_df)
        .select("movies.*")
        .withColumn("overview", digest(F.col("overview")))
    )
    # Wrap each value in a struct so that min and max don't ignore nulls.
    differing_fields = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in DOCUMENT.names[1:]
    ]
    movies_df = versions_df.groupBy("id").agg(
        F.count("*").alias("versions"),
        F.sum("copies").alias("bronze_rows"),
        F.concat_ws(",", *differing_fields).alias("differing_fields"),
    )
    return movies_df.filter(F.col("versions") > 1)


@query
def movie_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feed against the validation rules, to show where bad records come from."""
    return rule_scorecard(read_movie_bronze(spark, data_dir))


@query
def movie_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids, amounts and runtimes that overflow or are truncated in silver's 32-bit columns.

    This shows whether those column types are still wide enough.
    """
    return find_lossy_casts(read_movie_bronze(spark, data_dir))


@query
def movie_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine fields of the bronze documents.

    Check new validation rules against these null counts, distinct counts and ranges.
    """
    return column_profile(read_movie_bronze(spark, data_dir))


@query
def movie_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids that are still not unique after deduplication, and list their conflicting fields.

    Joining on such an id causes fan-out.
    """
    return find_id_conflicts(read_movie_bronze(spark, data_dir))


def _normalize_for_profiling(field: StructField) -> Column:
    """Convert a field to a common struct: a `measure` for min and max, plus an `identity` to distinguish values."""
    value = F.col("movies")[field.name]
    match field.dataType:
        case StringType():
            measure = F.length(value)
            distinct_key = digest(value)
        case ArrayType():
            measure = F.array_size(value)
            distinct_key = digest(F.to_json(value))
        case LongType():
            measure = value
            distinct_key = value.cast("string")
        case _:
            measure, distinct_key = value, F.lit(None)
    return F.struct(
        F.lit(field.name).alias("field_name"),
        measure.cast("double").alias("measure"),
        distinct_key.cast("binary").alias("identity"),
    )
