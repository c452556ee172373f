"""Schema, hash key, validation rules and repairs for movie documents.

Expressions without arguments read the document from the `movies` column. Large ones are built once and cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from silverscreen.functions.casts import abs_to_int, digest, finite, to_int
from silverscreen.functions.json_text import is_object, parse_object

# Movie document schema, with field names as they appear in the source JSON.
DOCUMENT_JSON = (
    StructType()
    .add("Id", LongType())
    .add("Title", StringType())
    .add("Overview", StringType())
    .add("Budget", DoubleType())
    .add("Revenue", DoubleType())
    .add("RunTime", LongType())
    .add("Price", DoubleType())
    .add("OriginalLanguage", StringType())
    .add(
        "genres",
        ArrayType(StructType().add("id", LongType()).add("name", StringType())),
    )
)
# Stored documents have the same fields with lowercase names.
DOCUMENT = StructType(
    [StructField(field.name.lower(), field.dataType) for field in DOCUMENT_JSON]
)

# A landing file is {"movie": [document, ...]}; a line of the update feed is {"movies": document}.
FILE_KEY = "movie"
LINE_KEY = "movies"

# Minimum plausible budget. Lower values are quarantined and then clamped to it.
MIN_BUDGET = 1_000_000
# Maximum plausible runtime in minutes. Larger values are assumed to be in seconds.
MAX_RUNTIME = 1000


@cache
def file_is_readable() -> Column:
    """Check whether a file's `content` is one valid JSON object."""
    return is_object(F.col("content"))


@cache
def file_documents() -> Column:
    """Parse the document array from a file's `content`. Return null if the file is malformed or has no array."""
    parsed = parse_object(
        F.col("content"), StructType().add(FILE_KEY, ArrayType(DOCUMENT_JSON))
    )
    return parsed[FILE_KEY].cast(ArrayType(DOCUMENT))


@cache
def line_document() -> Column:
    """Parse the document from a feed line's `value`. Return null if the line is malformed or has no document."""
    return parse_object(F.col("value"), StructType().add(LINE_KEY, DOCUMENT_JSON))[
        LINE_KEY
    ].cast(DOCUMENT)


@cache
def line_has_document() -> Column:
    """Check whether `line_document` would return a document. This is cheaper because it parses none of the fields."""
    return parse_object(F.col("value"), StructType().add(LINE_KEY, StructType()))[
        LINE_KEY
    ].isNotNull()


@cache
def document_key() -> Column:
    """Return a 32-byte hash key that two documents share if and only if all their fields are equal.

    Shuffles and silver tables use this key instead of the full document. A null document has its own distinct key.
    """
    document = F.col("movies")
    # Adding 0.0 normalises -0.0 to 0.0; the two are equal but serialise differently.
    for field in DOCUMENT:
        if field.dataType == DoubleType():
            document = document.withField(field.name, F.col("movies")[field.name] + 0.0)
    return digest(
        F.coalesce(F.to_json(document, {"ignoreNullFields": "true"}), F.lit("null"))
    )


def movie_id() -> Column:
    """Return the movie id as an int, matching the silver schema."""
    return to_int(F.col("movies.id")).alias("movie_id")


def movie_title() -> Column:
    """Return the title as `movie_title`, the column name used by the movie attribute tables."""
    return F.col("movies.title").alias("movie_title")


def int_budget() -> Column:
    """Return the budget as an int, matching the silver schema."""
    return to_int(F.col("movies.budget"))


def int_runtime() -> Column:
    """Return the runtime as an int, matching the silver schema."""
    return to_int(F.col("movies.runtime"))


def runtime_rule(runtime: Column) -> Column:
    """Check whether a runtime is non-negative."""
    return runtime >= 0


def runtime_is_valid() -> Column:
    """Check the document against `runtime_rule`. Return null if the runtime is missing or overflows an int."""
    return runtime_rule(int_runtime())


def budget_is_valid() -> Column:
    """Check whether the truncated budget is at least `MIN_BUDGET`. Return null if it is missing or overflows an int."""
    return int_budget() >= MIN_BUDGET


def repaired_runtime() -> Column:
    """Return the absolute runtime, treating negative values as sign errors."""
    return abs_to_int(F.col("movies.runtime"))


def clamp_to_min_budget(budget: Column) -> Column:
    """Clamp the budget to at least `MIN_BUDGET`, preserving nulls."""
    return F.when(budget < MIN_BUDGET, MIN_BUDGET).otherwise(budget)


def valid_revenue() -> Column:
    """Return the revenue if it is finite and positive, otherwise null. Data sources use zero for "unknown"."""
    revenue = finite(F.col("movies.revenue"))
    return F.when(revenue > 0, revenue)


def genre_ids() -> Column:
    """Return the document's distinct genre ids in ascending order, or an empty array if it has none."""
    raw_ids = F.coalesce(F.col("movies.genres.id"), F.array())
    return F.sort_array(F.array_except(raw_ids, F.array(F.lit(None).cast("bigint"))))
