"""Schema for tracker readings, and parsers for their event times and device ids."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from silverscreen.functions.json_text import parse_flat_object
from silverscreen.functions.sharing import evaluate_once

# Source schema of a reading. `time` is read as a string because Spark's timestamp parsing is too permissive.
READING_JSON = (
    StructType()
    .add("time", StringType())
    .add("name", StringType())
    .add("device_id", StringType())
    .add("steps", IntegerType())
    .add("day", IntegerType())
    .add("month", IntegerType())
    .add("hour", IntegerType())
)
# Fields that duplicate components of `time`.
TIME_PART_KEYS = ("day", "month", "hour")

_DATETIME_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


@cache
def sent_reading(*keys: str) -> Column:
    """Parse the given reading fields from a message's `value`. Return null if it is not one valid JSON object."""
    return _parse_fields(F.col("value"), *keys)


def names_a_device(message: Column) -> Column:
    """Check whether a raw message has a valid integer `device_id`, without parsing any other field."""
    return evaluate_once(
        _parse_fields(message, "device_id")["device_id"], device_number
    ).isNotNull()


def event_time(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for other formats and invalid dates."""
    text_with_zone = F.when(
        text.rlike(rf"^{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    )
    return text_with_zone.when(
        text.rlike(rf"^{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).try_cast("timestamp")


def device_number(text: Column) -> Column:
    """Parse a device id (ASCII digits with an optional sign and space padding) as an int. Return null if invalid."""
    return F.when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def _parse_fields(message: Column, *keys: str) -> Column:
    return parse_flat_object(message, StructType([READING_JSON[key] for key in keys]))
