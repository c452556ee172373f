"""Lakehouse table definitions. `document_key` is the join key from a derived row to its source document in bronze."""

from silverscreen.functions.movies import DOCUMENT
from silverscreen.sources.tables import TableSpec

_MOVIES = f"movies {DOCUMENT.simpleString()}"
_MOVIE = "movie_id int, movie_title string"
_READING = "steps int, eventtime timestamp, name string"
_JSON_MAP_TYPE = "map<string, string>"
# Identifies the load that ingested a row.
_INGEST_METADATA = "datasource string, ingesttime timestamp"

# Movie documents as ingested, and input that could not be parsed.
MOVIE_BRONZE = TableSpec(
    "movie_bronze",
    f"{_INGEST_METADATA}, {_MOVIES}, status string, document_key binary, file_name string, record_no bigint, p_ingestdate date",
    ("p_ingestdate",),
)
# Movie bronze plus data that doesn't fit the nine known fields: unknown keys in `extras`, type mismatches in `misfits`.
MOVIE_BRONZE_WIDE = TableSpec(
    "movie_bronze_wide",
    f"extras {_JSON_MAP_TYPE}, misfits {_JSON_MAP_TYPE}, {MOVIE_BRONZE.columns}",
    ("p_ingestdate",),
)
MOVIE_EXTRA_FIELDS = TableSpec(
    "movie_extra_fields", "field_name string, data_type string, documents bigint"
)
CORRUPT_FILES = TableSpec(
    "corrupt_files", "file_name string, modified_at timestamp, content string"
)
REJECTED_LINES = TableSpec(
    "rejected_lines", "line_id bigint, sent_at timestamp, value string, verdict string"
)

# One row per distinct document.
MOVIE_SILVER = TableSpec(
    "movie_silver",
    "movie_id int, title string, overview string, budget int, revenue int, runtime int, price float, "
    "repaired boolean, document_key binary",
)
MOVIE_SILVER_WIDE = TableSpec(
    "movie_silver_wide", f"{MOVIE_SILVER.columns}, extras {_JSON_MAP_TYPE}"
)
MOVIE_VALIDATION = TableSpec(
    "movie_validation",
    f"movie_id int, title string, raw_runtime bigint, copies bigint, document_key binary, {_MOVIES}, verdict string",
    ("verdict",),
)
BUDGET_SILVER = TableSpec(
    "budget_silver",
    f"{_MOVIE}, budget int, repaired boolean, load_run int, document_key binary",
)
BUDGET_QUARANTINE = TableSpec(
    "budget_quarantine", f"{_MOVIE}, budget int, load_run int, document_key binary"
)
LANGUAGE_SILVER = TableSpec(
    "language_silver",
    f"{_MOVIE}, originallanguage string, load_run int, document_key binary",
)

# Genres.
GENRE_SILVER = TableSpec(
    "genre_silver",
    f"genre_id int, genre_name string, {_MOVIE}, document_key binary, {_INGEST_METADATA}",
)
MOVIE_GENRE = TableSpec("movie_genre", f"{_MOVIE}, genre_id int, genre_name string")
MOVIE_GENRE_IDS = TableSpec("movie_genre_ids", "id bigint, genre_id bigint")
GENRE_DIMENSION = TableSpec(
    "genre_dimension",
    "genre_id bigint, genre_name string, spellings bigint, entries bigint, blank_entries bigint, movie_count bigint",
)

# One row per movie.
MOVIE_CURRENT = TableSpec(
    "movie_current", f"id bigint, {_MOVIES}, as_of timestamp, outcome string"
)
MOVIE_GOLD = TableSpec(
    "movie_gold",
    "id bigint, title string, originallanguage string, revenue double, runtime int, runtime_repaired boolean, "
    "budget int, budget_repaired boolean, genre_ids string",
)

# Tracker messages and readings.
TRACKER_BRONZE = TableSpec(
    "tracker_bronze",
    f"{_INGEST_METADATA}, status string, value string, p_ingestdate date",
    ("p_ingestdate",),
)
TRACKER_SILVER = TableSpec(
    "tracker_silver",
    f"value string, device_id int, {_READING}, repaired boolean, {_INGEST_METADATA}, p_eventdate date",
    ("p_eventdate",),
)
TRACKER_QUARANTINE = TableSpec(
    "tracker_quarantine",
    f"value string, device_id string, {_READING}, {_INGEST_METADATA}, p_eventdate date",
)
TRACKER_READINGS = TableSpec(
    "tracker_readings",
    f"value string, device_id int, {_READING}, outcome string, p_eventdate date",
    ("p_eventdate",),
)
TRACKER_DAILY_STEPS = TableSpec(
    "tracker_daily_steps",
    "device_id int, p_eventdate date, readings bigint, total_steps bigint, mean_steps double, max_steps int, "
    "stddev_steps double",
)
