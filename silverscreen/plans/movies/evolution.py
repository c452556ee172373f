"""Schema evolution: a bronze table that preserves every supplier field, and the movie load that reads it.

The nine known fields have fixed types, so every load can read this table. Everything else is stored alongside them
as JSON text, so ingesting a batch never rewrites earlier data. The types of extra fields are inferred on each ingest,
and the `movie_documents` view exposes those fields inside the document. The view's schema widens as they change.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.extras import (
    get_extra_field,
    json_boolean,
    json_number,
    json_string,
    document_key_with_extras,
    extract_unparsed_fields,
)
from silverscreen.functions.json_text import extract_json_objects
from silverscreen.functions.movies import (
    DOCUMENT,
    DOCUMENT_JSON,
    FILE_KEY,
    file_documents,
)
from silverscreen.layout import MOVIE_BRONZE_WIDE, MOVIE_EXTRA_FIELDS, MOVIE_SILVER_WIDE
from silverscreen.operators.columns import with_fields_evaluated_once
from silverscreen.operators.documents import DELIVERY_FILE_MARKER
from silverscreen.operators.lineage import NEW, filter_by_status, with_ingest_metadata
from silverscreen.plans.movies.ingest import LANDING_SOURCE
from silverscreen.plans.movies.silver import load_silver
from silverscreen.registry import query
from silverscreen.sources.catalog import register_view
from silverscreen.sources.inputs import copy_input, input_path, read_movie_bronze
from silverscreen.sources.lakehouse import Lakehouse
from silverscreen.sources.landing import read_landing
from silverscreen.staging import cached

DOCUMENTS_VIEW = "movie_documents"
# Maximum number of extra keys the view exposes as fields, most frequent first. All keys remain in `extras`.
VIEW_FIELDS = 200


def ingest_with_schema_evolution(
    lake: Lakehouse, landing_path: str, datasource: str = LANDING_SOURCE
) -> DataFrame:
    """Append the landing files to the wide bronze table, and evolve the view's schema to include their fields.

    Return one row per known or extra field: its type before and after, whether it was kept, added or widened, the
    number of rows that populate it, and the number of rows with a type mismatch.
    """
    bronze = lake[MOVIE_BRONZE_WIDE]
    fields_table = lake[MOVIE_EXTRA_FIELDS]
    previous_fields = fields_table.read_files()
    with cached(
        _parse_full_documents(
            read_landing(lake.spark, landing_path, DELIVERY_FILE_MARKER)
        )
    ) as documents:
        extra_values = documents.select(F.explode("extras").alias("field_name", "json"))
        # Record fields before their values, so a failure between the writes can't leave a field out of the view.
        fields_table.append(
            extra_values.groupBy("field_name", _infer_data_type(F.col("json"))).agg(
                F.count("*").alias("documents")
            )
        )
        bronze.append(with_ingest_metadata(documents, datasource), regroup=False)
    register_documents_view(lake)
    return _field_changes(
        bronze.read_files(),
        _widest_types(previous_fields),
        _widest_types(fields_table.read_files()),
    )


def register_documents_view(
    lake: Lakehouse, max_extra_fields: int = VIEW_FIELDS
) -> str:
    """Register a view over wide bronze that exposes extra keys as typed fields of `movies`, and return its name.

    Keys that are not valid identifiers, or differ only in case from a more frequent key, appear only in `extras`.
    """
    field_name = F.col("field_name")
    is_valid_name = field_name.rlike(r"^[A-Za-z_][A-Za-z0-9_]*\z") & ~F.lower(
        field_name
    ).isin(DOCUMENT.names)
    most_frequent = F.min(F.struct(-F.col("documents"), field_name, "data_type")).alias(
        "field"
    )
    fields = (
        _widest_types(lake[MOVIE_EXTRA_FIELDS].read_files())
        .filter(is_valid_name)
        .groupBy(F.lower(field_name))
        .agg(most_frequent)
    )
    field_exprs = [
        f"try_variant_get(try_parse_json(extras['{key}']), '$', '{data_type}') AS `{key}`"
        for ((_, key, data_type),) in fields.select("field")
        .orderBy("field")
        .take(max_extra_fields)
    ]
    document_expr = f"IF(movies IS NULL, NULL, struct({', '.join(['movies.*', *field_exprs])})) AS movies"
    view_name = f"{lake.database}.{DOCUMENTS_VIEW}"
    register_view(
        lake.spark,
        view_name,
        f"SELECT {document_expr}, * EXCEPT (movies) FROM {lake[MOVIE_BRONZE_WIDE].name}",
    )
    return view_name


@query
def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files, including extra fields, to a copy of bronze and return the schema change per field.

    Ingesting with the declared schema would drop any fields that suppliers have added.
    """
    lake = _scratch_with_wide_bronze(read_movie_bronze(spark, data_dir), data_dir)
    return ingest_with_schema_evolution(lake, input_path(data_dir, "movie_files"))


@query
def movie_extra_fields_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver from the pending bronze rows and the landing files, and return it with extra supplier fields.

    Fields that are not yet in the schema, such as a rating, can be queried by name without a reload.
    """
    lake = _scratch_with_wide_bronze(
        filter_by_status(read_movie_bronze(spark, data_dir), NEW), data_dir
    )
    ingest_with_schema_evolution(lake, input_path(data_dir, "movie_files"))
    load_silver(lake, bronze=MOVIE_BRONZE_WIDE, silver=MOVIE_SILVER_WIDE)
    extra_columns = {
        "extra_keys": F.array_join(F.sort_array(F.map_keys("extras")), ","),
        "tagline": json_string(get_extra_field("Tagline")),
        "restored": json_boolean(get_extra_field("Restored")),
        "rating": F.coalesce(
            json_number(get_extra_field("Rating")),
            json_number(get_extra_field("Rating", "score")),
        ),
    }
    silver = lake[MOVIE_SILVER_WIDE].read().withColumns(extra_columns)
    return silver.select(
        "movie_id", "title", "budget", "revenue", "runtime", *extra_columns
    )


def _scratch_with_wide_bronze(bronze: DataFrame, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(bronze.sparkSession)
    empty_map = F.create_map().cast("map<string, string>")
    wide_bronze = bronze.withColumns({"extras": empty_map, "misfits": empty_map})
    copy_input(
        lake[MOVIE_BRONZE_WIDE], wide_bronze, input_path(data_dir, "movie_bronze")
    )
    return lake


def _parse_full_documents(landing: DataFrame) -> DataFrame:
    parsed_and_raw = F.arrays_zip(
        file_documents().alias("movies"),
        extract_json_objects(F.col("content"), FILE_KEY).alias("text"),
    )
    elements = landing.select(
        "file_name", F.posexplode(parsed_and_raw).alias("index", "element")
    )
    numbered = elements.select(
        "file_name", (F.col("index") + 1).cast("bigint").alias("record_no"), "element.*"
    )
    documents = with_fields_evaluated_once(
        numbered, extract_unparsed_fields(F.col("text"), F.col("movies"))
    )
    return documents.drop("text").withColumn("document_key", document_key_with_extras())


def _infer_data_type(json_value: Column) -> Column:
    """Infer the narrowest type for a value. Objects and arrays stay JSON text, so their keys never become fields."""
    return (
        F.when(json_boolean(json_value).isNotNull(), "boolean")
        .when(json_value.try_cast("bigint").isNotNull(), "bigint")
        .when(json_number(json_value).isNotNull(), "double")
        .otherwise("string")
        .alias("data_type")
    )


def _widest_types(fields: DataFrame) -> DataFrame:
    """Resolve a common type per field: a mix of bigint and double widens to double, and any other mix to string."""
    data_type = F.col("data_type")
    common_type = (
        F.when(F.min(data_type) == F.max(data_type), F.min(data_type))
        .when(F.bool_and(data_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return fields.groupBy("field_name").agg(
        common_type.alias("data_type"), F.sum("documents").alias("documents")
    )


def _field_changes(
    bronze: DataFrame, types_before: DataFrame, types_after: DataFrame
) -> DataFrame:
    def build_field_stats(key: str, data_type: str) -> Column:
        return F.struct(
            F.lit(key).alias("field_name"),
            F.lit(data_type).alias("type_before"),
            F.lit(data_type).alias("type_after"),
            F.count(F.col("movies")[key.lower()]).alias("filled_rows"),
            F.count_if(F.map_contains_key("misfits", key)).alias("misfit_rows"),
        )

    field_stats = F.array(
        *(
            build_field_stats(field.name, field.dataType.simpleString())
            for field in DOCUMENT_JSON
        )
    )
    known_fields = bronze.agg(field_stats.alias("fields")).select(F.inline("fields"))
    extra_keys = bronze.select(F.explode(F.map_keys("extras")).alias("field_name"))
    join_inputs = [
        extra_keys.groupBy("field_name").agg(
            F.count("*").alias("filled_rows"), F.lit(0).alias("misfit_rows")
        ),
        types_before.select("field_name", F.col("data_type").alias("type_before")),
        types_after.select("field_name", F.col("data_type").alias("type_after")),
    ]
    extra_fields = reduce(
        lambda left, right: left.join(right, "field_name", "left"), join_inputs
    )
    change_kind = F.when(F.isnull("type_before"), "added").when(
        F.col("type_before") == F.col("type_after"), "kept"
    )
    return known_fields.unionByName(extra_fields).withColumn(
        "change_kind", change_kind.otherwise("widened")
    )
