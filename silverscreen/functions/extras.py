"""Expressions for source data that doesn't fit a document's nine known fields, stored as maps of key to JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverscreen.functions.casts import digest
from silverscreen.functions.json_text import as_json, canonicalise_json, members
from silverscreen.functions.movies import DOCUMENT_JSON, document_key
from silverscreen.functions.sharing import evaluate_once


def extract_unparsed_fields(document_text: Column, document: Column) -> Column:
    """Return the non-null fields dropped by parsing: unknown keys as `extras`, type mismatches as `misfits`."""
    unparsed_keys = F.array(
        *(F.when(document[key.lower()].isNull(), key) for key in DOCUMENT_JSON.names)
    )

    def to_map(selected_members: Column) -> Column:
        return F.map_from_entries(
            F.transform(
                selected_members,
                lambda member: F.struct(member["key"], as_json(member)),
            )
        )

    def classify_members(candidates: Column) -> Column:
        return F.struct(
            to_map(
                F.filter(
                    candidates, lambda member: ~member["key"].isin(DOCUMENT_JSON.names)
                )
            ).alias("extras"),
            to_map(
                F.filter(
                    candidates,
                    lambda member: F.array_contains(unparsed_keys, member["key"]),
                )
            ).alias("misfits"),
        )

    non_null_members = F.filter(
        members(document_text), lambda member: member["json_type"] != "null"
    )
    return evaluate_once(
        F.sort_array(F.coalesce(non_null_members, F.array())), classify_members
    )


def document_key_with_extras() -> Column:
    """Return a hash of `document_key` and `extras`, or just `document_key` if there are no extras."""
    entries = F.sort_array(
        F.map_entries(
            F.transform_values("extras", lambda _, json: canonicalise_json(json))
        )
    )
    combined_key = digest(F.concat(F.hex(document_key()), F.to_json(entries)))
    return F.when(F.size("extras") > 0, combined_key).otherwise(document_key())


def get_extra_field(*path: str) -> Column:
    """Return the JSON text at the given key path in `extras`, or null if the path doesn't exist."""

    def get_member(json: Column, key: str) -> Column:
        matches = F.filter(
            members(F.when(json.startswith("{"), json)),
            lambda member: member["key"] == key,
        )
        return F.get(F.transform(matches, as_json), 0)

    value = F.try_element_at("extras", F.lit(path[0]))
    for key in path[1:]:
        value = get_member(value, key)
    return value


def json_string(json: Column) -> Column:
    """Parse a JSON string, returning null for any other JSON type."""
    return F.when(json.startswith('"'), F.try_parse_json(json).cast("string"))


def json_boolean(json: Column) -> Column:
    """Parse a JSON boolean, returning null for any other JSON type."""
    return F.when(json.isin("true", "false"), json == "true")


def json_number(json: Column) -> Column:
    """Parse a JSON number as a double, returning null for any other JSON type."""
    return json.try_cast("double")
