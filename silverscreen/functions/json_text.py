"""JSON parsing that is strict about syntax and permissive about types.

`from_json` on its own is the opposite: it accepts trailing text after the closing brace and returns partial results
for a truncated record, yet discards a whole array for one mismatched element. Here the input is malformed unless it
is exactly one valid JSON object, and a type mismatch nulls only the affected field or array element.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from silverscreen.functions.sharing import evaluate_once

# Matches a JSON string literal, including its quotes.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?([0-9]+)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?"

# The name is randomised per process so that input data can't spoof the end marker.
_END_MARKER = f"_end_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = "_parse_error"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object. Return false for null."""
    return _matches_schema(text, StructType())


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct, returning null for any other input.

    Keys are case-sensitive and unknown keys are ignored. Missing values and type mismatches become null fields, and
    array elements that are not objects become null elements. Clean input is parsed once; each slower fallback runs
    only if the previous attempt failed.
    """
    container_schema = _container_schema(schema)

    def extract_record(envelope: Column) -> Column:
        # The record is still usable after a parse error, unless the cause was invalid syntax or an array's structure.
        is_usable = _is_fully_parsed(envelope) & (
            envelope[_CORRUPT_RECORD_COLUMN].isNull()
            | _matches_schema(text, container_schema)
        )
        record = F.when(is_usable, F.get(envelope["items"], 0).dropFields(_END_MARKER))
        return (
            record.when(is_object(text), _parse_by_field(text, schema))
            if container_schema.fields
            else record
        )

    return _parse_with_end_marker(text, schema, extract_record)


def parse_flat_object(text: Column, schema: StructType) -> Column:
    """Parse like `parse_object`, with a fast path for JSON without nested objects."""
    # If the first closing brace is the last character, there is no trailing text, so `from_json` is strict.
    ends_at_first_brace = (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )
    parsed = F.from_json(
        text,
        StructType(list(schema)).add(_CORRUPT_RECORD_COLUMN, StringType()),
        _OPTIONS,
    )
    valid_record = evaluate_once(
        parsed,
        lambda record: F.when(
            record[_CORRUPT_RECORD_COLUMN].isNull(),
            record.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
    )
    return F.coalesce(
        F.when(ends_at_first_brace, valid_record),
        F.when(text.contains("}"), parse_object(text, schema)),
    )


def list_length(text: Column, key: str) -> Column:
    """Return the length of the array under `key`, or 0 if there is no array."""
    return F.coalesce(
        F.array_size(_parse_field(text, key, ArrayType(StringType()))), F.lit(0)
    )


def extract_json_objects(text: Column, key: str) -> Column:
    """Return the JSON text of each element of the array under `key`, with null for elements that are not objects.

    The whole result is null if the text is not one valid JSON object.
    """
    has_only_objects = _matches_schema(
        text, StructType().add(key, ArrayType(StructType()))
    )
    elements = F.when(
        has_only_objects, _parse_field(text, key, ArrayType(StringType()))
    )
    return elements.when(is_object(text), _extract_objects_from_mixed_array(text, key))


def members(object_text: Column) -> Column:
    """Return the `key`, value `text` and `json_type` of each member of a valid JSON object.

    String values are unquoted and unescaped. For duplicate keys only the last member is kept, as in `parse_object`.
    """

    def build_member(entry: Column, prefixed: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"),
            entry["value"].alias("text"),
            _json_type(prefixed).alias("json_type"),
        )

    def deduplicate_keys(all_members: Column) -> Column:
        keys = all_members["key"]
        deduplicated = F.filter(
            all_members,
            lambda member, i: F.array_position(F.reverse(keys), member["key"]) + i
            == F.size(keys),
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), all_members
        ).otherwise(deduplicated)

    map_type = MapType(StringType(), StringType())
    original, prefixed = (
        F.from_json(text, map_type, _OPTIONS)
        for text in (object_text, _prefix_strings(object_text))
    )
    return evaluate_once(
        F.zip_with(F.map_entries(original), F.map_values(prefixed), build_member),
        deduplicate_keys,
    )


def as_json(member: Column) -> Column:
    """Serialise the value of an entry from `members` to JSON text."""
    return F.when(
        member["json_type"] == "string", F.to_json(member["text"].cast("variant"))
    ).otherwise(member["text"])


def canonicalise_json(json: Column) -> Column:
    """Normalise whitespace, key order, escapes and number formats so that equal JSON values give the same string."""

    def normalise_number(token: Column) -> Column:
        integer_part, fraction, exponent = (
            F.regexp_extract(token, _NUMBER, group) for group in (1, 2, 3)
        )
        digits = F.regexp_replace(F.concat(integer_part, fraction), "^0+", "")
        significand = F.regexp_replace(digits, "0+$", "")
        magnitude = (
            F.coalesce(exponent.try_cast("int"), F.lit(0)).cast("long")
            + F.length(digits)
            - F.length(fraction)
        )
        normalised = F.concat_ws(
            "", F.when(token.startswith("-"), "-"), significand, F.lit("e"), magnitude
        )
        return F.when(significand == "", "0").otherwise(normalised)

    sorted_json = F.coalesce(F.to_json(F.try_parse_json(json)), json)
    tokens = F.regexp_extract_all(sorted_json, F.lit(rf"{JSON_STRING}|{_NUMBER}|\S"), 0)
    return F.array_join(
        F.transform(
            tokens,
            lambda t: F.when(t.rlike("^[-0-9]"), normalise_number(t)).otherwise(t),
        ),
        "",
    )


def _prefix_strings(text: Column) -> Column:
    """Prefix every string and key with `s`. Once unquoted, "5" and "{}" would look like a number and an object."""
    return F.regexp_replace(text, f'"({JSON_STRING[1:]})', '"s$1')


def _json_type(prefixed: Column) -> Column:
    return (
        F.when(prefixed.isNull(), "null")
        .when(prefixed.startswith("s"), "string")
        .when(prefixed.startswith("{"), "object")
        .when(prefixed.startswith("["), "array")
        .when(prefixed.isin("true", "false"), "boolean")
        .when(prefixed.rlike(r"^-?[0-9]+\z"), "integer")
        .otherwise("decimal")
    )


def _parse_with_end_marker(
    text: Column, schema: StructType, extract: Callable[[Column], Column]
) -> Column:
    """Parse an envelope whose `items` are the text and an end marker, and apply `extract` to the result.

    The marker is parsed as the second item only if the text is complete and has no trailing content.
    """
    item_schema = StructType(list(schema)).add(_END_MARKER, StringType())
    envelope_schema = (
        StructType()
        .add("items", ArrayType(item_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    envelope_json = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{_END_MARKER}":""}}]}}')
    )
    return evaluate_once(F.from_json(envelope_json, envelope_schema, _OPTIONS), extract)


def _is_fully_parsed(envelope: Column) -> Column:
    items = envelope["items"]
    return (
        F.get(items, 1)[_END_MARKER].isNotNull()
        & F.get(items, 0).isNotNull()
        & (F.size(items) == 2)
    )


def _matches_schema(text: Column, schema: StructType) -> Column:
    """Check whether the text is one valid JSON object that parses against the schema without errors."""
    return _parse_with_end_marker(
        text,
        schema,
        lambda envelope: _is_fully_parsed(envelope)
        & envelope[_CORRUPT_RECORD_COLUMN].isNull(),
    )


def _container_schema(schema: StructType) -> StructType:
    """Recursively prune the schema to its structs and arrays of structs."""
    pruned_schema = StructType()
    for field in schema:
        match field.dataType:
            case StructType() as nested_schema:
                pruned_schema.add(field.name, _container_schema(nested_schema))
            case ArrayType(elementType=StructType() as nested_schema):
                pruned_schema.add(
                    field.name, ArrayType(_container_schema(nested_schema))
                )
    return pruned_schema


def _parse_field(text: Column, key: str, data_type: DataType) -> Column:
    return F.from_json(text, StructType().add(key, data_type), _OPTIONS)[key]


def _extract_objects_from_mixed_array(text: Column, key: str) -> Column:
    elements = _parse_field(text, key, ArrayType(StringType()))
    prefixed_elements = _parse_field(
        _prefix_strings(text), f"s{key}", ArrayType(StringType())
    )
    return F.zip_with(
        elements,
        prefixed_elements,
        lambda raw, prefixed: F.when(prefixed.startswith("{"), raw),
    )


def _parse_by_field(text: Column, schema: StructType) -> Column:
    """Parse a valid object field by field, so that a mismatched array element doesn't affect other values."""

    def parse_nested_field(key: str, data_type: DataType) -> Column:
        match data_type:
            case StructType():
                has_object = _parse_field(text, key, StructType()).isNotNull()
                return _parse_by_field(
                    F.when(has_object, _parse_field(text, key, StringType())), data_type
                )
            case ArrayType(elementType=StructType() as element_schema):
                return F.transform(
                    _extract_objects_from_mixed_array(text, key),
                    lambda raw: _parse_by_field(raw, element_schema),
                )

    record = F.from_json(text, schema, _OPTIONS)
    for key in _container_schema(schema).names:
        record = record.withField(key, parse_nested_field(key, schema[key].dataType))
    return record
