"""Tests for JSON parsing, using Python's parser as the reference. All malformed inputs are synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from silverscreen.functions.json_text import (
    is_object,
    list_length,
    extract_json_objects,
    parse_flat_object,
    parse_object,
)
from silverscreen.functions.movies import DOCUMENT_JSON
from silverscreen.functions.readings import READING_JSON
from silverscreen.reports.landing import schema_drift
from tests.building import at, make_df, make_input_df
from tests.comparing import sorted_tuples
from tests.plain_json import conform_to_type, load_object

FILE_JSON = StructType().add("movie", ArrayType(DOCUMENT_JSON))
LINE_JSON = StructType().add("movies", DOCUMENT_JSON)
EDGE_CASE_VALUES = [
    None,
    True,
    7,
    -(2**31) - 1,
    2**63,
    2.5,
    3.0,
    "",
    "7",
    "NaN",
    'a"\\\n\u00e9',
    '{"id":1}',
    [],
    [1, [2]],
    {},
]
JSON_TYPES = {
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}


def random_value(rng: random.Random, data_type: DataType, noise_rate: float) -> object:
    if rng.random() < noise_rate:
        return rng.choice(EDGE_CASE_VALUES)
    match data_type:
        case StructType():
            fields = rng.sample(
                data_type.fields, len(data_type) - (rng.random() < noise_rate)
            )
            unknown_fields = (
                {"ID": rng.choice(EDGE_CASE_VALUES)}
                if rng.random() < noise_rate
                else {}
            )
            return unknown_fields | {
                field.name: random_value(rng, field.dataType, noise_rate)
                for field in fields
            }
        case ArrayType():
            return [
                random_value(rng, data_type.elementType, noise_rate)
                for _ in range(rng.randrange(4))
            ]
        case StringType():
            return rng.choice(["text", " ", "}],{", "\U0001f3ac"])
        case _:
            return rng.randrange(-5, 500)


def corrupt_text(rng: random.Random, text: str) -> str:
    offset = rng.randrange(len(text))
    insertion = rng.choice(['"', ",", "}", "]", "{", "\\", "x", "\t", "'", ",{}"])
    return rng.choice(
        [
            text[:offset],
            text[:offset] + insertion + text[offset:],
            text + insertion,
            text + text,
        ]
    )


def random_texts(schema: StructType, count: int) -> list[str]:
    rng = random.Random(count)
    values = [
        random_value(rng, schema, rng.choice([0, 0.05, 0.3])) for _ in range(count)
    ]
    texts = [
        json.dumps(value, indent=rng.choice([None, 1]), ensure_ascii=False)
        for value in values
    ]
    return [corrupt_text(rng, text) if rng.random() < 0.4 else text for text in texts]


def evaluate(spark, texts: list[str | None], expression) -> list:
    df = make_df(spark, "number int, text string", enumerate(texts))
    return (
        df.select("number", expression(F.col("text")).alias("x"))
        .toArrow()
        .sort_by("number")["x"]
        .to_pylist()
    )


@pytest.mark.parametrize("parse", [parse_object, parse_flat_object])
@pytest.mark.parametrize(
    "schema", [READING_JSON, LINE_JSON, FILE_JSON], ids=["reading", "line", "file"]
)
def test_parsing_matches_python_on_random_and_malformed_json(spark, schema, parse):
    texts = [
        *random_texts(schema, 3000),
        "",
        "}",
        "null}",
        "null }",
        '""}',
        "7 }",
        "[]}",
        "[{}",
        " {}",
        "{} ",
        "{}}",
    ]
    for text, parsed in zip(
        texts, evaluate(spark, texts, lambda text: parse(text, schema)), strict=True
    ):
        assert parsed == conform_to_type(load_object(text), schema), text


def test_is_object_requires_exactly_one_valid_json_object(spark):
    valid = [
        "{}",
        ' \r\n{"a": [1, {"b": null}]}\t',
        '{"a": 1, "a": 2}',
        '{"_end_of_text": 1, "items": 2}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{},{}",
        "{} {}",
        "{}]}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "{a: 1}",
    ]
    invalid += ['{"a": "\\q"}', '{"a": "\t"}', "{} // comment", "\ufeff{}"]
    assert evaluate(spark, valid + invalid, is_object) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_counts_array_elements_and_extracts_objects_as_json_strings(spark):
    texts = random_texts(FILE_JSON, 500)
    results = evaluate(
        spark,
        texts,
        lambda text: F.struct(
            extract_json_objects(text, "movie"), list_length(text, "movie")
        ),
    )
    for text, (elements, length) in zip(
        texts, (row.values() for row in results), strict=True
    ):
        expected = (load_object(text) or {}).get("movie")
        if isinstance(expected, list):
            assert length == len(expected)
            assert [raw and json.loads(raw) for raw in elements] == [
                e if type(e) is dict else None for e in expected
            ]
        else:
            assert elements is None


def test_schema_drift_reports_every_key_and_type(spark):
    texts = [
        *random_texts(FILE_JSON, 400),
        '{"movie": [{"a": 1e3, "b": 1, "b": "x", "c": 1' + "0" * 50 + "}]}",
    ]
    landing_df = make_input_df(
        spark,
        "movie_files",
        [(f"movie_{i}", at(), text) for i, text in enumerate(texts)],
    )
    movie_arrays = [(load_object(text) or {}).get("movie") for text in texts]
    documents = [
        element
        for elements in movie_arrays
        if isinstance(elements, list)
        for element in elements
        if type(element) is dict
    ]
    expected = Counter(
        (key, JSON_TYPES.get(type(value), "null"))
        for document in documents
        for key, value in document.items()
    )
    drift_rows = sorted_tuples(
        schema_drift(landing_df), "field_name", "json_type", "document_count"
    )
    assert {(key, json_type): count for key, json_type, count in drift_rows} == expected


def test_duplicate_nested_key_does_not_affect_inferred_types(spark):
    text = '{"movie":[{"Title":"1984","Overview":"true","x":{"a":1,"a":2}}]}'
    drift_df = schema_drift(
        make_input_df(spark, "movie_files", [("movie_1", at(), text)])
    )
    assert sorted_tuples(drift_df, "field_name", "json_type") == [
        ("Overview", "string"),
        ("Title", "string"),
        ("x", "object"),
    ]


def test_string_encoded_object_parses_as_null_when_sibling_has_duplicate_keys(spark):
    text = r'{"movie":[{"Id":1,"x":1,"x":2},"{\"Id\":9}"]}'
    assert evaluate(
        spark, [text], lambda content: parse_object(content, FILE_JSON)["movie"]["Id"]
    ) == [[1, None]]


def test_rejects_input_with_injected_end_of_text_sentinel(spark):
    text = '{"device_id":"7"},{"_end_of_text":""}]} junk'
    assert evaluate(
        spark, [text], lambda value: parse_flat_object(value, READING_JSON)
    ) == [None]
