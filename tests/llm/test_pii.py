"""Tests for PII detection against reference regular expressions. All numbers and addresses are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from silverscreen.llm import queries
from silverscreen.llm.pii import redact_spans, with_personal_data
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    column_values,
    documents,
    make_data_dir,
    sha256,
    read_input_as_dict,
)


def digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(match)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def assert_base_spans_match_reference(spark, data_dir: str) -> None:
    actual = rows_by_id(queries.personal_data(spark, data_dir))
    for doc_id, text in read_input_as_dict(data_dir, "documents").items():
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
        assert actual[doc_id][:6] == (
            doc_id,
            *map(len, spans_by_kind),
            sha256(serialized_spans),
        ), text
        assert actual[doc_id]["spans"].startswith(serialized_spans)


def detect_pii_spans(spark, texts: list[str]) -> list[list[tuple]]:
    spans_per_text = column_values(
        with_personal_data(documents(spark, enumerate(texts))), "spans"
    )
    return [
        [(s.kind, text[s.start : s.end], s.score) for s in spans]
        for text, spans in zip(texts, spans_per_text)
    ]


def test_query_matches_reference_on_documents(spark, data_dir):
    assert_base_spans_match_reference(spark, data_dir)


def test_query_matches_reference_on_fuzzed_texts(spark, tmp_path):
    fragments = [*"@@..--  +()_a1😀é\n", "a@b.c", "255.", "256", "0007.", "1.2.3.4"]
    fragments += ["4111 1111 1111 1111", "+49 30 1234"]
    rng = random.Random(3)
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    assert_base_spans_match_reference(
        spark,
        make_data_dir(
            tmp_path, [*fuzzed_texts, " ".join(fuzzed_texts), *EDGE_CASE_TEXTS[:-2]]
        ),
    )


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000 + ".1",
        "1 " * 200_000,
        "+1" + "(" * 500_000,
        "a@" + "b." * 200_000,
    ]
    assert [
        [kind for kind, _, _ in spans] for spans in detect_pii_spans(spark, texts)
    ] == [[], [], [], [], ["email"]]


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
        ],
        "to GB83 WEST 1234 5698 7654 32 today": [],
        "my card 378282246310005": [("short_card", "378282246310005", 0.7)],
        "my card 378282246310006": [],
        "see 378282246310005": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN: 666-45-6789": [],
        "call (555) 555-0100": [("local_phone", "(555) 555-0100", 0.7)],
        "call +1 (555) 555-0100": [("phone", "+1 (555) 555-0100", 0.9)],
        f'token = "{"a1" * 20}"': [("secret", "a1" * 20, 0.6)],
        f"commit {'a1' * 20}": [],
        "10.0.0.1 is the server": [("ip", "10.0.0.1", 0.9)],
        "version 10.0.0.1": [("ip", "10.0.0.1", 0.3)],
    }
    assert dict(zip(cases, detect_pii_spans(spark, list(cases)))) == cases


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, None),
        ("nothing here", "nothing here"),
        ("﻿😀 a@b.example﻿, 10.0.0.1", "﻿😀 [EMAIL]﻿, [IP]"),
        ("me@10.0.0.1.example!", "[EMAIL]!"),
        ("1.1.1.1 " * 600, "[IP] " * 600),
    ],
    ids=["null", "clean", "wide characters", "nested spans", "many spans"],
)
def test_redaction(spark, text, expected):
    pii_df = with_personal_data(documents(spark, [(1, text)]))
    assert (
        pii_df.select(redact_spans(F.col("text"), F.col("spans"))).first()[0]
        == expected
    )
