"""Fuzz tests comparing Spark with Python's JSON parser on mutated synthetic payloads."""

import json
import random
import re
from collections import Counter

import pytest

from clickyard.operators.messages import classify_numbers, profile_field_types
from tests.helpers import assert_same_rows, make_df, collect_rows

JSON_VALUES = [
    *(
        "0",
        "-0",
        "7",
        "-2147483649",
        "2147483647",
        str(2**63),
        str(-(2**63)),
        "1" + "0" * 45,
    ),
    *(
        "1.0",
        "1e3",
        "-2.5E-3",
        "true",
        "null",
        '""',
        '"12"',
        '"NaN"',
        '"a\\u00e9\\n"',
        '"é"',
    ),
    *("[]", "{}", '[1, [2, {"number": 3}]]', '{"foo": "inner", "number": [4]}'),
]
FIELD_NAMES = ["foo", "number", "Number", "extra", "a.b"]
MUTATION_TOKENS = [*'{}[],:"\\ \t\n-+.0e/', "\x00", " ", "﻿", "null", "//", "/**/"]


@pytest.fixture(scope="module")
def payloads() -> list[str]:
    rng = random.Random(4)
    generated = set()
    for _ in range(20_000):
        names = rng.sample(FIELD_NAMES, rng.randint(0, len(FIELD_NAMES)))
        text = (
            "{"
            + ", ".join(f'"{name}": {rng.choice(JSON_VALUES)}' for name in names)
            + "}"
        )
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *MUTATION_TOKENS])
                + text[pos + rng.choice([0, 1, 1, 99]) :]
            )
        generated.add(text)
    return sorted(generated)


def as_object(payload: str) -> dict | None:
    try:
        value, _ = json.JSONDecoder().raw_decode(payload.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_json_value(text: str):
    """Parse JSON from Spark, which serialises doubles that overflow as a quoted "Infinity"."""
    return json.loads(re.sub(r'"(-?Infinity)"', r"\1", text))


def get_json_type(value) -> str:
    if type(value) is int:
        matching_types = (
            name
            for name, bits in [("int", 31), ("bigint", 63)]
            if value >> bits in (0, -1)
        )
        return next(matching_types, "double")
    type_names = {
        bool: "boolean",
        float: "double",
        str: "string",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "null")


def get_expected_outcome(payload: str) -> str:
    fields = as_object(payload)
    if fields is None:
        return "not_object" if payload.strip(" \t\r\n") else "blank"
    number = fields.get("number")
    outcome_by_type = {"null": "missing", "int": "fits", "bigint": "needs_64_bits"}
    return outcome_by_type.get(
        get_json_type(number), "too_large" if type(number) is int else "wrong_type"
    )


def test_outcomes_and_values(spark, payloads):
    classified = collect_rows(
        classify_numbers(make_df(spark, "payload string", zip(payloads)))
    )
    assert len(classified) == len(payloads) and len({row[3] for row in classified}) == 7
    for payload, foo, number, outcome in classified:
        fields = as_object(payload) or {}
        assert outcome == get_expected_outcome(payload), payload
        assert number == (
            fields["number"] if outcome in ("fits", "needs_64_bits") else None
        )
        is_null_or_string = foo is None or isinstance(fields.get("foo"), str)
        assert (foo if is_null_or_string else parse_json_value(foo)) == fields.get(
            "foo"
        ), payload


def test_field_types(spark, payloads):
    objects = filter(None, map(as_object, payloads))
    expected_counts = Counter(
        (name, get_json_type(value))
        for fields in objects
        for name, value in fields.items()
    )
    profile_df = profile_field_types(
        make_df(spark, "payload string", zip(payloads))
    ).drop("field_type")
    assert_same_rows(
        profile_df, [(*pair, count) for pair, count in expected_counts.items()]
    )


def test_deeply_nested_extra_field_does_not_affect_other_fields(spark, payloads):
    nested_field = '{"deep": ' + "[" * 600 + "]" * 600 + ', "'
    nested_payloads = [
        payload.replace('{"', nested_field, 1) for payload in payloads[::12]
    ]
    test_outcomes_and_values(spark, nested_payloads)
    test_field_types(spark, nested_payloads)
