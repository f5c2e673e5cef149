"""Reading JSON by a declared schema. The broken payloads here are made up for the tests."""

from pyspark.sql import functions as F

from clickyard.operators.messages import (
    DECLARED_SCHEMA,
    classify_numbers,
    profile_field_types,
    parse_messages,
)
from clickyard.plans import messages, messages_sql
from clickyard.sinks.quarantine import quarantine_path
from clickyard.sources.tables import read_parquet_or_empty
from tests.helpers import assert_matches_sql, assert_same_rows, make_df

# Maps each payload to its expected (foo, number as bigint, outcome).
CASES = {
    '{"foo": "bar", "number": 2000000000}': ("bar", 2000000000, "fits"),
    '{"foo": "bar", "number": 3000000000}': ("bar", 3000000000, "needs_64_bits"),
    '{"number": -2147483648}': (None, -(2**31), "fits"),
    '{"number": -2147483649}': (None, -(2**31) - 1, "needs_64_bits"),
    '{"number": 9223372036854775808, "foo": "a"}': ("a", None, "too_large"),
    '{"number": ' + "9" * 2000 + "}": (None, None, "too_large"),
    '{"number": "' + "9" * 30 + '"}': (None, None, "wrong_type"),
    '{"number": 12.0}': (None, None, "wrong_type"),
    '{"number": 1e30}': (None, None, "wrong_type"),
    '{"number": ""}': (None, None, "wrong_type"),
    '{"number": {"foo": "inner"}, "foo": "outer"}': ("outer", None, "wrong_type"),
    "{'foo': 'single', 'number': 1}": ("single", 1, "fits"),
    '{"number": 1} {"number": 2} and more': (None, 1, "fits"),
    '{"foo": {"a" : [1, true]}, "Number": 1}': ('{"a":[1,true]}', None, "missing"),
    '{"foo": " \\u00e9\\n", "number": null}': (" é\n", None, "missing"),
    '{"number": 1, "foo": {"a": tru}}': (None, None, "not_object"),
    '{"number": 1, "foo": "bad \\q}': (None, None, "not_object"),
    '{"foo": "a", "number": 19': (None, None, "not_object"),
    '{"foo": "a", "number": 007}': (None, None, "not_object"),
    '{"foo": "a", "number": 1,}': (None, None, "not_object"),
    '[{"foo": "a", "number": 1}]': (None, None, "not_object"),
    "null": (None, None, "not_object"),
    " ": (None, None, "not_object"),
    " \t\r\n": (None, None, "blank"),
    None: (None, None, "blank"),
}


def test_classify_numbers_assigns_expected_outcomes(spark):
    classified_df = classify_numbers(make_df(spark, "payload string", zip(CASES)))
    assert_same_rows(
        classified_df, [(payload, *result) for payload, result in CASES.items()]
    )


def test_incompatible_number_parses_as_null_without_affecting_other_fields(spark):
    parsed_df = parse_messages(
        make_df(spark, "payload string", zip(CASES)), DECLARED_SCHEMA
    )
    expected = [
        (payload, foo, number if outcome == "fits" else None)
        for payload, (foo, number, outcome) in CASES.items()
    ]
    assert_same_rows(parsed_df.drop("status"), expected)
    assert parsed_df.schema["foo"].nullable and parsed_df.schema["number"].nullable


def test_large_string_is_parsed_without_truncation(spark):
    text = F.repeat(F.col("id").cast("string"), 21_000_000)
    payload = F.concat(F.lit('{"foo": "'), text, F.lit('"}'))
    parsed_df = parse_messages(
        spark.range(1).withColumn("payload", payload), DECLARED_SCHEMA
    )
    assert_same_rows(
        parsed_df.select(F.length("foo"), "status"), [(21_000_000, "clean")]
    )


def test_operators_agree_on_objects_exceeding_parser_limits(spark):
    deep_array = "[" * 1001 + "]" * 1001
    long_key = "n" * 50_001
    deep_object = '{"k":' * 100_000 + "1" + "}" * 100_000
    extra_fields = [
        f'"x": {deep_array}',
        f'"x": {deep_object}',
        f'"{long_key}": 1',
        '"x": {"k": 1, "k": 2}',
    ]
    cases = {
        f'{{"foo": "a", {field}, "number": 1}} "': ("a", 1, "fits")
        for field in extra_fields
    }
    nonstandard_json = f"{{'f\\u006fo': [ '],' , {deep_array}], 'number': {2**63}}}"
    cases[nonstandard_json] = (f'["],",{deep_array}]', None, "too_large")
    cases[f'{{"foo": {{"{long_key}": 1}}, "number": {deep_array}}}'] = (
        f'{{"{long_key}":1}}',
        None,
        "wrong_type",
    )
    invalid_payloads = [
        f'{{"x": {deep_array[:-1]}}}',
        f'{{"{long_key}\\q": 1}}',
        f'{{"{long_key}": 1 2}}',
    ]
    invalid_payloads += [deep_array, '"\\' * 10**6]
    cases |= dict.fromkeys(invalid_payloads, (None, None, "not_object")) | {
        " " * 2000: (None, None, "blank")
    }

    payloads_df = make_df(spark, "payload string", zip(cases))
    assert_same_rows(
        classify_numbers(payloads_df),
        [(payload, *result) for payload, result in cases.items()],
    )
    counts_by_field = {
        "foo": {"string": 4, "array": 1, "object": 1},
        "number": {"int": 4, "double": 1, "array": 1},
        "x": {"array": 1, "object": 2},
        long_key: {"int": 1},
    }
    expected = [
        (field, *type_count)
        for field, counts in counts_by_field.items()
        for type_count in counts.items()
    ]
    assert_same_rows(profile_field_types(payloads_df).drop("field_type"), expected)


def test_parse_messages_accepts_custom_schema(spark):
    payloads = [
        '{"tags": ["a"], "urgent": true}',
        '{"tags": ["b"], "urgent": 3}',
        '{"tags": ["c"]',
    ]
    parsed_df = parse_messages(
        make_df(spark, "payload string", zip(payloads)),
        "tags array<string>, urgent boolean",
    )
    expected = [
        (["a"], True, "clean"),
        (["b"], None, "mismatch"),
        (None, None, "not_object"),
    ]
    assert_same_rows(parsed_df.drop("payload"), expected)


def test_field_types_widen_numbers_and_ignore_nulls(spark):
    payloads = [
        "{'n': 1, 'x': 1, 'm': 1, 'gone': null, 'a.b': []} trailing",
        '{"n": 3000000000, "x": 12.0, "m": "1", "a\\u002eb": null}',
        '{"n": null, "x": 99999999999999999999}',
        '{"n": "cut off',
    ]
    expected = [
        *(("n", dtype, 1, "bigint") for dtype in ("int", "bigint", "null")),
        *(
            ("x", dtype, count, "double")
            for dtype, count in (("int", 1), ("double", 2))
        ),
        *(("m", dtype, 1, "mixed") for dtype in ("int", "string")),
        *(("a.b", dtype, 1, "array") for dtype in ("array", "null")),
        ("gone", "null", 1, "null"),
    ]
    assert_same_rows(
        profile_field_types(make_df(spark, "payload string", zip(payloads))), expected
    )


def test_bucket_load_quarantines_with_payload_and_reason(spark, awkward_dir, tmp_path):
    messages.json_bucket_load(spark, awkward_dir, str(tmp_path))
    schema = "message_id bigint, payload string, reason string"
    sql = f"""{messages_sql.WITH_CLASSIFIED_MESSAGES}
        SELECT message_id, payload, outcome AS reason FROM classified WHERE number IS NULL"""
    assert_matches_sql(
        read_parquet_or_empty(spark, quarantine_path(str(tmp_path)), schema),
        sql,
        awkward_dir,
    )
