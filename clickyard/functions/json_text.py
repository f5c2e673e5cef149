"""Fallback parsing for valid JSON objects that Spark's parser rejects.

The parser fails at 1,000 levels of nesting and on keys of 50,000 characters. Variant parsing also
fails on duplicate keys at any depth. This module splits such objects into their top-level members
and parses each one separately. Ordinary payloads never use the fallback.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from clickyard.columns import let

CORRUPT_RECORD_COLUMN = "_unreadable_payload"
# By default the parser treats a payload with a very long number or string as corrupt.
_NO_LIMIT = str(2**31 - 1)
PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
}
# Variants are built recursively, so a deeply nested payload could cause a stack overflow.
_SHALLOW_PARSER_OPTIONS = {**PARSER_OPTIONS, "maxNestingDepth": "100"}

# Payloads and keys up to this size cannot exceed any parser limit.
_SAFE_PAYLOAD_BYTES = 1000
# Matches a quoted string, a structural character, or a run of anything else but JSON whitespace.
_TOKEN_PATTERN = r"""(?s)"(?:[^"\\]++|\\.)*+"?|'(?:[^'\\]++|\\.)*+'?|[{}\[\]:,]|[^"'{}\[\]:, \t\r\n]++"""


def fit_to_parser_limits(payload: Column, schema: StructType) -> Column:
    """Return the payload, reduced to the fields in ``schema`` if it exceeds parser limits."""
    string_fields = [field.name for field in schema if field.dataType == StringType()]

    def serialize_member(member: Column) -> Column:
        needs_quoting = member["name"].isin(string_fields) & member["text"].rlike(
            r"\A[{\[]"
        )
        value = F.when(needs_quoting, _quote_json_string(member["text"])).otherwise(
            member["text"]
        )
        return F.concat(_quote_json_string(member["name"]), F.lit(":"), value)

    def rebuild_object(members: Column) -> Column:
        selected = F.filter(members, lambda member: member["name"].isin(schema.names))
        return F.concat(
            F.lit("{"),
            F.array_join(F.transform(selected, serialize_member), ","),
            F.lit("}"),
        )

    needs_fallback = (F.octet_length(payload) > _SAFE_PAYLOAD_BYTES) & ~_is_object(
        payload, _SHALLOW_PARSER_OPTIONS
    )
    return F.coalesce(
        F.when(needs_fallback, _apply_to_members(payload, rebuild_object)), payload
    )


def parse_top_level_fields(payload: Column) -> Column:
    """Parse a JSON object into key and variant value entries; null for any other payload.

    Use the values only for their types: the fallback empties objects, arrays and strings.
    """

    def to_typed_entry(member: Column) -> Column:
        placeholders = F.create_map(*map(F.lit, ["{", "{}", "[", "[]", '"', '""']))
        text = F.coalesce(
            placeholders[F.substring(member["text"], 1, 1)], member["text"]
        )
        return F.struct(
            member["name"].alias("key"), _parse_value(text, "variant").alias("value")
        )

    entries = F.map_entries(
        F.from_json(payload, "map<string, variant>", _SHALLOW_PARSER_OPTIONS)
    )
    return F.coalesce(
        entries,
        _apply_to_members(
            payload, lambda members: F.transform(members, to_typed_entry)
        ),
    )


def _apply_to_members(payload: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a valid object's array of members (decoded ``name``, compact ``text``)."""

    def blank_long_string(token: Column) -> Column:
        is_long_string = (
            F.octet_length(token) > _SAFE_PAYLOAD_BYTES
        ) & _decode_string_token(token).isNotNull()
        return F.when(is_long_string, '""').otherwise(token)

    def process_tokens(tokens: Column) -> Column:
        def parse_member(span: Column) -> Column:
            value_tokens = F.slice(
                tokens, span["start"] + 3, span["end"] - span["start"] - 2
            )
            normalized = F.transform(
                value_tokens,
                lambda token: F.coalesce(
                    _quote_json_string(_decode_string_token(token)), token
                ),
            )
            name = _decode_string_token(tokens[span["start"]])
            text = F.array_join(normalized, "")
            return F.struct(name.alias("name"), text.alias("text"))

        is_valid = _is_object(
            F.array_join(F.transform(tokens, blank_long_string), " "), PARSER_OPTIONS
        )
        return F.when(
            is_valid, func(F.transform(_find_member_spans(tokens), parse_member))
        )

    return let(F.regexp_extract_all(payload, F.lit(_TOKEN_PATTERN), 0), process_tokens)


def _find_member_spans(tokens: Column) -> Column:
    """Return the start and end token index of each top-level member of the leading object."""

    def make_state(
        position: Column, depth: Column, start: Column, spans: Column
    ) -> Column:
        fields = {"place": position, "depth": depth, "start": start, "spans": spans}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def consume_token(state: Column, token: Column) -> Column:
        ends_member = (
            (state["depth"] == 1)
            & token.isin(",", "}")
            & (state["place"] > state["start"])
        )
        span = F.struct(state["start"].alias("start"), state["place"].alias("end"))
        next_state = make_state(
            state["place"] + 1,
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int"),
            F.when(ends_member, state["place"] + 1).otherwise(state["start"]),
            F.when(ends_member, F.concat(state["spans"], F.array(span))).otherwise(
                state["spans"]
            ),
        )
        return F.when(state["depth"] == 0, state).otherwise(next_state)

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    body_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.aggregate(
        body_tokens,
        make_state(F.lit(1), F.lit(1), F.lit(1), empty_spans),
        consume_token,
    )["spans"]


def _is_object(text: Column, options: dict[str, str]) -> Column:
    """Check for a valid JSON object. No data fields are requested, so only syntax is checked."""
    no_error = F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    return F.from_json(text, f"{CORRUPT_RECORD_COLUMN} string", options).eqNullSafe(
        no_error
    )


def _decode_string_token(token: Column) -> Column:
    """Decode a quoted string token; null for any other token."""
    return F.when(
        F.substring(token, 1, 1).isin('"', "'"), _parse_value(token, "string")
    )


def _quote_json_string(text: Column) -> Column:
    return F.nullif(F.btrim(F.to_json(F.array(text)), F.lit("[]")), F.lit("null"))


def _parse_value(text: Column, data_type: str) -> Column:
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.from_json(wrapped, f"value {data_type}", PARSER_OPTIONS)["value"]
