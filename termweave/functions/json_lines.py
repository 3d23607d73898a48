"""Strict JSON Lines parsing: a line is a document only if it is exactly one valid JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    btrim,
    col,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    json_array_length,
    left,
    length,
    lit,
    map_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    rtrim,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)

RECORD_TYPE = "struct<text: string, timestamp: string, url: string>"

DOCUMENT = "document"
BLANK = "blank"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "broken",
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_TOKEN = rf'{_JSON_STRING}|[\[\]{{}},]|[^"\[\]{{}},]++'
_UNQUOTED_MEMBER = rf"(?s)\A\s*{_JSON_STRING}\s*:\s*([-0-9\[{{].*)"
# First character of a value Spark may have re-serialized. A double overflow becomes "Infinity", including the quotes.
_AMBIGUOUS_VALUE_START = r'[-0-9\[{"]'
_STRING_MARKER = "s"
_UTC_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"


def _parse_strict(line: Column | str, object_type: str) -> Column:
    """Parse a line as a struct or map of ``object_type``, returning null unless it is one valid JSON object.

    Spark's parser ignores anything after the first value, so it would accept a line fragment that
    starts at a nested object. Only a single value is valid both inside an array and as a field
    value, so the line is parsed in both contexts.
    """
    is_single_value = json_array_length(concat(lit("["), line, lit("]"))) == 1
    wrapped_json = concat(lit('{"record":'), line, lit("}"))
    parsed = from_json(
        wrapped_json, f"record {object_type}, broken string", _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda variable via a one-element array so that from_json is evaluated once.
    valid_record = transform(
        array(parsed), lambda result: when(result["broken"].isNull(), result["record"])
    )[0]
    return when(is_single_value, valid_record)


def _split_members(line: Column) -> Column:
    """Split a valid JSON object into the raw text of its top-level ``"name": value`` members."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        position = state["position"] + length(token)
        is_boundary = ((depth == 0) != (state["depth"] == 0)) | (depth == 1) & (
            token == ","
        )
        boundaries = when(
            is_boundary, array_append(state["borders"], position)
        ).otherwise(state["borders"])
        return struct(
            depth.alias("depth"),
            position.alias("position"),
            boundaries.alias("borders"),
        )

    def extract_members(state: Column) -> Column:
        boundaries = state["borders"]
        ends = F.slice(boundaries, 2, size(boundaries))
        return transform(
            ends,
            lambda end, i: substr(line, boundaries[i] + 1, end - boundaries[i] - 1),
        )

    initial_state = struct(
        lit(0).alias("depth"),
        lit(0).alias("position"),
        array().cast("array<int>").alias("borders"),
    )
    return aggregate(
        regexp_extract_all(line, lit(_TOKEN), 0),
        initial_state,
        scan_token,
        extract_members,
    )


def _quote_values(line: Column) -> Column:
    """Replace each top-level number, object and array in a valid JSON object with a string of its raw text."""

    def quote_member(member: Column) -> Column:
        name, value = (
            regexp_extract(member, _UNQUOTED_MEMBER, group) for group in (1, 2)
        )
        quoted_value = btrim(to_json(array(rtrim(value, lit(" \t\r\n")))), lit("[]"))
        return when(value == "", member).otherwise(
            concat(lit('"'), name, lit('":'), quoted_value)
        )

    return concat(
        lit("{"),
        array_join(transform(_split_members(line), quote_member), ","),
        lit("}"),
    )


def parse_object(line_col: str) -> Column:
    """Parse ``text``, ``timestamp`` and ``url`` from ``line_col``, returning null unless it is one valid JSON object.

    A non-string text or URL is returned as its raw JSON text. Spark re-serializes such values, turning
    ``1.50`` into ``1.5``, so the few lines that may be affected are parsed again.
    """

    def restore_raw_values(record: Column) -> Column:
        needs_reparse = concat_ws(
            "", *(left(record[name], lit(1)) for name in ("text", "url"))
        ).rlike(_AMBIGUOUS_VALUE_START)
        reparsed = from_json(
            _quote_values(col(line_col)), RECORD_TYPE, _STRICT_JSON_OPTIONS
        )
        return when(needs_reparse, reparsed).otherwise(record)

    return transform(array(_parse_strict(line_col, RECORD_TYPE)), restore_raw_values)[0]


def classify_line(line: Column | str, record: Column | str) -> Column:
    """Classify a parsed line as ``'document'``, ``'blank'`` (only spaces and tabs) or ``'malformed'``."""
    is_blank = regexp_like(line, lit(r"\A[ \t]*+\z"))
    return when(isnotnull(record), DOCUMENT).when(is_blank, BLANK).otherwise(MALFORMED)


def parse_utc_timestamp(text: Column | str) -> Column:
    """A real time written exactly like ``2024-03-05T17:00:09Z``; null for anything else."""
    return when(
        regexp_like(text, lit(_UTC_TIME)),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def _type_name(marked_value: Column) -> Column:
    first_char = substring(marked_value, 1, 1)
    return (
        when(marked_value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def field_types(line: Column | str) -> Column:
    """Return an array of ``(field_name, json_type)`` for an object's top-level fields, or null for other lines.

    Duplicate keys use their last value. Every JSON string is prefixed with a marker before parsing,
    so ``"200"`` can be distinguished from ``200`` after both are read as strings.
    """
    marked_line = regexp_replace(line, _JSON_STRING, f'"{_STRING_MARKER}$1"')
    reversed_entries = reverse(
        map_entries(_parse_strict(marked_line, "map<string, string>"))
    )

    def describe_fields(fields: Column) -> Column:
        unique_fields = F.filter(
            fields,
            lambda field, i: array_position(fields["key"], field["key"]) == i + 1,
        )
        return transform(
            unique_fields,
            lambda field: struct(
                substr(field["key"], lit(2)).alias("field_name"),
                _type_name(field["value"]).alias("json_type"),
            ),
        )

    return transform(array(reversed_entries), describe_fields)[0]
