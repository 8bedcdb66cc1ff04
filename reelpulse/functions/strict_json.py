"""Strict parsing of JSON messages.

``from_json`` alone is too permissive for a topic with untrusted producers: it ignores trailing
content, accepts single quotes, and cannot distinguish ``"7"`` from ``7``. Here the input must be
exactly one complete JSON value, a type mismatch in one field does not affect other fields, and
duplicate keys resolve to the last value.

Strings are distinguished from other types by *marking*: inserting a space after every double quote.
The JSON remains valid, and after parsing, only keys and string values start with a space.
"""

import secrets
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    left,
    length,
    lit,
    map_filter,
    map_keys,
    map_values,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from reelpulse.functions.columns import (
    ColumnOrName,
    to_column,
    prevent_inlining,
    null_unless,
)

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# Random key that producers cannot guess. It is never exposed outside the query.
_WRAPPER_KEY = f"w{secrets.token_hex(8)}"


class FieldDecoder(NamedTuple):
    """Decoding rules for a JSON field."""

    data_type: str
    # Decodes the value from its text and a flag indicating whether it is a JSON string.
    from_text: Callable[[Column, Column], Column]
    # If true, mark every message; otherwise only when the field's first character is in
    # doubtful_starts.
    needs_marks: bool = False
    doubtful_starts: str = ""


# Any value: strings are unescaped, and other types are returned as compact JSON.
TEXT = FieldDecoder("string", lambda text, quoted: text)
# Like TEXT, but null for objects and arrays.
SCALAR = FieldDecoder(
    "string",
    lambda text, quoted: when(quoted | ~_starts_with_any(text, "{["), text),
    doubtful_starts="{[",
)
# Only JSON strings.
STRING = FieldDecoder(
    "string", lambda text, quoted: when(quoted, text), needs_marks=True
)
# Like STRING, but faster for strings that rarely start like another JSON type.
NAME = STRING._replace(needs_marks=False, doubtful_starts='{["-0123456789tf')
# Only JSON numbers. The parser renders values that overflow a double as a quoted "Infinity".
NUMBER = FieldDecoder(
    "double",
    lambda text, quoted: when(~quoted, btrim(text, lit('"')).try_cast("double")),
)
# Only 64-bit integers written without quotes, fraction or exponent.
INTEGER = FieldDecoder(
    "bigint", lambda text, quoted: when(~quoted, text.try_cast("bigint"))
)

FieldDecoders = Mapping[str, FieldDecoder]


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode a binary or string column as UTF-8; return null if it is invalid."""
    return try_validate_utf8(to_column(value).cast("string"))


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text``; return null unless it is one complete value fully matching ``data_type``."""
    return _unwrap_value(
        null_unless(_parse_wrapped(text, data_type), _is_complete_json)
    )


def with_parsed_object(
    df: DataFrame, col_name: str, text: Column, decoders: FieldDecoders
) -> DataFrame:
    """Add a struct column of parsed fields, null unless ``text`` is one complete JSON object.

    The fast path parses each message once. A message is reparsed only if it has a numeric type
    mismatch, a value of ambiguous type, or a quote in a marked field.
    """
    marks = any(decoder.needs_marks for decoder in decoders.values())
    first_pass = _parse_wrapped(
        _marked(text) if marks else text, _build_struct_type(decoders, marks)
    )
    parsed = _unwrap_value(col(col_name))
    use_fast_path = _is_complete_json(col(col_name)) & isnotnull(parsed)
    for key, decoder in decoders.items():
        if marks and decoder.data_type == "string":
            use_fast_path &= ~parsed[f" {key}"].contains('"').eqNullSafe(True)
        elif decoder.doubtful_starts:
            use_fast_path &= ~_starts_with_any(
                parsed[key], decoder.doubtful_starts
            ).eqNullSafe(True)
    fast_result = _decode_marked_fields(parsed, decoders) if marks else parsed
    return (
        df.withColumn(col_name, first_pass)
        .withColumn(
            col_name,
            when(use_fast_path, fast_result).otherwise(
                _parse_object_fallback(text, decoders)
            ),
        )
        .withColumn(col_name, prevent_inlining(col_name))
    )


def parse_object_array(text: Column, decoders: FieldDecoders) -> Column:
    """Parse a JSON array into structs, with null for elements that are not objects.

    Return null unless ``text`` is one complete JSON array.
    """
    parsed_elements = zip_with(
        parse_text_array(text),
        parse_text_array(_marked(text)),
        lambda element, marked: when(
            marked.startswith("{"), _parse_object_fallback(element, decoders)
        ),
    )
    if any(
        decoder.needs_marks or decoder.doubtful_starts for decoder in decoders.values()
    ):
        return parsed_elements
    return coalesce(
        parse_json_strict(text, f"array<{_build_struct_type(decoders)}>"),
        parsed_elements,
    )


def parse_text_array(text: Column) -> Column:
    """Parse a complete JSON array, decoding elements as ``TEXT``; return null for other input."""
    return parse_json_strict(text, "array<string>")


def is_array(text: Column) -> Column:
    """Check whether ``text`` is one complete JSON array. Nested objects are skipped, not copied."""
    return (
        parse_json_strict(text, "array<struct<_: string>>").isNotNull()
        | parse_text_array(text).isNotNull()
    )


def explode_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Explode valid JSON objects into one row per top-level ``field_name``, with ``json_type``."""
    marked_names = map_keys("_marked")
    # Marking also alters keys that contain quotes, so reparse those from the original text.
    names = when(~concat_ws("", marked_names).contains('"'), marked_names).otherwise(
        transform(json_object_keys(text), lambda name: concat(lit(" "), name))
    )
    parsed_df = df.withColumn(
        "_marked", parse_json_strict(_marked(text), "map<string, string>")
    ).withColumns({"_names": names, "_values": map_values("_marked")})
    fields = arrays_zip("_names", "_values")
    field_count = size("_names")

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice("_names", index + 2, field_count), field["_names"]
        )

    has_unique_keys = size(array_distinct("_names")) == field_count
    deduplicated_fields = when(has_unique_keys, fields).otherwise(
        F.filter(fields, is_last_occurrence)
    )
    value = col("_values")
    json_type = (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    field_name = substr("_names", lit(2)).alias("field_name")
    return parsed_df.select(*df.columns, inline(deduplicated_fields)).select(
        *df.columns, field_name, json_type.alias("json_type")
    )


def set_json_field(compact_object: Column, name: str, value: Column) -> Column:
    """Set one field of a compact JSON object, preserving all others, including unknown fields."""
    field_json = to_json(struct(value.alias(name)))

    def append_field(text: Column) -> Column:
        merged_json = concat(
            left(text, length(text) - 1), lit(","), substr(field_json, lit(2))
        )
        return when(text == "{}", field_json).otherwise(merged_json)

    has_field = compact_object.contains(f'"{name}":') & array_contains(
        json_object_keys(compact_object), name
    )
    other_fields = map_filter(
        parse_json_strict(compact_object, "map<string, variant>"),
        lambda key, _: key != name,
    )
    return coalesce(
        when(has_field, append_field(to_json(other_fields))),
        append_field(compact_object),
    )


def _parse_wrapped(text: Column, data_type: str) -> Column:
    """Parse the value inside a wrapper object so that trailing content causes a syntax error.

    Input that closes the wrapper early or opens another cannot forge the required wrapper key.
    """
    wrapped = concat(
        lit(f'{{"{_WRAPPER_KEY}":{{"":['), text, lit(f'],"{_WRAPPER_KEY}":null}}}}')
    )
    schema = f"{_WRAPPER_KEY} map<string, array<{data_type}>>, rejected string"
    return from_json(wrapped, schema, _PARSER_OPTIONS)


def _is_complete_json(parsed: Column) -> Column:
    entries = parsed[_WRAPPER_KEY]
    is_closed = (size(entries) == 2) & (get(map_keys(entries), 1) == _WRAPPER_KEY)
    return (
        isnull(parsed.rejected) & is_closed & (size(get(map_values(entries), 0)) == 1)
    )


def _unwrap_value(parsed: Column) -> Column:
    return get(get(map_values(parsed[_WRAPPER_KEY]), 0), 0)


def _build_struct_type(decoders: FieldDecoders, marks: bool = False) -> str:
    prefix = " " if marks else ""
    fields = ", ".join(
        f"`{prefix}{name}`: {decoder.data_type}" for name, decoder in decoders.items()
    )
    return f"struct<{fields}>"


def _starts_with_any(text: Column, characters: str) -> Column:
    """Check whether ``text`` is empty or starts with one of ``characters``."""
    return lit(characters).contains(text.substr(1, 1))


def _marked(text: Column) -> Column:
    return replace(text, lit('"'), lit('" '))


def _decode_marked_fields(parsed: Column, decoders: FieldDecoders) -> Column:
    """Decode the fields of an object parsed from marked JSON. Fields must not contain quotes."""
    values = []
    for name, decoder in decoders.items():
        value = parsed[f" {name}"]
        if decoder.data_type == "string":
            quoted = value.startswith(" ")
            text = when(quoted, substr(value, lit(2))).otherwise(value)
            value = decoder.from_text(text, quoted)
        values.append(value.alias(name))
    return struct(*values)


def _parse_object_fallback(text: Column, decoders: FieldDecoders) -> Column:
    """Parse all fields as text, then reparse with marking to identify JSON strings (slow path)."""
    text_decoders = dict.fromkeys(decoders, TEXT)
    text_fields = parse_json_strict(text, _build_struct_type(text_decoders))
    if decoders == text_decoders:
        return text_fields

    def decode_fields(unmarked: Column, marked: Column) -> Column:
        values = [
            decoder.from_text(unmarked[name], marked[f" {name}"].startswith(" ")).alias(
                name
            )
            for name, decoder in decoders.items()
        ]
        return when(isnotnull(unmarked), struct(*values))

    marked_fields = parse_json_strict(
        _marked(text), _build_struct_type(text_decoders, marks=True)
    )
    return get(zip_with(array(text_fields), array(marked_fields), decode_fields), 0)
