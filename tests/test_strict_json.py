"""Test the strict JSON parser against Python's ``json``. The malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from reelpulse.functions import strict_json
from reelpulse.functions.strict_json import INTEGER, NUMBER, SCALAR, STRING, TEXT
from tests.support import make_df, sort_rows, collect_sorted

VALUES = [
    *(
        "Oslo",
        "",
        " padded ",
        "7",
        "-7",
        "1.5",
        "true",
        "null",
        "NaN",
        "{}",
        "[1]",
        "é𝔸\n\x00",
    ),
    *('a"b', '"', "a\\", '\\"', '{"a": 1}'),
    *(0, -7, 21, 21.0, 1.5, 2**63 - 1, 2**63, True, False, None),
    *([], [1, "x"], {}, {"a": "y", "b": {"c": None}}),
]
MALFORMED_JSON = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"a":1}]',
        "{",
        '{"a":1',
        '{"a":1,}',
        "{a:1}",
    ),
    *(
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\n"}',
        '{"a":"\\x"}',
        '{"a":1} x',
        '{"a":1}{}',
    ),
    *('{"a":1},', '{"a":1},{"a":2}', '{"a":1}]}', '{"z":[1,],"a":1}', '{"a":1}//'),
]


def _make_json_texts() -> list[str | None]:
    rng, texts = random.Random(3), []
    for _ in range(400):
        keys = rng.choices(
            ['"a"', '"b"', '"A"', '" a"', '"\\u0061"', '"z"'], k=rng.randrange(5)
        )
        values = (
            json.dumps(rng.choice(VALUES), ensure_ascii=rng.random() < 0.5)
            for _ in keys
        )
        fields = map(rng.choice(["{}:{}", " {} :\n{} "]).format, keys, values)
        texts.append("{" + ",".join(fields) + rng.choice(["}", "}\n"]))
    return texts + MALFORMED_JSON


def _load(text: str | None):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def _expected_value(value, field_type):
    if field_type is NUMBER:
        return float(value) if type(value) in (int, float) else None
    if field_type is INTEGER:
        return value if type(value) is int and value < 2**63 else None
    if value is None or isinstance(value, str):
        return value
    if field_type is STRING or (
        field_type is SCALAR and isinstance(value, list | dict)
    ):
        return None
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _expected_fields(document, schema: dict) -> dict | None:
    if not isinstance(document, dict):
        return None
    return {
        name: _expected_value(document.get(name), field_type)
        for name, field_type in schema.items()
    }


def _make_texts_df(spark, texts):
    return make_df(spark, "no int, text string", enumerate(texts))


@pytest.mark.parametrize(
    "a, b",
    [(TEXT, TEXT), (TEXT, NUMBER), (STRING, INTEGER), (SCALAR, TEXT), (STRING, NUMBER)],
)
def test_fields_are_parsed_independently_by_type(spark, a, b):
    texts = _make_json_texts()
    schema = {"a": a, "b": b}
    parsed_df = strict_json.with_parsed_object(
        _make_texts_df(spark, texts), "found", col("text"), schema
    )
    expected = [
        (i, text, _expected_fields(_load(text), schema)) for i, text in enumerate(texts)
    ]
    assert collect_sorted(parsed_df) == expected


def test_arrays_parse_fully_or_return_null(spark):
    rng = random.Random(4)
    objects = _make_json_texts()[:400]
    schema = {"a": TEXT, "b": NUMBER}
    elements = objects + [json.dumps(value) for value in VALUES] * 3
    texts = [
        f"[{','.join(rng.sample(elements, rng.randrange(4)))}]" for _ in range(200)
    ]
    texts += [*MALFORMED_JSON, "[{}", "[{},]", "[{}] x", "[{}],[{}]"]
    text_col = col("text")
    parsed_df = _make_texts_df(spark, texts).select(
        "no",
        strict_json.is_array(text_col),
        strict_json.parse_object_array(text_col, schema),
    )
    for i, is_array, items in collect_sorted(parsed_df):
        array = _load(texts[i])
        assert is_array == isinstance(array, list), texts[i]
        assert items == (
            [_expected_fields(item, schema) for item in array] if is_array else None
        )


def test_explode_json_fields_reports_type_of_last_value(spark):
    types = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    texts = _make_json_texts()
    expected = [
        (i, name, types.get(type(value), "number"))
        for i, document in enumerate(map(_load, texts))
        if isinstance(document, dict)
        for name, value in document.items()
    ]
    fields_df = strict_json.explode_json_fields(
        _make_texts_df(spark, texts), col("text")
    )
    assert collect_sorted(fields_df.drop("text")) == sort_rows(expected)


def test_set_json_field_preserves_other_fields(spark):
    documents = [{}, {"city": 1}, *({"a": value, "city": "Old"} for value in VALUES)]
    documents += [{"a": value} for value in [*VALUES, {"city": "Nested"}, '"city":']]
    texts = [json.dumps(document, separators=(",", ":")) for document in documents]
    updated_json = strict_json.set_json_field(col("text"), "city", lit('Nü "w"'))
    for i, text in collect_sorted(
        _make_texts_df(spark, texts).select("no", updated_json)
    ):
        assert json.loads(text) == documents[i] | {"city": 'Nü "w"'}
        assert "Old" not in text


def test_invalid_utf8_decodes_to_null(spark):
    df = make_df(spark, "value binary", [(b"\xc3\xa9",), (b"\xc3",), (None,)])
    assert collect_sorted(df.select(strict_json.decode_utf8("value"))) == [
        (None,),
        (None,),
        ("é",),
    ]


@pytest.mark.parametrize(
    "value, data_type",
    [('{"city":"A"}', "struct<city: string>"), ('[{"city":"A"}]', "array<string>")],
)
def test_rejects_json_injection_into_wrapper(spark, value, data_type):
    suffixes = [
        ",null]} junk",
        "]}} junk",
        '],"w":null}} junk',
        f'],"":[{value}',
        f']}},"w":{{"":[{value}',
    ]
    df = _make_texts_df(spark, [value, *(value + suffix for suffix in suffixes)])
    is_valid = strict_json.parse_json_strict(col("text"), data_type).isNotNull()
    assert collect_sorted(df.filter(is_valid)) == [(0, value)]
