from datetime import date
from math import inf, nan

import pytest

from riskloom.functions.dates import parse_yyyymmdd
from riskloom.functions.literals import literal_dataframe
from riskloom.functions.numeric import finite, ratio, reciprocal
from riskloom.functions.payloads import (
    json_int,
    json_number,
    json_object_or_null,
    json_text,
)
from tests.frames import create_df, collect_sorted_rows


def evaluate(spark, expression, sql_type, inputs):
    df = create_df(spark, f"x {sql_type}", [(value,) for value in inputs])
    return [value for (value,) in df.select(expression).collect()]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    inputs = [nan, inf, -inf, None, 0.0, -1e308]
    assert evaluate(spark, finite("x"), "double", inputs) == [
        None,
        None,
        None,
        None,
        0.0,
        -1e308,
    ]


def test_reciprocal_preserves_sign(spark):
    assert evaluate(spark, reciprocal("x"), "double", [0.0, -5.0, 20.0]) == [
        None,
        -0.2,
        0.05,
    ]


def test_undefined_and_overflowing_quotients_are_null(spark):
    assert evaluate(spark, ratio("x", "x"), "double", [0.0, inf, 2.0]) == [
        None,
        None,
        1.0,
    ]
    assert evaluate(spark, reciprocal("x"), "double", [1e-320]) == [None]


def test_parse_yyyymmdd_requires_valid_date_of_eight_ascii_digits(spark):
    invalid = [
        "20230229",
        "20241301",
        "00000101",
        "2024-02-29",
        "2024022",
        "20240229\n",
        "",
    ]
    invalid.append("２０２４０２２９")
    parsed = evaluate(
        spark, parse_yyyymmdd("x"), "string", ["20240229", None, *invalid]
    )
    assert parsed == [date(2024, 2, 29)] + [None] * (1 + len(invalid))


# The payloads below are synthetic, and most are deliberately invalid.
@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            json_number,
            {
                '{"a": 0.1}': 0.1,
                ' { "b": [], "a" : -2e3 }\n': -2000.0,
                '{"a": 7}': 7.0,
                '{"a": 1.5, "src": "a", "src": "b"}': 1.5,
                '{"meta": {"k": 1, "k": 1}, "a": 1.5}': 1.5,
                '{"a": 1, "a": 2}': 2.0,
                '{"a": {"k": 1, "k": 1, "a": 3}}': None,
                '{"a": "7"}': None,
                '{"a": true}': None,
                '{"a": 1e999}': None,
                '{"a": NaN}': None,
                '{"a": 07}': None,
                '{"A": 7}': None,
                '{"a": 7, "b": ': None,
                '{"a": 7} x': None,
                '{"a": 7}, 1]': None,
                '[{"a": 7}]': None,
                "{'a': 7}": None,
            },
        ),
        (
            json_int,
            {
                '{"a": -3}': -3,
                '{"a": 3.0}': None,
                '{"a": "3"}': None,
                '{"a": 2147483648}': None,
            },
        ),
        (
            json_text,
            {'{"a": " \\u4e2d\\n\\""}': ' 中\n"', '{"a": ""}': "", '{"a": 1}': None},
        ),
    ],
)
def test_json_fields_are_strictly_typed(spark, reader, cases):
    assert evaluate(
        spark, reader(json_object_or_null("x"), "a"), "string", cases
    ) == list(cases.values())


def test_literal_dataframe_preserves_exact_values(spark):
    rows = [(-(2**63), "it's 中", [0.1 + 0.2, 5e-324]), (1, None, [])]
    columns = {"n": "bigint", "odd name": "string", "xs": "array<double>"}
    assert collect_sorted_rows(literal_dataframe(spark, columns, rows)) == rows
