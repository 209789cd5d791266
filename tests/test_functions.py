"""Test row-level functions against Python's standard library parsers and tabulated reference values."""

import csv
import json
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmark.functions.documents import with_json_fields
from hearthmark.functions.hashing import row_digest, uniform
from hearthmark.functions.prices import prediction_interval, to_dollars, to_log
from hearthmark.functions.scalars import to_number
from hearthmark.functions.sql import with_columns, number, create_literal_df, text
from hearthmark.functions.tails import (
    chi_square_probability,
    f_probability,
    kolmogorov_tail,
)
from hearthmark.sources.deliveries import split_cells
from tests.made_up import format_csv_line

spark_hypothesis_settings = settings(max_examples=5, deadline=None, database=None)


def evaluate_expression(
    spark, expression: str, inputs: list, data_type: str = "string"
) -> list:
    return [
        value
        for (value,) in create_literal_df(spark, [(x,) for x in inputs], x=data_type)
        .selectExpr(expression)
        .collect()
    ]


@spark_hypothesis_settings
@given(
    words=st.lists(st.text(), min_size=20),
    amounts=st.lists(st.floats(allow_nan=False, allow_infinity=False)),
)
def test_sql_literals_round_trip(spark, words, amounts):
    words += ["${env:HOME}", "\\u0041", "it's", "\\%"]
    actual = (
        spark.range(1).selectExpr(*map(text, words), *map(number, amounts)).collect()[0]
    )
    assert list(actual) == words + amounts


@spark_hypothesis_settings
@given(st.lists(st.lists(st.text('ab ,"\\é$'), min_size=2), min_size=30))
def test_csv_cells_round_trip(spark, records):
    assert (
        evaluate_expression(
            spark, split_cells("x"), [format_csv_line(record) for record in records]
        )
        == records
    )


def test_malformed_quote_handling_matches_csv_module(spark):
    lines = [
        'a,"cut, short',
        'a"b,c',
        '"a"b,c',
        ",",
        '"',
        '"' + 'long ""x"" ' * 20_000 + '",z',
    ]
    csv.field_size_limit(10**7)
    assert evaluate_expression(spark, split_cells("x"), lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_to_number_accepts_only_plain_decimals(spark):
    assert evaluate_expression(spark, to_number("x"), ["-12", "3.5", "1e3", "007"]) == [
        -12,
        3.5,
        1000,
        7,
    ]
    invalid_inputs = [
        " 7",
        "7\n",
        "7d",
        "NaN",
        "Infinity",
        "0x1p3",
        "1,5",
        "",
        "-",
        "٣",
        None,
    ]
    assert set(evaluate_expression(spark, to_number("x"), invalid_inputs)) == {None}


def _parse_strictly(line: str) -> tuple:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        document = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return False, None, None, None, None
    string_value, double_value, int_value, array_value = (
        document.get(key) for key in "sdil"
    )
    return (
        True,
        string_value if type(string_value) is str else None,
        float(double_value) if type(double_value) in (int, float) else None,
        int_value if type(int_value) is int and abs(int_value) < 2**31 else None,
        (
            [item if type(item) is str else None for item in array_value]
            if type(array_value) is list
            else None
        ),
    )


def test_json_parsing_is_as_strict_as_json_module(spark):
    # Generate documents with duplicate keys and wrong types, then corrupt about half of them.
    rng = random.Random(1)
    json_values = [
        '"x"',
        '"5"',
        '"true"',
        '"[a"',
        '""',
        '"\\u00e9\\n1"',
        "5",
        "-2.5e1",
        "3.0",
        "true",
        "null",
        "NaN",
    ]
    json_values += [
        '["a", null]',
        '["a", 1]',
        "[[]]",
        '{"s": 1}',
        "99999999999",
        '"NaN"',
    ]
    lines = []
    for _ in range(6000):
        line = (
            "{"
            + ", ".join(
                f'"{rng.choice("sdilz")}": {rng.choice(json_values)}' for _ in range(3)
            )
            + "}"
        )
        position = rng.randrange(len(line) + 1)
        fragment = rng.choice([*'{}[],:" \\x', "", line, ",{}]}", '],"z":[{}'])
        lines.append(
            rng.choice(
                [line, line[:position] + fragment + line[position + rng.randrange(2) :]]
            )
        )
    lines_df = create_literal_df(spark, [(line,) for line in lines], line="string")
    parsed_df = with_json_fields(
        lines_df,
        "line",
        {"s": "string", "d": "double", "i": "int", "l": "array<string>"},
    )
    assert [
        row for row in parsed_df.collect() if row[1:] != _parse_strictly(row.line)
    ] == []


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        (None, None),
    ]
    digests_df = create_literal_df(spark, pairs * 2, a="string", b="string").selectExpr(
        row_digest(["a", "b"])
    )
    assert digests_df.distinct().count() == len(pairs)


def test_hash_samples_are_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(40_000).selectExpr(
        f"{uniform('id', 'one')} AS a", f"{uniform('id', 'two')} AS b"
    )
    mean, variance, correlation = samples_df.selectExpr(
        "avg(a)", "var_pop(a)", "corr(a, b)"
    ).collect()[0]
    assert (mean, 12 * variance, correlation) == pytest.approx((0.5, 1, 0), abs=0.02)


def test_log_price_round_trip_is_clipped_at_zero(spark):
    actual = evaluate_expression(
        spark, to_dollars(to_log("x")), [34_900.0, 755_000.0, -5.0, None], "double"
    )
    assert actual == [pytest.approx(34_900), pytest.approx(755_000), 0, None]


def test_prediction_interval_has_zero_width_and_coverage_for_zero_or_null_error(spark):
    errors_df = create_literal_df(spark, [(0.1,), (0.0,), (None,)], error="double")
    bounds = [
        tuple(row)[1:]
        for row in with_columns(
            errors_df, **prediction_interval("1000D", "error")
        ).collect()
    ]
    assert bounds == [(879.59, 1136.87, 0.8), (1000, 1000, 0), (1000, 1000, 0)]


def test_kolmogorov_tail_matches_tabulated_values(spark):
    actual = evaluate_expression(
        spark,
        kolmogorov_tail("x"),
        [0.0, 0.5, 0.999999999, 1.0, 1.3581, 30.0],
        "double",
    )
    assert actual == pytest.approx([1, 0.963945, 0.270000, 0.270000, 0.05, 0], abs=1e-6)


@given(st.floats(1e-9, 150))
def test_chi_square_tail_matches_closed_forms(x):
    assert chi_square_probability(x, 1) == pytest.approx(
        math.erfc(math.sqrt(x / 2)), rel=1e-7, abs=1e-14
    )
    assert chi_square_probability(x, 4) == pytest.approx(
        math.exp(-x / 2) * (1 + x / 2), rel=1e-7, abs=1e-14
    )


@given(st.floats(1e-6, 1e4), st.integers(1, 10**12))
def test_f_tail_matches_closed_forms(x, dof):
    assert f_probability(x, 1, 1) == pytest.approx(
        1 - 2 / math.pi * math.atan(math.sqrt(x)), abs=1e-10
    )
    expected = math.exp(-dof / 2 * math.log1p(2 * x / dof))
    assert f_probability(x, 2, dof) == pytest.approx(expected, abs=1e-10)


def test_tail_probabilities_are_accurate_for_large_degrees_of_freedom():
    assert chi_square_probability(
        1e10 + 1.959964 * math.sqrt(2e10), 1e10
    ) == pytest.approx(0.025, abs=1e-5)
    assert f_probability(2.0, 10, 1e12) == pytest.approx(
        chi_square_probability(20, 10), abs=1e-9
    )


def test_tail_probabilities_are_vectorized_and_return_nan_when_undefined():
    statistics = np.array([2.0, 0.0, np.nan, 3.0, np.inf])
    dof = np.array([2.0, 2.0, 2.0, 0.0, 2.0])
    np.testing.assert_allclose(
        chi_square_probability(statistics, dof), [math.exp(-1), 1, np.nan, np.nan, 0]
    )
    np.testing.assert_allclose(
        f_probability(statistics, dof, dof), [1 / 3, 1, np.nan, np.nan, 0]
    )
