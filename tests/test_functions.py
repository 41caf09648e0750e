"""Test column expressions against hand-computed expected values."""

from datetime import date

import pytest

from wardlens.functions.formatting import format_dollars, format_fixed_point
from wardlens.functions.keys import composite_key
from wardlens.functions.labels import binary_label, ordinal_score
from wardlens.functions.values import decimal_number, real_day, whole_number


def assert_expression_results(
    spark, expression, input_type: str, expected: dict
) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"x {input_type}"
    )
    assert dict(input_df.select("x", expression).collect()) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parses_integers(spark, either_mode):
    valid_cases = {"7": 7, "+07": 7, "-2147483648": -(2**31), "000000000000012": 12}
    invalid_inputs = [None, "", " 7", "7\n", "7.0", "2147483648", "٧", "-"]
    assert_expression_results(
        spark, whole_number("x"), "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_decimal_numbers(spark, either_mode):
    valid_cases = {
        "12": 12.0,
        " -.5 ": -0.5,
        "1.25e3": 1250.0,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1d",
        "nan",
        "Infinity",
        "1,204",
        "1e999",
        "0x1p3",
        "\t1",
        "1\n",
    ]
    assert_expression_results(
        spark,
        decimal_number("x"),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parses_dates(spark, either_mode):
    valid_cases = {
        text: date.fromisoformat(text)
        for text in ("2024-02-29", "0001-01-01", "1582-10-10")
    }
    invalid_inputs = [
        None,
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
        "2024-02-05 ",
        "2024-02-5 ",
        "2024-02-5T",
    ]
    invalid_inputs += [
        "+024-02-05",
        " 024-02-05",
        "2024-13-01",
        "2024-02-00",
        "02024-02-05",
        "2024-02-05\n",
    ]
    assert_expression_results(
        spark, real_day("x"), "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_format_dollars_rounds_half_to_even(spark):
    expected = {
        1234.5: "$1,234",
        1.5: "$2",
        -2500.7: "$-2,501",
        -0.2: "$-0",
        None: None,
    }
    assert_expression_results(spark, format_dollars("x"), "double", expected)


def test_format_fixed_point_matches_python_formatting(spark):
    numbers = [0.25, 0.35, 0.05, -0.01, 1234567.89, 0.0]
    assert_expression_results(
        spark,
        format_fixed_point("x", 1, " MB"),
        "double",
        {x: f"{x:.1f} MB" for x in numbers},
    )


def test_composite_key_treats_null_as_empty_string(spark):
    assert_expression_results(
        spark, composite_key(["x", "'b'", "x"]), "string", {None: "_b_", "a": "a_b_a"}
    )


def test_labels_and_risk_scores(spark):
    assert_expression_results(
        spark, binary_label("x"), "string", {"Yes": 1, "No": 0, "yes": None, None: None}
    )
    expected_scores = {
        "Low": 1,
        "Moderate": 2,
        "High": 3,
        "Critical": 4,
        "low": 4,
        None: 4,
    }
    assert_expression_results(spark, ordinal_score("x"), "string", expected_scores)
