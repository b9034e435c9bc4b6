"""Tests for the column functions that parse, normalize and format values. All corrupted values are synthetic."""

import re
import sys
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwake import functions as cells
from cartwake.functions.text import WHITESPACE_CHARS
from tests.helpers import configured, create_df


def evaluate(spark, column_fn, values, dtype="string"):
    rows = (
        create_df(spark, f"place int, cell {dtype}", enumerate(values))
        .select("place", column_fn("cell"))
        .collect()
    )
    return [value for _, value in sorted(rows)]


def assert_maps(spark, column_fn, cases, dtype="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, dtype))) == cases


def test_whitespace_chars_match_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITESPACE_CHARS)
        == {char for char in map(chr, range(sys.maxunicode)) if char.isspace()}
        - separators
    )


def test_unicode_whitespace_is_stripped_from_text_numbers_and_dates(spark):
    assert_maps(
        spark,
        cells.strip_text,
        {f"{space}a{space}b{space}": f"a{space}b" for space in WHITESPACE_CHARS},
    )
    assert_maps(
        spark,
        cells.count_or_zero,
        {f"{space}7{space}": 7 for space in WHITESPACE_CHARS} | {"\x1f7": 0},
    )
    assert_maps(
        spark,
        cells.parse_date,
        {f"{space}2024-01-05": date(2024, 1, 5) for space in WHITESPACE_CHARS},
    )


def test_match_key_preserves_inner_spaces_and_accents(spark):
    cases = {
        " Zoë  ÜNAL\t": "zoë  ünal",
        "ΝΙΚΟΣ": "νικος",
        "İ": "İ".lower(),
        " ": None,
        "": None,
        None: None,
    }
    assert_maps(spark, cells.match_key, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_count_or_zero_parses_valid_values_and_defaults_to_zero(spark, ansi):
    valid_cases = {
        "12": 12,
        "12.0": 12,
        "-3.9": -3,
        "+.5e1": 5,
        "1.25e3": 1250,
        "7.": 7,
        "9223372036854775807": 2**63 - 1,
    }
    near_integer_cases = {"39." + "9" * 40: 39, "3." + "9" * 40 + "e1": 39}
    invalid_values = [
        "9223372036854775808",
        "1,204",
        "nan",
        "Infinity",
        "12d",
        "0x10",
        "４０",
        "1 2",
        "1e-999999999",
        "",
        None,
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark,
            cells.count_or_zero,
            valid_cases | near_integer_cases | dict.fromkeys(invalid_values, 0),
        )


def test_count_or_zero_truncates_fractions_in_scientific_notation(spark):
    nines = "9" * 25
    cases = {
        f"9.{nines}e-1": 0,
        f"{nines}e-24": 9,
        f"-0.00{nines}e3": -9,
        f"{nines}.{nines}e-23": 99,
    }
    assert_maps(spark, cells.count_or_zero, cases)


def test_double_or_zero_returns_finite_values(spark):
    assert_maps(
        spark,
        cells.double_or_zero,
        {"2.5E-4": 0.00025, "1e400": 0, "-1e400": 0, "nan": 0, "12d": 0, None: 0},
    )


def test_money_or_zero_rounds_half_up_and_rejects_currency_formatting(spark):
    cases = {
        "0.005": "0.01",
        "-0.005": "-0.01",
        "2.5E-4": "0",
        "1e16": "0",
        "HK$50": "0",
        "1,200.50": "0",
        None: "0",
    }
    assert_maps(
        spark,
        cells.money_or_zero,
        {text: Decimal(value) for text, value in cases.items()},
    )


def test_parse_money_strips_currency_symbol_and_thousands_separators(spark):
    cases = {
        "HK$12,345.50": "12345.5",
        " $ 50,000": "50000",
        "-HK$5": "-5",
        "US$5": "0",
        "H,K$5": "0",
        "nan": "0",
    }
    assert_maps(
        spark,
        cells.parse_money,
        {text: Decimal(value) for text, value in cases.items()},
    )


NUMBER_PATTERN = r"[+-]?([0-9]{1,20}\.?[0-9]{0,25}|\.[0-9]{1,25})([eE][+-]?[0-9]{1,2})?"


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(NUMBER_PATTERN, fullmatch=True)
        | st.text("019.e+- ,d", max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_numeric_parsing_matches_decimal_reference(spark, texts):
    values = [
        (
            Decimal(text.strip())
            if re.fullmatch(NUMBER_PATTERN, text.strip())
            else Decimal(0)
        )
        for text in texts
    ]
    rounded_amounts = [
        value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
        for value in values
    ]
    assert evaluate(spark, cells.count_or_zero, texts) == [
        int(v) if -(2**63) <= int(v) < 2**63 else 0 for v in values
    ]
    assert evaluate(spark, cells.money_or_zero, texts) == [
        amount if abs(amount) < 10**16 else 0 for amount in rounded_amounts
    ]


def test_parse_date_parses_valid_values_and_defaults_to_null(spark):
    valid_cases = dict.fromkeys(
        ["2024-02-29", "2024/02/29", " 2024-02-29 23:59", "2024-02-29x"],
        date(2024, 2, 29),
    )
    invalid_values = [
        "2023-02-29",
        "2024-2-29",
        "2024-02/29",
        "29/02/2024",
        "20240229",
        "0000-01-01",
        "2024",
        "tbc",
        "",
        None,
    ]
    assert_maps(spark, cells.parse_date, valid_cases | dict.fromkeys(invalid_values))


def test_weeks_start_on_monday(spark):
    cases = {date(2024, 1, 14): date(2024, 1, 8), date(2024, 1, 15): date(2024, 1, 15)}
    assert_maps(spark, cells.week_start, cases, "date")


def test_clean_phone_keeps_last_eight_digits(spark):
    cases = {
        "+852 5000-0001": "50000001",
        "+86 100 5000 0002": "50000002",
        "50000001.0": "00000010",
        "０５００ 0001": "05000001",
        "5000001": None,
        "٥٠٠٠٠٠٠١": None,
        None: None,
    }
    assert_maps(spark, cells.clean_phone, cases)


def test_strict_phone_rejects_separators_and_country_codes(spark):
    cases = {
        " 05000001\n": "05000001",
        "５００００００１": "50000001",
        "5000 0001": None,
        "85250000001": None,
    }
    assert_maps(spark, cells.strict_phone, cases)


def test_best_phone_picks_first_populated_value_even_if_invalid(spark):
    phones = [(" nan", "", "3"), ("123", "50000002", None), ("None", None, " ")]
    df = create_df(spark, "a string, b string, c string", phones)
    actual = df.select(
        cells.best_phone("a", "b", "c"), cells.best_phone_source("a", "b", "c")
    ).collect()
    assert actual == [("3", "c"), ("123", "a"), (None, None)]


def test_labels_round_exact_value_half_to_even(spark):
    amounts = {
        "1234.5": "HK$1,234.50",
        "-80": "HK$-80.00",
        "0.125": "HK$0.12",
        "0.135": "HK$0.14",
    }
    assert_maps(
        spark,
        cells.money_label,
        {Decimal(k): v for k, v in amounts.items()} | {None: "N/A"},
        "decimal(18,3)",
    )

    def format_percent_of_2000(numerator_col):
        return cells.percent_label(
            cells.exact_ratio(F.col(numerator_col) * 100, F.lit(2000))
        )

    assert_maps(
        spark,
        format_percent_of_2000,
        {125: "6.2%", 1: "0.0%", 3: "0.2%", 7: "0.4%", 30000: "1500.0%"},
        "bigint",
    )


def test_lag_and_batch_labels(spark):
    assert_maps(spark, cells.lag_label, {0: "當天", 2: "+2天"}, "int")
    assert_maps(
        spark,
        lambda date_col: cells.batch_label(date_col, "ddMMM"),
        {date(2024, 9, 5): "05Sep_Batch1"},
        "date",
    )
