"""Numeric parsing of raw values, plus the sums and ratios used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.functions.text import OPTIONAL_WHITESPACE, as_column, extract_first_match

# Spark's casts accept more than decimal notation ('nan', '12d', '0x1p3'), so values are validated first.
# A five-digit exponent overflows or underflows every target type and would make the decimal cast very slow.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?"
# Matches each digit after the 19th significant digit, capturing the preceding text in group 1.
_EXCESS_DIGIT_PATTERN = r"(^[+-]?[0.]*+(?:[0-9]\.?+){19}|\G(?!^)\.?)[0-9]"
_PLAIN_INTEGER_PATTERN = r"^[0-9]{1,18}\z"


def _extract_number_text(cell: Column | str) -> Column:
    return extract_first_match(
        cell, rf"^{OPTIONAL_WHITESPACE}({_DECIMAL_PATTERN}){OPTIONAL_WHITESPACE}\z"
    )


def count_or_zero(cell: Column | str) -> Column:
    """Parse an integer, truncating any fraction. Missing, malformed or out-of-range values become 0."""
    cell = as_column(cell)
    # Zero out excess digits so the cast cannot round 0.999... up to 1, wherever an exponent puts the decimal point.
    truncated = F.regexp_replace(
        _extract_number_text(cell), _EXCESS_DIGIT_PATTERN, r"$1\0"
    )
    fallback = F.coalesce(
        truncated.try_cast("decimal(38,19)").try_cast("bigint"), F.lit(0)
    )
    return F.when(
        cell.rlike(_PLAIN_INTEGER_PATTERN), cell.try_cast("bigint")
    ).otherwise(fallback)


def double_or_zero(cell: Column | str) -> Column:
    """Parse a finite double. Missing, malformed or out-of-range values become 0."""
    value = _extract_number_text(cell).try_cast("double")
    finite = F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))
    return F.coalesce(finite, F.lit(0.0))


def parse_amount(cell: Column | str) -> Column:
    """Parse a plain number, rounding half up to cents. Missing, malformed or out-of-range values become null."""
    cell = as_column(cell)
    return F.when(cell == "0", 0).otherwise(
        _extract_number_text(cell).try_cast("decimal(18,2)")
    )


def money_or_zero(cell: Column | str) -> Column:
    """Parse an amount with `parse_amount`, defaulting to 0 for unparseable values."""
    return F.coalesce(parse_amount(cell), F.lit(0))


def parse_money(cell: Column | str) -> Column:
    """Lifetime spend as the customer report prints it, like 'HK$12,345.50'. Other currencies and junk give 0."""
    for symbol in ("HK$", ",", "$"):
        cell = F.replace(cell, F.lit(symbol))
    return F.coalesce(_extract_number_text(cell).try_cast("decimal(18,2)"), F.lit(0))


def total(count: Column | str) -> Column:
    """Sum a count column, returning 0 for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def money_total(amount: Column | str) -> Column:
    """Sum a money column as an exact decimal, returning 0 for empty input."""
    return total(amount).cast("decimal(28,2)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def exact_ratio(amount: Column | str, count: Column | str) -> Column:
    """Return the quotient as a decimal, so floating-point error cannot affect label rounding."""
    return F.try_divide(
        as_column(amount).cast("decimal(24,2)"), as_column(count).cast("decimal(19,0)")
    )


def percent_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double") * 100, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or 0 if the denominator is 0."""
    return F.coalesce(percent_or_null(numerator, denominator), F.lit(0.0))
