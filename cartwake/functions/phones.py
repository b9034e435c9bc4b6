"""Selection and normalisation of eight-digit phone numbers, kept as strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.functions.text import extract_first_match, strip_text

# Placeholders that spreadsheet exports write for a missing phone number.
_MISSING_VALUES = ("", "nan", "None")


def _to_ascii_digits(text: Column) -> Column:
    return F.translate(text, "０１２３４５６７８９", "0123456789")


def _is_present(column: str) -> Column:
    return ~strip_text(column).isin(*_MISSING_VALUES)


def best_phone(*columns: str) -> Column:
    """Return the first non-missing value. It is not validated, so an invalid number masks a later valid one."""
    return F.coalesce(
        *(F.when(_is_present(column), F.col(column)) for column in columns)
    )


def best_phone_source(*columns: str) -> Column:
    """Return the name of the column that `best_phone` selects."""
    return F.coalesce(*(F.when(_is_present(column), column) for column in columns))


def clean_phone(text: Column | str) -> Column:
    """Strip non-digit characters and return the last eight digits, or null if there are fewer than eight."""
    digits = F.regexp_replace(text, "[^0-9０-９]+", "")
    return _to_ascii_digits(extract_first_match(digits, r"(.{8})\z"))


def strict_phone(text: Column | str) -> Column:
    """Return the trimmed text if it is exactly eight digits, otherwise null. Malformed numbers are not repaired."""
    return extract_first_match(_to_ascii_digits(strip_text(text)), r"^([0-9]{8})\z")
