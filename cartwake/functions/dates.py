"""Parsing of manually entered dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.functions.text import OPTIONAL_WHITESPACE, extract_first_match

_LEADING_DATE_PATTERN = (
    f"^{OPTIONAL_WHITESPACE}" + r"(?!0000)([0-9]{4}([-/])[0-9]{2}\2[0-9]{2})"
)


def parse_date(cell: Column | str) -> Column:
    """Parse a leading YYYY-MM-DD or YYYY/MM/DD date, returning null if it is missing or invalid."""
    return F.replace(
        extract_first_match(cell, _LEADING_DATE_PATTERN), F.lit("/"), F.lit("-")
    ).try_cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))
