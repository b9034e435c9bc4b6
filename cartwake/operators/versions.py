"""As-of lookups for inputs delivered as dated full snapshots, where the latest version on or before a date applies."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the column's distinct non-null dates in ascending order. The result is bounded by the date range."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def get_version_as_of(versions: Iterable[date], as_of: date) -> date | None:
    """Return the latest version on or before `as_of`, or None if there is none."""
    return max((version for version in versions if version <= as_of), default=None)


def collect_epoch_days(df: DataFrame, column: str) -> set[int]:
    """Collect the distinct dates as epoch days, which unlike Python dates can represent an out-of-range year."""
    return {
        day
        for (day,) in df.select(F.unix_date(column)).distinct().collect()
        if day is not None
    }


def is_in_epoch_days(column: str, epoch_days: Iterable[int]) -> Column:
    """Build a predicate that tests whether a date is in `epoch_days` and can be pushed down to the scan."""
    date_list_sql = ", ".join(
        f"date_from_unix_date({day})" for day in sorted(epoch_days)
    )
    return F.expr(f"{column} IN ({date_list_sql})" if date_list_sql else "false")


def as_of_version(date_column: str, versions: Iterable[date]) -> Column:
    """Return the latest version on or before each row's date. This turns an as-of join into a plain equi-join."""
    versions = sorted(versions)
    return F.expr(_binary_search_sql(date_column, versions, [None, *versions]))


def next_version(date_column: str, versions: Iterable[date]) -> Column:
    """Return the earliest version after each row's date."""
    versions = sorted(versions)
    return F.expr(_binary_search_sql(date_column, versions, [*versions, None]))


def _binary_search_sql(
    date_column: str, versions: list[date], results: list[date | None]
) -> str:
    """Build SQL that returns `results[n]` when `n` versions are on or before the date, in O(log n) comparisons."""
    if not versions:
        return f"DATE '{results[0]}'" if results[0] else "CAST(NULL AS DATE)"
    mid = len(versions) // 2
    left_sql = _binary_search_sql(date_column, versions[:mid], results[: mid + 1])
    right_sql = _binary_search_sql(date_column, versions[mid + 1 :], results[mid + 1 :])
    is_before_mid = f"{date_column} < DATE '{versions[mid]}'"
    return f"CASE WHEN {is_before_mid} THEN {left_sql} WHEN {date_column} IS NOT NULL THEN {right_sql} END"
