"""Display formatting for reports. Labels use half-even rounding and are locale-independent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.functions.text import as_column


def money_label(amount: Column | str) -> Column:
    """Format an amount as 'HK$1,234.50', or 'N/A' if it is null."""
    return F.coalesce(
        F.concat(F.lit("HK$"), F.format_number(F.bround(amount, 2), 2)), F.lit("N/A")
    )


def percent_label(value: Column | str) -> Column:
    """Format a percentage as '12.5%', without thousands separators."""
    return F.concat(F.bround(value, 1).cast("decimal(28,1)").cast("string"), F.lit("%"))


def lag_label(days: Column | str) -> Column:
    """Format the send-to-order lag: '+2天' for two days later, '當天' for the same day."""
    days = as_column(days)
    return F.when(
        days > 0, F.concat(F.lit("+"), days.cast("string"), F.lit("天"))
    ).otherwise("當天")


def batch_label(day: Column | str, date_format: str) -> Column:
    """The name of a day's batch, like '16Jan_Batch1'."""
    return F.concat(F.date_format(day, date_format), F.lit("_Batch1"))
