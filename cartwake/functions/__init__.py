"""Column expressions for cleaning raw text. All use Spark built-in functions and never raise on invalid values."""

from cartwake.functions.dates import parse_date, week_start
from cartwake.functions.labels import batch_label, lag_label, money_label, percent_label
from cartwake.functions.numbers import (
    count_or_zero,
    double_or_zero,
    exact_ratio,
    money_or_zero,
    money_total,
    parse_amount,
    parse_money,
    percent,
    percent_or_null,
    ratio,
    total,
)
from cartwake.functions.phones import (
    best_phone,
    best_phone_source,
    clean_phone,
    strict_phone,
)
from cartwake.functions.text import match_key, non_blank, strip_text

__all__ = [
    "batch_label",
    "best_phone",
    "best_phone_source",
    "clean_phone",
    "count_or_zero",
    "double_or_zero",
    "exact_ratio",
    "lag_label",
    "match_key",
    "money_label",
    "money_or_zero",
    "money_total",
    "non_blank",
    "parse_amount",
    "parse_date",
    "parse_money",
    "percent",
    "percent_label",
    "percent_or_null",
    "ratio",
    "strict_phone",
    "strip_text",
    "total",
    "week_start",
]
