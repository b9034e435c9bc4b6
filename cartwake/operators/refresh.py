"""Incrementally refresh stored attribution when orders change, recomputing only the affected sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators.attribution import attribute_sends

MATCH_KEY = ("seq", "order_id")
_COMPARED_COLUMNS = {
    "order_date": "order_date",
    "order_amount": "amount",
    "match_method": "method",
}


def find_affected_sends(
    sends: DataFrame, changed_orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the sends that match a changed order's before- or after-image by email or name within their window."""
    return (
        attribute_sends(sends, changed_orders, rules)
        .filter("match_method IS NOT NULL")
        .select(*sends.columns)
    )


def diff_matches(old_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Return the 'added', 'removed' or 'changed' send-order matches, with full rows in the `old` and `new` structs."""
    joined = old_matches.selectExpr(*MATCH_KEY, "struct(*) AS old").join(
        new_matches.selectExpr(*MATCH_KEY, "struct(*) AS new"), list(MATCH_KEY), "full"
    )
    has_changed_sql = " OR ".join(
        f"NOT old.{name} <=> new.{name}" for name in _COMPARED_COLUMNS
    )
    change_type_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return joined.filter(has_changed_sql).withColumn(
        "change_type", F.expr(change_type_sql)
    )


def build_change_report(changes: DataFrame) -> DataFrame:
    """Flatten the output of `diff_matches` into old and new date, amount and method columns."""
    value_exprs = [
        f"{side}.{name} AS {side}_{label}"
        for name, label in _COMPARED_COLUMNS.items()
        for side in ("old", "new")
    ]
    return changes.selectExpr(*MATCH_KEY, "change_type", *value_exprs)
