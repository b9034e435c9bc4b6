"""Sessionize and aggregate raw site events into the per-visitor export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators.tabulate import expand_combinations

PURCHASE_EVENT = "purchase"
KEY_EVENT = "signup"


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Keep events that have both a user ID and a timestamp."""
    return events.filter("user_id IS NOT NULL AND ts IS NOT NULL")


def event_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the three counts that determine a visitor's tier."""
    return [
        F.expr("count(*) AS event_count"),
        F.expr(f"count_if(event_type = '{PURCHASE_EVENT}') AS transactions"),
        F.expr(f"count_if(event_type = '{KEY_EVENT}') AS key_events"),
    ]


def aggregate_event_activity(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate events, sessions and purchases per export date and visitor over the export's lookback period.

    Events are pre-aggregated into time buckets as wide as the session gap. A session boundary cannot fall inside a
    bucket, so each bucket's first and last timestamps are enough to sessionize. This also limits skew: a crawler's
    millions of events shrink to a few dozen rows per day before the window function runs.
    """
    gap_minutes = rules.session_gap_minutes
    is_revenue = f"event_type = '{PURCHASE_EVENT}' AND abs(value) < double('inf')"
    buckets = (
        filter_attributable_events(events)
        .groupBy(
            "user_id",
            F.expr("date(ts) AS day"),
            F.expr(f"(hour(ts) * 60 + minute(ts)) DIV {gap_minutes} AS slot"),
        )
        .agg(
            *event_count_aggregates(),
            F.expr(f"sum(if({is_revenue}, value, 0D)) AS purchase_revenue"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
        .withColumn(
            "previous_ts",
            F.lag("last_ts").over(Window.partitionBy("user_id").orderBy("first_ts")),
        )
    )
    # A session that began before the export's first day counts as a new session in that export.
    is_same_session = f"""first_ts - previous_ts <= INTERVAL {gap_minutes} MINUTES
                    AND days_later + datediff(day, date(previous_ts)) <= {rules.activity_days}"""
    return (
        expand_combinations(buckets, days_later=range(1, rules.activity_days + 1))
        .selectExpr(
            "*",
            "date_add(day, days_later) AS export_date",
            f"{is_same_session} AS continues",
        )
        .groupBy("export_date", "user_id")
        .agg(
            F.expr("sum(event_count) AS event_count"),
            F.expr("count_if(continues IS NOT TRUE) AS sessions"),
            F.expr(
                "sum(last_ts - if(continues, previous_ts, first_ts)) AS time_on_site"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("purchase_revenue", "transactions", "key_events")
            ),
        )
        .selectExpr(
            "export_date",
            "user_id",
            "event_count",
            "sessions",
            "double(CAST(time_on_site AS DECIMAL(18,6))) / sessions AS avg_session_duration",
            "purchase_revenue",
            "transactions",
            "key_events",
        )
    )
