"""Backtest the targeting rules against the outcomes of past candidates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, TIERS, Rules
from cartwake.functions import (
    match_key,
    money_total,
    percent,
    percent_or_null,
    ratio,
    strip_text,
    total,
)
from cartwake.operators.activity import DID_NOT_BUY, intent_tier, tier_by_events
from cartwake.operators.attribution import DailyOrderIndex, order_count_sql, revenue_sql
from cartwake.operators.tabulate import expand_combinations, pad_empty_groups

# Member states in precedence order. If a member has several rows on one export date, the first listed state wins.
MEMBER_STATES = ("purchaser", *TIERS, "idle")


def candidate_outcomes(
    candidates: DataFrame,
    ledger: DataFrame,
    orders: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each past candidate with a same-day `messaged` flag and order metrics for the attribution window."""
    return with_messaged_flag(
        with_window_orders(candidates, orders, rules), ledger
    ).select(
        "export_date",
        "phone",
        "tier",
        "customer_value",
        "event_count",
        "key_events",
        "sessions",
        "messaged",
        "ordered",
        "window_orders",
        "window_revenue",
    )


def with_messaged_flag(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `messaged`: whether the ledger has an entry for the candidate's phone on the export date."""
    send_keys = ledger.select(
        strip_text("phone").alias("phone"), F.col("send_date").alias("export_date")
    ).distinct()
    flagged = candidates.join(
        send_keys.withColumn("messaged", F.lit(True)), ["phone", "export_date"], "left"
    )
    return flagged.fillna({"messaged": False})


def with_window_orders(
    candidates: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `ordered`, `window_orders` and `window_revenue` from orders matched by email in the attribution window."""
    keyed_candidates = candidates.withColumn("email_key", match_key("email"))
    order_index = DailyOrderIndex(orders, "email_key", (0, rules.attribution_days))
    return order_index.attach(
        keyed_candidates, "email_key", "export_date", "days"
    ).selectExpr(
        "* EXCEPT (days)",
        "size(days) > 0 AS ordered",
        f"{order_count_sql('days')} AS window_orders",
        f"{revenue_sql('days')} AS window_revenue",
    )


def build_engagement_histogram(outcomes: DataFrame, max_event_count: int) -> DataFrame:
    """Aggregate candidates, buyers and revenue by event count and presence of key events.

    Counts of `max_event_count` or more share a bucket, since no threshold distinguishes them. Any set of thresholds can
    then be evaluated on at most two rows per event count, regardless of the number of candidates.
    """
    return outcomes.groupBy(
        F.expr(f"least(event_count, {max_event_count}) AS event_count"),
        F.expr("int(key_events > 0) AS key_events"),
    ).agg(
        F.expr("count(*) AS candidates"),
        F.expr("count_if(ordered) AS buyers"),
        F.expr("sum(window_revenue) AS revenue"),
    )


def sweep_tier_thresholds(
    outcomes: DataFrame,
    a_mins: Sequence[int],
    b_mins: Sequence[int],
    c_mins: Sequence[int],
) -> DataFrame:
    """Compute the size, order rate and revenue of each tier for every combination of thresholds."""
    return sweep_thresholds_from_histogram(
        build_engagement_histogram(outcomes, max(*a_mins, *b_mins, *c_mins)),
        a_mins,
        b_mins,
        c_mins,
    )


def sweep_thresholds_from_histogram(
    histogram: DataFrame,
    a_mins: Sequence[int],
    b_mins: Sequence[int],
    c_mins: Sequence[int],
) -> DataFrame:
    """Run the threshold sweep on the output of `build_engagement_histogram`. Empty tiers are filled with zeros."""
    threshold_grid = {"a_min": a_mins, "b_min": b_mins, "c_min": c_mins}
    expanded = expand_combinations(histogram, **threshold_grid)
    tiered = expanded.withColumn(
        "tier", tier_by_events(*map(F.col, threshold_grid))
    ).filter("tier IS NOT NULL")
    return (
        pad_empty_groups(tiered, **threshold_grid, tier=TIERS)
        .groupBy(*threshold_grid, "tier")
        .agg(
            total("candidates").alias("candidates"),
            total("buyers").alias("buyers"),
            percent(F.sum("buyers"), F.sum("candidates")).alias("order_rate"),
            money_total("revenue").alias("revenue"),
        )
    )


def compare_messaged_vs_unmessaged(outcomes: DataFrame) -> DataFrame:
    """Compare order rates with and without a message, per tier and value class. The groups are not randomized."""
    agg_exprs = []
    for group, condition in (("messaged", "messaged"), ("unmessaged", "NOT messaged")):
        row_count = F.expr(f"count_if({condition})")
        buyer_count = F.expr(f"count_if({condition} AND ordered)")
        rate = percent_or_null(buyer_count, row_count)
        agg_exprs += [
            row_count.alias(group),
            buyer_count.alias(f"{group}_buyers"),
            rate.alias(f"{group}_rate"),
        ]
    return (
        outcomes.groupBy("tier", "customer_value")
        .agg(*agg_exprs)
        .withColumn("rate_ratio", ratio("messaged_rate", "unmessaged_rate"))
    )


def compute_tier_transitions(
    activity: DataFrame, export_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count member state transitions between each export and the next non-overlapping one.

    Dates without that later export are skipped; otherwise every member would be reported as absent.
    """
    step_days = rules.activity_days
    available_dates = set(export_dates)
    dates_with_followup = [
        day
        for day in export_dates
        if day + timedelta(days=step_days) in available_dates
    ]
    state_names = F.lit(list(MEMBER_STATES))
    state = F.when(
        F.expr(DID_NOT_BUY), F.coalesce(intent_tier(rules), F.lit("idle"))
    ).otherwise("purchaser")
    state_index = (F.array_position(state_names, state) - 1).cast("int")
    daily_states = activity.groupBy("user_id", "export_date").agg(
        F.min(state_index).alias("state")
    )
    next_export_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("export_date"))
        .rangeBetween(step_days, step_days)
    )
    transitions = (
        daily_states.withColumn("later_state", F.min("state").over(next_export_window))
        .filter(F.col("export_date").isin(dates_with_followup))
        .groupBy("state", "later_state")
        .agg(F.expr("count(*) AS member_days"))
    )
    return transitions.select(
        F.get(state_names, "state").alias("from_state"),
        F.coalesce(F.get(state_names, "later_state"), F.lit("absent")).alias(
            "to_state"
        ),
        "member_days",
        percent(
            "member_days", F.sum("member_days").over(Window.partitionBy("state"))
        ).alias("share_of_from"),
    )
