"""Backfill the daily rules over many dates at once, using the snapshot and opt-out list in effect on each date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, TIER_A, Rules
from cartwake.operators.activity import select_best_visits
from cartwake.operators.audience import priority_order
from cartwake.operators.customers import get_reachable_customers, strip_ids
from cartwake.operators.joins import lookup_join
from cartwake.operators.opt_outs import (
    extract_phone_cells,
    detect_phone_columns,
    parse_opt_outs,
)
from cartwake.operators.ranking import first_per_key
from cartwake.operators.tabulate import expand_combinations, pad_empty_groups
from cartwake.operators.versions import collect_distinct_dates, as_of_version

_SEND_DETAIL_COLUMNS = ("customer_id", "tier", "customer_value", "event_count")


def build_backfill_candidates(
    tiered_activity: DataFrame, snapshots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the highest-priority reachable candidate per export date and phone, before suppression."""
    effective_date = as_of_version(
        "export_date", collect_distinct_dates(snapshots, "snapshot_date")
    )
    visits = select_best_visits(tiered_activity, per=["export_date"]).withColumn(
        "snapshot_date", effective_date
    )
    # Each snapshot joins to a week of visits, so parse its phones and spend once, before the join.
    contacts = get_reachable_customers(strip_ids(snapshots), rules)
    candidates = lookup_join(
        contacts, visits, ["customer_id", "snapshot_date"], "inner"
    )
    return first_per_key(candidates, ["phone", "export_date"], priority_order()).select(
        "export_date",
        "phone",
        "snapshot_date",
        "customer_id",
        "full_name",
        "email",
        "tier",
        "customer_value",
        "event_count",
        "key_events",
        "sessions",
    )


def build_phone_timelines(
    candidates: DataFrame, opt_out_lists: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per phone with its sorted candidate `days` and the opt-out list versions it is `listed_on`.

    A phone has at most one candidate row per date, so both arrays are bounded by the number of dates.
    """
    phone_columns = detect_phone_columns(opt_out_lists)
    opt_outs = parse_opt_outs(
        extract_phone_cells(opt_out_lists, phone_columns), rules.repair_opt_outs
    )
    day = F.struct(
        "export_date",
        as_of_version("export_date", phone_columns).alias("list_date"),
        *_SEND_DETAIL_COLUMNS,
    )
    timelines = candidates.groupBy("phone").agg(
        F.sort_array(F.collect_list(day)).alias("days")
    )
    return timelines.join(
        opt_outs.groupBy("phone").agg(F.expr("collect_set(list_date) AS listed_on")),
        "phone",
        "left",
    )


def apply_cooldown(
    timelines: DataFrame,
    lengths: Sequence[int],
    active_cooldowns: DataFrame | None = None,
) -> DataFrame:
    """Assign a `decision` to each day of each phone's timeline, once per `cooldown_days` value in `lengths`.

    The decision is 'cooldown' if an earlier send blocks the day, 'opt_out' if the phone is on that day's list, and
    otherwise 'send'. Only a send starts a cooldown. Each decision depends on the earlier ones, which a window frame
    cannot express, so the `days` array is folded with `aggregate`. `active_cooldowns` holds cooldowns that started
    before the first day.
    """
    if active_cooldowns is None:
        timelines = timelines.withColumn("blocked_until", F.expr("CAST(NULL AS DATE)"))
    else:
        timelines = timelines.join(
            active_cooldowns.selectExpr("phone", "cooldown_until AS blocked_until"),
            "phone",
            "left",
        )
    # `marks` holds one code per day: the message number for a send, 0 for an active cooldown, or -1 for an opt-out.
    codes_sql = """
        aggregate(days, struct(blocked_until AS until, 0L AS sent, CAST(array() AS ARRAY<BIGINT>) AS marks),
            (past, day) -> CASE
                WHEN day.export_date <= past.until
                    THEN struct(past.until AS until, past.sent AS sent, array_append(past.marks, 0L) AS marks)
                WHEN array_contains(listed_on, day.list_date)
                    THEN struct(past.until AS until, past.sent AS sent, array_append(past.marks, -1L) AS marks)
                ELSE struct(date_add(day.export_date, cooldown_days) AS until, past.sent + 1 AS sent,
                            array_append(past.marks, past.sent + 1) AS marks) END,
            past -> past.marks)"""
    decision_sql = "CASE marks[place] WHEN 0 THEN 'cooldown' WHEN -1 THEN 'opt_out' ELSE 'send' END"
    # Wrap the fold in a generator so it is evaluated once per phone instead of once per exploded day.
    with_codes = expand_combinations(timelines, cooldown_days=lengths).selectExpr(
        "*", f"explode(array({codes_sql})) AS marks"
    )
    return with_codes.selectExpr(
        "phone", "cooldown_days", "marks", "posexplode(days) AS (place, day)"
    ).selectExpr(
        "cooldown_days",
        "day.export_date",
        "phone",
        f"{decision_sql} AS decision",
        "greatest(marks[place], 0) AS message_no",
        *(f"day.{name}" for name in _SEND_DETAIL_COLUMNS),
    )


def decisions_to_ledger_entries(decisions: DataFrame) -> DataFrame:
    """Convert the 'send' decisions from `apply_cooldown` to ledger entries."""
    return decisions.filter("message_no > 0").selectExpr(
        "export_date AS send_date",
        "phone",
        "date_add(export_date, cooldown_days) AS cooldown_until",
        "message_no",
        *_SEND_DETAIL_COLUMNS,
    )


def cooldown_length_sweep(timelines: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Count the messages that would have been sent historically under each cooldown length."""
    return (
        pad_empty_groups(apply_cooldown(timelines, lengths), cooldown_days=lengths)
        .groupBy("cooldown_days")
        .agg(
            F.expr("count_if(message_no > 0) AS sends"),
            F.expr(f"count_if(message_no > 0 AND tier = '{TIER_A}') AS tier_a_sends"),
            F.expr("count_if(message_no = 1) AS phones"),
            F.expr("count_if(decision = 'cooldown') AS blocked"),
            F.expr("nvl(max(message_no), 0) AS max_per_phone"),
        )
    )
