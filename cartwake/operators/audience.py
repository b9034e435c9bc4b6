"""Build the send list from tiered visitors: customer matching, new member lookup, suppression and prioritisation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, TIER_B, Rules
from cartwake.functions import clean_phone, match_key, money_total, parse_money
from cartwake.operators.activity import (
    TIER_COUNT_COLUMNS,
    tier_count_aggregates,
    with_tier,
)
from cartwake.operators.customers import (
    get_reachable_customers,
    with_message_type,
    with_phone,
)
from cartwake.operators.joins import JoinSide, join_in_tiles, lookup_join
from cartwake.operators.orders import get_daily_buyers
from cartwake.operators.ranking import with_global_row_number
from cartwake.schemas import REVIEW_COLUMNS

PAIR_KEY = ("row_id", "customer_row")
_IS_NEW_MEMBER = "customer_row IS NULL"


def priority_order() -> list[Column]:
    """Return ascending sort keys for candidates: best tier, most events (nulls last), then source row order."""
    sort_keys = (
        "tier",
        "isnull(event_count)",
        "-event_count",
        *PAIR_KEY,
        "customer_id",
    )
    return [F.expr(key) for key in sort_keys]


def _join_contacts(
    tiered_activity: DataFrame, contacts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join tiered activity to `contacts`, an enriched subset of `customers`, on customer id."""
    visits = tiered_activity.withColumnRenamed("user_id", "customer_id")
    join_keys = ["customer_id"]
    records_per_id = customers.filter("customer_id != ''").groupBy(*join_keys).count()
    visit_side = JoinSide(visits, "row_id", visits.groupBy(*join_keys).count())
    return join_in_tiles(
        visit_side, JoinSide(contacts, "customer_row", records_per_id), join_keys
    )


def match_customers(
    tiered_activity: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each tiered row to every reachable customer record with its id. Send lists use `build_member_candidates`."""
    return _join_contacts(
        tiered_activity, get_reachable_customers(customers, rules), customers
    ).select(*PAIR_KEY, *REVIEW_COLUMNS)


def build_member_candidates(
    visits: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each reachable customer record to that member's best visit for a single day.

    This keeps every `match_customers` pair that could survive deduplication by phone, without the fan-out from
    duplicate ids. `activity_rows` is the number of pairs a row represents. Most customers have no visit, so phones
    and spend are parsed after the join.
    """
    customer_visits = lookup_join(customers, visits, ["customer_id"], "inner")
    return get_reachable_customers(customer_visits, rules).select(
        *PAIR_KEY, *REVIEW_COLUMNS, "activity_rows"
    )


def unmatched_ids(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Return tiered members missing from the customer snapshot, typically because they joined after it was taken."""
    unmatched = visits.join(
        customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return unmatched.selectExpr(
        "customer_id AS user_id", "tier AS best_tier", "activity_rows"
    )


def look_up_new_members(unmatched: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join unmatched ids to their live profiles. A member is `admitted` if they have a valid phone and no orders."""
    cleaned_profiles = profiles.withColumns(
        {"phone": clean_phone("phone"), "has_profile": F.lit(True)}
    )
    return (
        unmatched.selectExpr("user_id AS customer_id")
        .join(cleaned_profiles, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "nvl(has_profile, false) AS has_profile",
            "full_name",
            "email",
            "phone",
            "join_date",
            "member_level",
            "order_count",
            "phone IS NOT NULL AND order_count <=> 0 AS admitted",
        )
    )


def build_new_member_candidates(new_members: DataFrame) -> DataFrame:
    """Convert admitted new members to candidates. Their spend is unknown, so all are Tier B prospects."""
    admitted = new_members.filter("admitted").selectExpr(
        "customer_id",
        "full_name",
        "email",
        "phone",
        "string(order_count) AS order_count",
        f"'{TIER_B}' AS tier",
        "'prospect' AS customer_value",
        "1L AS activity_rows",
    )
    return with_message_type(admitted)


def dedupe_by_phone(candidates: DataFrame) -> DataFrame:
    """Keep the highest-priority candidate per phone, with the pair count before deduplication in `candidate_rows`."""
    value_columns = [
        name for name in candidates.columns if name not in ("phone", "activity_rows")
    ]
    return (
        candidates.groupBy("phone")
        .agg(
            F.min_by(F.struct(*value_columns), F.struct(*priority_order())).alias(
                "best"
            ),
            F.expr("sum(activity_rows) AS candidate_rows"),
        )
        .select("phone", "best.*", "candidate_rows")
    )


def get_suppressed_phones(cooldowns: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Return one row per suppressed phone with its `reason`. 'cooldown' takes precedence over 'opt_out'."""
    suppressions = cooldowns.selectExpr("phone", "true AS cooling").union(
        opt_outs.selectExpr("phone", "false")
    )
    return suppressions.groupBy("phone").agg(
        F.expr("if(max(cooling), 'cooldown', 'opt_out') AS reason")
    )


def exclude_phones(df: DataFrame, suppressed_phones: DataFrame) -> DataFrame:
    """Drop rows whose phone is on a suppression list of cooldowns, opt-outs or both."""
    return lookup_join(df, suppressed_phones.select("phone"), ["phone"], "left_anti")


def apply_suppression(candidates: DataFrame, suppressed_phones: DataFrame) -> DataFrame:
    """Add a `decision` to each row of `dedupe_by_phone`: its suppression reason, or 'send'.

    Suppression depends only on the phone, so applying it after deduplication avoids an extra shuffle.
    """
    flagged = candidates.join(suppressed_phones, "phone", "left")
    return flagged.withColumn("decision", F.expr("nvl(reason, 'send')")).drop("reason")


def with_person_keys(df: DataFrame) -> DataFrame:
    """Add `name_key` and `email_key`, the join keys used to match recipients to orders."""
    return df.withColumns(
        {"name_key": match_key("full_name"), "email_key": match_key("email")}
    )


def apply_same_day_suppression(
    decisions: DataFrame, orders: DataFrame, run_date: date
) -> DataFrame:
    """Change 'send' to 'same_day' for recipients who already ordered on the run date, regardless of order status.

    A single order must match on both name and email, so that another customer with the same name cannot suppress them.
    """
    buyers = get_daily_buyers(
        orders.filter(F.col("order_date") == F.lit(run_date))
    ).drop("order_date")
    return (
        lookup_join(with_person_keys(decisions), buyers, ["name_key", "email_key"])
        .withColumn(
            "decision",
            F.expr("if(decision = 'send' AND orders_today > 0, 'same_day', decision)"),
        )
        .drop("name_key", "email_key")
    )


def get_same_day_removals(decisions: DataFrame) -> DataFrame:
    """Return an audit log of the recipients removed by `apply_same_day_suppression`."""
    return decisions.filter("decision = 'same_day'").select(
        "phone",
        "customer_id",
        "full_name",
        "email",
        "tier",
        "orders_today",
        "first_order_id",
    )


def prioritize(decisions: DataFrame) -> DataFrame:
    """Return the send list, numbered and sorted by `priority` with the best candidate first."""
    recipients = decisions.filter("decision = 'send'").select(
        *PAIR_KEY, *REVIEW_COLUMNS
    )
    return with_global_row_number(recipients, priority_order(), "priority").selectExpr(
        "priority", *REVIEW_COLUMNS, f"{_IS_NEW_MEMBER} AS is_new_member"
    )


def build_message_plan(decisions: DataFrame) -> DataFrame:
    """Aggregate recipient count, new member count and lifetime spend by message type and tier."""
    return (
        decisions.filter("decision = 'send'")
        .groupBy("message_type", "tier")
        .agg(
            F.expr("count(*) AS recipients"),
            F.expr(f"count_if({_IS_NEW_MEMBER}) AS new_members"),
            money_total(parse_money("total_spend_raw")).alias("lifetime_spend"),
        )
    )


def explain_decisions(
    tiered_activity: DataFrame, customers: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Label each `match_customers` pair with its phone's decision, or 'duplicate' if another pair is sent instead."""
    selected_pairs = decisions.selectExpr(
        "phone", "decision", "row_id AS best_row", "customer_row AS best_customer"
    )
    customer_decisions = lookup_join(
        with_phone(customers).filter("phone IS NOT NULL"),
        selected_pairs,
        ["phone"],
        "inner",
    )
    is_duplicate_sql = "decision = 'send' AND NOT (row_id <=> best_row AND customer_row <=> best_customer)"
    return _join_contacts(tiered_activity, customer_decisions, customers).selectExpr(
        *PAIR_KEY,
        "customer_id",
        "phone",
        "tier",
        f"if({is_duplicate_sql}, 'duplicate', decision) AS decision",
    )


def audience_funnel(
    activity: DataFrame,
    unmatched: DataFrame,
    decisions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row of funnel counts, from the day's cleaned activity through each exclusion to the final list size.

    `unmatched` has one row per unmatched id and an `admitted` flag. Cooldown and opt-out exclusions count candidate
    rows, not phones, so together with duplicates and `audience_size` they sum to the matched rows plus new members.
    """
    activity_counts = with_tier(activity, rules).agg(
        F.expr("count(*) AS activity_rows"), *tier_count_aggregates()
    )
    unmatched_counts = unmatched.selectExpr(
        "count(*) AS unmatched_ids", "count_if(admitted) AS new_members"
    )
    in_audience_sql = "decision IN ('send', 'same_day')"
    decision_counts = decisions.selectExpr(
        "sum(candidate_rows) AS candidate_rows",
        "sum(candidate_rows) FILTER (WHERE decision = 'cooldown') AS excluded_cooldown",
        "sum(candidate_rows) FILTER (WHERE decision = 'opt_out') AS excluded_opt_out",
        f"sum(candidate_rows - 1) FILTER (WHERE {in_audience_sql}) AS excluded_duplicate",
        f"count_if({in_audience_sql}) AS audience_size",
        "count_if(decision = 'same_day') AS excluded_same_day",
        "count_if(decision = 'send') AS final_size",
    )
    stage_counts = activity_counts.unionByName(unmatched_counts, True).unionByName(
        decision_counts, True
    )
    return stage_counts.selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in stage_counts.columns)
    ).selectExpr(
        "activity_rows",
        *TIER_COUNT_COLUMNS,
        "unmatched_ids",
        "candidate_rows - new_members AS matched_with_phone",
        "new_members",
        *decision_counts.columns[1:],
    )
