"""Clean per-visitor activity and classify non-purchasers by purchase intent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.config import (
    DEFAULT_RULES,
    MEMBER_ID_PATTERN,
    TIER_A,
    TIER_B,
    TIER_C,
    Rules,
)
from cartwake.functions import count_or_zero, double_or_zero, money_or_zero
from cartwake.functions.text import OPTIONAL_WHITESPACE, extract_first_match
from cartwake.operators.parsing import with_column_no_pushdown, with_non_null_column

_METRICS = {
    "event_count": count_or_zero,
    "sessions": count_or_zero,
    "avg_session_duration": double_or_zero,
    "purchase_revenue": money_or_zero,
    "transactions": count_or_zero,
    "active_users": count_or_zero,
    "key_events": count_or_zero,
}

DID_NOT_BUY = "purchase_revenue = 0 AND transactions = 0"
TIER_COUNT_COLUMNS = {"tier_a": TIER_A, "tier_b": TIER_B, "tier_c": TIER_C}


def member_id(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the trimmed `user_id` if it is a valid member id, or null for anonymous visitors and totals rows."""
    # A custom pattern may be looser than the default and match 'Grand total'.
    exclude_totals = (
        "" if rules.member_id_pattern == MEMBER_ID_PATTERN else "(?!(?is:.*total))"
    )
    return extract_first_match(
        "user_id",
        rf"^{exclude_totals}{OPTIONAL_WHITESPACE}({rules.member_id_pattern}){OPTIONAL_WHITESPACE}\z",
    )


def is_shop_stream(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the row was recorded on one of the shop's own sites or apps."""
    return F.col("stream_name").contains(rules.stream_token)


def rejection_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Return 'bad_id' or 'other_stream' for raw rows that `clean_activity` drops, or null for valid rows."""
    stream_reason = F.when(is_shop_stream(rules), F.lit(None)).otherwise("other_stream")
    return F.when(member_id(rules).isNotNull(), stream_reason).otherwise("bad_id")


def cast_activity_metrics(raw_df: DataFrame) -> DataFrame:
    """Cast the metric columns that are present to numeric types, replacing invalid values with 0."""
    return raw_df.withColumns(
        {name: _METRICS[name](name) for name in raw_df.columns if name in _METRICS}
    )


def clean_activity(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to member rows on the shop's streams and cast their metrics. Rows are not deduplicated by member."""
    return cast_activity_metrics(
        with_non_null_column(
            raw_df.filter(is_shop_stream(rules)), "user_id", member_id(rules)
        )
    )


def non_purchasers(activity: DataFrame) -> DataFrame:
    """Return rows with zero revenue and zero transactions. A refund (negative revenue) counts as a purchase."""
    return activity.filter(DID_NOT_BUY)


def tier_by_events(
    a_threshold: Column | int, b_threshold: Column | int, c_threshold: Column | int
) -> Column:
    """Return the highest tier whose threshold `event_count` meets, or null. Tier A also requires a key event."""
    event_count = F.col("event_count")
    return (
        F.when((event_count >= a_threshold) & (F.col("key_events") > 0), TIER_A)
        .when(event_count >= b_threshold, TIER_B)
        .when(event_count >= c_threshold, TIER_C)
    )


def intent_tier(rules: Rules = DEFAULT_RULES) -> Column:
    """Apply `tier_by_events` with the campaign's thresholds."""
    return tier_by_events(rules.tier_a_events, rules.tier_b_events, rules.tier_c_events)


def with_tier(activity: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a `tier` column to cleaned activity. It is null for purchasers and rows below the Tier C threshold."""
    return activity.withColumn("tier", F.when(F.expr(DID_NOT_BUY), intent_tier(rules)))


def classify_intent(activity: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return non-purchaser rows that meet the Tier C threshold, each with its `tier`."""
    engaged = non_purchasers(activity).filter(
        F.col("event_count") >= rules.tier_c_events
    )
    return engaged.withColumn("tier", intent_tier(rules))


def flag_raw_rows(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast raw rows and add `is_member` and `tier` instead of filtering, so one scan can count every stage."""
    member_id_df = with_column_no_pushdown(
        raw_df, "user_id", F.when(is_shop_stream(rules), member_id(rules))
    )
    typed_df = cast_activity_metrics(
        member_id_df.withColumn("is_member", F.isnotnull("user_id"))
    )
    return typed_df.withColumn(
        "tier", F.when(F.expr(f"is_member AND {DID_NOT_BUY}"), intent_tier(rules))
    )


def tier_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the rows in each tier."""
    return [
        F.expr(f"count_if(tier = '{tier}') AS {name}")
        for name, tier in TIER_COUNT_COLUMNS.items()
    ]


def count_tiers_by_date(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count raw rows, member rows, non-purchasers and rows in each tier per export date."""
    return (
        flag_raw_rows(raw_df, rules)
        .groupBy("export_date")
        .agg(
            F.expr("count(*) AS raw_rows"),
            F.expr("count_if(is_member) AS member_rows"),
            F.expr(f"count_if(is_member AND {DID_NOT_BUY}) AS non_purchasers"),
            *tier_count_aggregates(),
        )
    )


def select_best_visits(
    tiered_activity: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the top-ranked row per member (and `per` columns), with the group size in `activity_rows`.

    Only that row can qualify the member for a send list, so a shared account with millions of rows contributes a
    single row to downstream joins.
    """
    best_row_sql = "min(struct(tier, -event_count AS negated_events, row_id, key_events, sessions)) AS best"
    return (
        tiered_activity.groupBy("user_id", *per)
        .agg(F.expr(best_row_sql), F.expr("count(*) AS activity_rows"))
        .selectExpr(
            *per,
            "user_id AS customer_id",
            "best.tier",
            "-best.negated_events AS event_count",
            "best.row_id",
            "best.key_events",
            "best.sessions",
            "activity_rows",
        )
    )
