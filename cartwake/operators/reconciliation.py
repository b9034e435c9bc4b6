"""Reconcile purchases tracked by web analytics with orders booked by the shop."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import match_key, money_total, non_blank, total
from cartwake.operators.activity import with_tier
from cartwake.operators.joins import lookup_join
from cartwake.operators.parsing import with_non_null_column
from cartwake.operators.ranking import first_per_key
from cartwake.operators.tabulate import expand_combinations, pad_empty_groups
from cartwake.operators.versions import (
    get_version_as_of,
    collect_distinct_dates,
    as_of_version,
)
from cartwake.runtime import materialize_as_table

_FINDING_SQL = """CASE WHEN tracked_orders = 0 AND tracked_revenue = 0 THEN 'untracked'
                   WHEN booked_orders = 0 THEN 'unbooked'
                   WHEN tracked_orders = booked_orders AND tracked_revenue = booked_revenue THEN 'agreed'
                   ELSE 'differs' END AS finding"""


def _get_snapshot_members(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by snapshot date and customer id, keeping the `email_key` of the first record."""
    customers = with_non_null_column(snapshots, "customer_id", non_blank("customer_id"))
    deduplicated = first_per_key(
        customers, ["customer_id", "snapshot_date"], ["customer_row"]
    )
    return deduplicated.select(
        "customer_id", "snapshot_date", match_key("email").alias("email_key")
    )


def _aggregate_booked_orders(
    orders: DataFrame, export_dates: Sequence[date], rules: Rules
) -> DataFrame:
    """Aggregate order count and revenue per email and export date, over the days each export covers."""
    grouped_orders = orders.filter("email_key IS NOT NULL").groupBy(
        "email_key", "order_date"
    )
    daily_totals = grouped_orders.agg(
        F.expr("count(*) AS orders"), F.expr("sum(amount) AS takings")
    )
    return (
        expand_combinations(daily_totals, days_later=range(1, rules.activity_days + 1))
        .selectExpr(
            "email_key",
            "date_add(order_date, days_later) AS export_date",
            "orders",
            "takings",
        )
        .filter(F.col("export_date").isin(list(export_dates)))
        .groupBy("email_key", "export_date")
        .agg(F.expr("sum(orders) AS orders"), F.expr("sum(takings) AS takings"))
    )


def reconcile_purchases(
    activity: DataFrame,
    export_dates: Sequence[date],
    snapshots: DataFrame,
    orders: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare tracked and booked order counts and revenue per export date and member, adding `finding` and `tier`.

    Members are the customer ids in the snapshot as of the export date; only those with a tracked or booked purchase
    are returned. An eligible order is booked for every member with its email. A non-null tier on a row with a booked
    order means analytics missed the purchase, so a recent buyer was misclassified as a non-purchaser.
    Both sides are aggregated before the join to members, so a shared account or email joins as one row per day.
    """
    versions = collect_distinct_dates(snapshots, "snapshot_date")
    required_versions = sorted(
        {get_version_as_of(versions, day) for day in export_dates} - {None}
    )
    members = materialize_as_table(
        _get_snapshot_members(
            snapshots.filter(F.col("snapshot_date").isin(required_versions))
        )
    )
    effective_version = as_of_version("export_date", versions)

    sum_aggs = (
        F.sum(col_name).alias(col_name)
        for col_name in ("transactions", "purchase_revenue")
    )
    grouped_activity = with_tier(activity, rules).groupBy(
        F.col("user_id").alias("customer_id"), "export_date"
    )
    tracked = grouped_activity.agg(*sum_aggs, F.min("tier").alias("tier")).withColumn(
        "snapshot_date", effective_version
    )
    booked = _aggregate_booked_orders(orders, export_dates, rules).withColumn(
        "snapshot_date", effective_version
    )
    return (
        tracked.join(members, ["customer_id", "snapshot_date"], "left_semi")
        .unionByName(
            lookup_join(members, booked, ["email_key", "snapshot_date"], "inner"),
            allowMissingColumns=True,
        )
        .groupBy("export_date", "customer_id")
        .agg(
            total("transactions").alias("tracked_orders"),
            money_total("purchase_revenue").alias("tracked_revenue"),
            total("orders").alias("booked_orders"),
            money_total("takings").alias("booked_revenue"),
            F.min("tier").alias("tier"),
        )
        .filter("tracked_orders != 0 OR tracked_revenue != 0 OR booked_orders != 0")
        .selectExpr("* EXCEPT (tier)", _FINDING_SQL, "tier")
    )


def tiered_buyers(reconciled: DataFrame, export_dates: Sequence[date]) -> DataFrame:
    """Count the members tiered as non-purchasers despite having a booked order, for every export date."""
    misclassified_count = F.expr(
        "count_if(tier IS NOT NULL AND booked_orders > 0) AS tiered_buyers"
    )
    return (
        pad_empty_groups(reconciled, export_date=export_dates)
        .groupBy("export_date")
        .agg(misclassified_count)
    )
