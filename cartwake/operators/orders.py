"""Parse raw orders, select those eligible as conversions, and apply change data capture (CDC) updates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import match_key, money_or_zero, parse_date
from cartwake.operators.parsing import with_non_null_column
from cartwake.operators.ranking import first_per_key
from cartwake.schemas import ORDER_COLUMNS


def parse_orders(raw_orders: DataFrame) -> DataFrame:
    """Return orders of any status that have a parseable date, with typed amounts and normalized join keys."""
    return with_non_null_column(
        raw_orders, "order_date", parse_date("order_date")
    ).select(
        "order_id",
        "order_date",
        "customer_name",
        "email",
        match_key("customer_name").alias("name_key"),
        match_key("email").alias("email_key"),
        money_or_zero("amount").alias("amount"),
        match_key("status").alias("status"),
    )


def parse_orders_for_day(raw_orders: DataFrame, day: date) -> DataFrame:
    """Parse one day's orders. A substring filter on the date is pushed down to the scan to skip parsing other days."""
    order_date = F.col("order_date")
    contains_day = order_date.contains(str(day)) | order_date.contains(
        str(day).replace("-", "/")
    )
    return parse_orders(raw_orders.filter(contains_day)).filter(
        order_date == F.lit(day)
    )


def get_undated_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the raw orders that `parse_orders` drops because their date is missing or unparseable."""
    return raw_orders.filter(parse_date("order_date").isNull())


def eligible_orders(
    orders: DataFrame, test_accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the parsed orders eligible as conversions: paid, and not placed under a test account name."""
    test_names = test_accounts.select(match_key("account_name").alias("test_name"))
    paid_orders = orders.filter(F.col("status").isin(*rules.paid_statuses)).drop(
        "status"
    )
    return paid_orders.join(test_names, F.expr("name_key = test_name"), "left_anti")


def recent_orders(orders: DataFrame, run_date: date, lookback_days: int) -> DataFrame:
    """Return the orders from the `lookback_days` full days before the run date."""
    start_date = run_date - timedelta(days=lookback_days)
    end_date = run_date - timedelta(days=1)
    return orders.filter(
        F.col("order_date").between(F.lit(start_date), F.lit(end_date))
    )


def get_daily_buyers(orders: DataFrame) -> DataFrame:
    """Return one row per order date, name and email. Orders missing either key cannot identify a buyer."""
    return (
        orders.filter("name_key IS NOT NULL AND email_key IS NOT NULL")
        .groupBy("email_key", "name_key", "order_date")
        .agg(
            F.expr("count(*) AS orders_today"),
            F.expr("min(order_id) AS first_order_id"),
        )
    )


def build_initial_images(raw_orders: DataFrame) -> DataFrame:
    """Convert raw orders to the stored order table's schema, before any updates. `order_day` is the parsed date."""
    return raw_orders.selectExpr(
        "order_id",
        *ORDER_COLUMNS,
        "bigint(NULL) AS last_update_id",
        "'untouched' AS change_type",
        "CAST(NULL AS TIMESTAMP_LTZ) AS updated_at",
    ).withColumn("order_day", parse_date("order_date"))


def rebase_images(stored: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Rebuild the stored table with `raw_orders` as its base snapshot. Already applied updates take precedence."""
    base_ids = raw_orders.selectExpr("order_id", "true AS listed")
    updated = stored.filter("last_update_id IS NOT NULL").join(
        base_ids, "order_id", "left"
    )
    reclassified = updated.withColumn(
        "change_type", F.expr("if(listed, 'updated', 'inserted')")
    ).drop("listed")
    return upsert_images(build_initial_images(raw_orders), reclassified)


def get_newer_images(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the after-image of each order that `updates` inserts or supersedes, ignoring duplicate and stale updates.

    The latest `updated_at` wins, with ties broken by highest `update_id`. Any update supersedes a never-updated order.
    """
    latest_updates = first_per_key(
        updates, ["order_id"], [F.desc("updated_at"), F.desc("update_id")]
    )
    # An outer join would shuffle the whole stored table. For a small update batch, the semi join prunes it first.
    existing = stored.join(
        updates.select("order_id").distinct(), "order_id", "left_semi"
    ).selectExpr("order_id", "updated_at AS stored_at", "last_update_id", "change_type")
    return (
        latest_updates.join(existing, "order_id", "left")
        .filter(
            "stored_at IS NULL OR updated_at > stored_at OR (updated_at = stored_at AND update_id > last_update_id)"
        )
        .selectExpr(
            "order_id",
            *ORDER_COLUMNS,
            "update_id AS last_update_id",
            "if(change_type IN ('untouched', 'updated'), 'updated', 'inserted') AS change_type",
            "updated_at",
        )
        .withColumn("order_day", parse_date("order_date"))
    )


def upsert_images(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert the rows from `get_newer_images` into the stored orders by `order_id`."""
    return stored.join(changed, "order_id", "left_anti").unionByName(changed)


def get_before_and_after_images(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Union the rows from `get_newer_images` with the stored rows they replace."""
    return stored.join(changed, "order_id", "left_semi").unionByName(changed)
