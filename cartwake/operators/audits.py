"""Audits of past runs: cooldown and opt-out violations, suspect conversions, and stale customer snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import (
    clean_phone,
    money_total,
    non_blank,
    percent,
    strict_phone,
    total,
)
from cartwake.operators.activity import flag_raw_rows
from cartwake.operators.attribution import explode_attributed_days
from cartwake.operators.customers import strip_ids
from cartwake.operators.joins import lookup_join
from cartwake.operators.ledger import IS_DATED, dedupe_sends
from cartwake.operators.opt_outs import extract_phone_cells, detect_phone_columns
from cartwake.operators.orders import get_daily_buyers
from cartwake.operators.parsing import with_non_null_column
from cartwake.operators.versions import collect_distinct_dates, as_of_version


def _get_dated_sends_with_clean_phone(ledger: DataFrame) -> DataFrame:
    entries = with_non_null_column(
        ledger.filter("send_date IS NOT NULL"), "phone", clean_phone("phone")
    )
    return entries.select("seq", "phone", "batch", "send_date")


def find_cooldown_violations(
    ledger: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sends made within the cooldown of the previous send to the same phone, ignoring the stored expiry.

    Entries are first deduplicated by phone and batch, so each window partition has at most one row per batch.
    """
    window = Window.partitionBy("phone").orderBy("send_date", "seq")
    return (
        dedupe_sends(_get_dated_sends_with_clean_phone(ledger))
        .withColumns(
            {
                "previous_seq": F.lag("seq").over(window),
                "previous_date": F.lag("send_date").over(window),
            }
        )
        .withColumn("gap_days", F.datediff("send_date", "previous_date"))
        .filter(F.col("gap_days") <= rules.cooldown_days)
    )


def find_opt_out_violations(ledger: DataFrame, opt_out_lists: DataFrame) -> DataFrame:
    """Return ledger entries whose phone was on the opt-out list in effect on the send date.

    `well_formed` is false when the phone was listed only in formats that strict parsing rejects.
    """
    phone_columns = detect_phone_columns(opt_out_lists)
    opt_outs = (
        extract_phone_cells(opt_out_lists, phone_columns)
        .groupBy("list_date", clean_phone("cell").alias("phone"))
        .agg(F.bool_or(strict_phone("cell").isNotNull()).alias("well_formed"))
    )
    entries = _get_dated_sends_with_clean_phone(ledger).withColumn(
        "list_date", as_of_version("send_date", phone_columns)
    )
    return lookup_join(entries, opt_outs, ["phone", "list_date"], "inner")


def find_ignored_opt_outs(phone_cells: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return phones that appear on an opt-out list only in formats that strict parsing rejects.

    `on_list` is true when the day's screening decision is still to message the phone.
    """
    ignored = (
        with_non_null_column(phone_cells, "phone", clean_phone("cell"))
        .groupBy("phone", "list_date")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("min(cell) AS written_as"),
            F.count(strict_phone("cell")).alias("read"),
        )
        .filter("read = 0")
    )
    return ignored.join(
        decisions.select("phone", "decision"), "phone", "left"
    ).selectExpr(
        "phone", "list_date", "entries", "written_as", "decision <=> 'send' AS on_list"
    )


def same_day_send_audit(
    attributed_sends: DataFrame, all_orders: DataFrame
) -> DataFrame:
    """Report each batch's sends, conversions and revenue from customers who ordered on the send date.

    These customers should have been suppressed, so they may be in the ledger without having received a message.
    """
    buyers = get_daily_buyers(all_orders).selectExpr(
        "order_date AS batch_date", "name_key", "email_key", "true AS suspect"
    )
    return (
        lookup_join(
            attributed_sends.filter(IS_DATED),
            buyers,
            ["email_key", "name_key", "batch_date"],
        )
        .groupBy("batch", "batch_date")
        .agg(
            F.expr("count(*) AS sent"),
            F.expr("count(suspect) AS suspect_sends"),
            total("converted").alias("converted"),
            total(F.expr("if(suspect, converted, 0)")).alias("suspect_converted"),
            money_total(F.expr("if(suspect, revenue, 0)")).alias("suspect_revenue"),
        )
        .withColumn(
            "cvr_without_suspects",
            percent(
                F.expr("converted - suspect_converted"), F.expr("sent - suspect_sends")
            ),
        )
    )


def name_match_audit(attributed_sends: DataFrame, orders: DataFrame) -> DataFrame:
    """Count conflicting emails and distinct phones for each name that converted through the name-match fallback."""
    email_counts = (
        orders.filter("name_key IS NOT NULL")
        .groupBy("name_key", "order_date")
        .agg(F.count("email_key"))
    )
    daily_matches = (
        explode_attributed_days(attributed_sends.filter("match_method = 'name'"))
        .groupBy("name_key", "order_date", "orders", "takings")
        .agg(
            F.expr("count(*) AS sends"), F.expr("count(email_key) AS sends_with_email")
        )
        .join(
            email_counts.toDF("name_key", "order_date", "orders_with_email"),
            ["name_key", "order_date"],
        )
    )
    name_totals = daily_matches.groupBy("name_key").agg(
        F.expr("sum(sends * orders) AS name_matches"),
        F.expr("sum(orders) AS distinct_orders"),
        money_total(F.expr("sends * takings")).alias("revenue"),
        F.expr("sum(sends_with_email * orders_with_email) AS conflicting_emails"),
    )
    phone_counts = attributed_sends.groupBy("name_key").agg(
        F.count_distinct(non_blank("phone")).alias("phones_with_name")
    )
    return name_totals.join(phone_counts, "name_key").withColumn(
        "is_shared", F.expr("phones_with_name > 1")
    )


def measure_snapshot_staleness(
    raw_activity: DataFrame, snapshots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report, per export date, the effective snapshot's age, the tiered IDs it lacks, and how many appear later."""
    effective_date = as_of_version(
        "export_date", collect_distinct_dates(snapshots, "snapshot_date")
    )
    # Collapse untiered rows to one null-ID row per date, so dates without any tiered member stay in the output.
    daily_members = (
        flag_raw_rows(raw_activity, rules)
        .selectExpr("export_date", "if(tier IS NULL, NULL, user_id) AS customer_id")
        .distinct()
        .withColumn("snapshot_date", effective_date)
    )
    dates_by_customer = (
        strip_ids(snapshots)
        .groupBy("customer_id")
        .agg(F.expr("collect_set(snapshot_date) AS known_on"))
    )
    is_unmatched = "customer_id IS NOT NULL AND array_contains(known_on, snapshot_date) IS NOT TRUE"
    age_days = "datediff(export_date, snapshot_date)"
    return (
        daily_members.join(dates_by_customer, "customer_id", "left")
        .groupBy("export_date", "snapshot_date")
        .agg(
            F.expr(f"{age_days} AS age_days"),
            F.expr(
                f"nvl({age_days} > {rules.snapshot_max_age_days}, true) AS is_stale"
            ),
            F.expr("count(customer_id) AS tiered_ids"),
            F.expr(f"count_if({is_unmatched}) AS unmatched_ids"),
            F.expr(
                f"count_if({is_unmatched} AND array_max(known_on) > export_date) AS later_known_ids"
            ),
        )
    )
