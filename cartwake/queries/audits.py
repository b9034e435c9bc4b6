"""Audit queries for past runs and the underlying customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import audits, identity, opt_outs
from cartwake.plans.reports import purchase_reconciliation
from cartwake.queries.shop import ShopContext
from cartwake.runtime import materialize_as_table


def cooldown_breach_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return messages sent to a phone that was still in cooldown."""
    ctx = ShopContext(spark, data_dir, **options)
    return audits.find_cooldown_violations(ctx.ledger, ctx.rules)


def opt_out_breach_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return messages sent to opted-out phones, including opt-outs that were missed because they were malformed."""
    ctx = ShopContext(spark, data_dir, **options)
    return audits.find_opt_out_violations(ctx.ledger, ctx.table("opt_out_lists"))


def opt_out_list_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Diff each version of the opt-out list against the previous one to detect dropped opt-outs."""
    return opt_outs.diff_opt_out_versions(
        ShopContext(spark, data_dir, **options).table("opt_out_lists")
    )


def ignored_opt_outs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return current opt-outs that are ignored as malformed, flagging those on the final recipient list."""
    ctx = ShopContext(spark, data_dir, **options)
    phone_cells = opt_outs.get_phone_cells_as_of(
        ctx.table("opt_out_lists"), ctx.run_date
    )
    return audits.find_ignored_opt_outs(
        phone_cells, ctx.screening("member_profiles", "shop_orders").verdicts
    )


def same_day_send_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure each batch's conversions and revenue from recipients who ordered on the send date."""
    ctx = ShopContext(spark, data_dir, **options)
    return audits.same_day_send_audit(ctx.credited, ctx.orders)


def name_match_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report name-based matches that are ambiguous because the name is shared or the emails conflict."""
    ctx = ShopContext(spark, data_dir, **options)
    return audits.name_match_audit(
        materialize_as_table(ctx.credited), ctx.eligible_orders
    )


def snapshot_staleness(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the customer snapshot's age and the number of unmatched tiered members for each export date."""
    ctx = ShopContext(spark, data_dir, **options)
    return audits.measure_snapshot_staleness(
        ctx.table("visitor_activity"), ctx.table("customer_snapshots"), ctx.rules
    )


def reconcile_tracked_purchases(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Reconcile each member's tracked purchases with booked orders to find recent buyers who were still tiered."""
    ctx = ShopContext(spark, data_dir, **options)
    raw_activity = ctx.table("visitor_activity")
    snapshots = ctx.table("customer_snapshots")
    return purchase_reconciliation(
        raw_activity, snapshots, ctx.eligible_orders, ctx.output.root, ctx.rules
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Cluster customer records by shared ID, email or phone, and flag clusters that contain an opt-out."""
    ctx = ShopContext(spark, data_dir, **options)
    return identity.build_identity_clusters(ctx.customers, ctx.opt_outs)
