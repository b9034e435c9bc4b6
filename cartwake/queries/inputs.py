"""Queries that load, clean and merge the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators import events, exports, quality
from cartwake.plans import ingest
from cartwake.plans.merges import CustomerHistory, OrderStore
from cartwake.queries.shop import ShopContext


def split_export_rows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Parse the raw export files into string columns, skipping comments, empty lines and the misleading header."""
    return exports.parse_export_rows(
        ShopContext(spark, data_dir, **options).table("export_lines")
    )


def ingest_activity_export(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Ingest the raw export files into the shop's member activity table and return it."""
    shop = ShopContext(spark, data_dir, **options)
    return ingest.ingest_export(
        spark, shop.as_stored("export_lines"), shop.output.root, shop.rules
    ).activity


def export_ingest_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count valid records and rejections by reason for each export file, and quarantine the rejected records."""
    shop = ShopContext(spark, data_dir, **options)
    return ingest.validate_export(
        shop.as_stored("export_lines"), shop.output.root, shop.rules
    )


def stage_activity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clean and cast the full export archive, write it partitioned by export date, and return it."""
    shop = ShopContext(spark, data_dir, **options)
    return ingest.stage_activity(
        shop.as_stored("visitor_activity"), shop.output.root, shop.rules
    )


def activity_from_events(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate raw site events into daily per-visitor exports and write them, replacing the manual download."""
    shop = ShopContext(spark, data_dir, **options)
    daily_activity = events.aggregate_event_activity(shop.table("events"), shop.rules)
    return shop.output.write_by_date("event_exports", daily_activity, "export_date")


def load_customer_snapshot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Refresh the current customer table from the weekly snapshot as of the run date, flagging it if stale."""
    shop = ShopContext(spark, data_dir, **options)
    return ingest.refresh_customers(
        shop.as_stored("customer_snapshots"),
        shop.run_date,
        shop.output.root,
        shop.rules,
    )


def load_opt_out_list(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Overwrite the stored opt-out list with the well-formed phone numbers from the list as of the run date."""
    shop = ShopContext(spark, data_dir, **options)
    return ingest.refresh_opt_outs(
        shop.as_stored("opt_out_lists"), shop.run_date, shop.output.root, shop.rules
    )


def load_send_ledger(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the hand-edited send log into a typed table partitioned by send date (empty if the log is missing)."""
    shop = ShopContext(spark, data_dir, **options)
    return ingest.load_ledger(shop.table("send_ledger"), shop.output.root)


def ledger_csv_round_trip(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export the ledger to CSV files and re-import them. `entry_no` is each row's position in the files."""
    shop = ShopContext(spark, data_dir, **options)
    csv_export = ingest.export_ledger_csv(shop.table("send_ledger"), shop.output.root)
    return ingest.import_ledger_csv(
        spark, csv_export, shop.output.root
    ).withColumnRenamed("seq", "entry_no")


def load_orders(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load orders with typed dates, typed amounts and join keys, quarantining rows without a parseable date."""
    shop = ShopContext(spark, data_dir, **options)
    return ingest.load_orders(shop.as_stored("shop_orders"), shop.output.root)


def eligible_orders(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the orders eligible for attribution: paid or shipped, excluding test accounts."""
    return ShopContext(spark, data_dir, **options).eligible_orders


def extract_recent_orders(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the daily CSV extract of recent eligible orders, then read it back and return it."""
    shop = ShopContext(spark, data_dir, **options)
    return ingest.extract_recent_orders(
        shop.eligible_orders, shop.run_date, shop.output.root, shop.rules
    )


def merge_order_updates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the initial orders, upsert the update log in two batches, and return the latest version of each order."""
    shop = ShopContext(spark, data_dir, **options)
    order_store = OrderStore(spark, shop.output.path("orders"))
    order_store.take_list(shop.table("shop_orders"))
    updates = shop.table("order_updates")
    midpoint_id = updates.selectExpr(
        "nvl(min(update_id) DIV 2 + max(update_id) DIV 2, 0)"
    ).first()[0]
    order_store.merge(updates.filter(F.col("update_id") <= midpoint_id))
    order_store.merge(updates.filter(F.col("update_id") > midpoint_id))
    return order_store.read().drop("updated_at", "order_day")


def merge_customer_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge unprocessed snapshots into the SCD Type 2 customer history and return all versions."""
    shop = ShopContext(spark, data_dir, **options)
    history = CustomerHistory(spark, shop.output.path("customer_history"), shop.rules)
    history.catch_up(shop.table("customer_snapshots"))
    return history.read()


def input_quality_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """For each data quality check, count the rows with a value that the daily run would coerce to zero or drop."""
    shop = ShopContext(spark, data_dir, **options)
    return ingest.check_input_quality(
        shop.all_as_stored(*quality.CHECKS), shop.output.root, shop.rules
    )
