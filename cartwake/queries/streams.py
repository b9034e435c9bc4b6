"""Streaming queries. Each one catches up by replaying the stored inputs through its streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators.ledger import in_cooldown
from cartwake.queries.shop import ShopContext
from cartwake.streaming.activity import ExportIngest, NewMemberAlerts, RollingIntent
from cartwake.streaming.attribution import BatchScoreboard, EmailAttribution
from cartwake.streaming.broadcast import (
    CooldownState,
    DailyBroadcast,
    SameDaySuppression,
)
from cartwake.streaming.job import StreamingJob
from cartwake.streaming.replay import (
    ReplayFeed,
    assign_deliveries_by_date,
    replay,
    require_history_unchanged,
    require_unchanged,
    assign_deliveries_by_hash,
)


def _build_unordered_feed(
    shop: ShopContext, table_name: str, hash_column: str
) -> ReplayFeed:
    return ReplayFeed(
        table_name, shop.table(table_name), assign_deliveries_by_hash(hash_column)
    )


def _require_unchanged_history(
    job: StreamingJob, shop: ShopContext, **date_columns: str
) -> None:
    """Raise if any of the given input tables has changed for dates whose activity was already replayed."""
    last_export_date = (
        shop.table("visitor_activity").selectExpr("max(export_date)").first()[0]
    )
    for table_name, date_column in date_columns.items():
        require_history_unchanged(
            job, table_name, shop.table(table_name), date_column, last_export_date
        )


def stream_export_ingest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Ingest export files as they arrive and return daily file, row and tier counts."""
    shop = ShopContext(spark, data_dir, **options)
    job = ExportIngest(spark, shop.output.path("export_ingest"), shop.rules)
    return replay(
        job,
        ReplayFeed(
            "export_lines",
            shop.table("export_lines"),
            assign_deliveries_by_hash("file_name"),
            whole="file_name",
        ),
    )


def stream_new_member_alerts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Maintain one alert per tiered member missing from the customer snapshot, updated as activity arrives."""
    shop = ShopContext(spark, data_dir, **options)
    job = NewMemberAlerts(
        spark,
        shop.output.path("new_member_alerts"),
        shop.table("customer_snapshots"),
        shop.rules,
    )
    _require_unchanged_history(job, shop, customer_snapshots="snapshot_date")
    return replay(job, _build_unordered_feed(shop, "visitor_activity", "row_id"))


def stream_rolling_intent(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Assign visitor tiers directly from the event stream, using a three-day window that slides daily."""
    shop = ShopContext(spark, data_dir, **options)
    job = RollingIntent(spark, shop.output.path("rolling_intent"), shop.rules)
    return replay(job, _build_unordered_feed(shop, "events", "event_id"))


def stream_cooldown_state(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Track each phone's cooldown as sends are logged, and flag whether it is still active on the run date."""
    shop = ShopContext(spark, data_dir, **options)
    cooldowns = replay(
        CooldownState(spark, shop.output.path("cooldown_state")),
        _build_unordered_feed(shop, "send_ledger", "seq"),
    )
    return cooldowns.withColumn(
        "in_cooldown", in_cooldown("cooldown_until", shop.run_date)
    )


def stream_daily_broadcast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build a send batch from each incoming export and return daily candidate and exclusion counts."""
    shop = ShopContext(spark, data_dir, **options)
    snapshots, opt_out_lists, raw_activity = map(
        shop.table, ("customer_snapshots", "opt_out_lists", "visitor_activity")
    )
    job = DailyBroadcast(
        spark, shop.output.path("daily_broadcast"), snapshots, opt_out_lists, shop.rules
    )
    _require_unchanged_history(
        job, shop, customer_snapshots="snapshot_date", opt_out_lists="list_date"
    )
    return replay(
        job,
        ReplayFeed(
            "visitor_activity",
            raw_activity,
            assign_deliveries_by_date(raw_activity, "export_date"),
            whole="export_date",
        ),
    )


def stream_same_day_suppression(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the run date's recipients, marking each as withdrawn as soon as their same-day order arrives."""
    shop = ShopContext(spark, data_dir, **options)
    recipients = shop.screening().recipients
    job = SameDaySuppression(
        spark, shop.output.path("same_day_suppression"), recipients, shop.run_date
    )
    return replay(job, _build_unordered_feed(shop, "shop_orders", "order_id"))


def stream_email_attribution(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report conversions in real time by joining the send and order streams on email."""
    shop = ShopContext(spark, data_dir, **options)
    job = EmailAttribution(
        spark,
        shop.output.path("email_attribution"),
        shop.table("test_accounts"),
        shop.rules,
    )
    require_unchanged(job, "test_accounts", shop.table("test_accounts"))
    return replay(
        job,
        _build_unordered_feed(shop, "send_ledger", "seq"),
        _build_unordered_feed(shop, "shop_orders", "order_id"),
    )


def stream_batch_scoreboard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain conversions and revenue per send batch as orders are paid, corrected and cancelled."""
    shop = ShopContext(spark, data_dir, **options)
    orders = shop.table("shop_orders")
    test_accounts = shop.table("test_accounts")
    job = BatchScoreboard(
        spark,
        shop.output.path("batch_scoreboard"),
        shop.sends,
        orders,
        test_accounts,
        shop.rules,
    )
    return replay(job, _build_unordered_feed(shop, "order_updates", "update_id"))
