"""Queries that select the audience for a run date and explain each exclusion."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.config import Wording
from cartwake.operators import activity, audience, customers, ledger, phone_filter
from cartwake.plans import broadcast, daily, reports
from cartwake.plans.screening import Screening
from cartwake.queries.shop import DEFAULT_RUN_DATE, ShopContext
from cartwake.runtime import materialize_as_table
from cartwake.schemas import CHINESE_WORDING
from cartwake.sources import files

_LIVE_INPUTS = ("member_profiles", "shop_orders")
_FIRST_RAW_EXPORT = DEFAULT_RUN_DATE + timedelta(days=1)


def classify_intent(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return non-purchasing visitors for all export dates, tiered by browsing engagement."""
    tiered = ShopContext(spark, data_dir, **options).tiered
    return tiered.select(
        "row_id",
        "export_date",
        "user_id",
        "tier",
        "event_count",
        "key_events",
        "sessions",
    )


def tier_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count rows per tier and export date, before customer matching."""
    ctx = ShopContext(spark, data_dir, **options)
    return activity.count_tiers_by_date(ctx.table("visitor_activity"), ctx.rules)


def customer_phones(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the normalized phone number to message and its source for each customer row."""
    snapshots = ShopContext(spark, data_dir, **options).table("customer_snapshots")
    enriched = customers.with_phone(customers.with_phone_source(snapshots))
    return enriched.select("customer_row", "snapshot_date", "phone_source", "phone")


def customer_value_classes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the lifetime spend, value class and message type for each customer row."""
    ctx = ShopContext(spark, data_dir, **options)
    classified = customers.with_message_type(
        customers.classify_value(ctx.table("customer_snapshots"), ctx.rules)
    )
    return classified.select(
        "customer_row", "snapshot_date", "total_spend", "customer_value", "message_type"
    )


def match_customers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join the run date's tiered activity on customer ID to customer records that have a phone number."""
    ctx = ShopContext(spark, data_dir, **options)
    return audience.match_customers(ctx.tiered_today, ctx.customers, ctx.rules)


def _get_unmatched_ids(ctx: ShopContext) -> DataFrame:
    return audience.unmatched_ids(
        activity.select_best_visits(ctx.tiered_today), ctx.customers
    )


def unmatched_member_ids(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the run date's tiered members missing from the weekly snapshot, for the new-member alert."""
    return _get_unmatched_ids(ShopContext(spark, data_dir, **options))


def new_member_lookup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write and return the profiles of unmatched members, with a broadcast eligibility flag."""
    ctx = ShopContext(spark, data_dir, **options)
    new_members = audience.look_up_new_members(
        _get_unmatched_ids(ctx), ctx.table("member_profiles")
    )
    return ctx.output.write("new_members", new_members)


def active_cooldowns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the phones in cooldown on the run date, with the next eligible date for each."""
    ctx = ShopContext(spark, data_dir, **options)
    return ledger.get_active_cooldowns(ctx.ledger, ctx.run_date)


def cooldown_status(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the ledger entries and phones still in cooldown, per batch and in total."""
    ctx = ShopContext(spark, data_dir, **options)
    return ledger.cooldown_status(ctx.ledger, ctx.run_date)


def cooldown_release_calendar(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Count the phones leaving cooldown on each upcoming date, to help plan future audience sizes."""
    ctx = ShopContext(spark, data_dir, **options)
    return ledger.build_cooldown_release_calendar(ctx.ledger, ctx.run_date)


def send_history_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the send log and cooldown status reports, and return the log with active cooldowns flagged."""
    ctx = ShopContext(spark, data_dir, **options)
    full_ledger = ctx.ledger_store.as_send_log(ctx.as_stored("send_ledger"))
    return reports.write_send_history_report(
        full_ledger, ctx.run_date, ctx.output.root
    )["send_log"]


def suppression_decisions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the decision for each matched candidate: 'send' or the exclusion reason."""
    ctx = ShopContext(spark, data_dir, **options)
    screening = ctx.screening()
    return audience.explain_decisions(
        ctx.tiered_today, screening.customers, screening.verdicts
    )


def audience_funnel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row of funnel counts, from valid visitors through each exclusion to the final audience size."""
    return (
        ShopContext(spark, data_dir, **options)
        .screening("shop_orders", shared=True)
        .funnel.drop("new_members")
    )


def _load_validated_activity(ctx: ShopContext) -> DataFrame:
    return activity.clean_activity(ctx.checked("visitor_activity"), ctx.rules)


def build_broadcast_audience(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Select the recipients, write the review and upload lists, record the batch, and return the audience."""
    ctx = ShopContext(spark, data_dir, **options)
    ctx.ledger_store.import_log(ctx.send_log)
    recipients = broadcast.build_broadcast(
        _load_validated_activity(ctx),
        ctx.contacts(),
        ctx.ledger_store,
        ctx.run_date,
        ctx.output.root,
        ctx.rules,
    )
    return recipients.drop("is_new_member")


def append_send_ledger(
    spark: SparkSession, data_dir: str, attempts: int = 2, **options
) -> DataFrame:
    """Select and record the audience `attempts` times to simulate retries, and return the stored ledger."""
    ctx = ShopContext(spark, data_dir, **options)
    store, contacts = ctx.ledger_store, ctx.contacts()
    store.import_log(ctx.send_log)
    for _ in range(attempts):
        prior_ledger = store.before_run(ctx.run_date)
        screening = broadcast.screen_audience(
            ctx.activity, contacts, prior_ledger, ctx.run_date, ctx.rules
        )
        store.record(screening.recipients, ctx.run_date, ctx.rules)
    return store.read()


def same_day_buyer_removals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the recipient list without same-day buyers, and return the removal log."""
    ctx = ShopContext(spark, data_dir, **options)
    return broadcast.remove_same_day_buyers(
        _load_validated_activity(ctx),
        ctx.contacts("shop_orders"),
        ctx.ledger_store.before_run(ctx.run_date, ctx.send_log),
        ctx.run_date,
        ctx.output.root,
        ctx.rules,
    )


def _run_finalize_broadcast(ctx: ShopContext) -> Screening:
    return broadcast.finalize_broadcast(
        _load_validated_activity(ctx),
        ctx.contacts(*_LIVE_INPUTS),
        ctx.ledger_store.before_run(ctx.run_date, ctx.send_log),
        ctx.run_date,
        ctx.output.root,
        ctx.rules,
    )


def finalize_broadcast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write and return the final recipient list, including new members and excluding same-day buyers."""
    return _run_finalize_broadcast(
        ShopContext(spark, data_dir, **options)
    ).recipients.drop("key_events", "sessions", "order_count")


def export_upload_list(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the final list and read back the upload files: country code and phone, in priority order."""
    ctx = ShopContext(spark, data_dir, **options)
    _run_finalize_broadcast(ctx)
    return files.read_upload_list(spark, ctx.output.path(broadcast.UPLOAD_LIST))


def _with_staff_wording(ctx: ShopContext) -> ShopContext:
    """Return the context with Chinese wording, unless its rules already define custom wording."""
    has_custom_wording = ctx.rules.wording != Wording()
    return (
        ctx
        if has_custom_wording
        else replace(ctx, rules=replace(ctx.rules, wording=CHINESE_WORDING))
    )


def export_review_list(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the final list and read back the review files, which use localized headers, labels and messages."""
    ctx = _with_staff_wording(ShopContext(spark, data_dir, **options))
    _run_finalize_broadcast(ctx)
    return files.read_review_list(
        spark, ctx.output.path(broadcast.REVIEW_LIST), ctx.rules.wording
    )


def message_plan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the final recipients by message type and tier, to help prepare templates and offers."""
    return audience.build_message_plan(
        ShopContext(spark, data_dir, **options).screening(*_LIVE_INPUTS).verdicts
    )


def daily_cycle(
    spark: SparkSession, data_dir: str, run_date: date = _FIRST_RAW_EXPORT, **options
) -> DataFrame:
    """Run the full daily pipeline from the raw export files, and return the new ledger entries."""
    ctx = ShopContext(spark, data_dir, run_date, **options)
    return daily.run_day(
        ctx.as_stored("export_lines"),
        ctx.contacts(*_LIVE_INPUTS),
        ctx.as_stored("test_accounts"),
        run_date,
        ctx.ledger_store,
        ctx.output.root,
        ctx.rules,
        ctx.send_log,
    )


def daily_cycle_catch_up(
    spark: SparkSession, data_dir: str, skip: Collection[date] = (), **options
) -> DataFrame:
    """Backfill the first unprocessed day, resume with the rest in a second run, and return all added ledger entries."""
    ctx = ShopContext(spark, data_dir, **options)
    lines = ctx.as_stored("export_lines")
    contacts = ctx.contacts(*_LIVE_INPUTS)
    store = ctx.ledger_store
    for max_days in (1, None):
        daily.catch_up(
            lines,
            contacts,
            store,
            ctx.output.root,
            ctx.rules,
            ctx.send_log,
            max_days,
            skip,
        )
    return store.batches(store.recorded_days())


def daily_run_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the run summary for each unprocessed day, for staff approval. This is a dry run: nothing is sent."""
    ctx = ShopContext(spark, data_dir, **options)
    lines = ctx.checked("export_lines")
    contacts = ctx.contacts(*_LIVE_INPUTS)
    summaries = daily.preview_days(
        lines, contacts, ctx.ledger_store, ctx.output.root, ctx.rules, ctx.send_log
    )
    return summaries.drop("matched_with_phone", "audience_size")


def export_staff_ledger(
    spark: SparkSession,
    data_dir: str,
    run_date: date = _FIRST_RAW_EXPORT,
    staff_log: str | None = None,
    **options,
) -> DataFrame:
    """Send the run date's batch, export the full ledger as localized CSV files, and return the exported records.

    `staff_log` is the path to a previous export, used instead of the input ledger.
    """
    ctx = _with_staff_wording(ShopContext(spark, data_dir, run_date, **options))
    lines = ctx.as_stored("export_lines")
    contacts = ctx.contacts(*_LIVE_INPUTS)
    rules = ctx.rules
    send_log = (
        files.read_staff_log(spark, staff_log, rules.wording)
        if staff_log
        else ctx.send_log
    )
    path = daily.send_and_export_ledger(
        lines, contacts, run_date, ctx.ledger_store, ctx.output.root, rules, send_log
    )
    return files.read_ledger_csv(spark, path, wording=rules.wording).withColumnRenamed(
        "seq", "entry_no"
    )


def approx_suppression_filter(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Publish the suppression Bloom filter, and return the approximate and exact result for each candidate phone."""
    ctx = ShopContext(spark, data_dir, **options)
    screening = ctx.screening()
    suppressed = materialize_as_table(
        screening.suppressed.select("phone", F.lit(True).alias("suppressed"))
    )
    bloom_filter = broadcast.publish_suppression_filter(suppressed, ctx.output.root)
    phones = (
        audience.build_member_candidates(
            screening.visits, screening.customers, ctx.rules
        )
        .select("phone")
        .distinct()
    )
    exact_results = phones.join(suppressed, "phone", "left").fillna(
        {"suppressed": False}
    )
    return phone_filter.probe_bloom_filter(
        exact_results, bloom_filter, "maybe_suppressed"
    )
