"""Campaign effectiveness queries: order attribution and the reports built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import attribution, metrics, orders, trial
from cartwake.plans import reports
from cartwake.plans.merges import MatchStore
from cartwake.queries.shop import ShopContext
from cartwake.runtime import run_concurrently, materialize_as_table


def deduplicated_sends(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return sends deduplicated by phone and batch, dated by each batch's first ledger entry."""
    return ShopContext(spark, data_dir, **options).sends


def attribute_orders(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row per send and attributed order, matching on email and falling back to name."""
    shop = ShopContext(spark, data_dir, **options)
    return attribution.attribute_orders(shop.credited, shop.eligible_orders)


def conversion_details(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return all conversions with the conversion lag and order amount formatted for the report."""
    return attribution.conversion_details(attribute_orders(spark, data_dir, **options))


def last_touch_attribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Attribute each matched order to a single send to avoid double-counting revenue."""
    shop = ShopContext(spark, data_dir, **options)
    return attribution.attribute_last_touch(shop.credited, shop.eligible_orders)


def refresh_attribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist the attribution matches, refresh them with the order updates, and return the changes."""
    shop = ShopContext(spark, data_dir, **options)
    initial_images = orders.build_initial_images(shop.table("shop_orders"))
    newer_images = orders.get_newer_images(initial_images, shop.table("order_updates"))
    sends, changed_images = run_concurrently(
        spark,
        lambda: materialize_as_table(shop.sends),
        lambda: materialize_as_table(newer_images),
    )
    merged_orders = orders.parse_orders(
        orders.upsert_images(initial_images, changed_images)
    )
    eligible_orders = orders.eligible_orders(
        merged_orders, shop.table("test_accounts"), shop.rules
    )
    affected_orders = orders.parse_orders(
        orders.get_before_and_after_images(initial_images, changed_images)
    )
    match_store = MatchStore(spark, shop.output.path("matches"), shop.rules)
    return match_store.catch_up(
        sends, shop.eligible_orders, eligible_orders, affected_orders
    )


def effectiveness_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the six effectiveness report tables and return conversions and revenue per batch and in total."""
    shop = ShopContext(spark, data_dir, **options)
    label = str(shop.run_date)
    tables = reports.write_effectiveness_report(
        shop.ledger, shop.eligible_orders, label, shop.output.root, shop.rules
    )
    return tables["batch_summary"]


def daily_insight_review(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the six daily insight tables and return their ranked findings with recommendations."""
    shop = ShopContext(spark, data_dir, **options)
    label = str(shop.run_date)
    return reports.write_insight_review(
        shop.ledger, shop.eligible_orders, label, shop.output.root, shop.rules
    )["review"]


def recent_effectiveness(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return per-batch and total metrics for the daily review, using only the orders in the daily extract."""
    shop = ShopContext(spark, data_dir, **options)
    recent_orders = orders.recent_orders(
        shop.eligible_orders, shop.run_date, shop.rules.attribution_days
    )
    return metrics.sort_batch_report(
        metrics.batch_summary(
            attribution.attribute_sends(shop.sends, recent_orders, shop.rules)
        )
    )


def campaign_kpis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the campaign KPIs as numeric values and formatted report labels."""
    return metrics.campaign_kpis(ShopContext(spark, data_dir, **options).credited)


def batch_ratings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rate each batch against the conversion benchmarks, and compute revenue per send and average order value."""
    return metrics.batch_ratings(
        metrics.batch_summary(ShopContext(spark, data_dir, **options).credited)
    )


def tier_breakdown(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Conversions, revenue and mean order amount by intent tier."""
    return metrics.tier_breakdown(ShopContext(spark, data_dir, **options).credited)


def value_breakdown(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return conversions, revenue and revenue share by value class."""
    return metrics.value_breakdown(ShopContext(spark, data_dir, **options).credited)


def segment_cvr(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the conversion rate of each tier and value class with the overall rate."""
    return metrics.segment_cvr(ShopContext(spark, data_dir, **options).credited)


def conversion_timing(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the distribution of conversions by days from send to order."""
    shop = ShopContext(spark, data_dir, **options)
    return metrics.conversion_timing(shop.credited, shop.rules)


def recommendation_flags(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Evaluate the five standard flags that recommend adjusting thresholds, timing or message content."""
    return metrics.recommendation_flags(
        ShopContext(spark, data_dir, **options).credited
    )


def attribution_window_sweep(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (0, 1, 2, 3, 5, 7, 10),
    **options,
) -> DataFrame:
    """Return conversions and revenue for each attribution window length."""
    shop = ShopContext(spark, data_dir, **options)
    return metrics.summarize_window_sweep(
        attribution.attribute_sends_per_window(
            shop.sends, shop.eligible_orders, lengths
        ),
        lengths,
    )


def non_converters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the sends to recipients who never converted in any batch."""
    return attribution.non_converters(
        materialize_as_table(ShopContext(spark, data_dir, **options).credited)
    )


def unconverted_sends(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the sends with no attributed orders, even if the recipient converted on another send."""
    return attribution.unconverted_sends(
        ShopContext(spark, data_dir, **options).credited
    )


def non_converter_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize unconverted sends by tier and value class."""
    return metrics.non_converter_profile(
        ShopContext(spark, data_dir, **options).credited
    )


def follow_up_list(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the recipients whose latest send did not convert and who are eligible to be contacted again."""
    shop = ShopContext(spark, data_dir, **options)
    return attribution.build_follow_up_list(
        shop.credited, shop.suppressed, shop.run_date, shop.rules
    )


def order_value_vs_store(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the average recovered order value with the store-wide average, by week."""
    shop = ShopContext(spark, data_dir, **options)
    return metrics.compare_order_value_to_store(shop.credited, shop.eligible_orders)


def top_recovered_customers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top 20 customers by recovered revenue in each value class."""
    shop = ShopContext(spark, data_dir, **options)
    return metrics.get_top_recovered_customers(shop.credited, shop.eligible_orders)


def rolling_cvr_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the rolling 7-day conversion rate and revenue per tier, to smooth out per-batch noise."""
    return metrics.compute_rolling_cvr_trend(
        ShopContext(spark, data_dir, **options).credited
    )


def message_fatigue(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return conversion rates by message number, to show whether repeat reminders convert worse than the first."""
    return metrics.compute_message_fatigue(
        ShopContext(spark, data_dir, **options).credited
    )


def holdout_trial_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write and return the holdout trial's incremental buyers and revenue, with standard errors for the lift."""
    shop = ShopContext(spark, data_dir, **options)
    return shop.output.write("trial_report", trial.trial_report(shop.trial_outcomes))
