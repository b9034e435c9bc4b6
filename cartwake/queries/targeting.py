"""Backfill and backtesting queries that evaluate alternative tier thresholds and cooldowns on historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import activity, backfill, sketches, targeting
from cartwake.operators.versions import collect_distinct_dates
from cartwake.queries.shop import ShopContext


def backfill_candidates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backfill and write the reachable candidates for each export date, using the snapshot in effect on that date."""
    shop = ShopContext(spark, data_dir, **options)
    return shop.output.write_by_date("candidates", shop.candidates, "export_date")


def candidate_outcomes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return whether each historical candidate was messaged and whether they ordered."""
    shop = ShopContext(spark, data_dir, **options)
    return targeting.candidate_outcomes(
        shop.candidates, shop.ledger, shop.eligible_orders, shop.rules
    )


def messaged_vs_unmessaged(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the order rate of messaged candidates with that of similar candidates not messaged that day."""
    return targeting.compare_messaged_vs_unmessaged(
        candidate_outcomes(spark, data_dir, **options)
    )


def tier_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    a_mins: Sequence[int] = (25, 30, 35, 40, 50),
    b_mins: Sequence[int] = (15, 20),
    c_mins: Sequence[int] = (5, 8, 10),
    **options,
) -> DataFrame:
    """Compute tier sizes and order rates for each combination of event-count thresholds."""
    return targeting.sweep_tier_thresholds(
        ShopContext(spark, data_dir, **options).candidate_orders, a_mins, b_mins, c_mins
    )


def tier_transitions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count member transitions between tiers, purchase and absence from each export to the next non-overlapping one."""
    shop = ShopContext(spark, data_dir, **options)
    export_dates = collect_distinct_dates(shop.table("visitor_activity"), "export_date")
    return targeting.compute_tier_transitions(shop.activity, export_dates, shop.rules)


def _build_phone_timelines(shop: ShopContext) -> DataFrame:
    return backfill.build_phone_timelines(
        shop.candidates, shop.table("opt_out_lists"), shop.rules
    )


def ledger_backfill(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write and return the ledger that strictly enforcing the cooldown and opt-out rules would have produced."""
    shop = ShopContext(spark, data_dir, **options)
    sends = backfill.decisions_to_ledger_entries(
        backfill.apply_cooldown(
            _build_phone_timelines(shop), [shop.rules.cooldown_days]
        )
    )
    return shop.output.write_by_date("rebuilt_ledger", sends, "send_date")


def cooldown_length_sweep(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (3, 5, 7, 10, 14, 21),
    **options,
) -> DataFrame:
    """Count the messages that would have been sent under each cooldown length."""
    return backfill.cooldown_length_sweep(
        _build_phone_timelines(ShopContext(spark, data_dir, **options)), lengths
    )


def approx_member_reach(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write a compact sketch per export date and tier, then use the sketches to estimate weekly distinct members."""
    shop = ShopContext(spark, data_dir, **options)
    return sketches.estimate_weekly_reach(
        shop.output.write(
            "reach_sketches", sketches.build_daily_reach_sketches(shop.tiered)
        )
    )


def approx_engagement_quantiles(
    spark: SparkSession,
    data_dir: str,
    percent_points: Sequence[int] = (25, 50, 75, 90, 99),
    **options,
) -> DataFrame:
    """Estimate daily event-count percentiles for non-purchasers, for comparison with the tier thresholds."""
    non_purchasers = activity.non_purchasers(
        ShopContext(spark, data_dir, **options).activity
    )
    return sketches.estimate_engagement_quantiles(non_purchasers, percent_points)


def approx_heavy_accounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find heavy hitters: shared or automated accounts with at least 1% of an export's rows."""
    return sketches.find_heavy_hitters(ShopContext(spark, data_dir, **options).activity)
