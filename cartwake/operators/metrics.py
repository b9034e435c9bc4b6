"""Campaign metrics computed from the attributed sends returned by `attribution.attribute_sends`.

`converted` counts matched orders, so the conversion rate (`cvr`) can exceed 100%. `converted_recipients` counts sends.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, TIER_A, TIER_C, Rules
from cartwake.functions import (
    exact_ratio,
    money_label,
    money_total,
    non_blank,
    percent,
    percent_label,
    percent_or_null,
    ratio,
    total,
    week_start,
)
from cartwake.operators.attribution import (
    explode_attributed_days,
    attribute_last_touch,
    order_count_sql,
)
from cartwake.operators.joins import lookup_join
from cartwake.operators.ledger import IS_DATED
from cartwake.operators.ranking import with_global_row_number, top_n_per_key
from cartwake.operators.tabulate import pad_empty_groups, with_totals
from cartwake.runtime import materialize_as_table

# Recovery campaign benchmarks: conversion rates in percent, and Tier A's target lift over the overall rate.
GOOD_CVR = 5
EXCELLENT_CVR = 10
TIER_A_TARGET_LIFT = 1.5


class Signal(NamedTuple):
    """An alert rule that fires when sum(`part`) / sum(`whole`) over all sends, in percent, crosses a threshold."""

    name: str
    part: str
    whole: str
    comparison: str
    threshold: int
    advice: str


def _cvr_signal(
    name: str, segment_filter: str, comparison: str, threshold: int, advice: str
) -> Signal:
    return Signal(
        name,
        f"if({segment_filter}, converted, 0)",
        f"if({segment_filter}, 1, 0)",
        comparison,
        threshold,
        advice,
    )


def _timing_signal(name: str, min_lag: int, max_lag: int, advice: str) -> Signal:
    days_sql = f"filter(order_days, day -> datediff(day.order_date, batch_date) BETWEEN {min_lag} AND {max_lag})"
    return Signal(name, order_count_sql(days_sql), "converted", ">", 50, advice)


STANDARD_SIGNALS = (
    _cvr_signal(
        "tier_a_high", f"tier = '{TIER_A}'", ">", EXCELLENT_CVR, "lower_tier_a"
    ),
    _cvr_signal("tier_c_near_zero", f"tier = '{TIER_C}'", "<", 1, "raise_tier_c"),
    _timing_signal("same_day_dominant", 0, 0, "send_earlier"),
    _timing_signal("late_days_dominant", 2, 3, "follow_up"),
    _cvr_signal(
        "top_values_convert",
        "customer_value IN ('vip', 'key')",
        ">",
        EXCELLENT_CVR,
        "vip_offers",
    ),
)


def _outcome_aggregates() -> list[Column]:
    return [
        F.expr("count(seq) AS sent"),
        total("converted").alias("converted"),
        F.expr("count(match_method) AS converted_recipients"),
        money_total("revenue").alias("revenue"),
    ]


def aggregate_outcomes(
    credited: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `sent`, `converted`, `converted_recipients`, `revenue`, `cvr` and any extra aggregates by `keys`."""
    return (
        credited.groupBy(*keys)
        .agg(*_outcome_aggregates(), *extra_aggs)
        .withColumn("cvr", percent("converted", "sent"))
    )


def batch_summary(credited: DataFrame) -> DataFrame:
    """Aggregate outcomes per batch, plus a grand total row (`is_total`) that is present even for empty input."""
    stacked = credited.selectExpr(
        "seq",
        "match_method",
        "converted",
        "revenue",
        "stack(2, false, batch, batch_date, true, NULL, NULL) AS (is_total, batch, send_date)",
    )
    return aggregate_outcomes(
        pad_empty_groups(stacked, is_total=[True]),
        ["is_total", "batch", "send_date"],
        F.expr("min(seq) first_seq"),
    )


def sort_batch_report(summary: DataFrame) -> DataFrame:
    """Sort and number the batch summary by first appearance in the ledger, with the total row last."""
    return with_global_row_number(
        summary, ["is_total", "first_seq"], "report_order"
    ).select(
        "report_order",
        "is_total",
        "batch",
        "send_date",
        "sent",
        "converted",
        "converted_recipients",
        "cvr",
        "revenue",
    )


def batch_ratings(summary: DataFrame) -> DataFrame:
    """Rate the batch summary against the benchmarks, and add revenue per send and average order value."""
    rating_sql = f"""CASE WHEN 100 * converted > {EXCELLENT_CVR} * sent THEN 'excellent'
                      WHEN 100 * converted >= {GOOD_CVR} * sent AND sent > 0 THEN 'good'
                      ELSE 'review' END AS rating"""
    return summary.select(
        "is_total",
        "batch",
        "sent",
        "converted",
        "cvr",
        F.expr(rating_sql),
        ratio("revenue", "sent").alias("revenue_per_send"),
        ratio("revenue", "converted").alias("average_order_value"),
    )


def campaign_kpis(credited: DataFrame) -> DataFrame:
    """Return a single row of campaign KPIs, as numeric values and formatted labels."""
    return aggregate_outcomes(credited, []).select(
        "sent",
        "converted",
        "cvr",
        "revenue",
        ratio("revenue", "converted").alias("revenue_per_conversion"),
        percent_label(
            F.coalesce(exact_ratio(F.col("converted") * 100, "sent"), F.lit(0))
        ).alias("cvr_label"),
        money_label("revenue").alias("revenue_label"),
        money_label(exact_ratio("revenue", "converted")).alias("per_conversion_label"),
    )


def _summarize_by_segment(credited: DataFrame, segment_col: str) -> DataFrame:
    """Aggregate outcomes for the segments that converted. `conversions` excludes recipients with a null name."""
    named_conversions = total(F.expr("if(full_name IS NULL, 0, converted)")).alias(
        "conversions"
    )
    return aggregate_outcomes(
        credited.filter(f"{segment_col} IS NOT NULL"), [segment_col], named_conversions
    ).filter("converted > 0")


def tier_breakdown(credited: DataFrame) -> DataFrame:
    """Return conversions, revenue and mean order amount per intent tier."""
    mean_amount = ratio("revenue", "converted").alias("mean_order_amount")
    return _summarize_by_segment(credited, "tier").select(
        "tier", "conversions", "revenue", mean_amount
    )


def value_breakdown(credited: DataFrame) -> DataFrame:
    """Return conversions, revenue and revenue share per value class."""
    class_totals = _summarize_by_segment(credited, "customer_value").select(
        "customer_value", "conversions", "revenue"
    )
    return (
        with_totals(class_totals, all_revenue=F.sum("revenue"))
        .withColumn("revenue_share", percent_or_null("revenue", "all_revenue"))
        .drop("all_revenue")
    )


def segment_cvr(credited: DataFrame) -> DataFrame:
    """Return the conversion rate and lift per tier and per value class, and whether Tier A meets its target lift."""
    stacked = credited.selectExpr(
        "*",
        "stack(2, 'tier', tier, 'customer_value', customer_value) AS (segment_by, segment)",
    )
    segments = aggregate_outcomes(stacked, ["segment_by", "segment"]).drop(
        "converted_recipients", "revenue"
    )
    format_total_sql = "sum({}) FILTER (WHERE segment_by = 'tier')".format
    overall_aggs = {
        "all_sent": F.expr(format_total_sql("sent")),
        "all_converted": F.expr(format_total_sql("converted")),
    }
    meets_target_sql = (
        f"{TIER_A_TARGET_LIFT} * all_converted * sent < 1.0 * converted * all_sent"
    )
    return (
        with_totals(segments, **overall_aggs)
        .filter("segment IS NOT NULL")
        .selectExpr(
            *segments.columns,
            "try_divide(double(converted) * all_sent, double(all_converted) * sent) AS lift",
            f"if(segment_by = 'tier' AND segment = '{TIER_A}', {meets_target_sql}, NULL) AS meets_target",
        )
    )


def conversion_timing(credited: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return conversions, revenue and conversion share for each lag in the attribution window, including empty lags."""
    lags = range(rules.attribution_days + 1)
    lag_structs = [f"""struct({lag} AS days_to_convert,
                   nvl(sum(if(lag = {lag}, orders, 0)), 0) AS conversions,
                   CAST(nvl(sum(if(lag = {lag}, takings, 0)), 0) AS DECIMAL(28,2)) AS revenue,
                   sum(if(lag <= {lag}, orders, 0)) AS so_far,
                   sum(orders) AS overall)""" for lag in lags]
    return (
        explode_attributed_days(credited)
        .withColumn("lag", F.datediff("order_date", "batch_date"))
        .selectExpr(f"inline(array({', '.join(lag_structs)}))")
        .withColumns(
            {
                "conversion_share": percent("conversions", "overall"),
                "cumulative_share": percent("so_far", "overall"),
            }
        )
        .drop("so_far", "overall")
    )


def recommendation_flags(
    credited: DataFrame, signals: Sequence[Signal] = STANDARD_SIGNALS
) -> DataFrame:
    """Return one row per signal with the observed percentage and whether it fired.

    A fired signal recommends a change to the tier thresholds, send timing or message content.
    """
    signal_structs = [
        f"""struct('{name}' AS flag,
                   try_divide(100D * sum({numerator}), sum({denominator})) AS observed,
                   {threshold} AS threshold,
                   nvl(100 * sum({numerator}) {comparison} {threshold} * sum({denominator}), false) AS raised)"""
        for name, numerator, denominator, comparison, threshold, _ in signals
    ]
    return credited.selectExpr(f"inline(array({', '.join(signal_structs)}))")


def summarize_window_sweep(
    credited_per_window: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Return campaign totals for each attribution window length."""
    name_matches = total(F.expr("if(match_method = 'name', converted, 0)")).alias(
        "name_matches"
    )
    return aggregate_outcomes(
        pad_empty_groups(credited_per_window, window_days=window_lengths),
        ["window_days"],
        name_matches,
    ).select(
        "window_days",
        "sent",
        "converted",
        "name_matches",
        "converted_recipients",
        "cvr",
        "revenue",
    )


def non_converter_profile(credited: DataFrame) -> DataFrame:
    """Count all sends, unconverted sends and sends to recipients who never converted, per tier and value class."""
    sends = materialize_as_table(
        credited.select("tier", "customer_value", "email_key", "match_method")
    )
    converters = (
        sends.filter("match_method IS NOT NULL")
        .selectExpr("email_key", "true AS ever_converted")
        .distinct()
    )
    return (
        lookup_join(sends, converters, ["email_key"])
        .groupBy("tier", "customer_value")
        .agg(
            F.expr("count(*) AS sent"),
            F.expr("count_if(match_method IS NULL) AS unconverted_sends"),
            F.expr("count_if(ever_converted IS NULL) AS non_converter_sends"),
        )
        .withColumn("non_converter_share", percent("non_converter_sends", "sent"))
    )


def compare_order_value_to_store(credited: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare recovered orders with all eligible orders per week. An order matched by several sends counts once."""
    recovered = attribute_last_touch(credited, orders).selectExpr(
        "order_date", "order_amount AS recovered"
    )
    return (
        orders.unionByName(recovered, allowMissingColumns=True)
        .groupBy(week_start("order_date").alias("week_start"))
        .agg(
            F.count("amount").alias("store_orders"),
            money_total("amount").alias("store_revenue"),
            ratio(F.sum("amount"), F.count("amount")).alias("store_average"),
            F.count("recovered").alias("recovered_orders"),
            money_total("recovered").alias("recovered_revenue"),
            ratio(F.sum("recovered"), F.count("recovered")).alias("recovered_average"),
        )
        .withColumn(
            "recovered_share", percent_or_null("recovered_revenue", "store_revenue")
        )
    )


def _compute_double_count_corrections(
    matches: DataFrame, orders: DataFrame, customer_day_keys: list[str]
) -> DataFrame:
    """Return negated totals for the orders matched to the same customer and day by both email and name.

    Each email match is joined through its smaller side: either the customer's names or the email's buyers.
    This avoids join fan-out on shared emails and shared customer ids.
    """
    buyer_keys = ["email_key", "name_key", "order_date"]
    buyers = orders.groupBy(*buyer_keys).agg(
        F.expr("-count(*) AS orders"), F.expr("-sum(amount) AS takings")
    )
    name_matches = matches.filter("name_key IS NOT NULL").select(
        *customer_day_keys, "name_key"
    )
    email_matches = lookup_join(
        matches.filter("email_key IS NOT NULL"),
        name_matches.groupBy(*customer_day_keys).count(),
        customer_day_keys,
        "inner",
    )
    email_matches = email_matches.selectExpr(
        *customer_day_keys, "email_key", "count <= orders AS few_names"
    )
    via_names = (
        email_matches.filter("few_names")
        .join(name_matches, customer_day_keys)
        .join(buyers, buyer_keys)
    )
    via_buyers = email_matches.filter("NOT few_names").join(
        buyers, ["email_key", "order_date"]
    )
    return via_names.unionByName(
        via_buyers.join(name_matches, [*customer_day_keys, "name_key"], "left_semi")
    )


def aggregate_recovered_per_customer(
    credited: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate distinct recovered orders and their revenue per value class and customer id.

    Daily totals are summed per customer and match key. An order is counted at most twice, once by email and once by
    name, and those few duplicates are then subtracted. This avoids joining customers who share an email to all of
    that email's orders.
    """
    customer_keys = ["customer_id", "customer_value"]
    customer_day_keys = [*customer_keys, "order_date"]
    match_key_exprs = (
        f"if(match_method = '{method}', {method}_key, NULL) AS {method}_key"
        for method in ("email", "name")
    )
    attributed_days = explode_attributed_days(credited).filter(
        "customer_id IS NOT NULL AND customer_value IS NOT NULL"
    )
    matches = materialize_as_table(
        attributed_days.selectExpr(
            *customer_day_keys, *match_key_exprs, "orders", "takings"
        ).distinct()
    )
    return (
        matches.unionByName(
            _compute_double_count_corrections(matches, orders, customer_day_keys),
            allowMissingColumns=True,
        )
        .groupBy(*customer_keys)
        .agg(
            total("orders").alias("recovered_orders"),
            money_total("takings").alias("revenue"),
        )
    )


def get_top_recovered_customers(
    credited: DataFrame, orders: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` customers by recovered revenue in each value class."""
    ranked = top_n_per_key(
        aggregate_recovered_per_customer(credited, orders),
        ["customer_value"],
        [F.desc("revenue"), "customer_id"],
        top_n,
        "revenue_rank",
    )
    return ranked.select(
        "customer_value", "revenue_rank", "customer_id", "recovered_orders", "revenue"
    )


def compute_rolling_cvr_trend(credited: DataFrame) -> DataFrame:
    """Compute daily outcomes per send date and tier, with rolling totals over the trailing seven calendar days."""
    daily = aggregate_outcomes(
        credited.filter(f"{IS_DATED} AND tier IS NOT NULL"), ["batch_date", "tier"]
    )
    window_7d = (
        Window.partitionBy("tier")
        .orderBy(F.unix_date("batch_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "batch_date",
        "tier",
        "sent",
        "converted",
        F.sum("sent").over(window_7d).alias("sent_7d"),
        F.sum("converted").over(window_7d).alias("converted_7d"),
        F.sum("revenue").over(window_7d).cast("decimal(28,2)").alias("revenue_7d"),
    ).withColumn("cvr_7d", percent("converted_7d", "sent_7d"))


def compute_message_fatigue(credited: DataFrame) -> DataFrame:
    """Aggregate outcomes by each phone's message sequence number and by whether an earlier message converted.

    Sends are already deduplicated by phone and batch, so the number of batches bounds each window partition.
    """
    phone_window = Window.partitionBy("phone").orderBy("batch_date", "seq")
    preceding_window = phone_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        credited.withColumn("phone", non_blank("phone"))
        .filter(f"{IS_DATED} AND phone IS NOT NULL")
        .withColumns(
            {
                "message_no": F.row_number().over(phone_window).cast("bigint"),
                "converted_before": F.count("match_method").over(preceding_window) > 0,
            }
        )
    )
    return aggregate_outcomes(numbered, ["message_no", "converted_before"]).select(
        "message_no",
        "converted_before",
        "sent",
        "converted_recipients",
        percent("converted_recipients", "sent").alias("recipient_rate"),
        "revenue",
    )
