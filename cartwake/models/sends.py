"""Predict conversion and revenue per send, using only features available on the morning of the send date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, TIER_A, TIER_B, Rules
from cartwake.functions import parse_money
from cartwake.models import regression
from cartwake.models.regression import PROFILE_FEATURES, log_scale_sql
from cartwake.operators.attribution import DailyOrderIndex, order_count_sql
from cartwake.operators.ledger import IS_DATED
from cartwake.runtime import run_concurrently, materialize
from cartwake.sources.sinks import OutputFolder

# Unlike a lifetime count, a fixed lookback window is comparable between early and late sends.
_HISTORY_DAYS = 28

# Shared accounts order more than any individual. Their sends always convert, and revenue scales with the excess orders.
_EXCESS_ORDERS_SQL = "greatest(recent_orders - 5, 0)"

_CONVERSION_FEATURES = (
    *PROFILE_FEATURES,
    log_scale_sql("spend / 1000", 10_000),
    "email_key IS NOT NULL",
    log_scale_sql("recent_orders", 1000),
    log_scale_sql(_EXCESS_ORDERS_SQL, 1000),
)
_AMOUNT_FEATURES = (
    log_scale_sql("spend / 1000", 10_000),
    log_scale_sql("spend / 100000", 100),
    _EXCESS_ORDERS_SQL,
)


def build_send_features(attributed_sends: DataFrame, orders: DataFrame) -> DataFrame:
    """Return dated sends with their outcome labels, ledger attributes and order count over the lookback window."""
    dated_sends = attributed_sends.filter(IS_DATED).withColumn(
        "spend", parse_money("total_spend_raw")
    )
    order_index = DailyOrderIndex(orders, "email_key", (-_HISTORY_DAYS, -1))
    return order_index.attach(
        dated_sends, "email_key", "batch_date", "history"
    ).selectExpr(
        "seq",
        "batch_date",
        "tier",
        "customer_value",
        "event_count",
        "spend",
        "email_key",
        f"{order_count_sql('history')} AS recent_orders",
        "match_method IS NOT NULL AS converted",
        "revenue AS actual_revenue",
    )


def _split_train_test(
    sends: DataFrame, test_start: date, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    sends = materialize(sends)
    batch_date = F.col("batch_date")
    train_end = regression.get_last_training_day(test_start, rules)
    return sends.filter(batch_date <= F.lit(train_end)), sends.filter(
        batch_date >= F.lit(test_start)
    )


def conversion_propensity(
    sends: DataFrame, test_start: date, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the conversion `probability` of sends from `test_start` on, using logistic regression on earlier sends.

    `sends` is the output of `build_send_features`. Saves the model and writes its metrics alongside a tier baseline.
    """
    output = OutputFolder(sends.sparkSession, output_dir)
    train_df, test_df = _split_train_test(sends, test_start, rules)
    model = regression.fit_logistic_regression(
        train_df, _CONVERSION_FEATURES, "converted", output.claim("propensity_model")
    )
    scored = regression.predict(model, test_df, _CONVERSION_FEATURES, "probability")

    rankings = {
        "model": "probability",
        "tier": f"CASE tier WHEN '{TIER_A}' THEN 3 WHEN '{TIER_B}' THEN 2 ELSE 1 END",
    }
    output.write(
        "propensity_quality", regression.evaluate_ranking(scored, "converted", rankings)
    )
    return scored.select("seq", "batch_date", "converted", "probability")


def expected_revenue(
    sends: DataFrame, test_start: date, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the `expected_revenue` of sends from `test_start` on, training on earlier sends.

    Most sends have zero revenue, so this is a two-part model: conversion probability times amount given conversion.
    Saves both models and writes the metrics of their product alongside an event count baseline.
    """
    output = OutputFolder(sends.sparkSession, output_dir)
    train_df, test_df = _split_train_test(sends, test_start, rules)
    # Revenue summed over more orders has higher variance, so down-weight those rows.
    weight_sql = "1 / (1 + recent_orders)"
    conversion_model, amount_model = run_concurrently(
        output.spark,
        lambda: regression.fit_logistic_regression(
            train_df,
            _CONVERSION_FEATURES,
            "converted",
            output.claim("revenue_chance_model"),
        ),
        lambda: regression.fit_linear_regression(
            train_df.filter("converted"),
            _AMOUNT_FEATURES,
            "actual_revenue",
            weight_sql,
            output.claim("revenue_amount_model"),
        ),
    )
    scored = regression.predict(
        conversion_model, test_df, _CONVERSION_FEATURES, "chance"
    )
    scored = regression.predict(amount_model, scored, _AMOUNT_FEATURES, "amount")
    scored = scored.withColumn(
        "expected_revenue", F.expr("chance * greatest(amount, 0)")
    )

    rankings = {"model": "expected_revenue", "event_count": "event_count"}
    output.write(
        "revenue_quality",
        regression.evaluate_ranking(scored, "actual_revenue", rankings),
    )
    return scored.select("seq", "batch_date", "actual_revenue", "expected_revenue")
