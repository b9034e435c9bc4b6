"""Analyze a randomized holdout trial, in which some selected members were not messaged.

Attribution credits a message with every subsequent order, including those that would have been placed anyway. The
difference between the treatment and holdout groups measures the incremental effect of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators.tabulate import pad_empty_groups
from cartwake.operators.targeting import with_window_orders

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96

_OUTCOME_EXPRS = {"order": "double(ordered)", "revenue": "double(window_revenue)"}


def trial_outcomes(
    candidates: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the treatment and holdout rows with metrics for orders matched by email in the attribution window."""
    assigned = candidates.filter("held_out IS NOT NULL").withColumn(
        "export_date", F.col("trial_date")
    )
    return with_window_orders(assigned, orders, rules).drop("export_date")


def _mean_difference_exprs(name: str, outcome_expr: str) -> list[str]:
    """Build SQL aggregates for the difference between the treatment and holdout means and its standard error."""
    group_filters = ("FILTER (WHERE NOT held_out)", "FILTER (WHERE held_out)")
    lift = " - ".join(f"avg({outcome_expr}) {clause}" for clause in group_filters)
    variance = " + ".join(
        f"try_divide(var_samp({outcome_expr}) {clause}, count(*) {clause})"
        for clause in group_filters
    )
    return [
        f"if({variance} IS NULL, NULL, {lift}) AS {name}_lift",
        f"sqrt({variance}) AS {name}_error",
    ]


def trial_report(outcomes: DataFrame) -> DataFrame:
    """Report order and revenue lift, standard errors and a `verdict` per tier, per value class and overall ('all').

    Estimates are null for segments with fewer than two rows in either group. The verdict is 'helps' or 'harms' only if
    the confidence interval of the order lift excludes zero.
    """
    segments_expr = "stack(3, 'tier', tier, 'customer_value', customer_value, 'all', 'all') AS (segment_by, segment)"
    lift_exprs = (
        agg_expr
        for name, outcome_expr in _OUTCOME_EXPRS.items()
        for agg_expr in _mean_difference_exprs(name, outcome_expr)
    )
    verdict_expr = f"""CASE WHEN order_lift > {CONFIDENCE_Z}D * order_error THEN 'helps'
                       WHEN order_lift < -{CONFIDENCE_Z}D * order_error THEN 'harms'
                       ELSE 'unclear' END AS verdict"""
    segmented = outcomes.selectExpr(
        "held_out", "ordered", "window_revenue", segments_expr
    ).filter("segment IS NOT NULL")
    return (
        pad_empty_groups(segmented, segment_by=["all"], segment=["all"])
        .groupBy("segment_by", "segment")
        .agg(
            *map(
                F.expr,
                (
                    "count_if(NOT held_out) messaged_rows",
                    "count_if(held_out) held_out_rows",
                    *lift_exprs,
                ),
            )
        )
        .selectExpr(
            "*",
            "order_lift * messaged_rows AS extra_buyers",
            "revenue_lift * messaged_rows AS extra_revenue",
            verdict_expr,
        )
    )
