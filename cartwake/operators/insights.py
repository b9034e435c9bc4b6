"""Combine the morning review's findings into one ranked list with recommendations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.operators.metrics import STANDARD_SIGNALS

_ADVICE_CASES_SQL = " ".join(
    f"WHEN '{signal.name}' THEN '{signal.advice}'" for signal in STANDARD_SIGNALS
)
_NULL_STRING_SQL = "string(NULL)"

# Maps each review table to its SQL expressions for topic, segment, sub-segment, percentage and advice.
_FINDINGS = {
    "batch_ratings": (
        "if(is_total, 'overall', 'batch')",
        "batch",
        _NULL_STRING_SQL,
        "cvr",
        "rating",
    ),
    "segment_cvr": ("segment_by", "segment", _NULL_STRING_SQL, "cvr", _NULL_STRING_SQL),
    "conversion_timing": (
        "'timing'",
        "string(days_to_convert)",
        _NULL_STRING_SQL,
        "conversion_share",
        _NULL_STRING_SQL,
    ),
    "value_breakdown": (
        "'revenue'",
        "customer_value",
        _NULL_STRING_SQL,
        "revenue_share",
        _NULL_STRING_SQL,
    ),
    "non_converter_profile": (
        "'non_converters'",
        "tier",
        "customer_value",
        "non_converter_share",
        _NULL_STRING_SQL,
    ),
    "recommendation_flags": (
        "'signal'",
        "flag",
        _NULL_STRING_SQL,
        "observed",
        f"if(raised, CASE flag {_ADVICE_CASES_SQL} END, NULL)",
    ),
}


def rank_review_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the review tables and rank the rows within each topic by descending percentage. Ties share a rank."""
    findings = reduce(
        DataFrame.union,
        (tables[name].selectExpr(*exprs) for name, exprs in _FINDINGS.items()),
    )
    rank = F.rank().over(Window.partitionBy("topic").orderBy(F.desc("percentage")))
    topic_rank = (
        F.when(F.col("percentage").isNotNull(), rank).cast("long").alias("topic_rank")
    )
    finding_columns = ["topic", "segment", "sub_segment", "percentage"]
    return findings.toDF(*finding_columns, "advice").select(
        *finding_columns, topic_rank, "advice"
    )
