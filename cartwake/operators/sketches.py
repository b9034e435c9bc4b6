"""Bounded-size summaries of the activity archive: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions import week_start
from cartwake.operators.joins import broadcast_if_small

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
_HLL_LOG_REGISTERS = 14
# Keeps the rank error of a quantile near 0.07 percent.
_KLL_K = 4096
_ACCOUNT_BUCKETS = 2048


def build_daily_reach_sketches(tiered_activity: DataFrame) -> DataFrame:
    """Build a row count and a HyperLogLog `sketch` of member ids per export date and tier."""
    return tiered_activity.groupBy("export_date", "tier").agg(
        F.expr("count(*) AS tiered_rows"),
        F.hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("sketch"),
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per week and tier, plus an 'All' rollup. Merging deduplicates across exports."""
    return (
        sketches.withColumn("tier", F.expr("explode(array(tier, 'All'))"))
        .groupBy(week_start("export_date").alias("week_start"), "tier")
        .agg(
            F.expr("sum(tiered_rows) AS tiered_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS members"),
        )
    )


def estimate_engagement_quantiles(
    activity: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate event count percentiles per export date with a KLL sketch. Values are observed, never interpolated."""
    quantile_structs = [
        f"struct({percentile} AS percent_point, kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) AS event_count)"
        for percentile in percentiles
    ]
    return (
        activity.groupBy("export_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.kll_sketch_agg_bigint("event_count", _KLL_K).alias("sketch"),
        )
        .selectExpr(
            "export_date", "row_count", f"inline(array({', '.join(quantile_structs)}))"
        )
        .select("export_date", "percent_point", "row_count", "event_count")
    )


def find_heavy_hitters(activity: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the members that account for at least `min_percent` of an export date's rows.

    The first pass counts rows per hash bucket of the id. A heavy hitter's bucket must also meet the threshold, and a
    day has at most 100 / `min_percent` such buckets. The second pass counts only the ids in those buckets, which
    avoids shuffling the long tail of low-volume accounts and gives exact counts.
    """
    bucket_keys = ["export_date", "bucket"]
    bucketed = activity.selectExpr(
        "export_date",
        "user_id",
        f"pmod(xxhash64(user_id), {_ACCOUNT_BUCKETS}) AS bucket",
    )
    heavy_buckets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumn("day_rows", F.sum("count").over(Window.partitionBy("export_date")))
        .filter(f"100 * count >= {min_percent} * day_rows")
        .drop("count")
    )
    return (
        bucketed.join(broadcast_if_small(heavy_buckets), bucket_keys)
        .groupBy("export_date", "user_id", "day_rows")
        .agg(F.expr("count(*) AS estimated_rows"))
        .filter(f"100 * estimated_rows >= {min_percent} * day_rows")
    )
