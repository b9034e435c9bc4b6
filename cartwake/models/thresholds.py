"""Learn the tier event thresholds that best separate buyers from non-buyers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from cartwake.config import DEFAULT_RULES, TIER_A, TIER_B, Rules
from cartwake.operators.targeting import (
    build_engagement_histogram,
    sweep_thresholds_from_histogram,
)
from cartwake.runtime import materialize
from cartwake.sources.settings import write_rules


class _TierStats(NamedTuple):
    candidates: int
    buyers: int

    @classmethod
    def of(cls, buckets: Sequence[Row]) -> _TierStats:
        return cls(
            sum(bucket.candidates for bucket in buckets),
            sum(bucket.buyers for bucket in buckets),
        )

    def without(self, subset: _TierStats) -> _TierStats:
        return _TierStats(
            self.candidates - subset.candidates, self.buyers - subset.buyers
        )

    def squared_error(self) -> Fraction:
        return Fraction(
            self.buyers * (self.candidates - self.buyers), self.candidates or 1
        )


def find_best_thresholds(
    buckets: Sequence[Row], min_events: int, max_events: int
) -> tuple[int, int]:
    """Return the (a, b) with min_events < b < a <= max_events that minimises the squared error of tier order rates.

    `buckets` are the rows of `build_engagement_histogram`. Errors are exact fractions, so rounding cannot affect ties.
    Ties are broken by the smallest b, then the smallest a.
    """
    thresholds = range(min_events + 1, max_events + 1)
    total_stats = _TierStats.of(buckets)
    engaged_stats = {
        threshold: _TierStats.of(
            [bucket for bucket in buckets if bucket.event_count >= threshold]
        )
        for threshold in thresholds
    }
    key_event_buckets = [bucket for bucket in buckets if bucket.key_events]
    tier_a_stats = {
        threshold: _TierStats.of(
            [bucket for bucket in key_event_buckets if bucket.event_count >= threshold]
        )
        for threshold in thresholds
    }

    def total_squared_error(a: int, b: int) -> Fraction:
        tiers = (
            tier_a_stats[a],
            engaged_stats[b].without(tier_a_stats[a]),
            total_stats.without(engaged_stats[b]),
        )
        return sum(tier.squared_error() for tier in tiers)

    _, b, a = min(
        (total_squared_error(a, b), b, a)
        for a in thresholds
        for b in range(min_events + 1, a)
    )
    return a, b


def learn_tier_thresholds(
    outcomes: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_events: int = 200,
) -> DataFrame:
    """Write the best Tier A and Tier B thresholds to `learned_rules` and return stats for the three resulting tiers.

    Spark aggregates the candidates into at most two buckets per event count. The driver searches them exhaustively.
    """
    histogram = materialize(build_engagement_histogram(outcomes, max_events))
    a, b = find_best_thresholds(histogram.collect(), rules.tier_c_events, max_events)
    write_rules(
        outcomes.sparkSession,
        replace(rules, tier_a_events=a, tier_b_events=b),
        output_dir,
        "learned_rules",
    )
    min_events_sql = f"CASE tier WHEN '{TIER_A}' THEN a_min WHEN '{TIER_B}' THEN b_min ELSE c_min END AS min_events"
    tiers = sweep_thresholds_from_histogram(histogram, [a], [b], [rules.tier_c_events])
    return tiers.selectExpr(
        "tier", min_events_sql, "candidates", "buyers", "order_rate"
    )
