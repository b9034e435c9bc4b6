"""Audience selection for one run date, from cleaned activity to the recipient list. Writes no output."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators import audience
from cartwake.operators.activity import select_best_visits, classify_intent
from cartwake.operators.customers import is_stale
from cartwake.runtime import materialize_as_table
from cartwake.schemas import RUN_SUMMARY_SCHEMA


@dataclass
class Screening:
    """The stages of a daily audience selection, each built lazily on first access.

    `activity` holds the cleaned rows for the run date, `customers` the snapshot for `snapshot_date` and `suppressed`
    the result of `audience.get_suppressed_phones`. Pass `profiles` to include new members, and typed `orders` to
    exclude same-day buyers. Set `shared` when a job uses several results, so that common stages are computed once.
    """

    activity: DataFrame
    customers: DataFrame
    suppressed: DataFrame
    run_date: date
    rules: Rules = DEFAULT_RULES
    profiles: DataFrame | None = None
    orders: DataFrame | None = None
    shared: bool = False
    snapshot_date: date | None = None

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize_as_table(df) if self.shared else df

    @cached_property
    def visits(self) -> DataFrame:
        """The highest-priority tiered activity row for each member."""
        return self._keep(
            select_best_visits(classify_intent(self.activity, self.rules))
        )

    @cached_property
    def unmatched(self) -> DataFrame:
        """Tiered members missing from the customer snapshot."""
        return audience.unmatched_ids(self.visits, self.customers)

    @cached_property
    def new_members(self) -> DataFrame:
        """Unmatched members joined to their profiles. Without `profiles`, `admitted` is false for every row."""
        if self.profiles is None:
            return self.unmatched.withColumn("admitted", F.lit(False))
        return self._keep(audience.look_up_new_members(self.unmatched, self.profiles))

    @cached_property
    def verdicts(self) -> DataFrame:
        """Candidates deduplicated by phone, each with a `decision`: 'cooldown', 'opt_out', 'same_day' or 'send'."""
        candidates = audience.build_member_candidates(
            self.visits, self.customers, self.rules
        )
        if self.profiles is not None:
            candidates = candidates.unionByName(
                audience.build_new_member_candidates(self.new_members),
                allowMissingColumns=True,
            )
        decisions = audience.apply_suppression(
            audience.dedupe_by_phone(candidates), self.suppressed
        )
        if self.orders is not None:
            decisions = audience.apply_same_day_suppression(
                decisions, self.orders, self.run_date
            )
        return self._keep(decisions)

    @cached_property
    def recipients(self) -> DataFrame:
        """The recipient list, numbered and sorted by `priority`."""
        return audience.prioritize(self.verdicts)

    @cached_property
    def same_day_buyers(self) -> DataFrame:
        """Candidates excluded because they already ordered on the run date."""
        return audience.get_same_day_removals(self.verdicts)

    @cached_property
    def funnel(self) -> DataFrame:
        """A single row with the count for each stage and exclusion reason."""
        return audience.audience_funnel(
            self.activity, self.new_members, self.verdicts, self.rules
        )

    @cached_property
    def summary(self) -> DataFrame:
        """The run summary for staff approval: funnel counts, the activity date range and a stale-snapshot flag."""
        summary_columns = {
            "run_date": self.run_date,
            "activity_from": self.run_date - timedelta(days=self.rules.activity_days),
            "activity_to": self.run_date - timedelta(days=1),
            "snapshot_date": self.snapshot_date,
            "is_stale": is_stale(self.snapshot_date, self.run_date, self.rules),
            "candidates": F.col("matched_with_phone") + F.col("new_members"),
        }
        return self.funnel.withColumns(
            {name: F.lit(value) for name, value in summary_columns.items()}
        ).to(RUN_SUMMARY_SCHEMA)
