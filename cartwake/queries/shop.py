"""Query context that exposes a shop's input tables and the derived tables used by most queries."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators import (
    activity,
    attribution,
    audience,
    backfill,
    customers,
    ledger,
    opt_outs,
    orders,
    targeting,
)
from cartwake.operators.trial import trial_outcomes
from cartwake.plans.broadcast import ContactInputs, screen_audience
from cartwake.plans.screening import Screening
from cartwake.runtime import run_concurrently, new_scratch_path
from cartwake.schemas import INPUT_SCHEMAS
from cartwake.sources.filesystem import exists
from cartwake.sources.ledger_store import LedgerStore
from cartwake.sources.sinks import OutputFolder
from cartwake.sources.tables import (
    empty_table,
    read_with_inferred_schema,
    read_table,
    validate_input,
    table_path,
)

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = date(2024, 1, 16)


@dataclass
class ShopContext:
    """Provides the input tables in `data_dir`, each stored as `<name>.parquet`, as of `run_date`.

    Queries write their output under `output_dir`, which also holds the batches from previous runs. If it is not set,
    queries do a dry run in a new scratch directory, isolated from both earlier and later runs.
    """

    spark: SparkSession
    data_dir: str
    run_date: date = DEFAULT_RUN_DATE
    rules: Rules = DEFAULT_RULES
    output_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read a raw input with its declared schema. A missing ledger (no sends yet) is read as an empty table."""
        if name == "send_ledger" and not exists(
            self.spark, table_path(self.data_dir, name)
        ):
            return empty_table(self.spark, INPUT_SCHEMAS[name])
        return read_table(self.spark, self.data_dir, name)

    def as_stored(self, name: str) -> DataFrame | None:
        """Read a raw input with its inferred schema, for jobs that validate their inputs. Return None if missing."""
        return read_with_inferred_schema(self.spark, self.data_dir, name)

    def all_as_stored(self, *names: str) -> dict[str, DataFrame | None]:
        """Read several inputs concurrently with `as_stored` and return them keyed by name."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, *(partial(self.as_stored, name) for name in names)
                ),
            )
        )

    def checked(self, name: str) -> DataFrame:
        """Read a raw input and validate its columns and types."""
        return validate_input(self.as_stored(name), name)

    def contacts(self, *extra_tables: str) -> ContactInputs:
        """Read the customer snapshots, opt-out lists and `extra_tables` with their inferred schemas."""
        return ContactInputs(
            **self.all_as_stored("customer_snapshots", "opt_out_lists", *extra_tables)
        )

    def screening(self, *extra_tables: str, shared: bool = False) -> Screening:
        """Screen the run date's audience for a report. `extra_tables` accepts 'member_profiles' and 'shop_orders'."""
        contacts = ContactInputs(
            **{
                name: self.table(name)
                for name in ("customer_snapshots", "opt_out_lists", *extra_tables)
            }
        )
        return screen_audience(
            self.activity, contacts, self.ledger, self.run_date, self.rules, shared
        )

    @cached_property
    def output(self) -> OutputFolder:
        """The output folder: `output_dir` if set, otherwise a new scratch directory."""
        if self.output_dir:
            return OutputFolder(self.spark, self.output_dir)
        scratch_path = new_scratch_path(self.spark, "output")
        log.warning(
            "no output_dir was given: this is a trial run as of %s, written to %s",
            self.run_date,
            scratch_path,
        )
        return OutputFolder(self.spark, scratch_path)

    @cached_property
    def send_log(self) -> DataFrame | None:
        """The raw send log, if any, for send jobs. Validated because a missing column would disable all cooldowns."""
        raw_log = self.as_stored("send_ledger")
        return (
            None
            if raw_log is None
            else validate_input(raw_log, "send_ledger", optional=["note"])
        )

    @cached_property
    def ledger_store(self) -> LedgerStore:
        """The ledger store in the output folder. The input ledger is read-only."""
        return LedgerStore(self.spark, self.output.path("ledger"))

    @cached_property
    def activity(self) -> DataFrame:
        """Cleaned visitor activity for all export dates."""
        return activity.clean_activity(self.table("visitor_activity"), self.rules)

    @cached_property
    def tiered(self) -> DataFrame:
        """Non-purchasers classified by intent tier, for all export dates."""
        return activity.classify_intent(self.activity, self.rules)

    @cached_property
    def tiered_today(self) -> DataFrame:
        """Non-purchasers classified by intent tier, for the run date only."""
        return self.tiered.filter(F.col("export_date") == F.lit(self.run_date))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer snapshot as of the run date."""
        return customers.get_effective_snapshot(
            self.table("customer_snapshots"), self.run_date, self.rules
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The parsed send log, followed by the batches recorded before the run date."""
        if not self.output_dir:
            return ledger.parse_ledger(self.table("send_ledger"))
        return self.ledger_store.read(self.run_date, self.as_stored("send_ledger"))

    @cached_property
    def opt_outs(self) -> DataFrame:
        """The opt-out list as of the run date."""
        return opt_outs.get_opt_outs_as_of(
            self.table("opt_out_lists"), self.run_date, self.rules
        )

    @cached_property
    def suppressed(self) -> DataFrame:
        """Phone numbers suppressed by an active cooldown or an opt-out."""
        return audience.get_suppressed_phones(
            ledger.get_active_cooldowns(self.ledger, self.run_date), self.opt_outs
        )

    @cached_property
    def orders(self) -> DataFrame:
        """Parsed orders, regardless of status."""
        return orders.parse_orders(self.table("shop_orders"))

    @cached_property
    def eligible_orders(self) -> DataFrame:
        """Orders eligible for attribution."""
        return orders.eligible_orders(
            self.orders, self.table("test_accounts"), self.rules
        )

    @cached_property
    def sends(self) -> DataFrame:
        """Sends deduplicated by phone and batch."""
        return ledger.get_dated_sends(self.ledger)

    @cached_property
    def credited(self) -> DataFrame:
        """Sends with their attributed orders."""
        return attribution.attribute_sends(self.sends, self.eligible_orders, self.rules)

    @cached_property
    def candidates(self) -> DataFrame:
        """The top-ranked reachable candidate per export date and phone."""
        return backfill.build_backfill_candidates(
            self.tiered, self.table("customer_snapshots"), self.rules
        )

    @cached_property
    def candidate_orders(self) -> DataFrame:
        """Candidates with the orders they placed within the attribution window."""
        return targeting.with_window_orders(
            self.candidates, self.eligible_orders, self.rules
        )

    @cached_property
    def trial_outcomes(self) -> DataFrame:
        """Holdout trial candidates with the orders they placed within the attribution window."""
        parsed_orders = orders.parse_orders(self.table("trial_orders"))
        eligible_orders = orders.eligible_orders(
            parsed_orders, self.table("test_accounts"), self.rules
        )
        return trial_outcomes(
            self.table("trial_candidates"), eligible_orders, self.rules
        )
