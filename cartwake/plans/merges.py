"""Incrementally updated tables: orders, customer history and attribution matches.

Each merge is idempotent and writes only the rows that changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampType

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators import customers, orders, refresh
from cartwake.operators.attribution import attribute_orders, attribute_sends
from cartwake.operators.fingerprints import fingerprints_by_date
from cartwake.runtime import materialize, materialize_as_table
from cartwake.schemas import (
    DATE,
    LONG,
    MONEY,
    ORDER_COLUMNS,
    TEXT,
    build_schema,
    text_columns,
)
from cartwake.sources.stored import KeyedTable, JsonStateStore
from cartwake.sources.tables import InputError


class OrderStore(KeyedTable):
    """The latest row image of every order."""

    SCHEMA = build_schema(
        order_id=LONG,
        **text_columns(*ORDER_COLUMNS),
        last_update_id=LONG,
        change_type=TEXT,
        updated_at=TimestampType(),
        order_day=DATE,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            self.SCHEMA,
            ["order_id"],
            sorted_by=["order_day", "order_id"],
        )

    def take_list(self, shop_orders: DataFrame) -> None:
        """Sync the table with a full snapshot of the orders. Previously merged updates still take precedence."""
        self.sync(orders.rebase_images(self.read(), shop_orders))

    def images_of(self, updates: DataFrame) -> DataFrame:
        """Return the stored rows for the updated orders. Ids increase over time, so a range filter can skip files."""
        min_id, max_id = updates.selectExpr("min(order_id)", "max(order_id)").first()
        orders_in_range = self.read().filter(F.col("order_id").between(min_id, max_id))
        return orders_in_range.join(
            updates.select("order_id").distinct(), "order_id", "left_semi"
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, ignoring any that are older than the stored row."""
        self.upsert(orders.get_newer_images(self.read(), updates))


class CustomerHistory(KeyedTable):
    """SCD Type 2 history of each customer's contact details and value class."""

    SCHEMA = build_schema(
        customer_id=TEXT,
        valid_from=DATE,
        valid_to=DATE,
        **text_columns(*customers.TRACKED_COLUMNS),
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, self.SCHEMA, ["customer_id", "valid_from"])
        self._rules = rules
        self._merged = JsonStateStore(spark, f"{folder}/merged_snapshots")

    def catch_up(self, snapshots: DataFrame) -> None:
        """Merge all new snapshots in date order. Previously merged ones may be omitted from `snapshots`.

        On the initial load, or when a snapshot is corrected or arrives out of order, the history is rebuilt in one pass
        from all but the latest snapshot, which is then merged. A rebuild requires every snapshot.
        """
        input_fingerprints, merged_fingerprints = fingerprints_by_date(
            snapshots, "snapshot_date"
        ), self._merged.get({})
        pending_dates = sorted(
            day
            for day in input_fingerprints
            if input_fingerprints[day] != merged_fingerprints.get(day)
        )
        if pending_dates and (
            not merged_fingerprints or pending_dates[0] <= max(merged_fingerprints)
        ):
            if missing_dates := sorted(
                merged_fingerprints.keys() - input_fingerprints.keys()
            ):
                raise InputError(
                    f"the snapshot of {pending_dates[0]} rewrites the history, which needs {', '.join(missing_dates)}"
                )
            *earlier_dates, latest_date = sorted(input_fingerprints)
            self.replace(
                customers.build_customer_versions(
                    snapshots, list(map(date.fromisoformat, earlier_dates)), self._rules
                )
            )
            merged_fingerprints, pending_dates = {
                day: input_fingerprints[day] for day in earlier_dates
            }, [latest_date]
        for day in pending_dates:
            self.merge(snapshots, date.fromisoformat(day))
            merged_fingerprints[day] = input_fingerprints[day]
            self._merged.put(merged_fingerprints)

    def merge(self, snapshots: DataFrame, snapshot_date: date) -> None:
        """Close the versions of changed and deleted customers, and open versions for changed and new ones."""
        history = self.read()
        if not history.filter(
            F.greatest("valid_from", "valid_to") > F.lit(snapshot_date)
        ).isEmpty():
            raise ValueError(
                f"the history already holds changes from after {snapshot_date}"
            )
        self.upsert(
            customers.compute_version_changes(
                history, snapshots, snapshot_date, self._rules
            )
        )


class MatchStore(KeyedTable):
    """The output of `attribution.attribute_orders`, kept up to date as orders are created, corrected and cancelled."""

    SCHEMA = build_schema(
        seq=LONG,
        order_id=LONG,
        batch=TEXT,
        send_date=DATE,
        order_date=DATE,
        days_to_convert=IntegerType(),
        **text_columns("customer_name", "email", "phone", "tier", "customer_value"),
        order_amount=MONEY,
        match_method=TEXT,
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, self.SCHEMA, refresh.MATCH_KEY)
        self._rules = rules

    def _match(self, sends: DataFrame, eligible_orders: DataFrame) -> DataFrame:
        return attribute_orders(
            attribute_sends(sends, eligible_orders, self._rules), eligible_orders
        )

    def recompute(self, sends: DataFrame, eligible_orders: DataFrame) -> None:
        """Recompute the full attribution and sync the table with it, regardless of what changed."""
        self.sync(self._match(sends, eligible_orders))

    def catch_up(
        self,
        sends: DataFrame,
        orders_before: DataFrame,
        orders_after: DataFrame,
        changed_orders: DataFrame,
    ) -> DataFrame:
        """Store the matches for the eligible `orders_after`, and return the diff against those for `orders_before`.

        A new table is initialized from `orders_before` and refreshed incrementally. An existing table is fully
        recomputed, because there is no record of which sends and orders it has processed.
        """
        if not self.exists():
            self.recompute(sends, orders_before)
            return self.refresh(sends, orders_after, changed_orders)
        self.recompute(sends, orders_after)
        affected_sends = materialize_as_table(
            refresh.find_affected_sends(sends, changed_orders, self._rules)
        )
        stored_matches = self.read().join(affected_sends, "seq", "left_semi")
        return refresh.build_change_report(
            refresh.diff_matches(
                self._match(affected_sends, orders_before), stored_matches
            )
        )

    def refresh(
        self, sends: DataFrame, eligible_orders: DataFrame, changed_orders: DataFrame
    ) -> DataFrame:
        """Incrementally update the table for the current `eligible_orders` and return a change report.

        `changed_orders` holds the typed before and after images of every changed order. Only the affected sends are
        rematched, but each in full, because one order can switch a send's match method between email and name.
        """
        affected_sends = materialize_as_table(
            refresh.find_affected_sends(sends, changed_orders, self._rules)
        )
        stored_matches = self.read().join(affected_sends, "seq", "left_semi")
        changes = materialize(
            refresh.diff_matches(
                stored_matches, self._match(affected_sends, eligible_orders)
            )
        )
        changed_rows = changes.selectExpr("nvl(new, old) AS row", "change_type").select(
            "row.*", "change_type"
        )
        self.upsert(changed_rows, removed="change_type = 'removed'")
        return refresh.build_change_report(changes)
