"""Weekly customer snapshots: as-of lookup, phone selection, value classification, and SCD Type 2 history."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, MESSAGE_TYPES, Rules
from cartwake.functions import (
    best_phone,
    best_phone_source,
    clean_phone,
    non_blank,
    parse_money,
    strip_text,
)
from cartwake.operators.parsing import with_column_no_pushdown, with_non_null_column
from cartwake.operators.ranking import first_per_key
from cartwake.operators.versions import (
    get_version_as_of,
    collect_distinct_dates,
    next_version,
)
from cartwake.schemas import PHONE_COLUMNS

log = logging.getLogger(__name__)

TRACKED_COLUMNS = ("full_name", "email", "phone", "customer_value")


def strip_ids(customers: DataFrame) -> DataFrame:
    """Strip `customer_id` so it can be joined to a visitor's `user_id`."""
    return with_column_no_pushdown(customers, "customer_id", strip_text("customer_id"))


def is_stale(
    snapshot_date: date | None, run_date: date, rules: Rules = DEFAULT_RULES
) -> bool:
    """Return whether the weekly snapshot is missing or older than the maximum age."""
    return (
        snapshot_date is None
        or (run_date - snapshot_date).days > rules.snapshot_max_age_days
    )


def get_effective_snapshot_date(
    snapshots: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> date | None:
    """Return the latest snapshot date on or before the run date, logging a warning if it is missing or stale."""
    effective_date = get_version_as_of(
        collect_distinct_dates(snapshots, "snapshot_date"), run_date
    )
    if effective_date is None:
        log.warning("there is no customer report on or before %s", run_date)
    elif is_stale(effective_date, run_date, rules):
        log.warning(
            "the customer report of %s is stale on %s", effective_date, run_date
        )
    return effective_date


def get_snapshot(snapshots: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return one snapshot with stripped IDs. The date filter is pushed down, so other snapshots are never read."""
    return strip_ids(snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date)))


def get_effective_snapshot(
    snapshots: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest snapshot on or before the run date."""
    return get_snapshot(
        snapshots, get_effective_snapshot_date(snapshots, run_date, rules)
    )


def with_snapshot_age(
    customers: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `age_days` and `is_stale`, which flags a snapshot older than the maximum age."""
    age_days = F.datediff(F.lit(run_date), "snapshot_date")
    return customers.withColumns(
        {"age_days": age_days, "is_stale": age_days > rules.snapshot_max_age_days}
    )


def with_phone(customers: DataFrame) -> DataFrame:
    """Add `phone`, the cleaned number used to message the customer, or null if there is none."""
    return with_column_no_pushdown(
        customers, "phone", clean_phone(best_phone(*PHONE_COLUMNS))
    )


def with_phone_source(customers: DataFrame) -> DataFrame:
    """Add `phone_source`, the name of the column from which the phone is taken."""
    return customers.withColumn("phone_source", best_phone_source(*PHONE_COLUMNS))


def classify_value(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the parsed `total_spend` and the `customer_value` class derived from it."""
    spend = F.col("total_spend")
    value_class = (
        F.when(spend >= rules.vip_spend, "vip")
        .when(spend >= rules.key_spend, "key")
        .when(spend >= rules.active_spend, "active")
        .when(spend > 0, "regular")
        .otherwise("prospect")
    )
    return customers.withColumn(
        "total_spend", parse_money("total_spend_raw")
    ).withColumn("customer_value", value_class)


def with_message_type(
    customers: DataFrame, messages: Mapping[str, str] = MESSAGE_TYPES
) -> DataFrame:
    """Add the `message_type` for each value class. Unknown classes default to the prospect message type."""
    message_type = F.map_from_arrays(
        F.lit(list(messages)), F.lit(list(messages.values()))
    )[F.col("customer_value")]
    return customers.withColumn(
        "message_type", F.coalesce(message_type, F.lit(messages["prospect"]))
    )


def get_reachable_customers(
    customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return customers who have a usable phone, with their value class and message type."""
    return with_message_type(
        classify_value(with_phone(customers).filter("phone IS NOT NULL"), rules)
    )


def _select_tracked_values(snapshots: DataFrame, rules: Rules) -> DataFrame:
    """Return the first row per snapshot and customer ID, with the tracked columns in the `tracked` struct."""
    rows_with_id = with_non_null_column(
        snapshots, "customer_id", non_blank("customer_id")
    )
    tracked_rows = classify_value(with_phone(rows_with_id), rules).select(
        "customer_id",
        "snapshot_date",
        "customer_row",
        F.struct(*TRACKED_COLUMNS).alias("tracked"),
    )
    return first_per_key(
        tracked_rows, ["customer_id", "snapshot_date"], ["customer_row"]
    ).drop("customer_row")


def build_customer_versions(
    snapshots: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build SCD Type 2 history from the given snapshot dates: one row per consecutive run of equal tracked values.

    `valid_to` is the date of the first snapshot in which the customer changed or is missing, and null for the current
    version. Each customer's window partition has at most one row per snapshot.
    """
    rows = _select_tracked_values(
        snapshots.filter(F.col("snapshot_date").isin(list(dates))), rules
    )
    rows = rows.withColumn("holds_until", next_version("snapshot_date", dates))
    window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    is_same_version = (F.lag("holds_until").over(window) == F.col("snapshot_date")) & (
        F.lag("tracked").over(window) == F.col("tracked")
    )
    return (
        rows.withColumn(
            "starts",
            F.when(is_same_version, F.lit(None)).otherwise(F.col("snapshot_date")),
        )
        .withColumn("valid_from", F.max("starts").over(window))
        .groupBy("customer_id", "valid_from", "tracked")
        .agg(F.max_by("holds_until", "snapshot_date").alias("valid_to"))
        .select("customer_id", "valid_from", "valid_to", "tracked.*")
    )


def compute_version_changes(
    history: DataFrame,
    snapshots: DataFrame,
    snapshot_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the versions that one snapshot closes or opens in `history`. Empty if the snapshot is already merged."""
    current_versions = history.filter("valid_to IS NULL").select(
        "customer_id", "valid_from", F.struct(*TRACKED_COLUMNS).alias("known")
    )
    incoming = _select_tracked_values(
        snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date)), rules
    )
    date_literal = f"DATE '{snapshot_date}'"
    closed_version = f"struct(valid_from, {date_literal} AS valid_to, known AS held)"
    new_version = (
        f"struct({date_literal} AS valid_from, date(NULL) AS valid_to, tracked AS held)"
    )
    return (
        current_versions.join(incoming, "customer_id", "full")
        .filter("NOT known <=> tracked")
        .selectExpr("customer_id", f"inline(array({closed_version}, {new_version}))")
        .filter("held IS NOT NULL")
        .select("customer_id", "valid_from", "valid_to", "held.*")
    )
