"""Jobs that load raw inputs into typed tables and quarantine invalid records."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules, Wording
from cartwake.operators import (
    activity,
    customers,
    exports,
    ledger,
    opt_outs,
    orders,
    quality,
)
from cartwake.operators.wording import apply_wording
from cartwake.schemas import LEDGER_COLUMNS, ORDER_EXTRACT_COLUMNS
from cartwake.sources import files
from cartwake.sources.sinks import OutputFolder
from cartwake.sources.tables import validate_input

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The stored, cleaned activity for the ingested export dates, with raw and valid record counts."""

    activity: DataFrame
    raw_rows: int
    valid_rows: int


def ingest_export(
    spark: SparkSession,
    export: DataFrame | str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    only_dates: Sequence[date] | None = None,
    in_date_order: bool = False,
) -> IngestResult:
    """Clean an analytics export into the `activity` table, keeping members on streams matching `rules.stream_token`.

    `export` is a DataFrame of lines or a folder of text files. Only the partitions for its export dates (restricted to
    `only_dates`, if given) are overwritten. Set `in_date_order` to skip the shuffle if lines are already in date order.
    """
    output = OutputFolder(spark, output_dir)
    lines = (
        files.read_export_files(spark, export)
        if isinstance(export, str)
        else validate_input(export, "export_lines")
    )
    flagged_lines = (
        exports.flag_records(lines)
        if only_dates is None
        else exports.flag_records_for_dates(lines, only_dates)
    )
    selected_lines = (
        lines
        if only_dates is None
        else lines.filter(F.col("export_date").isin(list(only_dates)))
    )
    # Spark prunes all operators downstream of an empty shuffle, which would drop the observed metrics.
    if not in_date_order and not selected_lines.isEmpty():
        flagged_lines = flagged_lines.hint("rebalance", "export_date")

    # Collect the counts as observed metrics during the write, so the export is parsed only once.
    raw_observation = Observation()
    valid_observation = Observation()
    dates_agg = F.expr("collect_set(export_date) AS days")
    records = exports.filter_records(
        flagged_lines.observe(
            raw_observation, F.expr("count_if(is_record) AS records"), dates_agg
        )
    )
    cleaned = activity.clean_activity(records, rules).observe(
        valid_observation, F.expr("count(*) AS records"), dates_agg
    )
    output.replace_dates("activity", cleaned, "export_date", in_date_order=True)
    raw_metrics = raw_observation.get
    valid_metrics = valid_observation.get
    output.empty_dates(
        "activity",
        cleaned.schema,
        "export_date",
        set(raw_metrics["days"]) - set(valid_metrics["days"]),
    )

    log.info(
        "ingested %d export dates: %d raw rows, %d valid",
        len(raw_metrics["days"]),
        raw_metrics["records"],
        valid_metrics["records"],
    )
    stored_activity = output.read("activity", cleaned.schema).filter(
        F.col("export_date").isin(raw_metrics["days"])
    )
    return IngestResult(
        stored_activity, raw_metrics["records"], valid_metrics["records"]
    )


def validate_export(
    lines: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the rejected records to `quarantined_records` and return each file's counts."""
    flagged_lines = exports.flag_records(validate_input(lines, "export_lines"))
    rejected = exports.get_rejected_records(
        exports.filter_records(flagged_lines), rules
    )
    OutputFolder(lines.sparkSession, output_dir).write("quarantined_records", rejected)
    return exports.compute_ingest_counts(flagged_lines, rules)


def stage_activity(
    raw_activity: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    in_date_order: bool = False,
) -> DataFrame:
    """Write the cleaned export archive to `staged_activity`, partitioned so a daily run reads only its own date."""
    cleaned = activity.clean_activity(
        validate_input(raw_activity, "visitor_activity"), rules
    )
    output = OutputFolder(raw_activity.sparkSession, output_dir)
    return output.write_by_date(
        "staged_activity", cleaned, "export_date", in_date_order
    )


def refresh_customers(
    snapshots: DataFrame, run_date: date, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite `current_customers` with the effective snapshot, and log a warning if it is stale or missing."""
    snapshot = customers.get_effective_snapshot(
        validate_input(snapshots, "customer_snapshots"), run_date, rules
    )
    output = OutputFolder(snapshots.sparkSession, output_dir)
    return output.write(
        "current_customers", customers.with_snapshot_age(snapshot, run_date, rules)
    )


def refresh_opt_outs(
    opt_out_lists: DataFrame,
    run_date: date,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite `current_opt_outs` with the phones on the opt-out list effective on the run date."""
    current_opt_outs = opt_outs.get_opt_outs_as_of(
        validate_input(opt_out_lists, "opt_out_lists"), run_date, rules
    )
    return OutputFolder(opt_out_lists.sparkSession, output_dir).write(
        "current_opt_outs", current_opt_outs
    )


def load_ledger(
    send_log: DataFrame, output_dir: str, in_date_order: bool = False
) -> DataFrame:
    """Write every entry of the manual send log to `typed_ledger`. Undated entries get their own partition."""
    output = OutputFolder(send_log.sparkSession, output_dir)
    return output.write_by_date(
        "typed_ledger", ledger.parse_ledger(send_log), "send_date", in_date_order
    )


def load_orders(raw_orders: DataFrame, output_dir: str) -> DataFrame:
    """The typed orders. Those without a readable date go to `quarantined_orders`."""
    raw_orders = validate_input(raw_orders, "shop_orders")
    OutputFolder(raw_orders.sparkSession, output_dir).write(
        "quarantined_orders", orders.get_undated_orders(raw_orders)
    )
    return orders.parse_orders(raw_orders)


def extract_recent_orders(
    eligible_orders: DataFrame,
    run_date: date,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the `recent_orders` CSV extract with recent eligible orders, and return the stored extract."""
    recent_orders = orders.recent_orders(
        eligible_orders, run_date, rules.attribution_days
    ).select(*ORDER_EXTRACT_COLUMNS)
    path = OutputFolder(eligible_orders.sparkSession, output_dir).write_csv(
        "recent_orders", recent_orders
    )
    return files.read_order_extract(eligible_orders.sparkSession, path)


def export_ledger_csv(
    entries: DataFrame, output_dir: str, wording: Wording = Wording()
) -> str:
    """Write the ledger as CSV to `ledger_csv` and return the folder. Row order replaces the `seq` column."""
    formatted = apply_wording(entries.orderBy("seq").select(*LEDGER_COLUMNS), wording)
    return OutputFolder(entries.sparkSession, output_dir).write_csv(
        "ledger_csv", formatted
    )


def import_ledger_csv(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Assign sequence numbers to a CSV ledger once, by file position, and write it to `imported_ledger`."""
    return OutputFolder(spark, output_dir).write(
        "imported_ledger", files.read_ledger_csv(spark, path)
    )


def check_input_quality(
    tables: Mapping[str, DataFrame | None],
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate the input schemas, write the ids of rows with invalid values to `failed_checks`, and return counts."""
    validated_tables = {
        name: validate_input(tables.get(name), name) for name in quality.CHECKS
    }
    failures = quality.find_failed_rows(validated_tables, rules)
    stored_failures = OutputFolder(failures.sparkSession, output_dir).write(
        "failed_checks", failures
    )
    return quality.summarize_checks(validated_tables, stored_failures)
