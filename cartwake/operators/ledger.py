"""Parse, query and build entries for the send ledger, which tracks sent messages and their cooldowns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import batch_label, count_or_zero, non_blank, parse_date, total
from cartwake.functions.text import as_column
from cartwake.operators.joins import lookup_join
from cartwake.operators.ranking import first_per_key
from cartwake.operators.tabulate import pad_empty_groups
from cartwake.schemas import LEDGER_SCHEMA, LEDGER_COLUMNS

IS_DATED = "batch IS NOT NULL AND batch_date IS NOT NULL"


def select_ledger_columns(raw_ledger: DataFrame) -> DataFrame:
    """Select the ledger columns in standard order, using null for any that a manually maintained log is missing."""
    existing_columns = set(raw_ledger.columns)
    return raw_ledger.selectExpr(
        "seq",
        *(
            name if name in existing_columns else f"string(NULL) AS {name}"
            for name in LEDGER_COLUMNS
        ),
    )


def parse_ledger(raw_ledger: DataFrame, **extra_columns: Column) -> DataFrame:
    """Parse the raw ledger's dates and event counts. The stored cooldown expiry is trusted, not recomputed.

    `extra_columns` adds columns that are evaluated against the raw string values.
    """
    return select_ledger_columns(raw_ledger).withColumns(
        {
            "send_date": parse_date("send_date"),
            "cooldown_until": parse_date("cooldown_until"),
            "event_count": count_or_zero("event_count"),
            **extra_columns,
        }
    )


def in_cooldown(expiry: Column | str, as_of: date) -> Column:
    """Return whether a cooldown is active on `as_of`. The expiry date is inclusive; a null expiry means inactive."""
    return F.coalesce(as_column(expiry) >= F.lit(as_of), F.lit(False))


def get_active_entries(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return entries with an active cooldown. The phone is stripped (null if blank) but not otherwise cleaned."""
    return ledger.filter(F.col("cooldown_until") >= F.lit(as_of)).withColumn(
        "phone", non_blank("phone")
    )


def get_active_cooldowns(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return one row per phone in cooldown on `as_of`, with the date on which it is next eligible."""
    return (
        get_active_entries(ledger, as_of)
        .filter("phone IS NOT NULL")
        .groupBy("phone")
        .agg(
            F.expr("max(cooldown_until) AS cooldown_until"),
            F.expr("date_add(max(cooldown_until), 1) AS next_eligible"),
            F.expr("count(*) AS active_rows"),
        )
    )


def cooldown_status(ledger: DataFrame, as_of: date) -> DataFrame:
    """Count entries and distinct phones in cooldown, per batch and in total. The total includes null batches."""
    rollup_rows = get_active_entries(ledger, as_of).selectExpr(
        "seq", "phone", "stack(2, false, batch, true, NULL) AS (is_total, batch)"
    )
    return (
        pad_empty_groups(
            rollup_rows.filter("is_total OR batch IS NOT NULL"), is_total=[True]
        )
        .groupBy("is_total", "batch")
        .agg(
            F.expr("count(seq) AS active_rows"),
            F.expr("count(DISTINCT phone) AS distinct_phones"),
        )
    )


def build_cooldown_release_calendar(ledger: DataFrame, as_of: date) -> DataFrame:
    """Count the phones leaving cooldown on each upcoming date, to show the capacity of future send lists."""
    return (
        get_active_cooldowns(ledger, as_of)
        .groupBy("next_eligible")
        .agg(F.expr("count(*) AS phones"), total("active_rows").alias("active_rows"))
        .withColumn("days_ahead", F.datediff("next_eligible", F.lit(as_of)))
    )


def build_history_log(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return every raw ledger entry with an `in_cooldown` flag. Null or missing values become empty strings."""
    entries = select_ledger_columns(ledger).selectExpr(
        "seq", *(f"nvl({name}, '') AS {name}" for name in LEDGER_COLUMNS)
    )
    return entries.withColumn(
        "in_cooldown", in_cooldown(parse_date("cooldown_until"), as_of)
    )


def dedupe_sends(ledger: DataFrame) -> DataFrame:
    """Keep the first entry per phone and batch. Keys are compared without normalisation, and nulls are equal."""
    return first_per_key(ledger, ["phone", "batch"], ["seq"])


def get_batch_send_dates(ledger: DataFrame) -> DataFrame:
    """Return each batch's `batch_date`: the send date of its first entry, even if that date failed to parse."""
    return ledger.groupBy("batch").agg(F.min_by("send_date", "seq").alias("batch_date"))


def get_dated_sends(ledger: DataFrame) -> DataFrame:
    """Return the sends, deduplicated by phone and batch, with their `batch_date`."""
    sends = lookup_join(dedupe_sends(ledger), get_batch_send_dates(ledger), ["batch"])
    detail_columns = [name for name in LEDGER_COLUMNS if name not in ("batch", "note")]
    return sends.select("seq", "batch", "batch_date", *detail_columns)


def build_send_records(
    audience: DataFrame, run_date: date, last_seq: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build ledger entries for a prioritised audience, with sequence numbers continuing from `last_seq`."""
    return audience.withColumns(
        {
            "seq": F.col("priority") + last_seq,
            "send_date": F.lit(run_date),
            "cooldown_until": F.lit(run_date + timedelta(days=rules.cooldown_days)),
            "batch": batch_label(F.lit(run_date), rules.batch_date_format),
            "note": F.expr("string(NULL)"),
        }
    ).select(*LEDGER_SCHEMA.names)
