"""Jobs that select a day's message recipients and write the recipient lists."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators import phone_filter
from cartwake.operators.audience import get_suppressed_phones
from cartwake.operators.customers import get_effective_snapshot_date, get_snapshot
from cartwake.operators.ledger import get_active_cooldowns
from cartwake.operators.opt_outs import get_opt_outs_as_of
from cartwake.operators.orders import parse_orders_for_day
from cartwake.operators.wording import apply_wording
from cartwake.plans.screening import Screening
from cartwake.runtime import run_concurrently
from cartwake.schemas import REVIEW_COLUMNS
from cartwake.sources.ledger_store import LedgerStore
from cartwake.sources.sinks import OutputFolder
from cartwake.sources.tables import validate_input

REVIEW_LIST = "review_list"
UPLOAD_LIST = "upload_list"

# About 170 MB of text per file.
_FILTER_PHONES_PER_FILE = 64_000_000


@dataclass(frozen=True)
class ContactInputs:
    """Raw inputs used to identify visitors and determine whether they may be messaged."""

    customer_snapshots: DataFrame
    opt_out_lists: DataFrame
    member_profiles: DataFrame | None = None
    shop_orders: DataFrame | None = None

    def require_all(self) -> None:
        """Raise if any input is missing or invalid. A list must never be sent without checking the day's orders."""
        for name in (
            "shop_orders",
            "customer_snapshots",
            "opt_out_lists",
            "member_profiles",
        ):
            validate_input(getattr(self, name), name)


def screen_audience(
    activity: DataFrame,
    contacts: ContactInputs,
    ledger: DataFrame,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    shared: bool = False,
) -> Screening:
    """Build the run date's `Screening` from cleaned activity, a typed ledger and the inputs effective on that date."""
    snapshots = validate_input(contacts.customer_snapshots, "customer_snapshots")
    opt_out_lists = validate_input(contacts.opt_out_lists, "opt_out_lists")
    snapshot_date, opt_outs = run_concurrently(
        activity.sparkSession,
        lambda: get_effective_snapshot_date(snapshots, run_date, rules),
        lambda: get_opt_outs_as_of(opt_out_lists, run_date, rules),
    )
    return Screening(
        activity.filter(F.col("export_date") == F.lit(run_date)),
        get_snapshot(snapshots, snapshot_date),
        get_suppressed_phones(get_active_cooldowns(ledger, run_date), opt_outs),
        run_date,
        rules,
        contacts.member_profiles,
        (
            None
            if contacts.shop_orders is None
            else parse_orders_for_day(contacts.shop_orders, run_date)
        ),
        shared,
        snapshot_date,
    )


def write_review_list(
    recipients: DataFrame, output: OutputFolder, rules: Rules = DEFAULT_RULES
) -> str:
    """Write the columns that staff need for review as CSV, preserving the order of `recipients`."""
    return output.write_csv(
        REVIEW_LIST, apply_wording(recipients.select(*REVIEW_COLUMNS), rules.wording)
    )


def write_upload_list(
    recipients: DataFrame, output: OutputFolder, rules: Rules = DEFAULT_RULES
) -> str:
    """Write country code and phone as CSV for the messaging platform, preserving the order of `recipients`."""
    return output.write_csv(
        UPLOAD_LIST,
        recipients.select(F.lit(rules.country_code).alias("country_code"), "phone"),
    )


def _write_lists_and_reports(
    screening: Screening, output_dir: str, **reports: DataFrame
) -> None:
    """Write both lists in priority order. The reports do not depend on that sort and are written concurrently."""
    spark = screening.activity.sparkSession
    output = OutputFolder(spark, output_dir)
    reports["run_summary"] = screening.summary

    def write_lists() -> None:
        write_review_list(screening.recipients, output, screening.rules)
        write_upload_list(screening.recipients, output, screening.rules)

    run_concurrently(spark, write_lists, lambda: output.write_all(**reports))


def build_broadcast(
    activity: DataFrame,
    contacts: ContactInputs,
    ledger: LedgerStore,
    run_date: date,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Select the day's audience, write its lists, funnel and unmatched ids, and record it in the ledger.

    The run ignores its own previous batch, so a rerun produces the same lists and overwrites that batch.
    """
    screening = screen_audience(
        activity, contacts, ledger.before_run(run_date), run_date, rules, shared=True
    )
    _write_lists_and_reports(screening, output_dir, unmatched_ids=screening.unmatched)
    ledger.record(screening.recipients, run_date, rules)
    return screening.recipients


def finalize_broadcast(
    activity: DataFrame,
    contacts: ContactInputs,
    ledger: DataFrame,
    run_date: date,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> Screening:
    """Write the final recipient lists, including new members and excluding same-day buyers.

    Also writes the run summary, the new-member table and the log of removed buyers. If an input is missing,
    nothing is written.
    """
    contacts.require_all()
    screening = screen_audience(
        activity, contacts, ledger, run_date, rules, shared=True
    )
    _write_lists_and_reports(
        screening,
        output_dir,
        new_members=screening.new_members,
        same_day_buyers=screening.same_day_buyers,
    )
    return screening


def remove_same_day_buyers(
    activity: DataFrame,
    contacts: ContactInputs,
    ledger: DataFrame,
    run_date: date,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the day's lists excluding same-day buyers, and write and return the log of removed buyers."""
    validate_input(contacts.shop_orders, "shop_orders")
    screening = screen_audience(
        activity, contacts, ledger, run_date, rules, shared=True
    )
    _write_lists_and_reports(
        screening, output_dir, same_day_buyers=screening.same_day_buyers
    )
    return screening.same_day_buyers


def publish_suppression_filter(
    suppressed_phones: DataFrame, output_dir: str
) -> DataFrame:
    """Write a Bloom filter of distinct phones as text files to `suppression_filter`, and return the stored filter.

    The filter uses under three bytes per phone. See `operators.phone_filter` for how a sender probes it.
    """
    spark = suppressed_phones.sparkSession
    phone_count = suppressed_phones.count()
    shards = phone_filter.build_bloom_filter(
        suppressed_phones, phone_count
    ).repartition(1 + phone_count // _FILTER_PHONES_PER_FILE, "shard")
    path = OutputFolder(spark, output_dir).write_csv(
        "suppression_filter", shards, header=False
    )
    return spark.read.schema(phone_filter.FILTER).csv(path)
