"""Jobs that run the daily pipeline, backfill pending dates in order, and preview them for approval."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators.activity import clean_activity
from cartwake.operators.exports import LINE_KEY, parse_export_rows
from cartwake.operators.ledger import build_send_records
from cartwake.operators.orders import eligible_orders, parse_orders
from cartwake.operators.versions import collect_distinct_dates
from cartwake.plans.broadcast import ContactInputs, finalize_broadcast, screen_audience
from cartwake.plans.ingest import export_ledger_csv, ingest_export
from cartwake.plans.reports import CampaignReview, write_send_history_report
from cartwake.runtime import run_concurrently, materialize_as_table
from cartwake.schemas import RUN_SUMMARY_SCHEMA
from cartwake.sources.ledger_store import LedgerStore
from cartwake.sources.sinks import OutputFolder
from cartwake.sources.tables import InputError, empty_table, validate_input


def _validate_inputs(
    export_lines: DataFrame, contacts: ContactInputs, send_log: DataFrame | None
) -> DataFrame | None:
    """Validate every input before the first write, and return the send log's declared columns."""
    validate_input(export_lines, "export_lines")
    contacts.require_all()
    return (
        None
        if send_log is None
        else validate_input(send_log, "send_ledger", optional=["note"])
    )


def _with_file_order(activity: DataFrame) -> DataFrame:
    """Add `row_id`, the record's position in its file, as a tiebreaker between equally ranked candidates."""
    return activity.withColumn("row_id", F.struct(*LINE_KEY))


def _ingest_activity(
    export_lines: DataFrame, export_dates: list[date], output_dir: str, rules: Rules
) -> DataFrame:
    spark = export_lines.sparkSession
    result = ingest_export(
        spark,
        export_lines,
        output_dir,
        rules,
        only_dates=export_dates,
        in_date_order=len(export_dates) == 1,
    )
    return _with_file_order(result.activity)


def _finalize_and_record_batch(
    activity: DataFrame,
    contacts: ContactInputs,
    ledger: LedgerStore,
    run_date: date,
    output_dir: str,
    rules: Rules,
) -> None:
    """Write the day's final lists, then record them in the ledger. The recorded batch marks the day as complete."""
    prior_ledger = ledger.before_run(run_date)
    screening = finalize_broadcast(
        activity, contacts, prior_ledger, run_date, f"{output_dir}/{run_date}", rules
    )
    ledger.record(screening.recipients, run_date, rules)


def send_and_export_ledger(
    export_lines: DataFrame,
    contacts: ContactInputs,
    run_date: date,
    ledger: LedgerStore,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    send_log: DataFrame | None = None,
) -> str:
    """Write and record the day's final list, then export the full ledger as CSV to `ledger_csv`.

    Returns the CSV folder. The files can be edited and passed as the next `send_log`.
    """
    ledger.import_log(_validate_inputs(export_lines, contacts, send_log))
    _finalize_and_record_batch(
        _ingest_activity(export_lines, [run_date], output_dir, rules),
        contacts,
        ledger,
        run_date,
        output_dir,
        rules,
    )
    return export_ledger_csv(ledger.as_send_log(), output_dir, rules.wording)


def run_day(
    export_lines: DataFrame,
    contacts: ContactInputs,
    test_accounts: DataFrame,
    run_date: date,
    ledger: LedgerStore,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    send_log: DataFrame | None = None,
) -> DataFrame:
    """Review past sends, ingest the day's export, write and record the final list, and publish the send history.

    Results are written to a folder named after the run date, which a rerun overwrites along with the day's batch.
    `send_log` is the current version of the manually maintained log. Returns the ledger entries added by the run.
    """
    test_accounts = validate_input(test_accounts, "test_accounts")
    ledger.import_log(_validate_inputs(export_lines, contacts, send_log))
    day_dir = f"{output_dir}/{run_date}"

    orders = eligible_orders(parse_orders(contacts.shop_orders), test_accounts, rules)
    review = CampaignReview(
        ledger.before_run(run_date), orders, str(run_date), day_dir, rules
    )
    run_concurrently(
        orders.sparkSession, review.write_effectiveness, review.write_insights
    )
    send_and_export_ledger(export_lines, contacts, run_date, ledger, output_dir, rules)
    write_send_history_report(ledger.read(), run_date, day_dir)
    return ledger.batches([run_date])


def catch_up(
    export_lines: DataFrame,
    contacts: ContactInputs,
    ledger: LedgerStore,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    send_log: DataFrame | None = None,
    max_days: int | None = None,
    skip_dates: Collection[date] = (),
) -> list[date]:
    """Backfill lists and ledger batches for the pending export dates, in chronological order.

    Each day's sends start cooldowns that apply to later days. An interrupted day has no batch and is reprocessed.
    `max_days` limits the days processed per call, and the next call resumes from there. Returns the processed dates.

    An export that arrives after a later day was sent raises `InputError` unless its date is in `skip_dates`. Skipped
    dates are persisted in the ledger.
    """
    send_log = _validate_inputs(export_lines, contacts, send_log)
    completed_dates = ledger.recorded_days()
    handled_dates = {*completed_dates, *ledger.skipped_days()}
    pending_dates = [
        day
        for day in collect_distinct_dates(export_lines, "export_date")
        if day not in handled_dates and day not in skip_dates
    ]
    if late_dates := [
        str(day)
        for day in pending_dates
        if completed_dates and day < completed_dates[-1]
    ]:
        raise InputError(
            f"the exports of {', '.join(late_dates)} arrived after {completed_dates[-1]} was sent: name them to skip"
        )

    ledger.import_log(send_log)
    for day in set(skip_dates) - handled_dates:
        ledger.skip(day)
    if pending_dates := pending_dates[:max_days]:
        activity = _ingest_activity(export_lines, pending_dates, output_dir, rules)
        for day in pending_dates:
            _finalize_and_record_batch(
                activity, contacts, ledger, day, output_dir, rules
            )
    return pending_dates


def preview_days(
    export_lines: DataFrame,
    contacts: ContactInputs,
    ledger: LedgerStore,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    send_log: DataFrame | None = None,
) -> DataFrame:
    """Dry-run each export date, write its reports for staff approval, and return all the run summaries.

    Each day's summary, new members and removed buyers are written to `approval/<day>`. No list is written and the
    ledger is unchanged, but sends for pending days are simulated so that their cooldowns apply to later days.
    """
    spark = export_lines.sparkSession
    send_log = _validate_inputs(export_lines, contacts, send_log)
    activity = _with_file_order(
        materialize_as_table(clean_activity(parse_export_rows(export_lines), rules))
    )
    last_recorded_date = max(ledger.recorded_days(), default=date.min)
    skipped_dates = ledger.skipped_days()
    simulated_batches = []
    summaries = [empty_table(spark, RUN_SUMMARY_SCHEMA)]
    for day in collect_distinct_dates(export_lines, "export_date"):
        prior_ledger = reduce(
            DataFrame.union, simulated_batches, ledger.read(day, send_log)
        )
        screening = screen_audience(
            activity, contacts, prior_ledger, day, rules, shared=True
        )
        reports = OutputFolder(spark, f"{output_dir}/approval/{day}").write_all(
            run_summary=screening.summary,
            new_members=screening.new_members,
            same_day_buyers=screening.same_day_buyers,
        )
        summaries.append(reports["run_summary"])
        if day > last_recorded_date and day not in skipped_dates:
            simulated_batches.append(
                build_send_records(screening.recipients, day, 0, rules)
            )
    return reduce(DataFrame.union, summaries)
