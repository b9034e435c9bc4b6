"""Jobs that publish the effectiveness review, the send history and the purchase reconciliation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators import attribution, insights, metrics, reconciliation
from cartwake.operators.activity import clean_activity
from cartwake.operators.ledger import (
    cooldown_status,
    get_dated_sends,
    build_history_log,
    parse_ledger,
)
from cartwake.operators.versions import collect_distinct_dates
from cartwake.runtime import run_concurrently, materialize_as_table
from cartwake.sources.sinks import OutputFolder


class CampaignReview:
    """Daily campaign performance reports, built from a typed ledger and the eligible orders.

    Attribution is materialized once, so all tables are consistent. They are written to folders named after `run_label`.
    """

    def __init__(
        self,
        ledger: DataFrame,
        orders: DataFrame,
        run_label: str,
        output_dir: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        if "/" in run_label:
            raise ValueError(
                "a run label is part of a folder name and cannot contain '/'"
            )
        self._effectiveness = OutputFolder(
            ledger.sparkSession, f"{output_dir}/effectiveness_{run_label}"
        )
        self._insights = OutputFolder(
            ledger.sparkSession, f"{output_dir}/insights_{run_label}"
        )
        self._orders = orders
        self._rules = rules
        self._credited = materialize_as_table(
            attribution.attribute_sends(get_dated_sends(ledger), orders, rules)
        )

    def _write(
        self, output: OutputFolder, **builders: Callable[[DataFrame], DataFrame]
    ) -> dict[str, DataFrame]:
        write_tasks = (
            lambda name=name: output.write(name, builders[name](self._credited))
            for name in builders
        )
        return dict(zip(builders, run_concurrently(output.spark, *write_tasks)))

    def write_effectiveness(self) -> dict[str, DataFrame]:
        """Write and return the six tables that report attributed conversions and revenue."""

        def build_conversion_details(attributed_sends: DataFrame) -> DataFrame:
            return attribution.conversion_details(
                attribution.attribute_orders(attributed_sends, self._orders)
            )

        return self._write(
            self._effectiveness,
            batch_summary=lambda df: metrics.sort_batch_report(
                metrics.batch_summary(df)
            ),
            key_figures=metrics.campaign_kpis,
            tier_breakdown=lambda df: metrics.tier_breakdown(df).orderBy("tier"),
            value_breakdown=lambda df: metrics.value_breakdown(df).orderBy(
                "customer_value"
            ),
            conversion_details=build_conversion_details,
            non_converters=attribution.non_converters,
        )

    def write_insights(self) -> dict[str, DataFrame]:
        """Write and return the six insight tables, plus `review`, which ranks all their rows."""
        tables = self._write(
            self._insights,
            batch_ratings=lambda df: metrics.batch_ratings(metrics.batch_summary(df)),
            segment_cvr=metrics.segment_cvr,
            conversion_timing=lambda df: metrics.conversion_timing(df, self._rules),
            value_breakdown=metrics.value_breakdown,
            non_converter_profile=metrics.non_converter_profile,
            recommendation_flags=metrics.recommendation_flags,
        )
        return tables | {
            "review": self._insights.write(
                "review", insights.rank_review_findings(tables)
            )
        }


def write_effectiveness_report(
    ledger: DataFrame,
    orders: DataFrame,
    run_label: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Write only the effectiveness tables of a `CampaignReview` to `effectiveness_<run_label>`, and return them."""
    return CampaignReview(
        ledger, orders, run_label, output_dir, rules
    ).write_effectiveness()


def write_insight_review(
    ledger: DataFrame,
    orders: DataFrame,
    run_label: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Write only the insight tables of a `CampaignReview` to `insights_<run_label>`, and return them."""
    return CampaignReview(ledger, orders, run_label, output_dir, rules).write_insights()


def write_send_history_report(
    ledger: DataFrame, as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Write and return `send_log` (all entries in ledger order, with active cooldowns flagged) and `cooldown_status`.

    The ledger may be raw text or typed, and may have missing columns.
    """
    string_ledger = ledger.selectExpr(
        "seq",
        *(f"string(`{name}`) AS `{name}`" for name in ledger.columns if name != "seq"),
    )
    status = cooldown_status(parse_ledger(string_ledger), as_of).select(
        F.lit(as_of).alias("as_of"), "*"
    )
    return OutputFolder(ledger.sparkSession, output_dir).write_all(
        send_log=build_history_log(string_ledger, as_of).orderBy("seq"),
        cooldown_status=status.orderBy("is_total", "batch"),
    )


def purchase_reconciliation(
    raw_activity: DataFrame,
    snapshots: DataFrame,
    orders: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return `purchase_reconciliation`, partitioned by export date, and write daily `tiered_buyers` counts."""
    output = OutputFolder(orders.sparkSession, output_dir)
    export_dates = collect_distinct_dates(raw_activity, "export_date")
    findings = reconciliation.reconcile_purchases(
        clean_activity(raw_activity, rules), export_dates, snapshots, orders, rules
    )
    stored_findings = output.write_by_date(
        "purchase_reconciliation", findings, "export_date"
    )
    output.write(
        "tiered_buyers", reconciliation.tiered_buyers(stored_findings, export_dates)
    )
    return stored_findings
