"""Streaming jobs for export files, activity rows and raw site events."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators import activity, events, exports
from cartwake.operators.customers import strip_ids
from cartwake.operators.tabulate import expand_combinations
from cartwake.operators.versions import (
    get_version_as_of,
    collect_epoch_days,
    collect_distinct_dates,
    as_of_version,
)
from cartwake.runtime import run_concurrently, temporary_tables
from cartwake.schemas import CLEAN_EXPORT_SCHEMA, DATE, LONG, TEXT, build_schema
from cartwake.sources.files import with_file_metadata, with_line_numbers
from cartwake.sources.stored import DatePartitionedTable, KeyedTable
from cartwake.streaming.job import StreamingJob


def read_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of export files as a text stream. Each file name must contain its export date."""
    return with_file_metadata(spark.readStream.text(folder))


class ExportIngest(StreamingJob):
    """Cleans incoming export files, appends them to the activity table, and maintains daily tier counts.

    The source is `read_export_stream`, or an `export_lines` stream that never splits a file across micro-batches. Files
    are processed independently, so the job is stateless and late files are counted in full.
    """

    _COUNTS = ("raw_rows", "valid_rows", *activity.TIER_COUNT_COLUMNS)

    @cached_property
    def activity(self) -> DatePartitionedTable:
        """The cleaned rows of all ingested files, partitioned by export date."""
        return DatePartitionedTable(
            self.spark, f"{self.folder}/activity", CLEAN_EXPORT_SCHEMA, "export_date"
        )

    @cached_property
    def _file_counts(self) -> DatePartitionedTable:
        schema = build_schema(
            export_date=DATE, file_name=TEXT, **dict.fromkeys(self._COUNTS, LONG)
        )
        return DatePartitionedTable(
            self.spark, f"{self.folder}/file_counts", schema, "export_date"
        )

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.writeStream.foreachBatch(self.ingest)

    def ingest(self, lines_df: DataFrame, batch_id: int) -> None:
        """Append the cleaned rows and per-file counts for a micro-batch of complete files, parsing each line once."""
        flagged_df = exports.flag_records(
            lines_df if "line_no" in lines_df.columns else with_line_numbers(lines_df)
        )
        with temporary_tables(self.spark) as materialize:
            classified_df = materialize(activity.flag_raw_rows(flagged_df, self.rules))
            counts_df = (
                classified_df.withColumn("tier", F.expr("if(is_record, tier, NULL)"))
                .groupBy("export_date", "file_name")
                .agg(
                    F.expr("count_if(is_record) AS raw_rows"),
                    F.expr("count_if(is_record AND is_member) AS valid_rows"),
                    *activity.tier_count_aggregates(),
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.activity.append(
                    classified_df.filter("is_record AND is_member"), batch_id
                ),
                lambda: self._file_counts.append(counts_df, batch_id),
            )

    def result(self) -> DataFrame:
        """Return file, record, valid row and tier counts per export date."""
        sum_aggs = (F.sum(name).alias(name) for name in self._COUNTS)
        file_count = F.expr("count(DISTINCT file_name) AS file_count")
        return (
            self._file_counts.read().groupBy("export_date").agg(file_count, *sum_aggs)
        )


class NewMemberAlerts(StreamingJob):
    """Maintains one alert per tiered member who is missing from the customer snapshot as of their export date.

    The only state is the alert table itself. Each row records the ID of the micro-batch that last updated it, so a
    replayed batch is not double-counted.
    """

    _SCHEMA = build_schema(
        user_id=TEXT,
        first_date=DATE,
        last_date=DATE,
        alert_rows=LONG,
        best_tier=TEXT,
        batch_id=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        snapshots_df: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._snapshots = snapshots_df
        self._snapshot_dates = collect_distinct_dates(snapshots_df, "snapshot_date")
        self._alerts = KeyedTable(spark, f"{folder}/alerts", self._SCHEMA, ["user_id"])

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        tiered_df = activity.classify_intent(
            activity.clean_activity(raw_df, self.rules), self.rules
        )
        return tiered_df.select(
            "export_date", "user_id", "tier"
        ).writeStream.foreachBatch(self.raise_alerts)

    def unknown_members(self, tiered_df: DataFrame) -> DataFrame:
        """Return alerts for unmatched members. Reads only the applicable snapshots and aggregates before the join."""
        snapshot_dates = self._snapshot_dates
        join_keys = ["user_id", "snapshot_date"]
        as_of_dates = {
            get_version_as_of(snapshot_dates, day)
            for day in collect_distinct_dates(tiered_df, "export_date")
        } - {None}
        snapshots_df = strip_ids(
            self._snapshots.filter(F.col("snapshot_date").isin(sorted(as_of_dates)))
        )
        known_members_df = snapshots_df.selectExpr(
            "customer_id AS user_id", "snapshot_date"
        ).distinct()
        candidates_df = tiered_df.withColumn(
            "snapshot_date", as_of_version("export_date", snapshot_dates)
        ).selectExpr(
            "*",
            "export_date AS first_date",
            "export_date AS last_date",
            "1L AS alert_rows",
            "tier AS best_tier",
        )
        return (
            self._summarize(candidates_df, join_keys)
            .join(known_members_df, join_keys, "left_anti")
            .drop("snapshot_date")
        )

    def raise_alerts(self, tiered_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of tiered rows into the alert table by member."""
        with temporary_tables(self.spark) as materialize:
            new_alerts_df = materialize(self.unknown_members(materialize(tiered_df)))
            existing_alerts_df = self._alerts.read().join(
                new_alerts_df, "user_id", "left_semi"
            )
            needs_update_expr = f"nvl(max(batch_id), -1) < {batch_id} AS has_news"
            merged_df = self._summarize(
                new_alerts_df.unionByName(existing_alerts_df, allowMissingColumns=True),
                ["user_id"],
                needs_update_expr,
            )
            self._alerts.upsert(
                merged_df.filter("has_news").withColumn(
                    "batch_id", F.lit(batch_id).cast(LONG)
                )
            )

    @staticmethod
    def _summarize(
        alerts_df: DataFrame, group_keys: list[str], *extra_exprs: str
    ) -> DataFrame:
        agg_exprs = (
            "min(first_date) first_date",
            "max(last_date) last_date",
            "sum(alert_rows) alert_rows",
        )
        return alerts_df.groupBy(*group_keys).agg(
            *map(F.expr, (*agg_exprs, "min(best_tier) best_tier", *extra_exprs))
        )

    def result(self) -> DataFrame:
        """Return one row per alerted member with the first and last export date, row count and best tier."""
        return self._alerts.read().drop("batch_id")


class RollingIntent(StreamingJob):
    """Assigns intent tiers to visitors directly from site events, using whole-day windows with a one-day slide.

    Counts are additive, so each micro-batch updates only the stored windows for the affected dates. Late events are
    never dropped, and no Spark state store is used.
    """

    _COUNTS = ("event_count", "transactions", "key_events")

    @cached_property
    def _windows(self) -> DatePartitionedTable:
        schema = build_schema(
            export_date=DATE,
            user_id=LONG,
            **dict.fromkeys(self._COUNTS, LONG),
            tier=TEXT,
        )
        return DatePartitionedTable(
            self.spark, f"{self.folder}/windows", schema, "export_date"
        )

    def _writer(self, events_df: DataFrame) -> DataStreamWriter:
        attributable_df = events.filter_attributable_events(events_df).selectExpr(
            "user_id", "date(ts) AS day", "event_type"
        )
        return attributable_df.writeStream.foreachBatch(self.add_events)

    def windows_after(self, daily_counts_df: DataFrame) -> DataFrame:
        """Return all windows for the affected export dates after adding the given counts per visitor and `day`."""
        day_offsets = range(1, self.rules.activity_days + 1)
        existing_df = self._windows.read(
            {
                day + offset
                for day in collect_epoch_days(daily_counts_df, "day")
                for offset in day_offsets
            }
        )
        increments_df = expand_combinations(
            daily_counts_df, days_later=day_offsets
        ).withColumn("export_date", F.expr("day + days_later"))
        return (
            increments_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy("user_id", "export_date")
            .agg(*(F.sum(name).alias(name) for name in self._COUNTS))
            .withColumn(
                "tier",
                F.when(F.col("transactions") == 0, activity.intent_tier(self.rules)),
            )
        )

    def add_events(self, events_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of events into the stored windows."""
        with temporary_tables(self.spark) as materialize:
            daily_counts_df = materialize(
                events_df.groupBy("user_id", "day").agg(
                    *events.event_count_aggregates()
                )
            )
            self._windows.replace_days(self.windows_after(daily_counts_df), batch_id)

    def result(self) -> DataFrame:
        """Return one row per export date and visitor, with the window's counts and tier."""
        return self._windows.read()
