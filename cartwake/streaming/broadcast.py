"""Streaming jobs that select message recipients: cooldown tracking, daily sends and same-day suppression."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import non_blank
from cartwake.operators import backfill, ledger
from cartwake.operators.activity import classify_intent, clean_activity
from cartwake.operators.audience import with_person_keys
from cartwake.operators.joins import lookup_join
from cartwake.operators.orders import get_daily_buyers, parse_orders
from cartwake.operators.tabulate import pad_empty_groups
from cartwake.operators.versions import get_version_as_of, collect_distinct_dates
from cartwake.runtime import temporary_tables
from cartwake.schemas import DATE, LONG, TEXT, build_schema, text_columns
from cartwake.sources.stored import DatePartitionedTable, KeyedTable
from cartwake.streaming.job import StreamingJob


class CooldownState(StreamingJob):
    """Tracks each phone's cooldown from streamed ledger entries. Uses max dates, so late data never shortens one."""

    _SCHEMA = build_schema(
        phone=TEXT, entries=LONG, last_send_date=DATE, cooldown_until=DATE
    )

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._phones = KeyedTable(
            spark, f"{base_dir}/cooldowns", self._SCHEMA, ["phone"]
        )

    def _writer(self, entries: DataFrame) -> DataStreamWriter:
        cooldowns = (
            ledger.parse_ledger(entries)
            .withColumn("phone", non_blank("phone"))
            .filter("phone IS NOT NULL")
            .groupBy("phone")
            .agg(
                F.expr("count(*) AS entries"),
                F.expr("max(send_date) AS last_send_date"),
                F.expr("max(cooldown_until) AS cooldown_until"),
            )
        )
        return cooldowns.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._phones.upsert(batch_df)
        )

    def result(self) -> DataFrame:
        """Return one row per phone with its entry count, last send date and latest cooldown expiry."""
        return self._phones.read()


class DailyBroadcast(StreamingJob):
    """Builds a batch of sends for each incoming export date and records their cooldowns in the job's own ledger.

    Export dates must arrive complete and in ascending order; a micro-batch may contain several. The ledger is
    partitioned by expiry date, so only active cooldowns are read.
    """

    _LEDGER = build_schema(
        send_date=DATE,
        phone=TEXT,
        cooldown_until=DATE,
        **text_columns("customer_id", "tier", "customer_value"),
        event_count=LONG,
    )
    _DAYS = build_schema(
        export_date=DATE,
        candidates=LONG,
        excluded_cooldown=LONG,
        excluded_opt_out=LONG,
        sent=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        snapshots: DataFrame,
        opt_out_lists: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, base_dir, rules)
        self._snapshots = snapshots
        self._snapshot_dates = collect_distinct_dates(snapshots, "snapshot_date")
        self._opt_out_lists = opt_out_lists
        self._days = DatePartitionedTable(
            spark, f"{base_dir}/days", self._DAYS, "export_date"
        )
        self.ledger = DatePartitionedTable(
            spark, f"{base_dir}/ledger", self._LEDGER, "cooldown_until"
        )

    def _writer(self, raw_activity: DataFrame) -> DataStreamWriter:
        # Spark cannot prune columns through `foreachBatch`.
        pruned_df = raw_activity.drop(
            "namespace_id", "avg_session_duration", "active_users", "label"
        )
        return pruned_df.writeStream.foreachBatch(self.broadcast)

    def broadcast(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compute and write a micro-batch's sends. Only prior days' sends apply, so a retry never suppresses itself."""
        export_dates = collect_distinct_dates(batch_df, "export_date")
        if not export_dates or self._days.holds(batch_id):
            return
        if not self._days.read_from(export_dates[0]).isEmpty():
            raise ValueError(
                f"rows of {export_dates[0]} arrived after that day, or a later one, had been sent"
            )

        effective_dates = {
            get_version_as_of(self._snapshot_dates, day) for day in export_dates
        } - {None}
        snapshots = self._snapshots.filter(
            F.col("snapshot_date").isin(sorted(effective_dates))
        )
        tiered_activity = classify_intent(
            clean_activity(batch_df, self.rules), self.rules
        )
        candidates = backfill.build_backfill_candidates(
            tiered_activity, snapshots, self.rules
        )
        timelines = backfill.build_phone_timelines(
            candidates, self._opt_out_lists, self.rules
        )
        prior_sends = self.ledger.read_from(export_dates[0]).filter(
            F.col("send_date") < F.lit(export_dates[0])
        )
        active_cooldowns = ledger.get_active_cooldowns(prior_sends, export_dates[0])
        with temporary_tables(self.spark) as materialize:
            self._store(
                materialize(
                    backfill.apply_cooldown(
                        timelines, [self.rules.cooldown_days], active_cooldowns
                    )
                ),
                export_dates,
                batch_id,
            )

    def _store(
        self, decisions: DataFrame, export_dates: list[date], batch_id: int
    ) -> None:
        """Write the sends, then the daily counts, which mark the export dates as committed."""
        counts = (
            pad_empty_groups(decisions, export_date=export_dates)
            .groupBy("export_date")
            .agg(
                F.expr("count(decision) AS candidates"),
                F.expr("count_if(decision = 'cooldown') AS excluded_cooldown"),
                F.expr("count_if(decision = 'opt_out') AS excluded_opt_out"),
                F.expr("count_if(decision = 'send') AS sent"),
            )
        )
        self.ledger.append(backfill.decisions_to_ledger_entries(decisions), batch_id)
        self._days.append(counts, batch_id)

    def result(self) -> DataFrame:
        """Return the counts of candidates, cooldown exclusions, opt-out exclusions and sends per export date."""
        return self._days.read()


class SameDaySuppression(StreamingJob):
    """Suppresses recipients on a send list as their same-day orders arrive. The streaming state is that day's buyers.

    Buyers are also persisted to a table, so the job can be restarted with a regenerated send list.
    """

    _BUYERS = build_schema(name_key=TEXT, email_key=TEXT, withdrawn_by=LONG)
    _LIST = build_schema(
        phone=TEXT, priority=LONG, name_key=TEXT, email_key=TEXT, withdrawn_by=LONG
    )
    _PERSON = ("name_key", "email_key")

    def __init__(
        self, spark: SparkSession, base_dir: str, recipients: DataFrame, run_date: date
    ) -> None:
        super().__init__(spark, f"{base_dir}/{run_date}")
        self._run_date = run_date
        self._buyers = KeyedTable(
            spark, f"{self.folder}/buyers", self._BUYERS, self._PERSON
        )
        self._list = KeyedTable(spark, f"{self.folder}/list", self._LIST, ["phone"])
        self._list.sync(
            lookup_join(with_person_keys(recipients), self._buyers.read(), self._PERSON)
        )
        self._people = self._list.read().drop("withdrawn_by")

    def _writer(self, raw_orders: DataFrame) -> DataStreamWriter:
        buyers = get_daily_buyers(
            parse_orders(raw_orders).filter(
                F.col("order_date") == F.lit(self._run_date)
            )
        )
        return buyers.writeStream.outputMode("update").foreachBatch(self.withdraw)

    def withdraw(self, buyers: DataFrame, _batch_id: int) -> None:
        """Upsert the buyers and set `withdrawn_by` on their send list rows to the lowest order id seen so far."""
        with temporary_tables(self.spark) as materialize:
            buyers = materialize(
                buyers.withColumnRenamed("first_order_id", "withdrawn_by")
            )
            self._buyers.upsert(buyers)
            self._list.upsert(lookup_join(self._people, buyers, self._PERSON, "inner"))

    def result(self) -> DataFrame:
        """Return every send list row with its state, 'send' or 'withdrawn', and the order that withdrew it, if any."""
        state_expr = "if(withdrawn_by IS NULL, 'send', 'withdrawn') AS list_state"
        return self._list.read().selectExpr(
            "phone", "priority", state_expr, "withdrawn_by"
        )
