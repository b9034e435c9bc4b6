"""Persistent send ledger that carries cooldowns across daily runs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import batch_label
from cartwake.operators.fingerprints import fingerprint
from cartwake.operators.ledger import (
    select_ledger_columns,
    build_send_records,
    parse_ledger,
)
from cartwake.schemas import LEDGER_SCHEMA, build_schema, text_columns
from cartwake.sources.stored import MultipartTable
from cartwake.sources.tables import InputError, empty_table

_IMPORTED = "imported"
_RUN = "run-"
_SKIPPED = "skipped-"

# Casting these columns is lossy, so send log entries also store the original strings.
_TYPED_COLUMNS = ("send_date", "cooldown_until", "event_count")
_ENTRY_SCHEMA = StructType(
    [
        *LEDGER_SCHEMA,
        *build_schema(as_written=build_schema(**text_columns(*_TYPED_COLUMNS))),
    ]
)

# A log entry that puts a phone in cooldown on the day a run messaged it must be that run's own entry, re-imported.
_REIMPORT_JOIN_CONDITION = """log.phone = run.phone AND log.batch = run.batch AND log.send_date = run.send_date
                  AND log.cooldown_until >= log.send_date"""


def _parse_send_log(send_log: DataFrame) -> DataFrame:
    return parse_ledger(send_log, as_written=F.struct(*_TYPED_COLUMNS))


def _to_raw_entries(entries_df: DataFrame) -> DataFrame:
    raw_cols = {
        name: F.expr(f"if(as_written IS NULL, string({name}), as_written.{name})")
        for name in _TYPED_COLUMNS
    }
    return entries_df.withColumns(raw_cols).select(*LEDGER_SCHEMA.names)


class LedgerStore:
    """Stores the latest import of the manually maintained send log, followed by one batch per run.

    Each run's batch is stored separately, so it can be overwritten without rewriting other dates. Batch sequence
    numbers continue from the end of the current log, which keeps `seq` unique as the log grows. Staff may use the full
    ledger as their new log: re-imported run entries are deduplicated, keeping the version with their edits.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MultipartTable(spark, folder, _ENTRY_SCHEMA)

    def import_log(self, send_log: DataFrame | None) -> None:
        """Replace the imported log with a raw send log if their contents differ. No-op if `send_log` is None."""
        if send_log is None:
            return
        is_first_import = _IMPORTED not in self._table.parts()
        if is_first_import or fingerprint(
            select_ledger_columns(send_log)
        ) != fingerprint(_to_raw_entries(self._parts([_IMPORTED]))):
            self._table.put(_IMPORTED, _parse_send_log(send_log))

    def _days(self, prefix: str) -> list[date]:
        part_names = (name for name in self._table.parts() if name.startswith(prefix))
        return [date.fromisoformat(name.removeprefix(prefix)) for name in part_names]

    def recorded_days(self) -> list[date]:
        """Return the run dates that have a committed batch, including empty batches."""
        return self._days(_RUN)

    def skipped_days(self) -> list[date]:
        """Return the dates explicitly marked as skipped."""
        return self._days(_SKIPPED)

    def skip(self, day: date) -> None:
        """Mark a date as skipped, meaning nothing should be sent for it."""
        self._table.put(
            f"{_SKIPPED}{day}", empty_table(self._table.spark, LEDGER_SCHEMA)
        )

    def _parts(self, part_names: Iterable[str]) -> DataFrame:
        part_paths = self._table.parts()
        return self._table.read(
            part_paths[name] for name in part_names if name in part_paths
        )

    def _runs(self, run_dates: Iterable[date]) -> DataFrame:
        return self._parts(f"{_RUN}{day}" for day in run_dates).alias("run")

    def _entries(
        self, before: date = date.max, send_log: DataFrame | None = None
    ) -> DataFrame:
        """Union the log and the batches before a date, without duplicates. `send_log` overrides the imported log."""
        log_df = (
            self._parts([_IMPORTED]) if send_log is None else _parse_send_log(send_log)
        ).alias("log")
        run_dates = self.recorded_days()
        earlier_dates = [day for day in run_dates if day < before]
        later_dates = [day for day in run_dates if day >= before]
        if later_dates:
            log_df = log_df.join(
                self._runs(later_dates), F.expr(_REIMPORT_JOIN_CONDITION), "left_anti"
            )
        if not earlier_dates:
            return log_df

        runs_df = self._runs(earlier_dates).join(
            log_df, F.expr(_REIMPORT_JOIN_CONDITION), "left_anti"
        )
        last_seq = log_df.selectExpr("nvl(max(seq), 0)").first()[0]
        seq_offsets = dict.fromkeys(earlier_dates, 0)
        for day, min_seq, max_seq in sorted(
            runs_df.groupBy("send_date").agg(F.min("seq"), F.max("seq")).collect()
        ):
            seq_offsets[day] = last_seq + 1 - min_seq
            last_seq = max_seq + seq_offsets[day]
        offset_map_sql = ", ".join(
            f"DATE '{day}', {offset}L" for day, offset in seq_offsets.items()
        )
        return log_df.union(
            runs_df.withColumn("seq", F.expr(f"seq + map({offset_map_sql})[send_date]"))
        )

    def read(
        self, before: date = date.max, send_log: DataFrame | None = None
    ) -> DataFrame:
        """Return the typed ledger, excluding batches on or after `before`. `send_log` overrides the imported log."""
        return self._entries(before, send_log).select(*LEDGER_SCHEMA.names)

    def as_send_log(self, send_log: DataFrame | None = None) -> DataFrame:
        """Return the full ledger in raw log format, preserving the original values of the given or imported log."""
        return _to_raw_entries(self._entries(send_log=send_log))

    def batches(self, run_dates: Iterable[date]) -> DataFrame:
        """Return the entries added by the runs on the given dates."""
        run_dates = list(run_dates)
        entries_df = self.read().filter(F.col("send_date").isin(run_dates)).alias("log")
        return entries_df.join(
            self._runs(run_dates), F.expr(_REIMPORT_JOIN_CONDITION), "left_semi"
        )

    def before_run(
        self, run_date: date, send_log: DataFrame | None = None
    ) -> DataFrame:
        """Return the ledger as of the start of a run, excluding that run's batch and all later batches.

        Raises `InputError` on an attempt to backfill a missed date, as later audiences were built without its cooldowns.
        """
        recorded_dates = self.recorded_days()
        if run_date not in recorded_dates and any(
            day > run_date for day in recorded_dates
        ):
            raise InputError(
                f"{run_date} was passed over: the ledger has moved on to {recorded_dates[-1]}"
            )
        return self.read(run_date, send_log)

    def record(
        self, audience_df: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
    ) -> None:
        """Write a prioritised audience as the batch for `run_date`, overwriting any previous batch for that date.

        Raises `InputError` if the label was used on the same day of another year: a batch is dated by its first entry,
        so no orders would be attributed to the new sends. Also raises if the batch would grow after later ones were sent.
        """
        is_same_label = F.col("batch") == batch_label(
            F.lit(run_date), rules.batch_date_format
        )
        is_same_day_other_year = F.expr(
            f"date_format(send_date, 'MMdd') = '{run_date:%m%d}' AND send_date != DATE '{run_date}'"
        )
        conflict_date_col = F.when(
            is_same_label & is_same_day_other_year, F.col("send_date")
        )
        last_seq, conflict_date = (
            self.before_run(run_date)
            .agg(F.max("seq"), F.max(conflict_date_col))
            .first()
        )
        if conflict_date:
            raise InputError(
                f"the batch label of {run_date} was used on {conflict_date}: add the year to batch_date_format"
            )
        later_dates = [day for day in self.recorded_days() if day > run_date]
        if (
            later_dates
            and audience_df.count() > self._runs([run_date]).count()
            and not self._runs(later_dates).isEmpty()
        ):
            raise InputError(
                f"the batch of {run_date} does not fit before those already recorded for later days"
            )
        self._table.put(
            f"{_RUN}{run_date}",
            build_send_records(audience_df, run_date, last_seq or 0, rules),
        )
