"""Replay stored tables through a streaming job to bootstrap its state from historical data before it goes live."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.fingerprints import fingerprint, fingerprints_by_date
from cartwake.operators.versions import collect_distinct_dates
from cartwake.runtime import run_concurrently
from cartwake.sources import filesystem
from cartwake.sources.stored import MultipartTable, JsonStateStore
from cartwake.sources.tables import InputError
from cartwake.streaming.job import StreamingJob, read_input_stream

NUM_DELIVERIES = 3


class ReplayFeed(NamedTuple):
    """All rows of the input `name`, with an expression that assigns each row to a numbered delivery (replay batch).

    `whole` optionally names a grouping column. Rows that share its value, such as the lines of one file, must arrive
    together.
    """

    name: str
    rows: DataFrame
    delivery: Column
    whole: str | None = None


def assign_deliveries_by_hash(
    *columns: str, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Hash-partition rows into evenly sized deliveries, ignoring time order. Rows with equal keys arrive together."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_deliveries))


def assign_deliveries_by_date(
    df: DataFrame, date_col: str, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Range-partition rows into deliveries by ascending date, never splitting a date."""
    dates = collect_distinct_dates(df, date_col)
    boundaries = {
        dates[len(dates) * i // num_deliveries]
        for i in range(1, num_deliveries)
        if dates
    }
    return sum(
        ((F.col(date_col) >= F.lit(day)).cast("int") for day in sorted(boundaries)),
        F.lit(0),
    )


def inbox(job: StreamingJob, input_name: str) -> str:
    """Return the directory a replayed job watches for `input_name`. Live files can land there after the replay."""
    return f"{job.folder}/inbox/{input_name}"


def _replay_conflict_error(job: StreamingJob, reason: str) -> InputError:
    return InputError(
        f"{reason} since the replay into {job.folder}; replay into a new folder"
    )


def require_unchanged(job: StreamingJob, input_name: str, df: DataFrame) -> None:
    """Record the fingerprint of a static input, raising if it differs from the one an earlier replay recorded."""
    store = JsonStateStore(job.spark, f"{job.folder}/given/{input_name}")
    current = fingerprint(df)
    if store.get(current) != current:
        raise _replay_conflict_error(job, f"{input_name} has changed")
    store.put(current)


def require_history_unchanged(
    job: StreamingJob,
    input_name: str,
    df: DataFrame,
    date_col: str,
    end_date: date | None,
) -> None:
    """Like `require_unchanged`, for a date-versioned input.

    Only versions up to `end_date`, the stream's last date, are recorded, since later ones have not affected the output.
    """
    store = JsonStateStore(job.spark, f"{job.folder}/given/{input_name}")
    fingerprints = fingerprints_by_date(df, date_col)

    def get_state_as_of(cutoff: str) -> dict:
        return {
            "through": cutoff,
            "versions": {
                day: checksum for day, checksum in fingerprints.items() if day <= cutoff
            },
        }

    previous = store.get(get_state_as_of(""))
    if get_state_as_of(previous["through"]) != previous:
        raise _replay_conflict_error(
            job, f"{input_name} has changed for days up to {previous['through']}"
        )
    store.put(get_state_as_of(str(end_date or "")))


def _get_new_rows(
    job: StreamingJob, feed: ReplayFeed, existing_df: DataFrame
) -> DataFrame | None:
    """Return the rows added to the feed, or None. Streams are append-only, so any other change raises."""
    if fingerprint(existing_df) == fingerprint(feed.rows):
        return None
    if not existing_df.exceptAll(feed.rows).isEmpty():
        raise _replay_conflict_error(
            job, f"rows of {feed.name} were changed or removed"
        )
    new_df = feed.rows.exceptAll(existing_df)
    if (
        feed.whole
        and not new_df.join(
            existing_df.select(feed.whole).distinct(), feed.whole, "left_semi"
        ).isEmpty()
    ):
        raise _replay_conflict_error(
            job, f"{feed.name} has gained rows for a {feed.whole} that was complete"
        )
    return new_df


def _stage_new_rows(job: StreamingJob, feed: ReplayFeed) -> list[tuple[str, str]]:
    """Stage rows not seen by earlier replays and return the (source, target) paths of pending deliveries, in order."""
    spark = job.spark
    inbox_dir = inbox(job, feed.name)
    filesystem.make_folder(spark, inbox_dir)
    staging_table = MultipartTable(
        spark, f"{job.folder}/waiting/{feed.name}", feed.rows.schema
    )

    def list_pending_moves() -> list[tuple[str, str]]:
        deliveries = (
            (part, int(name.removeprefix("delivery=")), f"{part_dir}/{name}")
            for part, part_dir in staging_table.parts().items()
            for name in filesystem.find(spark, part_dir, "delivery=*")
        )
        return [
            (source, f"{inbox_dir}/history-{part}-{delivery}")
            for part, delivery, source in sorted(deliveries)
        ]

    new_df = feed.rows
    num_replays = len(staging_table.parts())
    if num_replays:
        delivered_paths = [
            f"{inbox_dir}/{name}"
            for name in filesystem.find(spark, inbox_dir, "history-*")
        ]
        new_df = _get_new_rows(
            job,
            feed,
            staging_table.read(
                [*delivered_paths, *(source for source, _ in list_pending_moves())]
            ),
        )
    if new_df is not None:
        staging_table.put(
            f"{num_replays:06d}",
            new_df.withColumn("delivery", feed.delivery),
            "delivery",
        )
    return list_pending_moves()


def replay(job: StreamingJob, *feeds: ReplayFeed) -> DataFrame:
    """Load every row, unchanged, into the job's inboxes, one delivery at a time, and return the job's result.

    The job stops after each delivery and restarts from its checkpoint for the next, so a long history is processed
    incrementally. An interrupted replay resumes where it left off, and a later replay loads only the rows added to
    the feeds since.
    """
    spark = job.spark
    moves_per_feed = run_concurrently(
        spark, *(partial(_stage_new_rows, job, feed) for feed in feeds)
    )
    streams = [
        read_input_stream(spark, inbox(job, feed.name), feed.name) for feed in feeds
    ]
    # Run once even if there is nothing to move: the last delivery may still be unprocessed in the inbox.
    for moves in list(zip_longest(*moves_per_feed)) or [()]:
        for source, target in filter(None, moves):
            filesystem.rename(spark, source, target)
        job.start(*streams).awaitTermination()
    return job.result()
