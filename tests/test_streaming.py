"""Streaming jobs neither lose nor duplicate records after a crash. All personal data is synthetic."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwake.operators.backfill import (
    apply_cooldown,
    build_phone_timelines,
    decisions_to_ledger_entries,
)
from cartwake.queries import inputs_sql, streams, streams_sql
from cartwake.queries.shop import ShopContext
from cartwake.streaming.activity import (
    ExportIngest,
    NewMemberAlerts,
    RollingIntent,
    read_export_stream,
)
from cartwake.streaming.attribution import BatchScoreboard, EmailAttribution
from cartwake.streaming.broadcast import DailyBroadcast
from cartwake.streaming.job import StreamingJob, read_input_stream
from tests.helpers import (
    assert_matches_sql,
    configured,
    connect_duckdb,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
)
from tests.shops import RUN_DATE, make_member_id


@pytest.fixture
def crashes(monkeypatch):
    """Simulate a crash between the second micro-batch's writes and its checkpoint commit, forcing a replay."""
    original_start = StreamingJob.start
    crashed_jobs = []

    def start_after_crash(job, *inputs):
        commits_dir = Path(job.folder, "progress", "commits")
        if (commits_dir / "1").exists() and not crashed_jobs:
            for name in ("1", ".1.crc"):
                (commits_dir / name).unlink()
            crashed_jobs.append(job)
        return original_start(job, *inputs)

    monkeypatch.setattr(StreamingJob, "start", start_after_crash)
    yield
    assert crashed_jobs


@pytest.mark.usefixtures("crashes")
@pytest.mark.parametrize(
    "query, statement",
    [
        (streams.stream_new_member_alerts, streams_sql.NEW_MEMBER_ALERTS),
        (streams.stream_rolling_intent, streams_sql.ROLLING_INTENT),
        (streams.stream_cooldown_state, streams_sql.COOLDOWN_STATE),
        (streams.stream_same_day_suppression, streams_sql.LIST_AFTER_WITHDRAWALS),
        (streams.stream_email_attribution, streams_sql.EMAIL_CONVERSIONS),
        (streams.stream_batch_scoreboard, streams_sql.BATCH_SCOREBOARD),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_micro_batch_replay_is_idempotent(spark, messy_dir, query, statement):
    assert_matches_sql(query(spark, messy_dir), connect_duckdb(messy_dir), statement)


@pytest.mark.usefixtures("crashes")
def test_each_file_is_appended_exactly_once(spark, sample_dir, out):
    counts_df = streams.stream_export_ingest(spark, sample_dir, output_dir=out)
    assert_matches_sql(
        counts_df, connect_duckdb(sample_dir), streams_sql.EXPORT_TIER_COUNTS
    )
    activity_df = ExportIngest(spark, f"{out}/export_ingest").activity.read()
    assert_matches_sql(
        activity_df, connect_duckdb(sample_dir), inputs_sql.INGEST_ACTIVITY_EXPORT
    )


@pytest.mark.usefixtures("crashes")
def test_streaming_broadcast_ledger_matches_backfill(spark, messy_dir, out):
    counts_df = streams.stream_daily_broadcast(spark, messy_dir, output_dir=out)
    assert_matches_sql(
        counts_df, connect_duckdb(messy_dir), streams_sql.DAILY_BROADCAST_COUNTS
    )
    shop = ShopContext(spark, messy_dir)
    snapshots_df = shop.table("customer_snapshots")
    opt_outs_df = shop.table("opt_out_lists")
    backfill_df = decisions_to_ledger_entries(
        apply_cooldown(build_phone_timelines(shop.candidates, opt_outs_df), [10])
    ).drop("message_no")
    assert collect_sorted_rows(
        DailyBroadcast(
            spark, f"{out}/daily_broadcast", snapshots_df, opt_outs_df
        ).ledger.read()
    ) == collect_sorted_rows(backfill_df)


@pytest.mark.parametrize("failing_start", [2, 3])
def test_interrupted_replay_resumes_from_checkpoint(
    spark, messy_dir, out, monkeypatch, failing_start
):
    original_start = StreamingJob.start
    start_counter = count(1)

    def flaky_start(job, *inputs):
        if next(start_counter) == failing_start:
            raise InterruptedError
        return original_start(job, *inputs)

    monkeypatch.setattr(StreamingJob, "start", flaky_start)
    with pytest.raises(InterruptedError):
        streams.stream_cooldown_state(spark, messy_dir, output_dir=out)
    resumed_df = streams.stream_cooldown_state(spark, messy_dir, output_dir=out)
    assert_matches_sql(
        resumed_df, connect_duckdb(messy_dir), streams_sql.COOLDOWN_STATE
    )


def deliver(job, input_dir, **tables):
    """Append rows to one or more input tables and run the job until all available data is processed."""
    for name, rows in tables.items():
        create_df(job.spark, name, rows).write.mode("append").parquet(
            f"{input_dir}/{name}"
        )
    query = job.start(
        *(read_input_stream(job.spark, f"{input_dir}/{name}", name) for name in tables)
    )
    query.awaitTermination()
    return query


def test_ingests_raw_text_export_files(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, event_count in (("b_20240117.csv", 40), ("a_20240117.csv", 5)):
        (input_dir / name).write_text(
            f"# made up\nheader\n{make_member_id(1)},demoshop,ns,{event_count},1,1,0,0,1,1\nanonymous\n"
        )
        ExportIngest(spark, out).start(
            read_export_stream(spark, str(input_dir))
        ).awaitTermination()
    assert collect_sorted_rows(ExportIngest(spark, out).result()) == [
        (date(2024, 1, 17), 2, 4, 2, 1, 0, 1)
    ]


def test_broadcast_fails_on_out_of_order_export_date(spark, empty_dir, tmp_path, out):
    shop = ShopContext(spark, empty_dir)
    job = DailyBroadcast(
        spark, out, shop.table("customer_snapshots"), shop.table("opt_out_lists")
    )
    deliver(job, tmp_path, visitor_activity=[{"row_id": 1, "export_date": RUN_DATE}])
    with pytest.raises(Exception, match="arrived after that day"):
        deliver(
            job,
            tmp_path,
            visitor_activity=[
                {"row_id": 2, "export_date": RUN_DATE - timedelta(days=1)}
            ],
        )


def make_events(day, *event_types):
    return [
        {"user_id": 1, "ts": datetime(2024, 1, day, 23, 59), "event_type": event_type}
        for event_type in event_types
    ]


def test_late_arriving_purchase_clears_tier(spark, tmp_path, out):
    job = RollingIntent(spark, out)
    deliver(
        job, tmp_path, events=make_events(2, *["view"] * 5) + make_events(30, "view")
    )
    deliver(job, tmp_path, events=make_events(1, "purchase"))
    assert collect_sorted_rows(
        job.result().filter("tier IS NOT NULL"), "export_date", "tier"
    ) == [(date(2024, 1, 5), "Tier C")]


def test_rolling_intent_reads_only_affected_windows_and_leaves_no_state_or_temp_files(
    spark, tmp_path, out
):
    job = RollingIntent(spark, out)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    query = deliver(
        job, tmp_path, events=make_events(1, "view") + make_events(30, "view")
    )
    assert (
        not query.lastProgress.stateOperators
        and set(checkpoint_dir.iterdir()) == paths_before
    )

    late_counts_df = create_df(
        spark, "user_id long, day date, event_count long", [(1, date(2024, 1, 2), 4)]
    )
    windows_df = job.windows_after(late_counts_df)
    assert len(windows_df.inputFiles()) == 2 and len(job.result().inputFiles()) == 6
    assert collect_sorted_rows(windows_df, "event_count") == [(4,), (5,), (5,)]


def entries(send_dates, first_seq=0):
    return [
        {"seq": seq, "send_date": day, "email": "a@example.test"}
        for seq, day in enumerate(send_dates, first_seq)
    ]


def make_paid_orders(order_dates, first_id=0):
    base_order = {"email": "A@example.test", "status": "paid", "amount": "5"}
    return [
        base_order | {"order_id": order_id, "order_date": day}
        for order_id, day in enumerate(order_dates, first_id)
    ]


def test_joins_arbitrarily_late_sends_and_orders_without_state_store(
    spark, tmp_path, out
):
    job = EmailAttribution(spark, out, create_df(spark, "test_accounts", []))
    deliver(
        job,
        tmp_path,
        send_ledger=entries(["2020-01-01", "2024-03-01"]),
        shop_orders=make_paid_orders(["2021-01-04"]),
    )
    query = deliver(
        job,
        tmp_path,
        send_ledger=entries(["2021-01-01"], 7),
        shop_orders=make_paid_orders(["2020-01-04"], 7),
    )
    assert collect_sorted_rows(job.result(), "seq", "order_id") == [(0, 7), (7, 0)]
    assert not query.lastProgress.stateOperators


def test_skewed_email_join_spreads_across_tasks_and_prunes_partitions(
    spark, tmp_path, out
):
    job = EmailAttribution(spark, out, create_df(spark, "test_accounts", []))
    deliver(
        job,
        tmp_path,
        send_ledger=entries(["2024-01-01"] * 600 + ["2023-01-01", "2025-01-01"]),
        shop_orders=[],
    )
    empty_sends_df = create_df(spark, "seq long, email_key string, send_date date", [])
    orders_df = spark.range(600).selectExpr(
        "id order_id",
        "'a@example.test' email_key",
        "DATE '2024-01-02' order_date",
        "1.00 order_amount",
    )
    pairs_df = job.new_pairs(empty_sends_df, orders_df)
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 360_000 and max(partition_sizes) < 360_000 / 3
    assert len(pairs_df.inputFiles()) == 1


def test_scoreboard_reads_only_affected_dates_and_leaves_no_temp_table(
    spark, sample_dir, out
):
    shop = ShopContext(spark, sample_dir)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    job = BatchScoreboard(
        spark, out, shop.sends, shop.table("shop_orders"), shop.table("test_accounts")
    )
    paths_before = set(checkpoint_dir.iterdir())
    job.apply_updates(shop.table("order_updates"), 0)
    assert set(checkpoint_dir.iterdir()) == paths_before
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            job.scores_after(
                job.orders.read().filter("false"), {(RUN_DATE - date(1970, 1, 6)).days}
            )
        )
    assert (
        "In(order_day, [2024-01-08," in plan and "In(batch_date, [2024-01-08," in plan
    )


def test_alerts_read_only_effective_snapshot(spark, sample_dir, out):
    shop = ShopContext(spark, sample_dir)
    unknown_members_df = NewMemberAlerts(
        spark, out, shop.table("customer_snapshots")
    ).unknown_members(shop.tiered_today)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(snapshot_date,2024-01-08)" in get_executed_plan(
            unknown_members_df
        )
