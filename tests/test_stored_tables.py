"""Test that persisted tables stay consistent across reruns and failed writes."""

from datetime import date, datetime, timedelta, timezone
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cartwake import Rules
from cartwake.operators import attribution, orders
from cartwake.operators.customers import build_customer_versions
from cartwake.operators.versions import collect_distinct_dates
from cartwake.plans.merges import CustomerHistory, MatchStore, OrderStore
from cartwake.queries.shop import ShopContext
from cartwake.schemas import LEDGER_SCHEMA
from cartwake.sources.ledger_store import LedgerStore
from cartwake.sources.stored import (
    DatePartitionedTable,
    KeyedTable,
    MultipartTable,
    JsonStateStore,
)
from tests.helpers import create_df, collect_sorted_rows
from tests.shops import RUN_DATE

KEY_VALUE_SCHEMA = "key bigint, value string"
AUDIENCE_SCHEMA = """priority bigint, phone string, full_name string, email string, tier string, customer_value string,
              event_count bigint, total_spend_raw string, customer_id string"""


def create_audience_df(spark, *phones):
    return create_df(spark, AUDIENCE_SCHEMA, enumerate(phones, 1))


def test_failed_write_preserves_previous_part(spark, out):
    table = MultipartTable(spark, out, StructType.fromDDL(KEY_VALUE_SCHEMA))
    table.put("day", create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('disk full'), 'new') AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        table.put("day", failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.put("day", create_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    assert collect_sorted_rows(table.read()) == [(2, "new")]


@pytest.mark.parametrize("max_changes", [2, 32])
def test_upserts_and_deletes_apply_in_order(spark, out, max_changes):
    table = KeyedTable(
        spark, out, StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], max_changes
    )
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    initial_df = table.read()
    table.upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, None), (4, "d")]),
        removed="value IS NULL",
    )
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "back"), (4, "e")]))
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, []))
    assert collect_sorted_rows(table.read()) == [(2, "back"), (3, "c"), (4, "e")]
    assert collect_sorted_rows(initial_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_state_store_returns_latest_version(spark, out):
    state_store = JsonStateStore(spark, out)
    for version in range(10):
        assert state_store.get({"version": -1}) == {"version": version - 1}
        state_store.put({"version": version})


def test_partitioned_table_appends_idempotently_compacts_files_and_prunes_partitions(
    spark, out
):
    schema = StructType.fromDDL("day_of date, number int")
    table = DatePartitionedTable(spark, out, schema, "day_of", max_parts=2)
    epoch = date(1970, 1, 1)
    table.append(create_df(spark, schema, [(epoch, 0), (RUN_DATE, 0), (None, 0)]), 0)
    for batch_id in (1, 1, 2, 3, 3, 4):
        table.append(create_df(spark, schema, [(epoch, batch_id)]), batch_id)
    assert (
        collect_sorted_rows(table.read([0, 1]), "number") == list(zip(range(5)))
        and len(table.read([0]).inputFiles()) == 1
    )
    table.replace_days(create_df(spark, schema, [(epoch, 9)]), 5)
    assert collect_sorted_rows(table.read()) == [(None, 0), (epoch, 9), (RUN_DATE, 0)]


def test_batch_label_collision_is_rejected_until_format_includes_year(spark, out):
    ledger = LedgerStore(spark, out)
    ledger.record(create_audience_df(spark, "a"), RUN_DATE.replace(year=2023))
    with pytest.raises(ValueError, match="was used on 2023-01-16"):
        ledger.record(create_audience_df(spark, "b"), RUN_DATE)
    ledger.record(
        create_audience_df(spark, "b"), RUN_DATE, Rules(batch_date_format="ddMMMyyyy")
    )
    assert collect_sorted_rows(ledger.read(), "seq", "batch") == [
        (1, "16Jan_Batch1"),
        (2, "16Jan2024_Batch1"),
    ]


def test_missing_ledger_reads_as_empty_and_seq_starts_at_one(spark, out):
    ledger = LedgerStore(spark, out)
    ledger.import_log(None)
    assert ledger.read().schema == LEDGER_SCHEMA and ledger.read().count() == 0
    ledger.record(create_audience_df(spark, "50000001"), RUN_DATE)
    assert collect_sorted_rows(ledger.read(), "seq", "cooldown_until", "batch") == [
        (1, date(2024, 1, 26), "16Jan_Batch1")
    ]


def test_rerun_replaces_only_its_own_batch_without_rewriting_files(spark, out):
    ledger = LedgerStore(spark, out)
    reordered_schema = "batch string, phone string, send_date string, seq bigint"
    manual_entries_df = create_df(
        spark, reordered_schema, [("16Jan_Batch1", "h", "2024-01-16", 9)]
    )
    ledger.import_log(manual_entries_df)
    ledger.record(create_audience_df(spark, "a", "b"), RUN_DATE)
    mtimes = {path: path.stat().st_mtime_ns for path in Path(out).rglob("*.parquet")}
    ledger.record(create_audience_df(spark, "c"), RUN_DATE)
    assert sorted(collect_sorted_rows(ledger.read(), "seq", "phone")) == [
        (9, "h"),
        (10, "c"),
    ]
    ledger.record(create_audience_df(spark), RUN_DATE)
    assert collect_sorted_rows(ledger.read(), "seq", "phone") == [(9, "h")]
    assert ledger.recorded_days() == [RUN_DATE]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_uncommitted_batch_is_ignored(spark, out):
    LedgerStore(spark, out).record(create_audience_df(spark, "a", "b"), RUN_DATE)
    next(Path(out).rglob("_SUCCESS")).unlink()
    reopened_ledger = LedgerStore(spark, out)
    assert reopened_ledger.recorded_days() == [] and reopened_ledger.read().count() == 0
    reopened_ledger.record(create_audience_df(spark, "a", "b"), RUN_DATE)
    assert reopened_ledger.read().count() == 2


def test_rerun_cannot_overlap_seq_range_of_later_day(spark, out):
    ledger = LedgerStore(spark, out)
    ledger.record(create_audience_df(spark, "a"), RUN_DATE)
    ledger.record(create_audience_df(spark, "b"), RUN_DATE + timedelta(days=1))
    ledger.record(create_audience_df(spark, "c"), RUN_DATE)
    with pytest.raises(ValueError, match="does not fit"):
        ledger.record(create_audience_df(spark, "c", "d"), RUN_DATE)
    assert collect_sorted_rows(ledger.read(), "seq", "phone") == [(1, "c"), (2, "b")]


def test_missed_day_cannot_be_backfilled(spark, out):
    ledger = LedgerStore(spark, out)
    ledger.record(create_audience_df(spark, "a"), RUN_DATE)
    with pytest.raises(ValueError, match="passed over"):
        ledger.before_run(RUN_DATE - timedelta(days=1))


@pytest.mark.parametrize("arrival", list(permutations(range(3)))[::2])
def test_order_merge_keeps_latest_update_by_timestamp_then_id_regardless_of_arrival_order(
    spark, out, arrival
):
    def create_update_df(update_id, hour, status):
        metadata = {
            "update_id": update_id,
            "updated_at": datetime(2024, 1, 20, hour, tzinfo=timezone.utc),
        }
        return create_df(
            spark,
            "order_updates",
            [
                metadata | {"order_id": order_id, "status": status}
                for order_id in (1, 3)
            ],
        )

    update_batches = [
        create_update_df(9, 1, "outdated"),
        create_update_df(1, 2, "tied"),
        create_update_df(2, 2, None),
    ]
    order_store = OrderStore(spark, out)
    order_store.take_list(
        create_df(
            spark,
            "shop_orders",
            [{"order_id": order_id, "status": "paid"} for order_id in (1, 2)],
        )
    )
    for batch_index in (*arrival, arrival[0]):
        order_store.merge(update_batches[batch_index])
    assert collect_sorted_rows(
        order_store.read(), "order_id", "status", "last_update_id", "change_type"
    ) == [
        (1, None, 2, "updated"),
        (2, "paid", None, "untouched"),
        (3, None, 2, "inserted"),
    ]


def test_incremental_snapshot_merge_matches_full_history_rebuild(spark, messy_dir, out):
    snapshots_df = ShopContext(spark, messy_dir).table("customer_snapshots")
    dates = collect_distinct_dates(snapshots_df, "snapshot_date")
    history = CustomerHistory(spark, out)
    for snapshot_date in (*dates, dates[-1]):
        history.merge(snapshots_df, snapshot_date)
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        build_customer_versions(snapshots_df, dates)
    )
    with pytest.raises(ValueError, match="already holds changes"):
        history.merge(snapshots_df, dates[0])


def test_match_refresh_equals_full_recompute_and_is_idempotent(spark, messy_dir, out):
    shop = ShopContext(spark, messy_dir)
    initial_df = orders.build_initial_images(shop.table("shop_orders"))
    changed_df = orders.get_newer_images(initial_df, shop.table("order_updates"))
    current_df = orders.eligible_orders(
        orders.parse_orders(orders.upsert_images(initial_df, changed_df)),
        shop.table("test_accounts"),
    )
    affected_df = orders.parse_orders(
        orders.get_before_and_after_images(initial_df, changed_df)
    )

    match_store = MatchStore(spark, out)
    match_store.recompute(shop.sends, shop.eligible_orders)
    changes = match_store.refresh(shop.sends, current_df, affected_df).collect()
    assert {row.change_type for row in changes} == {"added", "removed", "changed"}
    assert match_store.refresh(shop.sends, current_df, affected_df).count() == 0
    expected_df = attribution.attribute_orders(
        attribution.attribute_sends(shop.sends, current_df), current_df
    )
    assert collect_sorted_rows(match_store.read()) == collect_sorted_rows(expected_df)
