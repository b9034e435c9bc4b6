"""Test that rerunning a job in the same output directory picks up all new input. All personal data is synthetic."""

import csv
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from cartwake.plans.merges import MatchStore
from cartwake.queries import audience, effectiveness_sql
from cartwake.queries.catalog import all_queries
from cartwake.sources.ledger_store import LedgerStore
from cartwake.sources.tables import InputError
from tests.helpers import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.shops import RUN_DATE, generate_messy_shop, write_shop
from tests.test_broadcast import (
    read_csv_records,
    export_lines,
    person,
    write_small_shop,
)
from tests.test_queries_against_sql import get_reference_sql

YESTERDAY = RUN_DATE - timedelta(days=1)
TOMORROW = RUN_DATE + timedelta(days=1)

# Predicates that select the rows of each incremental input that are present on the first run.
FIRST_RUN_FILTERS = {
    "visitor_activity": lambda row: row["export_date"] < date(2023, 12, 31),
    "customer_snapshots": lambda row: row["snapshot_date"] < date(2023, 12, 31),
    "opt_out_lists": lambda row: row["list_date"] < date(2023, 12, 31),
    "export_lines": lambda row: row["file_name"] < "c",
    "send_ledger": lambda row: row["seq"] % 3,
    "shop_orders": lambda row: row["order_id"] % 3,
    "order_updates": lambda row: row["update_id"] % 2,
    "events": lambda row: row["event_id"] % 2,
}


@pytest.fixture(scope="module")
def earlier_dir(tmp_path_factory):
    """Write the subset of the messy shop that is available on the first run and return its directory."""
    tables = {
        name: list(filter(FIRST_RUN_FILTERS.get(name), rows))
        for name, rows in generate_messy_shop(seed=7).items()
    }
    return write_shop(tmp_path_factory.mktemp("earlier"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in all_queries()
        if name.startswith(("merge_", "refresh_", "stream_"))
    ],
)
def test_incremental_run_matches_full_recompute(
    spark, request, side_by_side, earlier_dir, messy_dir, out, name
):
    def check(name):
        run_query = partial(all_queries()[name], spark, output_dir=f"{out}/{name}")
        run_query(earlier_dir)
        assert_matches_sql(
            run_query(messy_dir), connect_duckdb(messy_dir), get_reference_sql(name)
        )
        if name == "refresh_attribution":
            matches_df = MatchStore(spark, f"{out}/{name}/matches").read()
            assert_matches_sql(
                matches_df,
                connect_duckdb(messy_dir),
                effectiveness_sql.MATCHES_AFTER_UPDATES,
            )

    side_by_side.run(request, check)


@pytest.mark.parametrize(
    "name, change, complaint",
    [
        (
            "stream_cooldown_state",
            {"send_ledger": [{"seq": 7, "phone": "edited"}]},
            "changed or removed",
        ),
        (
            "stream_export_ingest",
            {"export_lines": 2 * export_lines(RUN_DATE)},
            "file_name that was complete",
        ),
        (
            "stream_new_member_alerts",
            {"customer_snapshots": []},
            "customer_snapshots has changed",
        ),
        (
            "stream_email_attribution",
            {"test_accounts": [{"account_name": "qa"}]},
            "test_accounts has changed",
        ),
    ],
)
def test_stream_rejects_unsupported_input_change(
    spark, tmp_path, out, name, change, complaint
):
    all_queries()[name](spark, write_small_shop(tmp_path / "before"), output_dir=out)
    with pytest.raises(InputError, match=complaint):
        all_queries()[name](
            spark, write_small_shop(tmp_path / "after", **change), output_dir=out
        )


def test_out_of_order_snapshot_rebuilds_history_if_all_snapshots_are_available(
    spark, tmp_path, out
):
    def merge_snapshots(emails_by_day):
        rows = [
            person(1)
            | {"customer_row": day, "snapshot_date": date(2024, 1, day), "email": email}
            for day, email in emails_by_day.items()
        ]
        shop_dir = write_shop(
            tmp_path / "".join(emails_by_day.values()), customer_snapshots=rows
        )
        history_df = all_queries()["merge_customer_history"](
            spark, shop_dir, output_dir=out
        )
        return collect_sorted_rows(
            history_df.selectExpr("email", "day(valid_from)", "day(valid_to)")
        )

    assert merge_snapshots({1: "a", 15: "c"}) == [("a", 1, 15), ("c", 15, None)]
    assert merge_snapshots({1: "a", 8: "b", 15: "c"}) == [
        ("a", 1, 8),
        ("b", 8, 15),
        ("c", 15, None),
    ]
    assert merge_snapshots({22: "d"})[2:] == [("c", 15, 22), ("d", 22, None)]
    with pytest.raises(InputError, match="needs 2024-01-01"):
        merge_snapshots({22: "e"})


def test_manual_ledger_entry_suppresses_phone_and_keeps_seq_unique(
    spark, tmp_path, out
):
    ledger = LedgerStore(spark, f"{out}/ledger")
    first_run_df = audience.build_broadcast_audience(
        spark, write_small_shop(tmp_path / "before", send_ledger=[]), output_dir=out
    )
    assert collect_sorted_rows(first_run_df, "phone") == list(
        zip(["05000001", "50000003", "50000006", "50000007"])
    )

    manual_entry = {"seq": 1, "phone": "05000001", "cooldown_until": "2024-01-25"}
    shop_dir = write_small_shop(tmp_path / "after", send_ledger=[manual_entry])
    audience.build_broadcast_audience(
        spark, shop_dir, run_date=TOMORROW, output_dir=out
    )
    assert collect_sorted_rows(ledger.read(), "seq") == list(zip(range(1, 6)))
    rerun_df = audience.build_broadcast_audience(spark, shop_dir, output_dir=out)
    assert collect_sorted_rows(rerun_df, "phone") == list(
        zip(["50000003", "50000006", "50000007"])
    )

    Path(shop_dir, "send_ledger.parquet").unlink()
    assert collect_sorted_rows(
        audience.build_broadcast_audience(spark, shop_dir, output_dir=out)
    ) == collect_sorted_rows(rerun_df)


def test_previous_day_batch_is_suppressed_from_final_list_and_reported_in_cooldowns(
    spark, tmp_path, out
):
    snapshot_fields = {"snapshot_date": YESTERDAY}
    records = [
        snapshot_fields
        | person(n)
        | {"customer_row": n, "contact_phone": f"6000000{n}"}
        for n in (1, 3)
    ]
    shop_dir = write_small_shop(
        tmp_path / "shop",
        customer_snapshots=records,
        export_lines=export_lines(YESTERDAY)[:2],
    )
    assert collect_sorted_rows(
        audience.daily_cycle_catch_up(spark, shop_dir, output_dir=out), "phone"
    ) == [("60000001",)]
    final_df = audience.finalize_broadcast(spark, shop_dir, output_dir=out)
    assert collect_sorted_rows(final_df, "phone") == [("50000010",), ("60000003",)]
    cooldowns_df = audience.active_cooldowns(spark, shop_dir, output_dir=out)
    assert collect_sorted_rows(cooldowns_df, "phone") == [("50000004",), ("60000001",)]


def test_late_export_fails_catch_up_until_skipped(spark, tmp_path, out):
    sent_rows = collect_sorted_rows(
        audience.daily_cycle_catch_up(
            spark, write_small_shop(tmp_path / "before"), output_dir=out
        )
    )
    shop_dir = write_small_shop(
        tmp_path / "after",
        export_lines=export_lines(YESTERDAY) + export_lines(RUN_DATE),
    )
    with pytest.raises(InputError, match="2024-01-15 arrived after 2024-01-16"):
        audience.daily_cycle_catch_up(spark, shop_dir, output_dir=out)
    for skip_dates in ([YESTERDAY], []):
        assert (
            collect_sorted_rows(
                audience.daily_cycle_catch_up(
                    spark, shop_dir, skip_dates, output_dir=out
                )
            )
            == sent_rows
        )
    assert LedgerStore(spark, f"{out}/ledger").skipped_days() == [YESTERDAY]

    summaries_df = audience.daily_run_summary(spark, shop_dir, output_dir=out)
    assert collect_sorted_rows(summaries_df, "run_date", "is_stale", "final_size") == [
        (YESTERDAY, True, 1),
        (RUN_DATE, False, 4),
    ]
    assert spark.read.parquet(f"{out}/approval/{RUN_DATE}/new_members").count() == 2
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/approval/{RUN_DATE}/same_day_buyers"), "phone"
    ) == [("50000007",)]


def test_exported_staff_ledger_can_be_edited_and_reimported(spark, tmp_path, out):
    shop_dir = write_small_shop(
        tmp_path / "shop", export_lines=export_lines(RUN_DATE) + export_lines(TOMORROW)
    )
    Path(shop_dir, "send_ledger.parquet").unlink()
    first_run_rows = collect_sorted_rows(
        audience.export_staff_ledger(spark, shop_dir, RUN_DATE, output_dir=out)
    )
    rerun_df = audience.export_staff_ledger(
        spark, shop_dir, RUN_DATE, f"{out}/ledger_csv", output_dir=out
    )
    assert (
        len(first_run_rows) == 4
        and collect_sorted_rows(rerun_df) == first_run_rows
        and len(read_csv_records(f"{out}/{RUN_DATE}/upload_list")) == 4
    )

    records = read_csv_records(f"{out}/ledger_csv")
    records[0]["備註"] = "called back"
    with open(tmp_path / "edited.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [records[0], *(record.values() for record in records)]
        )
    next_day_df = audience.export_staff_ledger(
        spark, shop_dir, TOMORROW, file.name, output_dir=out
    )
    assert collect_sorted_rows(
        next_day_df, "entry_no", "phone", "send_date", "customer_value", "note"
    ) == [
        (1, "05000001", "2024-01-16", "潛在新客", "called back"),
        (2, "50000003", "2024-01-16", "潛在新客", None),
        (3, "50000010", "2024-01-16", "潛在新客", None),
        (4, "50000006", "2024-01-16", "潛在新客", None),
        (5, "50000007", "2024-01-17", "潛在新客", None),
    ]
    assert (
        collect_sorted_rows(
            LedgerStore(spark, f"{out}/ledger").read(), "customer_value"
        )
        == [("prospect",)] * 5
    )
