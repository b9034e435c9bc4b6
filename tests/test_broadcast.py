"""Tests for daily audience selection on a dataset small enough to verify by hand. All personal data is synthetic."""

import csv
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from cartwake import Rules, Wording
from cartwake.plans import daily, reports
from cartwake.queries import audience, audits
from cartwake.queries.shop import ShopContext
from cartwake.schemas import REVIEW_COLUMNS
from cartwake.sources.ledger_store import LedgerStore
from cartwake.sources.tables import InputError
from tests.helpers import configured, collect_sorted_rows
from tests.shops import RUN_DATE, drop_column, make_member_id, write_shop

# (member number, event count, key events, phone), with the scenario each row covers.
PEOPLE = [
    (
        1,
        40,
        1,
        "+852 0500-0001",
    ),  # Tier A, so outranks member 2, who has the same phone and more events
    (2, 90, 0, "05000001"),
    (3, 39, 9, "50000003"),  # Tier B; the cooldown ended yesterday
    (4, 20, 0, "50000004"),  # the cooldown ends today; also opted out
    (5, 19, 1, "50000005"),  # opted out
    (
        6,
        5,
        0,
        "50000006",
    ),  # Tier C; malformed opt-out is ignored; another customer with the same name ordered today
    (7, 50, 1, "50000007"),  # ordered today
    (8, 4, 9, "50000008"),  # too few events
    (9, 50, 1, "123"),  # no valid phone
    (10, 5, 0, None),  # new member without orders
    (11, 50, 1, None),  # new member with an order
]


def person(number):
    return {
        "customer_id": make_member_id(number),
        "full_name": f"Person {number}",
        "email": f"p{number}@example.test",
    }


def export_lines(export_date):
    records = (
        f"{make_member_id(number)},demoshop,ns,{events},1,1,0,0,1,{key_events}"
        for number, events, key_events, _ in PEOPLE
    )
    file_metadata = {"file_name": f"{export_date}.csv", "export_date": export_date}
    return [
        file_metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["header", *records], 1)
    ]


def write_small_shop(folder, **overrides):
    visits = [
        {
            "row_id": number,
            "export_date": RUN_DATE,
            "user_id": make_member_id(number),
            "stream_name": "demoshop",
        }
        | {"event_count": str(events), "key_events": str(key_events)}
        for number, events, key_events, _ in PEOPLE
    ]
    same_day_order = {"order_date": str(RUN_DATE), "status": "pending"}
    tables = {
        "visitor_activity": visits,
        "export_lines": export_lines(RUN_DATE),
        "customer_snapshots": [
            person(number)
            | {
                "customer_row": number,
                "snapshot_date": RUN_DATE,
                "contact_phone": phone,
            }
            for number, _, _, phone in PEOPLE
            if phone
        ],
        "member_profiles": [
            person(n) | {"phone": f"500000{n}", "order_count": n - 10} for n in (10, 11)
        ],
        "send_ledger": [
            {
                "seq": 7,
                "phone": "50000003",
                "cooldown_until": "2024-01-15",
                "batch": "b",
            },
            {
                "seq": 9,
                "phone": " 50000004",
                "cooldown_until": "2024/01/16",
                "batch": "b",
            },
        ],
        "opt_out_lists": [
            {"list_date": RUN_DATE, "cell_a": cell}
            for cell in ("50000004", "50000005", "5000 0006")
        ],
        "shop_orders": [
            same_day_order
            | {"order_id": 1, "customer_name": " PERSON 7", "email": "P7@example.test"},
            same_day_order
            | {
                "order_id": 2,
                "customer_name": "Person 6",
                "email": "namesake@example.test",
            },
        ],
    }
    return write_shop(folder, **tables | overrides)


@pytest.fixture
def shop_dir(tmp_path):
    return write_small_shop(tmp_path / "shop")


def read_csv_records(folder):
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_first_matching_suppression_rule_takes_precedence(spark, shop_dir):
    decisions = dict(
        collect_sorted_rows(
            audience.suppression_decisions(spark, shop_dir), "row_id", "decision"
        )
    )
    assert decisions == {
        1: "send",
        2: "duplicate",
        3: "send",
        4: "cooldown",
        5: "opt_out",
        6: "send",
        7: "send",
    }


def test_finalize_broadcast_writes_lists_and_run_summary(spark, shop_dir, out):
    final_df = audience.finalize_broadcast(spark, shop_dir, output_dir=out)
    assert collect_sorted_rows(
        final_df, "priority", "phone", "tier", "is_new_member"
    ) == [
        (1, "05000001", "Tier A", False),
        (2, "50000003", "Tier B", False),
        (3, "50000010", "Tier B", True),
        (4, "50000006", "Tier C", False),
    ]
    assert read_csv_records(f"{out}/upload_list")[0] == {
        "country_code": "852",
        "phone": "05000001",
    }
    assert tuple(read_csv_records(f"{out}/review_list")[0]) == REVIEW_COLUMNS
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/same_day_buyers"), "full_name", "first_order_id"
    ) == [("Person 7", 1)]
    assert spark.read.parquet(f"{out}/run_summary").first().asDict() == {
        "run_date": RUN_DATE,
        "activity_from": date(2024, 1, 13),
        "activity_to": date(2024, 1, 15),
        "snapshot_date": RUN_DATE,
        "is_stale": False,
        "activity_rows": 11,
        "tier_a": 4,
        "tier_b": 3,
        "tier_c": 3,
        "unmatched_ids": 2,
        "matched_with_phone": 7,
        "new_members": 1,
        "candidates": 8,
        "excluded_cooldown": 1,
        "excluded_opt_out": 1,
        "excluded_duplicate": 1,
        "audience_size": 5,
        "excluded_same_day": 1,
        "final_size": 4,
    }


def test_review_list_uses_configured_headers_and_labels(spark, shop_dir, out):
    review_df = audience.export_review_list(spark, shop_dir, output_dir=out).filter(
        "list_order = 3"
    )
    assert collect_sorted_rows(
        review_df, "phone", "customer_value", "sessions", "order_count", "message_type"
    ) == [("50000010", "潛在新客", None, "0", "品牌介紹 + 首購優惠碼")]
    assert ",".join(read_csv_records(f"{out}/review_list")[0]) == (
        "全名,WhatsApp電話,電郵,意向程度,客戶價值,GA4_事件數,GA4_關鍵事件數,GA4_工作階段,累積消費金額,總訂單數,建議訊息類型,顧客ID"
    )
    custom_rules = Rules(
        wording=Wording({"phone": "Tel."}, {"prospect": "New"}, {"vip": "Call them"})
    )
    assert (
        audience.export_review_list(
            spark, shop_dir, output_dir=out, rules=custom_rules
        ).count()
        == 4
    )
    first_record = read_csv_records(f"{out}/review_list")[0]
    assert (
        first_record["Tel."],
        first_record["customer_value"],
        first_record["message_type"],
    ) == ("05000001", "New", "first_order")


def test_ignored_opt_outs_are_checked_against_final_list(spark, tmp_path):
    opt_out_rows = [
        {"list_date": RUN_DATE, "cell_a": cell}
        for cell in ("5000 0004", "5000 0006", "5000 0007", "5000 0010")
    ]
    ignored_df = audits.ignored_opt_outs(
        spark, write_small_shop(tmp_path, opt_out_lists=opt_out_rows)
    )
    on_list = dict(collect_sorted_rows(ignored_df, "phone", "on_list"))
    assert on_list == {
        "50000004": False,
        "50000006": True,
        "50000007": False,
        "50000010": True,
    }


def test_rules_override_thresholds_and_enable_opt_out_repair(spark, shop_dir):
    rules = replace(Rules(), tier_a_events=39, tier_c_events=4, repair_opt_outs=True)
    tier_by_phone = dict(
        collect_sorted_rows(
            ShopContext(spark, shop_dir, rules=rules).screening().recipients,
            "phone",
            "tier",
        )
    )
    assert tier_by_phone == {
        "05000001": "Tier A",
        "50000003": "Tier A",
        "50000007": "Tier A",
        "50000008": "Tier C",
    }


def test_permissive_id_pattern_still_drops_totals_rows(spark, tmp_path):
    visits = [
        {"user_id": user_id, "stream_name": "my shop"}
        for user_id in (" u1 ", "GrandTotal", "u 2")
    ]
    rules = Rules(stream_token="my shop", member_id_pattern=r"\w+")
    shop = ShopContext(
        spark, write_shop(tmp_path, visitor_activity=visits), rules=rules
    )
    assert collect_sorted_rows(shop.activity, "user_id") == [("u1",)]


def test_lists_preserve_priority_order_across_part_files(spark, sample_dir, out):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        recipients = (
            audience.build_broadcast_audience(spark, sample_dir, output_dir=out)
            .orderBy("priority")
            .collect()
        )
    assert len(list(Path(out, "upload_list").glob("*.csv"))) > 1
    for name in ("review_list", "upload_list"):
        assert [record["phone"] for record in read_csv_records(f"{out}/{name}")] == [
            row.phone for row in recipients
        ]


def test_rerun_is_idempotent_and_empty_rerun_clears_previous_output(
    spark, shop_dir, tmp_path, out
):
    ledger = LedgerStore(spark, f"{out}/ledger")
    first_run, second_run = (
        collect_sorted_rows(
            audience.build_broadcast_audience(spark, shop_dir, output_dir=out)
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert sorted(collect_sorted_rows(ledger.read(), "seq")) == [
        (7,),
        (9,),
        (10,),
        (11,),
        (12,),
        (13,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/unmatched_ids"), "user_id"
    ) == [(make_member_id(10),), (make_member_id(11),)]

    audience.build_broadcast_audience(
        spark, write_small_shop(tmp_path / "quiet", visitor_activity=[]), output_dir=out
    )
    assert read_csv_records(f"{out}/upload_list") == [] and ledger.read().count() == 2


def test_missing_ledger_applies_no_cooldowns(spark, tmp_path, out):
    shop_dir = write_small_shop(tmp_path / "shop", opt_out_lists=[])
    Path(shop_dir, "send_ledger.parquet").unlink()
    assert (
        audience.build_broadcast_audience(spark, shop_dir, output_dir=out).count() == 6
    )
    assert collect_sorted_rows(LedgerStore(spark, f"{out}/ledger").read(), "seq") == [
        (seq,) for seq in range(1, 7)
    ]


@pytest.mark.parametrize(
    "job",
    [
        audience.finalize_broadcast,
        audience.same_day_buyer_removals,
        audience.export_review_list,
        audience.daily_cycle,
        audience.daily_run_summary,
        audience.export_staff_ledger,
    ],
)
def test_missing_orders_input_fails_before_writing(spark, shop_dir, out, job):
    Path(shop_dir, "shop_orders.parquet").unlink()
    with pytest.raises(InputError, match="shop_orders is missing"):
        job(spark, shop_dir, output_dir=out)
    assert not Path(out).exists()


@pytest.mark.parametrize(
    "name, column",
    [("customer_snapshots", "member_phone"), ("send_ledger", "cooldown_until")],
)
def test_missing_input_column_fails_before_writing(spark, shop_dir, out, name, column):
    drop_column(shop_dir, name, column)
    with pytest.raises(InputError, match=column):
        audience.daily_cycle(spark, shop_dir, output_dir=out)
    assert not Path(out).exists()


def test_send_history_report_fills_missing_columns_with_empty_strings(
    spark, shop_dir, out
):
    drop_column(shop_dir, "send_ledger", "batch")
    send_log_df = audience.send_history_report(spark, shop_dir)
    assert collect_sorted_rows(send_log_df, "seq", "batch", "in_cooldown") == [
        (7, "", False),
        (9, "", True),
    ]

    minimal_ledger_df = (
        ShopContext(spark, shop_dir)
        .table("send_ledger")
        .select("cooldown_until", "seq")
    )
    tables = reports.write_send_history_report(minimal_ledger_df, RUN_DATE, out)
    assert collect_sorted_rows(tables["send_log"], "phone", "note") == [
        ("", ""),
        ("", ""),
    ]
    assert collect_sorted_rows(tables["cooldown_status"]) == [
        (RUN_DATE, True, None, 1, 0)
    ]


def test_daily_cycle_records_only_final_list_and_is_idempotent(spark, shop_dir, out):
    runs = (
        audience.daily_cycle(spark, shop_dir, RUN_DATE, output_dir=out)
        for _ in range(2)
    )
    first_run, second_run = (
        collect_sorted_rows(new_entries_df, "seq", "phone") for new_entries_df in runs
    )
    assert (
        first_run
        == second_run
        == [(10, "05000001"), (11, "50000003"), (12, "50000010"), (13, "50000006")]
    )
    day_dir = f"{out}/{RUN_DATE}"
    assert (
        spark.read.parquet(f"{day_dir}/effectiveness_{RUN_DATE}/key_figures")
        .first()
        .sent
        == 2
    )
    assert spark.read.parquet(f"{day_dir}/send_log").count() == 6
    assert [
        record["phone"] for record in read_csv_records(f"{out}/ledger_csv")[2:]
    ] == [phone for _, phone in first_run]
    review_df = spark.read.parquet(f"{day_dir}/insights_{RUN_DATE}/review")
    assert collect_sorted_rows(
        review_df.filter("topic = 'batch'"), "segment", "advice"
    ) == [("b", "review")]
    summary_df = spark.read.parquet(f"{day_dir}/run_summary")
    assert collect_sorted_rows(summary_df, "activity_from", "is_stale") == [
        (date(2024, 1, 13), False)
    ]


def test_backfill_skips_completed_days_reruns_incomplete_day_and_expires_cooldown_on_day_11(
    spark, tmp_path, out
):
    days = [RUN_DATE + timedelta(days=day_offset) for day_offset in (1, 11, 12)]
    shop = ShopContext(
        spark,
        write_small_shop(
            tmp_path / "shop",
            export_lines=[line for day in days for line in export_lines(day)],
        ),
    )

    def run_backfill(max_days=None):
        contacts = shop.contacts("member_profiles", "shop_orders")
        ledger = LedgerStore(spark, f"{out}/ledger")
        return daily.catch_up(
            shop.table("export_lines"), contacts, ledger, out, max_days=max_days
        )

    assert run_backfill(max_days=2) == days[:2]
    next(Path(out, "ledger").glob(f"*{days[1]}/*/_SUCCESS")).unlink()
    assert run_backfill() == days[1:]
    assert run_backfill() == []
    sends_df = LedgerStore(spark, f"{out}/ledger").read().filter("phone = '05000001'")
    assert collect_sorted_rows(sends_df, "seq", "send_date") == [
        (2, date(2024, 1, 17)),
        (7, date(2024, 1, 28)),
    ]
