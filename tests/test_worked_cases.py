"""Check reports and audits against hand-calculated results. All personal data and malformed values are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pytest import approx

from cartwake.queries import audits, effectiveness, inputs, targeting
from tests.helpers import collect_sorted_rows
from tests.shops import make_member_id, write_shop


def january(day):
    return date(2024, 1, day)


def send(seq, day, person_id, tier, customer_value, **overrides):
    """Build a send ledger row for `person_id` in the batch for the given day in January."""
    contact_fields = {
        "full_name": f"Person {person_id}",
        "email": f"p{person_id}@example.test",
        "phone": f"5000000{person_id}",
    }
    date_fields = {
        "send_date": str(january(day)),
        "cooldown_until": str(january(day + 10)),
        "batch": f"day {day}",
    }
    return (
        {"seq": seq, "tier": tier, "customer_value": customer_value}
        | date_fields
        | contact_fields
        | overrides
    )


def order(order_id, day, person_id, amount, **overrides):
    defaults = {
        "customer_name": f"Person {person_id}",
        "email": f"p{person_id}@example.test",
        "status": "paid",
    }
    return (
        {"order_id": order_id, "order_date": str(january(day)), "amount": str(amount)}
        | defaults
        | overrides
    )


def visit(row_id, day, person_id, event_count, **overrides):
    id_fields = {
        "row_id": row_id,
        "export_date": january(day),
        "user_id": make_member_id(person_id),
        "stream_name": "demoshop",
    }
    return (
        id_fields
        | {"event_count": str(event_count), "key_events": "1", "purchase_revenue": "0"}
        | overrides
    )


def make_customer(customer_row, day, person_id, **overrides):
    record = {
        "customer_row": customer_row,
        "snapshot_date": january(day),
        "customer_id": make_member_id(person_id),
    }
    return (
        record
        | {
            "email": f"p{person_id}@example.test",
            "contact_phone": f"5000000{person_id}",
        }
        | overrides
    )


@pytest.fixture(scope="module")
def campaign_dir(tmp_path_factory):
    """Eight sends with four orders attributed to three of them, giving an overall conversion rate of 50 percent."""
    return write_shop(
        tmp_path_factory.mktemp("campaign"),
        send_ledger=[
            send(1, 1, 1, "Tier A", "vip"),  # Matches orders 1 and 2
            send(
                2, 1, 2, "Tier A", "key"
            ),  # Matches order 3 by name; order 4 matches by email five days after the send
            send(3, 1, 3, "Tier C", "regular"),
            send(4, 1, 4, "Tier C", "regular"),  # Opts out after the send
            send(
                5, 7, 1, "Tier A", "vip"
            ),  # Cooldown breach: six days after the previous send
            send(
                6, 7, 5, "Tier B", "regular", full_name="Person 2"
            ),  # Same name as person 2; already opted out
            send(7, 8, 6, "Tier A", "regular"),  # Matches order 5
            send(8, 12, 7, "Tier B", None),  # Has an unpaid order on the send date
        ],
        shop_orders=[
            order(1, 1, 1, 100),
            order(2, 3, 1, 200),
            order(3, 4, 2, 60, email="other@example.test"),
            order(4, 6, 2, 1000),
            order(5, 10, 6, 40),
            order(6, 12, 7, 9, status="pending"),
        ],
        opt_out_lists=[
            {"list_date": january(day), "cell_a": phone}
            for day, phones in {
                2: ["5000 0005"],
                9: ["50000004"],
                13: ["50000004", "50000005"],
            }.items()
            for phone in phones
        ],
    )


def test_conversion_rate_and_lift_per_segment(spark, campaign_dir):
    assert collect_sorted_rows(effectiveness.segment_cvr(spark, campaign_dir)) == [
        ("customer_value", "key", 1, 1, 100, 2, None),
        ("customer_value", "regular", 4, 1, 25, 0.5, None),
        ("customer_value", "vip", 2, 2, 100, 2, None),
        ("tier", "Tier A", 4, 4, 100, 2, True),
        ("tier", "Tier B", 2, 0, 0, 0, None),
        ("tier", "Tier C", 2, 0, 0, 0, None),
    ]


def test_flag_and_target_thresholds_are_exclusive(spark, tmp_path):
    # Tier A converts at 10 percent and Tier C at 1 percent. The overall rate is 8/120, so Tier A's lift is 1.5.
    segments = (
        [("Tier A", "vip")] * 10
        + [("Tier C", "regular")] * 100
        + [("Tier B", "regular")] * 10
    )
    buyer_ids = [0, 10, *range(110, 116)]
    shop_dir = write_shop(
        tmp_path,
        send_ledger=[
            send(person_id, 1, person_id, *segment)
            for person_id, segment in enumerate(segments)
        ],
        shop_orders=[
            order(person_id, 1 if i % 2 else 4, person_id, 1)
            for i, person_id in enumerate(buyer_ids)
        ],
    )
    flags = effectiveness.recommendation_flags(spark, shop_dir).collect()
    assert [(flag.observed, flag.raised) for flag in flags] == [
        (percent, False) for percent in (10, 1, 50, 50, 10)
    ]
    tier_a_df = effectiveness.segment_cvr(spark, shop_dir).filter("segment = 'Tier A'")
    assert collect_sorted_rows(tier_a_df, "lift", "meets_target") == [(1.5, False)]


def test_insight_review_ranks_within_topics_and_adds_recommendations(
    spark, campaign_dir, out
):
    assert collect_sorted_rows(
        effectiveness.daily_insight_review(spark, campaign_dir, output_dir=out)
    ) == [
        ("batch", "day 1", None, 75, 2, "excellent"),
        ("batch", "day 12", None, 0, 3, "review"),
        ("batch", "day 7", None, 0, 3, "review"),
        ("batch", "day 8", None, 100, 1, "excellent"),
        ("customer_value", "key", None, 100, 1, None),
        ("customer_value", "regular", None, 25, 3, None),
        ("customer_value", "vip", None, 100, 1, None),
        ("non_converters", "Tier A", "key", 0, 4, None),
        ("non_converters", "Tier A", "regular", 0, 4, None),
        ("non_converters", "Tier A", "vip", 0, 4, None),
        ("non_converters", "Tier B", "regular", 100, 1, None),
        ("non_converters", "Tier B", None, 100, 1, None),
        ("non_converters", "Tier C", "regular", 100, 1, None),
        ("overall", None, None, 50, 1, "excellent"),
        ("revenue", "key", None, 15, 2, None),
        ("revenue", "regular", None, 10, 3, None),
        ("revenue", "vip", None, 75, 1, None),
        ("signal", "late_days_dominant", None, 75, 3, "follow_up"),
        ("signal", "same_day_dominant", None, 25, 4, None),
        ("signal", "tier_a_high", None, 100, 1, "lower_tier_a"),
        ("signal", "tier_c_near_zero", None, 0, 5, "raise_tier_c"),
        ("signal", "top_values_convert", None, 100, 1, "vip_offers"),
        ("tier", "Tier A", None, 100, 1, None),
        ("tier", "Tier B", None, 0, 2, None),
        ("tier", "Tier C", None, 0, 2, None),
        ("timing", "0", None, 25, 2, None),
        ("timing", "1", None, 0, 4, None),
        ("timing", "2", None, 50, 1, None),
        ("timing", "3", None, 25, 2, None),
    ]
    assert len(list(Path(out).glob("insights_*/*/_SUCCESS"))) == 7


def test_longer_attribution_window_can_replace_name_match_with_email_match(
    spark, campaign_dir
):
    sweep_df = effectiveness.attribution_window_sweep(
        spark, campaign_dir, lengths=(0, 2, 3, 5)
    )
    assert collect_sorted_rows(sweep_df) == [
        (0, 8, 1, 0, 1, 12.5, 100),
        (2, 8, 3, 0, 2, 37.5, 340),
        (3, 8, 4, 1, 3, 50, 400),
        (5, 8, 4, 0, 3, 50, 1340),
    ]


def test_follow_up_list_includes_only_old_unconverted_sends_to_eligible_phones(
    spark, campaign_dir
):
    assert collect_sorted_rows(
        effectiveness.follow_up_list(spark, campaign_dir), "seq", "days_since_send"
    ) == [(3, 15)]


def test_rolling_cvr_window_covers_current_and_six_preceding_days(spark, campaign_dir):
    assert collect_sorted_rows(
        effectiveness.rolling_cvr_trend(spark, campaign_dir)
        .filter("tier = 'Tier A'")
        .drop("tier")
    ) == [
        (january(1), 2, 3, 2, 3, 360, 150),
        (january(7), 1, 0, 3, 3, 360, 100),
        (january(8), 1, 1, 2, 1, 40, 50),
    ]


def test_message_fatigue_counts_second_messages_separately(spark, campaign_dir):
    fatigue_df = effectiveness.message_fatigue(spark, campaign_dir)
    assert collect_sorted_rows(fatigue_df) == [
        (1, False, 7, 3, approx(300 / 7), 400),
        (2, True, 1, 0, 0, 0),
    ]


def test_audits_detect_cooldown_and_opt_out_breaches(spark, campaign_dir):
    assert collect_sorted_rows(
        audits.cooldown_breach_audit(spark, campaign_dir),
        "seq",
        "previous_seq",
        "gap_days",
    ) == [(5, 1, 6)]
    breaches_df = audits.opt_out_breach_audit(spark, campaign_dir)
    assert collect_sorted_rows(breaches_df, "seq", "list_date", "well_formed") == [
        (6, january(2), False)
    ]
    assert sorted(
        collect_sorted_rows(audits.opt_out_list_changes(spark, campaign_dir))
    ) == [
        (january(2), "50000005", "added"),
        (january(9), "50000004", "added"),
        (january(9), "50000005", "dropped"),
        (january(13), "50000005", "restored"),
    ]


def test_audits_flag_same_day_and_ambiguous_name_conversions(spark, campaign_dir):
    same_day_df = (
        audits.same_day_send_audit(spark, campaign_dir)
        .filter("suspect_sends > 0")
        .drop("batch_date")
    )
    assert collect_sorted_rows(same_day_df) == [
        ("day 1", 4, 1, 3, 2, 300, approx(100 / 3)),
        ("day 12", 1, 1, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(audits.name_match_audit(spark, campaign_dir)) == [
        ("person 2", 1, 1, 60, 1, 2, True)
    ]


@pytest.fixture(scope="module")
def visits_dir(tmp_path_factory):
    """Two non-overlapping activity exports, plus orders for the dates covered by the second."""
    return write_shop(
        tmp_path_factory.mktemp("visits"),
        visitor_activity=[
            visit(1, 8, 1, 50),
            visit(2, 8, 1, 5),
            visit(3, 8, 2, 40),
            visit(4, 8, 3, 4),
            visit(5, 11, 1, 9, transactions="1", purchase_revenue="30"),
            visit(6, 11, 1, 9, transactions="1", purchase_revenue="20"),
            visit(7, 11, 3, 20),
            visit(8, 11, 4, 1, purchase_revenue="-5"),
            visit(9, 11, 5, 1, transactions="1", purchase_revenue="7"),
            visit(10, 11, 6, 30),
            visit(11, 11, 7, 30),
        ],
        customer_snapshots=[
            *(make_customer(person_id, 1, person_id) for person_id in (1, 3, 4)),
            make_customer(5, 1, 5, email=" P3@example.test"),
            make_customer(6, 1, 5),
            make_customer(7, 15, 6),
        ],
        shop_orders=[
            order(1, 8, 1, 10),
            order(2, 10, 1, 40),
            order(3, 11, 1, 9),
            order(4, 9, 3, 8),
            order(5, 9, 6, 1),
        ],
    )


def test_tier_transitions_use_next_non_overlapping_export(spark, visits_dir):
    assert collect_sorted_rows(targeting.tier_transitions(spark, visits_dir)) == [
        ("Tier A", "absent", 1, 50),
        ("Tier A", "purchaser", 1, 50),
        ("idle", "Tier B", 1, 100),
    ]


def test_snapshot_older_than_seven_days_is_stale(spark, visits_dir):
    assert sorted(
        collect_sorted_rows(audits.snapshot_staleness(spark, visits_dir))
    ) == [
        (january(8), january(1), 7, False, 2, 1, 0),
        (january(11), january(1), 10, True, 3, 2, 1),
    ]


def test_purchase_reconciliation_reports_each_status(spark, visits_dir, out):
    assert collect_sorted_rows(
        audits.reconcile_tracked_purchases(spark, visits_dir, output_dir=out)
    ) == [
        (january(11), make_member_id(1), 2, 50, 2, 50, "agreed", None),
        (january(11), make_member_id(3), 0, 0, 1, 8, "untracked", "Tier B"),
        (january(11), make_member_id(4), 0, -5, 0, 0, "unbooked", None),
        (january(11), make_member_id(5), 1, 7, 1, 8, "differs", None),
    ]
    assert Path(out, "purchase_reconciliation", "export_date=2024-01-11").is_dir()
    assert sorted(collect_sorted_rows(spark.read.parquet(f"{out}/tiered_buyers"))) == [
        (january(8), 0),
        (january(11), 1),
    ]


def test_trial_report_compares_treatment_and_holdout_groups(spark, tmp_path, out):
    assignments = (
        [("Tier A", False)] * 4
        + [("Tier A", True)] * 2
        + [("Tier B", False), ("Tier B", None)]
    )
    candidates = [
        {
            "trial_id": person_id,
            "trial_date": january(1),
            "email": f"p{person_id}@example.test",
            "tier": tier,
            "held_out": held_out,
        }
        for person_id, (tier, held_out) in enumerate(assignments)
    ]
    orders = [
        order(1, 1, 0, 40),
        order(2, 4, 1, 40),
        order(3, 2, 2, 15),
        order(4, 3, 2, 25),
        order(5, 5, 4, 99),
    ]
    shop_dir = write_shop(tmp_path, trial_candidates=candidates, trial_orders=orders)
    effectiveness.holdout_trial_report(spark, shop_dir, output_dir=out)
    assert [
        row[1:]
        for row in collect_sorted_rows(spark.read.parquet(f"{out}/trial_report"))
    ] == [
        approx(("all", 5, 2, 0.6, 0.06**0.5, 24, 96**0.5, 3, 120, "helps")),
        approx(("Tier A", 4, 2, 0.75, 0.25, 30, 10, 3, 120, "helps")),
        ("Tier B", 1, 0, *[None] * 6, "unclear"),
    ]


def test_sessions_split_on_gap_over_30_minutes_or_export_boundary(spark, tmp_path):
    event_specs = [(1, 23, 50, "view"), (2, 0, 20, "signup"), (2, 0, 51, "purchase")]
    events = [
        {
            "user_id": 1,
            "ts": datetime(2024, 1, *ts_parts),
            "event_type": event_type,
            "value": 5.0,
        }
        for *ts_parts, event_type in event_specs
    ]
    assert collect_sorted_rows(
        inputs.activity_from_events(spark, write_shop(tmp_path, events=events)).drop(
            "user_id"
        )
    ) == [
        (january(2), 1, 1, 0, 0, 0, 0),
        (january(3), 3, 2, 900, 5, 1, 1),
        (january(4), 3, 2, 900, 5, 1, 1),
        (january(5), 2, 2, 0, 5, 1, 1),
    ]


def test_writes_invalid_row_ids_and_order_extract_with_header(spark, tmp_path, out):
    lines = [
        "header",
        f"{make_member_id(1)},demoshop",
        "anonymous,demoshop",
        f"{make_member_id(1)},another shop",
    ]
    shop_dir = write_shop(
        tmp_path,
        export_lines=[
            {
                "file_name": "a.csv",
                "line_no": line_no,
                "export_date": january(17),
                "line_text": text,
            }
            for line_no, text in enumerate(lines, 1)
        ],
        visitor_activity=[
            visit(1, 8, 1, 5),
            visit(2, 8, 1, 5, user_id="x"),
            visit(3, 8, 1, 5, purchase_revenue="nan"),
        ],
        customer_snapshots=[
            make_customer(1, 1, 1, contact_phone="12"),
            make_customer(2, 1, 2),
            make_customer(3, 1, 2),
        ],
        send_ledger=[
            send(1, 1, 1, None, None, cooldown_until="tbc"),
            send(2, 1, 1, None, None),
        ],
        shop_orders=[order(1, 15, 1, "HK$5"), order(2, 15, 1, 5, order_date="soon")],
    )
    for job in (
        inputs.export_ingest_counts,
        inputs.input_quality_report,
        inputs.extract_recent_orders,
    ):
        job(spark, shop_dir, output_dir=out)

    quarantined_df = spark.read.parquet(f"{out}/quarantined_records")
    assert collect_sorted_rows(quarantined_df, "line_no", "reason") == [
        (3, "bad_id"),
        (4, "other_stream"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/failed_checks")) == [
        ("activity_member_id", 2),
        ("activity_revenue", 3),
        ("customer_phone", 1),
        ("customer_repeated_id", 2),
        ("customer_repeated_id", 3),
        ("ledger_dates", 1),
        ("ledger_repeated_send", 2),
        ("order_amount", 1),
        ("order_date", 2),
    ]
    (extract_path,) = Path(out, "recent_orders").glob("*.csv")
    assert list(csv.reader(extract_path.read_text().splitlines())) == [
        ["order_date", "customer_name", "email", "amount"],
        ["2024-01-15", "Person 1", "p1@example.test", "0.00"],
    ]
