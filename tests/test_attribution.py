"""Tests for order attribution on datasets small enough to verify by hand. All personal data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwake import Rules
from cartwake.operators import attribution, metrics
from cartwake.plans.reports import write_effectiveness_report
from cartwake.queries import effectiveness
from cartwake.queries.shop import ShopContext
from tests.helpers import create_df, sort_rows, collect_sorted_rows
from tests.shops import write_shop

LEDGER_ROWS = [
    (
        1,
        "b1",
        "2024-01-10",
        "Ann One",
        "ann@example.test",
        "50000001",
        "Tier A",
    ),  # matches two orders by email
    (
        2,
        "b1",
        "2024-01-10",
        "Ann Copy",
        "copy@example.test",
        "50000001",
        "Tier C",
    ),  # duplicate phone
    (
        3,
        "b1",
        "2024-01-11",
        "Bo Two",
        None,
        "50000002",
        "Tier B",
    ),  # matches by name, on the batch's first entry date
    (
        4,
        "b1",
        "2024-01-10",
        "Cy Three",
        "cy@example.test",
        "50000003",
        "Tier C",
    ),  # orders just outside the window
    (5, "b1", "2024-01-10", "Di Four", None, "50000004", "Tier C"),
    (
        6,
        "b2",
        "2024-01-25",
        "Ann One",
        "ann@example.test",
        "50000001",
        "Tier A",
    ),  # converted only in b1
]
ORDER_ROWS = [
    (1, "2024-01-10", "Someone Else", "ANN@example.test", "100"),
    (2, "2024-01-13", "Ann One", "ann@example.test", "50"),
    (3, "2024-01-11", "Ann One", "other@example.test", "999"),
    (4, "2024-01-10", "BO TWO", "bo@example.test", "30"),
    (5, "2024-01-14", "Cy Three", "cy@example.test", "70"),
    (6, "2024-01-09", "Cy Three", "cy@example.test", "70"),
]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    ledger_columns = (
        "seq",
        "batch",
        "send_date",
        "full_name",
        "email",
        "phone",
        "tier",
    )
    order_columns = ("order_id", "order_date", "customer_name", "email", "amount")
    return write_shop(
        tmp_path_factory.mktemp("attribution"),
        send_ledger=[dict(zip(ledger_columns, entry)) for entry in LEDGER_ROWS],
        shop_orders=[
            dict(zip(order_columns, order), status="paid") for order in ORDER_ROWS
        ],
    )


def test_email_match_takes_precedence_and_window_is_inclusive(spark, shop_dir):
    matches_df = effectiveness.attribute_orders(spark, shop_dir)
    assert collect_sorted_rows(
        matches_df, "seq", "order_id", "match_method", "days_to_convert"
    ) == [
        (1, 1, "email", 0),
        (1, 2, "email", 3),
        (3, 4, "name", 0),
    ]


def test_effectiveness_report_tables_are_consistent(spark, shop_dir, out):
    shop = ShopContext(spark, shop_dir)
    tables = write_effectiveness_report(shop.ledger, shop.eligible_orders, "16Jan", out)
    assert collect_sorted_rows(
        tables["batch_summary"],
        "report_order",
        "batch",
        "sent",
        "converted",
        "cvr",
        "revenue",
    ) == [
        (1, "b1", 4, 3, 75, 180),
        (2, "b2", 1, 0, 0, 0),
        (3, None, 5, 3, 60, 180),
    ]
    assert collect_sorted_rows(
        tables["key_figures"], "cvr_label", "per_conversion_label"
    ) == [("60.0%", "HK$60.00")]
    assert collect_sorted_rows(tables["tier_breakdown"]) == [
        ("Tier A", 2, 150, 75),
        ("Tier B", 1, 30, 30),
    ]
    assert collect_sorted_rows(tables["value_breakdown"]) == []
    assert collect_sorted_rows(
        tables["conversion_details"], "order_id", "lag_label"
    ) == [(1, "當天"), (2, "+3天"), (4, "當天")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/effectiveness_16Jan/non_converters"), "seq"
    ) == [(4,)]


def test_unconverted_sends_are_evaluated_per_send(spark, shop_dir):
    assert collect_sorted_rows(
        effectiveness.unconverted_sends(spark, shop_dir), "seq"
    ) == [(4,), (5,), (6,)]


def test_good_rating_bounds_are_inclusive(spark):
    schema = "sent bigint, converted bigint, is_total boolean, batch string, cvr double, revenue decimal(28,2)"
    summary_df = create_df(
        spark, schema, [(0, 0), (1000, 49), (1000, 50), (1000, 100), (1000, 101)]
    )
    ratings = dict(
        collect_sorted_rows(metrics.batch_ratings(summary_df), "converted", "rating")
    )
    assert ratings == {
        0: "review",
        49: "review",
        50: "good",
        100: "good",
        101: "excellent",
    }


# Names and emails share one value pool, and the dates span the Unix epoch, where calendar period indexes change sign.
KEY_STRATEGY = st.sampled_from([None, "a", "b", "a|e"])
DATED_KEYS_STRATEGY = st.tuples(
    KEY_STRATEGY,
    KEY_STRATEGY,
    st.integers(-40, 40).map(lambda days: date(1970, 1, 1) + timedelta(days=days)),
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    send_rows=st.lists(DATED_KEYS_STRATEGY, min_size=20, max_size=30),
    order_rows=st.lists(DATED_KEYS_STRATEGY, min_size=30, max_size=50),
    window_days=st.sampled_from([0, 3, 45]),
)
def test_attribution_matches_brute_force_reference(
    spark, send_rows, order_rows, window_days
):
    expected = []
    for seq, (*send_keys, send_date) in enumerate(send_rows):
        orders_in_window = [
            (order_id, keys)
            for order_id, (*keys, order_date) in enumerate(order_rows)
            if 0 <= (order_date - send_date).days <= window_days
        ]
        email_matches, name_matches = (
            [
                (seq, order_id, method)
                for order_id, keys in orders_in_window
                if keys[key_index] and keys[key_index] == send_keys[key_index]
            ]
            for key_index, method in enumerate(("email", "name"))
        )
        expected += email_matches or name_matches

    send_schema = (
        "seq long, email string, full_name string, batch_date date, batch string"
    )
    sends_df = create_df(
        spark,
        f"{send_schema}, phone string, tier string, customer_value string",
        [(seq, *send, "batch") for seq, send in enumerate(send_rows)],
    )
    orders_df = create_df(
        spark,
        "order_id long, email_key string, name_key string, order_date date, amount decimal(18,2)",
        [(order_id, *order, Decimal(1)) for order_id, order in enumerate(order_rows)],
    )
    attributed_sends_df = attribution.attribute_sends(
        sends_df, orders_df, Rules(attribution_days=window_days)
    )
    matches_df = attribution.attribute_orders(attributed_sends_df, orders_df)
    assert collect_sorted_rows(
        matches_df, "seq", "order_id", "match_method"
    ) == sort_rows(expected)
