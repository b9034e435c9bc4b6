"""Test that the models outperform rule-based baselines on held-out dates and handle malformed or missing data."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartwake.models import sends, thresholds, uplift
from cartwake.models.segments import segment_phones
from cartwake.operators.attribution import attribute_sends
from cartwake.queries import effectiveness_sql, inputs_sql, learning, targeting_sql
from cartwake.queries.cells_sql import blank_to_null
from cartwake.queries.shop import ShopContext
from cartwake.sources.settings import read_rules
from tests.helpers import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)
from tests.shops import write_shop

SCORED_SENDS_SQL = (
    f"FROM ({effectiveness_sql.DATED_OUTCOMES}) WHERE batch_date >= DATE '2024-01-01'"
)


@pytest.fixture(params=["messy_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def with_ledger_details(scored_df, data_dir):
    details_pdf = (
        connect_duckdb(data_dir)
        .sql(f"SELECT seq, tier, event_count {SCORED_SENDS_SQL}")
        .df()
    )
    return pd.DataFrame(scored_df.collect(), columns=scored_df.columns).merge(
        details_pdf, on="seq"
    )


def auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_propensity_model_outperforms_tier_baseline_and_is_calibrated(
    spark, large_dir, out
):
    scored_pdf = with_ledger_details(
        learning.conversion_propensity(spark, large_dir, output_dir=out), large_dir
    )
    model_auc = auc(scored_pdf.probability, scored_pdf.converted)
    tier_auc = auc(
        scored_pdf.tier.map({"Tier A": 2, "Tier B": 1}).fillna(0), scored_pdf.converted
    )
    assert model_auc > tier_auc
    assert 0.7 < scored_pdf.probability.mean() / scored_pdf.converted.mean() < 1.3
    saved_metrics = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{out}/propensity_quality"), "ranking", "auc"
        )
    )
    assert saved_metrics == pytest.approx(
        {"model": model_auc, "tier": tier_auc}, abs=1e-3
    )


def test_revenue_model_outperforms_event_count_baseline_and_is_calibrated(
    spark, large_dir, out
):
    scored_pdf = with_ledger_details(
        learning.expected_send_revenue(spark, large_dir, output_dir=out), large_dir
    )
    actual = scored_pdf.actual_revenue.astype(float)

    def top_quintile_share(column):
        top_index = scored_pdf.sort_values(
            [column, "seq"], ascending=[False, True]
        ).index[: len(scored_pdf) // 5]
        return actual[top_index].sum() / actual.sum()

    assert top_quintile_share("expected_revenue") > top_quintile_share("event_count")
    assert 0.7 < scored_pdf.expected_revenue.sum() / actual.sum() < 1.3
    saved_metrics = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{out}/revenue_quality"), "ranking", "top_fifth_share"
        )
    )
    assert saved_metrics["model"] == pytest.approx(
        top_quintile_share("expected_revenue"), abs=0.01
    )


def write_shop_with_spend_signal(data_dir):
    """Write a synthetic shop where spend is the only predictive feature.

    High spenders convert at 50% with an order amount of 1,000; the rest convert at 10% with an amount of 100.
    """
    ledger = [
        {"seq": -1},
        {"seq": -2, "batch": "odd", "send_date": "2024-01-02", "event_count": "1e18"},
    ]
    orders = []
    for seq in range(1200):
        day = "2023-12-01" if seq < 800 else "2024-01-05"
        is_high_spender = seq % 2
        email = f"p{seq}@example.test"
        entry = {
            "seq": seq,
            "batch": day,
            "send_date": day,
            "phone": str(seq),
            "email": email,
            "tier": "Tier B",
        }
        ledger.append(
            entry | {"total_spend_raw": "HK$80,000" if is_high_spender else "junk"}
        )
        if seq // 2 % (2 if is_high_spender else 10) == 0:
            amount = "1000" if is_high_spender else "100"
            orders.append(
                {
                    "order_id": seq,
                    "order_date": day,
                    "email": email,
                    "amount": amount,
                    "status": "paid",
                }
            )
    return write_shop(data_dir, send_ledger=ledger, shop_orders=orders)


def test_models_recover_known_probabilities_and_revenues_on_held_out_sends(
    spark, tmp_path
):
    shop_dir = write_shop_with_spend_signal(tmp_path)
    probabilities = dict(
        collect_sorted_rows(
            learning.conversion_propensity(spark, shop_dir), "seq", "probability"
        )
    )
    revenues = dict(
        collect_sorted_rows(
            learning.expected_send_revenue(spark, shop_dir), "seq", "expected_revenue"
        )
    )
    assert probabilities.keys() == revenues.keys() == {-2, *range(800, 1200)}
    assert (probabilities[800], probabilities[801]) == pytest.approx(
        (0.1, 0.5), rel=0.05
    )
    assert (revenues[800], revenues[801]) == pytest.approx((10, 500), rel=0.05)


def test_every_held_out_send_has_valid_probability(spark, odd_dir):
    scored_df = learning.conversion_propensity(spark, odd_dir)
    expected_sql = f"SELECT seq, batch_date, hits > 0 AS converted {SCORED_SENDS_SQL}"
    assert_matches_sql(
        scored_df.drop("probability"), connect_duckdb(odd_dir), expected_sql
    )
    assert all(0 <= row.probability <= 1 for row in scored_df.collect())


def test_every_held_out_send_has_finite_expected_revenue(spark, odd_dir):
    scored_df = learning.expected_send_revenue(spark, odd_dir)
    expected_sql = (
        f"SELECT seq, batch_date, earned AS actual_revenue {SCORED_SENDS_SQL}"
    )
    assert_matches_sql(
        scored_df.drop("expected_revenue"), connect_duckdb(odd_dir), expected_sql
    )
    assert all(0 <= row.expected_revenue < math.inf for row in scored_df.collect())


def test_predictions_have_no_leakage_from_same_day_or_future_orders(
    spark, messy_dir, out
):
    shop = ShopContext(spark, messy_dir)
    cutoff = F.lit(date(2024, 1, 3))

    def predict(orders_df):
        features_df = sends.build_send_features(
            attribute_sends(shop.sends, orders_df), orders_df
        )
        scored_df = sends.conversion_propensity(
            features_df, learning.FIRST_SCORED_DAY, out
        )
        return dict(
            collect_sorted_rows(
                scored_df.where(F.col("batch_date") <= cutoff), "seq", "probability"
            )
        )

    full_history_scores = predict(shop.eligible_orders)
    assert full_history_scores
    assert predict(
        shop.eligible_orders.where(F.col("order_date") < cutoff)
    ) == pytest.approx(full_history_scores)


def test_learned_thresholds_match_brute_force_search_and_are_saved_as_rules(
    spark, odd_dir, out
):
    outcomes = (
        connect_duckdb(odd_dir).sql(targeting_sql.CANDIDATE_OUTCOMES).fetchnumpy()
    )
    events = outcomes["event_count"]
    has_key_events = outcomes["key_events"] > 0
    ordered = outcomes["ordered"]

    def tier_counts(a, b):
        is_tier_a = has_key_events & (events >= a)
        return [
            (int(mask.sum()), int(ordered[mask].sum()))
            for mask in (is_tier_a, ~is_tier_a & (events >= b), events < b)
        ]

    def squared_error(a, b):
        return sum(
            buyers - Fraction(buyers**2, size)
            for size, buyers in tier_counts(a, b)
            if size
        )

    _, b, a = min(
        (squared_error(a, b), b, a) for a in range(7, 201) for b in range(6, a)
    )
    thresholds_df = learning.learned_tier_thresholds(spark, odd_dir, output_dir=out)
    assert [row[1:4] for row in collect_sorted_rows(thresholds_df)] == [
        (min_events, *counts)
        for min_events, counts in zip((a, b, 5), tier_counts(a, b))
    ]
    rules = read_rules(spark, f"{out}/learned_rules")
    assert (rules.tier_a_events, rules.tier_b_events, rules.paid_statuses) == (
        a,
        b,
        ("paid", "shipped"),
    )


def test_recovers_known_thresholds_from_synthetic_data(spark, out):
    buyers_per_four = {
        events: (events >= 17) + 3 * (events >= 90) for events in range(5, 300)
    }
    rows = [
        (events, 1, i < buyers, Decimal(0))
        for events, buyers in buyers_per_four.items()
        for i in range(4)
    ]
    outcomes_df = create_df(
        spark,
        "event_count long, key_events long, ordered boolean, window_revenue decimal(28,2)",
        rows,
    )
    thresholds_df = thresholds.learn_tier_thresholds(outcomes_df, out)
    expected = [("Tier A", 90, 100), ("Tier B", 17, 25), ("Tier C", 5, 0)]
    assert (
        collect_sorted_rows(thresholds_df, "tier", "min_events", "order_rate")
        == expected
    )


def test_segments_have_low_inertia_and_assign_phones_to_nearest_centroid(
    spark, large_dir, out
):
    rows = learning.non_converter_segments(spark, large_dir, output_dir=out).collect()
    points = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    profiles_df = spark.read.parquet(f"{out}/segment_profiles")
    assert collect_sorted_rows(profiles_df, "segment", "phones") == list(
        enumerate(np.bincount(segments))
    )


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_each_distinct_feature_vector_gets_its_own_segment(spark, out, kinds):
    vectors = [
        (1, 0, 0),
        (1, 0, 90_000),
        (9, 0, 0),
        (1, 10**18, 0),
        (9, 10**18, 90_000),
    ][:kinds]
    rows = [
        (f"{kind}-{n}", *vector[:2], Decimal(vector[2]))
        for kind, vector in enumerate(vectors)
        for n in range(20)
    ]
    phones_df = create_df(
        spark,
        "phone string, sends long, max_events long, max_spend decimal(18,2)",
        rows,
    )
    assignments = {
        (row.phone[0], row.segment) for row in segment_phones(phones_df, out).collect()
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def test_every_non_converter_has_segment(spark, odd_dir):
    expected_sql = f"""
        SELECT {blank_to_null("phone")} AS phone, count(*) AS sends, greatest(max(event_count), 0) AS max_events,
               greatest(max({inputs_sql.SPEND}), 0) AS max_spend
        FROM ({effectiveness_sql.SEND_OUTCOMES}) WHERE {blank_to_null("phone")} IS NOT NULL GROUP BY 1 HAVING sum(hits) = 0"""
    segmented_df = learning.non_converter_segments(spark, odd_dir)
    assert_matches_sql(
        segmented_df.drop("segment"), connect_duckdb(odd_dir), expected_sql
    )
    assert all(row.segment in range(5) for row in segmented_df.collect())


def test_uplift_model_identifies_persuadables_despite_selection_bias(spark, out):
    # Synthetic candidates: VIPs convert at 40% with or without a message; a message lifts prospects from 5% to 20%.
    candidates_df = spark.range(60_000, numPartitions=4).selectExpr(
        "date_add(DATE '2023-12-01', int(rand(1) * 45)) AS export_date",
        "string(id) AS phone",
        "'Tier B' AS tier",
        "if(rand(2) < 0.5, 'vip', 'prospect') AS customer_value",
        "20L AS event_count",
        "0L AS key_events",
        "1L AS sessions",
        "true AS comparable",
        "rand(3) < if(customer_value = 'vip', 0.7, 0.2) AS messaged",
        "rand(4) < if(customer_value = 'vip', 0.4, if(messaged, 0.2, 0.05)) AS ordered",
    )
    scored_df = uplift.message_uplift(
        candidates_df, learning.FIRST_SCORED_DAY, out, min_uplift=0.05
    ).where("held_out")
    assert collect_sorted_rows(
        scored_df.groupBy("customer_value", "worth_messaging").avg("uplift")
    ) == [
        ("prospect", True, pytest.approx(0.15, abs=0.03)),
        ("vip", False, pytest.approx(0, abs=0.03)),
    ]
    for group in spark.read.parquet(f"{out}/uplift_quality").collect():
        assert group.predicted_uplift == pytest.approx(group.observed_uplift, abs=0.04)


def test_every_candidate_has_valid_uplift(spark, odd_dir):
    scored_df = learning.message_uplift(spark, odd_dir)
    expected_sql = f"SELECT export_date, phone, messaged, ordered FROM ({targeting_sql.CANDIDATE_OUTCOMES})"
    assert_matches_sql(
        scored_df.select("export_date", "phone", "messaged", "ordered"),
        connect_duckdb(odd_dir),
        expected_sql,
    )
    assert all(-1 <= row.uplift <= 1 for row in scored_df.collect())


def test_trial_uplift_matches_observed_lift_on_unseen_weeks(spark, large_dir):
    unseen_pdf = (
        learning.trial_uplift(spark, large_dir)
        .where("unseen")
        .select("messaged", "ordered", "uplift")
        .toPandas()
    )
    arms = unseen_pdf.groupby("messaged").ordered
    lift = arms.mean().diff().iloc[-1]
    std_error = (arms.var() / arms.size()).sum() ** 0.5
    assert unseen_pdf.uplift.mean() > 0 and unseen_pdf.uplift.mean() == pytest.approx(
        lift, abs=2 * std_error
    )


def test_every_randomized_trial_row_has_valid_uplift(spark, odd_dir):
    scored_df = (
        learning.trial_uplift(spark, odd_dir)
        .where("uplift BETWEEN -1 AND 1")
        .select("trial_id", "messaged")
    )
    expected_sql = "SELECT trial_id, NOT held_out AS messaged FROM trial_candidates WHERE held_out IS NOT NULL"
    assert_matches_sql(scored_df, connect_duckdb(odd_dir), expected_sql)
