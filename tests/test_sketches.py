"""Test that the approximate queries stay within their error bounds."""

import base64
import csv
from pathlib import Path

import pytest
import xxhash

from cartwake.operators.phone_filter import probe_bloom_filter
from cartwake.operators.sketches import estimate_engagement_quantiles
from cartwake.plans.broadcast import publish_suppression_filter
from cartwake.queries import (
    audience,
    audience_sql,
    inputs_sql,
    targeting,
    targeting_sql,
)
from tests.helpers import connect_duckdb, sort_rows, collect_sorted_rows


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_member_reach_is_within_five_percent(spark, data_dir):
    exact_rows = sort_rows(
        connect_duckdb(data_dir).sql(targeting_sql.EXACT_MEMBER_REACH).fetchall()
    )
    assert collect_sorted_rows(targeting.approx_member_reach(spark, data_dir)) == [
        (*exact_fields, pytest.approx(members, rel=0.05, abs=2))
        for *exact_fields, members in exact_rows
    ]


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    non_buyers_sql = f"FROM ({inputs_sql.STAGE_ACTIVITY}) WHERE purchase_revenue = 0 AND transactions = 0"
    counts_by_day = dict(
        connect_duckdb(data_dir)
        .sql(f"SELECT export_date, list(event_count) {non_buyers_sql} GROUP BY 1")
        .fetchall()
    )
    quantiles = targeting.approx_engagement_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(counts_by_day)
    for day, percentile, row_count, value in quantiles:
        assert row_count == len(counts_by_day[day]) and value in counts_by_day[day]
        assert (
            sum(count < value for count in counts_by_day[day])
            <= (percentile / 100 + 0.005) * row_count + 1
        )
        assert (
            sum(count <= value for count in counts_by_day[day])
            >= (percentile / 100 - 0.005) * row_count - 1
        )


def test_quantiles_stay_accurate_when_many_sketches_are_merged(spark):
    df = spark.range(1_000_000, numPartitions=64).selectExpr(
        "DATE '2024-01-16' AS export_date", "id AS event_count"
    )
    for row in estimate_engagement_quantiles(df, [25, 50, 99]).collect():
        assert row.event_count == pytest.approx(10_000 * row.percent_point, abs=5_000)


def test_suppression_filter_has_no_false_negatives(spark, data_dir):
    is_suppressed = "decision IN ('cooldown', 'opt_out')"
    decisions_sql = f"SELECT DISTINCT phone, {is_suppressed} FROM ({audience_sql.SUPPRESSION_DECISIONS})"
    rows = collect_sorted_rows(audience.approx_suppression_filter(spark, data_dir))
    assert [row[:2] for row in rows] == sort_rows(
        connect_duckdb(data_dir).sql(decisions_sql).fetchall()
    )
    assert all(in_filter for _, suppressed, in_filter in rows if suppressed)
    false_positive_flags = [
        in_filter for _, suppressed, in_filter in rows if not suppressed
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


def phones(spark, start, count):
    return spark.range(start, start + count).selectExpr(
        "string(50000000 + id) AS phone"
    )


@pytest.mark.parametrize("listed", [0, 1, 257, 20_000])
def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, out, listed):
    bloom_filter = publish_suppression_filter(phones(spark, 0, listed), out)
    assert (
        sum(path.stat().st_size for path in Path(out, "suppression_filter").iterdir())
        <= 3 * listed + 1024
    )
    assert (
        probe_bloom_filter(phones(spark, 0, listed), bloom_filter, "maybe")
        .filter("NOT maybe")
        .count()
        == 0
    )
    assert (
        probe_bloom_filter(phones(spark, listed, 20_000), bloom_filter, "maybe")
        .filter("maybe")
        .count()
        < 60
    )


def test_published_bloom_filter_can_be_probed_without_spark(spark, out):
    def signed_hash(text):
        return int.from_bytes(xxhash.xxh64(text, seed=42).digest(), "big", signed=True)

    publish_suppression_filter(phones(spark, 0, 1000), out)
    records = list(
        csv.reader(
            next(Path(out, "suppression_filter").glob("*.csv")).read_text().splitlines()
        )
    )
    shards = {
        int(shard): int.from_bytes(base64.b64decode(bits), "little")
        for shard, _, bits in records
    }

    def might_contain(phone):
        bits = shards[signed_hash(phone) % int(records[0][1])]
        return all(
            bits >> signed_hash(f"{phone}{probe}") % 4096 & 1 for probe in range(8)
        )

    assert all(might_contain(str(50_000_000 + i)) for i in range(1000))
    assert sum(might_contain(str(60_000_000 + i)) for i in range(1000)) < 10
