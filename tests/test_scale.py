"""Test that query plans scale to a large cluster: scan pruning, skew handling and size-checked broadcasts."""

import re
import threading
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartwake.operators.attribution import attribute_sends, attribute_last_touch
from cartwake.operators.identity import connected_components
from cartwake.operators.joins import (
    JoinSide,
    broadcast_if_small,
    join_in_tiles,
    lookup_join,
)
from cartwake.operators.metrics import campaign_kpis, get_top_recovered_customers
from cartwake.operators.ranking import first_per_key, with_global_row_number
from cartwake.operators.versions import get_version_as_of, next_version, as_of_version
from cartwake.plans.ingest import stage_activity
from cartwake.plans.screening import Screening
from cartwake.queries import audience, effectiveness
from cartwake.queries.catalog import all_queries
from cartwake.runtime import get_checkpoint_root, run_concurrently, new_scratch_path
from tests.helpers import (
    assert_matches_sql,
    configured,
    connect_duckdb,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
)
from tests.shops import RUN_DATE
from tests.test_queries_against_sql import get_reference_sql

# Force large-table plans on small inputs: disable auto-broadcast and make AQE split even slightly skewed partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_daily_run_pushes_down_date_filters_and_prunes_columns(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(audience.match_customers(spark, sample_dir))
    assert (
        "EqualTo(export_date,2024-01-16)" in plan
        and "EqualTo(snapshot_date,2024-01-08)" in plan
    )
    assert "label" not in plan and "avg_session_duration" not in plan


def test_both_match_methods_share_one_orders_scan(spark, sample_dir):
    with configured(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(effectiveness.campaign_kpis(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[order_date", plan)) == 1


@pytest.mark.parametrize(
    "name, table, scans",
    [
        ("non_converters", "send_ledger", 0),
        ("name_match_audit", "send_ledger", 0),
        ("audience_funnel", "visitor_activity", 1),
        ("audience_funnel", "customer_snapshots", 1),
    ],
)
def test_reused_result_does_not_rescan_inputs(spark, sample_dir, name, table, scans):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            get_executed_plan(all_queries()[name](spark, sample_dir)).count(
                f"{table}.parquet"
            )
            == scans
        )


def test_order_and_opt_out_date_filters_are_pushed_down(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(audience.message_plan(spark, sample_dir))
    assert (
        "StringContains(order_date,2024/01/16)" in plan
        and "EqualTo(list_date,2024-01-11)" in plan
    )


def test_shuffled_input_is_staged_as_one_file_per_date(spark, sample_dir, out):
    staged_df = stage_activity(
        spark.read.parquet(f"{sample_dir}/visitor_activity.parquet").repartition(16),
        out,
    )
    assert (
        len(staged_df.inputFiles())
        == staged_df.select("export_date").distinct().count()
    )


def test_as_of_and_next_version_lookups_handle_many_versions(spark):
    versions = [RUN_DATE + timedelta(days=2 * i) for i in range(500)]
    days = [None, *(RUN_DATE + timedelta(days=i) for i in range(-1, 1001))]
    result_df = create_df(spark, "day date", zip(days)).select(
        as_of_version("day", versions), next_version("day", versions)
    )
    assert result_df.collect() == [
        (
            day and get_version_as_of(versions, day),
            day and min((v for v in versions if v > day), default=None),
        )
        for day in days
    ]


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        joined_df = joined_df.groupBy("key").agg({"payload": "max", "count": "max"})
        assert "skew=true" in get_executed_plan(joined_df)


def test_tiled_join_returns_all_pairs_and_distributes_key_skewed_on_both_sides(spark):
    left_df = spark.range(1500).selectExpr(
        "id AS a", "CASE WHEN id < 1000 THEN 0 WHEN id < 1400 THEN id END AS key"
    )
    right_df = spark.range(1500).selectExpr(
        "id AS b", "CASE WHEN id < 700 THEN 0 WHEN id < 1400 THEN id END AS key"
    )
    sides = (
        JoinSide(df, row_id, df.groupBy("key").count())
        for df, row_id in ((left_df, "a"), (right_df, "b"))
    )
    joined_df = join_in_tiles(*sides, ["key"])

    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 700_400 and max(partition_sizes) < 700_400 / 3
    assert left_df.join(right_df, "key").exceptAll(joined_df).isEmpty()


def test_first_per_key_applies_partial_group_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(first_per_key(df, ["key"], ["id"])),
    )


@pytest.mark.parametrize("limit_bytes, broadcast", [(1_000_000, True), (1000, False)])
def test_broadcasts_only_tables_within_size_limit(spark, limit_bytes, broadcast):
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = spark.range(5000).join(
            broadcast_if_small(spark.range(1000), limit_bytes), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
        assert joined_df.count() == 1000


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    with configured(spark, LARGE_SCALE_CONF):
        numbered_df = with_global_row_number(
            spark.range(5000).selectExpr("(id * 7919) % 5000 AS value"),
            ["value"],
            "number",
        )
    assert numbered_df.rdd.getNumPartitions() == 8
    assert numbered_df.collect() == [(value + 1, value) for value in range(5000)]


def test_connected_components_handles_large_chain_and_star_graphs(spark):
    chain_edges_df = spark.range(100_000).selectExpr("-id AS a", "-id - 1 AS b")
    star_edges_df = spark.range(10_001, 30_000).selectExpr("10000L AS a", "id AS b")
    sizes_df = (
        connected_components(chain_edges_df.union(star_edges_df))
        .groupBy("component")
        .count()
    )
    assert sorted(size for _, size in sizes_df.collect()) == [20_000, 100_001]


def test_attribution_avoids_join_explosion_on_shared_email(spark):
    base_df = spark.range(100_000).selectExpr(
        "id", "'shared' email", "string(id) name", "DATE '2024-01-05' day"
    )
    sends_df = base_df.selectExpr(
        "id seq",
        "'b' batch",
        "day batch_date",
        "email",
        "name full_name",
        "name customer_id",
        "'vip' customer_value",
    )
    orders_df = base_df.selectExpr(
        "id AS order_id",
        "day order_date",
        "email email_key",
        "name name_key",
        "1.00 amount",
    )
    attributed_df = attribute_sends(sends_df, orders_df)
    assert campaign_kpis(attributed_df).first().converted == 10**10
    assert collect_sorted_rows(
        attribute_last_touch(attributed_df, orders_df)
        .groupBy("seq", "competing_sends")
        .count()
    ) == [(99_999, 10**5, 10**5)]
    assert collect_sorted_rows(
        get_top_recovered_customers(attributed_df, orders_df, 1)
    ) == [("vip", 1, "0", 10**5, 10**5)]


def test_screening_avoids_join_explosion_on_shared_member_id(spark):
    metrics = ("purchase_revenue", "transactions", "key_events", "sessions")
    zero_exprs = (f"0L AS {metric}" for metric in metrics)
    activity_df = spark.range(100_000).selectExpr(
        "id row_id", "'x' user_id", "9L event_count", *zero_exprs
    )
    blank_cols = (
        "full_name",
        "email",
        "member_phone",
        "recipient_phone",
        "total_spend_raw",
        "order_count",
    )
    customers_df = spark.range(100_000).selectExpr(
        "id customer_row",
        "'x' customer_id",
        "string(50000000 + id) contact_phone",
        *(f"'' {name}" for name in blank_cols),
    )
    funnel = Screening(
        activity_df,
        customers_df,
        create_df(spark, "phone string, reason string", []),
        RUN_DATE,
    ).funnel.first()
    assert (funnel.matched_with_phone, funnel.final_size) == (10**10, 10**5)


@pytest.mark.parametrize(
    "name",
    [
        "export_ingest_counts",
        "suppression_decisions",
        "export_upload_list",
        "attribute_orders",
        "non_converters",
        "last_touch_attribution",
        "candidate_outcomes",
        "cooldown_length_sweep",
        "opt_out_breach_audit",
        "same_day_send_audit",
        "customer_identity_clusters",
    ],
)
def test_large_scale_plans_match_reference_sql_without_python_udfs_or_cross_joins(
    spark, messy_dir, name
):
    with configured(spark, LARGE_SCALE_CONF):
        result_df = all_queries()[name](spark, messy_dir)
        assert_matches_sql(
            result_df, connect_duckdb(messy_dir), get_reference_sql(name)
        )
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition", get_executed_plan(result_df)
        )


@pytest.mark.parametrize(
    "name", ["match_customers", "suppression_decisions", "attribute_orders"]
)
def test_results_match_reference_sql_when_all_duplicate_keys_use_tiled_join(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr("cartwake.operators.joins._TILE_SIDE", 1)
    monkeypatch.setattr("cartwake.operators.joins._HARMLESS_FAN_OUT", 0)
    result_df = all_queries()[name](spark, messy_dir)
    assert "_left_band" in get_executed_plan(result_df)
    assert_matches_sql(result_df, connect_duckdb(messy_dir), get_reference_sql(name))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(fake_spark)


def test_concurrent_actions_overlap_preserve_result_order_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_at_barrier(name):
        barrier.wait()
        return name

    assert run_concurrently(
        spark, lambda: wait_at_barrier("first"), lambda: wait_at_barrier("second")
    ) == ["first", "second"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
