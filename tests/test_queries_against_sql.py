"""Test that every deterministic query matches its reference SQL on sample, messy and empty inputs."""

import importlib

import pytest

from cartwake.queries import (
    audience,
    audience_sql,
    inputs_sql,
    streams_sql,
    targeting_sql,
)
from cartwake.queries.catalog import all_queries
from tests.helpers import assert_matches_sql, connect_duckdb

QUERIES = all_queries()
SHOP_FIXTURES = ["sample_dir", "messy_dir", "empty_dir"]

REFERENCE_SQL_OVERRIDES = {
    "approx_heavy_accounts": targeting_sql.HEAVY_ACCOUNTS,
    "stream_export_ingest": streams_sql.EXPORT_TIER_COUNTS,
    "stream_new_member_alerts": streams_sql.NEW_MEMBER_ALERTS,
    "stream_rolling_intent": streams_sql.ROLLING_INTENT,
    "stream_cooldown_state": streams_sql.COOLDOWN_STATE,
    "stream_daily_broadcast": streams_sql.DAILY_BROADCAST_COUNTS,
    "stream_same_day_suppression": streams_sql.LIST_AFTER_WITHDRAWALS,
    "stream_email_attribution": streams_sql.EMAIL_CONVERSIONS,
    "stream_batch_scoreboard": streams_sql.BATCH_SCOREBOARD,
}
QUERIES_TESTED_SEPARATELY = {
    "daily_cycle_catch_up",
    "daily_run_summary",
    "approx_suppression_filter",
    "approx_member_reach",
    "approx_engagement_quantiles",
    "conversion_propensity",
    "expected_send_revenue",
    "learned_tier_thresholds",
    "non_converter_segments",
    "message_uplift",
    "trial_uplift",
}


def get_reference_sql(name):
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return REFERENCE_SQL_OVERRIDES.get(name) or getattr(sql_module, name.upper())


@pytest.fixture(params=SHOP_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_TESTED_SEPARATELY]
)
@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_query_matches_reference_sql(spark, request, side_by_side, shop, name):
    data_dirs = {fixture: request.getfixturevalue(fixture) for fixture in SHOP_FIXTURES}

    def check(shop, name):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[shop]),
            connect_duckdb(data_dirs[shop]),
            get_reference_sql(name),
        )

    side_by_side.run(request, check)


def test_catch_up_and_run_summary_match_sequential_daily_runs(spark, data_dir):
    connection = connect_duckdb(data_dir)
    connection.sql(
        f"CREATE TABLE added AS FROM ({inputs_sql.LOAD_SEND_LEDGER}) WHERE false"
    )
    ledger_sql = f"{inputs_sql.LOAD_SEND_LEDGER} UNION ALL FROM added"
    summary_schema_sql = audience_sql.daily_summary_sql(ledger_sql, "NULL::DATE")
    connection.sql(f"CREATE TABLE summaries AS FROM ({summary_schema_sql}) WHERE false")
    for (day,) in connection.sql(
        "SELECT DISTINCT export_date FROM export_lines ORDER BY 1"
    ).fetchall():
        connection.sql(
            "INSERT INTO summaries "
            + audience_sql.daily_summary_sql(ledger_sql, f"DATE '{day}'")
        )
        connection.sql(
            "INSERT INTO added "
            + audience_sql.daily_entries_sql(ledger_sql, f"DATE '{day}'")
        )
    assert_matches_sql(
        audience.daily_cycle_catch_up(spark, data_dir), connection, "FROM added"
    )
    assert_matches_sql(
        audience.daily_run_summary(spark, data_dir), connection, "FROM summaries"
    )
