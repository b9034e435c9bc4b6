"""DuckDB reference SQL for the queries in `inputs`."""

from cartwake.queries.cells_sql import (
    RUN_DATE,
    to_ascii_digits,
    count,
    day,
    blank_to_null,
    key,
    parse_money,
    number,
    phone,
    strip_whitespace,
)
from cartwake.schemas import EXPORT_COLUMNS, LEDGER_COLUMNS, PHONE_COLUMNS

IS_VALID_ID = f"coalesce(regexp_full_match({strip_whitespace('user_id')}, '[0-9a-f]{{24}}'), false)"
IS_VALID_STREAM = "coalesce(contains(stream_name, 'demoshop'), false)"


def _clean_activity_sql(source: str) -> str:
    duration = number("avg_session_duration", "DOUBLE")
    return f"""
SELECT * REPLACE (
    {strip_whitespace("user_id")} AS user_id,
    {count("event_count")} AS event_count,
    {count("sessions")} AS sessions,
    CASE WHEN isfinite({duration}) THEN {duration} ELSE 0 END AS avg_session_duration,
    {parse_money("purchase_revenue")} AS purchase_revenue,
    {count("transactions")} AS transactions,
    {count("active_users")} AS active_users,
    {count("key_events")} AS key_events)
FROM {source} WHERE {IS_VALID_ID} AND {IS_VALID_STREAM}"""


SPLIT_EXPORT_ROWS = f"""
SELECT file_name, line_no, export_date,
       {", ".join(f"nullif(cells[{index}], '') AS {name}" for index, name in enumerate(EXPORT_COLUMNS, 1))}
FROM (
    SELECT *, [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM export_lines
    WHERE line_text <> '' AND NOT regexp_matches(line_text, '^"?#')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1)"""

INGEST_ACTIVITY_EXPORT = _clean_activity_sql(f"({SPLIT_EXPORT_ROWS})")

EXPORT_INGEST_COUNTS = f"""
SELECT file_name, count(*) AS line_count, count(is_record) AS raw_rows,
       count(is_record) FILTER (NOT {IS_VALID_ID}) AS bad_id_rows,
       count(is_record) FILTER ({IS_VALID_ID} AND NOT {IS_VALID_STREAM}) AS other_stream_rows,
       count(is_record) FILTER ({IS_VALID_ID} AND {IS_VALID_STREAM}) AS valid_rows
FROM export_lines LEFT JOIN (SELECT *, true AS is_record FROM ({SPLIT_EXPORT_ROWS})) USING (file_name, line_no)
GROUP BY file_name"""

STAGE_ACTIVITY = _clean_activity_sql("visitor_activity")

ACTIVITY_FROM_EVENTS = """
WITH exported AS (
    SELECT *, CAST(ts AS DATE) + unnest([1, 2, 3]) AS export_date
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER visit) > 1800000000, true) AS opens
    FROM exported WINDOW visit AS (PARTITION BY export_date, user_id ORDER BY ts)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY export_date, user_id ORDER BY ts) AS session FROM marked),
sessions AS (
    SELECT export_date, user_id, count(*) AS hits, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
           sum(value) FILTER (event_type = 'purchase' AND isfinite(value)) AS takings,
           count(*) FILTER (event_type = 'purchase') AS purchases, count(*) FILTER (event_type = 'signup') AS signups
    FROM numbered GROUP BY export_date, user_id, session)
SELECT export_date, user_id, sum(hits)::BIGINT AS event_count, count(*) AS sessions,
       avg(seconds) AS avg_session_duration, coalesce(sum(takings), 0) AS purchase_revenue,
       sum(purchases)::BIGINT AS transactions, sum(signups)::BIGINT AS key_events
FROM sessions GROUP BY ALL"""


def snapshot_date_as_of(run_date: str) -> str:
    """Return a scalar subquery for the latest customer snapshot date on or before `run_date`."""
    return f"(SELECT max(due.snapshot_date) FROM customer_snapshots due WHERE due.snapshot_date <= {run_date})"


def opt_out_date_as_of(run_date: str) -> str:
    """Return a scalar subquery for the latest opt-out list date on or before `run_date`."""
    return f"(SELECT max(due.list_date) FROM opt_out_lists due WHERE due.list_date <= {run_date})"


LOAD_CUSTOMER_SNAPSHOT = f"""
SELECT * REPLACE ({strip_whitespace("customer_id")} AS customer_id),
       CAST({RUN_DATE} - snapshot_date AS INTEGER) AS age_days, {RUN_DATE} - snapshot_date > 7 AS is_stale
FROM customer_snapshots WHERE snapshot_date = {snapshot_date_as_of(RUN_DATE)}"""

_PHONE_PRESENT_EXPRS = {
    name: f"{strip_whitespace(name)} NOT IN ('', 'nan', 'None')"
    for name in PHONE_COLUMNS
}
_PREFERRED_PHONE = f"CASE {' '.join(f'WHEN {condition} THEN {name}' for name, condition in _PHONE_PRESENT_EXPRS.items())} END"
SPEND = parse_money(
    "replace(replace(replace(total_spend_raw, 'HK$', ''), ',', ''), '$', '')"
)

ENRICHED_CUSTOMERS = f"""
SELECT * REPLACE ({strip_whitespace("customer_id")} AS customer_id),
       CASE {" ".join(f"WHEN {condition} THEN {name!r}" for name, condition in _PHONE_PRESENT_EXPRS.items())} END AS phone_source,
       {phone(_PREFERRED_PHONE)} AS phone,
       {SPEND} AS total_spend,
       CASE WHEN total_spend >= 100000 THEN 'vip' WHEN total_spend >= 50000 THEN 'key'
            WHEN total_spend >= 10000 THEN 'active' WHEN total_spend > 0 THEN 'regular'
            ELSE 'prospect' END AS customer_value,
       CASE WHEN total_spend >= 50000 THEN 'vip_care' WHEN total_spend >= 10000 THEN 'new_arrivals'
            WHEN total_spend > 0 THEN 'product_picks' ELSE 'first_order' END AS message_type
FROM customer_snapshots"""

OPT_OUT_CELLS = f"""
SELECT list_date, cell, {phone("cell")} AS phone,
       regexp_full_match({to_ascii_digits(strip_whitespace("cell"))}, '[0-9]{{8}}') AS well_formed
FROM (SELECT list_date, if(count(cell_b) OVER (PARTITION BY list_date) > 0, cell_b, cell_a) AS cell FROM opt_out_lists)
WHERE phone IS NOT NULL"""

LOAD_OPT_OUT_LIST = f"""
SELECT phone, list_date, count(*) AS entries
FROM ({OPT_OUT_CELLS}) WHERE well_formed AND list_date = {opt_out_date_as_of(RUN_DATE)} GROUP BY ALL"""

LOAD_SEND_LEDGER = f"""
SELECT * REPLACE (
    {day("send_date")} AS send_date, {day("cooldown_until")} AS cooldown_until, {count("event_count")} AS event_count)
FROM send_ledger"""

LEDGER_CSV_ROUND_TRIP = f"""
SELECT row_number() OVER (ORDER BY seq) AS entry_no,
       {", ".join(f"nullif({name}, '') AS {name}" for name in LEDGER_COLUMNS)}
FROM send_ledger"""


def typed_orders_sql(source: str) -> str:
    """Return SQL that parses the raw orders in `source`, dropping rows without a valid order date."""
    return f"""
SELECT * FROM (
    SELECT order_id, {day("order_date")} AS order_date, customer_name, email, {key("customer_name")} AS name_key,
           {key("email")} AS email_key, {parse_money("amount")} AS amount, {key("status")} AS status
    FROM {source})
WHERE order_date IS NOT NULL"""


def eligible_orders_sql(source: str) -> str:
    """Return SQL that selects the paid or shipped orders in `source`, excluding test accounts."""
    return f"""
SELECT * EXCLUDE (status) FROM ({typed_orders_sql(source)})
WHERE status IN ('paid', 'shipped') AND NOT EXISTS (FROM test_accounts WHERE {key("account_name")} = name_key)"""


LOAD_ORDERS = typed_orders_sql("shop_orders")

ELIGIBLE_ORDERS = eligible_orders_sql("shop_orders")

EXTRACT_RECENT_ORDERS = f"""
SELECT order_date, nullif(customer_name, '') AS customer_name, nullif(email, '') AS email, amount
FROM ({ELIGIBLE_ORDERS}) WHERE order_date BETWEEN {RUN_DATE} - 3 AND {RUN_DATE} - 1"""

MERGE_ORDER_UPDATES = """
SELECT order_id, order_date, customer_name, email, amount, status, update_id AS last_update_id,
       CASE WHEN update_id IS NULL THEN 'untouched'
            WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'updated' ELSE 'inserted' END AS change_type
FROM (FROM shop_orders UNION ALL BY NAME FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1"""

MERGE_CUSTOMER_HISTORY = f"""
WITH weeks AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS week FROM customer_snapshots GROUP BY 1),
present AS (
    SELECT customer_id, week, full_name, email, phone, customer_value
    FROM ({ENRICHED_CUSTOMERS}) JOIN weeks USING (snapshot_date) WHERE customer_id <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, week ORDER BY customer_row) = 1),
islands AS (
    SELECT *, week - row_number() OVER (PARTITION BY customer_id, full_name, email, phone, customer_value ORDER BY week)
              AS island
    FROM present),
runs AS (SELECT * EXCLUDE (week), min(week) AS first_week, max(week) AS last_week FROM islands GROUP BY ALL)
SELECT customer_id, opened.snapshot_date AS valid_from, closed.snapshot_date AS valid_to,
       full_name, email, phone, customer_value
FROM runs JOIN weeks opened ON opened.week = first_week LEFT JOIN weeks closed ON closed.week = last_week + 1"""

_CHECKS = {
    "activity_member_id": ("visitor_activity", f"NOT {IS_VALID_ID}"),
    "activity_revenue": (
        "visitor_activity",
        f"{number('purchase_revenue', 'DECIMAL(18,2)')} IS NULL",
    ),
    "customer_phone": (f"({ENRICHED_CUSTOMERS})", "phone IS NULL"),
    "customer_repeated_id": (
        "customer_snapshots",
        f"count({blank_to_null('customer_id')}) OVER (PARTITION BY snapshot_date, {blank_to_null('customer_id')}) > 1",
    ),
    "ledger_dates": (
        f"({LOAD_SEND_LEDGER})",
        "send_date IS NULL OR cooldown_until IS NULL",
    ),
    "ledger_repeated_send": (
        "send_ledger",
        "row_number() OVER (PARTITION BY phone, batch ORDER BY seq) > 1",
    ),
    "order_date": ("shop_orders", f"{day('order_date')} IS NULL"),
    "order_amount": ("shop_orders", f"{number('amount', 'DECIMAL(18,2)')} IS NULL"),
}

INPUT_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (fails) AS rows_failed
        FROM (SELECT {failure_condition} AS fails FROM {table})"""
    for name, (table, failure_condition) in _CHECKS.items()
)
