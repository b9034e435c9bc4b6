"""DuckDB reference SQL for the results of the `streams` queries once all input has been processed."""

from cartwake.queries.audience_sql import (
    BUILD_BROADCAST_AUDIENCE,
    TIER_COUNT_EXPRS,
    SAME_DAY_BUYER_REMOVALS,
    tiered,
)
from cartwake.queries.audits_sql import TIERED_WITH_KNOWN_FLAG
from cartwake.queries.cells_sql import RUN_DATE, blank_to_null, key, percentage, total
from cartwake.queries.effectiveness_sql import DEDUPLICATED_SENDS, MATCHES_AFTER_UPDATES
from cartwake.queries.inputs_sql import (
    ACTIVITY_FROM_EVENTS,
    ELIGIBLE_ORDERS,
    INGEST_ACTIVITY_EXPORT,
    LOAD_SEND_LEDGER,
    SPLIT_EXPORT_ROWS,
)
from cartwake.queries.targeting_sql import strict_decisions_sql

EXPORT_TIER_COUNTS = f"""
SELECT export_date, count(DISTINCT file_name) AS file_count, count(is_record) AS raw_rows,
       count(is_valid) AS valid_rows, {TIER_COUNT_EXPRS}
FROM export_lines
LEFT JOIN (SELECT file_name, line_no, true AS is_record FROM ({SPLIT_EXPORT_ROWS})) USING (file_name, line_no)
LEFT JOIN (SELECT file_name, line_no, true AS is_valid FROM ({INGEST_ACTIVITY_EXPORT})) USING (file_name, line_no)
LEFT JOIN (SELECT file_name, line_no, tier FROM ({tiered(INGEST_ACTIVITY_EXPORT)})) USING (file_name, line_no)
GROUP BY export_date"""

NEW_MEMBER_ALERTS = f"""
SELECT user_id, min(export_date) AS first_date, max(export_date) AS last_date, count(*) AS alert_rows,
       min(tier) AS best_tier
FROM ({TIERED_WITH_KNOWN_FLAG}) WHERE NOT known GROUP BY user_id"""

ROLLING_INTENT = f"""
SELECT export_date, user_id, event_count, transactions, key_events,
       CASE WHEN transactions > 0 THEN NULL WHEN event_count >= 40 AND key_events > 0 THEN 'Tier A'
            WHEN event_count >= 20 THEN 'Tier B' WHEN event_count >= 5 THEN 'Tier C' END AS tier
FROM ({ACTIVITY_FROM_EVENTS})"""

COOLDOWN_STATE = f"""
SELECT phone, count(*) AS entries, max(send_date) AS last_send_date, max(expiry) AS cooldown_until,
       coalesce(max(expiry) >= {RUN_DATE}, false) AS in_cooldown
FROM (SELECT {blank_to_null("phone")} AS phone, send_date, cooldown_until AS expiry FROM ({LOAD_SEND_LEDGER}))
WHERE phone IS NOT NULL GROUP BY phone"""

DAILY_BROADCAST_COUNTS = f"""
SELECT export_date, count(phone) AS candidates, count(*) FILTER (cooling) AS excluded_cooldown,
       count(*) FILTER (opted_out AND NOT cooling) AS excluded_opt_out, count(message_no) AS sent
FROM (SELECT DISTINCT export_date FROM visitor_activity) LEFT JOIN ({strict_decisions_sql(10)}) USING (export_date)
GROUP BY export_date"""

LIST_AFTER_WITHDRAWALS = f"""
SELECT phone, priority, if(first_order_id IS NULL, 'send', 'withdrawn') AS list_state, first_order_id AS withdrawn_by
FROM ({BUILD_BROADCAST_AUDIENCE}) LEFT JOIN ({SAME_DAY_BUYER_REMOVALS}) USING (phone)"""

EMAIL_CONVERSIONS = f"""
SELECT seq, order_id, email_key, send_date, order_date, CAST(order_date - send_date AS INTEGER) AS days_to_convert,
       amount AS order_amount
FROM ({LOAD_SEND_LEDGER}) entry JOIN ({ELIGIBLE_ORDERS}) ON email_key = {key("entry.email")}
WHERE order_date - send_date BETWEEN 0 AND 3"""

BATCH_SCOREBOARD = f"""
SELECT batch, count(DISTINCT seq) AS sent, count(order_id) AS converted,
       {percentage("count(order_id)", "count(DISTINCT seq)")} AS cvr, {total("order_amount")} AS revenue
FROM ({DEDUPLICATED_SENDS}) LEFT JOIN ({MATCHES_AFTER_UPDATES}) USING (seq, batch)
WHERE batch IS NOT NULL GROUP BY batch"""
