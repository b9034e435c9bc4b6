"""DuckDB reference SQL for the results of the `targeting` queries."""

from cartwake.queries.audience_sql import PRIORITY_ORDER, CLASSIFY_INTENT
from cartwake.queries.cells_sql import (
    key,
    safe_divide,
    percentage,
    strip_whitespace,
    total,
)
from cartwake.queries.inputs_sql import (
    ENRICHED_CUSTOMERS,
    ELIGIBLE_ORDERS,
    LOAD_SEND_LEDGER,
    OPT_OUT_CELLS,
    STAGE_ACTIVITY,
)

TIERED_WITH_SNAPSHOT = f"""
FROM ({CLASSIFY_INTENT})
ASOF LEFT JOIN (SELECT DISTINCT snapshot_date FROM customer_snapshots) ON export_date >= snapshot_date"""

BACKFILL_CANDIDATES = f"""
SELECT export_date, phone, snapshot_date, customer_id, full_name, email, tier, customer_value,
       event_count, key_events, sessions
FROM (SELECT *, user_id AS customer_id FROM ({TIERED_WITH_SNAPSHOT}))
JOIN ({ENRICHED_CUSTOMERS}) USING (snapshot_date, customer_id)
WHERE phone IS NOT NULL QUALIFY row_number() OVER (PARTITION BY export_date, phone ORDER BY {PRIORITY_ORDER}) = 1"""

CANDIDATE_OUTCOMES = f"""
SELECT export_date, phone, tier, customer_value, event_count, key_events, sessions,
       send_date IS NOT NULL AS messaged, count(order_id) > 0 AS ordered, count(order_id) AS window_orders,
       {total("amount")} AS window_revenue
FROM ({BACKFILL_CANDIDATES}) candidate
LEFT JOIN (SELECT DISTINCT send_date, {strip_whitespace("phone")} AS sent_to FROM ({LOAD_SEND_LEDGER}))
    ON send_date = export_date AND sent_to = phone
LEFT JOIN ({ELIGIBLE_ORDERS}) ON email_key = {key("candidate.email")} AND order_date - export_date BETWEEN 0 AND 3
GROUP BY ALL"""

MESSAGED_VS_UNMESSAGED = f"""
SELECT *, {safe_divide("messaged_rate", "unmessaged_rate")} AS rate_ratio FROM (
    SELECT tier, customer_value,
           count(*) FILTER (got_one) AS messaged, count(*) FILTER (got_one AND ordered) AS messaged_buyers,
           100 * avg(ordered::INT) FILTER (got_one) AS messaged_rate,
           count(*) FILTER (NOT got_one) AS unmessaged, count(*) FILTER (NOT got_one AND ordered) AS unmessaged_buyers,
           100 * avg(ordered::INT) FILTER (NOT got_one) AS unmessaged_rate
    FROM (SELECT tier, customer_value, ordered, messaged AS got_one FROM ({CANDIDATE_OUTCOMES})) GROUP BY ALL)"""

TIER_THRESHOLD_SWEEP = f"""
WITH a AS (SELECT unnest([25, 30, 35, 40, 50]) AS a_min),
b AS (SELECT *, unnest([15, 20]) AS b_min FROM a),
c AS (SELECT *, unnest([5, 8, 10]) AS c_min FROM b),
settings AS (SELECT *, unnest(['Tier A', 'Tier B', 'Tier C']) AS tier FROM c)
SELECT settings.*, count(phone) AS candidates, count(*) FILTER (ordered) AS buyers,
       {percentage("count(*) FILTER (ordered)", "count(phone)")} AS order_rate, {total("window_revenue")} AS revenue
FROM settings LEFT JOIN ({CANDIDATE_OUTCOMES})
    ON settings.tier = CASE WHEN event_count >= a_min AND key_events > 0 THEN 'Tier A'
                            WHEN event_count >= b_min THEN 'Tier B' WHEN event_count >= c_min THEN 'Tier C' END
GROUP BY ALL"""

TIER_TRANSITIONS = f"""
WITH states AS (
    SELECT user_id, export_date,
           if(bool_or(purchase_revenue <> 0 OR transactions <> 0), 'purchaser', coalesce(min(tier), 'idle')) AS state
    FROM ({STAGE_ACTIVITY}) LEFT JOIN (SELECT row_id, tier FROM ({CLASSIFY_INTENT})) USING (row_id)
    GROUP BY user_id, export_date)
SELECT earlier.state AS from_state, coalesce(later.state, 'absent') AS to_state, count(*) AS member_days,
       {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY earlier.state)")} AS share_of_from
FROM states earlier
LEFT JOIN states later ON later.user_id = earlier.user_id AND later.export_date = earlier.export_date + 3
WHERE earlier.export_date + 3 IN (SELECT export_date FROM visitor_activity) GROUP BY earlier.state, later.state"""


def strict_decisions_sql(cooldown_days: int) -> str:
    """Build SQL for all historical candidates with `cooling` and `opted_out` flags and, if sent, a `message_no`."""
    return f"""
WITH RECURSIVE screened AS MATERIALIZED (
    SELECT candidate.*, listed.phone IS NOT NULL AS opted_out
    FROM ({BACKFILL_CANDIDATES}) candidate
    ASOF LEFT JOIN (SELECT DISTINCT list_date AS in_force FROM opt_out_lists) ON export_date >= in_force
    LEFT JOIN (SELECT DISTINCT list_date, phone FROM ({OPT_OUT_CELLS}) WHERE well_formed) listed
        ON list_date = in_force AND listed.phone = candidate.phone),
sent (phone, export_date, message_no) AS (
    SELECT phone, min(export_date), 1::BIGINT FROM screened WHERE NOT opted_out GROUP BY phone
    UNION ALL
    SELECT phone, min(screened.export_date), message_no + 1 FROM sent JOIN screened USING (phone)
    WHERE NOT opted_out AND screened.export_date > sent.export_date + {cooldown_days} GROUP BY phone, message_no)
SELECT *, EXISTS (FROM sent earlier WHERE earlier.phone = screened.phone
                  AND screened.export_date - earlier.export_date BETWEEN 1 AND {cooldown_days}) AS cooling
FROM screened LEFT JOIN sent USING (phone, export_date)"""


LEDGER_BACKFILL = f"""
SELECT export_date AS send_date, phone, export_date + 10 AS cooldown_until, message_no,
       customer_id, tier, customer_value, event_count
FROM ({strict_decisions_sql(10)}) WHERE message_no IS NOT NULL"""

COOLDOWN_LENGTH_SWEEP = " UNION ALL ".join(
    f"""SELECT {days} AS cooldown_days, count(message_no) AS sends,
               count(message_no) FILTER (tier = 'Tier A') AS tier_a_sends,
               count(DISTINCT phone) FILTER (message_no IS NOT NULL) AS phones, count(*) FILTER (cooling) AS blocked,
               coalesce(max(message_no), 0) AS max_per_phone
        FROM ({strict_decisions_sql(days)})""" for days in (3, 5, 7, 10, 14, 21)
)

EXACT_MEMBER_REACH = f"""
SELECT date_trunc('week', export_date)::DATE AS week_start, coalesce(tier, 'All') AS tier, count(*) AS tiered_rows,
       count(DISTINCT user_id) AS members
FROM ({CLASSIFY_INTENT}) GROUP BY week_start, ROLLUP (tier)"""

HEAVY_ACCOUNTS = f"""
SELECT export_date, user_id, sum(count(*)) OVER (PARTITION BY export_date)::BIGINT AS day_rows,
       count(*) AS estimated_rows
FROM ({STAGE_ACTIVITY}) GROUP BY export_date, user_id QUALIFY 100 * estimated_rows >= day_rows"""
