"""DuckDB reference SQL for the queries in `audits`."""

from cartwake.queries.audience_sql import CLASSIFY_INTENT, FINALIZE_BROADCAST
from cartwake.queries.cells_sql import (
    RUN_DATE,
    blank_to_null,
    key,
    phone,
    percentage,
    strip_whitespace,
    total,
)
from cartwake.queries.effectiveness_sql import (
    ATTRIBUTE_ORDERS,
    DATED_OUTCOMES,
    DEDUPLICATED_SENDS,
)
from cartwake.queries.inputs_sql import (
    ELIGIBLE_ORDERS,
    LOAD_CUSTOMER_SNAPSHOT,
    LOAD_OPT_OUT_LIST,
    LOAD_ORDERS,
    LOAD_SEND_LEDGER,
    OPT_OUT_CELLS,
    STAGE_ACTIVITY,
    opt_out_date_as_of,
    snapshot_date_as_of,
)
from cartwake.queries.targeting_sql import TIERED_WITH_SNAPSHOT

_DATED_ENTRIES = f"""
FROM (SELECT seq, {phone("phone")} AS phone, batch, send_date FROM ({LOAD_SEND_LEDGER}))
WHERE send_date IS NOT NULL AND phone IS NOT NULL"""

COOLDOWN_BREACH_AUDIT = f"""
SELECT *, lag(seq) OVER in_time AS previous_seq, lag(send_date) OVER in_time AS previous_date,
       CAST(send_date - lag(send_date) OVER in_time AS INTEGER) AS gap_days
FROM (FROM ({_DATED_ENTRIES}) QUALIFY seq = min(seq) OVER (PARTITION BY phone, batch))
WINDOW in_time AS (PARTITION BY phone ORDER BY send_date, seq) QUALIFY gap_days <= 10"""

OPT_OUT_BREACH_AUDIT = f"""
SELECT seq, phone, batch, send_date, list_date, bool_or(well_formed) AS well_formed
FROM ({_DATED_ENTRIES}) JOIN ({OPT_OUT_CELLS}) USING (phone)
WHERE list_date = {opt_out_date_as_of("send_date")} GROUP BY ALL"""

OPT_OUT_LIST_CHANGES = f"""
WITH held AS (SELECT phone, list(list_date) AS versions FROM ({OPT_OUT_CELLS}) GROUP BY phone),
every_version AS (SELECT *, unnest((SELECT list(DISTINCT list_date) FROM opt_out_lists)) AS list_date FROM held),
compared AS (
    SELECT *, list_contains(versions, list_date) AS is_listed,
           lag(list_contains(versions, list_date), 1, false) OVER (PARTITION BY phone ORDER BY list_date) AS was_listed
    FROM every_version)
SELECT list_date, phone,
       CASE WHEN was_listed THEN 'dropped' WHEN list_min(versions) < list_date THEN 'restored' ELSE 'added' END
           AS change_type
FROM compared WHERE is_listed <> was_listed"""

IGNORED_OPT_OUTS = f"""
SELECT phone, list_date, count(*) AS entries, min(cell) AS written_as,
       phone IN (SELECT phone FROM ({FINALIZE_BROADCAST})) AS on_list
FROM ({OPT_OUT_CELLS}) WHERE list_date = {opt_out_date_as_of(RUN_DATE)}
GROUP BY phone, list_date HAVING NOT bool_or(well_formed)"""

SAME_DAY_SEND_AUDIT = f"""
SELECT batch, batch_date, count(*) AS sent, count(*) FILTER (suspect) AS suspect_sends, sum(hits)::BIGINT AS converted,
       coalesce(sum(hits) FILTER (suspect), 0)::BIGINT AS suspect_converted,
       {total("earned", "suspect")} AS suspect_revenue,
       {percentage("sum(hits) FILTER (NOT suspect)", "count(*) FILTER (NOT suspect)")} AS cvr_without_suspects
FROM (SELECT *, EXISTS (FROM ({LOAD_ORDERS}) WHERE order_date = batch_date AND name_key = {key("sends.full_name")}
                        AND email_key = {key("sends.email")}) AS suspect
      FROM ({DATED_OUTCOMES}) sends)
GROUP BY batch, batch_date"""

NAME_MATCH_AUDIT = f"""
SELECT *, phones_with_name > 1 AS is_shared
FROM (SELECT {key("matched.customer_name")} AS name_key, count(*) AS name_matches,
             count(DISTINCT order_id) AS distinct_orders, {total("order_amount")} AS revenue,
             count({blank_to_null("matched.email")} || {blank_to_null("shop_orders.email")}) AS conflicting_emails
      FROM ({ATTRIBUTE_ORDERS}) matched JOIN shop_orders USING (order_id) WHERE match_method = 'name' GROUP BY 1)
JOIN (SELECT {key("full_name")} AS name_key, count(DISTINCT {blank_to_null("phone")}) AS phones_with_name
      FROM ({DEDUPLICATED_SENDS}) GROUP BY 1) USING (name_key)"""

TIERED_WITH_KNOWN_FLAG = f"""
WITH reported AS (SELECT snapshot_date AS seen_on, {strip_whitespace("customer_id")} AS seen_id FROM customer_snapshots)
SELECT *, EXISTS (FROM reported WHERE seen_id = user_id AND seen_on = snapshot_date) AS known,
       EXISTS (FROM reported WHERE seen_id = user_id AND seen_on > export_date) AS known_later
FROM ({TIERED_WITH_SNAPSHOT})"""

SNAPSHOT_STALENESS = f"""
SELECT export_date, in_force AS snapshot_date, CAST(export_date - in_force AS INTEGER) AS age_days,
       coalesce(export_date - in_force > 7, true) AS is_stale, count(DISTINCT user_id) AS tiered_ids,
       count(DISTINCT user_id) FILTER (NOT known) AS unmatched_ids,
       count(DISTINCT user_id) FILTER (NOT known AND known_later) AS later_known_ids
FROM (SELECT export_date, {snapshot_date_as_of("export_date")} AS in_force
      FROM (SELECT DISTINCT export_date FROM visitor_activity))
LEFT JOIN ({TIERED_WITH_KNOWN_FLAG}) USING (export_date) GROUP BY export_date, in_force"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE records AS MATERIALIZED ({LOAD_CUSTOMER_SNAPSHOT}),
links AS MATERIALIZED (
    FROM (SELECT customer_row,
                 unnest(['id ' || nullif(customer_id, ''), 'email ' || {key("email")},
                         'phone ' || {phone("contact_phone")}, 'phone ' || {phone("member_phone")},
                         'phone ' || {phone("recipient_phone")}]) AS link
          FROM records)
    WHERE link <> 'phone 00000000'),
spokes AS (SELECT customer_row, min(customer_row) OVER (PARTITION BY link) AS hub FROM links),
edges (source, target) AS MATERIALIZED (FROM spokes UNION SELECT hub, customer_row FROM spokes),
reached (customer_row, origin) AS (
    SELECT customer_row, customer_row FROM records
    UNION SELECT target, origin FROM reached JOIN edges ON source = customer_row WHERE origin < target),
labelled AS (
    SELECT customer_row, min(origin) AS cluster_id,
           customer_row IN (SELECT customer_row FROM links JOIN ({LOAD_OPT_OUT_LIST}) ON link = 'phone ' || phone)
               AS opted_out
    FROM reached GROUP BY customer_row)
SELECT customer_row, customer_id, cluster_id, count(*) OVER cluster AS cluster_size,
       bool_or(opted_out) OVER cluster AS cluster_opted_out
FROM records JOIN labelled USING (customer_row) WINDOW cluster AS (PARTITION BY cluster_id)"""

RECONCILE_TRACKED_PURCHASES = f"""
WITH members AS (
    SELECT export_date, {blank_to_null("customer_id")} AS member_id, arg_min_null({key("email")}, customer_row) AS member_email
    FROM (SELECT DISTINCT export_date, {snapshot_date_as_of("export_date")} AS snapshot_date FROM visitor_activity)
    JOIN customer_snapshots USING (snapshot_date) WHERE member_id IS NOT NULL GROUP BY export_date, member_id),
tracked AS (
    SELECT members.*, coalesce(sum(transactions), 0)::BIGINT AS tracked_orders,
           {total("purchase_revenue")} AS tracked_revenue, min(tier) AS tier
    FROM members
    LEFT JOIN ({STAGE_ACTIVITY}) visit ON visit.user_id = member_id AND visit.export_date = members.export_date
    LEFT JOIN (SELECT row_id, tier FROM ({CLASSIFY_INTENT})) USING (row_id) GROUP BY ALL),
compared AS (
    SELECT tracked.*, count(order_id) AS booked_orders, {total("amount")} AS booked_revenue
    FROM tracked LEFT JOIN ({ELIGIBLE_ORDERS}) ON email_key = member_email AND export_date - order_date BETWEEN 1 AND 3
    GROUP BY ALL)
SELECT export_date, member_id AS customer_id, tracked_orders, tracked_revenue, booked_orders, booked_revenue,
       CASE WHEN tracked_orders = 0 AND tracked_revenue = 0 THEN 'untracked' WHEN booked_orders = 0 THEN 'unbooked'
            WHEN tracked_orders = booked_orders AND tracked_revenue = booked_revenue THEN 'agreed'
            ELSE 'differs' END AS finding, tier
FROM compared WHERE tracked_orders <> 0 OR tracked_revenue <> 0 OR booked_orders <> 0 OR booked_revenue <> 0"""
