"""DuckDB reference SQL for the queries in `audience`."""

from collections.abc import Mapping

from cartwake.queries.cells_sql import RUN_DATE, day, blank_to_null, key, phone, total
from cartwake.queries.inputs_sql import (
    ENRICHED_CUSTOMERS,
    INGEST_ACTIVITY_EXPORT,
    LOAD_OPT_OUT_LIST,
    LOAD_ORDERS,
    LOAD_SEND_LEDGER,
    OPT_OUT_CELLS,
    SPEND,
    STAGE_ACTIVITY,
    opt_out_date_as_of,
    snapshot_date_as_of,
)
from cartwake.schemas import CHINESE_WORDING, LEDGER_COLUMNS

PRIORITY_ORDER = "tier, event_count DESC NULLS LAST, row_id, customer_row, customer_id"


def tiered(activity: str) -> str:
    """Return SQL that assigns intent tiers to the non-purchasers in the cleaned activity rows."""
    return f"""
SELECT *, CASE WHEN event_count >= 40 AND key_events > 0 THEN 'Tier A'
               WHEN event_count >= 20 THEN 'Tier B' ELSE 'Tier C' END AS tier
FROM ({activity}) WHERE purchase_revenue = 0 AND transactions = 0 AND event_count >= 5"""


CLASSIFY_INTENT = f"""
SELECT row_id, export_date, user_id, tier, event_count, key_events, sessions FROM ({tiered(STAGE_ACTIVITY)})"""

TIER_COUNT_EXPRS = """count(*) FILTER (tier = 'Tier A') AS tier_a, count(*) FILTER (tier = 'Tier B') AS tier_b,
       count(*) FILTER (tier = 'Tier C') AS tier_c"""

TIER_COUNTS = f"""
SELECT raw.export_date, count(*) AS raw_rows, count(staged.user_id) AS member_rows,
       count(*) FILTER (staged.purchase_revenue = 0 AND staged.transactions = 0) AS non_purchasers, {TIER_COUNT_EXPRS}
FROM visitor_activity raw
LEFT JOIN ({STAGE_ACTIVITY}) staged USING (row_id) LEFT JOIN ({CLASSIFY_INTENT}) USING (row_id)
GROUP BY ALL"""

CUSTOMER_PHONES = f"SELECT customer_row, snapshot_date, phone_source, phone FROM ({ENRICHED_CUSTOMERS})"

CUSTOMER_VALUE_CLASSES = f"""
SELECT customer_row, snapshot_date, total_spend, customer_value, message_type FROM ({ENRICHED_CUSTOMERS})"""


def _customer_matches_sql(visitors: str, run_date: str) -> str:
    return f"""
SELECT row_id, customer_row, full_name, phone, email, tier, customer_value, event_count, key_events, sessions,
       total_spend_raw, order_count, message_type, customer_id
FROM ({visitors}) JOIN ({ENRICHED_CUSTOMERS}) ON user_id = customer_id
WHERE export_date = {run_date} AND snapshot_date = {snapshot_date_as_of(run_date)} AND phone IS NOT NULL"""


def _unmatched_ids_sql(visitors: str, run_date: str) -> str:
    return f"""
SELECT user_id, min(tier) AS best_tier, count(*) AS activity_rows
FROM ({visitors})
ANTI JOIN (FROM ({ENRICHED_CUSTOMERS}) WHERE snapshot_date = {snapshot_date_as_of(run_date)}) ON user_id = customer_id
WHERE export_date = {run_date} GROUP BY user_id"""


def _member_lookup_sql(visitors: str, run_date: str) -> str:
    return f"""
SELECT user_id AS customer_id, profile.customer_id IS NOT NULL AS has_profile, full_name, email,
       {phone("profile.phone")} AS phone, join_date, member_level, order_count,
       coalesce({phone("profile.phone")} IS NOT NULL AND order_count = 0, false) AS admitted
FROM ({_unmatched_ids_sql(visitors, run_date)}) LEFT JOIN member_profiles profile ON user_id = profile.customer_id"""


MATCH_CUSTOMERS = _customer_matches_sql(CLASSIFY_INTENT, RUN_DATE)

UNMATCHED_MEMBER_IDS = _unmatched_ids_sql(CLASSIFY_INTENT, RUN_DATE)

NEW_MEMBER_LOOKUP = _member_lookup_sql(CLASSIFY_INTENT, RUN_DATE)

_ACTIVE_ENTRIES = f"""
SELECT batch, cooldown_until, {blank_to_null("phone")} AS phone FROM ({LOAD_SEND_LEDGER}) WHERE cooldown_until >= {RUN_DATE}"""

ACTIVE_COOLDOWNS = f"""
SELECT phone, max(cooldown_until) AS cooldown_until, max(cooldown_until) + 1 AS next_eligible, count(*) AS active_rows
FROM ({_ACTIVE_ENTRIES}) WHERE phone IS NOT NULL GROUP BY phone"""

COOLDOWN_STATUS = f"""
SELECT grouping(batch) = 1 AS is_total, batch, count(*) AS active_rows, count(DISTINCT phone) AS distinct_phones
FROM ({_ACTIVE_ENTRIES}) GROUP BY ROLLUP (batch) HAVING grouping(batch) = 1 OR batch IS NOT NULL"""

COOLDOWN_RELEASE_CALENDAR = f"""
SELECT next_eligible, count(*) AS phones, sum(active_rows)::BIGINT AS active_rows,
       CAST(next_eligible - {RUN_DATE} AS INTEGER) AS days_ahead
FROM ({ACTIVE_COOLDOWNS}) GROUP BY next_eligible"""

SEND_HISTORY_REPORT = f"""
SELECT seq, {", ".join(f"coalesce({name}, '') AS {name}" for name in LEDGER_COLUMNS)},
       coalesce({day("cooldown_until")} >= {RUN_DATE}, false) AS in_cooldown
FROM send_ledger"""

_MATCHES_WITH_DECISION = f"""
SELECT *, CASE WHEN phone IN (SELECT phone FROM ({ACTIVE_COOLDOWNS})) THEN 'cooldown'
               WHEN phone IN (SELECT phone FROM ({LOAD_OPT_OUT_LIST})) THEN 'opt_out'
               WHEN row_number() OVER (PARTITION BY phone ORDER BY {PRIORITY_ORDER}) > 1 THEN 'duplicate'
               ELSE 'send' END AS decision
FROM ({MATCH_CUSTOMERS})"""

SUPPRESSION_DECISIONS = f"SELECT row_id, customer_row, customer_id, phone, tier, decision FROM ({_MATCHES_WITH_DECISION})"

BUILD_BROADCAST_AUDIENCE = f"""
SELECT row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS priority, * EXCLUDE (row_id, customer_row, decision)
FROM ({_MATCHES_WITH_DECISION}) WHERE decision = 'send'"""

SAME_DAY_BUYER_REMOVALS = f"""
SELECT phone, customer_id, full_name, listed.email, tier, count(*) AS orders_today, min(order_id) AS first_order_id
FROM ({BUILD_BROADCAST_AUDIENCE}) listed
JOIN ({LOAD_ORDERS}) ON name_key = {key("full_name")} AND email_key = {key("listed.email")}
WHERE order_date = {RUN_DATE} GROUP BY ALL"""

AUDIENCE_FUNNEL = f"""
WITH tiers AS (SELECT {TIER_COUNT_EXPRS} FROM ({CLASSIFY_INTENT}) WHERE export_date = {RUN_DATE})
SELECT *, audience_size - excluded_same_day AS final_size FROM (
    SELECT (SELECT count(*) FROM ({STAGE_ACTIVITY}) WHERE export_date = {RUN_DATE}) AS activity_rows,
           (SELECT tier_a FROM tiers) AS tier_a, (SELECT tier_b FROM tiers) AS tier_b,
           (SELECT tier_c FROM tiers) AS tier_c,
           (SELECT count(*) FROM ({UNMATCHED_MEMBER_IDS})) AS unmatched_ids,
           count(*) AS matched_with_phone,
           count(*) FILTER (decision = 'cooldown') AS excluded_cooldown,
           count(*) FILTER (decision = 'opt_out') AS excluded_opt_out,
           count(*) FILTER (decision = 'duplicate') AS excluded_duplicate,
           count(*) FILTER (decision = 'send') AS audience_size,
           (SELECT count(*) FROM ({SAME_DAY_BUYER_REMOVALS})) AS excluded_same_day
    FROM ({_MATCHES_WITH_DECISION}))"""


def _final_decisions_sql(visitors: str, ledger: str, run_date: str) -> str:
    return f"""
WITH candidates AS (
    SELECT *, false AS is_new_member FROM ({_customer_matches_sql(visitors, run_date)})
    UNION ALL BY NAME
    SELECT customer_id, full_name, email, phone, 'Tier B' AS tier, 'prospect' AS customer_value,
           '0' AS order_count, 'first_order' AS message_type, true AS is_new_member
    FROM ({_member_lookup_sql(visitors, run_date)}) WHERE admitted)
SELECT *, CASE
    WHEN phone IN (SELECT {blank_to_null("phone")} FROM ({ledger}) WHERE cooldown_until >= {run_date}) THEN 'cooldown'
    WHEN phone IN (SELECT phone FROM ({OPT_OUT_CELLS}) WHERE well_formed AND list_date = {opt_out_date_as_of(run_date)})
        THEN 'opt_out'
    WHEN row_number() OVER (PARTITION BY phone ORDER BY {PRIORITY_ORDER}) > 1 THEN 'duplicate'
    WHEN EXISTS (FROM ({LOAD_ORDERS}) WHERE order_date = {run_date} AND name_key = {key("candidates.full_name")}
                 AND email_key = {key("candidates.email")}) THEN 'same_day'
    ELSE 'send' END AS decision
FROM candidates"""


def _final_list_sql(visitors: str, ledger: str, run_date: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS priority, * EXCLUDE (row_id, customer_row, decision)
FROM ({_final_decisions_sql(visitors, ledger, run_date)}) WHERE decision = 'send'"""


def _value_class_label_sql(texts: Mapping[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN '{value_class}' THEN '{label}'" for value_class, label in texts.items()
    )
    return f"CASE customer_value {when_clauses} ELSE customer_value END"


_FINAL_LIST = _final_list_sql(CLASSIFY_INTENT, LOAD_SEND_LEDGER, RUN_DATE)

FINALIZE_BROADCAST = (
    f"SELECT * EXCLUDE (key_events, sessions, order_count) FROM ({_FINAL_LIST})"
)

EXPORT_REVIEW_LIST = f"""
SELECT priority AS list_order, nullif(full_name, '') AS full_name, phone, nullif(email, '') AS email, tier,
       {_value_class_label_sql(CHINESE_WORDING.value_labels)} AS customer_value, event_count, key_events, sessions,
       nullif(total_spend_raw, '') AS total_spend_raw, nullif(order_count, '') AS order_count,
       {_value_class_label_sql(CHINESE_WORDING.messages)} AS message_type, customer_id
FROM ({_FINAL_LIST})"""

EXPORT_UPLOAD_LIST = f"SELECT priority AS upload_order, '852' AS country_code, phone FROM ({FINALIZE_BROADCAST})"

MESSAGE_PLAN = f"""
SELECT message_type, tier, count(*) AS recipients, count(*) FILTER (is_new_member) AS new_members,
       {total(SPEND)} AS lifetime_spend
FROM ({FINALIZE_BROADCAST}) GROUP BY message_type, tier"""


def _entries(recipients: str, ledger: str, run_date: str) -> str:
    return f"""
SELECT priority + (SELECT coalesce(max(seq), 0) FROM ({ledger})) AS seq, {run_date} AS send_date,
       {run_date} + 10 AS cooldown_until, full_name, phone, email, tier, customer_value, event_count, total_spend_raw,
       customer_id, strftime({run_date}, '%d%b_Batch1') AS batch, NULL::VARCHAR AS note
FROM ({recipients})"""


APPEND_SEND_LEDGER = f"{LOAD_SEND_LEDGER} UNION ALL {_entries(BUILD_BROADCAST_AUDIENCE, LOAD_SEND_LEDGER, RUN_DATE)}"


_EXPORT_VISITORS = (
    f"SELECT *, (file_name, line_no) AS row_id FROM ({tiered(INGEST_ACTIVITY_EXPORT)})"
)


def daily_entries_sql(ledger: str, run_date: str) -> str:
    """Return SQL for the entries that a full daily run appends to a typed ledger."""
    return _entries(
        _final_list_sql(_EXPORT_VISITORS, ledger, run_date), ledger, run_date
    )


def daily_summary_sql(ledger: str, run_date: str) -> str:
    """Return SQL for the summary of a full daily run against a typed ledger."""
    exclusion_reasons = ("cooldown", "opt_out", "duplicate", "same_day")
    return f"""
SELECT {run_date} AS run_date, {run_date} - 3 AS activity_from, {run_date} - 1 AS activity_to,
       {snapshot_date_as_of(run_date)} AS snapshot_date, coalesce({run_date} - {snapshot_date_as_of(run_date)} > 7, true) AS is_stale, *
FROM (SELECT count(*) AS activity_rows FROM ({INGEST_ACTIVITY_EXPORT}) WHERE export_date = {run_date})
POSITIONAL JOIN (SELECT {TIER_COUNT_EXPRS} FROM ({_EXPORT_VISITORS}) WHERE export_date = {run_date})
POSITIONAL JOIN (SELECT count(*) AS unmatched_ids FROM ({_unmatched_ids_sql(_EXPORT_VISITORS, run_date)}))
POSITIONAL JOIN (
    SELECT count(*) FILTER (is_new_member) AS new_members, count(*) AS candidates,
           {", ".join(f"count(*) FILTER (decision = {reason!r}) AS excluded_{reason}" for reason in exclusion_reasons)},
           count(*) FILTER (decision = 'send') AS final_size
    FROM ({_final_decisions_sql(_EXPORT_VISITORS, ledger, run_date)}))"""


DAILY_CYCLE = daily_entries_sql(LOAD_SEND_LEDGER, "DATE '2024-01-17'")

EXPORT_STAFF_LEDGER = f"""
SELECT row_number() OVER (ORDER BY seq) AS entry_no, nullif(COLUMNS(* EXCLUDE seq), '')
FROM (SELECT * REPLACE ({_value_class_label_sql(CHINESE_WORDING.value_labels)} AS customer_value)
      FROM (FROM send_ledger UNION ALL SELECT seq, COLUMNS(* EXCLUDE seq)::VARCHAR FROM ({DAILY_CYCLE})))"""
