"""DuckDB reference SQL for the queries in `effectiveness`."""

from cartwake.queries.audience_sql import ACTIVE_COOLDOWNS
from cartwake.queries.cells_sql import (
    RUN_DATE,
    blank_to_null,
    key,
    phone,
    safe_divide,
    percentage,
    total,
)
from cartwake.queries.inputs_sql import (
    ELIGIBLE_ORDERS,
    LOAD_OPT_OUT_LIST,
    LOAD_SEND_LEDGER,
    MERGE_ORDER_UPDATES,
    eligible_orders_sql,
)

DEDUPLICATED_SENDS = f"""
SELECT seq, batch, first_value(send_date) OVER (PARTITION BY batch ORDER BY seq) AS batch_date,
       * EXCLUDE (seq, batch, note)
FROM ({LOAD_SEND_LEDGER}) QUALIFY row_number() OVER (PARTITION BY phone, batch ORDER BY seq) = 1"""


def _attribution_sql(orders_sql: str, window_days: int) -> str:
    return f"""
WITH sent AS (FROM ({DEDUPLICATED_SENDS}) WHERE batch IS NOT NULL),
paid AS (SELECT order_id, order_date, name_key, email_key, amount FROM ({orders_sql})),
alike AS (
    SELECT *, 'email' AS match_method FROM sent JOIN paid ON email_key = {key("email")}
    UNION ALL SELECT *, 'name' FROM sent JOIN paid ON name_key = {key("full_name")})
SELECT seq, order_id, batch, batch_date AS send_date, order_date,
       CAST(order_date - batch_date AS INTEGER) AS days_to_convert, full_name AS customer_name, email, phone, tier,
       customer_value, amount AS order_amount, match_method
FROM alike WHERE order_date BETWEEN batch_date AND batch_date + {window_days}
QUALIFY match_method = min(match_method) OVER (PARTITION BY seq)"""


ATTRIBUTE_ORDERS = _attribution_sql(ELIGIBLE_ORDERS, 3)


def _send_outcomes_sql(matches_sql: str) -> str:
    return f"""
SELECT sends.*, count(order_id) AS hits, {total("order_amount")} AS earned
FROM ({DEDUPLICATED_SENDS}) sends LEFT JOIN ({matches_sql}) USING (seq) GROUP BY ALL"""


SEND_OUTCOMES = _send_outcomes_sql(ATTRIBUTE_ORDERS)


def _divide_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties to even."""
    abs_numerator = f"abs(CAST({numerator} AS HUGEINT))"
    quotient = f"({abs_numerator} // {denominator})"
    return f"(sign({numerator}) * ({quotient} + (2 * ({abs_numerator} % {denominator}) + {quotient} % 2 > {denominator})::INT))"


def _format_money(cents: str) -> str:
    abs_cents = f"abs({cents})::BIGINT"
    return f"'HK$' || if({cents} < 0, '-', '') || format('{{:,}}.{{:02d}}', {abs_cents} // 100, {abs_cents} % 100)"


CONVERSION_DETAILS = f"""
SELECT seq, order_id, batch, send_date, order_date,
       if(days_to_convert = 0, '當天', '+' || days_to_convert || '天') AS lag_label, customer_name, email, phone, tier,
       customer_value, {_format_money("order_amount::DECIMAL(28,2) * 100")} AS amount_label
FROM ({ATTRIBUTE_ORDERS})"""

LAST_TOUCH_ATTRIBUTION = f"""
SELECT order_id, seq, batch, send_date, order_date, match_method, order_amount,
       count(*) OVER (PARTITION BY order_id) AS competing_sends
FROM ({ATTRIBUTE_ORDERS})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY match_method, send_date DESC, seq DESC) = 1"""

MATCHES_AFTER_UPDATES = _attribution_sql(
    eligible_orders_sql(f"({MERGE_ORDER_UPDATES})"), 3
)

REFRESH_ATTRIBUTION = f"""
SELECT * FROM (
    SELECT seq, order_id,
           CASE WHEN was.match_method IS NULL THEN 'added' WHEN now.match_method IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           was.order_date AS old_order_date, now.order_date AS new_order_date,
           was.order_amount AS old_amount, now.order_amount AS new_amount,
           was.match_method AS old_method, now.match_method AS new_method
    FROM ({ATTRIBUTE_ORDERS}) was
    FULL JOIN ({MATCHES_AFTER_UPDATES}) now USING (seq, order_id))
WHERE change_type <> 'changed' OR old_order_date <> new_order_date OR old_amount <> new_amount
   OR old_method <> new_method"""


def _effectiveness_report_sql(outcomes_sql: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY grouping(batch), min(seq)) AS report_order, grouping(batch) = 1 AS is_total, batch,
       if(grouping(batch) = 1, NULL, max(batch_date)) AS send_date, count(*) AS sent,
       coalesce(sum(hits), 0)::BIGINT AS converted, count(*) FILTER (hits > 0) AS converted_recipients,
       {percentage("sum(hits)", "count(*)")} AS cvr, {total("earned")} AS revenue
FROM ({outcomes_sql}) GROUP BY ROLLUP (batch)"""


EFFECTIVENESS_REPORT = _effectiveness_report_sql(SEND_OUTCOMES)

_RECENT_ORDERS = (
    f"FROM ({ELIGIBLE_ORDERS}) WHERE {RUN_DATE} - order_date BETWEEN 1 AND 3"
)

RECENT_EFFECTIVENESS = _effectiveness_report_sql(
    _send_outcomes_sql(_attribution_sql(_RECENT_ORDERS, 3))
)

CAMPAIGN_KPIS = f"""
SELECT sent, converted, cvr, revenue, {safe_divide("revenue", "converted")} AS revenue_per_conversion,
       tenths // 10 || '.' || tenths % 10 || '%' AS cvr_label, {_format_money("revenue * 100")} AS revenue_label,
       if(converted = 0, 'N/A', {_format_money("cents_each")}) AS per_conversion_label
FROM (SELECT *, {_divide_half_even("1000 * converted", "greatest(sent, 1)")} AS tenths,
             {_divide_half_even("100 * revenue", "greatest(converted, 1)")} AS cents_each
      FROM ({EFFECTIVENESS_REPORT}) WHERE is_total)"""

BATCH_RATINGS = f"""
SELECT is_total, batch, sent, converted, cvr,
       CASE WHEN sent = 0 OR 20 * converted < sent THEN 'review' WHEN 10 * converted <= sent THEN 'good'
            ELSE 'excellent' END AS rating,
       {safe_divide("revenue", "sent")} AS revenue_per_send, {safe_divide("revenue", "converted")} AS average_order_value
FROM ({EFFECTIVENESS_REPORT})"""

TIER_BREAKDOWN = f"""
SELECT tier, count(customer_name) AS conversions, {total("order_amount")} AS revenue,
       avg(order_amount)::DOUBLE AS mean_order_amount
FROM ({ATTRIBUTE_ORDERS}) WHERE tier IS NOT NULL GROUP BY tier"""

VALUE_BREAKDOWN = f"""
SELECT *, 100 * {safe_divide("revenue", "sum(revenue) OVER ()")} AS revenue_share
FROM (SELECT customer_value, count(customer_name) AS conversions, {total("order_amount")} AS revenue
      FROM ({ATTRIBUTE_ORDERS}) WHERE customer_value IS NOT NULL GROUP BY customer_value)"""

SEGMENT_CVR = f"""
WITH outcomes AS (SELECT *, count(*) OVER () AS all_sent, sum(hits) OVER () AS all_hits FROM ({SEND_OUTCOMES})),
segments AS (
    SELECT 'tier' AS segment_by, tier AS segment, * FROM outcomes
    UNION ALL SELECT 'customer_value', customer_value, * FROM outcomes)
SELECT segment_by, segment, count(*) AS sent, sum(hits)::BIGINT AS converted, {percentage("sum(hits)", "count(*)")} AS cvr,
       {safe_divide("sum(hits) * all_sent", "count(*) * all_hits")} AS lift,
       CASE WHEN segment_by = 'tier' AND segment = 'Tier A'
            THEN 2 * sum(hits) * all_sent > 3 * count(*) * all_hits END AS meets_target
FROM segments WHERE segment IS NOT NULL GROUP BY segment_by, segment, all_sent, all_hits"""

CONVERSION_TIMING = f"""
SELECT *, {percentage("conversions", "sum(conversions) OVER ()")} AS conversion_share,
       {percentage("sum(conversions) OVER (ORDER BY days_to_convert)", "sum(conversions) OVER ()")} AS cumulative_share
FROM (SELECT days_to_convert, count(order_id) AS conversions, {total("order_amount")} AS revenue
      FROM (SELECT unnest([0, 1, 2, 3]) AS days_to_convert) LEFT JOIN ({ATTRIBUTE_ORDERS}) USING (days_to_convert)
      GROUP BY days_to_convert)"""

RECOMMENDATION_FLAGS = f"""
WITH outcomes AS ({SEND_OUTCOMES}), matches AS ({ATTRIBUTE_ORDERS}),
measured (flag, threshold, part, whole) AS (
    SELECT 'tier_a_high', 10, sum(hits), count(*) FROM outcomes WHERE tier = 'Tier A'
    UNION ALL SELECT 'tier_c_near_zero', 1, sum(hits), count(*) FROM outcomes WHERE tier = 'Tier C'
    UNION ALL SELECT 'same_day_dominant', 50, count(*) FILTER (days_to_convert = 0), count(*) FROM matches
    UNION ALL SELECT 'late_days_dominant', 50, count(*) FILTER (days_to_convert IN (2, 3)), count(*) FROM matches
    UNION ALL SELECT 'top_values_convert', 10, sum(hits), count(*) FROM outcomes WHERE customer_value IN ('vip', 'key'))
SELECT flag, 100 * {safe_divide("part", "whole")} AS observed, threshold,
       whole > 0 AND sign(100 * part - threshold * whole) = if(flag = 'tier_c_near_zero', -1, 1) AS raised
FROM measured"""

ATTRIBUTION_WINDOW_SWEEP = " UNION ALL ".join(
    f"""SELECT {window_days} AS window_days, * EXCLUDE (revenue), {percentage("converted", "sent")} AS cvr, revenue
        FROM (SELECT (SELECT count(*) FROM ({DEDUPLICATED_SENDS})) AS sent, count(*) AS converted,
                     count(*) FILTER (match_method = 'name') AS name_matches,
                     count(DISTINCT seq) AS converted_recipients, {total("order_amount")} AS revenue
              FROM ({_attribution_sql(ELIGIBLE_ORDERS, window_days)}))"""
    for window_days in (0, 1, 2, 3, 5, 7, 10)
)

_NON_CONVERTER_COLUMNS = "seq, batch, send_date, cooldown_until, full_name, email, phone, tier, customer_value"
_WITH_EMAIL_HITS = f"SELECT *, sum(hits) OVER (PARTITION BY {key('email')}) AS email_hits FROM ({SEND_OUTCOMES})"

NON_CONVERTERS = (
    f"SELECT {_NON_CONVERTER_COLUMNS} FROM ({_WITH_EMAIL_HITS}) WHERE email_hits = 0"
)

UNCONVERTED_SENDS = (
    f"SELECT {_NON_CONVERTER_COLUMNS} FROM ({SEND_OUTCOMES}) WHERE hits = 0"
)

NON_CONVERTER_PROFILE = f"""
SELECT tier, customer_value, count(*) AS sent, count(*) FILTER (hits = 0) AS unconverted_sends,
       count(*) FILTER (email_hits = 0) AS non_converter_sends,
       {percentage("count(*) FILTER (email_hits = 0)", "count(*)")} AS non_converter_share
FROM ({_WITH_EMAIL_HITS}) GROUP BY tier, customer_value"""

DATED_OUTCOMES = (
    f"FROM ({SEND_OUTCOMES}) WHERE batch IS NOT NULL AND batch_date IS NOT NULL"
)

FOLLOW_UP_LIST = f"""
SELECT phone, seq, batch, batch_date, CAST({RUN_DATE} - batch_date AS INTEGER) AS days_since_send,
       full_name, email, tier, customer_value
FROM (FROM (SELECT * REPLACE ({phone("phone")} AS phone) FROM ({DATED_OUTCOMES}))
      QUALIFY row_number() OVER (PARTITION BY phone ORDER BY batch_date DESC, seq DESC) = 1)
WHERE phone IS NOT NULL AND hits = 0 AND batch_date < {RUN_DATE} - 10
  AND phone NOT IN (SELECT phone FROM ({ACTIVE_COOLDOWNS}) UNION ALL SELECT phone FROM ({LOAD_OPT_OUT_LIST}))"""

ORDER_VALUE_VS_STORE = f"""
SELECT week_start, store_orders, store_revenue, {safe_divide("store_revenue", "store_orders")} AS store_average,
       recovered_orders, recovered_revenue, {safe_divide("recovered_revenue", "recovered_orders")} AS recovered_average,
       100 * {safe_divide("recovered_revenue", "store_revenue")} AS recovered_share
FROM (SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS store_orders,
             {total("amount")} AS store_revenue, count(*) FILTER (recovered) AS recovered_orders,
             {total("amount", "recovered")} AS recovered_revenue
      FROM (SELECT *, order_id IN (SELECT order_id FROM ({ATTRIBUTE_ORDERS})) AS recovered FROM ({ELIGIBLE_ORDERS}))
      GROUP BY 1)"""

TOP_RECOVERED_CUSTOMERS = f"""
SELECT customer_value,
       row_number() OVER (PARTITION BY customer_value ORDER BY sum(order_amount) DESC, customer_id)::INT
           AS revenue_rank,
       customer_id, count(*) AS recovered_orders, {total("order_amount")} AS revenue
FROM (SELECT DISTINCT send_ledger.customer_value, customer_id, order_id, order_amount
      FROM ({ATTRIBUTE_ORDERS}) JOIN send_ledger USING (seq))
WHERE customer_value IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_value, customer_id QUALIFY revenue_rank <= 20"""

ROLLING_CVR_TREND = f"""
WITH days AS (
    SELECT batch_date, tier, count(*) AS sent, sum(hits)::BIGINT AS converted, sum(earned) AS revenue
    FROM ({DATED_OUTCOMES}) GROUP BY ALL)
SELECT today.batch_date, today.tier, today.sent, today.converted, sum(past.sent)::BIGINT AS sent_7d,
       sum(past.converted)::BIGINT AS converted_7d, {total("past.revenue")} AS revenue_7d,
       {percentage("sum(past.converted)", "sum(past.sent)")} AS cvr_7d
FROM days today JOIN days past ON past.tier = today.tier AND today.batch_date - past.batch_date BETWEEN 0 AND 6
GROUP BY ALL"""

MESSAGE_FATIGUE = f"""
SELECT message_no, converted_before, count(*) AS sent, count(*) FILTER (hits > 0) AS converted_recipients,
       {percentage("count(*) FILTER (hits > 0)", "count(*)")} AS recipient_rate, {total("earned")} AS revenue
FROM (SELECT *, row_number() OVER in_time AS message_no, sum(hits) OVER in_time > hits AS converted_before
      FROM ({DATED_OUTCOMES}) WHERE {blank_to_null("phone")} IS NOT NULL
      WINDOW in_time AS (PARTITION BY {blank_to_null("phone")} ORDER BY batch_date, seq))
GROUP BY ALL"""

DAILY_INSIGHT_REVIEW = f"""
WITH findings(topic, segment, sub_segment, percentage, advice) AS MATERIALIZED (
    SELECT if(is_total, 'overall', 'batch'), batch, NULL::VARCHAR, cvr, rating FROM ({BATCH_RATINGS})
    UNION ALL SELECT segment_by, segment, NULL, cvr, NULL FROM ({SEGMENT_CVR})
    UNION ALL SELECT 'timing', days_to_convert::VARCHAR, NULL, conversion_share, NULL FROM ({CONVERSION_TIMING})
    UNION ALL SELECT 'revenue', customer_value, NULL, revenue_share, NULL FROM ({VALUE_BREAKDOWN})
    UNION ALL SELECT 'non_converters', tier, customer_value, non_converter_share, NULL FROM ({NON_CONVERTER_PROFILE})
    UNION ALL SELECT 'signal', flag, NULL, observed,
                     CASE WHEN NOT raised THEN NULL WHEN flag = 'tier_a_high' THEN 'lower_tier_a'
                          WHEN flag = 'tier_c_near_zero' THEN 'raise_tier_c'
                          WHEN flag = 'same_day_dominant' THEN 'send_earlier'
                          WHEN flag = 'late_days_dominant' THEN 'follow_up' ELSE 'vip_offers' END
              FROM ({RECOMMENDATION_FLAGS}))
SELECT * EXCLUDE (advice),
       CASE WHEN percentage IS NOT NULL THEN 1 + (
           SELECT count(*) FROM findings other WHERE other.topic = own.topic AND other.percentage > own.percentage)
       END AS topic_rank, advice
FROM findings own"""

HOLDOUT_TRIAL_REPORT = f"""
WITH outcomes AS (
    SELECT trial_id, tier, customer_value, held_out, least(count(order_id), 1) AS ordered,
           {total("amount")}::DOUBLE AS revenue
    FROM (FROM trial_candidates WHERE held_out IS NOT NULL) drawn
    LEFT JOIN ({eligible_orders_sql("trial_orders")})
        ON email_key = {key("drawn.email")} AND order_date - trial_date BETWEEN 0 AND 3
    GROUP BY ALL),
sides AS (
    SELECT segment_by, segment, held_out, count(*) AS size, avg(ordered) AS buyers, var_samp(ordered) AS buyers_var,
           avg(revenue) AS takings, var_samp(revenue) AS takings_var
    FROM (SELECT 'tier' AS segment_by, tier AS segment, * FROM outcomes
          UNION ALL SELECT 'customer_value', customer_value, * FROM outcomes
          UNION ALL SELECT 'all', 'all', * FROM outcomes)
    WHERE segment IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT segment_by, segment, coalesce(sent.size, 0) AS messaged_rows, coalesce(held.size, 0) AS held_out_rows,
           if(sent.size > 1 AND held.size > 1, sent.buyers - held.buyers, NULL) AS order_lift,
           sqrt(sent.buyers_var / sent.size + held.buyers_var / held.size) AS order_error,
           if(sent.size > 1 AND held.size > 1, sent.takings - held.takings, NULL) AS revenue_lift,
           sqrt(sent.takings_var / sent.size + held.takings_var / held.size) AS revenue_error
    FROM (SELECT segment_by, segment FROM sides UNION SELECT 'all', 'all')
    LEFT JOIN (FROM sides WHERE NOT held_out) sent USING (segment_by, segment)
    LEFT JOIN (FROM sides WHERE held_out) held USING (segment_by, segment))
SELECT *, order_lift * messaged_rows AS extra_buyers, revenue_lift * messaged_rows AS extra_revenue,
       CASE WHEN order_lift > 1.96 * order_error THEN 'helps' WHEN order_lift < -1.96 * order_error THEN 'harms'
            ELSE 'unclear' END AS verdict
FROM compared"""
