"""Attribute orders to the sends that preceded them, matching by email and falling back to name.

Sends are joined to daily order totals rather than individual orders. A shared email with millions of orders and
sends therefore produces one row per send, and send-order pairs are only generated when the output requires them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import clean_phone, lag_label, money_label
from cartwake.operators.audience import exclude_phones, with_person_keys
from cartwake.operators.joins import JoinSide, join_in_tiles, lookup_join
from cartwake.operators.ledger import IS_DATED
from cartwake.operators.parsing import with_non_null_column
from cartwake.operators.ranking import first_per_key
from cartwake.operators.tabulate import expand_combinations
from cartwake.runtime import materialize_as_table

# Emails and names get a type suffix and share one join key column, so one scan of the orders serves both methods.
_EMAIL_MATCH_KEY_SQL = "email_key || '|e'"
_NAME_MATCH_KEY_SQL = "name_key || '|n'"
ATTRIBUTION_KEY = ("claim", "order_date")

# Daily totals are bucketed by key and period. A longer period duplicates fewer of them but makes each array larger.
_PERIOD_DAYS = 32


def order_count_sql(days_column: str) -> str:
    """Return SQL that sums the order counts in an array column added by `DailyOrderIndex.attach`."""
    return f"aggregate({days_column}, 0L, (so_far, day) -> so_far + day.orders)"


def revenue_sql(days_column: str) -> str:
    """Return SQL that sums the revenue in an array column added by `DailyOrderIndex.attach`."""
    merge_sql = "(so_far, day) -> CAST(so_far + day.takings AS DECIMAL(28,2))"
    return f"aggregate({days_column}, CAST(0 AS DECIMAL(28,2)), {merge_sql})"


class DailyOrderIndex:
    """Daily order totals per key, indexed for range lookups from `lags[0]` to `lags[1]` days after a given date.

    Totals are bucketed by key and calendar period. This turns a range join into an equi-join with no row fan-out,
    and the period length bounds the size of every array.
    """

    def __init__(self, orders: DataFrame, key: str, lags: tuple[int, int]) -> None:
        self._first, self._last = lags
        self._period_days = max(_PERIOD_DAYS, self._last - self._first + 1)
        first_period = self._period("order_date", self._last)
        last_period = self._period("order_date", self._first)
        self._periods = (
            orders.filter(f"{key} IS NOT NULL")
            .groupBy(F.expr(f"{key} AS _key"), "order_date")
            .agg(F.expr("count(*) AS orders"), F.expr("sum(amount) AS takings"))
            .selectExpr(
                "*", f"explode(sequence({first_period}, {last_period})) AS _period"
            )
            .groupBy("_key", "_period")
            .agg(F.expr("collect_list(struct(order_date, orders, takings)) AS _days"))
        )

    def _period(self, date_sql: str, lag: int = 0) -> str:
        return f"floor((unix_date({date_sql}) - ({lag})) / {self._period_days})"

    def attach(
        self, df: DataFrame, key: str, date_sql: str, output_column: str
    ) -> DataFrame:
        """Add `output_column`, an array of (`order_date`, `orders`, `takings`) for each row's key and date window.

        `key` and `date_sql` are SQL expressions. If either evaluates to null, the array is empty.
        """
        in_window_sql = f"day -> datediff(day.order_date, {date_sql}) BETWEEN {self._first} AND {self._last}"
        keyed_df = df.selectExpr(
            "*", f"{key} AS _key", f"{self._period(date_sql)} AS _period"
        )
        return lookup_join(keyed_df, self._periods, ["_key", "_period"]).selectExpr(
            "* EXCEPT (_key, _period, _days)",
            f"coalesce(filter(_days, {in_window_sql}), array()) AS {output_column}",
        )


def explode_order_match_keys(orders: DataFrame) -> DataFrame:
    """Explode each order into one row per non-null match key (email or name), stored in the `claim` column."""
    match_keys_sql = (
        f"explode(array({_EMAIL_MATCH_KEY_SQL}, {_NAME_MATCH_KEY_SQL})) AS claim"
    )
    return orders.selectExpr("order_id", "order_date", "amount", match_keys_sql).filter(
        "claim IS NOT NULL"
    )


def _with_candidate_order_days(
    sends: DataFrame, orders: DataFrame, window_days: int
) -> DataFrame:
    """Add the daily order totals in each send's window, by email and by name. Sends without a batch match nothing."""
    order_index = DailyOrderIndex(
        explode_order_match_keys(orders), "claim", (0, window_days)
    )
    window_start_sql = "if(batch IS NULL, NULL, batch_date)"
    with_email_days = order_index.attach(
        with_person_keys(sends), _EMAIL_MATCH_KEY_SQL, window_start_sql, "email_days"
    )
    return order_index.attach(
        with_email_days, _NAME_MATCH_KEY_SQL, window_start_sql, "name_days"
    )


def _choose_match_method(candidate_matches: DataFrame) -> DataFrame:
    resolved = candidate_matches.selectExpr(
        "* EXCEPT (email_days, name_days)",
        "CASE WHEN size(email_days) > 0 THEN 'email' WHEN size(name_days) > 0 THEN 'name' END AS match_method",
        "if(size(email_days) > 0, email_days, name_days) AS order_days",
    )
    return resolved.selectExpr(
        "*",
        f"{order_count_sql('order_days')} AS converted",
        f"{revenue_sql('order_days')} AS revenue",
    )


def attribute_sends(
    sends: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per send with its `match_method`, `order_days`, `converted` (order count) and `revenue`.

    An order is attributed in full to every send it matches. All effectiveness metrics derive from this table.
    """
    return _choose_match_method(
        _with_candidate_order_days(sends, orders, rules.attribution_days)
    )


def attribute_sends_per_window(
    sends: DataFrame, orders: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Compute `attribute_sends` for each `window_days` value, matching only once at the longest window.

    The match method is chosen independently for each window.
    """
    sends_per_window = expand_combinations(
        _with_candidate_order_days(sends, orders, max(window_lengths)),
        window_days=window_lengths,
    )
    in_window_sql = "day -> datediff(day.order_date, batch_date) <= window_days"
    filtered_columns = {
        name: F.expr(f"filter({name}, {in_window_sql})")
        for name in ("email_days", "name_days")
    }
    return _choose_match_method(sends_per_window.withColumns(filtered_columns))


def explode_attributed_days(credited: DataFrame) -> DataFrame:
    """Return one row per converted send and order date. All orders with that `ATTRIBUTION_KEY` count for the send."""
    match_key_sql = f"if(match_method = 'email', {_EMAIL_MATCH_KEY_SQL}, {_NAME_MATCH_KEY_SQL}) AS claim"
    return credited.selectExpr(
        "* EXCEPT (order_days)", match_key_sql, "inline(order_days)"
    )


def attribute_orders(credited: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per send and attributed order. Name, email and phone come from the send."""
    send_columns = [
        "seq",
        "batch",
        "batch_date",
        "full_name",
        "email",
        "phone",
        "tier",
        "customer_value",
        "match_method",
    ]
    attributed_days = materialize_as_table(
        explode_attributed_days(credited).select(
            *ATTRIBUTION_KEY, "orders", *send_columns
        )
    )
    send_side = JoinSide(
        attributed_days, "seq", attributed_days.groupBy(*ATTRIBUTION_KEY).count()
    )
    order_counts = attributed_days.selectExpr(
        *ATTRIBUTION_KEY, "orders AS count"
    ).distinct()
    return join_in_tiles(
        send_side,
        JoinSide(explode_order_match_keys(orders), "order_id", order_counts),
        ATTRIBUTION_KEY,
    ).selectExpr(
        "seq",
        "order_id",
        "batch",
        "batch_date AS send_date",
        "order_date",
        "datediff(order_date, batch_date) AS days_to_convert",
        "full_name AS customer_name",
        "email",
        "phone",
        "tier",
        "customer_value",
        "amount AS order_amount",
        "match_method",
    )


def attribute_last_touch(credited: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute each matched order to one send, preferring email matches, then the latest, so revenue is additive."""
    best_send_sql = "max(struct(match_method = 'email' AS by_email, batch_date, seq, batch, match_method)) AS winner"
    best_sends = (
        explode_attributed_days(credited)
        .groupBy(*ATTRIBUTION_KEY)
        .agg(F.expr(best_send_sql), F.expr("count(*) AS sends"))
    )
    return (
        lookup_join(
            explode_order_match_keys(orders), best_sends, ATTRIBUTION_KEY, "inner"
        )
        .groupBy("order_id", "order_date", "amount")
        .agg(F.expr("max(winner) AS winner"), F.expr("sum(sends) AS competing_sends"))
        .selectExpr(
            "order_id",
            "winner.seq",
            "winner.batch",
            "winner.batch_date AS send_date",
            "order_date",
            "winner.match_method",
            "amount AS order_amount",
            "competing_sends",
        )
    )


def conversion_details(attributed_orders: DataFrame) -> DataFrame:
    """Format the output of `attribute_orders` for the report."""
    return attributed_orders.select(
        "seq",
        "order_id",
        "batch",
        "send_date",
        "order_date",
        lag_label("days_to_convert").alias("lag_label"),
        "customer_name",
        "email",
        "phone",
        "tier",
        "customer_value",
        money_label("order_amount").alias("amount_label"),
    )


def get_converted_emails(credited: DataFrame) -> DataFrame:
    """Return the distinct `email_key` values of converted sends. All sends without an email share the null key."""
    return credited.filter("match_method IS NOT NULL").select("email_key").distinct()


def non_converters(credited: DataFrame) -> DataFrame:
    """Return sends to emails with no conversion in any batch. `credited` is read twice, so materialize it first."""
    return _select_non_converter_columns(
        lookup_join(
            credited, get_converted_emails(credited), ["email_key"], "left_anti"
        )
    )


def unconverted_sends(credited: DataFrame) -> DataFrame:
    """Return sends with no attributed orders, even if another send to the same recipient converted."""
    return _select_non_converter_columns(credited.filter("match_method IS NULL"))


def _select_non_converter_columns(sends: DataFrame) -> DataFrame:
    return sends.select(
        "seq",
        "batch",
        "send_date",
        "cooldown_until",
        "full_name",
        "email",
        "phone",
        "tier",
        "customer_value",
    )


def build_follow_up_list(
    credited: DataFrame,
    suppressed_phones: DataFrame,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return phones whose latest send did not convert and that are eligible for contact on the run date."""
    reachable_sends = with_non_null_column(
        credited.filter(IS_DATED), "phone", clean_phone("phone")
    )
    follow_up_candidates = (
        first_per_key(reachable_sends, ["phone"], [F.desc("batch_date"), F.desc("seq")])
        .withColumn("days_since_send", F.datediff(F.lit(run_date), "batch_date"))
        .filter(f"match_method IS NULL AND days_since_send > {rules.cooldown_days}")
    )
    return exclude_phones(follow_up_candidates, suppressed_phones).select(
        "phone",
        "seq",
        "batch",
        "batch_date",
        "days_since_send",
        "full_name",
        "email",
        "tier",
        "customer_value",
    )
