"""Streaming jobs that incrementally attribute orders to sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType
from pyspark.sql.streaming import DataStreamWriter

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import match_key
from cartwake.operators.attribution import attribute_sends
from cartwake.operators.fingerprints import fingerprint
from cartwake.operators.joins import JoinSide, join_in_tiles
from cartwake.operators.ledger import parse_ledger
from cartwake.operators.metrics import aggregate_outcomes
from cartwake.operators.orders import (
    upsert_images,
    eligible_orders,
    get_newer_images,
    get_before_and_after_images,
    parse_orders,
)
from cartwake.operators.tabulate import expand_combinations
from cartwake.operators.versions import collect_epoch_days, is_in_epoch_days
from cartwake.plans.merges import OrderStore
from cartwake.runtime import run_concurrently, temporary_tables
from cartwake.schemas import DATE, DOUBLE, LONG, MONEY, MONEY_TOTAL, TEXT, build_schema
from cartwake.sources.stored import DatePartitionedTable, KeyedTable, JsonStateStore
from cartwake.streaming.job import StreamingJob


class EmailAttribution(StreamingJob):
    """Joins a stream of ledger entries to a stream of orders on email, regardless of arrival order.

    Both sides are stored in date partitions, and each micro-batch is joined only with those in its attribution window.
    Late data is never dropped, and no Spark state store is used. A tiled join handles emails skewed on both sides.
    """

    _SENDS = build_schema(seq=LONG, email_key=TEXT, send_date=DATE)
    _ORDERS = build_schema(
        order_id=LONG, email_key=TEXT, order_date=DATE, order_amount=MONEY
    )
    _PAIRS = build_schema(
        seq=LONG,
        order_id=LONG,
        email_key=TEXT,
        send_date=DATE,
        order_date=DATE,
        days_to_convert=IntegerType(),
        order_amount=MONEY,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        test_accounts: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._test_accounts = test_accounts
        self._sends = DatePartitionedTable(
            spark, f"{folder}/sends", self._SENDS, "send_date"
        )
        self._orders = DatePartitionedTable(
            spark, f"{folder}/orders", self._ORDERS, "order_date"
        )
        self._conversions = DatePartitionedTable(
            spark, f"{folder}/conversions", self._PAIRS, "order_date"
        )

    def _writer(
        self, entries_df: DataFrame, raw_orders_df: DataFrame
    ) -> DataStreamWriter:
        sends_df = parse_ledger(entries_df).select(
            "seq", match_key("email").alias("email_key"), "send_date"
        )
        orders_df = eligible_orders(
            parse_orders(raw_orders_df), self._test_accounts, self.rules
        ).selectExpr("order_id", "email_key", "order_date", "amount AS order_amount")
        combined_df = sends_df.unionByName(orders_df, allowMissingColumns=True).filter(
            "email_key IS NOT NULL"
        )
        return combined_df.writeStream.foreachBatch(self.attribute)

    def new_pairs(self, new_sends_df: DataFrame, new_orders_df: DataFrame) -> DataFrame:
        """Return the send-order pairs in which at least one side is new."""
        lags = range(self.rules.attribution_days + 1)
        stored_orders_df = self._orders.read(
            {
                day + lag
                for day in collect_epoch_days(new_sends_df, "send_date")
                for lag in lags
            }
        )
        stored_sends_df = self._sends.read(
            {
                day - lag
                for day in collect_epoch_days(new_orders_df, "order_date")
                for lag in lags
            }
        )

        # Join new sends to both new and stored orders. Stored sends were already joined to the stored orders.
        tagged_sends_df = expand_combinations(
            new_sends_df, order_is_new=[True, False]
        ).union(expand_combinations(stored_sends_df, order_is_new=[True]))
        exploded_sends_df = expand_combinations(
            tagged_sends_df, days_to_convert=lags
        ).selectExpr("*", "send_date + days_to_convert AS order_date")
        tagged_orders_df = expand_combinations(
            new_orders_df, order_is_new=[True]
        ).union(expand_combinations(stored_orders_df, order_is_new=[False]))
        join_keys = ["email_key", "order_date", "order_is_new"]
        send_side = JoinSide(
            exploded_sends_df, "seq", exploded_sends_df.groupBy(*join_keys).count()
        )
        order_side = JoinSide(
            tagged_orders_df, "order_id", tagged_orders_df.groupBy(*join_keys).count()
        )
        return join_in_tiles(send_side, order_side, join_keys).select(
            *self._PAIRS.names
        )

    def attribute(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's pairs before its sends and orders, so a replay never joins the batch to itself."""
        with temporary_tables(self.spark) as materialize:
            batch_df = materialize(batch_df)
            sends_df = batch_df.filter("send_date IS NOT NULL").select(
                *self._SENDS.names
            )
            orders_df = batch_df.filter("order_date IS NOT NULL").select(
                *self._ORDERS.names
            )
            self._conversions.append(self.new_pairs(sends_df, orders_df), batch_id)
            run_concurrently(
                self.spark,
                lambda: self._sends.append(sends_df, batch_id),
                lambda: self._orders.append(orders_df, batch_id),
            )

    def result(self) -> DataFrame:
        """Return one row per ledger entry and eligible order with the same email within the attribution window."""
        return self._conversions.read()


class BatchScoreboard(StreamingJob):
    """Maintains conversions and revenue per send batch from a stream of order payments, corrections and cancellations.

    Each micro-batch recomputes only the send batches whose attribution window contains a changed order's old or new
    date. Sends and orders are stored sorted by date, so only the affected dates are read. If the sends, orders or test
    accounts differ from the previous start, the job loads the new inputs and recomputes every send batch.
    """

    _SENDS = build_schema(
        seq=LONG, batch=TEXT, batch_date=DATE, full_name=TEXT, email=TEXT
    )
    _SCORES = build_schema(
        batch=TEXT, sent=LONG, converted=LONG, cvr=DOUBLE, revenue=MONEY_TOTAL
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sends_df: DataFrame,
        shop_orders: DataFrame,
        test_accounts: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._test_accounts = test_accounts
        self._sends = KeyedTable(
            spark,
            f"{folder}/sends",
            self._SENDS,
            ["seq"],
            sorted_by=["batch_date", "seq"],
        )
        self._board = KeyedTable(spark, f"{folder}/scoreboard", self._SCORES, ["batch"])
        self.orders = OrderStore(spark, f"{folder}/orders")

        sends_df = sends_df.filter("batch IS NOT NULL").select(*self._SENDS.names)
        input_signature = [
            *map(fingerprint, (sends_df, shop_orders, test_accounts)),
            rules.attribution_days,
            *rules.paid_statuses,
        ]
        signature_store = JsonStateStore(spark, f"{folder}/scored_inputs")
        if signature_store.get() != input_signature:
            run_concurrently(
                spark,
                lambda: self._sends.replace(sends_df),
                lambda: self.orders.take_list(shop_orders),
            )
            self._board.replace(self._score(self._sends.read(), self.orders.read()))
            signature_store.put(input_signature)

    def _score(self, sends_df: DataFrame, order_images_df: DataFrame) -> DataFrame:
        eligible_df = eligible_orders(
            parse_orders(order_images_df), self._test_accounts, self.rules
        )
        return aggregate_outcomes(
            attribute_sends(sends_df, eligible_df, self.rules), ["batch"]
        )

    def scores_after(self, changed_df: DataFrame, affected_days: set[int]) -> DataFrame:
        """Recompute metrics for send batches whose window contains an affected day, with the order changes applied."""
        lags = range(self.rules.attribution_days + 1)
        batch_days = {day - lag for day in affected_days for lag in lags}
        order_days = {day + lag for day in batch_days for lag in lags}
        order_images_df = upsert_images(self.orders.read(), changed_df).filter(
            is_in_epoch_days("order_day", order_days)
        )
        return self._score(
            self._sends.read().filter(is_in_epoch_days("batch_date", batch_days)),
            order_images_df,
        )

    def _writer(self, updates_df: DataFrame) -> DataStreamWriter:
        return updates_df.writeStream.foreachBatch(self.apply_updates)

    def apply_updates(self, updates_df: DataFrame, _batch_id: int) -> None:
        """Upsert the recomputed metrics and changed orders for one micro-batch.

        Orders are written last to keep replays idempotent. If the job fails between the two writes, the replay detects
        the same changes and recomputes their metrics. If both writes succeeded, it detects no changes.
        """
        with temporary_tables(self.spark) as materialize:
            existing_df = materialize(self.orders.images_of(updates_df))
            changed_df = materialize(get_newer_images(existing_df, updates_df))
            if affected_days := collect_epoch_days(
                get_before_and_after_images(existing_df, changed_df), "order_day"
            ):
                self._board.upsert(self.scores_after(changed_df, affected_days))
            self.orders.upsert(changed_df)

    def result(self) -> DataFrame:
        """Return one row per send batch with its sends, conversions, conversion rate and revenue."""
        return self._board.read()
