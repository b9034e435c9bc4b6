"""Data quality checks for invalid input values that the daily run would silently coerce to zero or drop."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import non_blank, parse_amount, parse_date, total
from cartwake.operators.activity import member_id
from cartwake.operators.customers import with_phone
from cartwake.operators.joins import lookup_join
from cartwake.operators.ledger import parse_ledger
from cartwake.operators.parsing import with_column_no_pushdown
from cartwake.operators.tabulate import expand_combinations

CHECKS = {
    "visitor_activity": ("activity_member_id", "activity_revenue"),
    "customer_snapshots": ("customer_phone", "customer_repeated_id"),
    "send_ledger": ("ledger_dates", "ledger_repeated_send"),
    "shop_orders": ("order_date", "order_amount"),
}


def _run_checks(df: DataFrame, id_col: str, **failure_conditions: Column) -> DataFrame:
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    results = df.select(
        F.explode(failed_checks).alias("check_name"), F.col(id_col).alias("row_id")
    )
    return results.filter("check_name IS NOT NULL")


def _check_activity(raw_activity: DataFrame, rules: Rules) -> DataFrame:
    return _run_checks(
        raw_activity,
        "row_id",
        activity_member_id=member_id(rules).isNull(),
        activity_revenue=parse_amount("purchase_revenue").isNull(),
    )


def _check_customers(snapshots: DataFrame) -> DataFrame:
    keys = ["customer_id", "snapshot_date"]
    customers = with_column_no_pushdown(
        snapshots, "customer_id", non_blank("customer_id")
    )
    duplicates = (
        customers.groupBy(*keys).count().filter("customer_id IS NOT NULL AND count > 1")
    )
    return _run_checks(
        lookup_join(with_phone(customers), duplicates, keys),
        "customer_row",
        customer_phone=F.isnull("phone"),
        customer_repeated_id=F.isnotnull("count"),
    )


def _check_ledger(raw_ledger: DataFrame) -> DataFrame:
    keys = ["phone", "batch"]
    duplicates = (
        raw_ledger.groupBy(*keys)
        .agg(F.expr("min(seq) AS first_seq"), F.expr("count(*) AS size"))
        .filter("size > 1")
    )
    return _run_checks(
        lookup_join(parse_ledger(raw_ledger), duplicates, keys),
        "seq",
        ledger_dates=F.expr("send_date IS NULL OR cooldown_until IS NULL"),
        ledger_repeated_send=F.expr("seq > first_seq"),
    )


def _check_orders(raw_orders: DataFrame) -> DataFrame:
    return _run_checks(
        raw_orders,
        "order_id",
        order_date=parse_date("order_date").isNull(),
        order_amount=parse_amount("amount").isNull(),
    )


def find_failed_rows(
    tables: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `check_name` and `row_id` of every failure in the raw tables listed in `CHECKS`."""
    return (
        _check_activity(tables["visitor_activity"], rules)
        .union(_check_customers(tables["customer_snapshots"]))
        .union(_check_ledger(tables["send_ledger"]))
        .union(_check_orders(tables["shop_orders"]))
    )


def summarize_checks(tables: Mapping[str, DataFrame], failures: DataFrame) -> DataFrame:
    """Return the number of rows checked and the number of rows failed for each check."""
    row_counts = (
        expand_combinations(
            tables[name].selectExpr("count(*) AS checked"), check_name=CHECKS[name]
        )
        for name in CHECKS
    )
    return (
        failures.unionByName(
            reduce(DataFrame.union, row_counts), allowMissingColumns=True
        )
        .groupBy("check_name")
        .agg(
            total("checked").alias("rows_checked"),
            F.count("row_id").alias("rows_failed"),
        )
    )
