"""Parse the opt-out sheet. It has no header and one or two columns, and each version is a full snapshot."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import clean_phone, strict_phone
from cartwake.operators.parsing import with_non_null_column
from cartwake.operators.versions import (
    get_version_as_of,
    collect_distinct_dates,
    next_version,
)


def detect_phone_columns(opt_out_lists: DataFrame) -> dict[date, str]:
    """Map each version to its phone column: the second column, or the first if the second is entirely null."""
    non_null_counts = (
        opt_out_lists.groupBy("list_date").agg(F.count("cell_b")).collect()
    )
    return {
        list_date: "cell_b" if cell_b_count else "cell_a"
        for list_date, cell_b_count in non_null_counts
    }


def extract_phone_cells(
    opt_out_lists: DataFrame, phone_columns: Mapping[date, str]
) -> DataFrame:
    """Select `list_date` and the raw phone `cell` for every row of the versions in `phone_columns`."""
    version = F.col("list_date")
    single_column_dates = [
        list_date for list_date, column in phone_columns.items() if column == "cell_a"
    ]
    cell = F.when(version.isin(single_column_dates), F.col("cell_a")).otherwise(
        F.col("cell_b")
    )
    return opt_out_lists.filter(version.isin(list(phone_columns))).select(
        version, cell.alias("cell")
    )


def parse_opt_outs(cells: DataFrame, repair: bool = False) -> DataFrame:
    """Return one row per version and valid phone, with its occurrence count in `entries`.

    Only cells of exactly eight digits are valid, which also filters out title rows. With `repair`, cells containing
    separators or a country code are normalized the same way as customer phones.
    """
    phone = clean_phone("cell") if repair else strict_phone("cell")
    return (
        with_non_null_column(cells, "phone", phone)
        .groupBy("phone", "list_date")
        .agg(F.expr("count(*) AS entries"))
    )


def get_phone_cells_as_of(opt_out_lists: DataFrame, run_date: date) -> DataFrame:
    """Return the raw phone cells of the latest version on or before the run date."""
    current_version = get_version_as_of(
        collect_distinct_dates(opt_out_lists, "list_date"), run_date
    )
    current_list = opt_out_lists.filter(F.col("list_date") == F.lit(current_version))
    return extract_phone_cells(current_list, detect_phone_columns(current_list))


def get_opt_outs_as_of(
    opt_out_lists: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the parsed opt-outs of the latest version on or before the run date."""
    return parse_opt_outs(
        get_phone_cells_as_of(opt_out_lists, run_date), rules.repair_opt_outs
    )


def diff_opt_out_versions(opt_out_lists: DataFrame) -> DataFrame:
    """Return the phones 'added', 'dropped' or 'restored' in each version, ignoring formatting-only changes."""
    phone_columns = detect_phone_columns(opt_out_lists)
    opt_outs = parse_opt_outs(
        extract_phone_cells(opt_out_lists, phone_columns), repair=True
    )
    phone_window = Window.partitionBy("phone").orderBy("list_date")
    history = opt_outs.withColumn(
        "replaced_on", next_version("list_date", phone_columns)
    ).withColumns(
        {
            "listed_until": F.lag("replaced_on").over(phone_window),
            "listed_again": F.lead("list_date").over(phone_window),
        }
    )
    addition_sql = "CASE WHEN listed_until IS NULL THEN 'added' WHEN listed_until < list_date THEN 'restored' END"
    removal_sql = "CASE WHEN NOT replaced_on <=> listed_again THEN 'dropped' END"
    changes = history.selectExpr(
        "phone",
        f"stack(2, list_date, {addition_sql}, replaced_on, {removal_sql}) AS (list_date, change_type)",
    )
    return changes.filter("change_type IS NOT NULL").select(
        "list_date", "phone", "change_type"
    )
