"""Helpers that prevent Spark from re-evaluating expensive parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column that later steps filter or join on, blocking predicate pushdown for that column.

    Spark pushes a filter below a projection by inlining the projected expression, and also infers such filters for
    join keys, so a value may be parsed four or five times. The output of a generator is never inlined.
    Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def with_non_null_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column using `with_column_no_pushdown` and drop the rows where it is null."""
    return with_column_no_pushdown(df, col_name, expr).filter(f"{col_name} IS NOT NULL")
