"""Helpers for building report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.runtime import materialize


def expand_combinations(df: DataFrame, **choices: Sequence[object]) -> DataFrame:
    """Cross join the rows with the small, fixed value lists in `choices`, adding one column per list."""
    for col_name, values in choices.items():
        df = df.withColumn(col_name, F.explode(F.lit(list(values))))
    return df


def build_grid(spark: SparkSession, **choices: Sequence[object]) -> DataFrame:
    """Return the Cartesian product of `choices` as a DataFrame."""
    return expand_combinations(spark.range(1, numPartitions=1), **choices).drop("id")


def pad_empty_groups(df: DataFrame, **choices: Sequence[object]) -> DataFrame:
    """Append a null-padded row per combination of `choices`, so grouping by those columns includes empty groups."""
    return df.unionByName(
        build_grid(df.sparkSession, **choices), allowMissingColumns=True
    )


def with_totals(aggregated_df: DataFrame, **total_aggs: Column) -> DataFrame:
    """Add grand total columns to every row of an already aggregated DataFrame."""
    aggregated_df = materialize(aggregated_df)
    grand_totals = aggregated_df.agg(
        F.struct(*(expr.alias(name) for name, expr in total_aggs.items()))
    ).scalar()
    return (
        aggregated_df.withColumn("_totals", grand_totals)
        .select("*", "_totals.*")
        .drop("_totals")
    )
