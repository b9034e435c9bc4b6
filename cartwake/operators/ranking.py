"""Ranking and running totals that avoid shuffling a whole table, or all rows of one key, into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.runtime import materialize

# `monotonically_increasing_id` stores the row index within a partition in the low 33 bits, and the partition id above.
_PARTITION_ID_SQL = "int(shiftright(_place, 33))"
_ROW_IN_PARTITION_SQL = "(_place & (shiftleft(1L, 33) - 1))"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key in the given order, numbered in `rank_col`. Null keys are treated as equal.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `n` rows per task. List the
    highest-cardinality key first: Spark sorts fastest on the leading bytes of the first key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def _sort_with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], value_sql: str
) -> DataFrame:
    """Range-sort and materialize the rows, adding a row id (`_place`) and a partition offset (`_offset`).

    The offset is the sum of `value_sql` over all preceding partitions. Only one total per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_totals = dict(
        sorted_df.groupBy(F.expr(_PARTITION_ID_SQL))
        .agg(F.expr(f"sum({value_sql})"))
        .collect()
    )
    offsets = accumulate(
        (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return sorted_df.withColumn(
        "_offset",
        F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID_SQL}]"
        ),
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive 1-based row number as the first column. `order_by` must not produce ties.

    Each partition numbers its own rows. The result stays sorted, so it can be written as ordered files
    without another sort.
    """
    numbered = _sort_with_partition_offsets(df, order_by, "1").selectExpr(
        f"_offset + {_ROW_IN_PARTITION_SQL} + 1 AS {output_col}", "*"
    )
    return numbered.drop("_place", "_offset")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], count_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `count_col` in the given order, including the current row."""
    partition_window = Window.partitionBy(F.expr(_PARTITION_ID_SQL)).orderBy("_place")
    running_total = F.col("_offset") + F.sum(count_col).over(partition_window)
    return (
        _sort_with_partition_offsets(df, order_by, count_col)
        .withColumn(output_col, running_total)
        .drop("_place", "_offset")
    )
