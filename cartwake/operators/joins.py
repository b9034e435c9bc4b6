"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.runtime import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_CELL = 16

_TILE_SIDE = 128
# Up to this many matches per row, a join's input size is a good estimate of its cost.
_HARMLESS_FAN_OUT = 16


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a lookup `table` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a shuffle
    and the next operator does not rely on the join's partitioning. A table just grouped by the same keys violates the
    first condition, and a downstream grouping the second. A null-safe join shuffles on derived keys, so both hold.
    Filter null keys out of `table` if they should not match.
    """
    aliases = {key: f"_{key}_in_table" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize `table` and add a broadcast hint if its estimated size is within `limit_bytes`.

    Spark cannot predict an aggregate's output size, and by the time it knows, the other side is being shuffled.
    Measuring first avoids that shuffle. A table over the limit is returned without a hint and uses a shuffle join.
    """
    table = materialize(table)
    size_exprs = (
        f"{_BYTES_PER_CELL}L + nvl(octet_length(string(`{name}`)), 0)"
        for name in table.columns
    )
    size_bytes = table.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").first()[0]
    return F.broadcast(table) if size_bytes <= limit_bytes else table


class JoinSide(NamedTuple):
    """One input to `join_in_tiles`: its rows, the name of a unique ID column, and its row `count` per key.

    The counts only control salting, so they may come from a table that is cheaper to read and has more rows.
    """

    rows: DataFrame
    row_id: str
    counts: DataFrame


def _find_skewed_keys(
    left: JoinSide, right: JoinSide, keys: list[str]
) -> DataFrame | None:
    """Return keys with more pairs than fit in a tile, with their salt bucket counts, or None if a plain join suffices."""
    if right.counts.filter(f"count > {_HARMLESS_FAN_OUT}").isEmpty():
        return None
    key_counts = left.counts.withColumnRenamed("count", "left_count").join(
        right.counts, keys
    )
    skewed_keys = materialize(
        key_counts.filter(f"double(left_count) * count > {_TILE_SIDE**2}")
    )
    if skewed_keys.filter(f"least(left_count, count) > {_HARMLESS_FAN_OUT}").isEmpty():
        return None
    bucket_counts = (
        f"ceil(left_count / {_TILE_SIDE}) AS left_bands",
        f"ceil(count / {_TILE_SIDE}) AS right_bands",
    )
    return broadcast_if_small(skewed_keys.selectExpr(*keys, *bucket_counts))


def join_in_tiles(left: JoinSide, right: JoinSide, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting keys that are frequent on both sides to distribute the output evenly.

    Such a key produces many output pairs from few input bytes, so AQE does not detect the skew. Its rows are hashed
    into salt buckets (bands) on each side, and each pair of a left and a right bucket (a tile) is joined separately.
    """
    skewed_keys = _find_skewed_keys(left, right, list(keys))
    if skewed_keys is None:
        return left.rows.join(right.rows, list(keys))
    salted_keys = [*keys, "_left_band", "_right_band"]
    num_partitions = int(
        left.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def add_salt(side: JoinSide, side_name: str, other_name: str) -> DataFrame:
        salted = lookup_join(side.rows, skewed_keys, keys).selectExpr(
            "* EXCEPT (left_bands, right_bands)",
            f"pmod(xxhash64({side.row_id}), nvl({side_name}_bands, 1)) AS _{side_name}_band",
            f"explode(sequence(0, nvl({other_name}_bands, 1) - 1)) AS _{other_name}_band",
        )
        # An explicit partition count stops AQE from coalescing the small tiles.
        return salted.repartition(num_partitions, *salted_keys)

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), salted_keys)
        .drop("_left_band", "_right_band")
    )
