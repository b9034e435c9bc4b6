"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), without Python tasks.

Each shard has many virtual nodes on a hash ring. A key is assigned to the next node clockwise whose shard is not full.
Assigning keys one at a time would be sequential, so all rows are instead ranked along the ring. The keys between two
nodes then form a rank range, and whole ranges are assigned at once. The resulting placement table has a few rows per
virtual node regardless of the input size, and is applied with a broadcast join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.frames import create_literal_table
from cartwake.operators.ranking import with_global_row_number


class VirtualNode(NamedTuple):
    """A virtual node, with its `rank` among all keys and nodes on the hash ring."""

    rank: int
    shard: int
    replica: int


class Placement(NamedTuple):
    """An assignment of `count` keys, starting at rank `first`, to consecutive slots of `shard` from `first_slot`."""

    first: int
    count: int
    shard: int
    first_slot: int


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. With no slack, capacities sum to `num_rows` and differ by at most one."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def assign_ring_arcs(
    ring: Sequence[VirtualNode], last_rank: int, capacities: Sequence[int]
) -> list[Placement]:
    """Assign the keys preceding each node of the sorted ring. Keys after the last node wrap around to the first.

    Each shard is first filled from its own arcs, in replica order. This ensures that the same arcs overflow across
    runs, and that overflow keys never displace a key from its primary shard.
    """
    starts = [1, *(node.rank + 1 for node in ring)]
    arcs = [(index, range(starts[index], node.rank)) for index, node in enumerate(ring)]
    arcs.append((0, range(starts[-1], last_rank + 1)))
    arcs.sort(key=lambda arc: ring[arc[0]].replica)
    loads, placements = [0] * len(capacities), []

    def fill_shard(keys: range, shard: int) -> range:
        num_assigned = min(len(keys), capacities[shard] - loads[shard])
        if num_assigned:
            placements.append(Placement(keys.start, num_assigned, shard, loads[shard]))
            loads[shard] += num_assigned
        return keys[num_assigned:]

    for index, overflow in [
        (index, fill_shard(keys, ring[index].shard)) for index, keys in arcs
    ]:
        while overflow:
            index = (index + 1) % len(ring)
            overflow = fill_shard(overflow, ring[index].shard)
    return placements


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add or replace the zero-based columns `shard` and `slot`, where `slot` is a gapless index within the shard.

    No shard exceeds `1 + slack` times the average size, rounded up; with no slack, row counts differ by at most one.
    Adding a shard moves that shard's share of the rows plus a few percent, and slack reduces the extra movement.

    Null keys are treated like any other key. Rows with equal keys are adjacent on the ring, ordered by a content hash,
    and overflow like other rows, so shards stay balanced even under heavy key skew. Duplicate rows each get a slot,
    other columns are preserved, and an empty input returns no rows. Full rows are sorted, so for wide tables, shard the
    ids and join back.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    spark, row = df.sparkSession, F.struct("*")
    keys = df.select(
        F.xxhash64(key).alias("point"),
        F.xxhash64(row.cast("string")).alias("tie"),
        row.alias("row"),
    )
    nodes = spark.range(num_shards * virtual_nodes, numPartitions=1).select(
        (F.col("id") % num_shards).cast("int").alias("shard"),
        F.expr(f"int(id div {num_shards:d})").alias("replica"),
    )
    points = keys.unionByName(
        nodes.withColumn("point", F.xxhash64("shard", "replica")),
        allowMissingColumns=True,
    )
    ranked_df = with_global_row_number(
        points, ["point", "shard", "replica", "tie"], "rank"
    )

    ring = sorted(
        VirtualNode(*node)
        for node in ranked_df.filter("row IS NULL")
        .select(*VirtualNode._fields)
        .collect()
    )
    last_rank = ranked_df.count()
    placements = assign_ring_arcs(
        ring,
        last_rank,
        compute_shard_capacities(last_rank - len(ring), num_shards, slack),
    )

    # Bin the ranks into cells of about one arc each, so that the range join has an equi-join key.
    bin_size = math.ceil(last_rank / len(ring))
    placements_df = create_literal_table(
        spark, placements, "first long, count long, shard int, first_slot long"
    ).withColumn(
        "cell",
        F.expr(
            f"explode(sequence(first div {bin_size}, (first + count - 1) div {bin_size}))"
        ),
    )
    binned_df = ranked_df.filter("row IS NOT NULL").selectExpr(
        "row", "rank", f"rank div {bin_size} AS cell"
    )
    assigned_df = binned_df.join(F.broadcast(placements_df), "cell").filter(
        "rank >= first AND rank < first + count"
    )
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("first_slot + rank - first"))
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
