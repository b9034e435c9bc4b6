"""Shuffle large numbers of small records between row groups, in packed blocks that stay large at any scale.

One row per record would cost several times the record's size. An all-to-all exchange of blocks does not scale either:
with a million groups, each block would hold a single record. Instead, a group's id is treated as a few digits, and
records are routed in one hop per digit. Each group then only sends to the few groups that differ from it in that digit.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from cartwake.llm.frames import repartition_round_robin

BLOCK_SCHEMA = "node int, records binary"


def _pack_records(records: np.ndarray) -> bytes:
    """Serialize records as byte planes (all first bytes, then all second bytes, ...) to improve shuffle compression."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()


def unpack_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all blocks into a single array of records."""
    planes = (
        np.frombuffer(block.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for block in blocks["records"]
    )
    return np.frombuffer(b"".join(block.T.tobytes() for block in planes), dtype)


@dataclass(frozen=True)
class Exchange:
    """Routes records between `fan_out ** hops` groups, called nodes. Each hop is one Spark shuffle."""

    fan_out: int
    hops: int

    @classmethod
    def of(cls, min_nodes: int, max_fan_out: int) -> Exchange:
        """Create the exchange with the fewest hops that has at least `min_nodes` nodes."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_nodes)
        return cls(math.ceil(min_nodes ** (1 / hops)), hops)

    @property
    def nodes(self) -> int:
        return self.fan_out**self.hops

    def by_node(self, df: DataFrame) -> GroupedData:
        """Repartition and group rows by the `node` column."""
        return repartition_round_robin(df, "node", self.nodes).groupBy("node")

    def send(
        self, records: np.ndarray, destinations: np.ndarray, node: int, hop: int = 0
    ) -> pa.Table:
        """Pack a node's records into `BLOCK_SCHEMA` rows addressed to the next hop towards their destinations."""
        place_value = self.fan_out ** (self.hops - 1 - hop)
        digits = (destinations // place_value % self.fan_out).astype(np.uint16)
        split_offsets = np.cumsum(np.bincount(digits))[:-1]
        blocks = np.split(
            records.take(np.argsort(digits, kind="stable")), split_offsets
        )
        base = node - node // place_value % self.fan_out * place_value
        by_target = {
            base + digit * place_value: _pack_records(block)
            for digit, block in enumerate(blocks)
            if len(block)
        }
        nodes = pa.array(list(by_target), pa.int32())
        packed = pa.array(list(by_target.values()), pa.binary())
        return pa.table({"node": nodes, "records": packed})

    def deliver(
        self,
        blocks_df: DataFrame,
        dtype: np.dtype,
        get_destinations: Callable[[np.ndarray], np.ndarray],
    ) -> GroupedData:
        """Route blocks through the hops that follow the first, and group them by destination node."""

        def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
            def forward_blocks(blocks: pa.Table) -> pa.Table:
                records = unpack_records(blocks, dtype)
                return self.send(
                    records, get_destinations(records), blocks["node"][0].as_py(), hop
                )

            return forward_blocks

        for hop in range(1, self.hops):
            blocks_df = self.by_node(blocks_df).applyInArrow(
                make_forwarder(hop), BLOCK_SCHEMA
            )
        return self.by_node(blocks_df)
