"""A global capture index over all archives, ordered by URL key and timestamp and built with an external merge sort.

Each task that reads archives sorts its captures and materialises them as a run. The runs are range-partitioned so that
each range fits in one task, which merges its slice of every run with a loser tree. Range boundaries are full sort keys,
so a skewed URL, even one with a third of all captures, is spread over many ranges. Per-range offsets then convert the
local numbering to global numbering.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.llm.frames import repartition_round_robin, create_literal_table
from cartwake.llm.workers import make_arrow_udf
from cartwake.operators.ranking import with_global_row_number
from cartwake.runtime import materialize_as_table

_SAMPLES_PER_RANGE = 50
# Caps the number of boundaries and offsets that are collected and broadcast. Beyond this, ranges get larger instead.
_MAX_RANGES = 200_000
# `monotonically_increasing_id` stores the partition ID, which identifies the run, above this many low bits.
_ROW_INDEX_BITS = 33


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree (Knuth, volume 3, 5.4.1), using one comparison per level for each item.

    Each internal node stores the run that lost the comparison there. When the winning run advances, only the nodes on
    its path to the root are compared again. The merge is stable: ties are yielded in run order. Items must not be None.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(run_a: int, run_b: int) -> bool:
        if heads[run_a] is None or heads[run_b] is None:
            return heads[run_b] is None
        return (
            heads[run_a] <= heads[run_b]
            if run_a < run_b
            else heads[run_a] < heads[run_b]
        )

    num_runs = len(iterators)
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _to_sortable_string(number: Column) -> Column:
    """Encode a signed integer as an order-preserving 16-character string, with nulls first."""
    return F.coalesce(
        F.lpad(F.hex(number.bitwiseXOR(F.lit(-(2**63)))), 16, "0"), F.lit("-" * 16)
    )


def build_sorted_runs(captures: DataFrame) -> DataFrame:
    """Materialise each partition as a sorted run, with a unique sort `key` and a `place` encoding run and row index."""
    time_key = _to_sortable_string(F.unix_micros("captured_at"))
    page_key = _to_sortable_string(F.col("page_id").cast("long"))
    sort_key = F.concat(
        F.coalesce("url_key", F.lit("")), F.lit("\0"), time_key, page_key
    )
    runs = captures.select(
        sort_key.alias("key"), F.struct("*").alias("capture")
    ).sortWithinPartitions("key")
    indexed = runs.withColumn("place", F.monotonically_increasing_id())
    return materialize_as_table(
        indexed.withColumn("key", F.concat("key", _to_sortable_string(F.col("place"))))
    )


def _sample_range_boundaries(runs: DataFrame, range_size: int) -> list[str]:
    """Pick evenly spaced keys from a sorted sample as boundaries for ranges of roughly equal size."""
    num_captures = runs.count()
    target_ranges = max(
        math.ceil(num_captures / range_size),
        runs.sparkSession.sparkContext.defaultParallelism,
    )
    rows_per_range = max(math.ceil(num_captures / min(target_ranges, _MAX_RANGES)), 1)
    rows_per_sample = math.ceil(rows_per_range / _SAMPLES_PER_RANGE)
    sample = with_global_row_number(
        runs.select("key").where(F.xxhash64("key") % rows_per_sample == 0),
        ["key"],
        "rank",
    )
    return sorted(
        row.key
        for row in sample.where(
            F.col("rank") % math.ceil(rows_per_range / rows_per_sample) == 0
        ).collect()
    )


def _merge_range(entries: pa.Table) -> pa.Table:
    """Merge one range's entries in key order, adding a range-local `position` and per-URL `capture_no`."""
    # The shuffle does not guarantee that a run's entries stay contiguous, so restore their original order.
    entries = entries.sort_by("place")
    keys = entries["key"].to_pylist()
    run_ids = entries["place"].to_numpy() >> _ROW_INDEX_BITS
    run_offsets = [0, *(np.flatnonzero(np.diff(run_ids)) + 1).tolist(), len(keys)]
    sorted_indices = []
    capture_numbers = []
    previous_url = None
    for key, row_index in merge_runs(
        [
            zip(keys[start:end], range(start, end))
            for start, end in pairwise(run_offsets)
        ]
    ):
        url = key.rpartition("\0")[0]
        sorted_indices.append(row_index)
        capture_numbers.append(capture_numbers[-1] + 1 if url == previous_url else 1)
        previous_url = url
    merged = entries.take(sorted_indices).append_column(
        "position", pa.array(np.arange(len(sorted_indices)))
    )
    return merged.append_column("capture_no", pa.array(capture_numbers, pa.int64()))


def _compute_range_offsets(merged: DataFrame) -> list[tuple]:
    """Return each range's ID, the number of preceding captures, their last URL key, and how many have that key."""
    last_capture = F.max_by(
        F.struct(F.coalesce("capture.url_key", F.lit("")), "capture_no"), "position"
    )
    range_offsets = []
    offset = 0
    carry_key = None
    carry_count = 0
    for range_id, size, (key, count) in sorted(
        merged.groupBy("range").agg(F.count("*"), last_capture).collect()
    ):
        range_offsets.append((range_id, offset, carry_key, carry_count))
        offset, carry_key, carry_count = (
            offset + size,
            key,
            count + (carry_count if key == carry_key else 0),
        )
    return range_offsets


def merge_capture_index(captures: DataFrame, range_size: int = 200_000) -> DataFrame:
    """Add a 0-based global `position` and a 1-based per-URL `capture_no` to `captures`.

    Positions follow `url_key`, `captured_at` and `page_id`, with nulls first; a null key is treated as empty. Duplicate
    rows get consecutive positions. Other columns pass through, but existing `position` and `capture_no` columns are
    overwritten. Each task merges about `range_size` captures at a time. Empty input produces an empty index.
    """
    spark = captures.sparkSession
    runs = build_sorted_runs(captures)
    boundaries = spark.sparkContext.broadcast(
        _sample_range_boundaries(runs, range_size)
    )

    def assign_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    ranged = runs.withColumn(
        "range", make_arrow_udf(spark, assign_range_ids, "int")(F.col("key"))
    )
    schema = (
        StructType(list(ranged.schema))
        .add("position", "long")
        .add("capture_no", "long")
    )
    # Timestamps arrive in the session time zone but must be returned in UTC.
    utc_schema = to_arrow_schema(schema)
    by_range = repartition_round_robin(
        ranged, "range", len(boundaries.value) + 1
    ).groupBy("range")
    merged = materialize_as_table(
        by_range.applyInArrow(
            lambda entries: _merge_range(entries).cast(utc_schema), schema
        )
    )

    range_offsets = create_literal_table(
        spark,
        _compute_range_offsets(merged),
        "range int, before long, open_key string, open_count long",
    )
    capture_no_offset = F.when(
        F.coalesce("capture.url_key", F.lit("")) == F.col("open_key"),
        F.col("open_count"),
    ).otherwise(0)
    numbered_capture = (
        F.col("capture")
        .withField("position", F.col("before") + F.col("position"))
        .withField("capture_no", F.col("capture_no") + capture_no_offset)
    )
    return (
        merged.join(F.broadcast(range_offsets), "range")
        .select(numbered_capture.alias("capture"))
        .select("capture.*")
    )
