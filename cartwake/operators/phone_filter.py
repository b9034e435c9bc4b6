"""A sharded Bloom filter of phone numbers that Spark can build and probe as a regular table.

Each row has `shard`, `shards` and `bits`, the shard's 512-byte bitmap in Base64. Any system can probe it: a phone's
shard is its signed XXH64 hash with seed 42, modulo `shards`. The phone may be present if, for every i from 0 to 7, the
bit at XXH64(phone followed by the digit i) modulo 4096 is set. Bit 0 is the least significant bit of the first byte.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.operators.joins import lookup_join
from cartwake.schemas import LONG, TEXT, build_schema

FILTER = build_schema(shard=LONG, shards=LONG, bits=TEXT)

_SHARD_BYTES = 512
# With eight hash functions, this gives a false positive rate of about 1 in 1,700.
_BYTES_PER_PHONE = 2
_NUM_HASHES = 8

_BIT_POSITIONS = "array({})".format(
    ", ".join(
        f"pmod(xxhash64(phone || '{hash_index}'), {8 * _SHARD_BYTES})"
        for hash_index in range(_NUM_HASHES)
    )
)


def _with_shard(phones: DataFrame, num_shards: int) -> DataFrame:
    return phones.withColumn("shard", F.expr(f"pmod(xxhash64(phone), {num_shards}L)"))


def build_bloom_filter(phones: DataFrame, expected_count: int) -> DataFrame:
    """Build a Bloom filter from the `phone` column, sized for the expected number of distinct phones."""
    num_shards = max(1, math.ceil(expected_count * _BYTES_PER_PHONE / _SHARD_BYTES))
    encoded_bitmap_sql = (
        f"base64(substring(bitmap_construct_agg(position), 1, {_SHARD_BYTES}))"
    )
    return (
        _with_shard(phones, num_shards)
        .selectExpr("shard", f"explode({_BIT_POSITIONS}) AS position")
        .groupBy("shard")
        .agg(
            F.expr(f"{num_shards}L AS shards"),
            F.regexp_replace(F.expr(encoded_bitmap_sql), r"\s", "").alias("bits"),
        )
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add boolean `output_col`: false if the row's `phone` is definitely not in the filter, true if it might be."""
    first_row = bloom_filter.select("shards").first()
    bitmaps = bloom_filter.selectExpr("shard", "unbase64(bits) AS bitmap")
    byte_sql = "int(conv(hex(substring(bitmap, int(position DIV 8) + 1, 1)), 16, 10))"
    all_bits_set_sql = f"nvl(forall({_BIT_POSITIONS}, position -> getbit({byte_sql}, int(position & 7)) = 1), false)"
    return (
        lookup_join(
            _with_shard(df, first_row.shards if first_row else 1), bitmaps, ["shard"]
        )
        .withColumn(output_col, F.expr(all_bits_set_sql))
        .drop("shard", "bitmap")
    )
