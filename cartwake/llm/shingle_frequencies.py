"""Corpus-wide document frequencies for the shingles of each text.

There are about as many distinct shingles as words, so their counts are too large to broadcast or join row by row. Texts
are hash-partitioned into chunks that fit in one task, and the shingle hash range is split into the same number of
buckets. Each chunk sends its distinct hashes and their local counts to the matching buckets. Each bucket sums the
counts and responds only for shingles that occur more than once. A shingle is sent at most once per chunk, however
frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import lengths_to_offsets
from cartwake.llm.exchange import BLOCK_SCHEMA, Exchange, unpack_records
from cartwake.llm.words import (
    SLICE_BYTES,
    Multisets,
    decode_code_points,
    build_shingles,
    hash_words,
)
from cartwake.llm.workers import parse_arrow_schema, ship_package, iter_slices

# With 8 MB chunks, one shuffle hop handles 32 GB of text and two hops 128 TB, in blocks of at least 300 shingles.
MAX_FAN_OUT = 4096

# `place` is the index of the hash in its chunk's sorted distinct hashes.
_REQUEST_DTYPE = np.dtype(
    [("hash", "<u8"), ("count", "<u4"), ("chunk", "<u4"), ("place", "<u4")]
)
_RESPONSE_DTYPE = np.dtype([("frequency", "<i8"), ("chunk", "<u4"), ("place", "<u4")])


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _shingle_chunk(chunk: pa.Table, shingle_size: int) -> tuple[list[bytes], Multisets]:
    """Deduplicate a chunk by digest, and return the digests and the shingles of their texts."""
    row_by_digest = {
        digest: row for row, digest in enumerate(chunk["digest"].to_pylist())
    }
    texts = chunk["text"].take(list(row_by_digest.values())).combine_chunks()
    word_batches = (
        hash_words(decode_code_points(batch))
        for batch in iter_slices(texts, SLICE_BYTES)
    )
    hashes, counts, offsets = zip(
        *(build_shingles(batch, shingle_size) for batch in word_batches)
    )
    lengths = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    return list(row_by_digest), Multisets(
        np.concatenate(hashes), np.concatenate(counts), lengths_to_offsets(lengths)
    )


def map_with_frequencies(
    texts: DataFrame,
    func: Callable[[list[bytes], Multisets, np.ndarray], list[tuple]],
    schema: str,
    shingle_size: int,
    chunks: int,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Apply `func` to each chunk of `texts` (`digest`, `text`) and return the resulting rows as a DataFrame.

    `func` receives the chunk's digests, their texts' shingles of `shingle_size` words, and each shingle's document
    frequency over distinct texts. Texts are partitioned by digest, so duplicates land in the same chunk and count once,
    and a retried task sees the same texts.
    """
    ship_package(texts.sparkSession)
    exchange = Exchange.of(chunks, max_fan_out)
    arrow_schema = parse_arrow_schema(schema)

    def get_buckets(requests: np.ndarray) -> np.ndarray:
        return (requests["hash"] >> 32) * exchange.nodes >> 32

    def build_requests(chunk: pa.Table) -> pa.Table:
        node = chunk["node"][0].as_py()
        hashes, counts = np.unique(
            _shingle_chunk(chunk, shingle_size)[1].hashes, return_counts=True
        )
        requests = _build_records(
            _REQUEST_DTYPE, hashes, counts, node, np.arange(len(hashes))
        )
        return exchange.send(requests, get_buckets(requests), node)

    def build_responses(blocks: pa.Table) -> pa.Table:
        requests = unpack_records(blocks, _REQUEST_DTYPE)
        shingle_ids = np.unique(requests["hash"], return_inverse=True)[1]
        frequencies = np.bincount(shingle_ids, requests["count"])[shingle_ids]
        repeated = requests[frequencies > 1]
        responses = _build_records(
            _RESPONSE_DTYPE,
            frequencies[frequencies > 1],
            repeated["chunk"],
            repeated["place"],
        )
        return exchange.send(responses, responses["chunk"], blocks["node"][0].as_py())

    def process_chunk(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
        (digests, shingles), responses = _shingle_chunk(
            chunk, shingle_size
        ), unpack_records(blocks, _RESPONSE_DTYPE)
        unique_hashes, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
        frequencies = np.ones(len(unique_hashes), np.int64)
        frequencies[responses["place"]] = responses["frequency"]
        rows = func(digests, shingles, frequencies[shingle_ids])
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )

    chunk_id = F.pmod(F.xxhash64("digest"), F.lit(exchange.nodes)).cast("int")
    by_chunk = exchange.by_node(texts.select(chunk_id.alias("node"), "digest", "text"))
    by_bucket = exchange.deliver(
        by_chunk.applyInArrow(build_requests, BLOCK_SCHEMA), _REQUEST_DTYPE, get_buckets
    )
    responses_by_chunk = exchange.deliver(
        by_bucket.applyInArrow(build_responses, BLOCK_SCHEMA),
        _RESPONSE_DTYPE,
        itemgetter("chunk"),
    )
    return by_chunk.cogroup(responses_by_chunk).applyInArrow(process_chunk, schema)
