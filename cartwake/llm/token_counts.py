"""Compute exact token counts without a shuffle, using a two-tier pre-token lookup.

A tokenizer never merges across pre-tokens, so a text's count is the sum of its pre-tokens' counts. Frequent pre-tokens
are looked up in a fixed-size broadcast hash table. Misses fall back to the tokenizer, behind an LRU cache that each
Python worker reuses across tasks. Both tiers return the same counts and differ only in speed.
"""

from __future__ import annotations

import json
import string
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cartwake.llm.arrays import splitmix64, row_sums
from cartwake.llm.frames import sanitize_text
from cartwake.llm.segments import cut, get_bytes_and_offsets
from cartwake.llm.workers import make_arrow_udf, map_partitions, iter_slices

# Pre-tokenization pattern for word-level BPE vocabularies, which drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that are safe to split before an ASCII character: they preserve the class of the preceding character
# and change nothing across that boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_KEY_BYTES = 16
_MAX_CACHED_LENGTH = 64
_SAMPLING_TASKS = 4


def get_pre_token_boundaries(definition: dict) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs between which the tokenizer always starts a new pre-token.

    Only the word-level and byte-level patterns are recognized. For any other tokenizer the mask is all False, so texts
    are encoded without splitting.
    """
    boundaries = np.zeros((256, 256), bool)
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = definition.get("added_tokens", [])

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        is_plain_byte_level = (
            step.get("type") == "ByteLevel" and not step["add_prefix_space"]
        )
        return is_plain_byte_level and step.get("use_regex", True) == use_regex

    if any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        return boundaries
    if normalizers and any(token["normalized"] for token in added_tokens):
        return boundaries
    if first_step == _WORD_SPLIT and all(
        is_byte_level(step, use_regex=False) for step in remaining_steps
    ):
        if any(step not in _LOCAL_NORMALIZERS for step in normalizers):
            return boundaries
        boundaries[:, list(b" \t\r\n")] = True
    elif (
        is_byte_level(first_step, use_regex=True)
        and not remaining_steps
        and not normalizers
    ):
        boundaries[ord("!") : ord("~") + 1, list(b" \t\r\n")] = True
    else:
        return boundaries
    alphanumeric_bytes = list((string.ascii_letters + string.digits).encode())
    boundaries[np.ix_(alphanumeric_bytes, list(string.punctuation.encode()))] = True
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            boundaries[pair] = False
    return boundaries


class TokenCountTable:
    """Open-addressing hash table from short pre-tokens to token counts (17 bytes per slot, load factor at most 0.5).

    Each slot stores the full pre-token (up to 15 bytes) and its length, so hash collisions cannot cause false hits.
    """

    def __init__(self, pre_tokens: pa.Array, counts: np.ndarray):
        capacity = 2 << len(pre_tokens).bit_length()
        self.keys = np.zeros((capacity, 2), np.uint64)
        self.counts = np.full(capacity, -1, np.int8)
        keys, pending, slots = self._locate(pre_tokens)
        while len(pending):
            _, first_per_slot = np.unique(slots, return_index=True)
            inserted = first_per_slot[self.counts[slots[first_per_slot]] < 0]
            self.keys[slots[inserted]], self.counts[slots[inserted]] = (
                keys[pending[inserted]],
                counts[pending[inserted]],
            )
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % capacity

    def _locate(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all keys, the indices of the pre-tokens that fit in a slot, and their initial probe slots."""
        data, offsets = get_bytes_and_offsets(pre_tokens)
        lengths = np.diff(offsets)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES
        )
        padded = windows[offsets[:-1]] * (np.arange(_KEY_BYTES) < lengths[:, None])
        padded[:, -1] = np.minimum(lengths, _KEY_BYTES)
        keys = padded.view(np.uint64)
        short_indices = np.flatnonzero(lengths < _KEY_BYTES)
        slots = splitmix64(
            splitmix64(keys[short_indices, 0]) ^ keys[short_indices, 1]
        ) % np.uint64(len(self.counts))
        return keys, short_indices, slots.astype(np.int64)

    def get(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        token_counts = np.full(len(pre_tokens), -1, np.int64)
        keys, pending, slots = self._locate(pre_tokens)
        while len(pending):
            resolved = (self.counts[slots] < 0) | (
                self.keys[slots] == keys[pending]
            ).all(axis=1)
            token_counts[pending[resolved]] = self.counts[slots[resolved]]
            pending = pending[~resolved]
            slots = (slots[~resolved] + 1) % len(self.counts)
        return token_counts


class TokenCounter:
    """Two-tier token counter for one tokenizer. It is broadcast, and each worker populates its own cache."""

    def __init__(
        self, definition: str, frequent_counts: dict[str, int], cache_size: int
    ):
        self.definition = definition
        self.boundaries = get_pre_token_boundaries(json.loads(definition))
        self.table = TokenCountTable(
            pa.array(list(frequent_counts), pa.string()),
            np.fromiter(frequent_counts.values(), np.int8),
        )
        self.cache_size = cache_size

    @cached_property
    def encoded_length(self) -> Callable[[str], int]:
        """Fallback function that counts tokens by running the tokenizer, with an LRU cache for short inputs."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_and_count(pre_token: str) -> int:
            return len(tokenizer.encode(pre_token, add_special_tokens=False))

        cached_count = lru_cache(self.cache_size)(encode_and_count)
        return lambda pre_token: (
            cached_count(pre_token)
            if len(pre_token) <= _MAX_CACHED_LENGTH
            else encode_and_count(pre_token)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens = cut(texts, self.boundaries)
        token_counts = self.table.get(pre_tokens.distinct)
        miss_indices = np.flatnonzero(token_counts < 0)
        missed_pre_tokens = pre_tokens.distinct.take(miss_indices).to_numpy(
            zero_copy_only=False
        )
        token_counts[miss_indices] = list(map(self.encoded_length, missed_pre_tokens))
        return pa.array(row_sums(token_counts[pre_tokens.codes], pre_tokens.bounds))


def sample_frequent_token_counts(
    texts: DataFrame, definition: str, table_size: int, sample_size: int
) -> dict[str, int]:
    """Return token counts for up to `table_size` frequent short pre-tokens, sampling about `sample_size` texts.

    A fixed number of tasks each emit their top `table_size` pre-tokens, which bounds the data collected to the driver.
    """
    counter = TokenCounter(definition, {}, cache_size=0)

    def find_top_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        frequencies = Counter()
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch.column(0))
        ):
            pre_tokens = cut(chunk, counter.boundaries)
            short_indices = np.flatnonzero(
                np.diff(get_bytes_and_offsets(pre_tokens.distinct)[1]) < _KEY_BYTES
            )
            short_pre_tokens = pre_tokens.distinct.take(short_indices).to_numpy(
                zero_copy_only=False
            )
            frequencies.update(
                dict(
                    zip(
                        short_pre_tokens,
                        np.bincount(pre_tokens.codes)[short_indices].tolist(),
                    )
                )
            )
            if len(frequencies) > 3 * table_size:
                frequencies = Counter(dict(frequencies.most_common(table_size)))
        yield [
            (pre_token, freq, counter.encoded_length(pre_token))
            for pre_token, freq in frequencies.most_common(table_size)
        ]

    sample_df = texts.sample(
        min(1.0, sample_size / max(texts.count(), 1)), seed=0
    ).repartition(_SAMPLING_TASKS)
    partition_counts = map_partitions(
        sample_df, find_top_pre_tokens, "piece string, uses long, tokens int"
    ).toArrow()
    totals = partition_counts.group_by(["piece", "tokens"]).aggregate([("uses", "sum")])
    most_frequent = totals.sort_by([("uses_sum", "descending")]).slice(0, table_size)
    return dict(
        zip(most_frequent["piece"].to_pylist(), most_frequent["tokens"].to_pylist())
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    output_col: str = "n_tokens",
    table_size: int = 500_000,
    cache_size: int = 300_000,
    sample_size: int = 20_000,
) -> DataFrame:
    """Add `output_col` to `docs` with the token count of each full `text`, matching the `tokenizers` library.

    No special tokens are added; special-token strings within a text follow the library's default handling. Null or
    empty texts have 0 tokens. Rows are never deduplicated or dropped, and empty input gives empty output. Other columns
    pass through unchanged, including nulls; an existing `output_col` is overwritten.

    `table_size` limits the broadcast table, `cache_size` each worker's cache, and `sample_size` the number of documents
    sampled to build the table. None of them affects the counts.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    frequent_counts = sample_frequent_token_counts(
        docs.select(sanitize_text().alias("text")), definition, table_size, sample_size
    )
    broadcast_counter = spark.sparkContext.broadcast(
        TokenCounter(definition, frequent_counts, cache_size)
    )
    count_udf = make_arrow_udf(
        spark, lambda texts: broadcast_counter.value.count(texts), "long"
    )
    return docs.withColumn(output_col, count_udf(sanitize_text()))
