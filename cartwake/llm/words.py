"""Extract code points, words and word shingles from a batch of texts as NumPy arrays.

A word is a case-insensitive run of letters, marks and digits. Words and shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartwake.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    hash_multipliers,
    concat_ranges,
)

# Processing takes several machine words per character, so keep slices small enough to fit in the CPU cache.
SLICE_BYTES = 256 * 1024


class CodePoints(NamedTuple):
    """Concatenated code points of newline-terminated texts, with per-text offsets that include the newline."""

    points: np.ndarray
    bounds: np.ndarray


class HashedWords(NamedTuple):
    """The hash and length of every word, with per-text offsets."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class Multisets(NamedTuple):
    """Each text's distinct hashes in ascending order, with their occurrence counts and per-text offsets."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


@cache
def categories() -> np.ndarray:
    """Return the Unicode general category of every code point."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that maps word characters to lowercase and all other code points to 0."""
    word_code_points = np.flatnonzero(
        np.isin(categories().astype("S1"), [b"L", b"M", b"N"])
    )
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[word_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in word_code_points.tolist()
    ]
    return table


def decode_code_points(texts: pa.Array) -> CodePoints:
    """Decode texts into code points, appending a newline to each. The array must not contain nulls."""
    lines = [text + "\n" for text in texts.to_pylist()]
    return CodePoints(
        np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"),
        lengths_to_offsets(list(map(len, lines))),
    )


def hash_words(code_points: CodePoints) -> HashedWords:
    """Split each text into lowercase words and hash them."""
    lowercased = _build_lowercase_table().take(code_points.points)
    is_word_char = lowercased > 0
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hash_terms = lowercased[is_word_char] * hash_multipliers(
        lengths.max(initial=0)
    ).take(concat_ranges(0, lengths))
    hashes = splitmix64(np.add.reduceat(hash_terms, lengths_to_offsets(lengths)[:-1]))
    return HashedWords(hashes, lengths, np.searchsorted(starts, code_points.bounds))


def build_multisets(hashes: np.ndarray, offsets: np.ndarray) -> Multisets:
    """Count the occurrences of each distinct hash within each text."""
    hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_boundary = np.ones(len(hashes) + 1, bool)
    is_run_boundary[1:-1] = hashes[1:] != hashes[:-1]
    is_run_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_run_boundary)
    return Multisets(
        hashes[run_offsets[:-1]],
        np.diff(run_offsets).astype(np.int32),
        np.searchsorted(run_offsets, offsets),
    )


def build_shingles(words: HashedWords, width: int) -> Multisets:
    """Build each text's shingles of `width` words. A shorter text yields one shingle, or none if it has no words."""
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that shingles do not cross into the next one.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes
    window_sums = sum(
        padded[shift : shift + starts[-1]] * factor
        for shift, factor in enumerate(hash_multipliers(width))
    )
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return build_multisets(
        splitmix64(window_sums[concat_ranges(starts[:-1], shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )
