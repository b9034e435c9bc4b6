"""Language-agnostic text features that distinguish prose from menus, all-caps text, symbol noise and repetition."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from cartwake.llm.arrays import row_sums
from cartwake.llm.words import (
    build_multisets,
    categories,
    decode_code_points,
    build_shingles,
    hash_words,
)

_CHARACTER_CLASSES = (
    "other",
    "letter",
    "capital",
    "digit",
    "symbol",
    "punctuation",
    "stop",
    "space",
    "line_break",
)
FEATURES = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "word_concentration",
    "stutter_share",
    "repeated_trigram_share",
)


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class. Later rules override earlier ones."""
    major_categories = categories().astype("S1")
    class_selectors = {
        "letter": np.isin(major_categories, [b"L", b"M"]),
        "capital": categories() == b"Lu",
        "digit": major_categories == b"N",
        "symbol": major_categories == b"S",
        "punctuation": major_categories == b"P",
        "stop": list(map(ord, ".,。，、")),
        "space": major_categories == b"Z",
        "line_break": list(map(ord, "\r\n")),
    }
    table = np.zeros(len(major_categories), np.uint8)
    for name, selector in class_selectors.items():
        table[selector] = _CHARACTER_CLASSES.index(name)
    return table


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, computed over the full text. Values are finite even for empty texts."""
    code_points = decode_code_points(texts)
    text_lengths = np.diff(code_points.bounds)
    num_classes = len(_CHARACTER_CLASSES)
    bin_indices = np.repeat(
        np.arange(len(text_lengths)) * num_classes, text_lengths
    ) + _build_character_class_table().take(code_points.points)
    class_counts = np.bincount(
        bin_indices, minlength=len(text_lengths) * num_classes
    ).reshape(-1, num_classes)
    # Exclude the newline that decoding appends to each text.
    class_counts[:, _CHARACTER_CLASSES.index("line_break")] -= 1
    class_shares = class_counts / np.maximum(text_lengths - 1, 1)[:, None]

    words = hash_words(code_points)
    vocabulary = build_multisets(words.hashes, words.bounds)
    trigrams = build_shingles(words, 3)
    word_counts = np.diff(words.bounds)
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    repeats_previous = np.zeros(len(words.hashes) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds] = False
    term_freqs = vocabulary.counts.astype(np.int64)
    return np.column_stack(
        [
            class_shares,
            np.log1p(word_counts),
            np.log1p(row_sums(words.lengths, words.bounds) * inv_word_counts),
            row_sums(words.lengths <= 3, words.bounds) * inv_word_counts,
            np.diff(vocabulary.bounds) * inv_word_counts,
            row_sums(term_freqs * (term_freqs - 1), vocabulary.bounds)
            * inv_word_counts**2,
            row_sums(repeats_previous[:-1], words.bounds) * inv_word_counts,
            row_sums(trigrams.counts - 1, trigrams.bounds) * inv_word_counts,
        ]
    )
