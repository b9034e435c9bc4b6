"""Splitting of text batches at boundaries a tokenizer never merges across, so each distinct segment is encoded once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Segments(NamedTuple):
    """Dictionary-encoded segments. Text `i` consists of `distinct[code]` for `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.LargeStringArray
    codes: np.ndarray
    bounds: np.ndarray


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(texts: pa.Array, boundaries: np.ndarray) -> Segments:
    """Split the texts between every pair of adjacent bytes `a`, `b` for which `boundaries[a, b]` is true.

    The lookup table must not allow a split inside a UTF-8 character.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundaries.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(segment_offsets) - 1, buffers
    ).dictionary_encode()
    return Segments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(segment_offsets, text_offsets),
    )
