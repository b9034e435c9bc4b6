"""Weighted MinHash sketching and comparison of shingle sets: the per-task logic of near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cartwake.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    hash_multipliers,
    concat_ranges,
    row_sums,
)
from cartwake.llm.words import Multisets

_SHINGLE_BATCH_SIZE = 256
_SHINGLES_PER_COMPARISON = 1 << 20
_UNIFORM_BITS = 21
# Floating-point sums depend on summation order; the tolerance ensures a pair exactly at the threshold still matches.
_TOLERANCE = 1e-9

SKETCH_SCHEMA = "digest binary, weight double, shared_weight double, size int, shingles binary, weights binary, bands array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two texts match if their shingles' weighted Jaccard similarity is at least `threshold`.

    A shingle of `width` words with term frequency tf and document frequency df among n distinct texts has weight
    `(1 + ln tf) * (idf_floor + (1 - idf_floor) * ln((n + 1) / df) / ln(n + 1))`. A floor of 0 is plain TF-IDF. The
    default retains at least half of the weight, because shingles shared by a large near-duplicate cluster necessarily
    have a high document frequency, and the cluster would otherwise fragment as it grows.

    Texts are LSH candidates if all `rows` samples match in at least one of `bands` bands. With the defaults, the false
    negative rate for a pair at the threshold is about three in a million.
    """

    threshold: float = 0.8
    width: int = 5
    idf_floor: float = 0.5
    bands: int = 24
    rows: int = 4

    def weights(
        self, counts: np.ndarray, frequencies: np.ndarray, texts: int
    ) -> np.ndarray:
        """Compute shingle TF-IDF weights from term counts, document frequencies and the number of texts."""
        normalized_idf = 1 - np.log(frequencies.astype(np.float32)) / np.float32(
            math.log(texts + 1)
        )
        idf = np.maximum(
            self.idf_floor + (1 - self.idf_floor) * normalized_idf,
            np.finfo(np.float32).eps,
        )
        return (1 + np.log(counts.astype(np.float32))) * idf

    def reached(self, overlap, total_weight):
        """Return whether two sets meet the threshold, given their intersection weight and the sum of their weights."""
        return overlap >= (self.threshold - _TOLERANCE) * (total_weight - overlap)


def _bits_to_uniforms(bits: np.ndarray, count: int) -> list[np.ndarray]:
    """Extract up to three independent uniform values in the open interval (0, 1) from each random 64-bit integer."""
    bit_fields = (
        (bits >> np.uint64(_UNIFORM_BITS * i)).astype(np.uint32) for i in range(count)
    )
    return [
        ((field & (2**_UNIFORM_BITS - 1)).astype(np.float32) + 0.5)
        * 2.0**-_UNIFORM_BITS
        for field in bit_fields
    ]


def compute_weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature using improved consistent weighted sampling (Ioffe, 2010).

    Each of the `num_samples` samples hashes a shingle and its quantized weight. Two weighted sets match on a sample
    with probability equal to their weighted Jaccard similarity. Random values are derived by hashing the shingle with
    the sample's seed, so all tasks draw the same values without a shared table.
    """
    signature = np.zeros(num_samples, np.uint64)
    min_cost = np.full(num_samples, np.inf, np.float32)
    seeds = hash_multipliers(num_samples)[:, None]
    sample_indices = np.arange(num_samples)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        bits = splitmix64(shingles[batch] ^ seeds)
        u1, u2, offset, u3, u4 = *_bits_to_uniforms(bits, 3), *_bits_to_uniforms(
            splitmix64(bits), 2
        )
        step = -np.log(u1 * u2)
        level = np.floor(np.log(weights[batch]) / step + offset)
        cost = np.log(-np.log(u3 * u4)) - step * (level - offset + 1)
        min_indices = cost.argmin(axis=1)
        batch_signature = splitmix64(
            shingles[batch][min_indices]
            + splitmix64(
                level[sample_indices, min_indices].astype(np.int64).view(np.uint64)
            )
        )
        signature = np.where(
            cost[sample_indices, min_indices] < min_cost, batch_signature, signature
        )
        min_cost = np.minimum(min_cost, cost[sample_indices, min_indices])
    return signature


def compute_band_keys(signature: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of a signature to one key. Bands use different multipliers so their keys do not collide."""
    return (
        (signature * hash_multipliers(len(signature)))
        .reshape(-1, rows_per_band)
        .sum(axis=1)
        .view(np.int64)
    )


def sketch_texts(
    digests: Sequence[bytes],
    shingles: Multisets,
    frequencies: np.ndarray,
    texts: int,
    similarity: SimilarityConfig,
) -> list[tuple]:
    """Return a `SKETCH_SCHEMA` row for each text that could have a near-duplicate.

    A text is skipped if shingles unique to it carry too much weight for it to reach the threshold, which prunes most
    of a corpus. Unique shingles never contribute to an overlap, so a sketch stores only those shared with other texts.
    """
    weights = similarity.weights(shingles.counts, frequencies, texts)
    is_shared = frequencies > 1
    total_weights = row_sums(weights, shingles.bounds, np.float64)
    shared_weights = row_sums(weights * is_shared, shingles.bounds, np.float64)
    sketches = []
    for i in np.flatnonzero(
        (shared_weights > 0)
        & similarity.reached(shared_weights, total_weights + shared_weights)
    ):
        text_slice = slice(shingles.bounds[i], shingles.bounds[i + 1])
        hashes = shingles.hashes[text_slice]
        shared_mask = is_shared[text_slice]
        band_keys = compute_band_keys(
            compute_weighted_minhash(
                hashes, weights[text_slice], similarity.bands * similarity.rows
            ),
            similarity.rows,
        )
        sketch_data = (
            hashes[shared_mask].tobytes(),
            weights[text_slice][shared_mask].tobytes(),
            band_keys.tolist(),
        )
        sketches.append(
            (
                digests[i],
                total_weights[i],
                shared_weights[i],
                int(shared_mask.sum()),
                *sketch_data,
            )
        )
    return sketches


def cluster_sketches(
    sketches: Sequence[dict], already_linked: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Label each sketch with its connected component in the near-duplicate graph.

    Sketches flagged in `already_linked` start in the same component. A pair is compared only if its labels still
    differ, it shares a band key, and its weights allow a match, so a cluster needs about one comparison per member.
    """
    total_weights, shared_weights, sizes, band_keys = (
        np.array([sketch[name] for sketch in sketches])
        for name in ("weight", "shared_weight", "size", "bands")
    )
    hashes = np.frombuffer(
        b"".join(sketch["shingles"] for sketch in sketches), np.uint64
    )
    weights = np.frombuffer(
        b"".join(sketch["weights"] for sketch in sketches), np.float32
    )
    offsets = lengths_to_offsets(sizes)
    shingle_ids = np.unique(hashes, return_inverse=True)[1]
    query_weights = np.zeros(len(shingle_ids), np.float32)

    def compute_overlaps(candidates: np.ndarray) -> np.ndarray:
        indices = concat_ranges(offsets[candidates], sizes[candidates])
        return row_sums(
            np.minimum(weights[indices], query_weights[shingle_ids[indices]]),
            lengths_to_offsets(sizes[candidates]),
            np.float64,
        )

    labels = np.where(already_linked, -1, np.arange(len(sketches)))
    unvisited = np.ones(len(sketches), bool)
    # Visit texts with the highest fraction of shared weight first: they are most likely to link all others in one pass.
    for query in (
        i for i in np.argsort(-shared_weights / total_weights) if not already_linked[i]
    ):
        unvisited[query] = False
        can_match = similarity.reached(
            np.minimum(shared_weights, shared_weights[query]),
            total_weights + total_weights[query],
        )
        candidates = np.flatnonzero(unvisited & (labels != labels[query]) & can_match)
        candidates = candidates[(band_keys[candidates] == band_keys[query]).any(axis=1)]
        if len(candidates):
            query_slice = slice(offsets[query], offsets[query + 1])
            query_weights[shingle_ids[query_slice]] = weights[query_slice]
            chunks = np.array_split(
                candidates, sizes[candidates].sum() // _SHINGLES_PER_COMPARISON + 1
            )
            overlaps = np.concatenate([compute_overlaps(chunk) for chunk in chunks])
            query_weights[shingle_ids[query_slice]] = 0
            matches = candidates[
                similarity.reached(
                    overlaps, total_weights[candidates] + total_weights[query]
                )
            ]
            labels[np.isin(labels, labels[matches])] = labels[query]
    return labels
