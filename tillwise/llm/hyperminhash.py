"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Each set is hashed into 128 buckets. Each bucket stores its minimum hash as a 16-bit register: the
number of leading zeros and the ten bits after the first set bit.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pair_hashes,
    concat_ranges,
    mark_run_starts,
    segment_sums,
    reduce_sliding_windows,
    hash_spans,
    find_word_spans,
)

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER = np.dtype("<u2")
# Maximum probability that a pair exactly at the threshold shares no LSH band. It drops sharply above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# Registers of unrelated, equal-sized sets collide with probability _COLLISION_CONSTANT / 2**MANTISSA_BITS.
_COLLISION_CONSTANT = 0.169919487
_VALUE_BITS = 52


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle, or
    none if it has no words.
    """
    data, offsets = flatten_bytes(texts)
    data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    starts, ends, word_offsets = find_word_spans(data, offsets)
    n_words = np.diff(word_offsets)
    padding = np.maximum(shingle_size - n_words, 0)
    word_hashes = np.insert(
        hash_spans(data, starts, ends), np.repeat(word_offsets[1:], padding), 0
    )
    counts = np.where(n_words > 0, n_words + padding - shingle_size + 1, 0)
    shingles = reduce_sliding_windows(word_hashes, shingle_size, pair_hashes)[
        concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
    ]
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    is_run_start = mark_run_starts(lengths_to_segment_ids(counts), shingles)
    return shingles[is_run_start], lengths_to_offsets(
        segment_sums(is_run_start, lengths_to_offsets(counts))
    )


def build_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each set returned by ``build_shingle_sets``.

    Sketches of small sets are densified: each empty bucket takes the minimum over all the set's shingles
    under a bucket-specific hash, so its match probability still equals the Jaccard similarity.
    """
    sizes = np.diff(offsets)
    bucket_ids = (shingles >> 64 - BUCKET_BITS).view(np.int64)
    flat_indices = lengths_to_segment_ids(sizes) * BUCKETS + bucket_ids
    run_starts = np.flatnonzero(mark_run_starts(flat_indices))
    min_hashes = np.zeros((len(sizes), BUCKETS), np.uint64)
    is_empty = np.ones((len(sizes), BUCKETS), bool)
    (
        min_hashes.flat[flat_indices[run_starts]],
        is_empty.flat[flat_indices[run_starts]],
    ) = (shingles[run_starts] << BUCKET_BITS, False)
    for row in np.flatnonzero(is_empty.any(axis=1) & (sizes > 0)):
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        empty_buckets = np.flatnonzero(is_empty[row])
        min_hashes[row, empty_buckets] = pair_hashes(
            row_shingles, empty_buckets[:, None]
        ).min(axis=1)
    fraction, exponent = np.frexp((min_hashes >> 64 - _VALUE_BITS | 1).astype(float))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return (_VALUE_BITS - exponent << MANTISSA_BITS | mantissa).astype(REGISTER)


def estimate_jaccard(
    sketch: np.ndarray,
    set_size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of matching registers, corrected for random collisions."""
    size_ratio = other_sizes / set_size
    collision_rate = (
        _COLLISION_CONSTANT
        / (1 << MANTISSA_BITS)
        * 4
        * size_ratio
        / (1 + size_ratio) ** 2
    )
    return ((other_sketches == sketch).mean(axis=1) - collision_rate) / (
        1 - collision_rate
    )


def min_candidate_estimate(threshold: float) -> float:
    """Return the minimum estimate at which a candidate pair is verified: five standard errors below the threshold."""
    return threshold - 5 * math.sqrt(threshold * (1 - threshold) / BUCKETS) - 1e-9


def choose_band_width(threshold: float) -> int:
    """Return the largest number of registers per band that meets ``MAX_FALSE_NEGATIVE_RATE``, or 1 if none does."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )
