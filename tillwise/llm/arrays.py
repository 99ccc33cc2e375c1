"""NumPy helpers for manipulating and hashing ragged arrays stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def pair_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair. ``first`` must already contain hashes."""
    return splitmix64(
        first * _GOLDEN_RATIO + np.asarray(second).astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis; empty segments sum to 0. The segments must cover all values."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each key, ranking in ascending order."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(mark_run_starts(keys[order])) - 1
    return ranks


def reduce_sliding_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window to one value by repeated doubling. The halves combined last may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def find_minimisers(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the minimiser (leftmost minimum 32-bit hash) changes, and each minimiser's position."""
    packed = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    window_minima = reduce_sliding_windows(packed, window_size, np.minimum)
    change_indices = np.flatnonzero(mark_run_starts(window_minima))
    return change_indices, (window_minima[change_indices] & 0xFFFFFFFF).astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span that depends only on its content."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = splitmix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_block_counts)
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_blocks = (
        blocks[starts[span_ids] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        pair_hashes(splitmix64(block_offsets), tail_blocks),
        lengths_to_offsets(tail_block_counts),
    )
    return pair_hashes(hashes, lengths)


def spans_to_binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Convert byte spans to an Arrow binary array. The spans must be in ascending order and must not overlap."""
    with_gaps = segments_to_binary(
        data, np.append(np.stack([starts, ends], axis=1).ravel(), len(data))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return each word's start and end, plus the offsets of each text's words."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_word_start = in_word.copy()
    is_word_end = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    is_word_end[:-1] &= ~in_word[1:]
    text_boundaries = offsets[(offsets > 0) & (offsets < len(data))]
    is_word_start[text_boundaries], is_word_end[text_boundaries - 1] = (
        in_word[text_boundaries],
        in_word[text_boundaries - 1],
    )
    starts = np.flatnonzero(is_word_start)
    return starts, np.flatnonzero(is_word_end) + 1, np.searchsorted(starts, offsets)
