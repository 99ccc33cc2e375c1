"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from tillwise.llm.arrays import dense_ranks, mark_run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base**2 * max(base, size + 2) >= 2**63:
        pairs = dense_ranks(pairs)
    return _merge_suffixes(
        text, pairs, _sort_sample_suffixes(pairs[:-1] * base + text[2:], size), size
    )


def _sort_sample_suffixes(triples: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes starting at 1 or 2 modulo 3 by their first triple, recursing to break ties.

    The sample includes the empty suffix when its offset is 1 modulo 3. It then acts as a sentinel
    between the two halves of the reduced string of ranks.
    """
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, sorted_triples = _sort_with_indices(triples[sample])
    is_run_start = mark_run_starts(sorted_triples)
    if not is_run_start.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = build_suffix_array(triple_ranks)
    return sample[order]


def _merge_suffixes(
    text: np.ndarray, pairs: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the non-sample suffixes and merge them with the sorted sample.

    Any two suffixes can be compared using at most two symbols followed by the rank of a sample suffix.
    """
    rank = np.zeros(size + 3, np.int64)
    scale = len(sample) + 1
    rank[sample] = np.arange(1, scale)
    symbol_keys = text[:size] * scale + rank[1 : size + 1]
    pair_keys = pairs[:size] * scale + rank[2 : size + 2]
    sample = sample[1:] if size % 3 == 1 else sample
    is_mod1 = sample - sample // 3 * 3 == 1

    order, non_sample_keys = _sort_with_indices(symbol_keys[::3])
    non_sample = 3 * order
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        symbol_keys[np.compress(is_mod1, sample)], non_sample_keys
    )
    positions += np.searchsorted(
        pair_keys[np.compress(~is_mod1, sample)], pair_keys[non_sample]
    )
    suffixes = np.empty(size, np.int64)
    is_free = np.ones(size, bool)
    suffixes[positions], is_free[positions] = non_sample, False
    suffixes[np.flatnonzero(is_free)] = sample
    return suffixes


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys.

    When it fits, each index is packed into the low bits below its key, which is faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (1 << index_bits) - 1, packed >> index_bits
