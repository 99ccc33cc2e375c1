"""A multi-level minimal perfect hash function for byte strings (BBHash; Limasset et al., 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import flatten_bytes, pair_hashes, hash_spans

CELLS_PER_KEY = 3


class PerfectHash:
    """Maps ``n`` distinct keys to the slots ``0 .. n - 1`` without collisions.

    Each level hashes the remaining keys into a bit array. A key with no collision sets its bit, and
    its slot is the number of preceding set bits. Colliding keys fall through to the next level.
    """

    def __init__(self, keys: pa.Array):
        remaining = hashes = _hash_strings(keys)
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("The keys of a perfect hash must be distinct")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(remaining):
            cells = self._cells(
                remaining, len(self._levels), CELLS_PER_KEY * len(remaining)
            )
            bits = np.bincount(cells, minlength=CELLS_PER_KEY * len(remaining)) == 1
            ranks = np.cumsum(bits, dtype=np.int32) + (len(hashes) - len(remaining) - 1)
            self._levels.append((bits, ranks))
            remaining = remaining[~bits[cells]]
        self._key_in_slot = np.argsort(self.slots(keys))
        self._keys = keys

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string. Strings outside the key set map to arbitrary slots."""
        hashes = _hash_strings(strings)
        slots = np.zeros(len(strings), np.int64)
        pending = np.arange(len(strings))
        for level, (bits, ranks) in enumerate(self._levels):
            cells = self._cells(hashes[pending], level, len(bits))
            is_resolved = bits[cells]
            slots[pending[is_resolved]] = ranks[cells[is_resolved]]
            pending = pending[~is_resolved]
        return slots

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the keys, or -1 if absent. Matches are verified byte for byte."""
        indices = self._key_in_slot[self.slots(strings)]
        return np.where(
            pc.equal(self._keys.take(indices), strings).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )

    @staticmethod
    def _cells(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (pair_hashes(hashes, level) % np.uint64(size)).astype(np.int64)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])
