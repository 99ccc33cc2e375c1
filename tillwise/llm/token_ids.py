"""Shared utilities for the tokenizer operators.

The token ids of a text are stored as one binary value of little-endian unsigned 32-bit integers, the
format that training data loaders memory-map.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import segments_to_binary, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"Give the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return Path(folder, name)


def encode_by_parts(
    parts: pa.ListArray, encode_fn: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return token ids for texts split into independent parts. Each distinct part is passed to ``encode_fn`` once."""
    dict_encoded = parts.flatten().dictionary_encode()
    ids, part_offsets = flatten_bytes(
        encode_fn(dict_encoded.dictionary).take(dict_encoded.indices)
    )
    text_offsets = parts.offsets.to_numpy()
    return segments_to_binary(ids, part_offsets[text_offsets - text_offsets[0]])


class TokenIdCache:
    """Token id cache for short words. When full, it evicts the newer half, since frequent words appear early."""

    def __init__(self, capacity: int = 1_000_000, max_word_length: int = 48):
        self._capacity = capacity
        self._longest_word = max_word_length
        self._known: dict[bytes, bytes] = {}

    def ids(
        self,
        words: Sequence[bytes],
        encode_fn: Callable[[list[bytes]], Sequence[bytes]],
    ) -> list[bytes]:
        """Return the token ids of each word, passing all cache misses to ``encode_fn`` in one call."""
        results = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        for i, ids in zip(
            miss_indices, encode_fn([words[i] for i in miss_indices]), strict=True
        ):
            results[i] = ids
            if len(words[i]) <= self._longest_word:
                self._known[words[i]] = ids
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        return results
