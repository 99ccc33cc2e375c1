"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens match a vocabulary entry exactly and are resolved in batches with a minimal perfect
hash. The rest fall back to BPE merging, using a min-heap over a linked list of their bytes.

All three operators run in a single pass without a shuffle. Each returns one row per input row, even
for null or duplicate document IDs, and ignores extra columns. Null text is treated as empty and
produces no token IDs.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillwise.llm.arrays import segments_to_binary, flatten_bytes
from tillwise.llm.documents import (
    doc_id,
    map_sub_batches,
    broadcast_model,
    sanitised_text,
)
from tillwise.llm.perfect_hash import PerfectHash
from tillwise.llm.token_ids import TOKEN_ID_DTYPE, TokenIdCache, encode_by_parts

# GPT-2 pre-tokenizer: English contractions, then runs of letters, digits or symbols with an optional leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe:
    """Byte-level BPE tokenizer in which a token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._ranks = dict(ranks)
        if self._pattern.groups:
            raise ValueError("The split pattern must have no capturing groups")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self._whole = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._whole_ids = segments_to_binary(
            np.fromiter(ranks.values(), TOKEN_ID_DTYPE), np.arange(len(ranks) + 1)
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._cache = TokenIdCache()

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs. Special tokens are treated as ordinary text."""
        pre_tokens = pa.array(
            [self._pattern.findall(text) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )
        return encode_by_parts(pre_tokens, self._ids_of)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to bytes."""
        packed, offsets = flatten_bytes(token_ids)
        tokens = self._tokens.take(packed.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return segments_to_binary(
            data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        )

    def _ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        vocab_indices = self._whole.find(pre_tokens)
        is_miss = vocab_indices < 0
        merged_ids = self._cache.ids(
            pre_tokens.filter(is_miss).to_pylist(),
            lambda uncached: list(map(self._merge, uncached)),
        )
        return pc.replace_with_mask(
            self._whole_ids.take(np.maximum(vocab_indices, 0)),
            is_miss,
            pa.array(merged_ids, pa.binary()),
        )

    def _merge(self, pre_token: bytes) -> bytes:
        """Merge adjacent tokens, lowest rank first and leftmost on a tie, in O(n log n).

        Tokens form a doubly linked list indexed by start offset. A heap entry becomes stale when one
        of its tokens is merged elsewhere, and is skipped because it no longer spans exactly two tokens.
        """
        get_rank, size = self._ranks.get, len(pre_token)
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pre_token[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            right_start = next_start[start]
            if next_start[right_start] != end:
                continue
            next_start[start], next_start[right_start], prev_start[end] = (
                end,
                size,
                start,
            )
            if (
                start
                and (rank := get_rank(pre_token[prev_start[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(pre_token[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        token_ids, start = [], 0
        while start < size:
            token_ids.append(get_rank(pre_token[start : next_start[start]]))
            start = next_start[start]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text, packed as little-endian uint32 values."""
    get_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "ids": get_tokenizer().encode(batch["text"])}

    return map_sub_batches(
        docs.select(doc_id(), sanitised_text()),
        encode_batch,
        "doc_id bigint, ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes. Null ``ids`` are treated as empty; an unknown ID fails the job."""
    get_tokenizer = broadcast_model(encoded_df.sparkSession, tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "decoded": get_tokenizer().decode(batch["ids"]),
        }

    input_df = encoded_df.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return map_sub_batches(
        input_df, decode_batch, "doc_id bigint, decoded binary", sized_by="ids"
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id``, ``ids`` and their ``decoded`` bytes in one pass, for checking that encoding is lossless."""
    get_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        token_ids = get_tokenizer().encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": token_ids,
            "decoded": get_tokenizer().decode(token_ids),
        }

    texts_df = docs.select(doc_id(), sanitised_text())
    return map_sub_batches(
        texts_df, round_trip_batch, "doc_id bigint, ids binary, decoded binary"
    )
