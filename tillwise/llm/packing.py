"""Split documents into token pieces and pack them into training sequences with best-fit vector bin packing.

A sequence has three capacities: token count, piece count, and attention cost (the sum of squared piece
lengths). Pieces are hash-partitioned into groups of bounded size, so each group follows the corpus's
length distribution. Each group is packed independently, longest piece first.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, shiftleft, xxhash64
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    segments_to_binary,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillwise.llm.documents import (
    doc_id,
    map_sub_batches,
    deduplicate_by_key,
    broadcast_model,
    sanitised_text,
)
from tillwise.llm.token_ids import TOKEN_ID_DTYPE, TokenIdCache, encode_by_parts
from tillwise.sources.scratch import materialize

PIECES_PER_GROUP = 8192
LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
# Larger sub-batches have a higher share of repeated words, which only need to be encoded once.
SUB_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SequenceLimits:
    """Sequence capacities, and the heuristic for choosing among the sequences that can fit a piece.

    ``pieces`` and ``attention`` default to the maximum that ``tokens`` allows. ``weights`` apply to tokens,
    pieces and attention, each normalised by its capacity. The ``norm`` rule minimises the weighted norm of
    the residual capacity; ``dot`` minimises the weighted dot product of demand and free capacity.
    """

    tokens: int = 4096
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def capacities(self) -> np.ndarray:
        """Return the capacity vector: tokens, pieces and attention cost."""
        return np.array(
            [self.tokens, self.pieces or self.tokens, self.attention or self.tokens**2],
            float,
        )


class TextTokenizer:
    """Encodes text using a Hugging Face ``tokenizers`` file, without adding special tokens.

    Set ``by_words`` if the tokenizer discards whitespace and splits both on whitespace and between a
    letter and punctuation. Each distinct word is then encoded once and cached, which produces the same
    ids many times faster.
    """

    def __init__(self, path: str | Path, by_words: bool = False):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._by_words = by_words
        self._cache = TokenIdCache()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._letter_spelling() if by_words else {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed binary token ids."""
        if self._by_words:
            return encode_by_parts(_split_words(texts), self._remembered)
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        return pa.array(self._cache.ids(words, self._word_ids), pa.binary())

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """Encode words, bypassing the slower normalizer and pre-tokenizer for those with only Latin letters."""
        is_latin = set(map(chr, self._spelling)).issuperset
        tokenize = self._tokenizer.model.tokenize
        encoded = []
        for word in map(bytes.decode, words):
            if word and is_latin(word):
                ids = [token.id for token in tokenize(word.translate(self._spelling))]
                encoded.append(struct.pack(f"<{len(ids)}I", *ids))
            else:
                encoded.append(self._ids(word).tobytes())
        return encoded

    def _letter_spelling(self) -> dict[int, str]:
        """Map each letter to its normalised, pre-tokenized form.

        Return an empty table if preprocessing all the letters as one word gives a different result.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            normalised = normalizer.normalize_str(text) if normalizer else text
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalised)]

        char_map = {
            ord(letter): parts[0]
            for letter in LATIN_LETTERS
            if len(parts := preprocess(letter)) == 1
        }
        probe = "".join(map(chr, char_map))
        return char_map if preprocess(probe) == [probe.translate(char_map)] else {}


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: TextTokenizer, eos_id: int, longest: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result only if it exceeds ``longest`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length``, and ``ids`` as
    little-endian uint32 values. A null or empty text yields only ``eos_id``. Rows with null ids are
    dropped, duplicate ids count once, and extra columns are ignored.
    """
    get_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        packed, offsets = flatten_bytes(get_tokenizer().encode(batch["text"]))
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(packed.view(TOKEN_ID_DTYPE), offsets[1:], eos_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // longest)
        row_idx = lengths_to_segment_ids(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        lengths = np.minimum(n_tokens[row_idx] - piece_idx * longest, longest)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": piece_idx * longest,
            "length": lengths,
            "ids": segments_to_binary(ids, lengths_to_offsets(lengths)),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_sub_batches(
        deduplicate_by_key(docs.select(doc_id(), sanitised_text())),
        tokenize_batch,
        schema,
        portion_bytes=SUB_BATCH_BYTES,
    )


def pack(pieces: DataFrame, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Pack pieces contiguously by ``length``, assigning each a ``sequence_id`` and an ``offset``.

    Existing columns with those two names are replaced; others are preserved. Ties between pieces are
    broken by ``doc_id`` and ``piece``, and ties between sequences by creation order, so task retries
    are deterministic. The job fails if a piece does not fit in an empty sequence.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    group_id = pmod(xxhash64("doc_id", "piece"), pieces.count() // PIECES_PER_GROUP + 1)
    # Before packing, sequence_id holds the start of the id range reserved for the piece's group.
    assigned = pieces.withColumn("sequence_id", shiftleft(group_id, 32))

    def pack_group(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            table,
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")],
        )
        order = order.to_numpy()
        placements = np.empty((2, len(table)), np.int64)
        placements[:, order] = pack_best_fit(table["length"].to_numpy()[order], limits)
        sequence_ids = pc.add(table["sequence_id"], placements[0])
        return (
            table.drop("sequence_id")
            .append_column("sequence_id", sequence_ids)
            .append_column("offset", [placements[1]])
        )

    return assigned.groupBy("sequence_id").applyInArrow(
        pack_group, StructType(list(assigned.schema)).add("offset", "long")
    )


def pack_best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in input order and return each piece's sequence index and offset."""
    capacities = limits.capacities()
    demands = np.stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1
    )
    if not (demands <= capacities).all():
        raise ValueError(
            f"A piece of {lengths.max()} tokens fits no sequence under {limits}"
        )
    weights = np.array(limits.weights) / capacities**2
    free = np.repeat(capacities[:, None], len(lengths), axis=1)
    sequences = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_open = 0
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(free[0, :n_open] >= demand[0])
        residual = free[:, candidates] - demand[:, None]
        costs = (
            weights @ residual**2
            if limits.rule == "norm"
            else (weights * demand) @ free[:, candidates]
        )
        fits = (residual >= 0).all(axis=0)
        best = (
            candidates[np.where(fits, costs, np.inf).argmin()] if fits.any() else n_open
        )
        sequences[piece_idx], offsets[piece_idx], n_open = (
            best,
            limits.tokens - free[0, best],
            max(n_open, best + 1),
        )
        free[:, best] -= demand
    return sequences, offsets


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace, and also before a period or comma that follows an ASCII letter to improve cache hits."""
    data, offsets = flatten_bytes(texts)
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_lower = data[punct_idx - 1] | 0x20
    punct_idx = punct_idx[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    spaced = segments_to_binary(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    )
    return pc.ascii_split_whitespace(spaced.view(pa.string()))
