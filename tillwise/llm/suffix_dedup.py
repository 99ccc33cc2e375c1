"""Remove repeated byte strings using a sharded difference-cover suffix array.

Only suffixes with a long common prefix need to be co-located, and a global sort of the corpus would
shuffle dozens of bytes per byte of text. Instead, Spark partitions the suffixes into shards by the
minimiser of that prefix (see ``repeats``). Each shard sorts its sampled triples, recurses on their
ranks, merges in the remaining suffixes, and compares the prefixes of adjacent suffixes byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.arrays import (
    segments_to_binary,
    sliding_uint64_view,
    flatten_bytes,
    find_minimisers,
    lengths_to_offsets,
    mark_run_starts,
    reduce_sliding_windows,
    hash_spans,
)
from tillwise.llm.difference_cover import build_suffix_array
from tillwise.llm.documents import (
    doc_id,
    map_sub_batches,
    deduplicate_by_key,
    text_as_bytes,
)
from tillwise.llm.repeats import UnitSequence, build_coverage_mask, with_repeated_spans


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means a smaller id, or a smaller position in the same document. Occurrences may overlap,
    never cross documents, and are matched against the original input. Returns one row per document with
    ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``(start, end)``, and the ``kept`` bytes,
    which may be invalid UTF-8 if a span splits a character. Null, empty and shorter texts have nothing
    removed. Rows with a null id are dropped, rows are deduplicated by id, and extra columns are ignored.
    """
    texts = deduplicate_by_key(docs.select(doc_id(), text_as_bytes()))
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_sub_batches(
        with_repeated_spans(texts, SuffixSorting(length), spare_first=True),
        _without_repeats,
        schema,
    )


@dataclass(frozen=True)
class SuffixSorting:
    """A ``WindowMethod`` that anchors byte windows by minimiser and compares them using a suffix array."""

    length: int

    def __post_init__(self):
        if self.length < 8:
            raise ValueError("Repeats must be at least 8 bytes long")

    def units(self, texts: pa.Array, exact: bool) -> UnitSequence:
        """Use the raw bytes as symbols."""
        return UnitSequence(*flatten_bytes(texts), lambda first, stop: (first, stop))

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchor each window on its leftmost minimum-hash n-gram, where n is about a third of the window length."""
        ngram_size = 1 << (self.length // 3).bit_length() - 1
        hashes = reduce_sliding_windows(
            symbols.astype(np.uint32), ngram_size, _gram_hashes
        ) * np.uint32(0x85EBCA6B)
        change_points, starts = find_minimisers(hashes, self.length - ngram_size + 1)
        return change_points, hash_spans(symbols, starts, starts + ngram_size)

    def classes(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Assign the same class id to equal windows.

        Suffixes that share a prefix are adjacent in the suffix array, regardless of the text after it.
        """
        window_idx = np.full(len(symbols), -1)
        window_idx[starts] = np.arange(len(starts))
        suffixes = build_suffix_array(symbols.astype(np.int64) + 1)
        suffixes = np.compress(window_idx[suffixes] >= 0, suffixes)
        blocks = sliding_uint64_view(symbols).copy()
        block_offsets = [*range(0, self.length - 8, 8), self.length - 8]
        classes = np.empty(len(starts), np.int64)
        classes[window_idx[suffixes]] = np.cumsum(
            mark_run_starts(*(blocks[suffixes + offset] for offset in block_offsets))
        )
        return classes


def _gram_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint32(0x9E3779B1) + second
    return mixed ^ mixed >> 15


def _without_repeats(rows: pa.RecordBatch) -> dict:
    data, offsets = flatten_bytes(rows["text"])
    is_covered = build_coverage_mask(rows["repeats"], offsets)
    is_boundary = np.append(mark_run_starts(is_covered), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_removed = is_covered[boundaries[:-1]]
    starts = boundaries[:-1][is_removed]
    ends = boundaries[1:][is_removed]
    span_offsets = np.searchsorted(starts, offsets)
    base_offsets = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": segments_to_binary(
            data[~is_covered], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
