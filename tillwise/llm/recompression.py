"""Remove repeated word sequences using recompression (Jeż, 2015).

Each round replaces runs of the same symbol, and then pairs of a "left" and a "right" symbol, with new
symbols. A symbol's name and side are derived from a content hash, so they are consistent across tasks
without a shared dictionary. Identical substrings therefore parse identically except near their boundaries,
and share their interior symbols. Spark groups windows by their highest-priority interior symbol (see
``repeats``), and the windows in each group are verified by exact word comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.llm.arrays import (
    dense_ranks,
    flatten_bytes,
    lengths_to_offsets,
    pair_hashes,
    mark_run_starts,
    segment_sums,
    reduce_sliding_windows,
    hash_spans,
    spans_to_binary,
    find_word_spans,
)
from tillwise.llm.documents import (
    doc_id,
    map_sub_batches,
    deduplicate_by_key,
    text_as_bytes,
)
from tillwise.llm.repeats import UnitSequence, build_coverage_mask, with_repeated_spans


def remove_repeated_words(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``length`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and not normalised. Repeats are detected on the original input,
    including within a document, and all occurrences are removed. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and the ``kept`` words joined by single spaces. Null and empty texts have no words.
    Rows with null ids are dropped, duplicate ids count once, and extra columns are ignored.
    """
    texts = deduplicate_by_key(docs.select(doc_id(), text_as_bytes()))
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept binary"
    cleaned = map_sub_batches(
        with_repeated_spans(texts, Recompression(length), spare_first=False),
        _remove_repeats,
        schema,
    )
    return cleaned.withColumn("kept", col("kept").cast("string"))


class Parse(NamedTuple):
    """A sequence of symbols and the number of words each one spans.

    A symbol depends only on its context, the words in ``[low, high)``. It is *interior* to any window
    that contains this context, and is then produced in every occurrence of that window.
    """

    name: np.ndarray
    words: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Recompression:
    """Anchors each sliding window of words on its longest interior symbol."""

    length: int

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("Repeats must be at least one word long")

    @property
    def rounds(self) -> int:
        """Number of compression rounds, chosen so that a symbol's context covers under half a window.

        Symbols grow by a third each round and need a context of nine times their length.
        """
        return round(math.log((0.4 * self.length + 8) / 9, 4 / 3))

    def units(self, texts: pa.Array, exact: bool) -> UnitSequence:
        """Encode each word as its hash or, if ``exact`` is set, as its index in a dictionary built from ``texts``."""
        data, offsets = flatten_bytes(texts)
        starts, ends, word_offsets = find_word_spans(data, offsets)
        if exact:
            symbols = (
                spans_to_binary(data, starts, ends)
                .dictionary_encode()
                .indices.to_numpy()
            )
        else:
            symbols = hash_spans(data, starts, ends)
        return UnitSequence(
            symbols, word_offsets, lambda first, stop: (starts[first], ends[stop - 1])
        )

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and the anchor hash at each.

        Ties are broken by name, then level and position. The hash also covers the symbol's context.
        """
        positions = np.arange(len(symbols))
        parse = Parse(symbols, np.ones_like(positions), positions, positions + 1)
        levels = [parse]
        for round_number in range(self.rounds):
            parse, runs = compress_runs(parse)
            parse, pairs = compress_pairs(parse, round_number)
            levels += [runs, pairs]
        names, n_words, low, high = map(np.concatenate, zip(*levels, strict=True))

        priority = (
            np.minimum(n_words, 255) << 55
            | (names >> 41).view(np.int64) << 32
            | np.arange(len(names))
        )
        nonterminals = slice(len(symbols), None)
        max_priority = reduce_sliding_windows(
            priority[: len(symbols)], self.length, np.maximum
        )
        _apply_range_max(
            max_priority,
            high[nonterminals] - self.length,
            low[nonterminals] + 1,
            priority[nonterminals],
        )
        run_starts = np.flatnonzero(mark_run_starts(max_priority))
        anchor_idx = max_priority[run_starts] & 0xFFFFFFFF
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols)])
        return run_starts, pair_hashes(
            names[anchor_idx],
            prefix_sums[high[anchor_idx]] - prefix_sums[low[anchor_idx]],
        )

    def classes(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Assign collision-free equivalence class ids to the windows at ``starts`` using prefix doubling."""

        def encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            pairs = first * (second.max() + 1) + second
            return pairs if pairs.max() < 2**31 else dense_ranks(pairs)

        return dense_ranks(
            reduce_sliding_windows(symbols.astype(np.int64), self.length, encode_pairs)[
                starts
            ]
        )


def compress_runs(parse: Parse) -> tuple[Parse, Parse]:
    """Collapse each run of identical symbols into one. Return the updated parse and the new symbols."""
    first, last = _find_group_bounds(mark_run_starts(parse.name))
    merged_idx = np.flatnonzero(last > first)
    names = pair_hashes(
        parse.name[first[merged_idx]], last[merged_idx] - first[merged_idx]
    )
    return _merge_symbols(parse, first, last, first - 1, last + 1, merged_idx, names)


def compress_pairs(parse: Parse, round_number: int) -> tuple[Parse, Parse]:
    """Merge each adjacent left-right symbol pair. Return the updated parse and the new symbols."""
    is_left = (parse.name >> round_number & 1).astype(bool)
    first, last = _find_group_bounds(np.append(True, ~is_left[:-1] | is_left[1:]))
    merged_idx = np.flatnonzero(last > first)
    names = pair_hashes(parse.name[first[merged_idx]], parse.name[last[merged_idx]])
    return _merge_symbols(
        parse,
        first,
        last,
        first - ~is_left[first],
        last + is_left[last],
        merged_idx,
        names,
    )


def _find_group_bounds(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.append(is_group_start, True))
    return boundaries[:-1], boundaries[1:] - 1


def _merge_symbols(
    parse: Parse,
    first: np.ndarray,
    last: np.ndarray,
    context_first: np.ndarray,
    context_last: np.ndarray,
    merged_idx: np.ndarray,
    merged_names: np.ndarray,
) -> tuple[Parse, Parse]:
    """Merge each group into one symbol. A symbol whose context is out of bounds is not interior to any window."""
    names = parse.name[first]
    word_offsets = lengths_to_offsets(parse.words)
    names[merged_idx] = merged_names
    low = np.append(parse.low, -1)[context_first]
    high = np.append(parse.high, word_offsets[-1] + 1)[context_last]
    compressed = Parse(names, word_offsets[last + 1] - word_offsets[first], low, high)
    return compressed, Parse(*(column[merged_idx] for column in compressed))


def _apply_range_max(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower_bounds: np.ndarray
) -> None:
    """Clamp each ``values[start:stop]`` to its lower bound in place, using two power-of-two blocks per range."""
    starts = np.maximum(starts, 0)
    stops = np.minimum(stops, len(values))
    widths = stops - starts
    blocks = np.zeros_like(values)
    for power in reversed(range(int(widths.max(initial=0)).bit_length())):
        size = 1 << power
        range_idx = np.flatnonzero(widths >> power == 1)
        blocks[size:] = np.maximum(blocks[size:], blocks[:-size])
        np.maximum.at(blocks, starts[range_idx], lower_bounds[range_idx])
        np.maximum.at(blocks, stops[range_idx] - size, lower_bounds[range_idx])
    np.maximum(values, blocks, out=values)


def _remove_repeats(rows: pa.RecordBatch) -> dict:
    data, offsets = flatten_bytes(rows["text"])
    starts, ends, word_offsets = find_word_spans(data, offsets)
    keep_mask = ~build_coverage_mask(rows["repeats"], word_offsets)
    n_kept = segment_sums(keep_mask, word_offsets)
    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(n_kept),
        spans_to_binary(data, starts[keep_mask], ends[keep_mask]),
    )
    return {
        "doc_id": rows["doc_id"],
        "n_words": np.diff(word_offsets),
        "n_removed": np.diff(word_offsets) - n_kept,
        "kept": pc.binary_join(kept_words, b" "),
    }
