"""Multi-round Spark job that co-locates equal windows of a corpus, shared by both substring dedup methods.

A window is a fixed number of consecutive units (bytes or words). A ``WindowMethod`` assigns each window
an *anchor* that depends only on its content, so equal windows have equal anchors. Adjacent windows
usually share an anchor, and such a run of windows is called a *piece*. Each round:

1. counts the anchors of all pieces without shuffling text. If an anchor occurs once, its windows are unique;
2. extracts the remaining pieces, bundles identical ones, and partitions them by anchor into bounded-size shards;
3. uses the method to find the exact duplicate windows in each shard.

A skewed anchor with too much text for one task is salted across several shards. Only pieces that contain
the first occurrence of some window in their shard advance to the next round. The anchor spans most of a
window in the second round and all of it afterwards, which separates the windows at the boundary of a common
passage. Hashes only determine partitioning, so a collision adds work but does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillwise.llm.arrays import (
    flatten_bytes,
    find_minimisers,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pair_hashes,
    concat_ranges,
    mark_run_starts,
    segment_sums,
    reduce_sliding_windows,
)
from tillwise.llm.documents import map_sub_batches
from tillwise.operators.joins import salted_join
from tillwise.sources.scratch import materialize, materialize_with_cleanup

# Target text size per shard, and the maximum that a single anchor contributes to a shard.
SHARD_BYTES = 1 << 18
BYTES_PER_SALT = 1 << 21
WINDOWS_PER_STEP = 1 << 16


class UnitSequence(NamedTuple):
    """Texts concatenated into one sequence of units, with the start offset of each text.

    ``byte_span`` converts the starts and ends of unit spans to byte positions in the concatenated texts.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    byte_span: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class WindowMethod(Protocol):
    """Strategy for anchoring and comparing windows of ``length`` units."""

    length: int

    def units(self, texts: pa.Array, exact: bool) -> UnitSequence:
        """Encode equal units as equal symbols. With ``exact``, distinct units get distinct small symbols."""

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices where the anchor position changes, and the hash of each new anchor."""

    def classes(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return small class ids for the windows at the ascending ``starts``. Ids match iff the windows do."""


def with_repeated_spans(
    texts: DataFrame, method: WindowMethod, spare_first: bool
) -> DataFrame:
    """Add a ``repeats`` column of ``(start, end)`` unit spans to ``(doc_id, text)`` rows.

    Ids must be unique and texts binary. The spans may overlap and cover every window that occurs more
    than once. With ``spare_first``, the earliest occurrence by id and position is excluded.
    """
    fragments = texts.withColumn("origin", lit(0))
    span_dfs = []
    while not span_dfs or not fragments.isEmpty():
        candidates = materialize_with_cleanup(
            texts.sparkSession,
            partial(_find_candidate_pieces, fragments, method, len(span_dfs)),
        )
        results = materialize(_compared(fragments, candidates, method, spare_first))
        span_dfs.append(
            results.filter(isnotnull("end")).select("doc_id", "start", "end")
        )
        fragments = results.filter(isnull("end")).select(
            "doc_id", col("start").alias("origin"), "text"
        )
    spans = collect_list(struct("start", "end")).alias("repeats")
    return texts.join(
        reduce(DataFrame.union, span_dfs).groupBy("doc_id").agg(spans), "doc_id", "left"
    )


def build_coverage_mask(repeats: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the units covered by ``repeats``, for texts that start at ``offsets``."""
    spans = repeats.flatten()
    base_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(repeats).fill_null(0).to_numpy()
    )
    starts, ends = (
        np.sort(base_offsets + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), offsets[-1:]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _find_candidate_pieces(
    fragments: DataFrame, method: WindowMethod, round_number: int
) -> DataFrame:
    """Return each fragment's pieces whose anchor occurs more than once, with their partition keys."""
    schema = "doc_id bigint, origin int, start int, offset int, size int, sightings int, anchor bigint"
    pieces = materialize(
        map_sub_batches(
            fragments, partial(_split_fragments, method, round_number), schema
        )
    )
    # Cap the piece size so that an anchor gets far fewer salts than pieces, which guarantees termination.
    num_salts = ceil(
        F.sum(least("size", lit(BYTES_PER_SALT // 4))) / BYTES_PER_SALT
    ).alias("parts")
    anchors = materialize(
        pieces.groupBy("anchor")
        .agg(F.sum("sightings").alias("count"), num_salts)
        .filter("count > 1")
    )
    candidates = salted_join(
        pieces,
        anchors,
        counts=anchors,
        keys=["anchor"],
        spread_by=["doc_id"],
        how="inner",
    )
    key = xxhash64(
        "anchor", pmod(xxhash64("doc_id", "start", lit(round_number)), col("parts"))
    )
    piece = struct(
        "start", "offset", "size", key.alias("key"), (col("parts") > 1).alias("salted")
    )
    return candidates.groupBy("doc_id", "origin").agg(
        collect_list(piece).alias("pieces"), F.sum("size").alias("size")
    )


def _split_fragments(
    method: WindowMethod, round_number: int, fragments: pa.RecordBatch
) -> dict:
    """Split a batch of fragments into pieces. Periodic text repeats the same anchor and stays a single piece."""
    units = method.units(fragments["text"], exact=False)
    step_starts = range(0, len(units.symbols) - method.length + 1, WINDOWS_PER_STEP)
    step_pieces = [
        np.empty((5, 0), np.int64),
        *(
            _extract_step_pieces(start, units, method, round_number)
            for start in step_starts
        ),
    ]
    row_idx, starts, stops, occurrences, anchors = np.concatenate(step_pieces, axis=1)
    byte_starts, byte_ends = units.byte_span(starts, stops + method.length - 1)
    origin = fragments["origin"].to_numpy()[row_idx]
    return {
        "doc_id": fragments["doc_id"].take(row_idx),
        "origin": origin,
        "start": origin + starts - units.offsets[row_idx],
        "offset": byte_starts
        - lengths_to_offsets(pc.binary_length(fragments["text"]).to_numpy())[row_idx],
        "size": byte_ends - byte_starts,
        "sightings": occurrences,
        "anchor": anchors,
    }


def _extract_step_pieces(
    step_start: int, units: UnitSequence, method: WindowMethod, round_number: int
) -> np.ndarray:
    """Return the row index, window start and stop, anchor occurrence count and anchor of each piece in a step."""
    symbols = units.symbols[
        step_start : step_start + WINDOWS_PER_STEP + method.length - 1
    ]
    step_end = step_start + len(symbols) - method.length + 1
    if round_number == 0:
        change_points, hashes = method.anchors(symbols)
    else:
        slack = method.length // 6 if round_number == 1 else 0
        hashes = reduce_sliding_windows(
            splitmix64(symbols), method.length - slack, pair_hashes
        )
        change_points, positions = find_minimisers(hashes >> 32, slack + 1)
        hashes = hashes[positions]
    boundaries = np.concatenate([units.offsets, units.offsets - method.length + 1])
    starts = np.sort(
        np.concatenate(
            [
                step_start + change_points,
                boundaries[(boundaries > step_start) & (boundaries < step_end)],
            ]
        )
    )
    stops = np.append(starts[1:], step_end)
    row_idx = np.searchsorted(units.offsets, starts, "right") - 1
    inside_one_text = (starts < stops) & (
        starts + method.length <= units.offsets[row_idx + 1]
    )
    row_idx = row_idx[inside_one_text]
    starts = starts[inside_one_text]
    stops = stops[inside_one_text]
    anchors = hashes.view(np.int64)[
        np.searchsorted(change_points, starts - step_start, "right") - 1
    ]
    run_starts = np.flatnonzero(mark_run_starts(row_idx, anchors))
    occurrences = np.diff(run_starts, append=len(row_idx))
    return np.stack(
        [
            row_idx[run_starts],
            starts[run_starts],
            stops[run_starts + occurrences - 1],
            occurrences,
            anchors[run_starts],
        ]
    )


def _compared(
    fragments: DataFrame, wanted: DataFrame, method: WindowMethod, spare_first: bool
) -> DataFrame:
    """Return repeated spans as ``(doc_id, start, end)`` and next-round pieces as ``(doc_id, start, text)``."""
    num_shards = (wanted.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1
    bundle_schema = "key bigint, salted boolean, text binary, doc_id array<bigint>, start array<int>"
    bundles = map_sub_batches(
        fragments.join(wanted, ["doc_id", "origin"]),
        partial(_group_pieces_by_shard, num_shards),
        bundle_schema,
    )
    result_schema = "doc_id bigint, start int, end int, text binary"
    return bundles.groupBy("key").applyInArrow(
        lambda shard: _find_duplicate_windows(shard, method, spare_first), result_schema
    )


def _group_pieces_by_shard(shards: int, fragments: pa.RecordBatch) -> dict:
    """Return each distinct piece's text once per shard, with the ids and starts of its occurrences in this batch."""
    pieces = fragments["pieces"].flatten()
    row_idx = fragments["pieces"].value_parent_indices().to_numpy()
    data, offsets = flatten_bytes(fragments["text"])
    data, byte_starts = (
        data.tobytes(),
        offsets[row_idx] + pieces.field("offset").to_numpy(),
    )
    spans = zip(
        byte_starts.tolist(),
        (byte_starts + pieces.field("size").to_numpy()).tolist(),
        strict=True,
    )
    key_columns = {
        "key": pieces.field("key").to_numpy() % shards,
        "salted": pieces.field("salted"),
        "text": pa.array([data[start:end] for start, end in spans], pa.binary()),
    }
    value_columns = {
        "doc_id": fragments["doc_id"].take(row_idx),
        "start": pieces.field("start"),
    }
    grouped = pa.table(key_columns | value_columns).group_by(
        list(key_columns), use_threads=False
    )
    aggregated = grouped.aggregate([(name, "list") for name in value_columns])
    return {
        name: aggregated[
            name if name in key_columns else f"{name}_list"
        ].combine_chunks()
        for name in key_columns | value_columns
    }


def _find_duplicate_windows(
    bundles: pa.Table, method: WindowMethod, spare_first: bool
) -> pa.Table:
    """Return a shard's repeated spans and the salted pieces that need another round.

    Identical pieces are classified once. Rows are sorted in corpus order, so the lowest window index
    in a class is its earliest occurrence.
    """
    occurrences = {name: pc.list_flatten(bundles[name]) for name in ("doc_id", "start")}
    shard = pa.table(occurrences | {"bundle": pc.list_parent_indices(bundles["start"])})
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    encoded = bundles["text"].combine_chunks().dictionary_encode()
    bundle_idx = shard["bundle"].to_numpy()
    units = method.units(encoded.dictionary, exact=True)
    text_idx = encoded.indices.to_numpy()[bundle_idx]
    window_counts = np.diff(units.offsets) - method.length + 1
    classes = method.classes(
        units.symbols, concat_ranges(units.offsets[:-1], window_counts)
    )
    classes = classes[
        concat_ranges(
            lengths_to_offsets(window_counts)[text_idx], window_counts[text_idx]
        )
    ]
    window_counts = window_counts[text_idx]

    first_positions = np.full(classes.max() + 1, len(classes))
    positions = np.arange(len(classes))
    np.minimum.at(first_positions, classes, positions)
    is_first = first_positions[classes] == positions
    is_repeat = ~is_first if spare_first else np.bincount(classes)[classes] > 1

    piece_idx = lengths_to_segment_ids(window_counts)
    offsets = lengths_to_offsets(window_counts)
    run_starts = np.flatnonzero(mark_run_starts(piece_idx, is_repeat))
    run_starts, run_lengths = (
        run_starts[is_repeat[run_starts]],
        np.diff(run_starts, append=len(piece_idx))[is_repeat[run_starts]],
    )
    starts = (
        shard["start"].to_numpy()[piece_idx[run_starts]]
        + run_starts
        - offsets[piece_idx[run_starts]]
    )
    spans = {
        "doc_id": shard["doc_id"].take(piece_idx[run_starts]),
        "start": starts.astype(np.int32),
        "end": (starts + run_lengths + method.length - 1).astype(np.int32),
    }
    needs_next_round = bundles["salted"].to_numpy()[bundle_idx] & (
        segment_sums(is_first, offsets) > 0
    )
    unresolved = (
        shard.drop("bundle")
        .filter(needs_next_round)
        .append_column("text", encoded.dictionary.take(text_idx[needs_next_round]))
    )
    return pa.concat_tables([pa.table(spans), unresolved], promote_options="default")
