"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

The low-rank pairwise weights capture feature interactions. For example, a low ratio of distinct words
is normal in a long text but suggests poor quality in a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    nanvl,
    pmod,
    xxhash64,
)

from tillwise.llm import factorisation_machine
from tillwise.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pair_hashes,
    concat_ranges,
    mark_run_starts,
    reduce_sliding_windows,
    hash_spans,
    find_word_spans,
)
from tillwise.llm.documents import (
    doc_id,
    map_sub_batches,
    deduplicate_by_key,
    broadcast_model,
    split_batch,
    text_as_bytes,
)
from tillwise.llm.factorisation_machine import (
    SparseRows,
    Training,
    predict_probabilities,
)
from tillwise.operators.joins import lookup
from tillwise.sources.scratch import materialize, scope

WORD_BITS = 15
N_KNOTS = 9
# Uppercase letters, digits, sentence punctuation, newlines, non-ASCII bytes, and other ASCII symbols.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?",
    b"\n",
    bytes(range(0x80, 0x100)),
    b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~",
)
N_STATISTICS = len(BYTE_CLASSES) + 7

_CLASS_OF_BYTE = np.array(
    [
        next((n for n, members in enumerate(BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights and the metadata columns required for scoring."""

    weights: np.ndarray
    metadata: tuple[str, ...]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    max_labelled: int = 50_000,
    training_config: Training = Training(),
) -> QualityModel:
    """Train a classifier on ``docs`` using ``labels``, a table of ``doc_id`` and ``label`` (0 or 1).

    ``metadata_cols`` names numeric columns of ``docs`` to use as extra features. Training uses at most
    ``max_labelled`` documents, sampled by a hash of the id. Null labels and ids are ignored, and
    conflicting labels resolve to the maximum. With no labels, the model scores every document 0.5.
    """
    inputs = deduplicate_by_key(
        docs.select(doc_id(), text_as_bytes(), _build_metadata_features(metadata_cols))
    )
    valid_labels = labels.select(doc_id(), col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    matched_labels = materialize(
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(inputs, "doc_id", "left_semi")
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    sampled_labels = (
        matched_labels.filter(sample_key * matched_labels.count() < 2 * max_labelled)
        .orderBy(sample_key, "doc_id")
        .limit(max_labelled)
    )

    def build_examples(rows: pa.RecordBatch) -> dict:
        sparse = text_features(rows)
        return {
            "key": rows["doc_id"],
            "label": rows["label"],
            "features": pa.ListArray.from_arrays(sparse.offsets, sparse.features),
            "values": pa.ListArray.from_arrays(sparse.offsets, sparse.values),
        }

    with scope(docs.sparkSession):
        labelled = lookup(inputs, sampled_labels, ["doc_id"], ["text"], "inner")
        examples = map_sub_batches(
            labelled,
            build_examples,
            "key bigint, label int, features array<int>, values array<float>",
        )
        n_features = (
            (1 << WORD_BITS) + 1 + (N_STATISTICS + len(metadata_cols)) * (N_KNOTS + 1)
        )
        return QualityModel(
            factorisation_machine.fit(examples, n_features, training_config),
            tuple(metadata_cols),
        )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each full text, in one pass without a shuffle.

    Emits one row per input row, including null or duplicate ids. Null text is treated as empty and null
    metadata as 0. Identical inputs get identical scores, and extra columns are ignored.
    """
    return docs.select(doc_id(), score_column(docs.sparkSession, model).alias("score"))


def score_column(spark: SparkSession, model: QualityModel) -> Column:
    """Return the score as a column expression, so documents can be filtered as they are read."""
    get_weights = broadcast_model(spark, model.weights)

    @arrow_udf("double")
    def quality_score(text: pa.Array, metadata: pa.Array) -> pa.Array:
        feature_batches = map(
            text_features,
            split_batch(pa.record_batch({"text": text, "metadata": metadata})),
        )
        return pa.array(
            np.concatenate(
                [
                    predict_probabilities(get_weights(), batch)
                    for batch in feature_batches
                ]
            )
        )

    return quality_score(text_as_bytes(), _build_metadata_features(model.metadata))


def text_features(rows: pa.RecordBatch) -> SparseRows:
    """Extract L2-normalised hashed word features, a bias term and statistics from ``text`` and ``metadata``."""
    data, offsets = flatten_bytes(rows["text"])
    starts, ends, word_offsets = find_word_spans(data, offsets)
    word_hashes = hash_spans(data, starts, ends)
    n_words = np.diff(word_offsets)
    word_rows = lengths_to_segment_ids(n_words)
    bucket_rows, buckets, term_counts = _count_hashed_features(
        word_rows, word_hashes, WORD_BITS
    )

    def average_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(rows)) / np.maximum(n_words, 1)

    within_doc = word_rows[2:] == word_rows[:-2]
    trigram_rows, _, trigram_counts = _count_hashed_features(
        word_rows[2:][within_doc],
        reduce_sliding_windows(word_hashes, 3, pair_hashes)[within_doc],
        32,
    )
    stats = [
        *_compute_byte_class_ratios(data, offsets).T ** 0.5,
        np.log2(1 + n_words) / 16,
        average_per_word(word_rows, ends - starts) / 16,
        average_per_word(word_rows, ends - starts <= 3),
        average_per_word(bucket_rows),
        (
            average_per_word(bucket_rows, term_counts.astype(float) ** 2)
            / np.maximum(n_words, 1)
        )
        ** 0.5,
        average_per_word(word_rows, ~mark_run_starts(word_rows, word_hashes)),
        average_per_word(trigram_rows, trigram_counts - 1),
        *np.log2(
            1 + np.abs(rows["metadata"].flatten().to_numpy().reshape(len(rows), -1).T)
        )
        / 32,
    ]
    spline_features, spline_values = _expand_spline_basis(
        np.clip(np.stack(stats, axis=1), 0, 1)
    )

    n_buckets = np.bincount(bucket_rows, minlength=len(rows))
    width = spline_features.shape[1]
    row_offsets = lengths_to_offsets(n_buckets + width)
    features = np.empty(row_offsets[-1], np.int32)
    values = np.empty(row_offsets[-1], np.float32)
    spline_idx = row_offsets[:-1, None] + np.arange(width)
    hashed_idx = concat_ranges(row_offsets[:-1] + width, n_buckets)
    features[spline_idx], values[spline_idx] = (
        spline_features + (1 << WORD_BITS),
        spline_values,
    )
    features[hashed_idx], values[hashed_idx] = buckets, np.sqrt(
        term_counts / n_words[bucket_rows]
    )
    return SparseRows(features, values, row_offsets)


def _build_metadata_features(metadata_cols: Sequence[str]) -> Column:
    numeric_cols = [
        coalesce(nanvl(col(name).cast("double"), lit(0.0)), lit(0.0))
        for name in metadata_cols
    ]
    return array(*numeric_cols).cast("array<double>").alias("metadata")


def _count_hashed_features(
    rows: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by row and hash bucket (the leading ``bits`` bits), returning each group's row, bucket and count."""
    keys = np.sort(rows << bits | (hashes >> 64 - bits).view(np.int64))
    run_starts = np.flatnonzero(mark_run_starts(keys))
    return (
        keys[run_starts] >> bits,
        keys[run_starts] & (1 << bits) - 1,
        np.diff(run_starts, append=len(keys)),
    )


def _compute_byte_class_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    n_classes = len(BYTE_CLASSES) + 1
    bins = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bins += _CLASS_OF_BYTE.take(data)
    return (
        np.bincount(bins, minlength=len(sizes) * n_classes).reshape(-1, n_classes)[
            :, 1:
        ]
        / np.maximum(sizes, 1)[:, None]
    )


def _expand_spline_basis(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bias term plus, per statistic, a linear term and interpolation weights for its two nearest knots.

    This piecewise-linear basis lets the model learn non-linear effects.
    """
    base_idx = np.broadcast_to(
        1 + np.arange(stats.shape[1]) * (N_KNOTS + 1), stats.shape
    )
    knot = np.minimum(stats * (N_KNOTS - 1), N_KNOTS - 2).astype(np.int64)
    fraction = stats * (N_KNOTS - 1) - knot
    bias = np.ones((len(stats), 1), np.int64)
    features = np.hstack([0 * bias, base_idx, base_idx + 1 + knot, base_idx + 2 + knot])
    return features, np.hstack([bias, 2 * stats, 1 - fraction, fraction])
