"""Executor-side kernels for scoring *variants*: a customer's feature vector with one feature changed.

Up to 64 variants of a customer form a *group*, stored as a bitmask. A group traverses a tree together and
diverges only at splits that route its variants differently. A split *condition* is a feature and a threshold,
encoded as a complex number because NumPy sorts and searches those lexicographically.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tillwise.operators.tree_kernels import LEAF, mean_estimates

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VARIANTS_PER_GROUP = 64
GROUPS_PER_TRAVERSAL = 256
TREES_PER_BATCH = 16
# Sums this close to the decision threshold are sensitive to summation order, so they are recomputed tree by tree.
DECISION_TOLERANCE = 1e-6

Trees = Sequence[tuple[np.ndarray, np.ndarray]]


class TreeBatch(NamedTuple):
    """Several trees in flat arrays: their root offsets, and each node's condition index, left child and value."""

    roots: np.ndarray
    tests: np.ndarray
    lefts: np.ndarray
    values: np.ndarray


def changed_verdicts(
    batches: Iterable[tuple[pa.Array, pa.Array, pa.Array]], trees: Trees
) -> Iterator[pa.Array]:
    """Classify batches of (prepared inputs, feature index, new value): 1 where the mean probability exceeds 0.5."""
    conditions, tree_batches = _build_tree_batches(trees)
    for inputs, feature_index, new_value in batches:
        features, values = _build_variants(inputs, feature_index, new_value)
        distinct, inverse, group_ids, bit_positions = _group_variants(features, values)
        features = features[distinct]
        values = values[distinct]
        sums = np.empty(len(distinct))
        for start in range(0, group_ids[-1] + 1, GROUPS_PER_TRAVERSAL):
            chunk = slice(
                *np.searchsorted(group_ids, [start, start + GROUPS_PER_TRAVERSAL])
            )
            variant_indices = group_ids[chunk] - start, bit_positions[chunk]
            sums[chunk] = _sum_leaf_values(
                tree_batches,
                _build_split_masks(
                    conditions, features[chunk], values[chunk], *variant_indices
                ),
                variant_indices,
            )
        predictions = sums > len(trees) / 2
        borderline = np.flatnonzero(np.abs(sums - len(trees) / 2) < DECISION_TOLERANCE)
        if len(borderline):
            predictions[borderline] = (
                mean_estimates(
                    _to_dense_features(
                        conditions, features[borderline], values[borderline]
                    ),
                    trees,
                    False,
                )
                > 0.5
            )
        yield pa.array(predictions[inverse].astype(np.int32))


def _build_tree_batches(trees: Trees) -> tuple[np.ndarray, list[TreeBatch]]:
    """Return the forest's sorted distinct split conditions, and tree batches that reference them by index."""
    conditions = np.empty(0, complex)
    tree_batches = []
    for features, values in trees:
        tree_conditions = _encode_split_conditions(features, values)[features != LEAF]
        is_known = (
            np.append(conditions, np.nan)[np.searchsorted(conditions, tree_conditions)]
            == tree_conditions
        )
        conditions = np.union1d(conditions, tree_conditions[~is_known])
    for start in range(0, len(trees), TREES_PER_BATCH):
        batch = trees[start : start + TREES_PER_BATCH]
        features, values = map(np.concatenate, zip(*batch, strict=True))
        sizes = np.array([len(tree_features) for tree_features, _ in batch])
        is_split = features != LEAF
        left_children = (
            2 * np.cumsum(is_split) - 1 + np.repeat(np.arange(len(batch)), sizes)
        )
        features[is_split] = np.searchsorted(
            conditions, _encode_split_conditions(features[is_split], values[is_split])
        )
        tree_batches.append(
            TreeBatch(
                np.cumsum(sizes) - sizes,
                features,
                left_children.astype(np.int32),
                values,
            )
        )
    return conditions, tree_batches


def _encode_split_conditions(
    features: np.ndarray, thresholds: np.ndarray | float
) -> np.ndarray:
    """Encode (feature, threshold) pairs as complex numbers. NaN becomes infinity, as no value exceeds either."""
    conditions = features.astype(complex)
    conditions.imag = np.fmin(thresholds, np.inf)
    return conditions


def _build_variants(
    inputs: pa.Array, feature_index: pa.Array, new_value: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's feature indices and values: numeric features, the active indicator (or -1), then the change."""
    numeric_values = (
        inputs.field("numbers")
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(inputs), -1)
    )
    numeric_indices = np.broadcast_to(
        np.arange(numeric_values.shape[1]), numeric_values.shape
    )
    features = np.column_stack(
        [numeric_indices, inputs.field("position").fill_null(-1), feature_index]
    )
    values = np.column_stack(
        [numeric_values, inputs.field("value").fill_null(0.0), new_value]
    )
    # NaN never exceeds a threshold, so treat it as negative infinity.
    return features, np.fmax(values, -np.inf)


def _group_variants(features: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deduplicate and group variants. Return distinct row indices, inverse indices, group IDs and bit positions."""

    def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
        rows = np.column_stack(columns)
        return np.append(True, (rows[1:] != rows[:-1]).any(axis=1))

    customer = np.cumsum(differs_from_previous(features[:, :-1], values[:, :-1]))
    order = np.lexsort((values[:, -1], features[:, -1], customer))
    is_distinct = differs_from_previous(
        customer, features[order, -1], values[order, -1]
    )
    inverse = np.empty_like(order)
    variant_customers = customer[is_distinct]
    inverse[order] = np.cumsum(is_distinct) - 1
    bit_positions = (
        np.arange(len(variant_customers))
        - np.searchsorted(variant_customers, variant_customers)
    ) % VARIANTS_PER_GROUP
    return order[is_distinct], inverse, np.cumsum(bit_positions == 0) - 1, bit_positions


def _build_split_masks(
    conditions: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    group_ids: np.ndarray,
    bit_positions: np.ndarray,
) -> np.ndarray:
    """Return a bitmask of the variants routed right, for each group and split condition.

    Each value satisfies a contiguous range of conditions, so both ends are toggled and a prefix XOR fills the range.
    """
    is_effective = features != features[:, -1:]
    is_effective[:, -1] = True
    row = np.nonzero(is_effective)[0]
    toggles = np.zeros((group_ids[-1] + 1, len(conditions) + 1), np.uint64)
    for bound in (-np.inf, values[is_effective]):
        indices = group_ids[row], np.searchsorted(
            conditions, _encode_split_conditions(features[is_effective], bound)
        )
        np.bitwise_xor.at(
            toggles, indices, np.uint64(1) << bit_positions[row].astype(np.uint64)
        )
    return np.bitwise_xor.accumulate(toggles, axis=1)


def _sum_leaf_values(
    tree_batches: Sequence[TreeBatch],
    split_masks: np.ndarray,
    variant_indices: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Sum each variant's leaf values, stopping early once its predicted class is certain."""
    remaining_trees = sum(len(batch.roots) for batch in tree_batches)
    decision_threshold = remaining_trees / 2
    sums = np.zeros((len(split_masks), VARIANTS_PER_GROUP))
    is_undecided = np.zeros((len(split_masks), VARIANTS_PER_GROUP), bool)
    is_undecided[variant_indices] = True
    # Accumulate leaf values per byte of the variant mask, so only the totals need expanding to individual bits.
    byte_sums = np.zeros((VARIANTS_PER_GROUP // 8, len(split_masks) * 256))
    bit_lookup = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    for batch in tree_batches:
        group_ids, masks, leaf_values = _traverse_to_leaves(
            batch, split_masks, np.packbits(is_undecided, bitorder="little").view("<u8")
        )
        offsets = group_ids * 256
        for totals, byte in zip(
            byte_sums, masks.astype("<u8").view(np.uint8).reshape(-1, 8).T, strict=True
        ):
            np.add.at(totals, offsets + byte, leaf_values)
        remaining_trees -= len(batch.roots)
        if remaining_trees < decision_threshold:
            sums = np.hstack(byte_sums.reshape(-1, len(split_masks), 256) @ bit_lookup)
            is_undecided &= (sums <= decision_threshold + 1) & (
                sums + remaining_trees >= decision_threshold - 1
            )
            if not is_undecided.any():
                break
    return sums[variant_indices]


def _traverse_to_leaves(
    batch: TreeBatch, split_masks: np.ndarray, active_masks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the group ID, variant mask and value of every leaf reached by the variants in ``active_masks``."""
    active_groups = np.flatnonzero(active_masks)
    leaves = []
    group_ids = np.tile(active_groups, len(batch.roots))
    node = np.repeat(batch.roots, len(active_groups))
    masks = active_masks[group_ids]
    while len(node):
        condition_ids = batch.tests.take(node)
        finished = np.flatnonzero(condition_ids == LEAF)
        leaves.append(
            (
                group_ids.take(finished),
                masks.take(finished),
                batch.values.take(node.take(finished)),
            )
        )
        masks[finished] = 0
        right_masks = masks & split_masks.take(
            group_ids * split_masks.shape[1] + condition_ids
        )
        masks ^= right_masks
        left_indices = np.flatnonzero(masks != 0)
        right_indices = np.flatnonzero(right_masks != 0)
        indices = np.concatenate([left_indices, right_indices])
        masks = np.concatenate(
            [masks.take(left_indices), right_masks.take(right_indices)]
        )
        group_ids = group_ids.take(indices)
        node = batch.lefts.take(node.take(indices)).astype(np.intp)
        node[len(left_indices) :] += 1
    return tuple(map(np.concatenate, zip(*leaves, strict=True)))


def _to_dense_features(
    conditions: np.ndarray, features: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Convert variants to dense feature vectors, with a trailing padding slot for the missing-indicator index -1."""
    rows = np.zeros(
        (len(features), int(conditions.real.max(initial=features.max())) + 2)
    )
    for feature, value in zip(features.T, values.T, strict=True):
        rows[np.arange(len(rows)), feature] = value
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1])
