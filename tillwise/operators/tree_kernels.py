"""Executor-side kernels for ``forest``, run on row blocks or subtrees that Spark has already sized to fit a task.

The root of a tree is node 1, and the children of node n are 2n and 2n + 1. Samples are encoded in a ``codes`` matrix
with one row per numeric feature and a final row for the active one-hot indicator. Each code is ``2 * bin + label``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``value`` is the threshold of a split, the class 1 probability of a leaf, or the bootstrap count of an open node.
LEAF, OPEN = -1, -2
NODE_COLUMNS = ("tree", "node", "feature", "cut", "value", "gain")
COUNTS_PER_STEP = 1 << 21
LEVELS_PER_TRAVERSAL = 4
# Nodes with at least this many rows are processed individually, avoiding the index arrays used to batch small nodes.
ROWS_ALONE = 1024

_POISSON_THRESHOLDS = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(9)])

# The feature and threshold bin of each split found so far, keyed by tree and node.
TreeSplits = Mapping[int, Mapping[int, tuple[int, int]]]


class TrainingConfig(NamedTuple):
    """Training settings shared by all tasks. ``edges`` holds the upper bin edges of each numeric feature."""

    edges: np.ndarray
    width: int
    class_weights: tuple[float, float]
    depth: int
    seed: int

    @property
    def marks(self) -> int:
        """The number of one-hot indicators, plus one for rows with no active indicator."""
        return self.width - len(self.edges) + 1

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold every code."""
        return np.min_scalar_type(2 * max(self.edges.shape[1], self.marks) - 1)


def spaced_values(block: pa.Table, count: int) -> pa.Table:
    """Return up to ``count`` evenly spaced quantiles of each numeric feature in the block."""
    sorted_values = np.sort(_to_matrix(block["numbers"]).T)
    quantiles = sorted_values[
        :, np.linspace(0, len(block) - 1, min(count, len(block))).round().astype(int)
    ]
    return pa.table(
        {"picked": pa.array([quantiles.tolist()], pa.list_(pa.list_(pa.float64())))}
    )


def coded_block(
    batches: Iterable[pa.RecordBatch], recipe: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Bin and encode the task's batches, and serialise them into a single row."""
    batches = list(batches)
    if not batches:
        return
    block = pa.concat_batches(batches)
    bins = [
        np.searchsorted(edges, values)
        for edges, values in zip(
            recipe.edges, _to_matrix(block["numbers"]).T, strict=True
        )
    ]
    codes = (
        2 * np.array([*bins, block["mark"].to_numpy()]) + block["label"].to_numpy()
    ).astype(recipe.code_type)
    yield pa.record_batch(
        {"codes": [codes.tobytes()], "lots": [block["lot"].to_numpy().tobytes()]}
    )


def block_counts(
    blocks: Iterable[pa.RecordBatch],
    recipe: TrainingConfig,
    crowns: TreeSplits,
    wanted: Mapping[int, Sequence[int]],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's partial class histograms for the ``wanted`` nodes of each tree."""
    for tree, codes, draws, node_rows in _route_rows_to_nodes(
        blocks, recipe, crowns, wanted
    ):
        candidates = _sample_candidate_features(recipe, tree, np.array(wanted[tree]))
        sizes = np.array(list(map(len, node_rows)))
        numeric_hist, indicator_hist = _build_class_histograms(
            recipe, candidates, codes, draws, np.concatenate(node_rows), sizes
        )
        yield pa.record_batch(
            {
                "tree": [tree],
                "binned": [numeric_hist.tobytes()],
                "marked": [indicator_hist.tobytes()],
            }
        )


def split_nodes(
    counts: pa.Table, recipe: TrainingConfig, wanted: Mapping[int, Sequence[int]]
) -> pa.Table:
    """Merge one tree's histograms from ``block_counts``, and return the ``wanted`` nodes and their children."""
    tree = counts["tree"][0].as_py()
    nodes = np.array(wanted[tree])
    numeric_hist, indicator_hist = (
        sum(np.frombuffer(part.as_py()) for part in counts[name])
        for name in ("binned", "marked")
    )
    return _node_table(
        tree,
        _find_best_splits(
            recipe,
            nodes,
            _sample_candidate_features(recipe, tree, nodes),
            numeric_hist,
            indicator_hist,
        ),
    )


def branch_rows(
    blocks: Iterable[pa.RecordBatch],
    recipe: TrainingConfig,
    crowns: TreeSplits,
    bundles: Mapping[int, Mapping[int, int]],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each block that reach each open node, keyed by the node's group (``bundle``)."""
    for tree, codes, draws, node_rows in _route_rows_to_nodes(
        blocks, recipe, crowns, bundles
    ):
        records = [
            (
                tree,
                group_id,
                node,
                codes.take(rows, axis=1).tobytes(),
                draws.take(rows).tobytes(),
            )
            for (node, group_id), rows in zip(
                bundles[tree].items(), node_rows, strict=True
            )
            if len(rows)
        ]
        if records:
            columns = list(map(list, zip(*records, strict=True)))
            yield pa.record_batch(
                columns, names=["tree", "bundle", "node", "codes", "draws"]
            )


def grown_branches(parcels: pa.Table, recipe: TrainingConfig) -> pa.Table:
    """Grow the subtrees rooted at one group of open nodes and return all their nodes. Rows stay in node order."""
    parcels, tree, num_numeric = (
        parcels.sort_by("node"),
        parcels["tree"][0].as_py(),
        len(recipe.edges),
    )
    parts = [
        np.frombuffer(part.as_py(), recipe.code_type).reshape(num_numeric + 1, -1)
        for part in parcels["codes"]
    ]
    codes = np.ascontiguousarray(np.hstack(parts))
    draws = np.frombuffer(b"".join(parcels["draws"].to_pylist()), np.uint8)
    roots, root_offsets = np.unique(parcels["node"].to_numpy(), return_index=True)
    stack = [
        (
            roots,
            np.arange(len(draws)),
            np.add.reduceat([part.shape[1] for part in parts], root_offsets),
        )
    ]
    results = []
    while stack:
        nodes, rows, sizes = stack.pop()
        if len(nodes) > max(
            1, COUNTS_PER_STEP // (2 * (recipe.edges.size + recipe.marks))
        ):
            node_mid = len(nodes) // 2
            row_mid = sizes[:node_mid].sum()
            stack += [
                (nodes[:node_mid], rows[:row_mid], sizes[:node_mid]),
                (nodes[node_mid:], rows[row_mid:], sizes[node_mid:]),
            ]
            continue
        candidates = _sample_candidate_features(recipe, tree, nodes)
        histograms = _build_class_histograms(
            recipe, candidates, codes, draws, rows, sizes
        )
        parents, children = _find_best_splits(recipe, nodes, candidates, *histograms)
        is_split, is_open = parents["feature"] >= 0, children["feature"] == OPEN
        results += [
            parents,
            {name: column[~is_open] for name, column in children.items()},
        ]
        if is_open.any():
            code_row, low, high = _right_child_range(
                recipe, parents["feature"] * is_split, parents["cut"]
            )
            code = codes.take(rows + np.repeat(code_row * len(draws), sizes))
            goes_right = (code >= np.repeat(low, sizes)) & (
                code <= np.repeat(high, sizes)
            )
            child_is_open = np.zeros((2, len(nodes)), bool)
            child_is_open[:, is_split] = is_open.reshape(2, -1)
            side_indices = [
                np.flatnonzero(
                    (goes_right == is_right)
                    & np.repeat(child_is_open[+is_right], sizes)
                )
                for is_right in (False, True)
            ]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            child_sizes = np.diff(
                [np.searchsorted(indices, bounds) for indices in side_indices]
            )
            stack.append(
                (
                    children["node"][is_open],
                    rows.take(np.concatenate(side_indices)),
                    child_sizes[child_is_open],
                )
            )
    return _node_table(tree, results)


def whole_tree(nodes: pa.Table, width: int) -> pa.Table:
    """Pack a tree into one row in level order, so that the children of its k-th split are at 2k - 1 and 2k."""
    nodes = nodes.sort_by("node")
    features = nodes["feature"].to_numpy().astype(np.int32)
    values = nodes["value"].to_numpy()
    gains = np.bincount(features - LEAF, nodes["gain"].to_numpy(), width + 1)[1:]
    return pa.table(
        {
            "tree": nodes["tree"][:1],
            "features": [features],
            "values": [values],
            "gains": [gains],
        }
    )


def mean_estimates(
    inputs: pa.Array,
    trees: Sequence[tuple[np.ndarray, np.ndarray]],
    until_decided: bool,
) -> np.ndarray:
    """Average the trees' class 1 probabilities. With ``until_decided``, a row stops early once its class is certain."""
    if not trees or not len(inputs):
        return np.full(len(inputs), 0.5)
    columns = np.ascontiguousarray(_to_matrix(inputs).T)
    sums = np.zeros(len(inputs))
    rows = np.arange(len(inputs))
    decision_threshold = len(trees) / 2
    for num_evaluated, (features, values) in enumerate(trees, 1):
        is_split = features >= 0
        # Leaves point to themselves, so finished rows only need to be filtered out every few levels.
        left_child = np.where(
            is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(features))
        )
        offsets = np.maximum(features, 0).astype(np.intp) * len(sums)
        threshold = np.where(is_split, values, np.inf)
        active_rows = rows
        node = np.zeros(len(rows), np.intp)
        while len(active_rows):
            for _ in range(LEVELS_PER_TRAVERSAL):
                feature_values = columns.take(
                    offsets.take(node, mode="wrap") + active_rows, mode="wrap"
                )
                node = left_child.take(node, mode="wrap") + (
                    feature_values > threshold.take(node, mode="wrap")
                )
            is_active = is_split.take(node)
            finished = np.flatnonzero(~is_active)
            remaining = np.flatnonzero(is_active)
            sums[active_rows.take(finished)] += values.take(node.take(finished))
            active_rows = active_rows.take(remaining)
            node = node.take(remaining)
        if until_decided and num_evaluated > decision_threshold:
            rows = rows[
                (sums[rows] <= decision_threshold + 1)
                & (sums[rows] + len(trees) - num_evaluated >= decision_threshold - 1)
            ]
            if not len(rows):
                break
    return sums / len(trees)


def _route_rows_to_nodes(
    blocks: Iterable[pa.RecordBatch],
    recipe: TrainingConfig,
    crowns: TreeSplits,
    wanted: Mapping[int, Iterable[int]],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each block and tree, yield the tree ID, codes, bootstrap counts and sampled rows at each ``wanted`` node."""
    poisson_lookup = np.searchsorted(
        _POISSON_THRESHOLDS, np.arange(2**16) + 0.5
    ).astype(np.uint8)
    splits = {}
    for tree, nodes in wanted.items():
        ancestors = sorted(
            {node >> shift for node in nodes for shift in range(1, node.bit_length())}
        )
        splits[tree] = [
            (node, *_right_child_range(recipe, *crowns[tree][node]))
            for node in ancestors
        ]
    for batch in blocks:
        for packed_codes, packed_keys in zip(
            batch["codes"], batch["lots"], strict=True
        ):
            row_hashes = _splitmix64_finalize(
                np.frombuffer(packed_keys.as_py(), np.uint64).copy()
            )
            codes = np.frombuffer(packed_codes.as_py(), recipe.code_type).reshape(
                -1, len(row_hashes)
            )
            bits = np.empty_like(row_hashes)
            scratch = np.empty_like(row_hashes)
            for tree, nodes in wanted.items():
                bits = _splitmix64_finalize(
                    np.add(row_hashes, _tree_seed(recipe, tree), out=bits), scratch
                )
                bits >>= np.uint64(48)
                draws = poisson_lookup.take(bits.view(np.int64), mode="wrap")
                node_masks = {1: draws > 0}
                for node, code_row, low, high in splits[tree]:
                    node_masks[2 * node + 1] = (
                        node_masks[node]
                        & (codes[code_row] >= low)
                        & (codes[code_row] <= high)
                    )
                    node_masks[2 * node] = (
                        node_masks.pop(node) ^ node_masks[2 * node + 1]
                    )
                yield tree, codes, draws, [
                    np.flatnonzero(node_masks[node]) for node in nodes
                ]


def _right_child_range(
    recipe: TrainingConfig, feature: np.ndarray | int, cut: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the row of ``codes`` that a split reads, and the inclusive code range routed to its right child."""
    num_numeric, num_bins = recipe.edges.shape
    low = np.where(feature < num_numeric, cut + 1, feature - num_numeric + 1)
    high = np.where(feature < num_numeric, num_bins - 1, low)
    return (
        np.minimum(feature, num_numeric),
        (2 * low).astype(recipe.code_type),
        (2 * high + 1).astype(recipe.code_type),
    )


def _sample_candidate_features(
    recipe: TrainingConfig, tree: int, nodes: np.ndarray
) -> np.ndarray:
    """Sample ``ceil(sqrt(width))`` candidate split features for each node, without replacement."""
    seeds = _splitmix64_finalize(nodes.astype(np.uint64) + _tree_seed(recipe, tree))
    sampling_keys = _splitmix64_finalize(
        seeds[:, None] + np.arange(recipe.width, dtype=np.uint64)
    )
    return np.argsort(sampling_keys)[:, : math.ceil(math.sqrt(recipe.width))]


def _build_class_histograms(
    recipe: TrainingConfig,
    candidates: np.ndarray,
    codes: np.ndarray,
    draws: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's bootstrap-weighted class counts per candidate numeric feature and bin, and per indicator."""
    (num_numeric, num_bins), ends = recipe.edges.shape, np.cumsum(sizes)
    weights = draws.take(rows, mode="wrap").astype(float)

    def count_codes(
        nodes: np.ndarray, code_rows: np.ndarray, num_codes: int
    ) -> np.ndarray:
        is_large = sizes[nodes] >= ROWS_ALONE
        counts = np.zeros((len(nodes), num_codes))
        if not is_large.all():
            lengths = sizes[nodes] * ~is_large
            indices, code = _gather_segments(
                codes, rows, ends[nodes], lengths, code_rows
            )
            np.add.at(
                counts.ravel(),
                np.repeat(np.arange(len(nodes)) * num_codes, lengths) + code,
                weights.take(indices),
            )
        for i in np.flatnonzero(is_large):
            segment = slice(ends[nodes[i]] - sizes[nodes[i]], ends[nodes[i]])
            counts[i] = np.bincount(
                codes[code_rows[i]].take(rows[segment], mode="wrap"),
                weights[segment],
                num_codes,
            )
        return counts.ravel()

    node, slot = np.nonzero(candidates < num_numeric)
    numeric_hist = count_codes(node, candidates[node, slot], 2 * num_bins)
    return numeric_hist, count_codes(
        np.arange(len(sizes)), np.full(len(sizes), num_numeric), 2 * recipe.marks
    )


def _gather_segments(
    codes: np.ndarray,
    rows: np.ndarray,
    ends: np.ndarray,
    lengths: np.ndarray,
    code_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the given segments of ``rows``, and the codes from each segment's row of ``codes``."""
    indices = np.repeat(ends - np.cumsum(lengths), lengths)
    indices += np.arange(len(indices))
    return indices, codes.take(
        np.repeat(code_rows * codes.shape[1], lengths) + rows.take(indices)
    )


def _find_best_splits(
    recipe: TrainingConfig,
    nodes: np.ndarray,
    candidates: np.ndarray,
    binned: np.ndarray,
    marked: np.ndarray,
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Choose splits by largest Gini impurity decrease. Return the nodes and their children, left children first."""
    (num_numeric, num_bins), node_indices, (weight_0, weight_1) = (
        recipe.edges.shape,
        np.arange(len(nodes)),
        recipe.class_weights,
    )

    def weighted_count(counts: np.ndarray) -> np.ndarray:
        return counts[..., 0] * weight_0 + counts[..., 1] * weight_1

    def impurity_decrease(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
        # Counts are integers, so this is exactly 0 when both children have the same class distribution.
        cross_diff = (
            (child[..., 1] * parent[..., 0] - child[..., 0] * parent[..., 1])
            * weight_0
            * weight_1
        )
        parent_weight = weighted_count(parent)
        child_weight = weighted_count(child)
        return np.divide(
            2 * cross_diff**2,
            parent_weight * child_weight * (parent_weight - child_weight),
            out=np.zeros(cross_diff.shape),
            where=cross_diff != 0,
        )

    marked = marked.reshape(len(nodes), -1, 2)
    totals, (node, slot) = marked.sum(axis=1), np.nonzero(candidates < num_numeric)
    right_counts = marked[
        node_indices[:, None], np.maximum(candidates - num_numeric + 1, 0)
    ]
    cuts = np.zeros_like(candidates)
    left_counts = np.cumsum(binned.reshape(-1, num_bins, 2), axis=1)
    cuts[node, slot] = impurity_decrease(totals[node, None], left_counts).argmax(axis=1)
    right_counts[node, slot] = (
        totals[node] - left_counts[np.arange(len(node)), cuts[node, slot]]
    )
    gains = impurity_decrease(totals[:, None], right_counts)
    feature, cut, best_right, gain = (
        options[node_indices, gains.argmax(axis=1)]
        for options in (candidates, cuts, right_counts, gains)
    )

    is_split = (gain > 0) & (nodes < 2**recipe.depth)
    is_numeric_split = is_split & (feature < num_numeric)
    value = np.where(is_split, 0.0, totals[:, 1] * weight_1 / weighted_count(totals))
    value[is_numeric_split] = recipe.edges[
        feature[is_numeric_split], cut[is_numeric_split]
    ]
    parents = {
        "node": nodes,
        "feature": np.where(is_split, feature, LEAF),
        "cut": cut,
        "value": value,
        "gain": gain,
    }
    children = np.concatenate([2 * nodes[is_split], 2 * nodes[is_split] + 1])
    counts = np.concatenate([(totals - best_right)[is_split], best_right[is_split]])
    is_open = counts.all(axis=1) & (children < 2**recipe.depth)
    return parents, {
        "node": children,
        "feature": np.where(is_open, OPEN, LEAF),
        "cut": np.zeros_like(children),
        "value": np.where(
            is_open,
            counts.sum(axis=1),
            counts[:, 1] * weight_1 / weighted_count(counts),
        ),
        "gain": np.zeros(len(children)),
    }


def _node_table(tree: int, parts: Sequence[Mapping[str, np.ndarray]]) -> pa.Table:
    columns = [
        np.concatenate([part[name] for part in parts]) for name in NODE_COLUMNS[1:]
    ]
    return pa.table([np.full(len(columns[0]), tree), *columns], names=NODE_COLUMNS)


def _tree_seed(recipe: TrainingConfig, tree: int) -> np.ndarray:
    return _splitmix64_finalize(
        np.array([(recipe.seed * 0x9E3779B97F4A7C15 + tree) % 2**64], np.uint64)
    )


def _splitmix64_finalize(
    bits: np.ndarray, scratch: np.ndarray | None = None
) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place, overwriting both ``bits`` and ``scratch``."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= np.right_shift(bits, np.uint64(shift), out=scratch)
        bits *= np.uint64(factor)
    bits ^= np.right_shift(bits, np.uint64(31), out=scratch)
    return bits


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
