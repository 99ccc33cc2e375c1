"""A random forest of deep trees, trained with PLANET (Panda, Herbach, Basu and Bayardo, 2009).

MLlib scans all rows for every few thousand nodes and keeps each node as objects on the driver. The node
count of a deep tree is proportional to its row count, so that takes quadratic time. Here training has
two phases:

1. For nodes with many rows, each block of rows computes per-bin class histograms, which are aggregated
   by tree. One pass splits a whole level of all trees. These few upper-level nodes are the ``crowns``.
2. Below those levels, rows are shuffled to their nodes in bounded-size bundles, and each task grows
   its subtrees to completion.

Bootstrap samples and candidate features are derived from hashes, so the trees do not depend on where
the first phase ends.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tillwise.functions.numbers import hash_bucket
from tillwise.operators import tree_kernels, variant_kernels
from tillwise.operators.tree_kernels import OPEN, TreeSplits, TrainingConfig
from tillwise.sources import files
from tillwise.sources.scratch import materialize, scope
from tillwise.sources.tables import literal_table

ROWS_PER_BLOCK = 50_000
MIN_BLOCKS = 8
# Nodes with more bootstrap samples than this are split in the first (distributed histogram) phase.
DRAWS_PER_BUNDLE = 200_000
SAMPLES_PER_TASK = 4_000_000
VALUES_PER_BIN = 8
# Node IDs double with each level and must fit in 64 bits.
MAX_DEPTH = 61

_NODE_SCHEMA = (
    "tree bigint, node bigint, feature bigint, cut bigint, value double, gain double"
)
_TREE_SCHEMA = (
    "tree bigint, features array<int>, values array<double>, gains array<double>"
)


class Forest(Model, MLReadable, MLWritable):
    """A fitted forest, using 12 bytes per node. As a pipeline stage it reads ``values`` and adds ``probability``."""

    def __init__(self, spark: SparkSession, trees: pa.Table):
        super().__init__()
        self.spark = spark
        self.trees = trees.sort_by("tree")
        self._broadcast: Broadcast | None = None

    def importances(self) -> list[float]:
        """Return each feature's normalized impurity decrease, averaged over the trees that have splits."""
        gains = [tree_gains.values.to_numpy() for tree_gains in self.trees["gains"]]
        normalized_gains = [
            tree_gains / tree_gains.sum() for tree_gains in gains if tree_gains.any()
        ]
        return np.mean(normalized_gains, axis=0).tolist() if normalized_gains else []

    def verdict(self, values: Column) -> Column:
        """Predict 1 if the probability exceeds 0.5, else 0, skipping trees that cannot change the outcome."""
        return (self._estimate(values, until_decided=True) > 0.5).cast("int")

    def changed_verdict(
        self, inputs: Column, position: Column, value: Column
    ) -> Column:
        """Predict the class of prepared ``inputs`` with the feature at ``position`` replaced by ``value``.

        Adjacent rows with equal ``inputs`` share a tree traversal until their paths diverge.
        """
        broadcast_trees = self._shared
        predict_batches = variant_kernels.changed_verdicts

        @arrow_udf("int")
        def predict(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            return predict_batches(batches, broadcast_trees.value)

        return predict(inputs, position, value)

    def to_table(self) -> DataFrame:
        """Return one row per tree. Tasks read nodes from the broadcast so the driver does not copy them with a plan."""
        broadcast_trees = self._shared
        gains = self.trees["gains"].to_pylist()

        def iter_tree_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_id in (
                tree_id for batch in batches for tree_id in batch["id"].to_pylist()
            ):
                row = tree_id, *broadcast_trees.value[tree_id], gains[tree_id]
                yield pa.record_batch(
                    [[field] for field in row],
                    names=["tree", "features", "values", "gains"],
                )

        return self.spark.range(len(self.trees)).mapInArrow(
            iter_tree_rows, _TREE_SCHEMA
        )

    def write(self) -> MLWriter:
        """Return a writer that saves one row per tree."""
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for models saved with ``write``."""
        return _ForestReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "probability", self._estimate(col("values"), until_decided=False)
        )

    def _estimate(self, values: Column, until_decided: bool) -> Column:
        broadcast_trees = self._shared
        score_batch = tree_kernels.mean_estimates

        @arrow_udf("double")
        def predict_probability(inputs: pa.Array) -> pa.Array:
            return pa.array(score_batch(inputs, broadcast_trees.value, until_decided))

        return predict_probability(values)

    @property
    def _shared(self) -> Broadcast:
        if self._broadcast is None:
            trees = zip(self.trees["features"], self.trees["values"], strict=True)
            arrays = [
                (features.values.to_numpy(), values.values.to_numpy())
                for features, values in trees
            ]
            self._broadcast = self.spark.sparkContext.broadcast(arrays)
        return self._broadcast


def fit_forest(
    train_df: DataFrame,
    numbers: int,
    width: int,
    trees: int,
    depth: int,
    max_bins: int,
    seed: int,
) -> Forest:
    """Fit Gini trees on Poisson bootstrap samples, considering sqrt(``width``) features at each split.

    ``train_df`` is scanned several times. It has prepared ``inputs``, of which the first ``numbers`` are numeric,
    a binary ``label``, the class ``weight``, and a random per-row sampling key in ``lot``.
    """
    if trees < 1 or max_bins < 2 or not 0 <= depth <= MAX_DEPTH:
        raise ValueError(
            f"A forest needs at least one tree, at least two bins and a depth from 0 to {MAX_DEPTH}"
        )
    spark = train_df.sparkSession
    class_stats = train_df.groupBy("label").agg(F.max("weight"), F.count("*")).collect()
    weights = {label: weight for label, weight, _ in class_stats}
    num_rows = sum(count for *_, count in class_stats)
    num_blocks = max(MIN_BLOCKS, math.ceil(num_rows / ROWS_PER_BLOCK))
    category_index = coalesce(col("inputs.position") - numbers + 1, lit(0)).alias(
        "mark"
    )
    rows = train_df.select(
        "inputs.numbers",
        category_index,
        "label",
        "lot",
        hash_bucket(num_blocks, "lot").alias("block"),
    )
    by_block = rows.repartitionById(num_blocks, "block")
    config = TrainingConfig(
        _compute_bin_edges(by_block, numbers, max_bins),
        width,
        (weights.get(0, 1.0), weights.get(1, 1.0)),
        depth,
        seed,
    )

    encode_block = partial(tree_kernels.coded_block, recipe=config)
    assemble_tree = tree_kernels.whole_tree
    with scope(spark):
        blocks = materialize(
            by_block.mapInArrow(encode_block, "codes binary, lots binary")
        )
        finalized_nodes, subtree_roots = _grow_upper_levels(
            blocks, config, trees, num_rows
        )
        nodes = _grow_subtrees(
            blocks, config, _index_splits(finalized_nodes), subtree_roots
        ).union(literal_table(spark, finalized_nodes, _NODE_SCHEMA))
        return Forest(
            spark,
            nodes.groupBy("tree")
            .applyInArrow(lambda group: assemble_tree(group, width), _TREE_SCHEMA)
            .toArrow(),
        )


def _compute_bin_edges(df: DataFrame, numbers: int, max_bins: int) -> np.ndarray:
    """Compute approximate quantile bins from per-block samples. Low-cardinality features get one bin per value."""
    sample_values = tree_kernels.spaced_values
    sample_size = VALUES_PER_BIN * max_bins
    by_block = df.groupBy("block")
    summaries = by_block.applyInArrow(
        lambda block: sample_values(block, sample_size), "picked array<array<double>>"
    ).toArrow()
    edges = np.full((numbers, max_bins), np.inf)
    for feature_index in range(numbers if len(summaries) else 0):
        values = np.sort(
            np.concatenate(
                [
                    summary[feature_index].values.to_numpy()
                    for summary in summaries["picked"]
                ]
            )
        )
        thresholds = np.unique(values)[:-1]
        if len(thresholds) >= max_bins:
            thresholds = np.unique(
                values[np.arange(1, max_bins) * len(values) // max_bins]
            )
        edges[feature_index, : len(thresholds)] = thresholds
    return edges


def _grow_upper_levels(
    blocks: DataFrame, recipe: TrainingConfig, trees: int, size: int
) -> tuple[list[Row], list[Row]]:
    """Split all large nodes level by level. Return the finalized nodes and the roots of the remaining subtrees."""
    finalized_nodes, subtree_roots, frontier = (
        [],
        [],
        [Row(tree=tree_id, node=1, value=size) for tree_id in range(trees)],
    )
    while True:
        subtree_roots += [node for node in frontier if node.value <= DRAWS_PER_BUNDLE]
        large_nodes = [node for node in frontier if node.value > DRAWS_PER_BUNDLE]
        if not large_nodes:
            return finalized_nodes, subtree_roots
        new_nodes = _split_level(
            blocks, recipe, _index_splits(finalized_nodes), large_nodes
        ).collect()
        finalized_nodes += [node for node in new_nodes if node.feature != OPEN]
        frontier = [node for node in new_nodes if node.feature == OPEN]


def _split_level(
    blocks: DataFrame, recipe: TrainingConfig, crowns: TreeSplits, nodes: list[Row]
) -> DataFrame:
    nodes_by_tree = defaultdict(list)
    split = tree_kernels.split_nodes
    for node in nodes:
        nodes_by_tree[node.tree].append(node.node)
    build_histograms = partial(
        tree_kernels.block_counts, recipe=recipe, crowns=crowns, wanted=nodes_by_tree
    )
    histograms = blocks.mapInArrow(
        build_histograms, "tree bigint, binned binary, marked binary"
    )
    return histograms.groupBy("tree").applyInArrow(
        lambda group: split(group, recipe, nodes_by_tree), _NODE_SCHEMA
    )


def _grow_subtrees(
    blocks: DataFrame, recipe: TrainingConfig, crowns: TreeSplits, nodes: list[Row]
) -> DataFrame:
    """Grow the subtrees rooted at ``nodes`` to completion.

    Small subtrees of a tree share a bundle because a training step costs about the same for one node as for many.
    """
    bundles = defaultdict(dict)
    bundle_id = 0
    bundle_size = 0
    for node in sorted(nodes, key=lambda node: (node.tree, node.value)):
        if node.tree not in bundles or bundle_size + node.value > DRAWS_PER_BUNDLE:
            bundle_id, bundle_size = bundle_id + 1, 0
        bundles[node.tree][node.node], bundle_size = bundle_id, bundle_size + node.value
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(sum(node.value for node in nodes) / SAMPLES_PER_TASK)
    )
    route_rows = partial(
        tree_kernels.branch_rows, recipe=recipe, crowns=crowns, bundles=bundles
    )
    grow = tree_kernels.grown_branches
    return (
        blocks.mapInArrow(
            route_rows,
            "tree bigint, bundle bigint, node bigint, codes binary, draws binary",
        )
        .withColumn("bundle", col("bundle").cast("int"))
        .repartitionById(num_partitions, "bundle")
        .groupBy("bundle")
        .applyInArrow(lambda group: grow(group, recipe), _NODE_SCHEMA)
    )


def _index_splits(finalized_nodes: list[Row]) -> TreeSplits:
    splits = defaultdict(dict)
    for node in finalized_nodes:
        splits[node.tree][node.node] = node.feature, node.cut
    return splits


class _ForestWriter(MLWriter):
    def __init__(self, forest: Forest):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.forest, path, self.forest.spark)
        self.forest.to_table().write.parquet(files.join_path(path, "trees"))


class _ForestReader(MLReader):
    def load(self, path: str) -> Forest:
        return Forest(
            self.sparkSession,
            self.sparkSession.read.parquet(files.join_path(path, "trees")).toArrow(),
        )
