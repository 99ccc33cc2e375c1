"""A second-order factorisation machine for binary classification (Rendle, 2010), trained by parameter mixing."""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillwise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tillwise.sources.scratch import materialize

BATCH_ROWS = 64
STEPS_PER_ROUND = 64


class SparseRows(NamedTuple):
    """Feature vectors in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class Training:
    """Training hyperparameters: the rank of the pairwise interaction weights and the AdaGrad settings."""

    rank: int = 8
    rounds: int = 4
    learning_rate: float = 0.1
    penalty: float = 0.003
    seed: int = 42


def predict_probabilities(model: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Predict the probability of class 1. ``model`` has one row per feature: linear weight, then latent factors."""
    return _forward(model, rows)[0]


def fit(
    examples_df: DataFrame, n_features: int, config: Training = Training()
) -> np.ndarray:
    """Train on the ``key``, ``label``, ``features`` and ``values`` columns.

    Each round trains the current model on every shard in one pass and averages the results. The caller
    must limit the number of examples, which determines how many models are collected to the driver
    at once. Empty input yields a model that always predicts 0.5.
    """
    examples_df = materialize(examples_df)
    shape = (n_features, 1 + config.rank)
    n_shards = -(-examples_df.count() // (BATCH_ROWS * STEPS_PER_ROUND))
    if not n_shards:
        return np.zeros(shape, np.float32)
    model = np.random.default_rng(config.seed).normal(0, 0.01, shape).astype(np.float32)
    sharded = examples_df.withColumn("shard", pmod(F.hash("key"), lit(n_shards)))
    sharded = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    for round_number in range(config.rounds):
        model_broadcast = examples_df.sparkSession.sparkContext.broadcast(model)

        def train_shard(shard: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "model": [
                        pickle.dumps(
                            _train_on_shard(
                                model_broadcast.value, shard, config, round_number
                            )
                        )
                    ]
                }
            )

        shard_models = sorted(
            bytes(row.model)
            for row in sharded.applyInArrow(train_shard, "model binary").collect()
        )
        model = sum(map(pickle.loads, shard_models)) / len(shard_models)
        model_broadcast.destroy()
    return model


def _forward(
    model: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass and return the probabilities, weighted terms and per-row sums.

    Pairwise interactions are computed in linear time as ``(square of sum - sum of squares) / 2``.
    """
    terms = model.take(rows.features, axis=0) * rows.values[:, None]
    sums = segment_sums(terms, rows.offsets)
    sum_of_squares = segment_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
    )
    logits = sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
    return (1 + np.tanh(logits.astype(float) / 2)) / 2, terms, sums


def _train_on_shard(
    model: np.ndarray, shard: pa.Table, config: Training, round_number: int
) -> np.ndarray:
    """Run AdaGrad on the logistic loss. Example order is deterministic, so task retries produce the same model."""
    shard = shard.sort_by("key")
    features, values = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("features", "values")
    )
    examples = SparseRows(
        features,
        values,
        lengths_to_offsets(pc.list_value_length(shard["features"]).to_numpy()),
    )
    labels, model, squared_grad_sum = (
        shard["label"].to_numpy(),
        model.copy(),
        np.ones_like(model),
    )
    order = np.random.default_rng([config.seed, round_number]).permutation(len(shard))
    for batch_indices in np.resize(order, (STEPS_PER_ROUND, BATCH_ROWS)):
        batch = examples.take(batch_indices)
        probabilities, terms, sums = _forward(model, batch)
        row_indices = lengths_to_segment_ids(np.diff(batch.offsets))
        entry_grads = sums[row_indices] - terms
        entry_grads[:, 0] = 1
        entry_grads *= (
            (probabilities - labels[batch_indices])[row_indices] * batch.values
        )[:, None]
        active_features, inverse_indices = np.unique(
            batch.features, return_inverse=True
        )
        gradient = np.stack(
            [np.bincount(inverse_indices, column) for column in entry_grads.T], axis=1
        )
        gradient += config.penalty * model[active_features]
        squared_grad_sum[active_features] += gradient**2
        model[active_features] -= (
            config.learning_rate * gradient / np.sqrt(squared_grad_sum[active_features])
        )
    return model
