"""Tests for the memory usage of large tree nodes, using synthetic rows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tillwise.operators import tree_kernels

ROWS = 100_000
TREE_CONFIG = tree_kernels.TrainingConfig(
    np.tile(np.arange(16.0), (4, 1)), 6, (1.5, 0.75), depth=3, seed=7
)


def make_encoded_rows():
    rng = np.random.default_rng(3)
    bins = np.vstack(
        [rng.integers(0, 16, (4, ROWS)), rng.choice(3, ROWS, p=[0.9, 0.095, 0.005])]
    )
    labels = (rng.random(ROWS) < bins[:4].mean(axis=0) / 16) | (bins[4] == 2)
    return (2 * bins + labels).astype(np.uint8)


def run_with_peak_memory(func):
    # Warm up first so that lazy imports do not count towards peak memory.
    func()
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_node_histograms_do_not_allocate_an_index_per_feature(monkeypatch):
    sampling_keys = np.random.default_rng(4).random(ROWS)
    block = pa.record_batch(
        {"codes": [make_encoded_rows().tobytes()], "lots": [sampling_keys.tobytes()]}
    )

    def compute_histograms():
        return list(
            tree_kernels.block_counts(
                [block], TREE_CONFIG, {0: {1: (5, 0)}}, {0: [2, 3], 1: [1], 2: [1]}
            )
        )

    histograms, peak_bytes = run_with_peak_memory(compute_histograms)
    assert peak_bytes < 64 * ROWS
    monkeypatch.setattr(tree_kernels, "ROWS_ALONE", ROWS + 1)
    assert histograms == compute_histograms()
