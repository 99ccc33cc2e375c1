"""Tests for the peak memory usage of one matrix multiplication task, using a synthetic block."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tillwise.operators import kernels

AXES, WIDTH = 10_000, 30


def make_batches(sampled):
    """Yield batches in which vector 0 has an entry on every axis and batch boundaries fall mid-axis."""
    for rows in np.array_split(np.arange(AXES * WIDTH, dtype=np.int32), 71):
        axis, position = np.divmod(rows.astype(np.int64), WIDTH)
        ones = np.ones(len(rows), np.int64)
        columns = {
            "axis": axis,
            "id": np.where(position, position + WIDTH * (axis % 7), 0),
            "slices": ones,
        }
        columns |= {
            "depth": ones.astype(np.int32),
            "query_weight": ones / 2,
            "partner_weight": ones / 2,
        }
        yield pa.record_batch(
            columns | ({"grain": ones / 8, "bar": ones / 4} if sampled else {})
        )


@pytest.mark.parametrize(
    ("lists", "sampled"), [(True, False), (False, False), (True, True)]
)
def test_block_sums_all_terms_with_bounded_memory_per_entry(lists, sampled):
    tracemalloc.start()
    try:
        batches = kernels.block_stripes(make_batches(sampled), lists)
        total = sum(batch["sums"].flatten().to_numpy().sum() for batch in batches)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total == AXES * WIDTH * (WIDTH - 1) / (4 if lists else 8)
    assert peak_bytes < 64 * AXES * WIDTH


@pytest.mark.parametrize("sampled", [False, True])
def test_entry_is_stored_once_for_query_and_partner_roles(sampled, monkeypatch):
    monkeypatch.setattr(kernels, "TERMS_PER_STEP", 8192)
    # Warm up first so that lazy imports do not count towards the block's memory usage.
    next(kernels.block_stripes(make_batches(sampled), True))
    tracemalloc.start()
    try:
        num_stripes = sum(map(len, kernels.block_stripes(make_batches(sampled), True)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_stripes == 1 + 7 * (WIDTH - 1)
    assert peak_bytes < 32 * AXES * WIDTH
