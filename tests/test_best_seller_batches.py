"""Tests for output batching when a best seller co-occurs with many products, using a synthetic block."""

import numpy as np
import pyarrow as pa

from tillwise.operators import kernels

NUM_SLICES = 3


def make_batches(num_partners):
    """Yield batches in which vector 0 is the only query and shares each axis with a different partner vector."""
    for rows in np.split(np.arange(2 * num_partners), num_partners // 5000):
        axis, is_partner = np.divmod(rows, 2)
        ids = (axis + 1) * is_partner
        columns = {
            "axis": axis,
            "id": ids,
            "slices": np.full(len(rows), NUM_SLICES),
            "depth": np.ones(len(rows), np.int32),
        }
        yield pa.record_batch(
            columns
            | {"query_weight": (1 - is_partner) / 2, "partner_weight": ids / 2**21}
        )


def test_batch_size_stays_bounded_as_partner_count_grows():
    max_batch_sizes = []
    for num_partners in (250_000, 1_000_000):
        dot_products = np.zeros(num_partners + 1)
        batch_sizes = []
        for batch in kernels.block_stripes(make_batches(num_partners), lists=True):
            partner_ids = batch["partners"].flatten().to_numpy()
            assert np.array_equal(
                partner_ids % NUM_SLICES,
                batch["slice"].take(batch["partners"].value_parent_indices()),
            )
            np.add.at(dot_products, partner_ids, batch["sums"].flatten().to_numpy())
            batch_sizes.append(len(partner_ids))
        assert np.array_equal(dot_products, np.arange(num_partners + 1) / 2**22)
        max_batch_sizes.append(max(batch_sizes))
    assert max_batch_sizes[1] < 1.2 * max_batch_sizes[0]
