"""Tests for the per-task overhead of hub customers (resellers) in matrix multiplication, using synthetic data."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tillwise.operators import collaborative, cosine, kernels
from tillwise.sources.tables import literal_table


def test_only_products_bought_by_resellers_have_hub_vectors(spark, monkeypatch):
    purchases = [
        (buyer, f"{buyer + offset:03d}", 1)
        for buyer in range(100)
        for offset in range(2)
    ]
    purchases += [
        (reseller, f"{code:03d}", 1) for reseller in (-1, -2) for code in range(1, 13)
    ]
    hub_weight_count = spark.sparkContext.accumulator(0)
    original_kernel = kernels.block_stripes

    def kernel_spy(batches, lists):
        batches = list(batches)
        hub_weight_count.add(sum(len(batch["hub"].flatten()) for batch in batches))
        return original_kernel(batches, lists)

    monkeypatch.setattr(cosine, "WIDE_AXIS", 8)
    monkeypatch.setattr(kernels, "block_stripes", kernel_spy)
    matrix = literal_table(
        spark, purchases, "customer_id bigint, stock_code string, quantity bigint"
    )
    assert len(collaborative.approximate_similar_items(matrix, 1).collect()) == 101
    assert hub_weight_count.value == 12 * 2 * 2


def test_popular_product_does_not_copy_hub_vectors_per_pair():
    num_pairs, num_hubs = 100_000, cosine.MOST_HUBS
    axis, is_partner = np.divmod(np.arange(2 * num_pairs), 2)
    ids = (axis + 1) * is_partner
    ones = np.ones(2 * num_pairs, np.int64)
    columns = {"axis": axis, "id": ids, "slices": ones, "depth": ones.astype(np.int32)}
    columns |= {"query_weight": (1 - is_partner) / 2, "partner_weight": ones / 2}
    block = pa.table(
        columns
        | {"hub": pa.array([[0.125] * num_hubs, [0.0625] * num_hubs]).take(ids % 2)}
    )
    tracemalloc.start()
    try:
        (stripe,) = kernels.block_stripes(block.to_batches(10_000), lists=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert stripe["hub_terms"].flatten().to_pylist() == [
        num_hubs / 128,
        num_hubs / 64,
    ] * (num_pairs // 2)
    assert peak_bytes < 8 * num_hubs * num_pairs
