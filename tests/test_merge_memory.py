"""Tests for the memory usage of the stripe merge task, using synthetic stripes and purchases."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tillwise.operators import collaborative, kernels
from tillwise.sources.tables import literal_table

NUM_PARTNERS = 20_000


def make_stripes(num_blocks):
    """Build stripes for two queries with the same partners in every block; only the first has a hub term."""
    partners = np.arange(2, 2 + NUM_PARTNERS)
    columns = {
        "id": [0, 1],
        "depth": np.array([2, 1], np.int32),
        "slice": [0, 0],
        "partners": [partners] * 2,
    }
    columns |= {
        "sums": [partners / 2**24] * 2,
        "hub_terms": [np.full(NUM_PARTNERS, 0.25), None],
    }
    return [pa.concat_batches([pa.record_batch(columns)] * 20)] * (num_blocks // 20)


@pytest.mark.parametrize("lists", [True, False])
def test_memory_does_not_grow_with_the_number_of_blocks(lists):
    peak_bytes, max_id = [], NUM_PARTNERS + 1
    all_pairs = [
        (query, partner) for query in (0, 1) for partner in range(2, max_id + 1)
    ]
    pairs = [(0, max_id), (0, max_id - 1), (1, max_id)] if lists else all_pairs
    for num_blocks in (20, 200):
        batches = make_stripes(num_blocks)
        tracemalloc.start()
        try:
            actual = pa.Table.from_batches(kernels.merge_stripes(iter(batches), lists))
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        expected = [
            (query, partner, num_blocks * partner / 2**24 + 0.25 * (query == 0))
            for query, partner in pairs
        ]
        assert [tuple(row.values()) for row in actual.to_pylist()] == expected
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


def test_groups_are_streamed_to_merge_task_in_batches(
    spark, monkeypatch, session_settings
):
    materialized_groups = spark.sparkContext.accumulator(0)
    batch_count = spark.sparkContext.accumulator(0)
    original_merge = kernels.merge_stripes

    def count_batch(batch):
        batch_count.add(1)
        return batch

    def merge_spy(batches, lists):
        materialized_groups.add(int(hasattr(batches, "__len__")))
        return original_merge(map(count_batch, batches), lists)

    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(kernels, "TERMS_PER_SUM", 1)
    monkeypatch.setattr(kernels, "merge_stripes", merge_spy)
    purchases = [
        (buyer, code, 1)
        for buyer in range(40)
        for index, code in enumerate("abcd")
        if index != buyer % 4
    ]
    matrix = literal_table(
        spark, purchases, "customer_id bigint, stock_code string, quantity bigint"
    )
    actual = [
        row["similarity"] for row in collaborative.item_similarities(matrix).collect()
    ]
    assert actual == pytest.approx([2 / 3] * 6)
    assert materialized_groups.value == 0
    assert batch_count.value > 1
