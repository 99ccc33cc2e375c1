"""Tests for the matrix multiplication overhead of one customer with many products, using synthetic purchases."""

from tillwise.operators import collaborative, cosine, kernels
from tillwise.sources.tables import literal_table


def test_skewed_customer_does_not_replicate_other_customers_entries(spark, monkeypatch):
    entries = [
        (customer_id, f"{customer_id % 9 + offset:02d}", 1)
        for customer_id in range(100)
        for offset in range(3)
    ]
    entries += [(-1, f"{code:02d}", 1) for code in range(12)]
    input_row_count = spark.sparkContext.accumulator(0)
    original_block_stripes = kernels.block_stripes

    def block_stripes_spy(batches, lists):
        batches = list(batches)
        input_row_count.add(sum(map(len, batches)))
        return original_block_stripes(batches, lists)

    monkeypatch.setattr(cosine, "WIDE_AXIS", 8)
    monkeypatch.setattr(kernels, "block_stripes", block_stripes_spy)
    matrix_df = literal_table(
        spark, entries, "customer_id bigint, stock_code string, quantity bigint"
    )
    assert len(collaborative.item_similarities(matrix_df).collect()) == 12 * 11 / 2
    assert input_row_count.value == 100 * 3 + 12 * 4
