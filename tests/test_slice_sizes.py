"""Tests for the number of co-purchased products aggregated per slice, using synthetic purchases."""

import pyarrow as pa
import pytest

from tests.support import collect_sorted_rows
from tillwise.operators import collaborative, cosine, kernels
from tillwise.sources.tables import literal_table

BUYERS, TERMS_PER_MERGE = 20, 100
MATRIX_SCHEMA = "customer_id bigint, stock_code string, quantity bigint"


@pytest.fixture
def slices(spark, monkeypatch):
    """Return accumulators counting all merged slices and those with more than twice the target number of partners."""
    slice_count = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)
    original_merge = kernels.merge_stripes

    def merge_stripes_spy(batches, lists):
        batches, partners_by_slice = list(batches), {}
        for stripe in pa.Table.from_batches(batches).to_pylist():
            partners_by_slice.setdefault((stripe["id"], stripe["slice"]), set()).update(
                stripe["partners"]
            )
        slice_count.add(len(partners_by_slice))
        oversized_count.add(
            sum(
                len(partners) > 2 * TERMS_PER_MERGE
                for partners in partners_by_slice.values()
            )
        )
        return original_merge(batches, lists)

    monkeypatch.setattr(cosine, "TERMS_PER_MERGE", TERMS_PER_MERGE)
    monkeypatch.setattr(kernels, "merge_stripes", merge_stripes_spy)
    return slice_count, oversized_count


def get_staple_neighbours(spark, entries):
    matrix_df = literal_table(
        spark,
        entries + [(customer_id, "staple", 1) for customer_id in range(BUYERS)],
        MATRIX_SCHEMA,
    )
    return collect_sorted_rows(
        collaborative.similar_items(
            matrix_df, 3, literal_table(spark, [["staple"]], "stock_code string")
        )
    )


@pytest.mark.parametrize("catalog", [500, 5000])
def test_larger_catalog_increases_slice_count_not_slice_size(spark, slices, catalog):
    neighbours = get_staple_neighbours(
        spark, [(code % BUYERS, f"{code:04d}", 1) for code in range(catalog)]
    )
    assert neighbours == [
        ("staple", code + 1, f"{code:04d}", pytest.approx(BUYERS**-0.5))
        for code in range(3)
    ]
    slice_count, oversized_count = slices
    assert oversized_count.value == 0
    assert slice_count.value >= catalog / TERMS_PER_MERGE


def test_small_catalog_uses_one_slice_despite_high_cooccurrence(spark, slices):
    entries = [
        (customer_id, f"{code:04d}", 1)
        for customer_id in range(BUYERS)
        for code in range(50)
    ]
    neighbours = get_staple_neighbours(spark, entries)
    assert neighbours == [
        ("staple", code + 1, f"{code:04d}", pytest.approx(1)) for code in range(3)
    ]
    slice_count, _ = slices
    assert slice_count.value == 1
