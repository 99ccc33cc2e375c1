"""Tests for the per-tile output size of the inner product search, using synthetic vectors."""

from pyspark.sql.functions import col

from tillwise.operators import inner_products, kernels
from tillwise.operators.ranking import UNLIMITED


def test_unlimited_depth_returns_all_candidates_with_bounded_tile_size(
    spark, monkeypatch
):
    queries_df = spark.range(3000).selectExpr(
        "id AS query",
        "array(0.5D) AS features",
        f"{UNLIMITED} AS depth",
        "double(NULL) AS bar",
    )
    items_df = spark.range(250).selectExpr(
        "id AS item", "array((id + 1) / 250) AS features"
    )
    oversized_tile_count = spark.sparkContext.accumulator(0)
    original_search = kernels.best_of_shelf

    def search_spy(query_batch, item_bucket):
        candidates = original_search(query_batch, item_bucket)
        oversized_tile_count.add(int(len(candidates) > 300_000))
        return candidates

    monkeypatch.setattr(kernels, "best_of_shelf", search_spy)
    self_pairs_df = queries_df.select("query", col("query").alias("item"))
    assert (
        inner_products.find_top_item_candidates(
            queries_df, items_df, self_pairs_df, 1
        ).count()
        == 3000 * 250 - 250
    )
    assert oversized_tile_count.value == 0
