"""Tests for recommendations from full purchase histories, using synthetic purchases and neighbours."""

from collections import Counter

from tests.shuffles import get_shuffle_write_bytes
from tests.support import collect_sorted_rows
from tillwise.operators import collaborative
from tillwise.sources.scratch import materialize


def make_matrix_and_neighbours(spark, customers, products):
    matrix = spark.range(20 * customers).selectExpr(
        f"id % {customers} AS customer_id",
        f"string(pmod(hash(id), {products})) AS stock_code",
    )
    neighbours = spark.range(5 * products).selectExpr(
        "string(id DIV 5) AS stock_code",
        f"string((id * 7 + 1) % {products}) AS recommended",
        "(1 + pmod(hash(id), 1024)) / 1024 AS similarity",
    )
    return materialize(matrix.distinct()), materialize(
        neighbours.filter("stock_code != '3'")
    )


def test_scores_are_exact_for_long_histories_and_rare_products(spark, monkeypatch):
    monkeypatch.setattr(collaborative, "HISTORY_CELLS_PER_TASK", 17)
    monkeypatch.setattr(collaborative, "COMMON_PRODUCTS", 25)
    matrix, neighbours = make_matrix_and_neighbours(spark, customers=12, products=60)
    purchases = collect_sorted_rows(matrix)
    neighbour_rows = collect_sorted_rows(neighbours)
    expected = []
    for customer in range(12):
        history, scores = {
            code for buyer, code in purchases if buyer == customer
        }, Counter()
        for code, neighbour, similarity in neighbour_rows:
            if code in history and neighbour not in history:
                scores[neighbour] += similarity
        top_codes = sorted(scores, key=lambda code: (-scores[code], code))[:5]
        expected += [
            (customer, rank, code, scores[code])
            for rank, code in enumerate(top_codes, 1)
        ]
    assert (
        collect_sorted_rows(collaborative.recommend_from_history(matrix, neighbours))
        == expected
    )


def test_shuffles_purchases_but_not_recommendation_candidates(spark):
    matrix, neighbours = make_matrix_and_neighbours(
        spark, customers=2000, products=3000
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        len(collaborative.recommend_from_history(matrix, neighbours).collect())
        == 5 * 2000
    )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 25 * matrix.count()
