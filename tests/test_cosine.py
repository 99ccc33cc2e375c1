"""Tests for distributed cosine similarity against a dense matrix multiplication."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.support import compute_cosine_matrix, collect_sorted_rows
from tillwise.operators import collaborative, cosine, inner_products
from tillwise.sources.tables import literal_table

RESELLER = -1
SECOND_RESELLER = -2
THIRD_RESELLER = -3


def make_edge_case_entries():
    """Return matrix entries with three resellers, a product all regular customers buy, and exact and rounding ties."""
    rng = random.Random(3)
    codes = [f"{number:03d}" for number in range(90)]
    entries = {
        (customer_id, code): rng.randint(1, 4)
        for customer_id in range(60)
        for code in rng.sample(codes[:60], 3)
    }
    entries |= {(customer_id, "SHIP"): 1 for customer_id in range(60)}
    entries |= {(RESELLER, code): rng.randint(1, 9) for code in codes[5:]}
    entries |= {(SECOND_RESELLER, code): rng.randint(1, 9) for code in codes[40:70]}
    entries |= {(THIRD_RESELLER, code): rng.randint(1, 9) for code in codes[::7]}
    # These products have nearly all their weight on the reseller, and their codes sort first in tie-breaks.
    for number in range(1, 9):
        entries |= {
            (RESELLER, f" {number}"): 200_000 * number,
            (100 + number, f" {number}"): 1,
        }
    # "bulk" has so little weight on the reseller that all its similarities tie at nine decimal places.
    entries |= {(RESELLER, "bulk"): 1, (200, "bulk"): 10**11, (201, "alone"): 1}
    return [(*key, quantity) for key, quantity in entries.items()]


def get_expected_neighbours(similarities, vector_ids, top_n):
    for vector_id in sorted(vector_ids):
        candidates = [
            (-round(score, 9), neighbour_id, score)
            for neighbour_id, score in similarities[vector_id].items()
            if score > 0
        ]
        for rank, (_, neighbour_id, score) in enumerate(sorted(candidates)[:top_n], 1):
            yield vector_id, rank, neighbour_id, pytest.approx(score, rel=1e-9)


@pytest.fixture(scope="module")
def matrix(spark):
    return literal_table(
        spark,
        make_edge_case_entries(),
        "customer_id bigint, stock_code string, quantity bigint",
    )


@pytest.fixture(scope="module")
def cells():
    return pd.DataFrame(
        make_edge_case_entries(), columns=["customer_id", "stock_code", "quantity"]
    )


@pytest.fixture(params=["narrow axes", "wide axes"])
def product_cosines(request, monkeypatch, cells):
    """Return the dense similarity matrix, and lower the limits so the small input needs several slices and merges."""
    monkeypatch.setattr(cosine, "ENTRIES_PER_SLICE", 10)
    monkeypatch.setattr(cosine, "TERMS_PER_MERGE", 500)
    if request.param == "wide axes":
        monkeypatch.setattr(cosine, "WIDE_AXIS", 8)
        monkeypatch.setattr(cosine, "MOST_HUBS", 2)
        monkeypatch.setattr(inner_products, "LEADERS_PER_DIRECTION", 4)
        monkeypatch.setattr(inner_products, "SHELF_SIZE", 8)
    return compute_cosine_matrix(cells, "stock_code", "customer_id")


def test_item_similarities_returns_each_pair_once(matrix, product_cosines):
    pairs = sorted(
        (a, b, score)
        for (a, b), score in product_cosines.unstack().items()
        if a < b and score > 0
    )
    assert collect_sorted_rows(collaborative.item_similarities(matrix)) == [
        (a, b, pytest.approx(score)) for a, b, score in pairs
    ]


@pytest.mark.parametrize("top_n", [3, 500])
def test_similar_items_returns_top_n_neighbours(matrix, product_cosines, top_n):
    expected = get_expected_neighbours(product_cosines, product_cosines.index, top_n)
    assert collect_sorted_rows(collaborative.similar_items(matrix, top_n)) == list(
        expected
    )


def test_similar_items_for_target_products(spark, matrix, product_cosines):
    targets_df = literal_table(
        spark,
        [["SHIP"], ["SHIP"], ["085"], ["alone"], ["unsold"], [None]],
        "stock_code string",
    )
    assert collect_sorted_rows(
        collaborative.similar_items(matrix, 5, targets_df)
    ) == list(get_expected_neighbours(product_cosines, ["085", "SHIP"], 5))


def test_similar_customers_for_target_customers(spark, matrix, cells, monkeypatch):
    monkeypatch.setattr(cosine, "ENTRIES_PER_SLICE", 10)
    targets_df = literal_table(
        spark, [[RESELLER], [3], [201], [999]], "customer_id bigint"
    )
    expected = get_expected_neighbours(
        compute_cosine_matrix(cells, "customer_id", "stock_code"), [RESELLER, 3], 10
    )
    assert collect_sorted_rows(
        collaborative.similar_customers(matrix, targets_df)
    ) == list(expected)


def test_reseller_with_many_products_takes_linear_time(spark):
    """Ten billion product pairs share the reseller, so this test would not finish if they were all generated."""
    num_products = 100_000
    products_df = spark.range(num_products).selectExpr(
        "id", "format_string('%06d', id) AS stock_code"
    )
    reseller_df = products_df.selectExpr(
        f"{RESELLER} AS customer_id", "stock_code", "1000 AS quantity"
    )
    neighbours_df = collaborative.similar_items(
        reseller_df.union(products_df.selectExpr("id", "stock_code", "100 + id")), 2
    )
    expected = [
        ("000000", num_products - 1),
        ("000001", num_products - 1),
        ("000002", 2),
    ]
    assert collect_sorted_rows(neighbours_df.groupBy("recommended").count()) == expected


def test_two_resellers_match_brute_force_without_scoring_all_pairs(spark, monkeypatch):
    num_products = 6000
    pair_counts = []
    original_scored = inner_products._scored
    quantities = np.random.default_rng(6).integers(1, 1000, (num_products, 3))
    entries = [
        (customer_id, f"{product:04d}", quantity)
        for product, product_quantities in enumerate(quantities.tolist())
        for customer_id, quantity in zip(
            (RESELLER, SECOND_RESELLER, product // 2), product_quantities, strict=True
        )
    ]

    def scored_spy(probes_df, bucketed_items_df, excluded_df):
        pair_counts.append(
            probes_df.select("shelf")
            .join(bucketed_items_df.select("shelf"), "shelf")
            .count()
        )
        return original_scored(probes_df, bucketed_items_df, excluded_df)

    monkeypatch.setattr(inner_products, "SHELF_SIZE", 128)
    monkeypatch.setattr(inner_products, "_scored", scored_spy)
    matrix_df = literal_table(
        spark, entries, "customer_id bigint, stock_code string, quantity bigint"
    )
    actual = collect_sorted_rows(
        collaborative.similar_items(matrix_df, 1).select("stock_code", "recommended")
    )

    normalized = quantities / np.linalg.norm(quantities, axis=1, keepdims=True)
    paired_indices = np.arange(num_products) ^ 1
    similarities = normalized[:, :2] @ normalized[:, :2].T
    similarities[np.arange(num_products), paired_indices] += (
        normalized[:, 2] * normalized[paired_indices, 2]
    )
    np.fill_diagonal(similarities, 0)
    assert [int(code) for _, code in actual] == [
        row.round(9).argmax() for row in similarities
    ]
    assert sum(pair_counts) < 0.25 * num_products**2
