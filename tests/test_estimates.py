"""Tests that compare sketches, approximate nearest neighbours and latent factors with exact results."""

import math

import numpy as np
import pytest

from tests.support import compute_cosine_matrix, collect_sorted_rows, run_reference_sql
from tillwise.operators import (
    collaborative,
    factors,
    inner_products,
    reports,
    signatures,
)
from tillwise.plans.ledger import jobs as ledger
from tillwise.plans.reporting import jobs as reporting
from tillwise.plans.similarity import jobs as similarity
from tillwise.sources.store import Store
from tillwise.sources.tables import literal_table


@pytest.fixture(params=["odd_shop", "shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, tol):
    values, last = np.sort(values), len(values) - 1
    assert (
        values[math.floor((quantile - tol) * last)]
        <= estimate
        <= values[math.ceil((quantile + tol) * last)]
    )


def assert_neighbour_quality(actual, cosines, top_n, least_share, error):
    """Assert that neighbour lists are well formed and their similarities are within ``error`` of the exact cosines.

    The neighbours' exact cosines must also sum to at least ``least_share`` of the true top-N total.
    """
    actual = (
        actual.toDF("vector", "place", "neighbour", "similarity")
        .toPandas()
        .sort_values(["vector", "place"])
    )
    grouped = actual.groupby("vector")
    matrix = cosines.to_numpy()
    exact = matrix[
        cosines.index.get_indexer(actual.vector),
        cosines.index.get_indexer(actual.neighbour),
    ]
    np.testing.assert_allclose(actual.similarity, exact, rtol=1e-9, atol=error)
    assert (exact > 0).all() and not actual.duplicated(["vector", "neighbour"]).any()
    assert (
        actual.place == grouped.cumcount() + 1
    ).all() and actual.place.max() <= top_n
    assert (grouped.similarity.diff().dropna() <= 0).all()
    assert exact.sum() >= least_share * np.sort(matrix)[:, -top_n:].sum()
    assert grouped.ngroups >= 0.95 * matrix.any(axis=1).sum()


def test_approx_outlier_threshold(spark, data_dir):
    totals = run_reference_sql("valid_lines", data_dir)["total_price"].to_numpy()
    [(n_before, threshold, n_after, revenue)] = collect_sorted_rows(
        ledger.approx_outlier_threshold(spark, data_dir)
    )
    assert_near_quantile(threshold, totals, 0.999, 0.0002)
    inliers = totals[totals < threshold]
    assert (n_before, n_after, revenue) == (
        len(totals),
        len(inliers),
        pytest.approx(inliers.sum()),
    )


def test_monthly_sketches_estimate_distinct_counts_for_any_month_range(
    spark, data_dir, tmp_path
):
    def assert_close(estimates, lines):
        periods = {
            **dict(iter(lines.groupby(lines.invoice_date.dt.strftime("%Y-%m")))),
            "all": lines,
        }
        actual = {period: counts for period, *counts in estimates.collect()}
        assert actual.keys() == periods.keys()
        for period, (line_count, *distincts) in actual.items():
            exact = periods[period][
                ["customer_id", "invoice_no", "stock_code"]
            ].nunique()
            assert (line_count, distincts) == (
                len(periods[period]),
                pytest.approx(list(exact), rel=0.05, abs=2),
            )

    lines = run_reference_sql("clean_transactions", data_dir).to_pandas()
    assert_close(
        reporting.approx_monthly_distincts(spark, data_dir, str(tmp_path)), lines
    )
    recent_sketches = (
        Store(spark, tmp_path)
        .read("monthly_sketches")
        .where("month_end >= '2024-10-01'")
    )
    assert_close(
        reports.approx_distinct_counts(recent_sketches),
        lines[lines.invoice_date >= "2024-10-01"],
    )


def test_approximate_jobs_handle_empty_input(spark, empty_shop):
    assert collect_sorted_rows(ledger.approx_outlier_threshold(spark, empty_shop)) == [
        (0, None, 0, 0.0)
    ]
    assert collect_sorted_rows(
        reporting.approx_monthly_distincts(spark, empty_shop)
    ) == [("all", 0, 0, 0, 0)]
    assert collect_sorted_rows(reporting.approx_rfm_quartiles(spark, empty_shop)) == []
    assert collect_sorted_rows(similarity.approx_similar_items(spark, empty_shop)) == []
    assert (
        collect_sorted_rows(similarity.approx_similar_customers(spark, empty_shop))
        == []
    )
    assert (
        collect_sorted_rows(similarity.latent_factor_recommendations(spark, empty_shop))
        == []
    )


def test_approximate_similar_items(spark, data_dir):
    cosines = compute_cosine_matrix(
        run_reference_sql("customer_product_quantities", data_dir).to_pandas(),
        "stock_code",
        "customer_id",
    )
    assert_neighbour_quality(
        similarity.approx_similar_items(spark, data_dir),
        cosines,
        5,
        least_share=0.9,
        error=0,
    )


def test_approximate_similarities_stay_accurate_under_term_sampling(spark):
    """With tens of thousands of buyers per product, every term is small enough to be sampled."""
    matrix = (
        spark.range(100_000)
        .selectExpr("id AS customer_id", "explode(sequence(3, 10)) AS n")
        .where("pmod(xxhash64(customer_id, n), 10) < n")
        .selectExpr("customer_id", "string(n) AS stock_code", "1 AS quantity")
    )
    cosines = compute_cosine_matrix(
        matrix.toArrow().to_pandas(), "stock_code", "customer_id"
    )
    actual = collaborative.approximate_similar_items(matrix)
    assert_neighbour_quality(actual, cosines, 5, least_share=0.99, error=0)


def test_approximate_similar_customers(spark, data_dir, monkeypatch):
    purchases = run_reference_sql("customer_product_quantities", data_dir).to_pandas()
    # Cosines must stay exact even when the largest customer vectors do not fit in one row.
    monkeypatch.setattr(
        signatures,
        "HEAVIEST_ENTRIES",
        int(purchases.customer_id.value_counts().quantile(0.9)),
    )
    cosines = compute_cosine_matrix(purchases, "customer_id", "stock_code")
    assert_neighbour_quality(
        similarity.approx_similar_customers(spark, data_dir),
        cosines,
        10,
        least_share=0.8,
        error=0,
    )


def test_bucketed_inner_product_search_matches_brute_force(spark, monkeypatch):
    for setting, value in {
        "LEADERS_PER_DIRECTION": 3,
        "SHELF_SIZE": 4,
        "QUERIES_PER_TILE": 10,
    }.items():
        monkeypatch.setattr(inner_products, setting, value)
    rng = np.random.default_rng(8)
    user_factors = rng.normal(size=(30, 3))
    item_factors = rng.normal(size=(60, 3)) * rng.random((60, 1))
    bought = rng.random((30, 60)) < 0.3
    bought[0, 2:], bought[1] = True, True
    item_rows = [(str(n), row) for n, row in enumerate(item_factors.tolist())]
    actual = factors.top_products_by_factors(
        literal_table(
            spark,
            enumerate(user_factors.tolist()),
            "customer_id bigint, features array<double>",
        ),
        literal_table(spark, item_rows, "stock_code string, features array<double>"),
        literal_table(
            spark,
            [(n, str(m)) for n, m in np.argwhere(bought)],
            "customer_id bigint, stock_code string",
        ),
        top_n=5,
        rank=3,
    )
    order = np.argsort(-user_factors @ item_factors.T)
    expected = [
        (n, rank, str(m))
        for n, row in enumerate(order)
        for rank, m in enumerate(row[~bought[n, row]][:5], 1)
    ]
    assert collect_sorted_rows(actual.drop("score")) == expected


def test_als_factors_are_independent_of_block_size(spark, monkeypatch):
    quantities = np.random.default_rng(4).integers(0, 4, (25, 12))
    purchases = [(n, str(m), quantities[n, m]) for n, m in np.argwhere(quantities)]
    matrix = literal_table(
        spark, purchases, "customer_id bigint, stock_code string, quantity bigint"
    )

    def fit_factors():
        tables = factors.fit_als_factors(matrix, rank=3, iterations=1)
        return [
            np.array(
                [row[1] for row in sorted(table.collect(), key=lambda row: int(row[0]))]
            )
            for table in tables
        ]

    user_factors, item_factors = fit_factors()
    confidence = 1 + factors.CONFIDENCE_PER_PURCHASE * np.log1p(quantities[0])
    is_bought = quantities[0] > 0
    lhs = (
        item_factors.T * confidence
    ) @ item_factors + factors.REGULARIZATION * is_bought.sum() * np.eye(3)
    np.testing.assert_allclose(
        user_factors[0], np.linalg.solve(lhs, item_factors.T @ (confidence * is_bought))
    )
    monkeypatch.setattr(factors, "CELLS_PER_BLOCK", 4)
    np.testing.assert_allclose(
        np.concatenate(fit_factors()),
        np.concatenate([user_factors, item_factors]),
        rtol=1e-9,
    )


def test_latent_factors_are_competitive_with_popularity_baseline(spark, large_shop):
    purchases, feed = (
        run_reference_sql(name, large_shop).to_pandas()
        for name in ("customer_product_quantities", "valid_feed_lines")
    )
    bought_later = set(zip(feed.customer_id, feed.stock_code, strict=True))
    histories = purchases.groupby("customer_id").stock_code.apply(set)
    best_sellers = (
        purchases.groupby("stock_code").quantity.sum().nlargest(1000).index.tolist()
    )
    baseline_hits = 0
    for customer, codes in histories.items():
        candidates = (code for code in best_sellers if code not in codes)
        baseline_hits += sum(
            (customer, next(candidates)) in bought_later for _ in range(5)
        )

    actual = (
        similarity.latent_factor_recommendations(spark, large_shop)
        .toPandas()
        .sort_values("rec_rank")
    )
    recs = list(zip(actual.customer_id, actual.stock_code, strict=True))
    grouped = actual.groupby("customer_id")
    assert grouped.stock_code.nunique().to_dict() == dict.fromkeys(histories.index, 5)
    assert not any(code in histories[customer] for customer, code in recs)
    assert (grouped.score.diff().dropna() <= 0).all()
    assert list(actual.bought_later) == [rec in bought_later for rec in recs]
    assert actual.bought_later.sum() >= 0.8 * baseline_hits
    assert (
        grouped.stock_code.apply(frozenset).value_counts().max() <= len(histories) / 5
    )
