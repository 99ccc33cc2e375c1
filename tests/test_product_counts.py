"""Tests for shuffle volume when counting distinct products per customer, using synthetic invoice lines."""

import pytest

from tests.shuffles import get_shuffle_write_bytes
from tests.support import SMALL_MODEL_SETTINGS, collect_sorted_rows
from tillwise.operators import customers
from tillwise.plans.runs.jobs import full_analytics_run
from tillwise.plans.sales import Sales
from tillwise.sources.scratch import materialize


@pytest.fixture(scope="module")
def lines(spark):
    """Return invoice lines in which customer 0 has only null stock codes."""
    return materialize(
        spark.range(60_000).selectExpr(
            "id % 20 AS customer_id",
            "string(id % 40) AS invoice_no",
            "if(id % 20 = 0, NULL, string(pmod(hash(id), 50000))) AS stock_code",
            "if(id % 7 = 0, NULL, 'France') AS country",
            "1 AS quantity",
            "2D AS total_price",
            "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS invoice_date",
        )
    )


def collect_with_shuffle_bytes(spark, build_df):
    bytes_before = get_shuffle_write_bytes(spark)
    return (
        collect_sorted_rows(build_df()),
        get_shuffle_write_bytes(spark) - bytes_before,
    )


def test_reusing_purchase_matrix_reduces_shuffle_for_product_counts(spark, lines):
    sales = Sales(lines, needs_matrix=True)
    assert not sales.matrix.isEmpty()
    actual, shuffle_bytes = collect_with_shuffle_bytes(spark, lambda: sales.customers)
    expected, baseline_bytes = collect_with_shuffle_bytes(
        spark, lambda: customers.customer_features(lines)
    )
    assert actual == expected and len(actual) == 20
    assert shuffle_bytes < baseline_bytes / 10


def test_full_run_counts_products_from_purchase_matrix(
    spark, empty_shop, written_plans
):
    assert (
        full_analytics_run(spark, empty_shop, settings=SMALL_MODEL_SETTINGS).count()
        == 12
    )
    [count_plan] = [
        plan
        for plan in written_plans.values()
        if "AS unique_products" in plan and "Aggregate" in plan
    ]
    assert "stock_code" not in count_plan
