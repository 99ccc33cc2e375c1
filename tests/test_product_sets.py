"""Tests for aggregating distinct products per customer, using synthetic invoice lines."""

import re

import pytest
from pyspark.sql.functions import count, count_distinct

from tests.support import get_formatted_plan, collect_sorted_rows
from tillwise.operators import customers


@pytest.fixture
def lines(spark, monkeypatch):
    """Return invoice lines skewed towards customer 9, with only null stock codes for customer 0."""
    monkeypatch.setattr(customers, "LINES_PER_SET", 100, raising=False)
    return spark.range(3000).selectExpr(
        "least(id % 100, 9) AS customer_id",
        "string(id % 200) AS invoice_no",
        "if(id % 100 = 0, NULL, string(pmod(hash(id), 1500))) AS stock_code",
        "'France' AS country",
        "1 AS quantity",
        "2D AS total_price",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS invoice_date",
    )


def shuffles_single_products(plan):
    return "stock_code" in "".join(re.findall(r"\) Exchange\nInput (.*)", plan))


def test_counting_products_preserves_order_of_small_customer_table(lines):
    assert [
        row["customer_id"] for row in customers.customer_features(lines).collect()
    ] == list(range(10))


def test_product_counts_use_bounded_sets_without_per_product_shuffle(
    lines, written_plans
):
    product_counts = customers.customer_features(lines).select(
        "customer_id", "unique_products"
    )
    assert written_plans and not any(
        map(shuffles_single_products, written_plans.values())
    )
    assert collect_sorted_rows(product_counts) == collect_sorted_rows(
        lines.groupBy("customer_id").agg(count_distinct("stock_code"))
    )
    line_counts = lines.groupBy("customer_id").agg(count("*").alias("line_count"))
    assert (
        customers._collect_product_sets(lines, line_counts, ["customer_id"])
        .filter("size(products) > 100")
        .isEmpty()
    )


def test_customer_facts_deduplicate_products_without_per_product_shuffle(lines):
    facts = customers.customer_facts(lines)
    assert not shuffles_single_products(get_formatted_plan(facts))
    expected = (
        lines.filter("stock_code IS NOT NULL")
        .select("customer_id", "stock_code")
        .distinct()
    )
    assert collect_sorted_rows(
        facts.filter("stock_code IS NOT NULL").select(*expected.columns)
    ) == collect_sorted_rows(expected)
    features_from_facts = customers.features_from_totals(
        customers.customer_totals(facts)
    )
    assert collect_sorted_rows(features_from_facts) == collect_sorted_rows(
        customers.customer_features(lines)
    )
