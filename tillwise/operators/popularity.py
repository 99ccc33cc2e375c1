"""Popularity-based recommendations (best sellers) for customers with little purchase history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.operators.ranking import DEFAULT_TOP_N, top_per_group, top_rows


def units_sold(lines: DataFrame) -> DataFrame:
    """Sum units per country and product. Both rankings accept this small aggregate in place of invoice lines."""
    return _sum_units(lines, "country", "stock_code")


def best_seller_sort_keys() -> list[Column | str]:
    """Return sort keys for quantity descending, with ties broken by stock code ascending."""
    return [-col("quantity"), "stock_code"]


def best_sellers(sales: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top_n`` products by total units sold."""
    return top_rows(_sum_units(sales, "stock_code"), best_seller_sort_keys(), top_n)


def best_sellers_by_country(sales: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top_n`` products by units sold in each destination country."""
    units = _sum_units(
        sales.filter(col("country").isNotNull()), "country", "stock_code"
    )
    top_products = top_per_group(units, ["country"], best_seller_sort_keys(), top_n)
    return top_products.select("country", "rec_rank", "stock_code", "quantity")


def _sum_units(sales: DataFrame, *keys: str) -> DataFrame:
    return (
        sales.filter(col("stock_code").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("quantity"))
    )
