"""Build and summarise baskets, the distinct products of each invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lit,
    nullif,
    sort_array,
    when,
)

from tillwise.functions.text import strip


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    """Trim ``stock_code`` and keep the lines that have an invoice number and a non-empty stock code."""
    trimmed = lines.withColumn("stock_code", strip("stock_code"))
    return trimmed.filter(col("invoice_no").isNotNull() & (col("stock_code") != ""))


def basket_items(lines: DataFrame) -> DataFrame:
    """Return the basket-product matrix in sparse form: one row per ``invoice_no`` and ``stock_code``."""
    return filter_basket_lines(lines).select("invoice_no", "stock_code").distinct()


def build_baskets(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Collect the distinct ``products`` of each invoice. Duplicates are dropped before the shuffle."""
    products = sort_array(collect_set("stock_code")).alias("products")
    return (
        filter_basket_lines(lines)
        .groupBy("invoice_no")
        .agg(products, *extra_aggregates)
    )


def basket_statistics(lines: DataFrame) -> DataFrame:
    """Return the invoice count, the mean lines per invoice, and the dimensions of the basket-product matrix."""
    invoice_lines = lines.filter(col("invoice_no").isNotNull()).withColumn(
        "code", nullif(strip("stock_code"), lit(""))
    )
    subtotals = (
        invoice_lines.withColumn("has_code", col("code").isNotNull())
        .groupingSets([["invoice_no"], ["code"]], "invoice_no", "code")
        .agg(count("*").alias("lines"), bool_or("has_code").alias("is_basket"))
    )
    is_invoice = col("invoice_no").isNotNull()
    return subtotals.agg(
        count("invoice_no").alias("invoices"),
        avg(when(is_invoice, col("lines"))).alias("mean_lines"),
        count_if(is_invoice & col("is_basket")).alias("baskets"),
        count("code").alias("basket_products"),
    )
