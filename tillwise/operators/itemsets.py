"""Frequent itemset mining over baskets. An itemset is a sorted array of stock codes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, try_divide

from tillwise.functions.numbers import to_fraction
from tillwise.operators.baskets import filter_basket_lines
from tillwise.operators.joins import lookup
from tillwise.sources.scratch import materialize

MIN_SUPPORT = 0.01


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets: a table of ``items`` with the number of ``baskets`` containing each itemset."""

    table: DataFrame
    basket_count: int

    def support(self, baskets_column: str = "baskets") -> Column:
        """Return the count in ``baskets_column`` as a fraction of all baskets."""
        return try_divide(col(baskets_column), lit(self.basket_count))

    def reaches(self, min_support: float) -> Column:
        """Check whether ``baskets`` meets ``min_support``, comparing integers so the boundary is included exactly."""
        return col("baskets") >= _min_support_count(min_support, self.basket_count)

    def at_least(self, min_support: float) -> Itemsets:
        """Filter to the itemsets that mining with this higher ``min_support`` would return."""
        return Itemsets(self.table.filter(self.reaches(min_support)), self.basket_count)


def frequent_itemsets(lines: DataFrame, min_support: float = MIN_SUPPORT) -> Itemsets:
    """Find all itemsets, of any size, that occur in at least ``min_support`` of the baskets.

    The first scan counts baskets and lines per product. Only products with enough lines can be
    frequent, so the second scan builds baskets from those alone. There are at most (lines per
    basket / ``min_support``) such products, which bounds the basket size.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    basket_lines = filter_basket_lines(lines).select("invoice_no", "stock_code")
    counts = materialize(
        basket_lines.groupingSets(
            [["invoice_no"], ["stock_code"]], "invoice_no", "stock_code"
        )
        .count()
        .groupBy("stock_code")
        .agg(count("invoice_no").alias("baskets"), F.sum("count").alias("lines"))
    )
    # The single row with a null stock code holds the totals over all invoices.
    totals = counts.filter("stock_code IS NULL").first()
    basket_count = totals["baskets"] if totals else 0
    min_count = _min_support_count(min_support, basket_count)
    candidates = counts.filter(col("lines") >= min_count).select("stock_code")
    baskets = (
        lookup(
            basket_lines,
            candidates,
            ["stock_code"],
            spread_by=["invoice_no"],
            how="left_semi",
        )
        .groupBy("invoice_no")
        .agg(expr("sort_array(collect_set(stock_code)) AS basket"))
    )
    return Itemsets(_run_apriori(baskets, min_count), basket_count)


def _run_apriori(baskets: DataFrame, min_count: int) -> DataFrame:
    """Find the itemsets in at least ``min_count`` baskets using Apriori, counting two itemset sizes per pass.

    Each frequent itemset in a basket is materialized as a row, with the basket's later products in ``rest``.
    Extensions are aggregated map-side, so a task shuffles at most one row per candidate itemset.
    Unlike FP-growth, no task has to hold all the baskets containing a product.
    """
    prefixes = materialize(
        baskets.selectExpr("slice(basket, 1, 0) AS items", "basket AS rest")
    )
    levels = []
    while True:
        extended_by_one = _extend_itemsets(prefixes)
        extended_by_two = _extend_itemsets(extended_by_one)
        counts = (
            extended_by_one.union(extended_by_two)
            .groupBy("items")
            .agg(count("*").alias("baskets"))
        )
        levels.append(materialize(counts.filter(col("baskets") >= min_count)))
        itemset_size = 2 * len(levels)
        # A larger frequent itemset would have more than ``itemset_size`` frequent subsets of this size.
        if levels[-1].filter(size("items") == itemset_size).count() <= itemset_size:
            return reduce(DataFrame.union, levels)
        prefixes = materialize(
            lookup(
                extended_by_two.filter("size(rest) > 0"),
                levels[-1],
                ["items"],
                ["rest"],
                how="left_semi",
            )
        )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    exploded = prefixes.selectExpr("*", "posexplode(rest) AS (place, product)")
    return exploded.selectExpr(
        "items || array(product) AS items", "slice(rest, place + 2, size(rest)) AS rest"
    )


def _min_support_count(min_support: float, basket_count: int) -> int:
    return max(1, math.ceil(to_fraction(min_support) * basket_count))
