"""Serving logic for the hybrid recommender and for simpler storefront requests.

The hybrid recommender routes each customer to the most personalised method their history supports:

    new or not predicted to repeat    best sellers of their country
    early                             association rules on their first product
    established                       products similar to their first product
    no personalised list found        overall best sellers
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)

from tillwise.functions import stages
from tillwise.functions.numbers import safe_divide
from tillwise.operators import lists
from tillwise.operators.joins import lookup
from tillwise.operators.lists import COUNTRY, OVERALL, RULES, SIMILARITY
from tillwise.operators.ranking import DEFAULT_TOP_N
from tillwise.sources.scratch import materialize

HYBRID_MIN_SUPPORT = 0.03
HOME_COUNTRY = "United Kingdom"
COLD_START = "cold_start"

# Method names reported in responses: one per list source, plus a fallback when no personalised list is found.
METHODS = {
    COUNTRY: "popularity_country",
    RULES: "apriori",
    SIMILARITY: "collaborative_filtering",
}
FALLBACK_METHOD = "popularity_fallback"
ALL_METHODS = "all"

# Maps each recommendation list on a product page to its source.
PRODUCT_LISTS = {"similar_products": SIMILARITY, "also_bought": RULES}


@dataclass(frozen=True)
class HybridRecommender:
    """A recommender backed by each customer's first product and the materialized ``build_hybrid_lists`` output."""

    first_products: DataFrame
    stock: DataFrame

    def for_customers(
        self, customers: DataFrame, top_n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return ``method`` and ``products`` per customer. Requires ``invoices``, ``country`` and ``predicted``."""
        routed_requests = _with_routing_columns(
            _build_customer_profiles(customers, self.first_products).withColumn(
                "top_n", lit(top_n)
            )
        )
        return serve_hybrid_requests(routed_requests, self.stock, ["customer_id"])


def build_hybrid_lists(
    units: DataFrame, rules: DataFrame, neighbours: DataFrame, depth: lists.Depth
) -> DataFrame:
    """Build and materialize the overall, country, rule-based and similarity recommendation lists."""
    personalised_entries = lists.rule_entries(rules, depth), lists.similarity_entries(
        neighbours
    )
    return lists.build_lists_with_fallback(
        units, depth, lists.country_entries(units, depth), *personalised_entries
    )


def route_requests(
    requests: DataFrame,
    customers: DataFrame,
    first_products: DataFrame,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Add each request's ``source`` and ``list_key``. Unknown customers get the home country's best sellers."""
    enriched_requests = lookup(
        requests,
        _build_customer_profiles(customers, first_products),
        ["customer_id"],
        spread_by=["request_id"],
    )
    is_unknown = col("is_repeat_predicted").isNull()
    defaults = {"stage": COLD_START, "country": home_country}
    filled_columns = {
        name: when(is_unknown, value).otherwise(col(name))
        for name, value in defaults.items()
    }
    return _with_routing_columns(enriched_requests.withColumns(filled_columns))


def serve_hybrid_requests(
    routed_requests: DataFrame, rec_lists: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return ``method`` and ``products`` for each routed request, limited to that request's ``top_n``."""
    method = when(col("is_fallback") & (col("source") != COUNTRY), FALLBACK_METHOD)
    for source, name in METHODS.items():
        method = method.when(col("source") == source, name)
    recommendations = lists.serve_lists(routed_requests, rec_lists, id_columns)
    return recommendations.select(
        *id_columns, "is_repeat_predicted", "stage", method.alias("method"), "products"
    )


def serve_country_requests(
    requests: DataFrame, units: DataFrame, id_column: str = "request_id"
) -> DataFrame:
    """Return best sellers for each request's ``country``, or overall ones if it has no sales, as marked by ``source``."""
    routed_requests = requests.withColumns(
        {"source": lit(COUNTRY), "list_key": col("country")}
    )
    depths = lists.get_required_depths(routed_requests)
    rec_lists = lists.build_lists_with_fallback(
        units, depths, lists.country_entries(units, depths)
    )
    source = when(col("is_fallback"), OVERALL).otherwise(COUNTRY)
    return lists.serve_lists(routed_requests, rec_lists, [id_column]).select(
        id_column, source.alias("source"), "products"
    )


def product_answers(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``similar_products`` and ``also_bought`` for the ``stock_code`` of each request; null if there are none."""
    sources = explode(lit(list(PRODUCT_LISTS.values()))).alias("source")
    depths = lists.get_required_depths(
        requests.select(sources, col("stock_code").alias("list_key"), "top_n")
    )
    rec_lists = materialize(lists.gather(lists.limit_to_depths(entries, depths)))
    for name, source in PRODUCT_LISTS.items():
        recommendations = lists.join_lists(
            requests, rec_lists, lit(source), col("stock_code"), ["request_id"]
        )
        requests = recommendations.drop("source").withColumnRenamed("products", name)
    return requests


def explode_method_with_total() -> Column:
    """Explode each row into two: one for its own method and one for the ``ALL_METHODS`` total."""
    return explode(array("method", lit(ALL_METHODS)))


def method_mix(recommendations: DataFrame) -> DataFrame:
    """Count customers by stage and method, with each group's share of all customers."""
    stage = coalesce("stage", lit("unknown")).alias("stage")
    counts = materialize(
        recommendations.groupBy(stage, "method").agg(count("*").alias("customers"))
    )
    return counts.withColumn(
        "share", col("customers") / counts.agg(F.sum("customers")).scalar()
    )


def diversity(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute catalog coverage and list diversity metrics for each method."""
    # Many customers get the same list, so deduplicate the lists and weight each by its customer count.
    distinct_lists = materialize(
        recommendations.groupBy("method", "products").agg(count("*").alias("customers"))
    )
    list_items = distinct_lists.withColumn("stock_code", explode("products"))
    catalog_products = catalog.select(
        "stock_code", "department", lit(True).alias("in_catalog")
    )
    list_items = lookup(
        list_items, catalog_products, ["stock_code"], spread_by=["products"]
    )

    department_stats = (
        list_items.groupBy("method", "products", "customers")
        .agg(count_distinct("department").alias("departments"))
        .withColumn("method", explode_method_with_total())
        .groupBy("method")
        .agg(
            F.sum("customers").alias("customers"),
            expr("sum(departments * customers) AS departments"),
        )
    )
    coverage_stats = (
        list_items.withColumn("method", explode_method_with_total())
        .groupBy("method", "stock_code", "in_catalog")
        .agg(F.sum("customers").alias("shown"))
        .groupBy("method")
        .agg(
            F.sum("shown").alias("slots"),
            count("*").alias("distinct_products"),
            count("in_catalog").alias("catalog_products"),
            F.max("shown").alias("most_shown"),
        )
    )
    return department_stats.join(coverage_stats, "method").select(
        "method",
        "customers",
        "slots",
        "distinct_products",
        safe_divide(col("catalog_products"), catalog.agg(count("*")).scalar()).alias(
            "catalog_coverage"
        ),
        (col("most_shown") / col("slots")).alias("top_product_share"),
        (col("departments") / col("customers")).alias("mean_departments"),
    )


def _build_customer_profiles(
    customers: DataFrame, first_products: DataFrame
) -> DataFrame:
    """Build the customer attributes used for routing. A null prediction defaults to 0 (not a repeat buyer)."""
    first_product_codes = first_products.select(
        "customer_id", col("stock_code").alias("first_product")
    )
    return customers.join(first_product_codes, "customer_id", "left").select(
        "customer_id",
        coalesce("predicted", lit(0)).alias("is_repeat_predicted"),
        stages.stage(col("invoices")).alias("stage"),
        "country",
        "first_product",
    )


def _with_routing_columns(profiles: DataFrame) -> DataFrame:
    use_country_list = ~col("is_repeat_predicted").eqNullSafe(1) | (
        col("stage") == stages.NEW
    )
    source = (
        when(use_country_list, COUNTRY)
        .when(col("stage") == stages.EARLY, RULES)
        .otherwise(SIMILARITY)
    )
    list_key = when(use_country_list, col("country")).otherwise(col("first_product"))
    return profiles.withColumns({"source": source, "list_key": list_key})
