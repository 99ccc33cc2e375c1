"""Market basket analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tillwise.functions.text import join_codes
from tillwise.operators import baskets, customers, lists, rules
from tillwise.operators.itemsets import MIN_SUPPORT
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import DEFAULT_TOP_N
from tillwise.operators.rules import MIN_CONFIDENCE
from tillwise.plans.sales import Sales
from tillwise.sources.scratch import frees_scratch
from tillwise.sources.store import Store
from tillwise.sources.tables import read_table

SWEPT_SUPPORTS = (0.005, 0.01, 0.03)
SWEPT_CONFIDENCES = (0.3, 0.5, 0.7)


@frees_scratch
def transaction_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one basket of distinct products per invoice."""
    baskets_df = baskets.build_baskets(Sales.from_ledger(spark, data_dir).lines).select(
        "invoice_no",
        join_codes("products").alias("products"),
        size("products").alias("product_count"),
    )
    return Store(spark, output_dir).write("transaction_baskets", baskets_df)


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse basket-by-product matrix, with one row per product in each basket."""
    return baskets.basket_items(Sales.from_ledger(spark, data_dir).lines)


def basket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the basket count, basket size statistics and product count."""
    return baskets.basket_statistics(Sales.from_ledger(spark, data_dir).lines)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine all itemsets that meet the ``min_support`` threshold."""
    itemsets = Sales.from_ledger(spark, data_dir).itemsets(min_support)
    return itemsets.table.select(
        join_codes("items").alias("itemset"),
        size("items").alias("product_count"),
        "baskets",
        itemsets.support().alias("support"),
    )


@frees_scratch
def association_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine and write the association rules that meet the support and confidence thresholds."""
    return write_rules(
        Store(spark, output_dir),
        Sales.from_ledger(spark, data_dir).rules(min_support, min_confidence),
    )


def top_association_rules(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` rules by confidence."""
    top_rules = rules.format_rules_as_text(
        rules.top_rules(Sales.from_ledger(spark, data_dir).rules(), top_n)
    )
    return top_rules.select(
        "rule_rank", "antecedents", "consequents", "support", "confidence", "lift"
    )


def rule_recommendations(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the recommendations from the strongest rules for each antecedent product."""
    return rules.rule_recommendations(
        Sales.from_ledger(spark, data_dir).rules(), top_n
    ).drop("min_length")


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule counts and customer coverage over a grid of support and confidence thresholds."""
    sales = Sales.from_ledger(spark, data_dir)
    sweep = rules.threshold_sweep(
        sales.itemsets(min(SWEPT_SUPPORTS)),
        customers.first_products(sales.lines),
        SWEPT_SUPPORTS,
        SWEPT_CONFIDENCES,
    )
    return sweep.select(
        F.round(col("min_support") * 1000).cast("int").alias("support_permille"),
        F.round(col("min_confidence") * 100).cast("int").alias("confidence_pct"),
        "itemsets",
        "rule_count",
        "trigger_products",
        "covered_customers",
    )


def checkout_cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return "customers also bought" recommendations, with product names, for each shopping cart."""
    carts = lists.deduplicate_valid_requests(
        read_table(spark, data_dir, "rec_requests").filter(size("cart") > 0), "cart"
    )
    recommendations = rules.cart_recommendations(
        carts, Sales.from_ledger(spark, data_dir).rules()
    )
    catalog = read_table(spark, data_dir, "product_catalog")
    enriched = lookup(
        recommendations, catalog, ["stock_code"], spread_by=["request_id"]
    )
    return enriched.select(
        "request_id", "rec_rank", "stock_code", "product_name", "confidence"
    )


def write_rules(store: Store, rules_df: DataFrame) -> DataFrame:
    """Write the rules table and a human-readable copy, even if there are no rules."""
    report = rules.format_rules_as_text(rules_df).select(
        "antecedents", "consequents", *rules.RULE_METRICS
    )
    return store.write_report("association_rules", report)
