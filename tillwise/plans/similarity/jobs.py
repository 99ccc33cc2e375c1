"""Collaborative filtering jobs for similarities and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions import stages
from tillwise.operators import cleaning, collaborative, customers, factors
from tillwise.operators.collaborative import (
    MATRIX_KEYS,
    NUM_SIMILAR_CUSTOMERS,
    STANDARD_ERROR,
)
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import DEFAULT_TOP_N
from tillwise.plans.sales import Sales
from tillwise.session import run_concurrently
from tillwise.sources.scratch import frees_scratch, materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import read_table


@frees_scratch
def customer_product_quantities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the non-zero entries of the customer-product matrix."""
    matrix = collaborative.build_purchase_matrix(
        Sales.from_ledger(spark, data_dir).lines
    )
    return Store(spark, output_dir).write("customer_product_quantities", matrix)


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimensions and sparsity of the customer-product matrix."""
    return collaborative.sparsity(
        collaborative.build_purchase_matrix(Sales.from_ledger(spark, data_dir).lines)
    )


@frees_scratch
def item_similarity_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cosine similarity of every product pair with at least one buyer in common."""
    similarities = collaborative.item_similarities(
        Sales.from_ledger(spark, data_dir).matrix
    )
    return Store(spark, output_dir).write("item_similarity_matrix", similarities)


@frees_scratch
def similar_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write the ``top_n`` most similar products for each product."""
    neighbours = collaborative.similar_items(
        Sales.from_ledger(spark, data_dir).matrix, top_n
    )
    return Store(spark, output_dir).write("similar_items", neighbours)


def approx_similar_items(
    spark: SparkSession,
    data_dir: str,
    top_n: int = DEFAULT_TOP_N,
    standard_error: float = STANDARD_ERROR,
) -> DataFrame:
    """Find each product's approximate nearest neighbours by sampling co-purchases instead of scoring all pairs."""
    return collaborative.approximate_similar_items(
        Sales.from_ledger(spark, data_dir).matrix, top_n, standard_error
    )


def approx_similar_customers(
    spark: SparkSession, data_dir: str, top_n: int = NUM_SIMILAR_CUSTOMERS
) -> DataFrame:
    """Find each customer's approximate nearest neighbours without comparing all pairs."""
    return collaborative.approximate_similar_customers(
        Sales.from_ledger(spark, data_dir).matrix, top_n
    )


def similar_customers(
    spark: SparkSession, data_dir: str, top_n: int = NUM_SIMILAR_CUSTOMERS
) -> DataFrame:
    """Find each campaign customer's exact nearest neighbours, as used for user-based recommendations."""
    targets = read_table(spark, data_dir, "campaign_targets")
    return collaborative.similar_customers(
        Sales.from_ledger(spark, data_dir).matrix, targets, top_n
    )


def user_based_recommendations(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend unpurchased products to each campaign customer based on their ten most similar customers."""
    matrix = Sales.from_ledger(spark, data_dir).matrix
    neighbours = collaborative.similar_customers(
        matrix, read_table(spark, data_dir, "campaign_targets")
    )
    return collaborative.user_based_recommendations(matrix, neighbours, top_n)


def full_history_recommendations(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend products to established customers from their full purchase history, not just their first product."""
    sales = Sales.from_ledger(spark, data_dir)
    is_established = stages.stage(col("invoices")) == stages.ESTABLISHED
    established_ids, neighbours = run_concurrently(
        spark,
        lambda: materialize(
            customers.invoice_counts(sales.lines)
            .filter(is_established)
            .select("customer_id")
        ),
        lambda: materialize(collaborative.similar_items(sales.matrix)),
    )
    histories = lookup(
        sales.matrix,
        established_ids,
        ["customer_id"],
        spread_by=["stock_code"],
        how="left_semi",
    )
    return collaborative.recommend_from_history(histories, neighbours, top_n)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that recommend one another to identify closed recommendation clusters."""
    matrix = Sales.from_ledger(spark, data_dir).matrix
    return collaborative.affinity_groups(matrix, collaborative.similar_items(matrix))


def latent_factor_recommendations(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend unpurchased products using latent factors, and flag those bought later in the invoice feed."""
    recommendations = factors.recommend_from_factors(
        Sales.from_ledger(spark, data_dir).matrix, top_n
    )
    feed = collaborative.build_purchase_matrix(
        cleaning.valid_lines(read_table(spark, data_dir, "invoice_feed"))
    )
    bought_later = col("quantity").isNotNull().alias("bought_later")
    return recommendations.join(feed, MATRIX_KEYS, "left").select(
        *recommendations.columns, bought_later
    )
