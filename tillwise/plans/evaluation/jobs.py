"""Jobs that evaluate the built-in recommenders and the lists served by external recommenders."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwise.operators import (
    cleaning,
    collaborative,
    list_evaluation,
    lists,
    popularity,
    serving,
    splits,
)
from tillwise.operators.list_evaluation import LIST_LENGTHS, REPORT_DECIMALS
from tillwise.operators.moments import max_timestamp
from tillwise.operators.ranking import DEFAULT_TOP_N
from tillwise.plans.recommending.jobs import serve_from_logged_predictions
from tillwise.plans.sales import Sales
from tillwise.session import run_concurrently
from tillwise.sources.scratch import frees_scratch, materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import read_table

logger = logging.getLogger(__name__)

SAMPLE_SIZE = 1000


@frees_scratch
def customer_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out 20% of customers and write the test and train transactions to separate tables."""
    store = Store(spark, output_dir)
    lines = Sales.from_ledger(spark, data_dir).lines
    customers, is_test = _build_holdout(lines)
    store.write_all(
        {
            "test_transactions": lambda: lines.filter(is_test),
            "train_transactions": lambda: lines.filter(~is_test),
        }
    )
    return customers.select(
        "customer_id", splits.side(is_test).alias("side"), "line_count"
    )


@frees_scratch
def recommender_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate best sellers, association rules and item similarity on held-out customers at k = 5 and k = 10.

    The rules and similarities are the production ones, trained on all customers. This data leakage inflates
    their scores; ``leak_free_recommender_evaluation`` shows by how much.
    """
    evaluation = evaluate_on_holdout(Sales.from_ledger(spark, data_dir))
    return Store(spark, output_dir).write_report(
        "recommender_evaluation", evaluation, REPORT_DECIMALS
    )


@frees_scratch
def leak_free_recommender_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the three recommenders with the held-out customers' purchases excluded from training."""
    evaluation = evaluate_on_holdout(Sales.from_ledger(spark, data_dir), leak_free=True)
    return Store(spark, output_dir).write_report(
        "leak_free_recommender_evaluation", evaluation, REPORT_DECIMALS
    )


def best_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best recommender at k = 5, by precision and by lift."""
    return list_evaluation.best_recommenders(
        evaluate_on_holdout(Sales.from_ledger(spark, data_dir))
    )


def next_period_hybrid_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the hybrid recommender against a best-seller baseline on purchases made after the ledger ends."""
    sales = Sales.from_ledger(spark, data_dir)

    def load_next_period_purchases() -> DataFrame:
        feed_lines = cleaning.valid_lines(read_table(spark, data_dir, "invoice_feed"))
        next_period_lines = feed_lines.filter(
            col("invoice_date") > max_timestamp(sales.lines, "invoice_date")
        )
        return materialize(collaborative.build_purchase_matrix(next_period_lines))

    served, purchases = run_concurrently(
        spark,
        lambda: serve_from_logged_predictions(sales, data_dir),
        load_next_period_purchases,
    )
    return list_evaluation.evaluate_against_best_sellers(
        served, popularity.best_sellers(sales.units), purchases
    )


def list_ranking_metrics(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Score every served list by precision, recall, lift, NDCG and average precision."""
    served = read_table(spark, data_dir, "served_lists")
    recommendations = served.select(
        "list_id",
        "customer_id",
        lit(k).alias("k"),
        col("stock_codes").alias("products"),
    )
    matrix = Sales.from_ledger(spark, data_dir).matrix
    return list_evaluation.score_lists(
        recommendations, matrix, list_evaluation.count_sold_products(matrix)
    ).drop("customer_id", "k")


def compare_recommenders(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compare external recommenders on all customers by coverage and by the mean and spread of their scores."""
    return _compare_served_lists(spark, data_dir, k, None).drop("test_customers")


def sampled_recommender_comparison(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_N,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Compare external recommenders on a deterministic sample of customers."""
    return _compare_served_lists(spark, data_dir, k, sample_size).withColumnRenamed(
        "test_customers", "sampled"
    )


def popularity_comparison(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compare per-country and global best sellers on held-out customers."""
    sales = Sales.from_ledger(spark, data_dir)
    customers, matrix = run_concurrently(
        spark, lambda: sales.activity, lambda: sales.matrix
    )
    is_test = splits.held_out(customers)
    train_units = Sales(sales.lines.filter(~is_test)).units
    test_customers = customers.filter(is_test).withColumn("top_n", lit(k))

    def recommend_by_country(requests: DataFrame) -> DataFrame:
        return serving.serve_country_requests(requests, train_units, "customer_id")

    def recommend_globally(requests: DataFrame) -> DataFrame:
        best_sellers = lists.gather(lists.overall_entries(train_units, k)).select(
            "entries.recommended"
        )
        return requests.withColumn("products", best_sellers.scalar())

    recommendations = list_evaluation.run_recommenders(
        {
            "popularity_country": recommend_by_country,
            "popularity_global": recommend_globally,
        },
        test_customers,
    )
    return list_evaluation.compare_recommenders(
        materialize(recommendations), test_customers, matrix, k
    ).drop("test_customers")


def evaluate_on_holdout(sales: Sales, leak_free: bool = False) -> DataFrame:
    """Compute holdout metrics. With ``leak_free``, rules and similarities are also trained without test customers."""
    spark, max_k = sales.spark, max(LIST_LENGTHS)
    (customers, is_test), matrix, first_products = run_concurrently(
        spark,
        lambda: _build_holdout(sales.lines),
        lambda: sales.matrix,
        lambda: sales.first_products,
    )
    if customers.filter(is_test).isEmpty():
        logger.warning(
            "There are no test customers, so the recommender evaluation is skipped"
        )
        return list_evaluation.empty_evaluation(spark)

    def compute_similar_items() -> DataFrame:
        if leak_free:
            return materialize(
                collaborative.similar_items(
                    matrix.filter(~is_test), max_k, first_products.filter(is_test)
                )
            )
        return sales.first_product_neighbours(max_k)

    rules, neighbours, test_customers, purchases, num_products = run_concurrently(
        spark,
        (Sales(sales.lines.filter(~is_test)) if leak_free else sales).rules,
        compute_similar_items,
        lambda: materialize(
            customers.filter(is_test).join(first_products, "customer_id", "left")
        ),
        lambda: materialize(matrix.filter(is_test)),
        lambda: list_evaluation.count_sold_products(matrix),
    )
    candidate_lists = lists.gather(
        lists.overall_entries(matrix.filter(~is_test), max_k),
        lists.rule_entries(rules, max_k),
        lists.similarity_entries(neighbours),
    )
    return list_evaluation.evaluate_sources(
        test_customers, candidate_lists, purchases, num_products
    )


def _build_holdout(lines: DataFrame) -> tuple[DataFrame, Column]:
    customers = materialize(
        lines.groupBy("customer_id").agg(count("*").alias("line_count"))
    )
    return customers, splits.held_out(customers)


def _compare_served_lists(
    spark: SparkSession, data_dir: str, k: int, sample_size: int | None
) -> DataFrame:
    sales = Sales.from_ledger(spark, data_dir)

    def select_test_customers() -> DataFrame:
        customers = materialize(sales.lines.select("customer_id").distinct())
        return (
            customers
            if sample_size is None
            else customers.filter(splits.sample_condition(customers, sample_size))
        )

    recommendations, test_customers, matrix = run_concurrently(
        spark,
        lambda: materialize(
            list_evaluation.get_latest_lists(
                read_table(spark, data_dir, "served_lists")
            )
        ),
        select_test_customers,
        lambda: sales.matrix,
    )
    return list_evaluation.compare_recommenders(
        recommendations, test_customers, matrix, k
    )
