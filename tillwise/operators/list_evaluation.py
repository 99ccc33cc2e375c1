"""Evaluate recommendation lists against customer purchases.

``purchases`` is a materialized table with one row per ``customer_id`` and relevant ``stock_code``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    size,
    stddev_pop,
    struct,
    when,
)

from tillwise.functions import metrics
from tillwise.functions.numbers import safe_divide
from tillwise.operators import lists, serving
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import DEFAULT_TOP_N, latest_per_group
from tillwise.session import run_concurrently
from tillwise.sources.tables import literal_table

RANKING_METRICS = ("precision_at_k", "recall_at_k", "lift", "ndcg_at_k", "map_at_k")
LIST_LENGTHS = (5, 10)
REPORT_DECIMALS = 4
CUSTOMERS_PER_TASK = 200_000

# Display name of each list source, in tie-breaking order.
RECOMMENDER_NAMES = {
    lists.OVERALL: "Popularity-based",
    lists.RULES: "Market Basket (Apriori)",
    lists.SIMILARITY: "Collaborative Filtering (Item-based)",
}

Recommender = Callable[[DataFrame], DataFrame]


def count_sold_products(purchases: DataFrame) -> int:
    """Count the distinct products sold, which form the candidate pool for the random baseline."""
    return purchases.select("stock_code").distinct().count()


def score_lists(
    recs: DataFrame, purchases: DataFrame, assortment: int = 0
) -> DataFrame:
    """Replace the ``products`` array with ``n_relevant``, ``hits`` and the ranking metrics at each row's ``k``.

    The other columns of ``recs``, including ``customer_id``, must uniquely identify a list. Lift is
    relative to a random baseline over ``assortment`` products, and is 0 if that is omitted.
    Lists are exploded and joined to purchases to avoid collecting a customer's purchases into a set.
    """
    keys = [column for column in recs.columns if column != "products"]
    entries = recs.select(
        *keys, expr("posexplode_outer(slice(products, 1, k)) AS (index, stock_code)")
    )
    positions = expr(
        "sort_array(collect_list(index + 1) FILTER (WHERE quantity IS NOT NULL)) AS positions"
    )
    matched = (
        lookup(entries, purchases, ["customer_id", "stock_code"], spread_by=keys)
        .groupBy(*keys)
        .agg(positions)
    )
    relevant_counts = purchases.groupBy("customer_id").agg(count("*").alias("relevant"))
    hits = col("positions")
    n_relevant = coalesce("relevant", lit(0))
    k = col("k")
    precision = metrics.precision_at_k(hits, k)
    return lookup(matched, relevant_counts, ["customer_id"], spread_by=keys).select(
        *keys,
        n_relevant.alias("n_relevant"),
        size(hits).alias("hits"),
        precision.alias("precision_at_k"),
        metrics.recall_at_k(hits, n_relevant).alias("recall_at_k"),
        metrics.lift(precision, metrics.random_baseline(lit(assortment), k)).alias(
            "lift"
        ),
        metrics.ndcg_at_k(hits, n_relevant, k).alias("ndcg_at_k"),
        metrics.average_precision_at_k(hits, n_relevant, k).alias("map_at_k"),
    )


def get_latest_lists(served: DataFrame) -> DataFrame:
    """Return the latest list for each non-null recommender and customer, even if that list is empty."""
    valid = served.filter(col("recommender").isNotNull())
    latest = latest_per_group(
        valid, ["recommender", "customer_id"], by=["served_at", "list_id"]
    )
    return latest.select(
        "recommender", "customer_id", col("stock_codes").alias("products")
    )


def run_recommenders(
    recommenders: Mapping[str, Recommender], customers: DataFrame
) -> DataFrame:
    """Run each recommender and union the results for ``compare_recommenders``.

    Each recommender maps ``customers`` to a DataFrame of ``customer_id, products``.
    """
    ids = customers.select("customer_id")
    results = [
        ids.join(recommend(customers), "customer_id", "left").select(
            lit(name), "customer_id", "products"
        )
        for name, recommend in recommenders.items()
    ]
    return reduce(DataFrame.union, results).toDF(
        "recommender", "customer_id", "products"
    )


def compare_recommenders(
    recs: DataFrame, customers: DataFrame, purchases: DataFrame, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute each recommender's coverage of the test ``customers`` and its metric means and standard deviations.

    ``recs`` has at most one list per ``recommender`` and customer. Empty lists only reduce coverage.
    """
    n_customers, n_products = run_concurrently(
        recs.sparkSession, customers.count, lambda: count_sold_products(purchases)
    )
    non_empty_recs = recs.filter(size("products") > 0).join(
        customers, "customer_id", "left_semi"
    )
    metric_names = RANKING_METRICS[:3]
    summary = (
        score_lists(non_empty_recs.withColumn("k", lit(k)), purchases, n_products)
        .groupBy("recommender")
        .agg(
            count("*").alias("n_evaluated"),
            safe_divide(count("*"), lit(n_customers)).alias("coverage"),
            *[avg(metric).alias(metric) for metric in metric_names],
            *[stddev_pop(metric).alias(f"{metric}_std") for metric in metric_names],
        )
    )
    recommenders = (
        recs.select("recommender")
        .distinct()
        .withColumn("test_customers", lit(n_customers).cast("bigint"))
    )
    return recommenders.join(summary, "recommender", "left").fillna(
        0, ["n_evaluated", "coverage", *metric_names]
    )


def evaluate_sources(
    customers: DataFrame,
    rec_lists: DataFrame,
    purchases: DataFrame,
    assortment: int,
    lengths: Sequence[int] = LIST_LENGTHS,
) -> DataFrame:
    """Compute mean metrics and coverage for the popularity, rule and similarity recommenders, without fallback.

    ``customers`` holds the test customers, with their first product, if any, in ``stock_code``.
    """
    n_customers = customers.count()
    source = col("source")
    # Each small row explodes into dozens of list entries, so size partitions by row count rather than bytes.
    n_partitions = max(
        customers.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_customers / CUSTOMERS_PER_TASK),
    )
    requests = (
        customers.repartition(n_partitions, "customer_id")
        .withColumn("source", explode(lit(list(RECOMMENDER_NAMES))))
        .withColumn("top_n", explode(lit(list(lengths))))
    )
    key = when(source == lists.OVERALL, "").otherwise(col("stock_code"))
    name = coalesce(
        *[
            when(source == list_source, name)
            for list_source, name in RECOMMENDER_NAMES.items()
        ]
    )
    recs = (
        lists.join_lists(requests, rec_lists, source, key, ["customer_id"])
        .filter("products IS NOT NULL")
        .select(
            name.alias("recommender"),
            col("top_n").alias("k"),
            "customer_id",
            "products",
        )
    )
    coverage = safe_divide(count("*"), lit(n_customers)).alias("coverage")
    by_recommender = score_lists(recs, purchases, assortment).groupBy(
        "recommender", "k"
    )
    return by_recommender.agg(
        *[avg(metric).alias(metric) for metric in RANKING_METRICS], coverage
    )


def empty_evaluation(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``evaluate_sources``."""
    metric_fields = ", ".join(
        f"{name} double" for name in (*RANKING_METRICS, "coverage")
    )
    return literal_table(spark, [], f"recommender string, k int, {metric_fields}")


def best_recommenders(evaluation: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Select the best recommender by precision and by lift, with scores rounded as in the report."""
    scores = evaluation.filter(col("k") == k).unpivot(
        ["recommender", "coverage"], ["precision_at_k", "lift"], "criterion", "score"
    )
    tie_breaker = array_position(
        lit(list(RECOMMENDER_NAMES.values())), col("recommender")
    )
    sort_key = struct(bround("score", REPORT_DECIMALS), -tie_breaker)
    best = max_by(struct("recommender", "score", "coverage"), sort_key)
    return (
        scores.groupBy("criterion")
        .agg(best.alias("winner"))
        .select("criterion", "winner.*")
    )


def evaluate_against_best_sellers(
    served: DataFrame,
    best_sellers: DataFrame,
    purchases: DataFrame,
    k: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Compute mean metrics per method for customers with ``purchases``.

    The precision of the top ``k`` best sellers is included as a baseline.
    """
    buyers = served.join(
        purchases.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    recs = buyers.select("customer_id", "method", lit(k).alias("k"), "products")
    scored = score_lists(recs, purchases)
    # Safe to broadcast: at most k rows.
    popular = broadcast(best_sellers.filter(col("rec_rank") <= k))
    popular_hits = (
        purchases.join(popular, "stock_code", "left_semi")
        .groupBy("customer_id")
        .count()
    )
    return (
        scored.join(popular_hits, "customer_id", "left")
        .withColumn("method", serving.explode_method_with_total())
        .groupBy("method")
        .agg(
            count("*").alias("customers"),
            *[
                avg(metric).alias(metric)
                for metric in RANKING_METRICS
                if metric != "lift"
            ],
            avg(safe_divide(col("count"), lit(k))).alias("popularity_precision"),
        )
    )
