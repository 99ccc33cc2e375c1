"""Collaborative filtering on the sparse customer-product matrix, stored as one row per non-zero entry."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillwise.functions.numbers import descending_score_key
from tillwise.operators import cosine, signatures
from tillwise.operators.components import connected_components
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import DEFAULT_TOP_N, SortKeys, top_per_group
from tillwise.sources.scratch import materialize

MATRIX_KEYS = ["customer_id", "stock_code"]
NUM_SIMILAR_CUSTOMERS = 10
STANDARD_ERROR = 0.1
HISTORY_CELLS_PER_TASK = 200_000
# Neighbour lists of this many top products are joined after partitioning by customer. Other products are joined before.
COMMON_PRODUCTS = 50_000

_SIMILAR_ITEM_COLUMNS = ("stock_code", "rec_rank", "recommended", "similarity")
_SIMILAR_CUSTOMER_COLUMNS = (
    "customer_id",
    "neighbour_rank",
    "neighbour_id",
    "similarity",
)


def build_purchase_matrix(lines: DataFrame) -> DataFrame:
    """Sum ``quantity`` per customer and product. Can also re-aggregate a union of matrices."""
    return (
        lines.filter(col("stock_code").isNotNull())
        .groupBy(*MATRIX_KEYS)
        .agg(F.sum("quantity").alias("quantity"))
    )


def sparsity(matrix: DataFrame) -> DataFrame:
    """Return the matrix dimensions, the number of non-zero cells and the fraction of empty cells."""
    num_customers = count_distinct("customer_id")
    num_products = count_distinct("stock_code")
    num_entries = count("*")
    return matrix.agg(
        num_customers.alias("customers"),
        num_products.alias("products"),
        num_entries.alias("filled_cells"),
        (
            1 - try_divide(num_entries, num_customers.cast("double") * num_products)
        ).alias("sparsity"),
    )


def item_similarities(matrix: DataFrame) -> DataFrame:
    """Compute the cosine similarity of each unordered pair of products that share a buyer."""
    return cosine.compute_all_pair_similarities(
        _to_vector_entries(matrix, "stock_code", "customer_id")
    ).toDF("item_a", "item_b", "similarity")


def similar_items(
    matrix: DataFrame,
    top_n: int | Column = DEFAULT_TOP_N,
    products: DataFrame | None = None,
    norms: DataFrame | None = None,
) -> DataFrame:
    """Return the nearest neighbours of every product, or of each ``stock_code`` in ``products``.

    ``top_n`` may be a column of ``products``. If ``norms`` holds the ``product_norms`` of the full matrix,
    ``matrix`` only needs to contain the customers who bought those products.
    """
    limits = (
        top_n
        if products is None
        else products.select("stock_code", lit(top_n)).toDF("vector", "depth")
    )
    vector_stats = norms and norms.selectExpr(
        "stock_code AS vector", "sqrt(squares) AS length", "buyers AS size"
    )
    return cosine.find_nearest_neighbours(
        _to_vector_entries(matrix, "stock_code", "customer_id"), limits, vector_stats
    ).toDF(*_SIMILAR_ITEM_COLUMNS)


def rank_similarities(
    similarities: DataFrame, top_n: int, products: DataFrame
) -> DataFrame:
    """Return ``similar_items`` for the given products from a precomputed ``item_similarities`` table."""
    symmetric_pairs = similarities.union(
        similarities.select("item_b", "item_a", "similarity")
    )
    queries = products.select(col("stock_code").alias("vector")).distinct()
    pairs = lookup(
        symmetric_pairs.toDF("vector", "neighbour", "similarity"),
        queries,
        ["vector"],
        ["neighbour"],
        "left_semi",
    )
    return cosine.select_top_neighbours(pairs, top_n).toDF(*_SIMILAR_ITEM_COLUMNS)


def product_norms(matrix: DataFrame) -> DataFrame:
    """Return each product's buyer count (``buyers``) and exact sum of squared quantities (``squares``)."""
    sum_of_squares = expr(
        "sum(CAST(quantity AS DECIMAL(18)) * CAST(quantity AS DECIMAL(18))) AS squares"
    )
    return matrix.groupBy("stock_code").agg(count("*").alias("buyers"), sum_of_squares)


def approximate_similar_items(
    matrix: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    standard_error: float = STANDARD_ERROR,
) -> DataFrame:
    """Approximate ``similar_items`` by scoring only the candidates selected from sampled co-purchases."""
    product_entries = _to_vector_entries(matrix, "stock_code", "customer_id")
    return cosine.find_approximate_neighbours(
        product_entries, top_n, standard_error
    ).toDF(*_SIMILAR_ITEM_COLUMNS)


def similar_customers(
    matrix: DataFrame, targets: DataFrame, top_n: int = NUM_SIMILAR_CUSTOMERS
) -> DataFrame:
    """Return the nearest neighbours of each ``customer_id`` in ``targets`` among all other customers."""
    queries = targets.select(col("customer_id").alias("vector"))
    similarities = cosine.score_queries(
        _to_vector_entries(matrix, "customer_id", "stock_code"), queries
    )
    return cosine.select_top_neighbours(similarities, top_n).toDF(
        *_SIMILAR_CUSTOMER_COLUMNS
    )


def approximate_similar_customers(
    matrix: DataFrame, top_n: int = NUM_SIMILAR_CUSTOMERS
) -> DataFrame:
    """Return approximate nearest neighbours for every customer. Cost is linear in the number of customers."""
    customer_entries = _to_vector_entries(matrix, "customer_id", "stock_code")
    return signatures.approx_nearest_neighbours(customer_entries, top_n).toDF(
        *_SIMILAR_CUSTOMER_COLUMNS
    )


def user_based_recommendations(
    matrix: DataFrame, neighbours: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend products a customer has not purchased, ranked by the units that similar customers bought."""
    neighbour_pairs = materialize(neighbours.select("neighbour_id", "customer_id"))
    neighbour_purchases = matrix.withColumnRenamed("customer_id", "neighbour_id")
    candidates = lookup(
        neighbour_purchases,
        neighbour_pairs,
        ["neighbour_id"],
        spread_by=["stock_code"],
        how="inner",
    )
    scores = candidates.groupBy(*MATRIX_KEYS).agg(F.sum("quantity").alias("score"))
    purchases = lookup(
        matrix,
        neighbour_pairs,
        ["customer_id"],
        spread_by=["stock_code"],
        how="left_semi",
    )
    return _select_top_unpurchased(
        scores, purchases, [-col("score"), "stock_code"], top_n
    )


def recommend_from_history(
    matrix: DataFrame, neighbours: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend unpurchased products, ranked by their summed similarity to the customer's purchases.

    Purchases are repartitioned by customer first, so the several times larger set of candidates is mostly
    generated and aggregated within one task. Very long histories stay distributed to avoid skew.
    """
    purchases, neighbours = materialize(matrix.select(*MATRIX_KEYS)), materialize(
        neighbours
    )
    num_partitions = max(
        purchases.sparkSession.sparkContext.defaultParallelism,
        math.ceil(purchases.count() / HISTORY_CELLS_PER_TASK),
    )
    skewed_customers = materialize(
        purchases.groupBy("customer_id")
        .count()
        .filter(col("count") > HISTORY_CELLS_PER_TASK)
    )
    buyer_counts = (
        purchases.groupBy("stock_code").count().orderBy(desc("count"), "stock_code")
    )
    popular_products = materialize(buyer_counts.limit(COMMON_PRODUCTS))
    candidate_code = col("recommended").alias("stock_code")
    grouped_neighbours = lookup(
        neighbours, popular_products, ["stock_code"], ["recommended"], "left_semi"
    ).groupBy("stock_code")
    neighbour_lists = materialize(
        grouped_neighbours.agg(
            collect_list(struct(candidate_code, "similarity")).alias("offers")
        )
    )

    def build_score_terms(join_type: str) -> DataFrame:
        history = lookup(
            purchases, skewed_customers, ["customer_id"], ["stock_code"], join_type
        )
        long_tail_purchases = lookup(
            history, popular_products, ["stock_code"], ["customer_id"], "left_anti"
        )
        candidates = lookup(
            long_tail_purchases, neighbours, ["stock_code"], ["customer_id"], "inner"
        )
        return candidates.select(
            "customer_id", candidate_code, "similarity"
        ).unionByName(history, allowMissingColumns=True)

    def rank_candidates(terms: DataFrame) -> DataFrame:
        sort_keys = [descending_score_key("score"), "stock_code"]
        ranked = top_per_group(
            _aggregate_history_scores(terms, neighbour_lists),
            ["customer_id"],
            sort_keys,
            top_n,
        )
        return ranked.select("customer_id", "rec_rank", "stock_code", "score")

    return rank_candidates(
        build_score_terms("left_anti").repartition(num_partitions, "customer_id")
    ).union(rank_candidates(build_score_terms("left_semi")))


def affinity_groups(matrix: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Group products into connected components of mutual recommendations, labelled by their lowest stock code."""
    endpoint_cols = ("stock_code", "recommended")
    pair_counts = neighbours.groupBy(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    ).count()
    mutual_edges = materialize(pair_counts.filter(col("count") == 2).drop("count"))
    degrees = (
        mutual_edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .count()
    )
    members = materialize(connected_components(mutual_edges).join(degrees, "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_code"), count("*").alias("group_size")
    )
    product_groups = lookup(
        members, groups, ["component"], spread_by=["node"]
    ).withColumnRenamed("node", "stock_code")
    return (
        matrix.select("stock_code")
        .distinct()
        .join(product_groups, "stock_code", "left")
        .select(
            "stock_code",
            coalesce("group_code", "stock_code").alias("group_code"),
            coalesce("group_size", lit(1)).alias("group_size"),
            coalesce("count", lit(0)).cast("int").alias("links"),
        )
    )


def _to_vector_entries(matrix: DataFrame, vector: str, axis: str) -> DataFrame:
    amount = col("quantity").cast("double")
    return matrix.select(
        col(vector).alias("vector"), col(axis).alias("axis"), amount.alias("amount")
    )


def _aggregate_history_scores(terms: DataFrame, lists: DataFrame) -> DataFrame:
    """Sum scores for unpurchased products. Terms with a null similarity are purchases, expanded using ``lists``."""
    is_purchase = col("similarity").isNull()
    original_term = array(struct("stock_code", "similarity"))
    expanded_terms = coalesce(
        when(is_purchase, concat(original_term, "offers")), original_term
    )
    return (
        lookup(terms, lists, ["stock_code"], spread_by=["customer_id"])
        .select("customer_id", inline(expanded_terms))
        .groupBy(*MATRIX_KEYS)
        .agg(
            F.sum("similarity").alias("score"), bool_or(is_purchase).alias("is_bought")
        )
        .filter("NOT is_bought")
    )


def _select_top_unpurchased(
    scores: DataFrame, matrix: DataFrame, sort_keys: SortKeys, top_n: int
) -> DataFrame:
    ranked = top_per_group(
        scores.join(matrix, MATRIX_KEYS, "left_anti"), ["customer_id"], sort_keys, top_n
    )
    return ranked.select("customer_id", "rec_rank", "stock_code", "score")
