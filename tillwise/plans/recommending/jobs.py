"""Jobs that generate popularity-based or hybrid recommendations for customers and requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwise.functions.text import join_codes
from tillwise.operators import (
    collaborative,
    lists,
    model_evaluation,
    popularity,
    serving,
)
from tillwise.operators.classifiers import DEFAULT_SETTINGS, ModelSettings
from tillwise.operators.ranking import DEFAULT_TOP_N
from tillwise.operators.serving import (
    HOME_COUNTRY,
    HYBRID_MIN_SUPPORT,
    HybridRecommender,
)
from tillwise.plans.incremental.tables import CustomerTable
from tillwise.plans.market_basket.jobs import write_rules
from tillwise.plans.prediction.training import train_and_save_best
from tillwise.plans.sales import Sales
from tillwise.session import run_concurrently
from tillwise.sources.models import load_model
from tillwise.sources.schemas import CLEAN_TRANSACTIONS, CUSTOMER_FEATURES
from tillwise.sources.scratch import frees_scratch, materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import read_table

ROUTING_MODEL = "crm_rules"
SAMPLE_CUSTOMERS = 5


def popularity_global(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the best sellers by units sold, the fallback for every recommender."""
    return popularity.best_sellers(Sales.from_ledger(spark, data_dir).lines, top_n)


def popularity_by_country(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the best sellers per country, which are recommended to new customers."""
    return popularity.best_sellers_by_country(
        Sales.from_ledger(spark, data_dir).lines, top_n
    )


def country_popularity_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request with its country's best sellers, falling back to global ones if the country has no sales."""
    requests = lists.deduplicate_valid_requests(
        read_table(spark, data_dir, "rec_requests"), "country"
    )
    return _format_recommendations(
        serving.serve_country_requests(
            materialize(requests), Sales.from_ledger(spark, data_dir).units
        )
    )


@frees_scratch
def hybrid_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict repeat buyers, then recommend by popularity, rules or similarity based on each customer's stage."""
    store = Store(spark, output_dir)
    sales = Sales(
        store.write("clean_transactions", Sales.from_ledger(spark, data_dir).lines),
        needs_matrix=True,
    )

    def write_features_and_train_model() -> None:
        store.write("customer_features", sales.customers)
        train_and_save_best(store, sales.experiment, settings)

    _, recommender = run_concurrently(
        spark, write_features_and_train_model, lambda: prepare_hybrid(sales)
    )
    return write_hybrid_recommendations(store, recommender)


@frees_scratch
def recommend_from_stored_tables(
    spark: SparkSession, output_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend products to all customers using previously saved transactions, customer features and best model."""
    store = Store(spark, output_dir)
    predictions = _predict_with_saved_model(store)
    recommender = prepare_hybrid(
        Sales(store.read("clean_transactions", CLEAN_TRANSACTIONS)), top_n=top_n
    )
    return _write_with_sample(store, recommender.for_customers(predictions, top_n))


@frees_scratch
def recommendation_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh all recommendations from the feed, first generating them from the ledger if none are stored."""
    store = Store(spark, output_dir)
    if not store.has("hybrid_recommendations"):
        hybrid_recommendations(spark, data_dir, store.folder, settings)
    return refresh_from_stored_tables(spark, data_dir, store.folder)


@frees_scratch
def refresh_from_stored_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge new sales, rescore with the saved model, rebuild all recommendations, and flag those that changed.

    Updated tables are written to ``refreshed/``. The job is idempotent: the original run's model and
    tables are left unchanged, and each message is merged exactly once.
    """
    store = Store(spark, output_dir)
    model = load_model(store)
    stored_recs = store.read("hybrid_recommendations")
    ledger = store.read("clean_transactions", CLEAN_TRANSACTIONS)
    customer_table = CustomerTable(store)
    customer_table.catch_up(lambda: ledger, read_table(spark, data_dir, "invoice_feed"))
    sales = Sales(ledger.unionByName(customer_table.merged_lines()))
    refresh_store = Store(spark, store.path("refreshed"))

    rules, neighbours, features, *_ = run_concurrently(
        spark,
        lambda: materialize(sales.rules(HYBRID_MIN_SUPPORT)),
        lambda: refresh_store.write(
            "similar_items", collaborative.similar_items(sales.matrix)
        ),
        lambda: refresh_store.write(
            "customer_features", customer_table.read().drop("merge_status")
        ),
        lambda: refresh_store.write(
            "popularity_global", popularity.best_sellers(sales.units)
        ),
        lambda: refresh_store.write(
            "popularity_by_country", popularity.best_sellers_by_country(sales.units)
        ),
        lambda: sales.first_products,
    )
    write_rules(refresh_store, rules)
    candidate_lists = serving.build_hybrid_lists(
        sales.units, rules, neighbours, DEFAULT_TOP_N
    )
    new_recs = _format_recommendations(
        HybridRecommender(sales.first_products, candidate_lists).for_customers(
            model.predict(features)
        )
    )

    prev_col = col("previous_recommendations")
    status = (
        when(prev_col.isNull(), "inserted")
        .when(prev_col != col("recommendations"), "changed")
        .otherwise("kept")
    )
    prev_recs = stored_recs.select(
        "customer_id", col("recommendations").alias("previous_recommendations")
    )
    recs_with_status = new_recs.join(prev_recs, "customer_id", "left").withColumn(
        "list_status", status
    )
    return refresh_store.write("hybrid_recommendations", recs_with_status)


@frees_scratch
def hybrid_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = ROUTING_MODEL,
) -> DataFrame:
    """Write hybrid recommendations for all customers, routed by another system's logged predictions."""
    recs = serve_from_logged_predictions(
        Sales.from_ledger(spark, data_dir), data_dir, model
    )
    return Store(spark, output_dir).write(
        "hybrid_routing", _format_recommendations(recs)
    )


@frees_scratch
def hybrid_request_serving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = ROUTING_MODEL,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Serve a batch of requests with the hybrid recommender, including cold-start handling for unknown visitors."""
    sales = Sales.from_ledger(spark, data_dir)
    responses = _serve_requests(
        sales,
        data_dir,
        lambda: _load_logged_predictions(sales, data_dir, model),
        home_country,
    )
    return Store(spark, output_dir).write("hybrid_request_serving", responses)


@frees_scratch
def answer_from_stored_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Serve a batch of requests using previously saved transactions, customer features and best model."""
    store = Store(spark, output_dir)
    predictions = _predict_with_saved_model(store)
    sales = Sales(store.read("clean_transactions", CLEAN_TRANSACTIONS))
    return store.write(
        "hybrid_answers",
        _serve_requests(sales, data_dir, lambda: predictions, home_country),
    )


def recommendation_mix(
    spark: SparkSession, data_dir: str, model: str = ROUTING_MODEL
) -> DataFrame:
    """Count customers by lifecycle stage and recommendation method."""
    return serving.method_mix(
        serve_from_logged_predictions(
            Sales.from_ledger(spark, data_dir), data_dir, model
        )
    )


def recommendation_diversity(
    spark: SparkSession, data_dir: str, model: str = ROUTING_MODEL
) -> DataFrame:
    """Measure each method's catalog coverage and list diversity to detect filter bubbles."""
    recs = serve_from_logged_predictions(
        Sales.from_ledger(spark, data_dir), data_dir, model
    )
    return serving.diversity(recs, read_table(spark, data_dir, "product_catalog"))


def prepare_hybrid(
    sales: Sales, min_support: float = HYBRID_MIN_SUPPORT, top_n: int = DEFAULT_TOP_N
) -> HybridRecommender:
    """Build a hybrid recommender with candidate lists of up to ``top_n`` products for all customers."""
    sources = run_concurrently(
        sales.spark,
        lambda: sales.units,
        lambda: materialize(sales.rules(min_support)),
        lambda: sales.first_product_neighbours(top_n),
    )
    return HybridRecommender(
        sales.first_products, serving.build_hybrid_lists(*sources, top_n)
    )


def serve_from_logged_predictions(
    sales: Sales, data_dir: str, model: str = ROUTING_MODEL
) -> DataFrame:
    """Return each customer's hybrid recommendations as an array, routed by the logged predictions of ``model``."""
    predictions, recommender = run_concurrently(
        sales.spark,
        lambda: _load_logged_predictions(sales, data_dir, model),
        lambda: prepare_hybrid(sales),
    )
    return recommender.for_customers(predictions)


def write_hybrid_recommendations(
    store: Store, recommender: HybridRecommender
) -> DataFrame:
    """Write recommendations for all stored customers, routed by the saved best model's predictions."""
    return _write_with_sample(
        store, recommender.for_customers(_predict_with_saved_model(store))
    )


def _serve_requests(
    sales: Sales, data_dir: str, predict: Callable[[], DataFrame], home_country: str
) -> DataFrame:
    """Serve requests, building only the candidate lists they need, each up to its maximum requested length."""
    requests = lists.deduplicate_valid_requests(
        read_table(sales.spark, data_dir, "rec_requests"), "customer_id"
    )
    predictions, first_products, matrix, units, rules = run_concurrently(
        sales.spark,
        predict,
        lambda: sales.first_products,
        lambda: sales.matrix,
        lambda: sales.units,
        lambda: sales.rules(HYBRID_MIN_SUPPORT),
    )
    routed_requests = materialize(
        serving.route_requests(requests, predictions, first_products, home_country)
    )
    depths = lists.get_required_depths(routed_requests)
    products = depths.filter(col("source") == lists.SIMILARITY).withColumnRenamed(
        "list_key", "stock_code"
    )
    candidate_lists = serving.build_hybrid_lists(
        units,
        rules,
        collaborative.similar_items(matrix, col("depth"), products),
        depths,
    )
    return _format_recommendations(
        serving.serve_hybrid_requests(
            routed_requests, candidate_lists, ["request_id", "customer_id"]
        )
    )


def _predict_with_saved_model(store: Store) -> DataFrame:
    return load_model(store).predict(store.read("customer_features", CUSTOMER_FEATURES))


def _load_logged_predictions(sales: Sales, data_dir: str, model: str) -> DataFrame:
    predictions = read_table(sales.spark, data_dir, "repeat_guesses").filter(
        col("model") == model
    )
    customers = sales.activity.select("customer_id", "invoices", "country")
    return materialize(
        customers.join(
            model_evaluation.get_latest_predictions(predictions), "customer_id", "left"
        )
    )


def _write_with_sample(store: Store, recs: DataFrame) -> DataFrame:
    stored_recs = store.write("hybrid_recommendations", _format_recommendations(recs))
    store.write_csv(
        "hybrid_recommendations_sample",
        stored_recs.orderBy("customer_id").limit(SAMPLE_CUSTOMERS),
    )
    return stored_recs


def _format_recommendations(recs: DataFrame) -> DataFrame:
    return recs.withColumn("recommendations", join_codes("products")).drop("products")
