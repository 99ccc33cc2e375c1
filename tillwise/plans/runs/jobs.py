"""End-to-end pipelines. The ledger is cleaned once, and all downstream steps read the stored result."""

from __future__ import annotations

from collections import ChainMap
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillwise.operators import collaborative, importance, model_evaluation, reports
from tillwise.operators.classifiers import DEFAULT_SETTINGS, FOREST, ModelSettings
from tillwise.operators.itemsets import MIN_SUPPORT
from tillwise.operators.list_evaluation import LIST_LENGTHS, REPORT_DECIMALS
from tillwise.operators.serving import HYBRID_MIN_SUPPORT, HybridRecommender
from tillwise.plans.evaluation.jobs import evaluate_on_holdout
from tillwise.plans.ledger.jobs import write_segmented_customers
from tillwise.plans.market_basket.jobs import write_rules
from tillwise.plans.prediction import training
from tillwise.plans.recommending.jobs import (
    prepare_hybrid,
    write_hybrid_recommendations,
)
from tillwise.plans.sales import Sales
from tillwise.session import run_concurrently
from tillwise.sources import csv_tables, files
from tillwise.sources.models import BEST_MODEL
from tillwise.sources.scratch import frees_scratch
from tillwise.sources.store import Store, row_counts

Tables = dict[str, DataFrame]


@frees_scratch
def full_analytics_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full pipeline, from raw invoice lines to reports, models, recommendations and their evaluation.

    Returns the name and row count of each table written. Every output is overwritten, so a
    partially failed run can be recovered by rerunning it.
    """
    store, sales = _initialize_run(spark, data_dir, output_dir, needs_matrix=True)

    def run_customer_steps() -> tuple[Tables, training.Training, DataFrame | None]:
        return run_concurrently(
            spark,
            lambda: {
                **_write_customer_tables(store, sales),
                **_write_summary_reports(store, sales),
            },
            lambda: training.train_and_save_best(store, sales.experiment, settings),
            lambda: model_evaluation.evaluate_temporal_split(
                sales.dated_customers, settings
            ),
        )

    def run_product_steps() -> tuple[Tables, HybridRecommender]:
        tables, recommender = _write_product_tables(store, sales, HYBRID_MIN_SUPPORT)
        evaluation = evaluate_on_holdout(sales)
        tables["recommender_evaluation"] = store.write_report(
            "recommender_evaluation", evaluation, REPORT_DECIMALS
        )
        return tables, recommender

    (customer_tables, trained, temporal_metrics), (product_tables, recommender) = (
        run_concurrently(spark, run_customer_steps, run_product_steps)
    )
    forest = trained.models[FOREST]
    importance_steps = [
        partial(training.write_impurity_importance, store, forest),
        partial(
            training.write_permutation_importance, store, forest, sales.experiment.test
        ),
    ]
    critical_evaluation, recommendations, *_ = run_concurrently(
        spark,
        lambda: training.write_critical_evaluation(
            store, sales.experiment, forest, temporal_metrics
        ),
        lambda: write_hybrid_recommendations(store, recommender),
        *(
            importance_steps
            if trained.best == FOREST
            else [partial(training.empty_importance_reports, store)]
        ),
    )
    model_tables = {
        "train_repeat_buyer_models": trained.comparison,
        "critical_evaluation": critical_evaluation,
        "hybrid_recommendations": recommendations,
    }
    return row_counts(
        ChainMap(
            model_tables,
            product_tables,
            customer_tables,
            {"clean_transactions": sales.lines},
        )
    )


@frees_scratch
def walkthrough_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the pipeline without reports or evaluations and return one row of summary metrics."""
    store, sales = _initialize_run(spark, data_dir, output_dir, needs_matrix=True)
    _, trained, (tables, recommender) = run_concurrently(
        spark,
        lambda: _write_customer_tables(store, sales),
        lambda: training.train_and_save_best(store, sales.experiment, settings),
        lambda: _write_product_tables(store, sales, MIN_SUPPORT),
    )
    recommendations = write_hybrid_recommendations(store, recommender)
    return reports.stage_counts(sales.customers).withColumns(
        {
            "rule_count": tables["association_rules"].agg(count("*")).scalar(),
            "best_model": lit(trained.best),
            "best_f1": trained.comparison.agg(F.max("f1")).scalar(),
            "recommended_customers": recommendations.agg(count("*")).scalar(),
        }
    )


@frees_scratch
def csv_results_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write cleaned lines, customer features, rules and both feature importance tables, then export them as CSV."""
    store, sales = _initialize_run(spark, data_dir, output_dir)

    def write_importances() -> None:
        forest = training.saved_forest(store, sales.experiment, settings)
        store.write(training.IMPURITY, importance.impurity_importance(forest))
        store.write(
            training.PERMUTATION,
            importance.permutation_importance(forest, sales.experiment.test),
        )

    run_concurrently(
        spark,
        write_importances,
        lambda: store.write("customer_features", sales.customers),
        lambda: write_rules(store, sales.rules()),
    )
    return export_from_stored_tables(spark, store.folder)


@frees_scratch
def export_from_stored_tables(
    spark: SparkSession, output_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Export five stored tables losslessly to CSV, then read each export back and return its content statistics.

    Feature importance tables fall back to those stored in a saved model's directory.
    """
    store = Store(spark, output_dir)
    tables = {
        name: store.read(name)
        for name in ("clean_transactions", "customer_features", "association_rules")
    }
    for name in training.IMPORTANCE_COLUMNS:
        candidate_paths = (
            name,
            f"{BEST_MODEL}/{name}",
            f"{training.SAVED_FOREST}/{name}",
        )
        tables[name] = training.most_important_first(
            store.read(next(filter(store.has, candidate_paths), name))
        )

    def export_table(name: str) -> DataFrame:
        path = files.join_path(report_dir or store.path("reports"), name)
        if files.qualify_path(spark, path) == files.qualify_path(
            spark, store.path(name)
        ):
            raise ValueError(
                f"The export would replace the table {path}; choose another report folder"
            )
        csv_tables.write_csv(tables[name], path)
        return reports.compute_content_stats(
            name, csv_tables.read_csv(spark, path, tables[name].schema)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(export_table, name) for name in tables]),
    )


def _initialize_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    needs_matrix: bool = False,
) -> tuple[Store, Sales]:
    lines = Sales.from_ledger(spark, data_dir).lines
    store = Store(spark, output_dir)
    return store, Sales(store.write("clean_transactions", lines), needs_matrix)


def _write_customer_tables(store: Store, sales: Sales) -> Tables:
    features = store.write("customer_features", sales.customers)
    segments = store.write(
        "customer_segments", write_segmented_customers(store, features)
    )
    return {"customer_features": features, "customer_segments": segments}


def _write_summary_reports(store: Store, sales: Sales) -> Tables:
    summaries = {
        "top_countries_revenue": reports.top_countries(sales.lines),
        "monthly_revenue": reports.monthly_revenue(sales.lines),
        "repeat_buyer_balance": reports.repeat_buyer_balance(sales.customers),
    }
    return {name: store.write_report(name, df) for name, df in summaries.items()}


def _write_product_tables(
    store: Store, sales: Sales, hybrid_support: float
) -> tuple[Tables, HybridRecommender]:
    """Write rules and similarities, then build the hybrid recommender from the same itemsets and similarities."""
    max_top_n = max(LIST_LENGTHS)

    def write_similarities() -> DataFrame:
        table = store.write(
            "item_similarity_matrix", collaborative.item_similarities(sales.matrix)
        )
        sales.first_product_neighbours(max_top_n, table)
        return table

    rules, similarities, _ = run_concurrently(
        store.spark,
        lambda: write_rules(store, sales.rules()),
        write_similarities,
        lambda: sales.first_products,
    )
    tables = {"association_rules": rules, "item_similarity_matrix": similarities}
    return tables, prepare_hybrid(sales, hybrid_support, max_top_n)
