"""Repeat-buyer prediction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.operators import (
    classifiers,
    customers,
    importance,
    model_evaluation,
    splits,
)
from tillwise.operators.classifiers import (
    DEFAULT_SETTINGS,
    FOREST,
    LOGISTIC,
    TREE,
    Classifier,
    Experiment,
    ModelSettings,
)
from tillwise.operators.model_inputs import DEFAULT_COLUMNS, NUMERIC_INPUTS, ModelInputs
from tillwise.plans.incremental.tables import CustomerTable
from tillwise.plans.prediction import training
from tillwise.plans.prediction.training import SAVED_FOREST, saved_forest
from tillwise.plans.sales import Sales
from tillwise.session import run_concurrently
from tillwise.sources.models import load_model, save_model
from tillwise.sources.schemas import CUSTOMER_FEATURES
from tillwise.sources.scratch import frees_scratch, materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import read_table


def stratified_customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 customer split stratified by label, with class weights that balance the training set."""
    split = splits.stratified_split(materialize(_load_labels(spark, data_dir)))
    weight = splits.class_weight(splits.training_class_sizes(split))
    return split.select(
        "customer_id", "repeat_buyer", "side", weight.alias("class_weight")
    )


def temporal_customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers by last purchase date: the earliest 70% for training and the latest 30% for testing."""
    lines = Sales.from_ledger(spark, data_dir).lines
    last_purchases = lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase")
    )
    return splits.temporal_split(materialize(last_purchases))


@frees_scratch
def scaled_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's standardized features and write the fitted preprocessing parameters."""
    split = splits.stratified_split(Sales.from_ledger(spark, data_dir).customers)
    inputs = ModelInputs.fit(split)
    Store(spark, output_dir).write("model_inputs", inputs.to_table())
    return inputs.compact_matrix(split)


def first_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate first-visit features for repeat buyers, for cold-start evaluation."""
    return customers.simulate_first_visit_features(
        Sales.from_ledger(spark, data_dir).customers
    )


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer feature snapshots as of 180 and 90 days ago, labelled by whether the customer returned."""
    return customers.point_in_time_features(Sales.from_ledger(spark, data_dir).lines)


def tenure_rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the "tenure > 0" baseline to show how much model performance comes from one leaky feature."""
    return model_evaluation.score_tenure_baseline(
        splits.stratified_split(Sales.from_ledger(spark, data_dir).activity)
    )


def tenure_free_repeat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression without tenure to measure the predictive power of the remaining features."""
    split = splits.stratified_split(Sales.from_ledger(spark, data_dir).customers)
    experiment = Experiment(
        split, [column for column in DEFAULT_COLUMNS if column != "tenure_days"]
    )
    return _fit_and_predict(experiment, LOGISTIC, DEFAULT_SETTINGS)


def logistic_repeat_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a class-weighted logistic regression and return its test set predictions."""
    return _fit_and_predict(
        Sales.from_ledger(spark, data_dir).experiment, LOGISTIC, settings
    )


def decision_tree_repeat_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a class-weighted decision tree and return its test set predictions."""
    return _fit_and_predict(
        Sales.from_ledger(spark, data_dir).experiment, TREE, settings
    )


def random_forest_repeat_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a class-weighted random forest and return its test set predictions."""
    return _fit_and_predict(
        Sales.from_ledger(spark, data_dir).experiment, FOREST, settings
    )


@frees_scratch
def train_repeat_buyer_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train three repeat-buyer classifiers, compare them on held-out customers and save the best."""
    experiment = Sales.from_ledger(spark, data_dir).experiment
    return training.train_and_save_best(
        Store(spark, output_dir), experiment, settings
    ).comparison


@frees_scratch
def critical_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate the random forest on a random split, a temporal split and first-visit (cold-start) features."""
    sales = Sales.from_ledger(spark, data_dir)
    forest, temporal_metrics = run_concurrently(
        spark,
        lambda: sales.experiment.fit(FOREST, settings),
        lambda: model_evaluation.evaluate_temporal_split(
            sales.dated_customers, settings
        ),
    )
    return training.write_critical_evaluation(
        Store(spark, output_dir), sales.experiment, forest, temporal_metrics
    )


@frees_scratch
def forest_impurity_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank the saved random forest's features by impurity-based importance."""
    store = Store(spark, output_dir)
    experiment = Sales.from_ledger(spark, data_dir).experiment
    return training.write_impurity_importance(
        store, saved_forest(store, experiment, settings), SAVED_FOREST
    )


@frees_scratch
def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure the drop in the saved random forest's test set F1 when each feature is permuted."""
    store = Store(spark, output_dir)
    experiment = Sales.from_ledger(spark, data_dir).experiment
    forest = saved_forest(store, experiment, settings)
    return training.write_permutation_importance(
        store, forest, experiment.test, SAVED_FOREST
    )


@frees_scratch
def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the ledger, merge the feed into the customer table, and score all customers with the reloaded model."""
    store = Store(spark, output_dir)
    sales = Sales.from_ledger(spark, data_dir)
    customer_table = CustomerTable(store)
    run_concurrently(
        spark,
        lambda: training.train_and_save_best(store, sales.experiment, settings),
        lambda: customer_table.catch_up_by_month(
            lambda: sales.lines, read_table(spark, data_dir, "invoice_feed")
        ),
    )
    return _write_scores(store, load_model(store), customer_table.read())


@frees_scratch
def score_from_stored_tables(
    spark: SparkSession,
    model_dir: str,
    customers_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a stored customer table with a previously saved model, without retraining."""
    return _write_scores(
        Store(spark, output_dir),
        *_load_model_and_customers(spark, model_dir, customers_dir),
    )


@frees_scratch
def saved_model_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save a random forest, merge the feed, and evaluate the model on current customers outside its training set."""
    store = Store(spark, output_dir)
    sales = Sales.from_ledger(spark, data_dir)
    customer_table = CustomerTable(store)
    run_concurrently(
        spark,
        lambda: save_model(store, sales.experiment.fit(FOREST, settings), SAVED_FOREST),
        lambda: customer_table.catch_up(
            lambda: sales.lines, read_table(spark, data_dir, "invoice_feed")
        ),
    )
    train_customers = sales.experiment.customers.filter(col("side") == splits.TRAIN)
    store.write(
        "reviewed_customers",
        customer_table.read().join(train_customers, "customer_id", "left_anti"),
    )
    return review_from_stored_tables(
        spark, store.path(SAVED_FOREST), store.path("reviewed_customers"), store.folder
    )


@frees_scratch
def review_from_stored_tables(
    spark: SparkSession,
    model_dir: str,
    customers_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Report a saved model's F1, feature importance and feature drift on a stored customer table."""
    model, features = _load_model_and_customers(spark, model_dir, customers_dir)
    store = Store(spark, output_dir)
    scored, perm_importance, drift = run_concurrently(
        spark,
        lambda: _write_scores(store, model, features),
        lambda: importance.permutation_importance(model, features),
        lambda: model.inputs.drift(features),
    )
    metrics = model_evaluation.compute_metrics(
        scored.withColumnRenamed("is_repeat_predicted", "predicted")
    ).first()
    report = drift.join(importance.impurity_importance(model), "feature").drop(
        "importance_rank"
    )
    summary_columns = {
        "customers": lit(metrics["customers"]).cast("bigint"),
        "f1": lit(metrics["f1"]),
    }
    return store.write_report(
        "saved_model_review",
        report.join(perm_importance, "feature").withColumns(summary_columns),
    )


def out_of_time_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat purchases within 90 days, training on one snapshot and testing on a later one."""
    snapshots = materialize(point_in_time_training_set(spark, data_dir))
    scored = classifiers.predict_propensity(
        snapshots, ["invoices", *NUMERIC_INPUTS], "returned"
    )
    return scored.select("customer_id", "returned", "probability")


def first_invoice_repeat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat buyers from the actual first invoice only, a cold-start case the main classifier cannot handle."""
    lines = Sales.from_ledger(spark, data_dir).lines
    split, first_invoices = run_concurrently(
        spark,
        lambda: splits.stratified_split(materialize(customers.invoice_counts(lines))),
        lambda: materialize(customers.first_invoice_features(lines)),
    )
    feature_columns = ["age_days", "line_count", "items", "total_spend"]
    scored = classifiers.predict_propensity(
        materialize(first_invoices.join(split, "customer_id")),
        feature_columns,
        "repeat_buyer",
    )
    return scored.select("customer_id", "age_days", "repeat_buyer", "probability")


@frees_scratch
def classifier_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the predictions logged by other systems against the ground-truth labels."""
    scores = model_evaluation.compare_logged_predictions(
        read_table(spark, data_dir, "repeat_guesses"), _load_labels(spark, data_dir)
    )
    return training.write_comparison(
        Store(spark, output_dir), "classifier_comparison", scores, prefix="classifier"
    )


@frees_scratch
def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each logged classifier's per-class precision, recall and F1, with accuracy and averages."""
    report = model_evaluation.classification_reports(
        _score_logged_models(spark, data_dir)
    )
    return Store(spark, output_dir).write_report("classification_report", report)


def classifier_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged classifier's confusion matrix of actual versus predicted class."""
    return model_evaluation.confusion_matrices(_score_logged_models(spark, data_dir))


def classifier_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged classifiers' metrics in long format for plotting, one row per model and metric."""
    return model_evaluation.unpivot_metrics(_score_logged_models(spark, data_dir))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.invoice_counts(Sales.from_ledger(spark, data_dir).lines)


def _score_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_evaluation.score_logged_predictions(
        read_table(spark, data_dir, "repeat_guesses"), _load_labels(spark, data_dir)
    )


def _fit_and_predict(
    experiment: Experiment, model_name: str, settings: ModelSettings
) -> DataFrame:
    scored = experiment.fit(model_name, settings).score(experiment.test)
    return scored.select("customer_id", "repeat_buyer", "probability", "predicted")


def _load_model_and_customers(
    spark: SparkSession, model_dir: str, customers_dir: str
) -> tuple[Classifier, DataFrame]:
    store, table_name = Store.around(spark, customers_dir)
    return load_model(*Store.around(spark, model_dir)), store.read(
        table_name, CUSTOMER_FEATURES
    )


def _write_scores(store: Store, model: Classifier, features: DataFrame) -> DataFrame:
    prediction = col("predicted").alias("is_repeat_predicted")
    return store.write(
        "repeat_buyer_scores",
        model.predict(features).select("customer_id", "repeat_buyer", prediction),
    )
