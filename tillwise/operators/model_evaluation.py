"""Evaluate repeat-buyer predictions from this package's models or from external prediction logs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, inline, lit, min_by, struct

from tillwise.functions import metrics
from tillwise.functions.numbers import descending_score_key, safe_divide
from tillwise.operators import splits
from tillwise.operators.classifiers import (
    DEFAULT_SETTINGS,
    FOREST,
    MODEL_NAMES,
    Classifier,
    Experiment,
    ModelSettings,
)
from tillwise.operators.customers import simulate_first_visit_features
from tillwise.operators.ranking import latest_per_group
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import literal_table

logger = logging.getLogger(__name__)

CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")
CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1")
INSUFFICIENT_CUSTOMERS_THRESHOLD = 10


def compute_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the customer count, confusion counts and metrics for ``predicted`` against ``repeat_buyer``."""
    counts = metrics.confusion_counts(col("repeat_buyer"), col("predicted"))
    summary = predictions.groupBy(*by).agg(
        count("predicted").alias("customers"), *counts
    )
    return summary.withColumns(metrics.binary_scores())


def compare_models(
    experiment: Experiment, settings: ModelSettings = DEFAULT_SETTINGS
) -> tuple[list[Classifier], DataFrame]:
    """Fit every model type and return the models, sorted by descending test F1, with a table of their metrics."""

    def fit_and_evaluate(name: str) -> tuple[Classifier, Row]:
        model = experiment.fit(name, settings)
        return (
            model,
            _evaluate_model(
                model, experiment, experiment.test, lit(name).alias("model")
            ).first(),
        )

    spark = experiment.customers.sparkSession
    results = run_concurrently(
        spark, *[partial(fit_and_evaluate, name) for name in MODEL_NAMES]
    )
    ranked = sorted(results, key=lambda result: -result[1]["f1"])
    rows = [(*row, rank == 0) for rank, (_, row) in enumerate(ranked)]
    count_fields = ", ".join(
        f"{name} bigint" for name in ("train_size", "test_size", *CONFUSION_COUNTS)
    )
    metric_fields = ", ".join(f"{name} double" for name in CLASSIFICATION_METRICS)
    comparison = literal_table(
        spark, rows, f"model string, {count_fields}, {metric_fields}, is_best boolean"
    )
    return [model for model, _ in ranked], comparison


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest valid prediction for each non-null model and customer."""
    valid = predictions.filter(
        "model IS NOT NULL AND customer_id IS NOT NULL AND predicted IN (0, 1)"
    )
    latest = latest_per_group(
        valid, ["model", "customer_id"], by=["scored_at", "guess_id"]
    )
    return latest.select("model", "customer_id", "predicted")


def score_logged_predictions(predictions: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each model's metrics from its latest logged predictions for known customers."""
    return compute_metrics(
        get_latest_predictions(predictions).join(customers, "customer_id"), by=["model"]
    )


def compare_logged_predictions(
    predictions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Run ``score_logged_predictions`` and flag the highest F1 as ``is_best``, breaking ties by ascending name."""
    comparison = materialize(score_logged_predictions(predictions, customers))
    best_model = comparison.agg(
        min_by("model", struct(descending_score_key("f1"), "model"))
    ).scalar()
    return comparison.withColumn("is_best", col("model") == best_model)


def score_tenure_baseline(customers: DataFrame) -> DataFrame:
    """Compute train and test metrics for the ``tenure_days > 0`` baseline, which any model should outperform."""
    predictions = customers.select(
        "side", "repeat_buyer", (col("tenure_days") > 0).cast("int").alias("predicted")
    )
    split_names = literal_table(
        customers.sparkSession, [[splits.TRAIN], [splits.TEST]], "side string"
    )
    return compute_metrics(
        predictions.unionByName(split_names, allowMissingColumns=True), by=["side"]
    )


def confusion_matrices(comparison: DataFrame) -> DataFrame:
    """Build each model's confusion matrix, with one row of prediction counts per ``actual`` class."""
    rows = [
        struct(
            lit(actual).alias("actual"),
            col(pred_0).alias("predicted_0"),
            col(pred_1).alias("predicted_1"),
        )
        for actual, pred_0, pred_1 in [(0, "tn", "fp"), (1, "fn", "tp")]
    ]
    return comparison.select("model", inline(array(*rows)))


def classification_reports(comparison: DataFrame) -> DataFrame:
    """Build a five-row classification report per model: each class, accuracy, macro average and weighted average."""
    tn, fp, fn, tp = map(col, CONFUSION_COUNTS)
    n_neg = tn + fp
    n_pos = fn + tp
    total = tn + fp + fn + tp
    neg_scores = metrics.class_scores(tn, fn, fp)
    pos_scores = metrics.class_scores(tp, fp, fn)
    null_score = lit(None).cast("double")
    report = {
        "0": (neg_scores, n_neg),
        "1": (pos_scores, n_pos),
        "accuracy": (
            {"precision": null_score, "recall": null_score, "f1": col("accuracy")},
            total,
        ),
        "macro avg": (
            {name: (neg_scores[name] + pos_scores[name]) / 2 for name in neg_scores},
            total,
        ),
        "weighted avg": (
            {
                name: safe_divide(
                    neg_scores[name] * n_neg + pos_scores[name] * n_pos, total
                )
                for name in neg_scores
            },
            total,
        ),
    }
    rows = [
        struct(
            lit(label).alias("label"),
            *[values[name].alias(name) for name in values],
            support.alias("support"),
        )
        for label, (values, support) in report.items()
    ]
    return comparison.select("model", inline(array(*rows)))


def unpivot_metrics(comparison: DataFrame) -> DataFrame:
    """Unpivot to one row per model and metric for charting."""
    return comparison.unpivot("model", list(CLASSIFICATION_METRICS), "metric", "score")


def evaluate_random_split(experiment: Experiment, forest: Classifier) -> DataFrame:
    """Evaluate the forest on its test set (``standard``) and repeat buyers' simulated first visits (``cold_start``)."""
    standard = _evaluate_model(
        forest, experiment, experiment.test, _evaluation_type("standard")
    )
    cold_start = _evaluate_model(
        forest,
        experiment,
        simulate_first_visit_features(experiment.customers),
        _evaluation_type("cold_start"),
    )
    return standard.unionByName(
        cold_start.filter(col("test_size") > INSUFFICIENT_CUSTOMERS_THRESHOLD)
    )


def evaluate_temporal_split(
    customers: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame | None:
    """Train a new random forest on customers with an early ``last_purchase`` and evaluate it on the rest."""
    experiment = Experiment(splits.temporal_split(customers))
    test_size = experiment.test.count()
    if min(experiment.train_size, test_size) <= INSUFFICIENT_CUSTOMERS_THRESHOLD:
        logger.warning(
            "Skipping the temporal check: %d customers train, %d test",
            experiment.train_size,
            test_size,
        )
        return None
    forest = experiment.fit(FOREST, settings)
    return materialize(
        _evaluate_model(
            forest, experiment, experiment.test, _evaluation_type("temporal")
        )
    )


def _evaluation_type(name: str) -> Column:
    return lit(name).alias("evaluation_type")


def _evaluate_model(
    model: Classifier, experiment: Experiment, customers: DataFrame, title: Column
) -> DataFrame:
    train_size = lit(experiment.train_size).cast("bigint").alias("train_size")
    test_size = col("customers").alias("test_size")
    return compute_metrics(model.predict(customers)).select(
        title, train_size, test_size, *CONFUSION_COUNTS, *CLASSIFICATION_METRICS
    )
