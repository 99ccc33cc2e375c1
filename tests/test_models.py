"""Tests that evaluate classifiers on held-out customers against an exact solver and rule-based baselines."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    SMALL_MODEL_SETTINGS,
    make_invoice_line,
    collect_sorted_rows,
    run_reference_sql,
    write_table,
)
from tillwise.operators import importance
from tillwise.operators.classifiers import (
    DEFAULT_SETTINGS,
    FOREST,
    LOGISTIC,
    TREE,
    Experiment,
)
from tillwise.operators.model_inputs import NUMERIC_INPUTS
from tillwise.plans.prediction import jobs
from tillwise.sources.models import load_model, save_model
from tillwise.sources.store import Store
from tillwise.sources.tables import literal_table


@pytest.fixture(scope="module")
def people(shop):
    split = index_by_customer(
        run_reference_sql("stratified_customer_split", shop).to_pandas()
    )
    return index_by_customer(
        run_reference_sql("customer_features", shop).to_pandas()
    ).join(split[["side", "class_weight"]])


def index_by_customer(df):
    return df.set_index("customer_id").sort_index()


def f1(y_true, y_pred):
    return 2 * (y_true * y_pred).sum() / (y_true.sum() + y_pred.sum())


def tenure_rule_f1(customers):
    return f1(customers.repeat_buyer, customers.tenure_days > 0)


def area_under_roc(y_true, y_score):
    positives = y_true.sum()
    negatives = (1 - y_true).sum()
    return (y_score.rank()[y_true == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def exact_logistic_probabilities(customers, numeric_cols):
    """Return test-set probabilities from a logistic regression fitted with Newton's method.

    The objective is class-weighted log loss plus an L2 penalty of half the sum of squared coefficients.
    """
    features = pd.get_dummies(
        customers[[*numeric_cols, "country"]], drop_first=True
    ).astype(float)
    is_train = (customers.side == "train").to_numpy()
    scaled = (features - features[is_train].mean()) / features[is_train].std(
        ddof=0
    ).replace(0, 1)
    design = np.column_stack([np.ones(len(scaled)), scaled])
    x = design[is_train]
    y = customers.repeat_buyer.to_numpy()[is_train]
    weight = customers.class_weight.to_numpy()[is_train]
    penalty = np.diag([0.0] + [1.0] * scaled.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        prob = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * weight * prob * (1 - prob)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weight * (prob - y)) + penalty @ beta)
    return 1 / (1 + np.exp(-design[~is_train] @ beta))


def test_tree_isolates_single_customer_unless_downsampled(spark):
    customers = spark.range(20_000).selectExpr(
        "id",
        "id AS customer_id",
        "int(id % 2 = 1 OR id = 0) AS repeat_buyer",
        "'train' AS side",
        "id % 2 AS signal",
    )
    # Each flag is common on its own, but only customer 0 has both set.
    features = customers.selectExpr(
        "*", "int(id % 3 = 0) AS one", "int(id % 3 = 1 OR id = 0) AS other"
    )
    experiment = Experiment(features, ["signal", "one", "other"])
    assert (
        experiment.fit(TREE)
        .score(features)
        .where("predicted != repeat_buyer")
        .isEmpty()
    )
    downsampled_scores = experiment.fit(
        TREE, replace(DEFAULT_SETTINGS, max_tree_rows=100)
    ).score(features)
    assert collect_sorted_rows(
        downsampled_scores.where("predicted != repeat_buyer").select("customer_id")
    ) == [(0,)]


def test_single_model_jobs_match_model_comparison(spark, small_shop):
    comparison = jobs.train_repeat_buyer_models(
        spark, small_shop, settings=SMALL_MODEL_SETTINGS
    )
    metrics_by_model = {row.model: row for row in comparison.collect()}
    for name, job in {
        LOGISTIC: jobs.logistic_repeat_model,
        FOREST: jobs.random_forest_repeat_model,
    }.items():
        predictions = job(spark, small_shop, SMALL_MODEL_SETTINGS).toPandas()
        assert list(predictions) == [
            "customer_id",
            "repeat_buyer",
            "probability",
            "predicted",
        ]
        assert len(predictions) == metrics_by_model[name].test_size
        assert f1(predictions.repeat_buyer, predictions.predicted) == pytest.approx(
            metrics_by_model[name].f1
        )


def test_supports_high_cardinality_country_feature(spark):
    customers = spark.range(10_050).selectExpr(
        "id AS customer_id",
        "format_string('%05d', id) AS country",
        "int(id % 2) AS repeat_buyer",
    )
    experiment = Experiment(
        customers.selectExpr("*", "if(customer_id < 20, 'train', 'test') AS side"),
        ["country"],
    )
    assert experiment.inputs.width == 10_049
    assert (
        experiment.fit(LOGISTIC)
        .score(customers.limit(20))
        .where("predicted != repeat_buyer")
        .isEmpty()
    )


def test_permuting_the_only_informative_feature_drops_score_to_chance(spark):
    customers = spark.range(4000).selectExpr(
        "id AS customer_id",
        "id % 2 AS signal",
        "id % 7 AS noise",
        "int(id % 2) AS repeat_buyer",
        "'train' AS side",
    )
    model = Experiment(customers, ["noise", "signal"]).fit(TREE)
    noise, signal = collect_sorted_rows(
        importance.permutation_importance(model, customers)
    )
    assert noise == ("noise", 0.0, 0.0)
    assert signal[1] == pytest.approx(0.5, abs=0.02)
    assert 0 < signal[2] < 0.03


def test_evaluations_with_too_few_customers_are_skipped(spark, tmp_path, caplog):
    lines = [
        make_invoice_line(customer_id=n % 12, invoice_no=str(n), quantity=n + 1)
        for n in range(18)
    ]
    write_table(tmp_path, "invoice_lines", lines)
    evaluations = jobs.critical_evaluation(
        spark, str(tmp_path), settings=SMALL_MODEL_SETTINGS
    )
    assert collect_sorted_rows(evaluations.select("evaluation_type")) == [("standard",)]
    assert "Skipping the temporal check" in caplog.text


@pytest.mark.parametrize(("labels", "chance"), [([1, 1], 1.0), ([0], 0.0), ([], 0.5)])
def test_model_with_fewer_than_two_classes_predicts_constant(spark, labels, chance):
    rows = [(n, n, label, "train") for n, label in enumerate(labels)] + [
        (9, 9, 1, "test")
    ]
    customers = literal_table(
        spark, rows, "customer_id bigint, items bigint, repeat_buyer int, side string"
    )
    experiment = Experiment(customers, ["items"])
    store = Store(spark)
    save_model(store, experiment.fit(LOGISTIC))
    assert collect_sorted_rows(
        load_model(store).score(experiment.test).select("probability")
    ) == [(chance,)]


def test_return_model_is_competitive_with_recency_baseline(spark, shop):
    snapshots = run_reference_sql("point_in_time_training_set", shop).to_pandas()
    test_set = index_by_customer(snapshots[snapshots.side == "test"])
    predictions = index_by_customer(
        jobs.out_of_time_return_model(spark, shop).toPandas()
    )
    assert predictions.returned.to_dict() == test_set.returned.to_dict()
    baseline_auc = area_under_roc(test_set.returned, -test_set.recency_days)
    assert (
        area_under_roc(predictions.returned, predictions.probability)
        >= baseline_auc - 0.03
    )


def test_saved_model_scores_every_merged_customer(spark, small_shop):
    merged = index_by_customer(
        run_reference_sql("merge_feed_into_customers", small_shop).to_pandas()
    )
    predictions = index_by_customer(
        jobs.score_with_saved_model(
            spark, small_shop, settings=SMALL_MODEL_SETTINGS
        ).toPandas()
    )
    assert predictions.repeat_buyer.to_dict() == merged.repeat_buyer.to_dict()
    assert (
        f1(predictions.repeat_buyer, predictions.is_repeat_predicted)
        >= tenure_rule_f1(merged) - 0.08
    )


@pytest.mark.parametrize(
    "job", [jobs.forest_impurity_importance, jobs.permutation_importance]
)
def test_feature_importances_are_zero_for_empty_input(spark, empty_shop, job):
    assert [row[:2] for row in collect_sorted_rows(job(spark, empty_shop))] == [
        (name, 0.0) for name in sorted(NUMERIC_INPUTS)
    ]
