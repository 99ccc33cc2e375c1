"""Tests for the random forest, using synthetic customers."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import collect_sorted_rows
from tillwise.operators import forest, tree_kernels
from tillwise.operators.classifiers import DEFAULT_SETTINGS, FOREST, Experiment

SMALL_FOREST_SETTINGS = replace(DEFAULT_SETTINGS, forest_trees=12)


@pytest.fixture(scope="module")
def experiment(spark):
    customers = spark.range(3000).selectExpr(
        "id AS customer_id",
        "pmod(hash(id, 1), 500) AS one",
        "pmod(hash(id, 2), 9) AS other",
        "string(nullif(id % 5, 4)) AS country",
        "if(id < 2500, 'train', 'test') AS side",
    )
    label = "int(((one > 300) != (country <=> '2')) != (customer_id % 11 = 0)) AS repeat_buyer"
    return Experiment(customers.selectExpr("*", label), ["one", "other", "country"])


@pytest.fixture(scope="module")
def model(experiment):
    return experiment.fit(FOREST, SMALL_FOREST_SETTINGS)


def test_spark_job_count_does_not_grow_with_tree_depth(spark, experiment):
    sc, job_counts = spark.sparkContext, []
    for depth in (2, 30):
        sc.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        experiment.fit(FOREST, replace(SMALL_FOREST_SETTINGS, forest_depth=depth))
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(f"depth {depth}")))
    assert 0 < job_counts[1] <= job_counts[0]


def test_trees_are_independent_of_local_training_threshold(
    experiment, model, monkeypatch
):
    monkeypatch.setattr(forest, "DRAWS_PER_BUNDLE", 900)
    monkeypatch.setattr(tree_kernels, "COUNTS_PER_STEP", 4000)
    assert (
        experiment.fit(FOREST, SMALL_FOREST_SETTINGS)
        .pipeline.stages[0]
        .trees.equals(model.pipeline.stages[0].trees)
    )


def test_forest_learns_interaction_of_numeric_and_categorical_features(
    experiment, model
):
    without_noise = model.score(experiment.test).filter("customer_id % 11 != 0")
    assert (
        without_noise.filter("predicted != repeat_buyer").count()
        < 0.08 * without_noise.count()
    )


def test_split_minimizes_weighted_gini_impurity():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, 0.5])
    bins = rng.integers(0, 8, 200)
    sample_counts = rng.integers(1, 4, 200).astype(np.uint8)
    labels = (rng.random(200) < bins / 8).astype(int)

    def impurity(mask):
        class_totals = np.bincount(labels[mask], sample_counts[mask], 2) * weights
        return class_totals.sum() - class_totals @ class_totals / class_totals.sum()

    gains = [
        impurity(bins >= 0) - impurity(bins <= threshold) - impurity(bins > threshold)
        for threshold in range(7)
    ]
    codes = np.array([2 * bins + labels, labels], np.uint8)
    node_data = pa.table(
        {
            "tree": [0],
            "node": [1],
            "codes": [codes.tobytes()],
            "draws": [sample_counts.tobytes()],
        }
    )
    config = tree_kernels.TrainingConfig(
        np.arange(8.0)[None], 1, tuple(weights), depth=1, seed=0
    )
    root, _, right = tree_kernels.grown_branches(node_data, config).to_pylist()
    assert (root["value"], root["gain"]) == (
        np.argmax(gains),
        pytest.approx(max(gains)),
    )
    assert right["value"] == pytest.approx(
        np.average(
            labels, weights=sample_counts * weights[labels] * (bins > root["value"])
        )
    )


def test_early_exit_does_not_change_predictions(experiment, model):
    df = model.inputs.prepared(experiment.test).withColumn(
        "values", model.inputs.values(col("inputs"))
    )
    early_exit = model.predict_values(df)
    full = model.score_values(df).drop("probability")
    assert collect_sorted_rows(early_exit) == collect_sorted_rows(full)


def test_fitted_forest_size_per_node_is_bounded(model):
    trees = model.pipeline.stages[0].trees
    assert trees.nbytes < 13 * sum(map(len, trees["features"]))
