"""Tests for scoring with one feature perturbed, using synthetic customers and trees."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from tests.support import get_formatted_plan, collect_sorted_rows
from tillwise.operators import importance, variant_kernels
from tillwise.operators.classifiers import DEFAULT_SETTINGS, FOREST, Experiment
from tillwise.operators.model_inputs import replace_array_element


@pytest.fixture(scope="module")
def experiment(spark):
    customers = spark.range(1500).selectExpr(
        "id AS customer_id",
        "pmod(hash(id, 1), 500) AS one",
        "pmod(hash(id, 2), 9) AS other",
        "string(nullif(id % 5, 4)) AS country",
        "if(id < 1200, 'train', 'test') AS side",
    )
    label = "int(((one > 300) != (country <=> '2')) != (customer_id % 11 = 0)) AS repeat_buyer"
    return Experiment(customers.selectExpr("*", label), ["one", "other", "country"])


@pytest.fixture(scope="module")
def model(experiment):
    return experiment.fit(FOREST, replace(DEFAULT_SETTINGS, forest_trees=40))


def make_stump(threshold):
    return np.array([0, -1, -1], np.int32), np.array([threshold, 0.0, 1.0])


def get_changed_predictions(trees, values):
    input_type = pa.struct(
        {
            "numbers": pa.list_(pa.float64()),
            "position": pa.int32(),
            "value": pa.float64(),
        }
    )
    batch = (
        pa.array([{"numbers": [0.0]}] * len(values), input_type),
        pa.array([0] * len(values)),
        pa.array(values),
    )
    return next(variant_kernels.changed_verdicts([batch], trees)).to_pylist()


def test_batched_variant_predictions_match_individual_scoring(experiment, model):
    variants = model.inputs.prepared(experiment.test).withColumn(
        "change", explode(lit(list(range(200))))
    )
    df = variants.withColumn("position", col("change") % model.inputs.width)
    df = df.withColumn(
        "value", expr("if(position < 2, change / 50 - 2, change % 2 * 2)")
    )
    inputs, position, value = map(col, ("inputs", "position", "value"))
    expected = model.score_values(
        df.withColumn(
            "values",
            replace_array_element(model.inputs.values(inputs), position, value),
        )
    )
    actual = model.predict_changed(df, inputs, position, value)
    columns = ("customer_id", "change", "predicted")
    assert collect_sorted_rows(actual.select(*columns)) == collect_sorted_rows(
        expected.select(*columns)
    )


def test_handles_ties_threshold_boundaries_and_non_finite_values():
    values = [1.0, 1.5, 2.0, 2.5, np.inf, -np.inf, np.nan, 2.5]
    assert get_changed_predictions([make_stump(1.0), make_stump(2.0)], values) == [
        0,
        0,
        0,
        1,
        1,
        0,
        0,
        1,
    ]


def test_single_leaf_tree_predicts_same_class_for_all_variants():
    assert get_changed_predictions(
        [(np.array([-1], np.int32), np.array([0.75]))], [-1.0, 1.0]
    ) == [1, 1]


def test_permutation_importance_avoids_dense_one_hot_vectors(experiment, model):
    assert "slice(" not in get_formatted_plan(
        importance.permutation_importance(model, experiment.test)
    )
