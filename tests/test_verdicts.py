"""Tests for early exit in random forest inference when only the label is needed, using synthetic customers."""

import pytest

from tests.support import SMALL_MODEL_SETTINGS, collect_sorted_rows
from tillwise.operators import model_evaluation, tree_kernels
from tillwise.operators.classifiers import FOREST, Experiment, ModelSettings
from tillwise.plans.prediction.jobs import saved_model_review


@pytest.fixture
def full_walks(spark, monkeypatch):
    """Return an accumulator counting the rows scored by every tree, with early exit disabled."""
    row_count = spark.sparkContext.accumulator(0)
    original_mean_estimates = tree_kernels.mean_estimates

    def mean_estimates_spy(inputs, trees, until_decided):
        row_count.add(0 if until_decided else len(inputs))
        return original_mean_estimates(inputs, trees, until_decided)

    monkeypatch.setattr(tree_kernels, "mean_estimates", mean_estimates_spy)
    return row_count


def test_model_comparison_uses_early_exit_inference(spark, full_walks):
    customers_df = spark.range(400).selectExpr(
        "id AS customer_id",
        "id % 20 AS items",
        "int((id % 20 > 8) != (id % 13 = 0)) AS repeat_buyer",
        "if(id < 300, 'train', 'test') AS side",
    )
    experiment = Experiment(customers_df, ["items"])
    models, comparison_df = model_evaluation.compare_models(
        experiment, ModelSettings(forest_trees=20)
    )
    assert full_walks.value == 0
    assert (
        comparison_df.filter(comparison_df.model == FOREST).first()["test_size"] == 100
    )
    for model in models:
        assert collect_sorted_rows(model.predict(customers_df)) == collect_sorted_rows(
            model.score(customers_df).drop("probability")
        )


def test_model_review_uses_early_exit_inference(spark, odd_shop, full_walks):
    review_rows = saved_model_review(
        spark, odd_shop, settings=SMALL_MODEL_SETTINGS
    ).collect()
    assert review_rows[0]["customers"] > 0 and sum(
        row["importance"] for row in review_rows
    ) == pytest.approx(1)
    assert full_walks.value == 0
