"""Train and apply repeat-purchase classifiers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log1p

from tillwise.functions.numbers import SEED, hash_uniform
from tillwise.operators import splits
from tillwise.operators.forest import Forest, fit_forest
from tillwise.operators.model_inputs import (
    DEFAULT_COLUMNS,
    ModelInputs,
    replace_array_element,
)
from tillwise.session import run_concurrently
from tillwise.sources.scratch import enable_checkpoints

LOGISTIC = "LogisticRegression"
TREE = "DecisionTree"
FOREST = "RandomForest"
# Ordered simplest first, which is also the tie-break order for model selection.
MODEL_NAMES = (LOGISTIC, TREE, FOREST)

ROWS_PER_TRAINING_TASK = 50_000
# Minimum task count per model. A forest does hundreds of times more work per row than the other two.
MIN_TASKS = {LOGISTIC: 2, TREE: 2, FOREST: 8}


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and size limits.

    Trees are not pruned, and 30 is the maximum depth MLlib supports. A model has to fit in one
    process, so trees train on at most about ``max_tree_rows`` labelled customers, sampled by a hash
    of their id. All customers are still scored.
    """

    max_iterations: int = 2000
    tree_depth: int = 30
    forest_trees: int = 300
    forest_depth: int = 30
    max_tree_rows: int = 2_000_000
    bins: int = 128
    seed: int = SEED


DEFAULT_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its feature preprocessing."""

    name: str
    inputs: ModelInputs
    pipeline: PipelineModel

    def score(self, customers: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 and the ``predicted`` label. All rows are preserved."""
        return self.score_prepared(self.inputs.prepared(customers)).drop("inputs")

    def score_prepared(self, df: DataFrame) -> DataFrame:
        """Like ``score``, for rows that already have a preprocessed ``inputs`` column."""
        return self.score_values(
            df.withColumn("values", self.inputs.values(col("inputs")))
        )

    def score_values(self, df: DataFrame) -> DataFrame:
        """Like ``score``, for rows with a dense feature array in ``values``."""
        passthrough_columns = [column for column in df.columns if column != "values"]
        scored = self.pipeline.transform(
            df.withColumn("features", array_to_vector("values"))
        )
        is_scalar = dict(scored.dtypes)["probability"] == "double"
        probability = (
            col("probability") if is_scalar else vector_to_array("probability")[1]
        )
        predicted = (col("probability") > 0.5).cast("int")
        return scored.select(
            *passthrough_columns, probability.alias("probability")
        ).withColumn("predicted", predicted)

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add only ``predicted``. The label matches ``score``, but a forest evaluates fewer trees."""
        return self.predict_prepared(self.inputs.prepared(customers)).drop("inputs")

    def predict_prepared(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, for rows that already have a preprocessed ``inputs`` column."""
        return self.predict_values(
            df.withColumn("values", self.inputs.values(col("inputs")))
        )

    def predict_values(self, df: DataFrame) -> DataFrame:
        """Like ``score_values`` without ``probability``, which lets a forest skip up to half of its trees."""
        model = self.pipeline.stages[-1]
        if isinstance(model, Forest):
            return df.withColumn("predicted", model.verdict(col("values"))).drop(
                "values"
            )
        return self.score_values(df).drop("probability")

    def predict_changed(
        self, df: DataFrame, inputs: Column, position: Column, value: Column
    ) -> DataFrame:
        """Add ``predicted`` for preprocessed ``inputs`` with the feature at ``position`` replaced by ``value``."""
        model = self.pipeline.stages[-1]
        if isinstance(model, Forest):
            return df.withColumn(
                "predicted", model.changed_verdict(inputs, position, value)
            )
        return self.predict_values(
            df.withColumn(
                "values",
                replace_array_element(self.inputs.values(inputs), position, value),
            )
        )


class Experiment:
    """Customers with a train/test ``side`` and a binary label, reusable for fitting and evaluating models."""

    def __init__(
        self,
        customers: DataFrame,
        columns: Sequence[str] = DEFAULT_COLUMNS,
        label: str = "repeat_buyer",
        balanced: bool = True,
    ):
        self.customers = customers
        self.test = customers.filter(col("side") == splits.TEST)
        self.inputs, self.class_sizes = run_concurrently(
            customers.sparkSession,
            lambda: ModelInputs.fit(customers, columns),
            lambda: splits.training_class_sizes(customers, label),
        )
        self.train_size = sum(self.class_sizes.values())
        weight = splits.class_weight(self.class_sizes, label) if balanced else lit(1.0)
        self._examples = self._checkpoint_examples(label, weight)

    def fit(self, name: str, settings: ModelSettings = DEFAULT_SETTINGS) -> Classifier:
        """Fit one of ``MODEL_NAMES``.

        With a single training class, the model always predicts it. With no training data, the probability is 0.5.
        """
        if name not in MODEL_NAMES:
            raise ValueError(
                f"Unknown model '{name}'; choose one of {', '.join(MODEL_NAMES)}"
            )
        if len(self.class_sizes) < 2:
            probability = next(iter(self.class_sizes), 0.5)
            model = SQLTransformer(
                statement=f"SELECT *, CAST({probability} AS DOUBLE) AS probability FROM __THIS__"
            )
        else:
            sample_fraction = (
                1.0 if name == LOGISTIC else settings.max_tree_rows / self.train_size
            )
            model = self._fitted(
                name, self._examples.filter(col("lot") <= sample_fraction), settings
            )
        return Classifier(name, self.inputs, PipelineModel([model]))

    def _tasks(self, name: str) -> int:
        return max(MIN_TASKS[name], math.ceil(self.train_size / ROWS_PER_TRAINING_TASK))

    def _checkpoint_examples(self, label: str, weight: Column) -> DataFrame:
        """Checkpoint the training rows in a deterministic layout, since trees sample by partition and position."""
        enable_checkpoints(self.customers.sparkSession)
        # Declaring the class and feature counts in metadata avoids the extra passes needed to infer them.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        feature_metadata = {"ml_attr": {"num_attrs": self.inputs.width}}
        return (
            self.inputs.prepared(self.customers.filter(col("side") == splits.TRAIN))
            .repartition(self._tasks(FOREST), "customer_id")
            .sortWithinPartitions("customer_id")
            .select(
                col(label).cast("double").alias("label", metadata=label_metadata),
                weight.alias("weight"),
                array_to_vector(self.inputs.values(col("inputs"))).alias(
                    "features", metadata=feature_metadata
                ),
                hash_uniform("customer_id").alias("lot"),
                "inputs",
            )
            .checkpoint()
        )

    def _fitted(self, name: str, examples: DataFrame, settings: ModelSettings) -> Model:
        train_size = self.train_size
        examples = examples.coalesce(self._tasks(name))
        if name == LOGISTIC:
            # Spark averages the loss, so regParam = 1 / n equals an L2 penalty of 0.5 * ||w||^2 on the summed loss.
            return LogisticRegression(
                maxIter=settings.max_iterations,
                regParam=1 / train_size,
                standardization=False,
                weightCol="weight",
            ).fit(examples)
        if name == TREE:
            return DecisionTreeClassifier(
                maxDepth=settings.tree_depth,
                maxBins=settings.bins,
                seed=settings.seed,
                weightCol="weight",
            ).fit(examples)
        feature_dims = len(self.inputs.numbers), self.inputs.width
        return fit_forest(
            examples,
            *feature_dims,
            settings.forest_trees,
            settings.forest_depth,
            settings.bins,
            settings.seed,
        )


def predict_propensity(
    customers: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a logistic regression on the ``train`` split and return the ``test`` split with its ``probability``.

    Amounts are long-tailed, so they are log-transformed; day counts are used both raw and log-transformed.
    Classes are not reweighted, so the probabilities stay calibrated.
    """
    log_features = {f"log_{name}": log1p(name) for name in features}
    prepared = customers.withColumns(log_features)
    feature_columns = [
        *log_features,
        *[name for name in features if name.endswith("_days")],
    ]
    experiment = Experiment(prepared, feature_columns, label, balanced=False)
    return experiment.fit(LOGISTIC).score(experiment.test).drop(*log_features)
