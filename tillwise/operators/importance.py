"""Feature importance for classifiers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    explode,
    first,
    get,
    lead,
    lit,
    stddev_pop,
    transform,
    when,
    xxhash64,
)

from tillwise.functions import metrics
from tillwise.functions.numbers import SEED, hash_bucket
from tillwise.operators.classifiers import Classifier
from tillwise.operators.forest import Forest
from tillwise.operators.model_evaluation import compute_metrics
from tillwise.operators.ranking import top_rows
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import literal_table

NUM_PERMUTATIONS = 10
CUSTOMERS_PER_PERMUTATION_GROUP = 1000
CUSTOMERS_PER_TASK = 10_000


def impurity_importance(model: Classifier) -> DataFrame:
    """Rank features by their share of a tree model's Gini impurity decrease. All are 0 if there are no splits."""
    features = model.inputs.to_table()
    fitted_model = model.pipeline.stages[-1]
    if isinstance(fitted_model, Forest):
        importances = fitted_model.importances()
    else:
        importances = (
            fitted_model.featureImportances.toArray().tolist()
            if hasattr(fitted_model, "featureImportances")
            else []
        )
    importance_by_position = literal_table(
        features.sparkSession, enumerate(importances), "position int, importance double"
    )
    importance_by_feature = (
        features.join(importance_by_position, "position", "left")
        .select("feature", "importance")
        .fillna(0.0)
    )
    ranked = top_rows(
        importance_by_feature,
        [-col("importance"), "feature"],
        model.inputs.width,
        "importance_rank",
    )
    return ranked.select("feature", "importance", "importance_rank")


def permutation_importance(
    model: Classifier,
    customers: DataFrame,
    num_permutations: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean and population standard deviation of the F1 drop when each feature is permuted.

    All features and permutations are scored in one pass. A customer is rescored only when the
    permutation changes their value, which is rare for a country indicator, and the resulting
    deltas are applied to the baseline confusion counts.
    """
    spark = customers.sparkSession
    confusion_cols = ("tp", "fp", "fn")
    scored = model.predict_prepared(model.inputs.prepared(customers))
    baseline = materialize(
        scored.select(
            "customer_id", "repeat_buyer", "predicted", col("inputs").alias("own")
        )
    )
    baseline_metrics = compute_metrics(baseline).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(baseline_metrics["customers"] / CUSTOMERS_PER_TASK),
    )

    position = col("position")
    original = col("own")
    permuted = col("donated")
    numeric_positions = transform(
        original["numbers"],
        lambda value, index: when(value != permuted["numbers"][index], index),
    )
    category_changed = ~original["position"].eqNullSafe(permuted["position"])
    changed_positions = concat(
        numeric_positions,
        array(
            when(category_changed, original["position"]),
            when(category_changed, permuted["position"]),
        ),
    )
    indicator_value = when(
        position == permuted["position"], permuted["value"]
    ).otherwise(0.0)
    permuted_value = coalesce(get(permuted["numbers"], position), indicator_value)
    changed_rows = (
        _with_permuted_inputs(
            baseline, baseline_metrics["customers"], num_permutations, seed
        )
        # Scoring dominates the cost. Keep each customer's rows adjacent so they share most of each tree traversal.
        .repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .withColumn("position", explode(array_compact(changed_positions)))
        .withColumns({"before": col("predicted"), "donation": permuted_value})
        .select("position", "shuffle", "repeat_buyer", "before", "own", "donation")
    )
    label = col("repeat_buyer")
    prediction_delta = col("predicted") - col("before")
    confusion_deltas = (
        model.predict_changed(changed_rows, original, position, col("donation"))
        .groupBy("position", "shuffle")
        .agg(
            F.sum(label * prediction_delta).alias("tp"),
            F.sum((1 - label) * prediction_delta).alias("fp"),
        )
        .withColumn("fn", -col("tp"))
    )
    f1_drop = (
        baseline_metrics["f1"]
        - metrics.class_scores(
            *[col(name) + baseline_metrics[name] for name in confusion_cols]
        )["f1"]
    )
    return (
        model.inputs.to_table()
        .withColumn("shuffle", explode(lit(list(range(num_permutations)))))
        .join(confusion_deltas, ["position", "shuffle"], "left")
        .fillna(0, list(confusion_cols))
        .groupBy("feature")
        .agg(
            avg(f1_drop).alias("perm_importance_mean"),
            stddev_pop(f1_drop).alias("perm_importance_std"),
        )
    )


def _with_permuted_inputs(
    customers: DataFrame, num_customers: int, num_permutations: int, seed: int
) -> DataFrame:
    """Return one row per customer and permutation, with another customer's inputs in ``donated``.

    Customers are hashed into random groups, and inputs are cyclically shifted by one within each group.
    This gives a permutation that can pair any two customers without a global sort.
    """
    hash_cols = ("customer_id", "shuffle", lit(seed))
    window = Window.partitionBy("shuffle", "circle").orderBy(
        xxhash64(*hash_cols), "customer_id"
    )
    return (
        customers.withColumn("shuffle", explode(lit(list(range(num_permutations)))))
        .withColumn(
            "circle",
            hash_bucket(
                max(1, math.ceil(num_customers / CUSTOMERS_PER_PERMUTATION_GROUP)),
                *hash_cols,
            ),
        )
        .withColumn(
            "donated", coalesce(lead("own").over(window), first("own").over(window))
        )
    )
