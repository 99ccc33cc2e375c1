"""Classification and ranking metrics. Each metric is 0 when its denominator is 0.

Ranking metrics take ``hit_ranks``: the 1-based positions of the relevant items in a list, in ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    least,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from tillwise.functions.numbers import safe_divide


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return the confusion matrix aggregates ``tn``, ``fp``, ``fn`` and ``tp`` for 0/1 predictions."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return [
        count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in cells.items()
    ]


def class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class."""
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def binary_scores() -> dict[str, Column]:
    """Compute accuracy and the positive-class metrics from the ``confusion_counts`` columns."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return {
        "accuracy": safe_divide(tn + tp, tn + fp + fn + tp),
        **class_scores(tp, fp, fn),
    }


def precision_at_k(hit_ranks: Column, k: Column) -> Column:
    """Compute precision@k, dividing by ``k`` rather than the list length so short lists are not rewarded."""
    return safe_divide(size(hit_ranks), k)


def recall_at_k(hit_ranks: Column, num_relevant: Column) -> Column:
    """Compute recall@k: the number of hits divided by the number of relevant products."""
    return safe_divide(size(hit_ranks), num_relevant)


def random_baseline(num_products: Column, k: Column) -> Column:
    """Return the probability that a random sample of ``k`` products includes a given product."""
    return least(safe_divide(k, num_products), lit(1.0))


def lift(precision: Column, baseline: Column) -> Column:
    """Return the ratio of precision to the baseline."""
    return safe_divide(precision, baseline)


def ndcg_at_k(hit_ranks: Column, num_relevant: Column, k: Column) -> Column:
    """Compute NDCG@k: the discounted cumulative gain of the hits divided by that of an ideal ranking."""
    ideal_ranks = sequence(lit(1), least(num_relevant, k).cast("int"))
    return when(
        size(hit_ranks) > 0, _discounted_gain(hit_ranks) / _discounted_gain(ideal_ranks)
    ).otherwise(0.0)


def average_precision_at_k(
    hit_ranks: Column, num_relevant: Column, k: Column
) -> Column:
    """Compute AP@k: the sum of the precision at each hit, divided by the maximum possible number of hits."""
    precisions = transform(hit_ranks, lambda rank, index: (index + 1) / rank)
    return safe_divide(
        aggregate(precisions, lit(0.0), lambda acc, x: acc + x), least(num_relevant, k)
    )


def _discounted_gain(ranks: Column) -> Column:
    return aggregate(ranks, lit(0.0), lambda acc, rank: acc + 1 / log2(rank + 1))
