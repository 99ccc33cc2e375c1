"""Deterministic splits of customers into ``train`` and ``test`` sets.

A sample consists of the customers with the lowest sampling keys. Only the cutoff key has to be computed, so
sample sizes are exact without a global sort, and any table with a ``customer_id`` can then be split with
a filter instead of a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillwise.functions.dates import epoch_micros
from tillwise.functions.numbers import SEED, to_fraction, customer_sampling_key
from tillwise.operators.quantiles import order_statistics

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.2
TEMPORAL_TRAIN_SHARE = 0.7


def held_out(
    customers: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Return a predicate on ``customer_id`` that selects the given fraction of customers."""
    return _build_sampling_condition(
        customers, lambda size: round(to_fraction(test_share) * size), seed
    )


def sample_condition(
    customers: DataFrame, sample_size: int, seed: int = SEED
) -> Column:
    """Return a predicate on ``customer_id`` that selects ``sample_size`` customers, or all if there are fewer."""
    return _build_sampling_condition(
        customers, lambda size: min(sample_size, size), seed
    )


def side(is_test: Column) -> Column:
    """Return the split label: ``test`` where ``is_test`` is true, otherwise ``train``."""
    return when(is_test, TEST).otherwise(TRAIN)


def stratified_split(
    customers: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column with a train/test split stratified by ``repeat_buyer``."""
    is_test = _build_sampling_condition(
        customers,
        lambda size: round(to_fraction(test_share) * size),
        seed,
        col("repeat_buyer"),
    )
    return customers.withColumn("side", side(is_test))


def temporal_split(
    customers: DataFrame, train_share: float = TEMPORAL_TRAIN_SHARE
) -> DataFrame:
    """Add a ``side`` column that is ``test`` where ``last_purchase`` is later than its ``train_share`` quantile."""
    purchase_micros = epoch_micros(col("last_purchase"))
    # No customer lies between an interpolated quantile and the value just below it.
    stats = order_statistics(
        customers,
        purchase_micros,
        lambda size: [math.floor(to_fraction(train_share) * (size - 1))],
    )
    cutoff = max(stats[None].at.values()) if stats else 0
    return customers.withColumn("side", side(purchase_micros > cutoff))


def training_class_sizes(
    customers: DataFrame, label_col: str = "repeat_buyer"
) -> dict[int, int]:
    """Count the training customers in each of the two classes, omitting empty classes."""
    return dict(
        customers.filter(col("side") == TRAIN).groupBy(label_col).count().collect()
    )


def class_weight(
    class_sizes: Mapping[int, int], label_col: str = "repeat_buyer"
) -> Column:
    """Return the balanced class weight for training rows, and null for test rows."""
    weight = when(col("side") != TRAIN, lit(None).cast("double"))
    for label, size in class_sizes.items():
        weight = weight.when(
            col(label_col) == label, sum(class_sizes.values()) / (2 * size)
        )
    return weight


def _build_sampling_condition(
    customers: DataFrame,
    sample_size_fn: Callable[[int], int],
    seed: int,
    stratum: Column | None = None,
) -> Column:
    sampling_key = customer_sampling_key(col("customer_id"), seed)
    stats_by_stratum = order_statistics(
        customers,
        sampling_key,
        lambda size: [sample_size_fn(size) - 1] if sample_size_fn(size) > 0 else [],
        stratum,
    )
    is_sampled = lit(False)
    for label, stats in stats_by_stratum.items():
        for cutoff in stats.at.values():
            within_cutoff = sampling_key <= cutoff
            is_sampled = is_sampled | (
                within_cutoff if stratum is None else (stratum == label) & within_cutoff
            )
    return is_sampled
