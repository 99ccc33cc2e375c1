"""Exact quantiles without a global sort.

Spark's ``percentile`` collects every distinct value in one task. This module uses a coarse histogram to
locate the bin containing a target position, then refines only that bin until the position falls on a
bin's minimum or maximum. Only histograms are collected to the driver; their size depends on the value
range, not the row count. Each refinement rescans the input, so the input should be materialized.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    substring,
    when,
)

from tillwise.functions.numbers import to_fraction

BINS_PER_DOUBLING = 1024
CELLS_PER_SPLIT = 4096
HEX_DIGITS_PER_SPLIT = 3
# For approximate quantiles: a KLL sketch of this size has a rank error of at most about 1 in 20,000.
SKETCH_SIZE = 65_535
SKETCH_MERGE_TASKS = 512


class GroupOrderStatistics(NamedTuple):
    """A group's value count and its values at the requested sorted positions."""

    size: int
    at: dict[int, Any]


class _Bin(NamedTuple):
    low: Any
    high: Any
    size: int


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute the row ``count`` and an array of quantile estimates per column in a single pass.

    Sketches are merged in two stages so that no task receives them all. Empty input produces no rows.
    """
    merge_key = (spark_partition_id() % SKETCH_MERGE_TASKS).alias("merger")
    numeric_df = df.select(merge_key, *[col(name).cast("double") for name in columns])
    sketches = [
        kll_sketch_agg_double(name, SKETCH_SIZE).alias(name) for name in columns
    ]
    merged_sketches = [
        kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in columns
    ]
    summary = (
        numeric_df.groupBy("merger")
        .agg(count("*").alias("n"), *sketches)
        .agg(F.sum("n").alias("count"), *merged_sketches)
    )
    estimates = [
        kll_sketch_get_quantile_double(name, lit(list(probabilities))).alias(name)
        for name in columns
    ]
    return summary.filter("count > 0").select("count", *estimates)


def exact_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    group: Column | None = None,
    copies: Column | None = None,
) -> dict[Any, list[float]]:
    """Return one linearly interpolated quantile per probability for each group with non-null values."""

    def get_positions(size: int) -> list[int]:
        return [
            round_fn(to_fraction(probability) * (size - 1))
            for probability in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: GroupOrderStatistics, probability: float) -> float:
        position = to_fraction(probability) * (stats.size - 1)
        lower = stats.at[math.floor(position)]
        upper = stats.at[math.ceil(position)]
        return (
            float(lower)
            if lower == upper
            else lower + (upper - lower) * float(position % 1)
        )

    stats_by_group = order_statistics(df, value, get_positions, group, copies)
    return {
        key: [interpolate(stats, probability) for probability in probabilities]
        for key, stats in stats_by_group.items()
    }


def order_statistics(
    df: DataFrame,
    value: Column,
    get_positions: Callable[[int], Iterable[int]],
    group: Column | None = None,
    copies: Column | None = None,
) -> dict[Any, GroupOrderStatistics]:
    """Return each group's values at the given zero-based sorted positions, ignoring nulls.

    ``value`` must be a non-NaN number or a hexadecimal digest; ``copies`` is its frequency weight
    (default 1). ``get_positions`` maps a group's size to its target positions. ``group`` is meant for
    a small, fixed set of labels, such as stages; if omitted, the result has the single key ``None``.
    """
    label = expr("string(NULL)") if group is None else group
    counts = df.select(label, value, lit(1) if copies is None else copies).toDF(
        "label", "value", "copies"
    )
    histograms = _build_histogram(
        counts, _coarse_bin(is_digest=dict(counts.dtypes)["value"] == "string")
    )
    while True:
        stats_by_group, bins_to_refine = _resolve_positions(histograms, get_positions)
        if not bins_to_refine:
            return stats_by_group
        refined_histograms = _build_histogram(
            counts, coalesce(*[_refine_bin(key, bin_) for key, bin_ in bins_to_refine])
        )
        for key, sub_bins in refined_histograms.items():
            histograms[key] = sorted(
                [bin_ for bin_ in histograms[key] if (key, bin_) not in bins_to_refine]
                + sub_bins
            )


def _build_histogram(counts: DataFrame, bin_id: Column) -> dict[Any, list[_Bin]]:
    summary = (
        counts.withColumn("cell", bin_id)
        .filter("cell IS NOT NULL")
        .groupBy("label", "cell")
        .agg(F.min("value"), F.max("value"), F.sum("copies"))
        .drop("cell")
    )
    histograms = defaultdict(list)
    for key, low, high, size in summary.collect():
        histograms[key].append(_Bin(low, high, size))
    return {key: sorted(bins) for key, bins in histograms.items()}


def _coarse_bin(is_digest: bool) -> Column:
    if is_digest:
        return substring("value", 1, HEX_DIGITS_PER_SPLIT)
    return expr(
        f"floor(signum(value) * log2(abs(double(value)) + 1) * {BINS_PER_DOUBLING})"
    )


def _refine_bin(key: Any, bin_: _Bin) -> Column:
    """Return the sub-bin ID for values of group ``key`` within ``bin_``, and null for all other values."""
    value = col("value")
    if isinstance(bin_.low, str):
        sub_bin = substring(
            value, 1, len(commonprefix([bin_.low, bin_.high])) + HEX_DIGITS_PER_SPLIT
        )
    else:
        sub_bin = floor((value - bin_.low) / (bin_.high - bin_.low) * CELLS_PER_SPLIT)
    is_in_bin = col("label").eqNullSafe(key) & value.between(bin_.low, bin_.high)
    return when(
        is_in_bin, struct(lit(str(bin_.low)).alias("parent"), sub_bin.alias("part"))
    )


def _resolve_positions(
    cells: dict[Any, list[_Bin]], get_positions: Callable[[int], Iterable[int]]
) -> tuple[dict[Any, GroupOrderStatistics], set[tuple[Any, _Bin]]]:
    """Return the order statistics resolved by the current bins, and the bins to refine for the remaining positions."""
    stats_by_group, bins_to_refine = {}, set()
    for key, bins in cells.items():
        cumulative_counts = list(accumulate(bin_.size for bin_ in bins))
        stats_by_group[key] = GroupOrderStatistics(cumulative_counts[-1], {})
        for position in get_positions(cumulative_counts[-1]):
            index = bisect_right(cumulative_counts, position)
            bin_ = bins[index]
            if (
                bin_.low == bin_.high
                or position == cumulative_counts[index] - bin_.size
            ):
                stats_by_group[key].at[position] = bin_.low
            elif position == cumulative_counts[index] - 1:
                stats_by_group[key].at[position] = bin_.high
            else:
                bins_to_refine.add((key, bin_))
    return stats_by_group, bins_to_refine
