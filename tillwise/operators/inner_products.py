"""Exact top-k maximum inner product search over low-dimensional dense vectors, without scoring all pairs.

Items are grouped by norm and direction into bounded-size buckets (the ``shelf`` column). Each query is
first scored against the highest-norm items in each direction, then only against the buckets whose upper
bound reaches its current k-th best score. Both passes run in bounded-size tiles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from tillwise.functions.numbers import SCORE_SCALE
from tillwise.operators import kernels
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import top_per_group
from tillwise.sources.scratch import materialize

LEADERS_PER_DIRECTION = 256
SHELF_SIZE = 1024
QUERIES_PER_TILE = 4096
# A task holds a tile's entire result in memory, so tiles get fewer queries when each requests many results.
RESULTS_PER_TILE = 250_000
# Norms halve from one level to the next, and the last level includes all smaller norms.
MAX_NORM_LEVEL = 32

_LEADERS = "leaders"


def find_top_item_candidates(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, dimensions: int
) -> DataFrame:
    """Return candidate (``query``, ``item``, ``score``) rows that include each query's top ``depth`` items.

    ``queries`` has ``query``, ``features``, ``depth`` and ``bar``, a nullable score threshold below which
    items may be pruned. ``items`` has ``item`` and ``features``. Pairs in ``excluded`` are never returned.
    Scores are compared to nine decimal places, with ties broken by ascending item.
    """
    bucketed_items = materialize(_bucket_items(materialize(items)))
    initial_scores = materialize(
        _scored(queries.withColumn("shelf", lit(_LEADERS)), bucketed_items, excluded)
    )
    query_stats = initial_scores.groupBy("query").agg(
        count("*").alias("found"), F.min("score").alias("last")
    )
    kth_score = when(col("found") >= col("depth"), col("last"))
    threshold = greatest(kth_score, "bar", lit(-math.inf)) - 2 / SCORE_SCALE
    pending_queries = queries.join(query_stats, "query", "left").withColumn(
        "bar", threshold
    )
    return initial_scores.union(
        _scored(
            materialize(
                _select_candidate_buckets(pending_queries, bucketed_items, dimensions)
            ),
            bucketed_items,
            excluded,
        )
    )


def _bucket_items(items: DataFrame) -> DataFrame:
    """Bucket items by norm level and direction, defined as the index of the largest absolute feature."""
    magnitudes = transform("features", lambda feature: F.abs(feature))
    with_norms = items.withColumns(
        {
            "length": _l2_norm(),
            "direction": array_position(magnitudes, array_max(magnitudes)),
        }
    )
    top_norm_items = top_per_group(
        with_norms, ["direction"], [-col("length"), "item"], LEADERS_PER_DIRECTION
    )
    bucket_index = floor(monotonically_increasing_id() / SHELF_SIZE)
    remaining_items = (
        with_norms.join(top_norm_items, "item", "left_anti")
        .withColumn("level", _norm_level(col("length")))
        .orderBy(
            "level",
            "direction",
            try_divide(array_max(magnitudes), col("length")),
            "item",
        )
        .withColumn("shelf", concat_ws(":", "level", "direction", bucket_index))
    )
    return remaining_items.unionByName(
        top_norm_items.select("item", "features", lit(_LEADERS).alias("shelf")), True
    )


def _select_candidate_buckets(
    queries: DataFrame, shelved: DataFrame, dimensions: int
) -> DataFrame:
    """Pair each query with the buckets whose Cauchy-Schwarz and bounding-box upper bounds both meet its threshold."""
    features = [col("features")[i] for i in range(dimensions)]
    lower_bounds = array(*map(F.min, features)).alias("lows")
    upper_bounds = array(*map(F.max, features)).alias("highs")
    bucket_bounds = shelved.groupBy("level", "shelf").agg(
        F.max("length").alias("longest"), lower_bounds, upper_bounds
    )
    max_level = _norm_level(try_divide(col("bar"), _l2_norm()))
    by_level = queries.withColumn("length", _l2_norm()).withColumn(
        "level", explode(sequence(lit(0), max_level))
    )
    box_bound = sum(
        greatest(feature * col("lows")[i], feature * col("highs")[i])
        for i, feature in enumerate(features)
    )
    return (
        lookup(by_level, bucket_bounds, ["level"], spread_by=["query"], how="inner")
        .filter(
            (col("length") * col("longest") >= col("bar")) & (box_bound >= col("bar"))
        )
        .select("query", "features", "depth", "shelf")
    )


def _scored(visits: DataFrame, shelved: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the top items for each query-bucket pair in ``visits``. Hot buckets are replicated across tiles."""
    required_tiles = greatest(
        count("*") / QUERIES_PER_TILE,
        F.sum(least("depth", lit(SHELF_SIZE))) / RESULTS_PER_TILE,
    )
    tile_counts = materialize(
        visits.groupBy("shelf").agg(ceil(required_tiles).alias("tiles"))
    )
    candidate_items = lookup(
        shelved, tile_counts, ["shelf"], spread_by=["item"], how="inner"
    )
    exclusions = lookup(
        excluded,
        candidate_items.select("item", "shelf"),
        ["item"],
        spread_by=["query"],
        how="inner",
    )
    tiled_queries = (
        lookup(visits, tile_counts, ["shelf"], spread_by=["query"], how="inner")
        .join(
            exclusions.groupBy("query", "shelf").agg(
                collect_list("item").alias("barred")
            ),
            ["query", "shelf"],
            "left",
        )
        .select(
            "shelf",
            expr("pmod(xxhash64(query), tiles) AS tile"),
            "query",
            "features",
            "depth",
            "barred",
        )
    )
    tiled_items = candidate_items.select(
        "shelf", expr("explode(sequence(0, tiles - 1))"), "item", "features"
    )
    tiled_items = tiled_items.toDF("shelf", "tile", "item", "features").groupBy(
        "shelf", "tile"
    )
    schema = f"query {dict(visits.dtypes)['query']}, item {dict(shelved.dtypes)['item']}, score double"
    find_top_items = kernels.best_of_shelf
    return (
        tiled_queries.groupBy("shelf", "tile")
        .cogroup(tiled_items)
        .applyInArrow(lambda queries, items: find_top_items(queries, items), schema)
    )


def _l2_norm() -> Column:
    return sqrt(
        aggregate("features", lit(0.0), lambda acc, feature: acc + feature * feature)
    )


def _norm_level(length: Column) -> Column:
    """Map a norm to a log2 level, with 0 for the largest. Null or non-positive norms get the last level."""
    level = coalesce(ceil(-log2(length) + 1.5), lit(MAX_NORM_LEVEL))
    return greatest(least(level, lit(MAX_NORM_LEVEL)), lit(0)).cast("int")
