"""Cosine similarity of sparse vectors.

The input has the columns ``vector``, ``axis`` and ``amount`` (positive): product vectors indexed by customer,
or customer vectors indexed by product. It is scanned several times and should be materialized.

A self-join on ``axis`` would emit a row for every pair on every axis, and send the widest axis to a
single task. The matrix product is computed in two shuffles instead, using the "stripes" method (Lin and
Dyer, 2010):

1. Entries are partitioned by axis. Each task multiplies its block and emits one *stripe* per query
   vector: arrays of its partners (the vectors that share an axis with it) and their partial dot products.
2. Stripes are partitioned by query and summed incrementally, and each task emits only the top partners.

Skew is handled on both sides of the matrix:

- A vector with many entries, such as a product that everyone buys, is pre-aggregated per block in
  step 1, and its stripes are split into *slices* of partners that step 2 processes independently. The
  same applies to a vector with few entries but potentially many partners.
- A wide axis, such as a reseller who buys everything, is split into a grid of narrow ones.
- For top-N neighbour lists, the widest axes (*hubs*) are excluded from the matrix product; see ``_with_hubs``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.numbers import descending_score_key, hash_uniform
from tillwise.operators import inner_products, kernels
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import UNLIMITED, top_per_group
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize

# An axis with more entries than this is split, unless it is one of the widest and is treated as a hub.
WIDE_AXIS = 2048
MOST_HUBS = 32
# Number of approximate candidates rescored exactly for each requested neighbour.
CANDIDATES_PER_NEIGHBOUR = 2
# Per-task limits for step 1: entries bound memory, and terms (single multiplications) bound run time.
ENTRIES_PER_BLOCK = 4_000_000
TERMS_PER_BLOCK = 500_000_000
# A query gets at least one slice per this many entries, and step 2 merges about this many terms at a time.
ENTRIES_PER_SLICE = 20_000
TERMS_PER_MERGE = 250_000


class _Workload(NamedTuple):
    """Size statistics of a matrix product, used to choose the number of tasks and groups."""

    entries: float
    terms: float
    wide_partners: int
    most_narrow_partners: int


def compute_all_pair_similarities(entries: DataFrame) -> DataFrame:
    """Compute the ``similarity`` of every pair that shares an axis, with ``vector`` less than ``neighbour``."""
    matrix_product = _MatrixProduct(
        entries, compute_vector_stats(entries).withColumn("depth", lit(UNLIMITED))
    )
    return matrix_product.named(
        _aggregate_stripes(
            matrix_product.roles,
            matrix_product.workload,
            matrix_product.vector_count,
            lists=False,
        )
    )


def find_nearest_neighbours(
    entries: DataFrame, limits: int | DataFrame, vector_stats: DataFrame | None = None
) -> DataFrame:
    """Return ranked nearest neighbours. ``limits`` is one count for all vectors, or a ``depth`` per query ``vector``.

    Given the stored output of ``compute_vector_stats``, ``entries`` only needs the axes of the query vectors.
    """
    vector_stats = (
        compute_vector_stats(entries) if vector_stats is None else vector_stats
    )
    if isinstance(limits, int):
        return _MatrixProduct(
            entries, vector_stats.withColumn("depth", lit(limits))
        ).lists()
    query_limits = limits.groupBy("vector").agg(F.max("depth").alias("depth"))
    return _MatrixProduct(
        entries, vector_stats.join(query_limits, "vector", "left").fillna({"depth": 0})
    ).lists()


def find_approximate_neighbours(
    entries: DataFrame, top_n: int, standard_error: float
) -> DataFrame:
    """Return approximate nearest neighbours with exact similarities, scoring only a few candidates per neighbour.

    Candidates are selected using estimates with at most the given ``standard_error``; see ``_apply_dimsum_sampling``.
    """
    num_candidates = lit(min(CANDIDATES_PER_NEIGHBOUR * top_n, UNLIMITED))
    matrix_product = _MatrixProduct(
        entries,
        compute_vector_stats(entries).withColumn("depth", num_candidates),
        standard_error,
    )
    return select_top_neighbours(
        score_pairs(entries, matrix_product.vectors, matrix_product.lists()),
        top_n,
        rounded=False,
    )


def score_pairs(
    entries: DataFrame, vector_stats: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute the ``similarity`` of each ``(vector, neighbour)`` pair. Cost is linear in the sparser vector's size."""
    pair_cols = ["one", "other"]
    pairs = pairs.select("vector", "neighbour").toDF(*pair_cols)
    for side in pair_cols:
        with_stats = lookup(
            pairs.withColumn("vector", col(side)),
            vector_stats,
            ["vector"],
            spread_by=pair_cols,
            how="inner",
        )
        pairs = with_stats.select(
            *pairs.columns, struct("size", "vector", "length").alias(f"of_{side}")
        )
    pairs = pairs.selectExpr(
        *pair_cols,
        "least(of_one, of_other).vector AS shorter",
        "greatest(of_one, of_other).vector AS longer",
        "of_one.length * of_other.length AS lengths",
    )
    probes = lookup(
        entries.toDF("shorter", "axis", "amount"),
        pairs,
        ["shorter"],
        spread_by=["axis"],
        how="inner",
    )
    terms = probes.join(entries.toDF("longer", "axis", "answer"), ["longer", "axis"])
    similarities = terms.groupBy(*pair_cols).agg(
        clip_similarity(expr("sum(amount * answer / lengths)"))
    )
    return similarities.toDF("vector", "neighbour", "similarity")


def score_queries(entries: DataFrame, queries: DataFrame) -> DataFrame:
    """Compute the similarity of a few query vectors to all other vectors that share an axis with them.

    With few ``queries`` the work is linear in the number of entries, and a plain join is cheapest.
    Entries are repartitioned by vector before the join, so the much larger set of terms is aggregated
    without a shuffle. Vectors with many entries stay distributed to avoid skew.
    """
    normalised = normalise_vectors(entries, compute_vector_stats(entries))
    query_entries = materialize(
        normalised.join(queries, "vector", "left_semi").select(
            "vector", "axis", "weight"
        )
    )

    def compute_similarities(candidate_entries: DataFrame) -> DataFrame:
        neighbours = candidate_entries.selectExpr(
            "vector AS neighbour", "axis", "weight AS neighbour_weight"
        )
        terms = lookup(
            neighbours, query_entries, ["axis"], spread_by=["neighbour"], how="inner"
        ).filter("vector != neighbour")
        return terms.groupBy("vector", "neighbour").agg(
            clip_similarity(expr("sum(weight * neighbour_weight)"))
        )

    is_skewed = col("size") > ENTRIES_PER_SLICE
    return compute_similarities(
        normalised.filter(~is_skewed).repartition("vector")
    ).union(compute_similarities(normalised.filter(is_skewed)))


def select_top_neighbours(
    similarities: DataFrame, top_n: int, rounded: bool = True
) -> DataFrame:
    """Keep each vector's most similar neighbours, numbered by ``rank``. Ties are broken by lowest id.

    ``rounded`` compares rounded scores so ties are deterministic; without it similarity never increases with rank.
    """
    sort_keys = [
        descending_score_key("similarity") if rounded else -col("similarity"),
        "neighbour",
    ]
    ranked = top_per_group(similarities, ["vector"], sort_keys, top_n, "rank")
    return ranked.select("vector", "rank", "neighbour", "similarity")


def compute_vector_stats(entries: DataFrame) -> DataFrame:
    """Compute each vector's L2 norm (``length``) and number of entries (``size``)."""
    return entries.groupBy("vector").agg(
        expr("sqrt(sum(amount * amount)) AS length"), expr("count(*) AS size")
    )


def normalise_vectors(entries: DataFrame, vector_stats: DataFrame) -> DataFrame:
    """Join the entries to ``vector_stats`` and replace ``amount`` with the L2-normalised ``weight``."""
    vector_stats = materialize(vector_stats)
    with_stats = lookup(
        entries,
        vector_stats,
        ["vector"],
        ["axis"],
        "inner",
        counts=vector_stats.withColumnRenamed("size", "count"),
    )
    return with_stats.withColumn("weight", expr("amount / length")).drop(
        "amount", "length"
    )


def clip_similarity(cosine: Column) -> Column:
    """Cap ``similarity`` at 1, since floating-point error can push the cosine of parallel vectors above it."""
    return least(cosine, lit(1.0)).alias("similarity")


class _MatrixProduct:
    """A matrix product with its workload statistics. ``roles`` holds each entry's query and partner weights."""

    def __init__(
        self, entries: DataFrame, vector_stats: DataFrame, standard_error: float = 0.0
    ):
        # The stripe arrays hold numeric ids, assigned in vector order so that tasks break ties correctly.
        indexed_vectors = vector_stats.orderBy("vector").withColumn(
            "id", monotonically_increasing_id()
        )
        self.widths = (
            entries.groupBy("axis")
            .count()
            .selectExpr("axis", "count AS queries", "count AS partners")
        )
        self.vectors, self.workload = run_concurrently(
            entries.sparkSession,
            lambda: materialize(indexed_vectors),
            lambda: _measure_workload(self.widths),
        )
        self.vector_count = self.vectors.count()
        weighted_entries = normalise_vectors(entries, self.vectors).selectExpr(
            "axis",
            "id",
            "size",
            "depth",
            "if(depth > 0, weight, 0) AS query_weight",
            "weight AS partner_weight",
        )
        self.roles = (
            _apply_dimsum_sampling(weighted_entries, standard_error)
            if standard_error
            else weighted_entries
        )

    def lists(self) -> DataFrame:
        """Return the top ``depth`` neighbours of each vector. Duplicate pairs keep their highest score."""
        if self.workload.wide_partners:
            wide_axes = self.widths.filter(col("partners") > WIDE_AXIS).orderBy(
                -col("partners"), "axis"
            )
            candidates = self._with_hubs(
                [row["axis"] for row in wide_axes.take(MOST_HUBS)]
            )
        else:
            candidates = _aggregate_stripes(
                self.roles, self.workload, self.vector_count, lists=True
            )
        return self.named(self._ranked(candidates), "rank")

    def named(self, pairs: DataFrame, *kept: str) -> DataFrame:
        """Map the numeric ``id`` and ``partner`` back to the original ``vector`` and ``neighbour`` keys."""
        with_query_key = lookup(
            pairs, self.vectors, ["id"], spread_by=["partner"], how="inner"
        )
        with_query_key = with_query_key.selectExpr(
            "vector AS query", "partner AS id", "similarity", *kept
        )
        with_both_keys = lookup(
            with_query_key, self.vectors, ["id"], spread_by=["query"], how="inner"
        )
        neighbour = col("vector").alias("neighbour")
        similarity = clip_similarity(col("similarity"))
        return with_both_keys.select(
            col("query").alias("vector"), *kept, neighbour, similarity
        )

    def _ranked(self, found: DataFrame) -> DataFrame:
        pairs = (
            found.repartition("id")
            .groupBy("id", "partner")
            .agg(F.max("similarity").alias("similarity"))
        )
        rank = row_number().over(
            Window.partitionBy("id").orderBy(
                descending_score_key("similarity"), "partner"
            )
        )
        ranked = lookup(
            pairs.withColumn("rank", rank),
            self.vectors,
            ["id"],
            spread_by=["partner"],
            how="inner",
        )
        return ranked.filter("rank <= depth").select(
            *pairs.columns, "rank", expr("rank = depth AS is_last")
        )

    def _with_hubs(self, hubs: list[Any]) -> DataFrame:
        """Generate neighbour candidates without enumerating pairs on hub axes. The final lists are unchanged.

        A vector's weights on the hubs are its *profile*. Pairs that share a non-hub axis add the dot
        product of their profiles to their score. For all other pairs that dot product is the whole score,
        so an inner product search over the profiles finds the few that can still enter the top N. A
        vector with no hub entries has a null profile, which takes no space.
        """
        is_hub = col("axis").isin(hubs)
        hub_weights = [
            F.sum(when(col("axis") == hub, col("partner_weight")).otherwise(0.0))
            for hub in hubs
        ]
        profiles = materialize(
            self.roles.filter(is_hub)
            .groupBy("id", "depth")
            .agg(array(*hub_weights).alias("hub"))
        )
        non_hub_entries = lookup(
            self.roles.filter(~is_hub), profiles, ["id", "depth"], spread_by=["axis"]
        )
        workload = _measure_workload(self.widths.filter(~is_hub))
        non_hub_candidates = materialize(
            self._ranked(
                _aggregate_stripes(
                    non_hub_entries, workload, self.vector_count, lists=True
                )
            )
        )

        queries = profiles.filter("depth > 0").join(
            non_hub_candidates.filter("is_last"), "id", "left"
        )
        queries = materialize(
            queries.selectExpr(
                "id AS query", "hub AS features", "depth", "similarity AS bar"
            )
        )
        # Among identical profiles only the lowest ids can rank. Keep one extra to allow for the query itself.
        max_ids_per_profile = (queries.agg(F.max("depth")).first()[0] or 0) + 1
        items = top_per_group(
            profiles, ["hub"], ["id"], max_ids_per_profile
        ).selectExpr("id AS item", "hub AS features")
        self_pairs = queries.selectExpr("query", "query AS item")
        hub_candidates = inner_products.find_top_item_candidates(
            queries, items, self_pairs, len(hubs)
        ).filter("score > 0")
        return non_hub_candidates.select("id", "partner", "similarity").union(
            hub_candidates
        )


def _apply_dimsum_sampling(entries: DataFrame, standard_error: float) -> DataFrame:
    """Add the columns tasks use to sample small dot product terms, based on DIMSUM (Zadeh and Carlsson, 2013).

    A term below the query's ``grain`` is sampled with probability proportional to its value (when the
    partner's weight is at least ``bar``) and then contributes a full ``grain``. The variance of a sum of
    n terms is at most ``grain`` and at most ``n / 4 * grain**2``, which determines ``grain``. Most pairs
    with only small terms are never generated, especially for vectors with many entries.
    """
    sampling_threshold = greatest(
        lit(standard_error**2), 2 * standard_error / sqrt("size")
    )
    return entries.withColumns(
        {
            "grain": sampling_threshold,
            "bar": sampling_threshold
            * hash_uniform("axis", "id")
            / col("query_weight"),
        }
    )


def _measure_workload(axis_counts: DataFrame) -> _Workload:
    """Aggregate per-axis ``queries`` and ``partners`` counts into workload statistics."""
    replicated_count_expr = f"queries * ceil(partners / {WIDE_AXIS}) + partners * ceil(queries / {WIDE_AXIS})"
    totals = axis_counts.selectExpr(
        f"coalesce(sum(double({replicated_count_expr})), 0)",
        "coalesce(sum(double(queries) * partners), 0)",
        f"coalesce(sum(partners) FILTER (WHERE partners > {WIDE_AXIS}), 0)",
        f"coalesce(max(partners) FILTER (WHERE partners <= {WIDE_AXIS}), 0)",
    )
    return _Workload(*totals.first())


def _split_wide_axes(entries: DataFrame) -> tuple[DataFrame, _Workload]:
    """Salt each wide axis into a grid of narrow ones, so each query-partner pair lands in exactly one cell."""
    count_exprs = [
        expr("count_if(query_weight > 0) AS queries"),
        expr("count_if(partner_weight > 0) AS partners"),
    ]
    axis_counts = materialize(
        entries.groupBy("axis").agg(*count_exprs).filter("queries > 0")
    )
    with_counts = lookup(entries, axis_counts, ["axis"], spread_by=["id"], how="inner")
    grid_rows = ceil(col("queries") / WIDE_AXIS)
    grid_columns = ceil(col("partners") / WIDE_AXIS)

    def assign_salt(num_buckets: Column) -> Column:
        return pmod(xxhash64("id"), num_buckets)

    def explode_salts(num_buckets: Column) -> Column:
        return explode(sequence(lit(0), num_buckets - 1))

    is_wide = (grid_rows > 1) | (grid_columns > 1)
    wide_entries = with_counts.filter(is_wide)
    narrow_entries = with_counts.filter(~is_wide).withColumns(
        {"row": lit(0), "column": lit(0)}
    )
    query_entries = wide_entries.filter("query_weight > 0").withColumns(
        {
            "partner_weight": lit(0.0),
            "row": assign_salt(grid_rows),
            "column": explode_salts(grid_columns),
        }
    )
    partner_entries = wide_entries.filter("partner_weight > 0").withColumns(
        {
            "query_weight": lit(0.0),
            "row": explode_salts(grid_rows),
            "column": assign_salt(grid_columns),
        }
    )
    salted_entries = narrow_entries.unionByName(query_entries).unionByName(
        partner_entries
    )
    return salted_entries.withColumn(
        "axis", concat_ws(":", "axis", "row", "column")
    ).select(*entries.columns), _measure_workload(axis_counts)


def _compute_slice_count(workload: _Workload, vector_count: int) -> Column:
    """Compute a query's slice count from its size and maximum partner count, since step 2 holds all partners."""
    max_partners = least(col("size") * workload.most_narrow_partners, lit(vector_count))
    narrow_axis_slices = ceil(
        greatest(col("size") / ENTRIES_PER_SLICE, max_partners / TERMS_PER_MERGE)
    )
    return narrow_axis_slices + workload.wide_partners // TERMS_PER_MERGE


def _aggregate_stripes(
    entries: DataFrame, workload: _Workload, vector_count: int, lists: bool
) -> DataFrame:
    """Return ``(id, partner, similarity)`` for each slice's top pairs if ``lists`` is set, else for every pair once."""
    if workload.wide_partners:
        entries, workload = _split_wide_axes(materialize(entries))
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(
            parallelism,
            workload.entries / ENTRIES_PER_BLOCK,
            workload.terms / TERMS_PER_BLOCK,
        )
    )
    num_merge_groups = max(1, math.ceil(workload.terms / TERMS_PER_MERGE))
    stripe_schema = "id bigint, depth int, slice bigint, partners array<bigint>, sums array<double>, hub_terms array<double>"
    merge_stripes = kernels.merge_stripes

    # These type hints make Spark pass each group as an iterator of batches instead of a single table.
    def merge_group(stripes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_stripes(stripes, lists)

    return (
        entries.withColumn("slices", _compute_slice_count(workload, vector_count))
        .drop("size")
        .repartition(num_blocks, "axis")
        .sortWithinPartitions("axis")
        .mapInArrow(partial(kernels.block_stripes, lists=lists), stripe_schema)
        .withColumn("merge", pmod(xxhash64("id", "slice"), lit(num_merge_groups)))
        .groupBy("merge")
        .applyInArrow(merge_group, "id bigint, partner bigint, similarity double")
    )
