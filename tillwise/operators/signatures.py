"""Approximate nearest neighbours for many sparse vectors using SortingLSH, at a cost linear in the vector count.

Each vector is truncated to its highest-weight entries so that it fits in one row. Weighted MinHash samples
two of its axes as a signature, which similar vectors tend to share. Vectors are sorted by signature, split
into small blocks and compared within each block. A very common signature just spans more blocks; no vector
is dropped. This is repeated for each hash table with different hash functions.

Only neighbour selection is approximate; every similarity returned is the exact cosine. Input
and output schemas are the same as in ``cosine``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tillwise.functions.numbers import hash_bucket, hash_uniform
from tillwise.operators import cosine, kernels
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import top_per_group
from tillwise.sources.scratch import materialize

NUM_HASH_TABLES = 6
BLOCK_SIZE = 128
VECTORS_PER_GROUP = 4096
HEAVIEST_ENTRIES = 1000


def approx_nearest_neighbours(
    entries: DataFrame, top_n: int, num_tables: int = NUM_HASH_TABLES
) -> DataFrame:
    """Return up to ``top_n`` neighbours per vector. Pairs with a truncated vector are scored exactly with a join."""
    vector_stats = materialize(cosine.compute_vector_stats(entries))
    normalised = cosine.normalise_vectors(entries, vector_stats)
    top_entries = top_per_group(
        normalised, ["vector"], [-col("weight"), "axis"], HEAVIEST_ENTRIES
    )
    block_pairs = _compare_in_blocks(
        _compute_signatures(top_entries, num_tables), vector_stats.count(), top_n
    )
    candidates = materialize(
        block_pairs.groupBy("vector", "neighbour").agg(
            F.max("similarity").alias("similarity")
        )
    )
    is_unscored = col("similarity").isNull()
    scored = candidates.filter(~is_unscored).withColumn(
        "similarity", cosine.clip_similarity(col("similarity"))
    )
    rescored = cosine.score_pairs(entries, vector_stats, candidates.filter(is_unscored))
    return cosine.select_top_neighbours(
        scored.unionByName(rescored), top_n, rounded=False
    )


def _compute_signatures(entries: DataFrame, num_tables: int) -> DataFrame:
    """Return one row per vector and hash table, with its entries as arrays and its two MinHash values."""
    entry_list = collect_list(struct(xxhash64("axis").alias("axis"), "weight"))
    signatures = [
        struct(
            _weighted_minhash(2 * n, "first_pick"),
            _weighted_minhash(2 * n + 1, "second_pick"),
        )
        for n in range(num_tables)
    ]
    vectors = entries.groupBy("vector").agg(
        entry_list["axis"].alias("axes"),
        entry_list["weight"].alias("weights"),
        (count("*") == F.max("size")).alias("is_whole"),
        array(*signatures).alias("picks"),
    )
    exploded = materialize(vectors).select(
        "*", posexplode("picks").alias("sorting", "pick")
    )
    return exploded.select("vector", "axes", "weights", "is_whole", "sorting", "pick.*")


def _weighted_minhash(seed: int, name: str) -> Column:
    """Build an aggregate that samples an axis in proportion to its squared weight, using one hash for all vectors."""
    axis_hash = xxhash64("axis", lit(seed))
    return min_by(
        axis_hash, -log(hash_uniform(axis_hash)) / expr("weight * weight")
    ).alias(name)


def _compare_in_blocks(
    signatures: DataFrame, num_vectors: int, top_n: int
) -> DataFrame:
    """Group vectors by their first MinHash value, salting oversized buckets, and compare them block by block."""
    salt_counts = signatures.groupBy("sorting", "first_pick").agg(
        ceil(count("*") / VECTORS_PER_GROUP).alias("parts")
    )
    salt = pmod(xxhash64("vector", "sorting"), col("parts"))
    compare = kernels.block_neighbours
    block_size = BLOCK_SIZE
    id_type = dict(signatures.dtypes)["vector"]
    return (
        lookup(
            signatures,
            salt_counts,
            ["sorting", "first_pick"],
            spread_by=["vector"],
            how="inner",
        )
        .withColumn(
            "group",
            hash_bucket(
                max(1, math.ceil(num_vectors / VECTORS_PER_GROUP)), "first_pick", salt
            ),
        )
        .groupBy("sorting", "group")
        .applyInArrow(
            lambda rows: compare(rows, block_size, top_n),
            f"vector {id_type}, neighbour {id_type}, similarity double",
        )
    )
