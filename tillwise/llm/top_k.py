"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Corpus vectors are partitioned into shards and queries into blocks, both of bounded size. Each task builds
an inverted index for one shard, accumulates its postings into a dense score array for each query in one
block, and selects the shard's top k. A window function then merges the results. Nothing is broadcast.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from tillwise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    mark_run_starts,
)
from tillwise.llm.documents import deduplicate_by_key
from tillwise.llm.expressions import indices
from tillwise.operators.ranking import top_per_group

QUERIES_PER_BLOCK = 4096
ROWS_PER_SHARD = 16_384


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``embedding`` with ``floor(scale * x)`` into sparse integer vectors ``(vec_id, terms, weights)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, and extra columns are ignored.
    """
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    valid_vectors = vectors.filter(
        forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    )
    levels = transform("embedding", lambda x: floor(scale * x)).alias("levels")
    dense = deduplicate_by_key(valid_vectors, "vec_id", "embedding").select(
        "vec_id", levels
    )
    terms = F.filter(indices(0, size("levels")), lambda term: col("levels")[term] != 0)
    return dense.select(
        "vec_id", terms.alias("terms"), array_remove("levels", 0).alias("weights")
    )


def top_inner_products(
    queries: DataFrame, corpus: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs are sparse vectors from ``quantise_embeddings`` and are read twice. Ties go to the smaller
    id. A vector that shares no term with a query scores 0 and is still ranked, so empty vectors and
    different lengths are supported. The job fails if the weights could make a score overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks = queries.count() // QUERIES_PER_BLOCK + 1
    num_shards = corpus.count() // ROWS_PER_SHARD + 1

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucket_id = pmod(xxhash64("vec_id"), num_buckets).cast("int").alias(bucket_col)
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col)
        vector_columns = [
            col(name).alias(name) for name in ("vec_id", "terms", "weights")
        ]
        return df.select(*vector_columns, bucket_id, replica_id)

    query_groups = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    corpus_groups = bucket_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    shard_results = query_groups.cogroup(corpus_groups).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own_id),
        "query_id bigint, vec_id bigint, score bigint",
    )
    merged = top_per_group(
        shard_results, ["query_id"], [-col("score"), col("vec_id")], k, "rank"
    )
    return merged.select("query_id", "rank", "vec_id", "score")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    postings = _build_inverted_index(shard)
    max_abs_weight = max(
        (np.abs(weights.astype(float)).max() for _, weights in postings.values()),
        default=0.0,
    )
    terms, weights, lengths = _flatten_sparse_vectors(block)
    results = [np.empty((3, 0), np.int64)]
    for query_id, (start, end) in zip(
        block["vec_id"].to_numpy(), pairwise(lengths_to_offsets(lengths)), strict=True
    ):
        if np.abs(weights[start:end].astype(float)).sum() * max_abs_weight >= 2.0**63:
            raise OverflowError(
                f"The scores of query {query_id} may not fit 64 bits; use a smaller scale"
            )
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(
            terms[start:end].tolist(), weights[start:end].tolist(), strict=True
        ):
            if term in postings:
                row_idx, posting_weights = postings[term]
                np.add.at(scores, row_idx, weight * posting_weights)
        top_idx = _top_k_indices(scores, k + skip_own_id)
        top_idx = top_idx[ids[top_idx] != query_id] if skip_own_id else top_idx
        results.append(
            np.stack([np.full(len(top_idx), query_id), ids[top_idx], scores[top_idx]])
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _flatten_sparse_vectors(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened terms and weights, and the number of terms in each row."""
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    return terms, weights, pc.list_value_length(vectors["terms"]).to_numpy()


def _build_inverted_index(shard: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list: the indices of the rows that contain it, and their weights."""
    terms, weights, lengths = _flatten_sparse_vectors(shard)
    order = np.argsort(terms, kind="stable")
    terms, weights, row_idx = (
        terms[order],
        weights[order],
        lengths_to_segment_ids(lengths)[order],
    )
    bounds = pairwise([*np.flatnonzero(mark_run_starts(terms)), len(terms)])
    return {
        int(terms[start]): (row_idx[start:end], weights[start:end])
        for start, end in bounds
    }


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores using linear-time selection. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )
