"""Tests comparing exact top-k inner product search with brute force."""

import math

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from tillwise.llm import top_k
from tillwise.sources.tables import literal_table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, score string, terms string"


def search(spark, vectors, k):
    embeddings = top_k.quantise_embeddings(
        literal_table(
            spark, [(*vector, "other", None) for vector in vectors], EMBEDDING_SCHEMA
        )
    )
    return collect_sorted_rows(
        top_k.top_inner_products(embeddings.filter("vec_id % 5 = 0"), embeddings, k)
    )


@pytest.mark.parametrize("rows_per_shard", [20, 1000])
def test_top_k_matches_brute_force(spark, monkeypatch, rows_per_shard):
    monkeypatch.setattr(top_k, "ROWS_PER_SHARD", rows_per_shard)
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", rows_per_shard // 2)
    vectors = dict(
        enumerate(
            (np.random.default_rng(1).integers(-4, 5, (120, 6)) / 512).tolist(), -30
        )
    )
    vectors |= {
        200: [],
        205: [0.0] * 6,
        210: [-1.0],
        215: [0.25] * 3000,
        **dict.fromkeys(range(300, 360), [0.5] * 6),
    }
    invalid_rows = [
        (400, None),
        (405, [1.0, None]),
        (410, [math.nan]),
        (415, [-math.inf]),
        (None, [9.0] * 6),
    ]
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    expected = []
    for query_id in sorted(vec_id for vec_id in quantised if vec_id % 5 == 0):
        candidates = sorted(
            (-sum(map(int.__mul__, quantised[query_id], quantised[vec_id])), vec_id)
            for vec_id in quantised
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:5], 1)
        ]
    assert (
        search(spark, [*vectors.items(), *invalid_rows, (300, vectors[300])], 5)
        == expected
    )


def test_handles_fewer_than_k_candidates(spark):
    assert search(spark, [(0, [1.0]), (1, [-1.0])], 5) == [(0, 1, 1, -65536)]
    assert (
        search(spark, [(0, [1.0])], 5)
        == search(spark, [(1, [1.0])], 5)
        == search(spark, [], 5)
        == []
    )
