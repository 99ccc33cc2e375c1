"""Tests for the number of multiplications in all-pairs similarity, using a synthetic block."""

import numpy as np
import pyarrow as pa

from tillwise.operators import kernels


def test_all_pairs_computes_only_upper_triangle(monkeypatch):
    rng = np.random.default_rng(5)
    term_counts = []
    original_terms = kernels._terms
    weights = rng.random((30, 12))
    role = rng.integers(0, 4, (30, 12))
    queries = weights * (role != 0)
    partners = weights * (role != 1)
    axis = np.repeat(np.arange(30), 12)
    ids = np.concatenate([rng.permutation(12) for _ in range(30)])
    columns = {
        "axis": axis,
        "id": ids,
        "slices": 1 + ids % 3,
        "depth": np.ones(len(ids), np.int32),
    }
    block = pa.record_batch(
        columns
        | {"query_weight": queries[axis, ids], "partner_weight": partners[axis, ids]}
    )

    def terms_spy(*args):
        query, partner, terms = original_terms(*args)
        term_counts.append(len(terms))
        return query, partner, terms

    monkeypatch.setattr(kernels, "_terms", terms_spy)
    actual = np.zeros((12, 12))
    for stripe in pa.Table.from_batches(
        kernels.block_stripes([block], lists=False)
    ).to_pylist():
        assert {partner % (1 + stripe["id"] % 3) for partner in stripe["partners"]} == {
            stripe["slice"]
        }
        actual[stripe["id"], stripe["partners"]] += stripe["sums"]
    np.testing.assert_allclose(actual, np.triu(queries.T @ partners, 1))
    assert sum(term_counts) == np.triu(np.sign(queries.T) @ np.sign(partners), 1).sum()
