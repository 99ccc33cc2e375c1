"""Arrow kernels for the ALS solver in ``factors``, run on bounded-size partitions of customers (tiles)."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tillwise.operators.kernels import normal_equations, solved_factors

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_BATCH = 1 << 13


def packed_tile(cells: pa.Table) -> pa.Table:
    """Serialize a tile to one row: its cells as compressed Arrow IPC and the products whose factors it needs."""
    keys = {
        name: cells[name].combine_chunks().dictionary_encode()
        for name in ("customer_id", "stock_code")
    }
    batch = pa.record_batch({**keys, "confidence": cells["confidence"].to_numpy()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    products = keys["stock_code"].dictionary
    product_list = pa.ListArray.from_arrays([0, len(products)], products)
    return pa.table(
        {
            "tile": cells["tile"][:1],
            "cells": [sink.getvalue().to_pybytes()],
            "products": product_list,
        }
    )


def unpacked_tile(tile: pa.Table) -> pa.RecordBatch:
    """Deserialize the cells written by ``packed_tile``."""
    return pa.ipc.open_stream(tile["cells"][0].as_py()).read_next_batch()


def solved_customers(
    cells: pa.RecordBatch, products: pa.Table, gram: np.ndarray, penalty: float
) -> pa.Table:
    """Solve for the ``features`` of a tile's customers, holding the product factors fixed."""
    batches = _iter_key_batches(cells, "customer_id", "stock_code", products)
    factors = pa.concat_tables(
        solved_factors(normal_equations(batch), gram, penalty) for batch, _ in batches
    )
    return factors.rename_columns(["customer_id", "features"])


def product_parts(cells: pa.RecordBatch, customers: pa.Table, solvers: int) -> pa.Table:
    """Return each product's partial normal ``equations`` for a tile, or its raw cells if cheaper to shuffle.

    Each solver partition also gets a null-key row whose ``features`` hold the Gram matrix of these customers.
    """
    features = (
        pc.list_flatten(customers["features"]).to_numpy().reshape(len(customers), -1)
    )
    gram = np.einsum("ij,ik->jk", features, features).ravel()
    parts = [
        pa.table(
            {"features": [gram] * solvers, "solver": np.arange(solvers, dtype=np.int32)}
        )
    ]
    for batch, buyer_counts in _iter_key_batches(
        cells, "stock_code", "customer_id", customers
    ):
        should_aggregate = buyer_counts > features.shape[1] // 2
        parts.append(batch.filter(~should_aggregate))
        if should_aggregate.any():
            parts.append(normal_equations(batch.filter(should_aggregate)))
    combined = pa.concat_tables(parts, promote_options="permissive")
    return combined.select(
        ["key", "equations", "confidence", "features", "solver"]
    ).combine_chunks()


def solved_products(parts: pa.Table, gram: np.ndarray, penalty: float) -> pa.Table:
    """Solve for product ``features`` from ``product_parts`` output. ``gram`` covers customers not in any tile."""
    tile_grams = (
        pc.list_flatten(parts["features"].filter(parts["key"].is_null()))
        .to_numpy()
        .reshape(-1, *gram.shape)
    )
    raw_cells = parts.filter(parts["confidence"].is_valid())
    equations = parts.filter(parts["equations"].is_valid()).select(["key", "equations"])
    if len(raw_cells):
        equations = pa.concat_tables(
            [equations, normal_equations(raw_cells)], promote_options="permissive"
        )
    if not len(equations):
        return parts.select(["key", "features"])[:0]
    return solved_factors(equations, gram + tile_grams.sum(axis=0), penalty)


def _iter_key_batches(
    cells: pa.RecordBatch, key: str, other_key: str, fixed_factors: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of cells joined to the fixed factors, with each row's per-key count. Keys never span batches."""
    features = (
        fixed_factors["features"]
        .take(pc.index_in(cells[other_key].dictionary, fixed_factors[other_key]))
        .combine_chunks()
    )
    key_indices = cells[key].indices.to_numpy()
    order = np.argsort(key_indices, kind="stable")
    key_counts = np.bincount(key_indices)
    batch_ids = (np.cumsum(key_counts) // CELLS_PER_BATCH)[key_indices[order]]
    for row_indices in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        batch = cells.take(row_indices)
        columns = {
            "key": batch[key].dictionary_decode(),
            "confidence": batch["confidence"],
        }
        yield pa.table(
            {**columns, "features": features.take(batch[other_key].indices)}
        ), key_counts[key_indices[row_indices]]
