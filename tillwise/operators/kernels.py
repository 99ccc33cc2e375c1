"""NumPy and Arrow kernels that run inside Spark tasks on pre-partitioned blocks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tillwise.functions.numbers import SCORE_SCALE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERMS_PER_STEP = 1 << 16
# Stripes are buffered until their terms outnumber the already merged pairs by this many.
TERMS_PER_SUM = 1 << 18
# A query with more partners than this in one block is emitted in multiple batches.
PARTNERS_PER_BATCH = 1 << 18
# Keys that fill at least this fraction of their range are factorized with a lookup table instead of a sort.
DENSE_FILL_THRESHOLD = 1 / 32

# Dtypes of the buffered block columns. An entry pairs with ``width`` partners from its axis's ``start`` offset.
_BLOCK_TYPES = {
    "id": np.int64,
    "weight": np.float64,
    "width": np.int32,
    "start": np.int64,
}
# A packed query holds its vector index in the high bits and its entry index in this many low bits.
_ENTRY_BITS = 32
_ENTRY_MASK = (1 << _ENTRY_BITS) - 1
_VECTOR_COLUMNS = ("id", "depth", "slices", "grain", "hub")


def block_stripes(
    batches: Iterable[pa.RecordBatch], lists: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one stripe (partner ids and partial dot products) per query and slice for a block of axes.

    Entries must be grouped by axis. If ``lists`` is false, all pairs are generated, each only from its lower id.
    """
    vectors, entries = _read_block(batches, lists)
    if vectors is None:
        return
    ids, depths, slices = (
        vectors[name].to_numpy() for name in ("id", "depth", "slices")
    )
    max_slices = slices.max()
    hub_weights, hub_idx = _build_hub_weights(vectors)

    for query, partner, sums in _sparse_product(vectors, entries):
        stripe = query * max_slices + ids[partner] % slices[query]
        pair_idx = np.flatnonzero(partner != query)
        pair_idx = pair_idx[np.argsort(stripe[pair_idx], kind="stable")]
        query = query[pair_idx]
        partner = partner[pair_idx]
        stripe = stripe[pair_idx]
        starts = np.flatnonzero(np.diff(stripe, prepend=-1))
        offsets = np.append(starts, len(pair_idx))
        hub_terms = pa.nulls(len(starts), pa.list_(pa.float64()))
        if hub_weights is not None:
            terms = _hub_dot_products(hub_weights, hub_idx[query], hub_idx[partner])
            hub_terms = pa.ListArray.from_arrays(
                offsets, terms, mask=pa.array(hub_idx[query[starts]] < 0)
            )
        yield pa.record_batch(
            {
                "id": ids[query[starts]],
                "depth": depths[query[starts]],
                "slice": stripe[starts] % max_slices,
                "partners": pa.ListArray.from_arrays(offsets, ids[partner]),
                "sums": pa.ListArray.from_arrays(offsets, sums[pair_idx]),
                "hub_terms": hub_terms,
            }
        )


def merge_stripes(
    batches: Iterable[pa.RecordBatch], lists: bool
) -> Iterator[pa.RecordBatch]:
    """Sum each query's stripes and, if ``lists`` is true, keep only its top ``depth`` partners.

    Stripes are merged incrementally, so memory scales with the number of distinct pairs rather than blocks.
    """
    buffered = []
    term_count = 0
    merge_threshold = TERMS_PER_SUM
    for chunk in _chunk_stripes(batches):
        if term_count > merge_threshold:
            buffered = [_merge_stripes(buffered)]
            term_count = _term_count(buffered[0])
            merge_threshold = 2 * term_count + TERMS_PER_SUM
        buffered.append(chunk)
        term_count += _term_count(chunk)
    stripes = _merge_stripes(buffered)
    partner, sums, hub_terms = (
        stripes[name].flatten().to_numpy() for name in ("partners", "sums", "hub_terms")
    )
    query = stripes["partners"].value_parent_indices().to_numpy()
    cosines = sums + hub_terms
    selected = (
        _top_k_per_query(query, cosines, stripes["depth"].to_numpy())
        if lists
        else slice(None)
    )
    ids = stripes["id"].take(query[selected])
    yield pa.record_batch(
        {"id": ids, "partner": partner[selected], "similarity": cosines[selected]}
    )


def block_neighbours(group: pa.Table, block_size: int, top_n: int) -> pa.Table:
    """Return each vector's ``top_n`` nearest neighbours within its block of similar signatures.

    The cosine similarity is null unless both vectors are complete (``is_whole``).
    """
    group = group.sort_by(
        [(key, "ascending") for key in ("first_pick", "second_pick", "vector")]
    )
    _, axis_idx, row_idx = _factorize_lists(group["axes"])
    weight = pc.list_flatten(group["weights"]).to_numpy()
    ids = group["vector"]
    results = []
    is_whole = group["is_whole"].to_numpy()
    for rows in np.array_split(np.arange(len(group)), -(-len(group) // block_size)):
        block_slice = slice(*np.searchsorted(row_idx, [rows[0], rows[-1] + 1]))
        _, column, axis_counts = np.unique(
            axis_idx[block_slice], return_inverse=True, return_counts=True
        )
        # Axes used by only one vector contribute nothing, so map them to column 0, which is dropped.
        column = (np.cumsum(axis_counts > 1) * (axis_counts > 1))[column]
        block = np.zeros((len(rows), column.max() + 1))
        block[row_idx[block_slice] - rows[0], column] = weight[block_slice]
        cosines = block[:, 1:] @ block[:, 1:].T
        np.fill_diagonal(cosines, 0)
        left, right, cosine = _top_k_per_row(cosines, top_n, above=0)
        exact = pa.array(cosine, mask=~(is_whole[rows[left]] & is_whole[rows[right]]))
        results.append(
            {
                "vector": ids.take(rows[left]),
                "neighbour": ids.take(rows[right]),
                "similarity": exact,
            }
        )
    return pa.concat_tables(map(pa.table, results))


def best_of_shelf(queries: pa.Table, shelf: pa.Table) -> pa.Table:
    """Return each query's top ``depth`` items in ``shelf`` by dot product, excluding its ``barred`` items."""
    shelf, results = shelf.sort_by("item"), []
    items = shelf["item"].combine_chunks()
    vectors = _to_matrix(shelf["features"])
    sentinel = np.iinfo(np.int64).max
    for batch in queries.to_batches(max(1, 4 * TERMS_PER_STEP // len(items))):
        scores = _to_matrix(batch["features"]) @ vectors.T
        depths = batch["depth"].to_numpy()
        excluded = batch["barred"]
        sort_keys = np.arange(len(items)) - np.floor(scores * SCORE_SCALE + 0.5).astype(
            np.int64
        ) * len(items)
        excluded_rows = np.repeat(
            np.arange(len(batch)), excluded.value_lengths().fill_null(0)
        )
        sort_keys[excluded_rows, pc.index_in(excluded.flatten(), items).to_numpy()] = (
            sentinel
        )
        max_depth = min(depths.max(), len(items))
        top_keys = np.sort(np.partition(sort_keys, max_depth - 1)[:, :max_depth])
        query, rank = np.nonzero(
            (np.arange(max_depth) < depths[:, None]) & (top_keys != sentinel)
        )
        item = top_keys[query, rank] % len(items)
        results.append(
            [batch["query"].take(query), items.take(item), scores[query, item]]
        )
    schema = pa.schema(
        {"query": queries["query"].type, "item": items.type, "score": pa.float64()}
    )
    return pa.Table.from_batches(
        [pa.record_batch(columns, schema) for columns in results], schema
    )


def normal_equations(cells: pa.Table) -> pa.Table:
    """Compute each key's partial normal equations: cell count, right-hand side and the matrix's upper triangle."""
    cells = cells.sort_by("key")
    starts = np.flatnonzero(
        np.diff(cells["key"].combine_chunks().dictionary_encode().indices, prepend=-1)
    )
    features = np.ascontiguousarray(_to_matrix(cells["features"]).T)
    confidence = cells["confidence"].to_numpy()
    sums = [
        np.diff(starts, append=len(cells))[None],
        np.add.reduceat((1 + confidence) * features, starts, axis=1),
    ]
    sums += [
        np.add.reduceat(confidence * feature * features[i:], starts, axis=1)
        for i, feature in enumerate(features)
    ]
    equations = np.ascontiguousarray(np.concatenate(sums).T)
    return pa.table(
        {
            "key": cells["key"].take(starts),
            "equations": [row.tobytes() for row in equations],
        }
    )


def solved_factors(parts: pa.Table, gram: np.ndarray, penalty: float) -> pa.Table:
    """Sum and solve each key's ``normal_equations``, with an L2 penalty proportional to its cell count."""
    keys = parts["key"].combine_chunks().dictionary_encode()
    rank = len(gram)
    equations = np.frombuffer(b"".join(parts["equations"].to_pylist())).reshape(
        len(parts), -1
    )
    order = np.argsort(keys.indices.to_numpy(), kind="stable")
    sums = np.add.reduceat(
        equations[order],
        np.flatnonzero(np.diff(keys.indices.to_numpy()[order], prepend=-1)),
    )
    (rows, columns), matrices = np.triu_indices(rank), np.empty((len(sums), rank, rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = sums[:, 1 + rank :]
    matrices += gram
    matrices[:, range(rank), range(rank)] += penalty * sums[:, :1]
    features = np.linalg.solve(matrices, sums[:, 1 : 1 + rank, None]).ravel()
    factors = pa.ListArray.from_arrays(np.arange(len(sums) + 1) * rank, features)
    return pa.table({"key": keys.dictionary, "features": factors})


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _read_block(
    batches: Iterable[pa.RecordBatch], lists: bool
) -> tuple[pa.RecordBatch | None, dict[str, np.ndarray]]:
    """Read a block's vectors, sorted by id, and its entries, stored once for both query and partner roles.

    ``place`` holds each entry's vector index, and ``query`` holds the packed entries sorted by vector.
    ``work`` is the cumulative term count before each vector, counting at least one term per entry.
    """
    buffers = {name: bytearray() for name in _BLOCK_TYPES}
    vector_batches = []
    size = 0
    for batch in _rebatch_by_axis(batches):
        axis_entries = _build_axis_entries(batch, size, lists)
        size += len(batch)
        for name, dtype in _BLOCK_TYPES.items():
            buffers[name] += axis_entries[name].astype(dtype).tobytes()
        vector_batches.append(
            batch.select(
                [name for name in _VECTOR_COLUMNS if name in batch.column_names]
            )
        )
        if sum(map(len, vector_batches)) > 2 * len(vector_batches[0]):
            vector_batches = [_deduplicate_by_id(vector_batches)]
    if not vector_batches:
        return None, {}
    vectors = _deduplicate_by_id(vector_batches)
    entries = {
        name: np.frombuffer(buffers[name], dtype)
        for name, dtype in _BLOCK_TYPES.items()
    }
    # Overwrite and sort the ids in place to avoid holding two copies of a column.
    queries = entries.pop("id")
    vector_indices = np.empty(size, np.int32)
    work = np.zeros(len(vectors) + 1, np.int64)
    for offset in range(0, size, TERMS_PER_STEP):
        chunk = slice(offset, offset + TERMS_PER_STEP)
        vector_indices[chunk] = vector_idx = np.searchsorted(
            vectors["id"].to_numpy(), queries[chunk]
        )
        queries[chunk] = vector_idx << _ENTRY_BITS | np.arange(
            offset, offset + len(vector_idx)
        )
        np.add.at(
            work, vector_idx + 1, np.maximum(entries["width"][chunk], 1, dtype=np.int64)
        )
    queries.sort()
    return vectors, entries | {
        "place": vector_indices,
        "query": queries,
        "work": np.cumsum(work),
    }


def _rebatch_by_axis(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no axis is split across batches."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch])
        last_axis_start = pc.index(rows["axis"], rows["axis"][-1]).as_py()
        remainder = [rows.slice(last_axis_start)]
        if last_axis_start:
            yield rows.slice(0, last_axis_start)
    yield from remainder


def _deduplicate_by_id(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    return rows.take(np.unique(rows["id"].to_numpy(), return_index=True)[1])


def _build_axis_entries(
    batch: pa.RecordBatch, offset: int, lists: bool
) -> dict[str, np.ndarray]:
    """Build the entry arrays for a batch of complete axes, indexed from ``offset``.

    An entry has the same weight as query and as partner, or 0 for an unused role. Partners sort first in each axis.
    With term sampling, they are sorted by descending weight, and a query pairs with enough leading partners
    to fill its list, plus all that reach the ``bar`` threshold. In all-pairs mode, they are sorted by
    descending id, and a query pairs with those whose id is greater than its own.
    """
    axis_idx = batch["axis"].dictionary_encode().indices.to_numpy()
    ids, query_weight, partner_weight = (
        batch[name].to_numpy() for name in ("id", "query_weight", "partner_weight")
    )
    is_query = query_weight > 0
    is_partner = partner_weight > 0
    starts = np.flatnonzero(np.diff(axis_idx, prepend=-1))
    widths = np.bincount(axis_idx[is_partner], minlength=len(starts))[axis_idx]
    if "bar" in batch.column_names:
        sort_key = 2.0 * axis_idx - partner_weight
        order = np.lexsort((ids, ~is_partner, sort_key))
        n_eligible = (
            np.searchsorted(
                sort_key[order], 2.0 * axis_idx - batch["bar"].to_numpy(), "right"
            )
            - starts[axis_idx]
        )
        widths = np.minimum(
            widths, np.maximum(n_eligible, batch["depth"].to_numpy() + np.int64(1))
        )
    elif lists:
        order = np.argsort(2 * axis_idx + ~is_partner, kind="stable")
    else:
        desc_order = np.lexsort((-ids, axis_idx))
        preceding_partners = np.cumsum(is_partner[desc_order]) - is_partner[desc_order]
        widths[desc_order] = preceding_partners - preceding_partners[starts][axis_idx]
        order = desc_order[
            np.argsort(2 * axis_idx + ~is_partner[desc_order], kind="stable")
        ]
    return {
        "id": ids[order],
        "weight": np.where(is_query, query_weight, partner_weight)[order],
        "width": (widths * is_query)[order],
        "start": offset + starts,
    }


def _sparse_product(
    vectors: pa.RecordBatch, entries: dict[str, np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted query indices, partner indices and their dot products, in chunks of queries.

    A query that exceeds the per-chunk term limit, such as a best seller, is summed and emitted incrementally.
    """
    work = entries["work"]
    n_vectors = len(vectors)
    start = 0
    bounds = np.searchsorted(entries["query"], np.arange(n_vectors + 1) << _ENTRY_BITS)
    max_terms = max(TERMS_PER_STEP, int(DENSE_FILL_THRESHOLD * n_vectors))
    while start < n_vectors:
        stop = max(
            start + 1, np.searchsorted(work, work[start] + max_terms, "right") - 1
        )
        queries = entries["query"][bounds[start] : bounds[stop]]
        ends = np.cumsum(entries["width"][queries & _ENTRY_MASK], dtype=np.int64)
        if ends[-1] > max_terms:
            sums = np.zeros(n_vectors)
            splits = np.searchsorted(
                ends, np.arange(max_terms, ends[-1], max_terms), "right"
            )
            for chunk in np.split(queries, splits):
                np.add.at(sums, *_terms(vectors, entries, chunk)[1:])
            for offset in range(0, n_vectors, PARTNERS_PER_BATCH):
                partner = offset + np.flatnonzero(
                    sums[offset : offset + PARTNERS_PER_BATCH]
                )
                if len(partner):
                    yield np.full(len(partner), start, np.int64), partner, sums[partner]
        elif ends[-1]:
            query, partner, terms = _terms(vectors, entries, queries)
            pairs, pair_idx = _factorize_keys((query - start) * n_vectors + partner)
            query, partner = np.divmod(pairs, n_vectors)
            yield query + start, partner, np.bincount(pair_idx, terms)
        start = stop


def _terms(
    vectors: pa.RecordBatch, entries: dict[str, np.ndarray], queries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return both vector indices and the product of the weights for each query-partner pair."""
    query = queries >> _ENTRY_BITS
    entry = queries & _ENTRY_MASK
    start = entries["start"][np.searchsorted(entries["start"], entry, "right") - 1]
    width = entries["width"][entry]
    partner_entry = np.arange(width.sum()) + np.repeat(
        start - np.cumsum(width) + width, width
    )
    terms = (
        np.repeat(entries["weight"][entry], width) * entries["weight"][partner_entry]
    )
    if "grain" in vectors.column_names:
        is_sampled = partner_entry > np.repeat(
            start + vectors["depth"].to_numpy()[query], width
        )
        terms = np.maximum(
            terms, np.repeat(vectors["grain"].to_numpy()[query], width) * is_sampled
        )
    return np.repeat(query, width), entries["place"][partner_entry], terms


def _build_hub_weights(
    vectors: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray] | tuple[None, None]:
    """Return the hub weight matrix and each vector's row index in it (-1 for vectors without hub weights)."""
    if "hub" not in vectors.column_names or vectors["hub"].null_count == len(vectors):
        return None, None
    has_hub_weights = vectors["hub"].is_valid().to_numpy(zero_copy_only=False)
    hub_weights = vectors["hub"].flatten().to_numpy().reshape(has_hub_weights.sum(), -1)
    return hub_weights, np.cumsum(has_hub_weights) * has_hub_weights - 1


def _hub_dot_products(
    hub_weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the dot products of row pairs in chunks. The result is 0 where either row index is -1."""
    products = np.zeros(len(left))
    valid_idx = np.flatnonzero((left >= 0) & (right >= 0))
    for chunk in np.array_split(
        valid_idx, 1 + len(valid_idx) * hub_weights.shape[1] // TERMS_PER_STEP
    ):
        products[chunk] = np.einsum(
            "ij,ij->i", hub_weights[left[chunk]], hub_weights[right[chunk]]
        )
    return products


def _chunk_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of stripes into chunks of roughly ``TERMS_PER_STEP`` terms."""
    for batch in batches:
        chunk_ids = batch["partners"].offsets.to_numpy()[:-1] // TERMS_PER_STEP
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def _term_count(stripes: pa.RecordBatch) -> int:
    return len(stripes["partners"].flatten())


def _merge_stripes(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge chunks into one stripe per query, with distinct, sorted partners."""
    stripes = pa.Table.from_batches(chunks)
    _, first_stripe, query_idx = np.unique(
        stripes["id"].to_numpy(), return_index=True, return_inverse=True
    )
    partners, partner_idx, row_idx = _factorize_lists(stripes["partners"])
    pairs, pair_idx = _factorize_keys(query_idx[row_idx] * len(partners) + partner_idx)
    sums = np.bincount(pair_idx, pc.list_flatten(stripes["sums"]).to_numpy())
    hub_terms = np.zeros(len(pairs))
    # A pair's hub term is repeated in every stripe containing the pair, so assign it by index to count it once.
    has_hub_term = stripes["hub_terms"].is_valid().to_numpy()[row_idx]
    hub_terms[pair_idx[has_hub_term]] = pc.list_flatten(stripes["hub_terms"]).to_numpy()
    offsets = np.searchsorted(pairs, np.arange(len(first_stripe) + 1) * len(partners))
    pair_columns = {
        "partners": partners[pairs % len(partners)],
        "sums": sums,
        "hub_terms": hub_terms,
    }
    query_columns = [name for name in stripes.column_names if name not in pair_columns]
    columns = {
        name: stripes[name].take(first_stripe).combine_chunks()
        for name in query_columns
    }
    columns |= {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in pair_columns.items()
    }
    return pa.record_batch(columns).select(stripes.column_names).cast(stripes.schema)


def _factorize_lists(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a list column's sorted unique values, plus each element's inverse index and parent row index."""
    lists = lists.combine_chunks()
    encoded = lists.flatten().dictionary_encode()
    uniques, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return (
        uniques,
        inverse[encoded.indices.to_numpy()],
        lists.value_parent_indices().to_numpy(),
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each input key's index among them."""
    span = keys.max() + 1
    if len(keys) < DENSE_FILL_THRESHOLD * span:
        return np.unique(keys, return_inverse=True)
    is_present = np.zeros(span, bool)
    key_to_idx = np.empty(span, np.int32)
    is_present[keys] = True
    uniques = np.flatnonzero(is_present)
    key_to_idx[uniques] = np.arange(len(uniques))
    return uniques, key_to_idx[keys]


def _top_k_per_query(
    query: np.ndarray, cosine: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return the indices of each query's top pairs. Input is sorted, so the stable sort breaks ties by lower id."""
    order = np.argsort(
        query * (2 * int(SCORE_SCALE)) - (cosine * SCORE_SCALE + 0.5).astype(np.int64),
        kind="stable",
    )
    counts = np.bincount(query)
    return order[
        np.arange(len(order)) - (np.cumsum(counts) - counts)[query] < depths[query]
    ]


def _top_k_per_row(
    scores: np.ndarray, top_n: int, above: float
) -> tuple[np.ndarray, ...]:
    """Return the row indices, column indices and values of each row's top scores. Modifies ``scores`` in place."""
    rows, results = np.arange(len(scores)), []
    for _ in range(min(top_n, scores.shape[1])):
        columns = scores.argmax(axis=1)
        values = scores[rows, columns]
        scores[rows, columns] = -np.inf
        results.append([array[values > above] for array in (rows, columns, values)])
    return tuple(np.concatenate(parts) for parts in zip(*results, strict=True))
