"""Near-duplicate detection with HyperMinHash LSH, verifying every match against the full shingle sets.

Only connectivity matters, so a cluster of duplicates is never expanded into all of its pairs:

1. Documents with identical shingle sets are collapsed to a single representative.
2. Sketches are split into LSH bands. Each bucket's members are compared with its most central member.
3. In buckets that still span several clusters, members outside the largest are compared with all others.

Bucket sizes are not capped. Comparisons run in tiles of bounded size, where pairs are filtered by
estimated similarity, verified exactly, and emitted only if they merge two clusters.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwise.llm import hyperminhash
from tillwise.llm.arrays import (
    segments_to_binary,
    dense_ranks,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tillwise.llm.documents import (
    doc_id,
    map_sub_batches,
    deduplicate_by_key,
    text_as_bytes,
)
from tillwise.llm.hyperminhash import BUCKETS, REGISTER
from tillwise.operators.components import connected_components
from tillwise.operators.joins import lookup
from tillwise.sources.scratch import materialize, materialize_with_cleanup

# Target weight of each of a tile's two sides. A document's weight is its size in bytes plus a fixed overhead.
SIDE_WEIGHT = 2 << 20
MIN_DOCUMENT_WEIGHT = 1024
# Buckets with more clusters than this are pruned before their members are compared.
CROWDED_BUCKET = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size in words, and the minimum Jaccard similarity at which two documents match."""

    words: int = 5
    threshold: float = 0.75

    def is_reached(self, intersection, union):
        """Check ``intersection / union >= threshold`` using exact integer arithmetic on arrays or columns."""
        ratio = Fraction(str(self.threshold)).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


def near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. There are
    no false positives; a pair exactly at the threshold is missed about once in 100,000 times. Null texts
    and texts without words never match. Rows with null ids are dropped, duplicate ids count once, and
    extra columns are ignored.
    """
    texts = deduplicate_by_key(docs.select(doc_id(), text_as_bytes()))
    schema = "doc_id bigint, n_shingles bigint, weight bigint, set_digest binary, sketch binary"
    sketches = materialize(
        map_sub_batches(texts, partial(_sketch_documents, likeness), schema)
    )
    representative_aggs = [
        min_by(name, "doc_id").alias(name) for name in ("doc_id", "weight", "sketch")
    ]
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(*representative_aggs)
    )
    clusters = materialize_with_cleanup(
        docs.sparkSession, lambda: _cluster_documents(distinct_sets, texts, likeness)
    )

    min_ids = clusters.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    set_components = distinct_sets.join(
        lookup(clusters, min_ids, ["label"], ["doc_id"]), "doc_id", "left"
    )
    set_components = set_components.select(
        "set_digest", coalesce("smallest", "doc_id").alias("smallest")
    )
    component_id = coalesce("smallest", "doc_id")
    return lookup(sketches, set_components, ["set_digest"], ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _sketch_documents(likeness: SimilaritySettings, rows: pa.RecordBatch) -> dict:
    shingles, offsets = hyperminhash.build_shingle_sets(rows["text"], likeness.words)
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": np.diff(offsets),
        "weight": np.diff(flatten_bytes(rows["text"])[1]) + MIN_DOCUMENT_WEIGHT,
        "set_digest": [
            hashlib.blake2b(shingles[a:b], digest_size=16).digest()
            for a, b in pairwise(offsets)
        ],
        "sketch": segments_to_binary(
            hyperminhash.build_sketches(shingles, offsets).ravel(),
            np.arange(len(rows) + 1) * BUCKETS,
        ),
    }


def _cluster_documents(
    distinct_sets: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Assign a connected-component ``label`` to each ``doc_id`` that shares an LSH bucket with another."""
    members = materialize(_get_bucket_members(distinct_sets, likeness))
    sketches = distinct_sets.select("doc_id", "sketch").join(
        members, "doc_id", "left_semi"
    )
    candidates = materialize(texts.join(sketches, "doc_id"))

    centres = members.groupBy("bucket").agg(
        max_by("doc_id", struct("reach", "doc_id")).alias("centre")
    )
    members = materialize(lookup(members, centres, ["bucket"], ["doc_id"]))
    is_centre = col("doc_id") == col("centre")
    centre_groups = members.select(
        col("centre").alias("group"), "doc_id", "weight", is_centre.alias("asks")
    ).distinct()
    edges = _find_similarity_edges(
        centre_groups.withColumn("label", col("doc_id")), candidates, likeness
    )
    labels = materialize(
        _merge_cluster_labels(
            candidates.select("doc_id", col("doc_id").alias("label")), edges
        )
    )

    non_centres = materialize(
        members.filter(~is_centre)
        .join(labels, "doc_id")
        .select("bucket", "doc_id", "weight", "label")
    )
    return _merge_cluster_labels(
        labels,
        _find_similarity_edges(
            _prune_candidates(
                _build_comparison_groups(non_centres), candidates, likeness
            ),
            candidates,
            likeness,
        ),
    )


def _get_bucket_members(
    distinct_sets: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the members of non-singleton LSH buckets. ``reach`` is the total size of a document's buckets."""
    band_width = hyperminhash.choose_band_width(likeness.threshold)
    band_bytes = band_width * REGISTER.itemsize
    band_starts = sequence(
        lit(1), lit(BUCKETS // band_width * band_bytes), lit(band_bytes)
    )
    bands = distinct_sets.select(
        "doc_id", "weight", "sketch", explode(band_starts).alias("start")
    )
    bucket = xxhash64(
        "start", substring("sketch", col("start"), lit(band_bytes))
    ).alias("bucket")
    members = bands.select(bucket, "doc_id", "weight")
    bucket_sizes = materialize(members.groupBy("bucket").count().filter("count > 1"))
    collisions = lookup(
        members, bucket_sizes, ["bucket"], ["doc_id"], "inner", counts=bucket_sizes
    )
    return collisions.withColumn(
        "reach", F.sum("count").over(Window.partitionBy("doc_id"))
    ).drop("count")


def _build_comparison_groups(members: DataFrame) -> DataFrame:
    """Build comparison groups from buckets that span more than one cluster.

    Buckets with the same largest cluster form one group, so a large cluster is shuffled once, not once per band.
    """
    largest_cluster = max_by("label", struct("count", "label")).alias("group")
    buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(count("*").alias("classes"), largest_cluster)
    )
    unresolved = lookup(
        members, buckets.filter("classes > 1"), ["bucket"], ["doc_id"], "inner"
    )
    is_oversized = col("classes") > CROWDED_BUCKET
    oversized_flags = bool_or(is_oversized).alias("in_a_crowd"), bool_and(
        is_oversized
    ).alias("only_in_crowds")
    groups = unresolved.groupBy("group", "doc_id", "weight", "label").agg(
        *oversized_flags
    )
    return materialize(groups.withColumn("asks", col("label") != col("group")))


def _prune_candidates(
    groups: DataFrame, candidates: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Prune unrelated documents from buckets inflated by shared boilerplate, without losing any match.

    A document cannot meet the threshold in those buckets if too many of its shingles are unique to it.
    """
    if groups.filter("in_a_crowd").isEmpty():
        return groups

    def explode_shingles(rows: pa.RecordBatch) -> dict:
        shingles, offsets = hyperminhash.build_shingle_sets(
            rows["text"], likeness.words
        )
        sizes = np.diff(offsets)
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), sizes)
        return {
            "shingle": shingles.view(np.int64),
            "doc_id": doc_ids,
            "total": np.repeat(sizes, sizes),
        }

    oversized_bucket_docs = candidates.join(
        groups.filter("in_a_crowd"), "doc_id", "left_semi"
    )
    shingles = map_sub_batches(
        oversized_bucket_docs.select("doc_id", "text"),
        explode_shingles,
        "shingle bigint, doc_id bigint, total bigint",
    )
    doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "total")]
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), *doc_aggs
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1").groupBy("doc_id", "total").count()
    )
    unmatchable = unique_counts.filter(
        ~likeness.is_reached(col("total") - col("count"), col("total"))
    ).select("doc_id")
    pruned_groups = groups.filter("only_in_crowds").join(
        unmatchable, "doc_id", "left_anti"
    )
    return groups.filter("NOT only_in_crowds").unionByName(pruned_groups)


def _merge_cluster_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    joined = lookup(
        labels,
        connected_components(edges).toDF("label", "component"),
        ["label"],
        ["doc_id"],
    )
    return joined.select("doc_id", coalesce("component", "label").alias("label"))


def _find_similarity_edges(
    groups: DataFrame, candidates: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Find edges between labels by comparing each query document (``asks``) with its whole ``group``.

    Large groups are split into a grid of tiles: queries are hash-partitioned by row, and all members by column.
    """

    def count_partitions(weight: Column) -> Column:
        return ceil(F.sum(weight) / SIDE_WEIGHT).cast("int")

    def build_tile_coords(count_col: str, to_coord) -> Column:
        return transform(sequence(lit(0), col(count_col) - 1), to_coord).cast(
            "array<struct<row: int, column: int>>"
        )

    groups = materialize(groups)
    weight = col("weight")
    grid_dims = count_partitions(when(col("asks"), weight)).alias(
        "rows"
    ), count_partitions(weight).alias("columns")
    with_dims = lookup(
        groups,
        groups.groupBy("group").agg(*grid_dims).filter("rows > 0"),
        ["group"],
        ["doc_id"],
        "inner",
    )
    doc_row, doc_column = (
        pmod(F.hash("doc_id"), col(count_col)) for count_col in ("rows", "columns")
    )
    column_tiles = build_tile_coords("rows", lambda row: struct(row, doc_column))
    row_tiles = build_tile_coords("columns", lambda column: struct(doc_row, column))
    replicated = with_dims.select(
        "*",
        inline(
            when(col("asks"), array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    is_query = col("asks") & (col("row") == doc_row)
    is_target = col("column") == doc_column
    tiles = replicated.select(
        "group",
        "row",
        "column",
        "doc_id",
        "label",
        is_query.alias("asks"),
        is_target.alias("answers"),
    )
    docs_by_tile = tiles.join(candidates, "doc_id").groupBy("group", "row", "column")
    return docs_by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, likeness), "a bigint, b bigint"
    )


def _find_tile_edges(tile: pa.Table, likeness: SimilaritySettings) -> pa.Table:
    """Return at most one edge per document, linking its label to the smallest connected label in the tile."""
    shingles, offsets = hyperminhash.build_shingle_sets(
        tile["text"].combine_chunks(), likeness.words
    )
    shingles, sizes, in_query = (
        dense_ranks(shingles),
        np.diff(offsets),
        np.zeros(len(shingles), bool),
    )
    sketches = (
        flatten_bytes(tile["sketch"].combine_chunks())[0]
        .view(REGISTER)
        .reshape(-1, BUCKETS)
    )
    input_labels = tile["label"].to_numpy()
    is_target = tile["answers"].to_numpy()
    labels = input_labels.copy()
    min_estimate = hyperminhash.min_candidate_estimate(likeness.threshold)
    for query in np.flatnonzero(tile["asks"].to_numpy()):
        targets = np.flatnonzero(is_target & (labels != labels[query]))
        estimates = hyperminhash.estimate_jaccard(
            sketches[query], sizes[query], sketches[targets], sizes[targets]
        )
        targets = targets[estimates >= min_estimate]
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        if not len(targets):
            continue
        in_query[query_shingles] = True
        intersection = segment_sums(
            in_query[shingles[concat_ranges(offsets[targets], sizes[targets])]],
            lengths_to_offsets(sizes[targets]),
        )
        in_query[query_shingles] = False
        matched_labels = labels[
            np.append(
                targets[
                    likeness.is_reached(
                        intersection, sizes[query] + sizes[targets] - intersection
                    )
                ],
                query,
            )
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return pa.table(
        {"a": labels[labels != input_labels], "b": input_labels[labels != input_labels]}
    )
