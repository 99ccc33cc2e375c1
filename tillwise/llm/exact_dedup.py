"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Each text is split into chunks, and each chunk gets a collision-checked ID. The ordered IDs form the
text's chunk manifest (the ``recipe`` column). Texts are equal if and only if their manifests are. Text
is shuffled once, as chunks already deduplicated within each task, and never as whole documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillwise.llm.documents import doc_id, deduplicate_by_key, sanitised_text
from tillwise.llm.expressions import between, indices, let
from tillwise.operators.joins import lookup
from tillwise.sources.scratch import materialize, materialize_with_cleanup

# Match up to and including a full stop or line break, or 256 characters without one.
SEGMENT_PATTERN = r"[^.\n]{0,255}(?s:.)"
TARGET_SEGMENTS_PER_CHUNK = 16
MAX_SEGMENTS_PER_CHUNK = 128


def exact_duplicates(docs: DataFrame, ignore_ascii_case: bool = True) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    The document with the largest ID in each duplicate group is kept. ``text_sha256`` is the digest of
    the normalised text, provided for content addressing; it does not determine duplicates. Null and
    empty texts are equal. Rows with a null ID are dropped, rows sharing an ID count once, and extra
    columns are ignored.
    """
    texts_df = deduplicate_by_key(docs.select(doc_id(), sanitised_text()))
    if ignore_ascii_case:
        texts_df = texts_df.withColumn("text", ascii_lower(col("text")))
    manifests_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _build_chunk_manifests(texts_df)
    )
    groups_df = manifests_df.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return lookup(
        manifests_df,
        groups_df.filter("group_size > 1"),
        ["recipe"],
        spread_by=["doc_id"],
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def content_defined_chunks(text: Column) -> Column:
    """Split text into chunks at boundaries chosen by segment hash, so an edit only affects nearby boundaries."""

    def chunk_segments(segments: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            is_hash_boundary = (
                pmod(xxhash64(get(segments, index - 1)), TARGET_SEGMENTS_PER_CHUNK) == 0
            )
            return (index == 0) | is_hash_boundary

        def split_span(start: Column, stop: Column) -> Column:
            def build_chunk(offset: Column) -> Column:
                return array_join(
                    between(
                        segments, offset, least(offset + MAX_SEGMENTS_PER_CHUNK, stop)
                    ),
                    "",
                )

            return transform(indices(start, stop, MAX_SEGMENTS_PER_CHUNK), build_chunk)

        def split_at_boundaries(boundaries: Column) -> Column:
            return transform(
                boundaries,
                lambda start, i: split_span(
                    start, coalesce(get(boundaries, i + 1), size(segments))
                ),
            )

        return flatten(
            let(F.filter(indices(0, size(segments)), is_boundary), split_at_boundaries)
        )

    return let(regexp_extract_all(text, lit(SEGMENT_PATTERN), 0), chunk_segments)


def chunk_digest(chunk: Column) -> Column:
    """Return a 64-bit hash of the chunk. Collisions are possible."""
    return xxhash64(chunk)


def _build_chunk_manifests(texts_df: DataFrame) -> DataFrame:
    """Build the ordered list of chunk IDs for each document.

    A digest serves as the ID once all chunks sharing it are verified to be byte-identical. On a hash
    collision, expected a few times among billions of chunks, the ID also includes the chunk text.
    """
    hashed_df = texts_df.withColumn("text_sha256", sha2("text", 256))
    exploded_df = hashed_df.select(
        "*",
        posexplode_outer(content_defined_chunks(col("text"))).alias("place", "chunk"),
    )
    chunks_df = materialize(
        exploded_df.drop("text").withColumn("digest", chunk_digest(col("chunk")))
    )
    variant_counts_df = (
        chunks_df.select("digest", "chunk")
        .distinct()
        .groupBy("digest")
        .agg(count("*").alias("variants"))
    )
    flagged_df = lookup(
        chunks_df,
        variant_counts_df.filter("variants > 1"),
        ["digest"],
        spread_by=["doc_id", "place"],
    )
    chunk_id = struct(
        "place", "digest", when(isnotnull("variants"), col("chunk")).alias("chunk")
    )
    return flagged_df.groupBy("doc_id", "text_sha256").agg(
        sort_array(collect_list(chunk_id)).alias("recipe")
    )
