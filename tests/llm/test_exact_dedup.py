"""Tests for exact deduplication, with grouping by full text as the reference."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import coalesce, col, length, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)
from tillwise.llm import exact_dedup

ONE = generate_text(1, 900)
OTHER = generate_text(2, 900, "bb")
LONG = generate_text(3, 100_000)
CORPUS = assign_doc_ids(
    *EDGE_CASE_TEXTS,
    *[ONE] * 40,
    *[
        ONE.upper(),
        ONE + " ",
        OTHER,
        OTHER.upper(),
        ONE + OTHER,
        OTHER + ONE,
        ONE + ONE,
    ],
    *[
        "Été A",
        "Été a",
        "été a",
        LONG,
        LONG,
        LONG[:-1] + "#",
        "." * 3000,
        "." * 3001,
        "😀" * 700,
    ],
)


@pytest.mark.parametrize("digests_collide", [False, True])
def test_duplicate_groups_match_full_text_grouping(
    spark, monkeypatch, request, digests_collide
):
    if digests_collide:
        monkeypatch.setattr(
            exact_dedup,
            "chunk_digest",
            lambda chunk: length(coalesce(chunk, lit(""))) % 2,
        )
        request.getfixturevalue("salted_joins")
    normalized = {
        doc_id: (text or "").encode().lower() for doc_id, text in CORPUS.items()
    }
    expected = {}
    for doc_id, text in normalized.items():
        group = [other_id for other_id in normalized if normalized[other_id] == text]
        expected[doc_id] = (
            max(group),
            len(group),
            doc_id == max(group),
            sha256(text).hexdigest(),
        )
    result = exact_dedup.exact_duplicates(create_documents_df(spark, CORPUS))
    assert (
        collect_by_id(result, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_chunks_reconstruct_text_and_are_shift_resistant(spark):
    corpus = {**CORPUS, 10_001: LONG, 10_002: "A new beginning. " + LONG}
    docs = create_documents_df(spark, corpus).filter("text IS NOT NULL")
    chunks = collect_by_id(
        docs.withColumn("chunks", exact_dedup.content_defined_chunks(col("text"))),
        "chunks",
    )
    assert all(
        "".join(doc_chunks) == corpus[doc_id] for doc_id, doc_chunks in chunks.items()
    )
    assert (
        len(chunks[10_001]) > 300
        and len(set(chunks[10_002]) - set(chunks[10_001])) <= 2
    )
