"""Tests for how each operator and stage handles empty input, null ids and duplicate ids."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted_rows
from tillwise.llm import (
    byte_bpe,
    exact_dedup,
    language,
    near_dedup,
    quality,
    recompression,
    secret_scan,
    suffix_dedup,
)
from tillwise.llm.documents import deduplicate_by_key
from tillwise.session import run_concurrently
from tillwise.sources.store import Store

TEXT = generate_text(1, 80)
DIRTY_ROWS = [
    (None, TEXT),
    (None, None),
    (1, TEXT),
    (1, TEXT),
    (2, None),
    (2, TEXT),
    (3, "a"),
    (3, "b"),
    (4, None),
]
CLEAN_ROWS = [(1, TEXT), (2, TEXT), (3, "b"), (4, None)]

PER_DOCUMENT_OPERATORS = {
    "encoding": lambda docs: byte_bpe.round_trip(
        docs, byte_bpe.ByteBpe({bytes([n]): n for n in range(256)})
    ),
    "secrets": secret_scan.scan,
    "masking": lambda docs: corpus_pipeline.mask_secrets(docs.sparkSession, docs, ""),
    "quality": lambda docs: quality.score(
        docs, quality.fit(docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"))
    ),
    "language": lambda docs: language.identify_language(
        docs, language.fit(docs.selectExpr("text", "string(doc_id) AS lang"))
    ),
}
CROSS_DOCUMENT_OPERATORS = {
    "bytes": suffix_dedup.remove_repeated_bytes,
    "words": recompression.remove_repeated_words,
    "exact": exact_dedup.exact_duplicates,
    "near": near_dedup.near_duplicates,
    "packing": lambda docs: corpus_pipeline.pack_sequences(docs.sparkSession, docs, ""),
}


def run_operator_on_tables(spark, operator, *tables):
    return run_concurrently(
        spark,
        *[
            lambda rows=rows: collect_sorted_rows(
                operator(create_documents_df(spark, rows))
            )
            for rows in tables
        ],
    )


def test_deduplicate_by_key_keeps_max_text_per_id(spark):
    assert collect_sorted_rows(
        deduplicate_by_key(create_documents_df(spark, DIRTY_ROWS))
    ) == collect_sorted_rows(create_documents_df(spark, CLEAN_ROWS))


@pytest.mark.parametrize("name", PER_DOCUMENT_OPERATORS)
def test_per_document_operators_preserve_all_rows(spark, name):
    empty_result, dirty_result = run_operator_on_tables(
        spark, PER_DOCUMENT_OPERATORS[name], [], DIRTY_ROWS
    )
    assert empty_result == [] and [row[0] for row in dirty_result] == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        None,
        None,
    ]
    assert dirty_result[0] == dirty_result[1]


@pytest.mark.parametrize("name", CROSS_DOCUMENT_OPERATORS)
def test_cross_document_operators_deduplicate_by_id(spark, name):
    empty_result, dirty_result, clean_result = run_operator_on_tables(
        spark, CROSS_DOCUMENT_OPERATORS[name], [], DIRTY_ROWS, CLEAN_ROWS
    )
    assert (
        empty_result == [] and dirty_result == clean_result and len(clean_result) == 4
    )


def test_models_trained_on_empty_input_return_default_predictions(spark):
    docs = create_documents_df(spark, CLEAN_ROWS)
    empty_docs = docs.limit(0).selectExpr(
        "doc_id", "text", "text AS lang", "1 AS label"
    )
    assert {
        row[1]
        for row in collect_sorted_rows(
            quality.score(docs, quality.fit(empty_docs, empty_docs))
        )
    } == {0.5}
    assert {
        row[1:]
        for row in collect_sorted_rows(
            language.identify_language(docs, language.fit(empty_docs))
        )
    } == {("und", 0.0)}


def test_pipeline_handles_dirty_and_empty_input(spark, tmp_path):
    long_text = generate_text(2, 50_000)
    secret = "password=made-up-for-the-test"
    rows = [
        *DIRTY_ROWS,
        (5, ""),
        (6, long_text),
        (7, f"{long_text} more"),
        (8, f"{generate_text(3, 80)} {secret}"),
    ]

    def run_and_collect_stage_ids(name, texts):
        docs = create_documents_df(spark, texts).withColumn("n_chars", length("text"))
        store = Store(spark, tmp_path / name)
        store.write("documents.parquet", docs)
        store.write(
            "labels.parquet",
            docs.selectExpr("doc_id", "if(doc_id = 2, NULL, 1) AS quality"),
        )
        corpus_pipeline.run(spark, store.folder, store.folder)
        *intermediate_dfs, packed = (
            store.read(stage) for stage, _ in corpus_pipeline.STAGES
        )
        assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
        assert (
            intermediate_dfs[-1]
            .filter(col("text").contains(secret) | (col("n_chars") != length("text")))
            .isEmpty()
        )
        return [
            [row[0] for row in collect_sorted_rows(df.select("doc_id"))]
            for df in [*intermediate_dfs, packed.filter("piece = 0")]
        ]

    empty_result, dirty_result = run_concurrently(
        spark,
        lambda: run_and_collect_stage_ids("empty", []),
        lambda: run_and_collect_stage_ids("odd", rows),
    )
    assert empty_result == [[]] * 5
    assert dirty_result == [
        [1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, None, None],
        [2, 3, 5, 6, 7, 8],
        *[[2, 3, 5, 6, 8]] * 3,
    ]
