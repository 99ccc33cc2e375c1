"""Integration tests for the corpus queries and pipeline on the test datasets."""

from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text
from tests.support import (
    SLOW_PLAN_NODE_PATTERN,
    assert_same_rows,
    get_formatted_plan,
    run_reference_sql,
)
from tillwise import statements
from tillwise.catalog import discover_jobs
from tillwise.llm import queries, secret_scan
from tillwise.llm.byte_bpe import ByteBpe
from tillwise.llm.documents import read_corpus_table
from tillwise.llm.token_ids import resolve_tokenizer_path
from tillwise.sources.store import Store

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in discover_jobs(queries).items()
    if name in statements.names()
}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_sql(spark, shop, name):
    assert_same_rows(
        QUERIES_WITH_REFERENCE_SQL[name](spark, shop).toArrow(),
        run_reference_sql(name, shop),
    )


@pytest.mark.parametrize("query", [queries.secret_findings, queries.exact_copies])
def test_native_operator_plans_have_no_python_nodes(
    spark, small_shop, written_plans, query
):
    plans = [get_formatted_plan(query(spark, small_shop)), *written_plans.values()]
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_digest_columns_match_operator_outputs(spark, tmp_path):
    # This is a fake credential for testing.
    passage = generate_text(1, 40)[:120]
    secret = "é token: abcdef0123456789abcdef01"
    texts = {1: None, 2: secret, 3: passage, 4: f"<{passage}>"}
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    def digest(data):
        return sha256(data.encode() if isinstance(data, str) else data).hexdigest()

    def run_query(query, *columns):
        return collect_by_id(query(spark, str(tmp_path)), *columns)

    ids = (
        ByteBpe.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
        .encode(pa.array([secret]))[0]
        .as_py()
    )
    tokens = run_query(
        queries.token_round_trip, "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert (tokens[1], tokens[2]) == (
        (0, digest(""), digest("")),
        (len(ids) // 4, digest(ids), digest(secret)),
    )

    deduped = run_query(
        queries.repeated_byte_strings, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )
    assert (deduped[3], deduped[4]) == (
        (120, 0, 0, digest(passage)),
        (122, 120, 1, digest("<>")),
    )

    findings = run_query(
        queries.secret_findings, "n_assign", "n_hex", "base_sha256", "spans"
    )
    spans = "assign:2:33,hex:9:33"
    assert (findings[1], findings[2]) == (
        (0, 0, digest(""), ""),
        (1, 1, digest(spans), spans),
    )
    assert run_query(queries.packed_sequences, "length", "ids_crc32")[1] == (
        1,
        crc32(bytes([1, 0, 0, 0])),
    )


def test_held_out_quality_labels_are_predicted(spark, shop):
    labels = read_corpus_table(spark, shop, "labels")
    predictions = (
        queries.quality_scores(spark, shop).where("held_out").join(labels, "doc_id")
    )
    acceptance_rates = dict(predictions.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[0] <= 0.05 and acceptance_rates[1] >= 0.98


def test_held_out_languages_are_identified(spark, shop):
    predictions = (
        queries.document_languages(spark, shop)
        .where("held_out")
        .join(read_corpus_table(spark, shop), "doc_id")
    )
    assert predictions.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, shop, tmp_path, written_plans
):
    packed = corpus_pipeline.run(spark, shop, str(tmp_path))
    assert not any(
        SLOW_PLAN_NODE_PATTERN.search(plan) for plan in written_plans.values()
    )
    docs = read_corpus_table(spark, shop)
    filtered, exact_deduped, near_deduped, masked = (
        Store(spark, tmp_path).read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        filtered.dtypes
        == exact_deduped.dtypes
        == near_deduped.dtypes
        == masked.dtypes
        == docs.dtypes
    )

    def get_expected_doc_ids(name, df):
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
        return {
            row["doc_id"]
            for row in run_reference_sql(name, tmp_path / name).to_pylist()
            if row["kept"]
        }

    labels = collect_by_id(read_corpus_table(spark, shop, "labels"), "quality")
    assert collect_by_id(filtered, "text").keys() & labels.keys() == {
        doc_id for doc_id in labels if labels[doc_id]
    }
    assert (
        collect_by_id(exact_deduped, "text").keys()
        == get_expected_doc_ids("exact_copies", filtered)
        < collect_by_id(filtered, "text").keys()
    )
    assert (
        collect_by_id(near_deduped, "text").keys()
        == get_expected_doc_ids("near_copies", exact_deduped)
        < collect_by_id(exact_deduped, "text").keys()
    )

    before = collect_by_id(near_deduped, "text")
    after = collect_by_id(masked, "text")
    secrets_by_id = collect_by_id(
        secret_scan.scan(near_deduped).where("size(secrets) > 0"), "secrets"
    )
    assert (
        {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
        == secrets_by_id.keys()
        != set()
    )
    assert secret_scan.scan(masked).where("size(secrets) > 0").isEmpty()
    assert masked.where("n_chars != length(text)").isEmpty()
    assert collect_by_id(packed.where("piece = 0"), "length").keys() == after.keys()
