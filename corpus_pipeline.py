"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage processes the full output of the previous stage, which is materialized as Parquet first.
All stages but the last preserve their input columns, including any extra ones. Every stage treats null
text as empty and returns an empty table for empty input. Quality filtering and secret masking process
rows independently. The other stages drop rows with a null id and deduplicate by id.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tillwise.llm import exact_dedup, near_dedup, packing, quality, queries, secret_scan
from tillwise.llm.documents import deduplicate_by_key, read_corpus_table
from tillwise.operators.joins import lookup
from tillwise.session import build_session
from tillwise.sources import scratch
from tillwise.sources.store import Store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on the documents and labels in ``sf_dir``."""
    return docs.filter(
        quality.score_column(spark, queries.train_quality_model(docs, sf_dir))
        >= queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the largest id in each group."""
    return _exclude_documents(
        docs, exact_dedup.exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group."""
    return _exclude_documents(docs, near_dedup.near_duplicates(docs).filter("NOT kept"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact(docs)
    text_length = coalesce(length("text"), lit(0))
    masked = secret_scan.redact(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return masked.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece with its token ids and sequence position."""
    return packing.pack(
        queries.build_training_pieces(docs),
        packing.SequenceLimits(queries.SEQUENCE_TOKENS),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``sf_dir``, write each stage's output under its name, and return the final output."""
    docs = read_corpus_table(spark, sf_dir)
    store = Store(spark, output_dir)
    for name, stage in STAGES:
        with scratch.scope(spark):
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    remaining_docs = lookup(
        deduplicate_by_key(docs),
        excluded_docs.select("doc_id"),
        ["doc_id"],
        spread_by=["text"],
        how="left_anti",
    )
    return remaining_docs.to(docs.schema.toNullable())


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
