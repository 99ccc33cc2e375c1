"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillwise.llm import (
    byte_bpe,
    exact_dedup,
    language,
    near_dedup,
    packing,
    quality,
    recompression,
    secret_scan,
    suffix_dedup,
    top_k,
)
from tillwise.llm.documents import read_corpus_table
from tillwise.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.7
QUALITY_METADATA_COLUMNS = ("n_chars",)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, returning token counts and digests of the ids and bytes."""
    tokenizer = byte_bpe.ByteBpe.from_file(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return byte_bpe.round_trip(read_corpus_table(spark, data_dir), tokenizer).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences; return removal counts and output digests."""
    return suffix_dedup.remove_repeated_bytes(
        read_corpus_table(spark, data_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the labels held out for testing."""
    docs = read_corpus_table(spark, data_dir)
    scores = quality.score(docs, train_quality_model(docs, data_dir))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind, and list the spans of secrets and other high-entropy strings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return secret_scan.scan(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = top_k.quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return top_k.top_inner_products(embeddings.filter("vec_id % 50 = 0"), embeddings, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, with a fifth of the documents held out for testing."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = _assign_fold(5) == 0
    predictions = language.identify_language(
        docs, language.fit(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep in each group."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, data_dir))


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of repeated 35-word sequences; return removal counts and output digests."""
    cleaned = recompression.remove_repeated_words(
        read_corpus_table(spark, data_dir), length=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best fit, with a checksum for each piece."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir), tokenizer_dir)
    return packing.pack(pieces.drop("ids"), packing.SequenceLimits(SEQUENCE_TOKENS))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.75 on five-word shingles) and identify which to keep."""
    return near_dedup.near_duplicates(read_corpus_table(spark, data_dir))


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a classifier for ``docs`` on the labelled documents in ``data_dir``, excluding the holdout set."""
    spark = docs.sparkSession
    metadata_cols = [name for name in QUALITY_METADATA_COLUMNS if name in docs.columns]
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return quality.fit(
        read_corpus_table(spark, data_dir),
        labels.filter(~_is_quality_holdout()),
        metadata_cols,
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces no longer than one sequence, with their ``ids`` and ``ids_crc32``."""
    tokenizer = packing.TextTokenizer(
        resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir), by_words=True
    )
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _is_quality_holdout() -> Column:
    return _assign_fold(4) == 2


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
