"""Helpers for reading documents and processing them in size-bounded Arrow sub-batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.arrays import lengths_to_offsets, mark_run_starts
from tillwise.operators.joins import lookup
from tillwise.sources import files
from tillwise.sources.scratch import materialize

SUB_BATCH_BYTES = 1 << 20
SINGLE_SPLIT_BYTES = 128 << 20

Model = TypeVar("Model")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``. A single mid-sized file is repartitioned to avoid running as one task."""
    path = files.join_path(data_dir, f"{table_name}.parquet")
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and 2 * SUB_BATCH_BYTES < files.size_in_bytes(spark, path) < SINGLE_SPLIT_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def sanitised_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_as_bytes() -> Column:
    """Cast the ``text`` column to binary, replacing nulls with empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def doc_id() -> Column:
    """Cast the ``doc_id`` column to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep one row per key, choosing the greatest ``content_col`` value.

    Only the key column is shuffled unless there are duplicates.
    """
    df = df.where(isnotnull(key_col))
    duplicate_keys_df = (
        df.groupBy(key_col)
        .agg((count("*") > 1).alias("repeats"))
        .where("repeats")
        .select(key_col)
    )
    if duplicate_keys_df.isEmpty():
        return df
    duplicate_keys_df = materialize(duplicate_keys_df)
    max_row = max_by(struct("*"), struct(content_col)).alias("row")
    deduped_df = (
        lookup(df, duplicate_keys_df, [key_col], [content_col], "left_semi")
        .groupBy(key_col)
        .agg(max_row)
        .select("row.*")
    )
    return (
        lookup(df, duplicate_keys_df, [key_col], [content_col], "left_anti")
        .unionByName(deduped_df)
        .to(df.schema.toNullable())
    )


def map_sub_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema_ddl: str,
    sized_by: str = "text",
    portion_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to sub-batches of about ``portion_bytes``. Oversized rows are never split.

    ``transform`` must return an array for each column of the output schema, ``schema_ddl``.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(batch, sized_by, portion_bytes):
                yield pa.RecordBatch.from_pydict(
                    dict(transform(sub_batch)), arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def split_batch(
    batch: pa.RecordBatch, sized_by: str = "text", portion_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into sub-batches of about ``portion_bytes``, measured on the ``sized_by`` column."""
    sub_batch_ids = (
        lengths_to_offsets(pc.binary_length(batch[sized_by]).to_numpy())[:-1]
        // portion_bytes
    )
    return (
        batch[start:end]
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(sub_batch_ids)), len(batch)]
        )
    )


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size and return a getter that deserialises and caches it once per worker."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["pickled"])
        return cache["model"]

    return get_model
