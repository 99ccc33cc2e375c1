"""Helpers for deduplicating streams and running streaming queries that write to a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.session import is_local
from tillwise.sources import scratch
from tillwise.sources.store import Store

# State is unbounded without a watermark, so keep it on disk in RocksDB instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream with no limit on lateness. Rows with the same ``keys`` must be identical.

    Unlike batch deduplication, streaming shuffles every copy of a row to one task. Each Arrow batch is
    deduplicated before the shuffle so that skew from a heavily duplicated message cannot stall the stream.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(list(keys))


def run_stream(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
) -> None:
    """Run the stream in update mode, calling ``write_batch`` with each micro-batch and its batch ID.

    On restart, Spark replays an unfinished batch with the same rows and ID, so ``write_batch`` must be
    idempotent and overwrite its output for that ID. With a ``trigger_interval`` such as ``"1 minute"``,
    the query runs until stopped; otherwise it exits after processing all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(store.spark):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(store.spark):
        query = writer.option(
            "checkpointLocation", store.path("checkpoints", checkpoint_name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_SETTINGS`` for unset config keys. A query copies the config when it starts."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
