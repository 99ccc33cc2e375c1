"""Parquet tables with exactly-once writes, keyed by batch ID.

Each batch is written to its own subdirectory and becomes visible only once committed. Rewriting a
batch overwrites that subdirectory, and reading ``before`` a batch returns the table as it was
before that batch. A job that fails partway through a batch can therefore safely replay it.

Batches are compacted periodically to limit the number of small files that readers open. Nothing is
deleted, since a reader may still be active; ``superseded`` lists the directories eligible for cleanup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tillwise.operators.joins import lookup, filter_by_batch_keys
from tillwise.sources import files
from tillwise.sources.store import Store

CHANGES = "batch"
PACK = "pack"
SNAPSHOT = "snapshot"
COMPACT_EVERY = 50

_METADATA_FIELDS = [
    StructField("_batch", LongType()),
    StructField("_cleared", BooleanType()),
]


class AppendTable:
    """An append-only table written in batches."""

    def __init__(self, store: Store, name: str, schema: StructType | str):
        self.store, self.name = store, name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows as read back from storage."""
        written = self._write(CHANGES, batch_id, self._stamped(df, batch_id))
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            uncompacted_parts = [
                part
                for part in self._parts(batch_id)
                if part[0] > batch_id - COMPACT_EVERY
            ]
            self._write(
                PACK,
                batch_id,
                self._scan(uncompacted_parts).unionByName(written).hint("rebalance"),
            )
        return written.select(*self.schema.names)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        return self._scan(self._parts(before)).select(*self.schema.names)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return max((batch_id + 1 for batch_id, _ in self._parts(None)), default=0)

    def superseded(self) -> list[str]:
        """List the directories no longer needed to read the table or replay its last batch."""
        last_batch_id = self.next_batch() - 1
        active_names = {
            name for before in (last_batch_id, None) for _, name in self._parts(before)
        }
        names = files.list_committed_subfolders(
            self.store.spark, self.store.path(self.name)
        )
        return [
            self.store.path(self.name, name)
            for name in sorted(set(names) - active_names)
        ]

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        typed_cols = [
            col(field.name).cast(field.dataType.simpleString()) for field in self.schema
        ]
        return df.select(
            *typed_cols,
            lit(batch_id).cast("bigint").alias("_batch"),
            lit(False).alias("_cleared"),
        )

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> DataFrame:
        return self.store.write(f"{self.name}/{_part_name(kind, batch_id)}", df)

    def _parts(self, before: int | None) -> list[tuple[int, str]]:
        """Return the batch ID and name of each subdirectory that makes up the table.

        A snapshot supersedes everything up to it; a pack supersedes the batches since the previous pack.
        """
        names = files.list_committed_subfolders(
            self.store.spark, self.store.path(self.name)
        )
        parts = sorted((int(name.rpartition("-")[2]), name) for name in names)
        parts = [part for part in parts if before is None or part[0] < before]
        start = max(
            (
                index
                for index, (_, name) in enumerate(parts)
                if name.startswith(SNAPSHOT)
            ),
            default=0,
        )
        packed = {
            pack_id - i
            for pack_id, name in parts
            if name.startswith(PACK)
            for i in range(COMPACT_EVERY)
        }
        return [
            (batch_id, name)
            for batch_id, name in parts[start:]
            if name.startswith(PACK) or batch_id not in packed
        ]

    def _scan(self, parts: Sequence[tuple[int, str]]) -> DataFrame:
        reader = self.store.spark.read.schema(
            StructType([*self.schema, *_METADATA_FIELDS])
        )
        df = reader.parquet(*[self.store.path(self.name, name) for _, name in parts])
        return df if parts else df.limit(0)


class KeyedTable(AppendTable):
    """A merge-on-read table in which each batch replaces all earlier rows for the keys it contains.

    Write cost depends only on the batch size; readers resolve the latest batch for each key. Periodic
    snapshots limit the number of batches that readers scan. Keys must not be null.
    If keys can be heavily skewed, set ``spread_by`` to columns that distinguish the rows within a key.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        spread_by: Sequence[str] = (),
    ):
        super().__init__(store, name, schema)
        self.keys, self.spread_by = list(keys), spread_by

    def upsert(
        self, df: DataFrame, batch_id: int, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert a batch and return its rows. Old rows for keys in ``cleared`` are deleted even if not replaced."""
        changes = self._stamped(df, batch_id)
        if cleared is not None:
            tombstones = cleared.select(
                *self.keys, lit(batch_id).alias("_batch"), lit(True).alias("_cleared")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        written = self._write(CHANGES, batch_id, changes)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            parts = [*self._parts(batch_id), (batch_id, _part_name(CHANGES, batch_id))]
            self._write(SNAPSHOT, batch_id, self._current(parts))
        return written.filter(~col("_cleared")).select(*self.schema.names)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. ``only``, a DataFrame of key columns, filters them before versions are resolved."""
        return self._current(self._parts(before), only).select(*self.schema.names)

    def _current(
        self, parts: Sequence[tuple[int, str]], only: DataFrame | None = None
    ) -> DataFrame:
        def read_versions(selected_parts: Sequence[tuple[int, str]]) -> DataFrame:
            df = self._scan(selected_parts)
            return df if only is None else filter_by_batch_keys(df, only, only.columns)

        df = read_versions(parts).filter("NOT _cleared")
        if len(parts) < 2:
            return df
        # Exclude the first part from the aggregation: it is by far the largest and supersedes nothing.
        latest_batches = (
            read_versions(parts[1:])
            .groupBy(*self.keys)
            .agg(F.max("_batch").alias("_newest"))
        )
        if self.spread_by:
            joined = lookup(df, latest_batches, self.keys, self.spread_by)
        else:
            joined = df.join(latest_batches, self.keys, "left")
        return joined.filter("_newest IS NULL OR _batch = _newest").drop("_newest")


def _part_name(kind: str, batch_id: int) -> str:
    return f"{kind}-{batch_id:09d}"
