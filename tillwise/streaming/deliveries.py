"""Streaming ingestion of CSV exports delivered by store branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillwise.operators.joins import lookup
from tillwise.session import run_concurrently
from tillwise.sources import csv_exports
from tillwise.sources.batched import AppendTable, KeyedTable
from tillwise.sources.schemas import INVOICE_LINES
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import stream_table
from tillwise.streaming.runner import run_stream

FILE_KEY_COLUMNS = ["file_name"]

_FILES_SCHEMA = (
    "file_name string, file_id bigint, delivered_at timestamp_ntz, deliveries bigint"
)
_REJECTS_SCHEMA = "file_id bigint, record_no bigint, reason string, detail string"


class Deliveries:
    """Tracks the latest valid export per file name, its invoice lines, and all rejected files and records."""

    def __init__(self, store: Store):
        self.spark = store.spark
        lines_schema = f"file_name string, file_id bigint, record_no bigint, {INVOICE_LINES.toDDL()}"
        self.files = KeyedTable(
            store, "current_exports", _FILES_SCHEMA, FILE_KEY_COLUMNS
        )
        self.lines = KeyedTable(
            store,
            "current_export_lines",
            lines_schema,
            FILE_KEY_COLUMNS,
            spread_by=["record_no"],
        )
        self.rejects = AppendTable(store, "rejected_exports", _REJECTS_SCHEMA)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest valid export per file name. Invalid or stale files never overwrite existing data."""
        parsed_df, file_metadata = run_concurrently(
            self.spark,
            lambda: materialize(csv_exports.parse(batch_df), self.spark),
            lambda: materialize(batch_df.drop("content"), self.spark),
        )
        valid_file_ids = (
            csv_exports.build_validation_report(parsed_df)
            .filter(col("status") == csv_exports.OK)
            .select("file_id")
        )
        valid_files = file_metadata.join(
            valid_file_ids, "file_id", "left_semi"
        ).withColumn("deliveries", lit(1))
        file_versions = self.files.read(
            batch_id, only=valid_files.select(*FILE_KEY_COLUMNS)
        ).unionByName(valid_files)
        latest_versions = file_versions.groupBy(*FILE_KEY_COLUMNS).agg(
            F.max(struct("delivered_at", "file_id")).alias("latest"),
            F.sum("deliveries").alias("deliveries"),
        )
        current_files, _ = run_concurrently(
            self.spark,
            lambda: self.files.upsert(
                latest_versions.select("*", "latest.*"), batch_id
            ),
            lambda: self.rejects.append(csv_exports.rejects(parsed_df), batch_id),
        )
        files_to_load = current_files.select(*FILE_KEY_COLUMNS, "file_id").join(
            file_metadata, "file_id", "left_semi"
        )
        lines = lookup(
            csv_exports.get_valid_records(parsed_df),
            files_to_load,
            ["file_id"],
            spread_by=["record_no"],
            how="inner",
        )
        self.lines.upsert(lines, batch_id, cleared=files_to_load)

    def summary(self) -> DataFrame:
        """Return the current file ID, accepted delivery count, line count and total quantity per file name."""
        metric_columns = ["line_count", "total_quantity"]
        totals = (
            self.lines.read()
            .groupBy(*FILE_KEY_COLUMNS)
            .agg(count("*"), F.sum("quantity"))
            .toDF(*FILE_KEY_COLUMNS, *metric_columns)
        )
        return (
            self.files.read()
            .drop("delivered_at")
            .join(totals, FILE_KEY_COLUMNS, "left")
            .fillna(0, metric_columns)
        )


def stream_export_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest exports as they arrive. A corrected file replaces the previous version with the same name."""
    store = Store(spark, output_dir)
    deliveries = Deliveries(store)
    run_stream(
        stream_table(spark, data_dir, "export_files"),
        store,
        "export_deliveries",
        deliveries.take_in,
        every,
    )
    return deliveries.summary()
