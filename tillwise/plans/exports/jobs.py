"""Jobs that turn CSV exports into typed invoice lines, a validation report or a customer feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, customers
from tillwise.session import run_concurrently
from tillwise.sources import csv_exports
from tillwise.sources.scratch import frees_scratch, materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import read_table


@frees_scratch
def ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into one typed table, and quarantine unparseable input with its rejection reason."""
    store = Store(spark, output_dir)
    parsed = materialize(_parse(spark, data_dir))
    lines, _ = run_concurrently(
        spark,
        lambda: store.write("export_lines", csv_exports.get_valid_records(parsed)),
        lambda: store.write("export_rejects", csv_exports.rejects(parsed)),
    )
    return lines


@frees_scratch
def csv_export_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each file can be loaded, along with its encoding and any validation errors."""
    report = csv_exports.build_validation_report(_parse(spark, data_dir))
    return Store(spark, output_dir).write_report("csv_export_validation", report)


@frees_scratch
def csv_exports_to_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the exports as a standalone ledger, writing cleaned transactions and customer features."""
    store = Store(spark, output_dir)
    raw = csv_exports.get_valid_records(materialize(_parse(spark, data_dir))).drop(
        "file_id", "record_no"
    )
    lines = store.write("export_clean_transactions", cleaning.clean_lines(raw))
    return store.write("export_customer_features", customers.customer_features(lines))


def _parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_exports.parse(read_table(spark, data_dir, "export_files"))
