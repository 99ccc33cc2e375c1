"""Jobs that incrementally merge the invoice feed into stored tables.

When rerun with the same ``output_dir``, these jobs skip reading the ledger and process only
new messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.incremental.tables import (
    CustomerTable,
    MonthlyTable,
    NeighbourTable,
)
from tillwise.plans.sales import Sales
from tillwise.sources.store import Store
from tillwise.sources.tables import read_table


def merge_feed_into_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the customer table in monthly batches."""
    table = CustomerTable(Store(spark, output_dir))
    feed = read_table(spark, data_dir, "invoice_feed")
    table.catch_up_by_month(lambda: Sales.from_ledger(spark, data_dir).lines, feed)
    return table.read()


def late_lines_monthly_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new and late-arriving lines into the monthly table, restating only the affected months."""
    table = MonthlyTable(Store(spark, output_dir))
    table.catch_up(
        lambda: Sales.from_ledger(spark, data_dir).lines,
        read_table(spark, data_dir, "invoice_feed"),
    )
    return table.read()


def incremental_similar_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new purchases into the purchase matrix, refresh the affected neighbour lists and report the changes."""
    table = NeighbourTable(Store(spark, output_dir))
    table.catch_up(
        lambda: Sales.from_ledger(spark, data_dir).lines,
        read_table(spark, data_dir, "invoice_feed"),
    )
    return table.read()
