"""Jobs that clean the raw ledger and aggregate it to one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, customers
from tillwise.plans.sales import Sales
from tillwise.sources.scratch import frees_scratch
from tillwise.sources.store import Store
from tillwise.sources.tables import read_invoice_lines


@frees_scratch
def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid purchases, excluding guests, cancellations, free or negative lines and the most expensive 0.1%."""
    return Store(spark, output_dir).write(
        "clean_transactions", Sales.from_ledger(spark, data_dir).lines
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each cleaning rule removes, to show where data is lost."""
    return cleaning.cleaning_funnel(read_invoice_lines(spark, data_dir))


def approx_outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier cutoff with a quantile sketch and report the lines and revenue it would retain."""
    return cleaning.estimate_outlier_cutoff(read_invoice_lines(spark, data_dir))


@frees_scratch
def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's activity, spend, recency, tenure, primary country and repeat-buyer label."""
    return Store(spark, output_dir).write(
        "customer_features", Sales.from_ledger(spark, data_dir).customers
    )


@frees_scratch
def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each customer a lifecycle stage: new (1 invoice), early (2 or 3) or established (4 or more)."""
    return write_segmented_customers(
        Store(spark, output_dir), Sales.from_ledger(spark, data_dir).customers
    )


def first_purchased_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first purchased product, the seed item for personalized recommendations."""
    return customers.first_products(Sales.from_ledger(spark, data_dir).lines)


def write_segmented_customers(store: Store, features: DataFrame) -> DataFrame:
    """Write the customer features with the lifecycle stage added, and return only the stage assignments."""
    segmented = store.write(
        "customer_features_segmented", customers.with_stage(features)
    )
    return segmented.select("customer_id", "invoices", "stage", "stage_order")
