"""Revenue and customer reporting jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.operators import customers, reports
from tillwise.plans.sales import Sales
from tillwise.sources.schemas import CLEAN_TRANSACTIONS, CUSTOMER_FEATURES
from tillwise.sources.scratch import frees_scratch
from tillwise.sources.store import Store, row_counts
from tillwise.sources.tables import literal_table, read_table


@frees_scratch
def top_countries_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top ten countries by revenue."""
    report = reports.top_countries(Sales.from_ledger(spark, data_dir).lines)
    return Store(spark, output_dir).write_report("top_countries_revenue", report)


@frees_scratch
def monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report revenue per calendar month, including months without sales."""
    report = reports.monthly_revenue(Sales.from_ledger(spark, data_dir).lines)
    return Store(spark, output_dir).write_report("monthly_revenue", report)


@frees_scratch
def repeat_buyer_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count repeat and one-time buyers to report the class balance of the classifier label."""
    labels = customers.invoice_counts(Sales.from_ledger(spark, data_dir).lines)
    return Store(spark, output_dir).write_report(
        "repeat_buyer_balance", reports.repeat_buyer_balance(labels)
    )


def monthly_revenue_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by each customer's lifecycle stage at the time."""
    return reports.monthly_revenue_by_stage(Sales.from_ledger(spark, data_dir).lines)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary KPIs for invoice lines, customers, products, countries and date range."""
    return reports.overview(Sales.from_ledger(spark, data_dir).lines)


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of customers across the three lifecycle stages."""
    return reports.stage_distribution(
        customers.invoice_counts(Sales.from_ledger(spark, data_dir).lines)
    )


@frees_scratch
def stage_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise spend, invoices, distinct products and repeat rate per lifecycle stage."""
    report = reports.stage_statistics(Sales.from_ledger(spark, data_dir).customers)
    return Store(spark, output_dir).write_report("stage_statistics", report, decimals=2)


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for customer recency, frequency and spend."""
    return reports.describe(Sales.from_ledger(spark, data_dir).activity)


def approx_rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of recency, frequency and spend in a single pass over the customers."""
    return reports.approx_quartiles(Sales.from_ledger(spark, data_dir).activity)


@frees_scratch
def approx_monthly_distincts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers, invoices and products per month and overall.

    To query another range of months without rescanning the invoice lines, filter the stored
    sketches and call ``reports.approx_distinct_counts``.
    """
    sketches = reports.monthly_sketches(Sales.from_ledger(spark, data_dir).lines)
    return reports.approx_distinct_counts(
        Store(spark, output_dir).write("monthly_sketches", sketches)
    )


def customer_profile_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's profile card, with a personalisation method and level based on their history."""
    return reports.profile_cards(Sales.from_ledger(spark, data_dir).customers)


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's ten most purchased products with quantity and spend."""
    return reports.purchase_summary(Sales.from_ledger(spark, data_dir).lines)


@frees_scratch
def customer_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned lines and customer features, then look up each campaign customer's profile and top products."""
    store = _store_lines_and_customers(spark, data_dir, output_dir)
    return lookup_from_stored_tables(
        spark, store.folder, read_table(spark, data_dir, "campaign_targets")
    )


@frees_scratch
def lookup_from_stored_tables(
    spark: SparkSession, output_dir: str, customer_ids: Sequence[int] | DataFrame
) -> DataFrame:
    """Look up the given customers' profile cards and top products from tables written by an earlier job."""
    store = Store(spark, output_dir)
    tables = store.read("customer_features", CUSTOMER_FEATURES), store.read(
        "clean_transactions", CLEAN_TRANSACTIONS
    )
    if isinstance(customer_ids, DataFrame):
        return reports.customer_lookup(customer_ids, *tables)
    # Literal IDs allow the filter to be pushed down to the scan.
    ids = literal_table(spark, zip(customer_ids), "customer_id bigint")
    return reports.customer_lookup(
        ids, *[table.filter(col("customer_id").isin(*customer_ids)) for table in tables]
    )


def revenue_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project revenue without recommendations, with a flat uplift, and with the hybrid recommender."""
    lines = Sales.from_ledger(spark, data_dir).lines
    return reports.revenue_scenarios(
        lines.groupBy("customer_id").agg(F.sum("total_price").alias("total_spend"))
    )


@frees_scratch
def dashboard_tables_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned lines and customer features, then rebuild the dashboard tables from only those two."""
    return dashboard_from_stored_tables(
        spark, _store_lines_and_customers(spark, data_dir, output_dir).folder
    )


@frees_scratch
def dashboard_from_stored_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rebuild the dashboard tables from an earlier job's output and return their row counts."""
    store = Store(spark, output_dir)
    lines = store.read("clean_transactions", CLEAN_TRANSACTIONS)
    features = store.read("customer_features", CUSTOMER_FEATURES)
    table_builders = {
        "overview_kpis": lambda: reports.overview(lines),
        "stage_distribution": lambda: reports.stage_distribution(features),
        "stage_statistics": lambda: reports.stage_statistics(features),
        "customer_profile_cards": lambda: reports.profile_cards(features),
        "customer_purchase_summary": lambda: reports.purchase_summary(lines),
        "revenue_scenarios": lambda: reports.revenue_scenarios(features),
    }
    return row_counts(store.write_all(table_builders))


def _store_lines_and_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = Store(spark, output_dir)
    lines = store.write("clean_transactions", Sales.from_ledger(spark, data_dir).lines)
    store.write("customer_features", customers.customer_features(lines))
    return store
