"""Attribute purchases to the recommendation lists served before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    floor,
    isnull,
)

from tillwise.functions.dates import day_interval, epoch_micros
from tillwise.operators.joins import lookup
from tillwise.operators.moments import min_timestamp

WINDOW_DAYS = 30
MICROS_PER_HOUR = 3_600_000_000

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def compute_list_outcomes(
    served: DataFrame, purchases: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each list's count of products bought within the attribution window, and the first purchase time."""
    impressions = _explode_served_lists(served)
    join_keys = [*_CUSTOMER_PRODUCT_KEYS, "served_at"]
    next_purchases = _with_next_purchase(
        impressions.select(*join_keys).distinct(), purchases
    )
    conversions = next_purchases.filter(
        col("next_purchase") <= col("served_at") + day_interval(window_days)
    )
    return (
        lookup(impressions, conversions, join_keys, spread_by=["list_id"])
        .groupBy("list_id", "recommender")
        .agg(
            expr("int(count(next_purchase)) AS products_bought"),
            F.min("next_purchase").alias("first_bought_at"),
        )
    )


def find_affected_lists(
    served: DataFrame, purchases: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the served lists whose outcome these purchases could change."""
    date_ranges = purchases.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")
    )
    overlaps = (col("served_at") < col("last")) & (
        col("first") <= col("served_at") + day_interval(window_days)
    )
    affected = lookup(
        _explode_served_lists(served),
        date_ranges,
        _CUSTOMER_PRODUCT_KEYS,
        spread_by=["list_id"],
        how="inner",
    ).filter(overlaps)
    return served.join(affected.select("list_id"), "list_id", "left_semi")


def filter_attributable_purchases(purchases: DataFrame, served: DataFrame) -> DataFrame:
    """Return the purchases that could be attributed to any of the served lists."""
    later_purchases = purchases.filter(
        col("invoice_date") > min_timestamp(served, "served_at")
    )
    served_keys = (
        _explode_served_lists(served).select(*_CUSTOMER_PRODUCT_KEYS).distinct()
    )
    return lookup(
        later_purchases,
        served_keys,
        _CUSTOMER_PRODUCT_KEYS,
        spread_by=["invoice_date"],
        how="left_semi",
    )


def _with_next_purchase(impressions: DataFrame, purchases: DataFrame) -> DataFrame:
    """As-of join each impression to the customer's ``next_purchase`` of the product, strictly after ``served_at``.

    A plain join would fan out for active customers, pairing every impression with each repeat purchase.
    Instead, both are unioned into a timeline partitioned by customer, product and hour, where a window
    finds the next purchase. Each hourly bucket also gets the first purchase from any later hour.
    """
    impressions = impressions.withColumn("hour", _epoch_hour("served_at"))
    purchase_events = purchases.select(
        *_CUSTOMER_PRODUCT_KEYS, col("invoice_date").alias("bought_at")
    ).distinct()
    purchase_events = purchase_events.withColumn("hour", _epoch_hour("bought_at"))

    later_hours = (
        Window.partitionBy(*_CUSTOMER_PRODUCT_KEYS)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookahead_purchases = (
        impressions.unionByName(purchase_events, allowMissingColumns=True)
        .groupBy(*_CUSTOMER_PRODUCT_KEYS, "hour")
        .agg(F.min("bought_at").alias("first"), count("served_at").alias("offers"))
        .withColumn("bought_at", F.min("first").over(later_hours))
        .filter("offers > 0 AND bought_at IS NOT NULL")
        .select(*purchase_events.columns)
    )
    timeline = impressions.unionByName(
        purchase_events.union(lookahead_purchases), allowMissingColumns=True
    )

    # In descending time order, impressions sort first on ties, so their frame excludes simultaneous purchases.
    event_time = coalesce("served_at", "bought_at")
    is_purchase = isnull("served_at")
    descending_window = Window.partitionBy(*_CUSTOMER_PRODUCT_KEYS, "hour").orderBy(
        event_time.desc(), is_purchase
    )
    next_purchase = F.min("bought_at").over(
        descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return timeline.select(
        *_CUSTOMER_PRODUCT_KEYS, "served_at", next_purchase.alias("next_purchase")
    ).filter(~is_purchase)


def _explode_served_lists(served: DataFrame) -> DataFrame:
    """Return one row per list and distinct product. An empty list yields a null product that never matches."""
    stock_code = explode_outer(array_distinct("stock_codes")).alias("stock_code")
    return served.select(
        "list_id", "recommender", "customer_id", "served_at", stock_code
    )


def _epoch_hour(timestamp_col: str) -> Column:
    return floor(epoch_micros(col(timestamp_col)) / MICROS_PER_HOUR)
