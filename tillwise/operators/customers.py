"""Aggregate cleaned invoice lines into one row per customer.

No step shuffles all of a customer's lines to one partition. Lines are pre-aggregated by invoice, product and
country, which distributes even the largest account across the cluster. Later steps only count and sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillwise.functions import stages
from tillwise.functions.dates import day_interval, elapsed_days
from tillwise.operators.joins import lookup, filter_by_batch_keys
from tillwise.operators.moments import max_timestamp
from tillwise.operators.ranking import top_per_group
from tillwise.sources.schemas import CUSTOMER_FEATURES
from tillwise.sources.scratch import materialize

CUSTOMER_KEYS = ("customer_id",)
DIMENSION_COLUMNS = ("invoice_no", "stock_code", "country")
DISTINCT_COUNT_COLUMNS = {"invoices": "invoice_no", "unique_products": "stock_code"}
ADDITIVE_COLUMNS = ("line_count", "items", "total_spend")
RETURN_WINDOW_DAYS = 90
# A customer's products are collected into one set per this many lines.
LINES_PER_SET = 100_000

_LINE_VALUE_COLUMNS = ("quantity", "total_price", "invoice_date")


def customer_facts(
    lines: DataFrame,
    keys: Sequence[str] = CUSTOMER_KEYS,
    dimensions: Sequence[str] = DIMENSION_COLUMNS,
) -> DataFrame:
    """Pre-aggregate lines by (customer, invoice), (customer, product) and (customer, country).

    Each row has at most one non-null dimension. Country rows, flagged ``by_country``, hold subtotals that
    cover every line exactly once. The far more numerous other rows are only counted and have no subtotals.
    Products are shuffled as sets, so a customer's product rows are colocated and aggregate without a large shuffle.
    """
    if "stock_code" in dimensions:
        product_sets = _collect_product_sets(
            lines, lines.groupBy(*keys).agg(count("*").alias("line_count")), keys
        )
        product_facts = product_sets.selectExpr(
            *keys,
            "explode(products) AS stock_code",
            "false AS by_country",
            "0L AS line_count",
        )
        other_facts = customer_facts(
            lines, keys, [name for name in dimensions if name != "stock_code"]
        )
        return other_facts.unionByName(product_facts, allowMissingColumns=True)
    is_dimension = {
        name: col("facet") == index for index, name in enumerate(dimensions)
    }
    dimension_cols = [
        when(is_dimension[name], col(name)).alias(name) for name in dimensions
    ]
    measure_cols = [
        when(is_dimension["country"], col(name)).alias(name)
        for name in _LINE_VALUE_COLUMNS
    ]
    exploded_lines = lines.withColumn(
        "facet", explode(lit(list(range(len(dimensions)))))
    )
    dimension_rows = exploded_lines.select(
        *keys,
        *dimension_cols,
        is_dimension["country"].alias("by_country"),
        *measure_cols,
    )
    return dimension_rows.groupBy(*keys, *dimensions, "by_country").agg(
        count_if("by_country").alias("line_count"),
        F.sum("quantity").alias("items"),
        F.sum("total_price").alias("total_spend"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def customer_totals(facts: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS) -> DataFrame:
    """Aggregate facts into the per-customer metrics that do not depend on other customers.

    The customer's country is the one with the most lines, with ties broken by lowest code point. That
    requires a sort-based aggregation, so the facts are first reduced to one row per country.
    """
    count_columns = {
        name: dimension
        for name, dimension in DISTINCT_COUNT_COLUMNS.items()
        if dimension in facts.columns
    }
    date_bounds = F.min("first_purchase").alias("first_purchase"), F.max(
        "last_purchase"
    ).alias("last_purchase")
    country_totals = facts.groupBy(*keys, "country").agg(
        *[count(dimension).alias(name) for name, dimension in count_columns.items()],
        *[
            expr(f"sum({measure}) FILTER (WHERE by_country) AS {measure}")
            for measure in ADDITIVE_COLUMNS
        ],
        *date_bounds,
    )
    country_sort_key = when(
        col("country").isNotNull(), struct(-col("line_count"), "country")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in (*count_columns, *ADDITIVE_COLUMNS)
    ]
    return country_totals.groupBy(*keys).agg(
        *sum_exprs, *date_bounds, F.min(country_sort_key)["country"].alias("country")
    )


def update_customer_totals(
    totals: DataFrame,
    old_facts: DataFrame,
    new_facts: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return updated ``customer_totals`` for the customers in ``new_facts``, given the ``totals`` of ``old_facts``.

    Old facts are filtered to the country rows and to the invoices and products that reappear in the
    batch, so a small batch stays cheap even if it includes a customer with a very long history.
    """
    fact_key = coalesce("invoice_no", "stock_code", lit(""))
    incoming = new_facts.withColumns({"subject": fact_key, "is_new": lit(True)})
    existing = old_facts.withColumns({"subject": fact_key, "is_new": lit(False)})
    merged_facts = (
        filter_by_batch_keys(existing, incoming, [*CUSTOMER_KEYS, "subject"])
        .unionByName(incoming)
        .groupBy(*CUSTOMER_KEYS, *DIMENSION_COLUMNS, "by_country")
        .agg(
            *[F.sum(measure).alias(measure) for measure in ADDITIVE_COLUMNS],
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            bool_and("is_new").alias("is_new"),
        )
    )
    previous_counts = totals.select(
        *CUSTOMER_KEYS, struct(*DISTINCT_COUNT_COLUMNS).alias("earlier"), *keep
    )
    return (
        customer_totals(merged_facts.filter("by_country OR is_new"))
        .join(previous_counts, list(CUSTOMER_KEYS), "left")
        .withColumns(
            {
                name: expr(f"{name} + coalesce(earlier.{name}, 0)")
                for name in DISTINCT_COUNT_COLUMNS
            }
        )
        .drop("earlier")
    )


def features_from_totals(
    totals: DataFrame, as_of: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the customer feature table. Recency is relative to ``as_of``, by default the latest purchase overall."""
    as_of = max_timestamp(totals, "last_purchase") if as_of is None else as_of
    tenure = elapsed_days(col("first_purchase"), col("last_purchase"))
    features = totals.withColumns(
        {
            "avg_line_value": col("total_spend") / col("line_count"),
            "recency_days": elapsed_days(col("last_purchase"), as_of),
            "tenure_days": tenure,
            "purchase_rate": col("invoices") / greatest(tenure, lit(1)),
            "repeat_buyer": stages.repeat_buyer(col("invoices")),
        }
    )
    return features.select(
        *[name for name in CUSTOMER_FEATURES.names if name in features.columns], *keep
    )


def customer_features(
    lines: DataFrame, keep: Sequence[str] = (), matrix: DataFrame | None = None
) -> DataFrame:
    """Compute each customer's activity, spend, recency, tenure, main country and repeat-buyer label.

    If the stored purchase ``matrix`` for these lines is provided, distinct products are counted from it.
    """
    if matrix is None:
        totals = _aggregate_totals(lines, CUSTOMER_KEYS)
    else:
        totals = _with_product_counts(
            _totals_without_products(lines, CUSTOMER_KEYS), matrix, CUSTOMER_KEYS
        )
    return features_from_totals(materialize(totals), keep=keep)


def customer_activity(lines: DataFrame) -> DataFrame:
    """Compute ``customer_features`` without ``unique_products``, which accounts for most of the shuffle volume."""
    return features_from_totals(
        materialize(_totals_without_products(lines, CUSTOMER_KEYS))
    )


def invoice_counts(lines: DataFrame) -> DataFrame:
    """Compute ``invoices`` and ``repeat_buyer`` per customer, for jobs that need no other features."""
    counts = lines.groupBy("customer_id").agg(
        count_distinct("invoice_no").alias("invoices")
    )
    return counts.withColumn("repeat_buyer", stages.repeat_buyer(col("invoices")))


def with_stage(customers: DataFrame) -> DataFrame:
    """Add ``stage`` and ``stage_order``. Both are null if all of a customer's invoice numbers are null."""
    invoices = col("invoices")
    return customers.withColumns(
        {"stage": stages.stage(invoices), "stage_order": stages.stage_order(invoices)}
    )


def first_products(lines: DataFrame) -> DataFrame:
    """Return each customer's first purchased product, used to seed personalised recommendations.

    Timestamp ties are broken by invoice number (nulls last), then by stock code.
    """
    sort_key = struct(
        "invoice_date", col("invoice_no").isNull(), "invoice_no", "stock_code"
    )
    first_lines = (
        lines.filter(col("stock_code").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(sort_key).alias("line"))
    )
    return first_lines.select(
        "customer_id", "line.stock_code", col("line.invoice_date").alias("first_date")
    )


def simulate_first_visit_features(customers: DataFrame) -> DataFrame:
    """Simulate one old, single-line visit for each repeat buyer, to test whether a model still identifies them."""
    return customers.filter(col("repeat_buyer") == 1).select(
        "customer_id",
        col("avg_line_value").alias("items"),
        lit(1).cast("bigint").alias("unique_products"),
        col("avg_line_value").alias("total_spend"),
        "avg_line_value",
        (2 * col("recency_days")).alias("recency_days"),
        lit(0).cast("bigint").alias("tenure_days"),
        "country",
        "repeat_buyer",
    )


def first_invoice_features(lines: DataFrame) -> DataFrame:
    """Compute the size and age of each customer's actual first invoice, with no leakage from later purchases."""
    invoices = (
        lines.filter(col("invoice_no").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("opened_at"),
            count("*").alias("line_count"),
            F.sum("quantity").alias("items"),
            F.sum("total_price").alias("total_spend"),
        )
    )
    age_days = elapsed_days(col("opened_at"), max_timestamp(lines, "invoice_date"))
    first_invoices = top_per_group(
        invoices, CUSTOMER_KEYS, ["opened_at", "invoice_no"], 1
    )
    return first_invoices.select(
        "customer_id", age_days.alias("age_days"), "line_count", "items", "total_spend"
    )


def point_in_time_features(
    lines: DataFrame, window_days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Compute customer features as of one window (``test``) and two windows (``train``) before the last sale.

    The ``returned`` label indicates whether the customer purchased again in the window after the cutoff.
    """
    max_date = max_timestamp(lines, "invoice_date")
    invoice_date = col("invoice_date")
    cutoff = when(
        col("side") == "train", max_date - day_interval(2 * window_days)
    ).otherwise(max_date - day_interval(window_days))
    keys = ["side", "customer_id"]
    lines_by_split = lines.withColumn("side", explode(lit(["train", "test"])))
    totals = _aggregate_totals(lines_by_split.filter(invoice_date <= cutoff), keys)
    returning_customers = (
        lines_by_split.filter(
            (invoice_date > cutoff)
            & (invoice_date <= cutoff + day_interval(window_days))
        )
        .select(*keys)
        .distinct()
    )
    return (
        features_from_totals(totals, as_of=cutoff, keep=["side"])
        .drop("purchase_rate", "repeat_buyer")
        .join(returning_customers.withColumn("returned", lit(1)), keys, "left")
        .fillna({"returned": 0})
    )


def _with_product_counts(
    totals: DataFrame, products: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``unique_products`` from a table with one row per customer and product."""
    product_counts = products.groupBy(*keys).agg(count("*").alias("unique_products"))
    return totals.join(product_counts, list(keys), "left").fillna(
        {"unique_products": 0}
    )


def _totals_without_products(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return customer_totals(customer_facts(lines, keys, ("invoice_no", "country")), keys)


def _aggregate_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute customer totals. Products rarely repeat per customer, so they are shuffled without the subtotals."""
    totals = materialize(_totals_without_products(lines, keys))
    product_counts = (
        _collect_product_sets(lines, totals, keys)
        .groupBy(*keys)
        .agg(F.sum(size("products")).alias("unique_products"))
    )
    # A sort-merge join keeps customers ordered, so downstream sums round the same whichever side is smaller.
    return totals.join(product_counts.hint("merge"), list(keys))


def _collect_product_sets(
    lines: DataFrame, line_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect each customer's distinct ``products`` into disjoint sets, using more sets for a higher ``line_count``.

    Tasks shuffle one row per set instead of one per product, and set size does not grow with account size.
    """
    skewed_customers = line_counts.select(
        *keys, ceil(col("line_count") / LINES_PER_SET).alias("sets")
    ).filter("sets > 1")
    customer_products = lookup(
        lines.select(*keys, "stock_code"),
        skewed_customers,
        keys,
        spread_by=["stock_code"],
    )
    return customer_products.groupBy(
        *keys, pmod(xxhash64("stock_code"), col("sets")).alias("set")
    ).agg(collect_set("stock_code").alias("products"))
