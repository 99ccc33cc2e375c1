"""Revenue and customer reports, including dashboard tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    last_day,
    length,
    lit,
    map_from_entries,
    months_between,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
    year,
)

from tillwise.functions import stages
from tillwise.functions.dates import elapsed_days, month_end
from tillwise.operators.joins import lookup
from tillwise.operators.quantiles import approx_quantiles, exact_quantiles
from tillwise.operators.ranking import top_per_group, top_rows
from tillwise.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "invoices", "total_spend")
QUARTILES = (25, 50, 75)

# Revenue scenario assumptions: a flat uplift from any recommender, the precision of personalised and
# best-seller lists, and the fraction of their relative difference that converts into sales.
FLAT_UPLIFT = 0.10
PERSONAL_PRECISION = 0.416
POPULARITY_PRECISION = 0.214
REALISED_SHARE = 0.5
SCENARIO_UPLIFTS = {
    "baseline": 0.0,
    "with_system": FLAT_UPLIFT,
    "with_hybrid": REALISED_SHARE
    * (PERSONAL_PRECISION - POPULARITY_PRECISION)
    / POPULARITY_PRECISION,
}

# 2**15 registers give a distinct-count sketch a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
SKETCHED_COLUMNS = {
    "customers": "customer_id",
    "invoices": "invoice_no",
    "products": "stock_code",
}


def top_countries(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` countries by revenue. Ties at four decimal places are broken by country name."""
    revenue = (
        lines.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("total_price").alias("revenue"))
    )
    return top_rows(revenue, [-F.round("revenue", 4), "country"], n, "country_rank")


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Sum revenue per calendar month, filling gaps between months with 0."""
    by_month = lines.groupBy(month_end(col("invoice_date")).alias("month_end"))
    return fill_missing_months(by_month.agg(F.sum("total_price").alias("revenue")))


def fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Add a row of zeros for each missing month in a DataFrame with one row per ``month_end``.

    The input is first aggregated into a single row, whose size is bounded by the number of months.
    """
    value_columns = [column for column in monthly.columns if column != "month_end"]
    month_range = monthly.agg(
        F.min("month_end").alias("first"),
        F.round(months_between(F.max("month_end"), F.min("month_end")))
        .cast("int")
        .alias("length"),
        map_from_entries(
            collect_list(struct("month_end", struct(*value_columns)))
        ).alias("known"),
    )
    month = last_day(add_months("first", "offset"))
    return month_range.withColumn("offset", explode(sequence(lit(0), "length"))).select(
        month.alias("month_end"),
        *[
            coalesce(col("known")[month][column], lit(0)).alias(column)
            for column in value_columns
        ],
    )


def monthly_revenue_by_stage(lines: DataFrame) -> DataFrame:
    """Return monthly customer counts and revenue, grouped by the customer's stage as of month end."""
    is_monthly_subtotal = grouping("invoice_no") == 1
    subtotals = (
        lines.withColumn("month", month_end(col("invoice_date")))
        .groupingSets(
            [["customer_id", "month"], ["customer_id", "invoice_no"]],
            "customer_id",
            "month",
            "invoice_no",
        )
        .agg(
            month_end(F.min("invoice_date")).alias("month_end"),
            when(is_monthly_subtotal, F.sum("total_price")).alias("revenue"),
        )
    )
    customer_months = subtotals.groupBy("customer_id", "month_end").agg(
        count("invoice_no").alias("opened"), F.sum("revenue").alias("revenue")
    )
    # The window runs over one row per customer and month, regardless of the customer's line count.
    cumulative_invoices = F.sum("opened").over(
        Window.partitionBy("customer_id").orderBy("month_end")
    )
    return (
        customer_months.withColumn("invoices", cumulative_invoices)
        .groupBy(
            "month_end",
            coalesce(stages.stage(col("invoices")), lit("none")).alias("stage"),
        )
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )


def repeat_buyer_balance(customers: DataFrame) -> DataFrame:
    """Count customers per ``repeat_buyer`` label."""
    return customers.groupBy("repeat_buyer").agg(count("*").alias("customers"))


def overview(lines: DataFrame) -> DataFrame:
    """Compute summary metrics in a single scan of the invoice lines."""
    grouping_sets = [["customer_id", "invoice_no"], ["stock_code"], ["country"]]
    subtotals = lines.groupingSets(
        grouping_sets, "customer_id", "invoice_no", "stock_code", "country"
    ).agg(
        count("*").alias("lines"),
        F.sum("total_price").alias("spend"),
        F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"),
    )
    # One row per customer, plus a row with a null customer_id that holds the product and country counts.
    customer_totals = subtotals.groupBy("customer_id").agg(
        count("invoice_no").alias("invoices"),
        count("stock_code").alias("products"),
        count("country").alias("countries"),
        F.sum("lines").alias("lines"),
        F.sum("spend").alias("spend"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    is_customer = col("customer_id").isNotNull()
    customer_count = count("customer_id")
    repeat_buyer_count = count_if(stages.repeat_buyer(col("invoices")) == 1)
    return customer_totals.agg(
        coalesce(F.sum(when(is_customer, col("lines"))), lit(0)).alias("line_count"),
        customer_count.alias("customers"),
        repeat_buyer_count.alias("repeat_buyers"),
        try_divide(100 * repeat_buyer_count, customer_count).alias("repeat_pct"),
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("products", "countries")
        ],
        avg(when(is_customer, col("spend"))).alias("avg_spend"),
        elapsed_days(F.min("first"), F.max("last")).alias("span_days"),
    )


def stage_counts(customers: DataFrame) -> DataFrame:
    """Return one row with counts of all customers, repeat buyers and ``<stage>_customers`` for each stage."""
    stage = stages.stage(col("invoices"))
    return customers.agg(
        count("*").alias("customers"),
        count_if(col("repeat_buyer") == 1).alias("repeat_buyers"),
        *[
            count_if(stage == name).alias(f"{name}_customers")
            for name in stages.STAGE_MIN_INVOICES
        ],
    )


def stage_distribution(customers: DataFrame) -> DataFrame:
    """Return the count and percentage of customers in each stage, including empty stages."""
    rows = [
        {
            "stage": lit(name),
            "customers": col(f"{name}_customers"),
            "pct": try_divide(100 * col(f"{name}_customers"), col("customers")),
        }
        for name in stages.STAGE_MIN_INVOICES
    ]
    return stage_counts(customers).select(inline(_to_struct_array(rows)))


def stage_statistics(customers: DataFrame) -> DataFrame:
    """Compute means and exact medians of customer features for each stage."""
    customers_with_stage = customers.withColumn(
        "stage", stages.stage(col("invoices"))
    ).filter(col("stage").isNotNull())
    feature_values = customers_with_stage.unpivot(
        "stage", ["total_spend", "invoices"], "feature", "value"
    )
    medians = exact_quantiles(
        feature_values, col("value"), [0.5], concat_ws(" ", "stage", "feature")
    )

    def build_stage_row(name: str) -> dict[str, Column]:
        def mean(feature: str) -> Column:
            return avg(when(col("stage") == name, col(feature)))

        def median(feature: str) -> Column:
            return lit(medians.get(f"{name} {feature}", [None])[0]).cast("double")

        return {
            "stage": lit(name),
            "customers": count_if(col("stage") == name),
            "mean_spend": mean("total_spend"),
            "median_spend": median("total_spend"),
            "mean_invoices": mean("invoices"),
            "median_invoices": median("invoices"),
            "mean_products": mean("unique_products"),
            "repeat_rate": mean("repeat_buyer"),
        }

    return _aggregate_into_rows(
        customers_with_stage,
        [build_stage_row(name) for name in stages.STAGE_MIN_INVOICES],
    )


def describe(customers: DataFrame, features: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    feature_values = customers.unpivot([], list(features), "feature", "value")
    quartiles = exact_quantiles(
        feature_values, col("value"), [pct / 100 for pct in QUARTILES], col("feature")
    )
    rows = [
        {
            "feature": lit(feature),
            "customers": count(feature),
            "mean_value": avg(feature),
            "std_value": stddev_samp(feature),
            "min_value": F.min(feature).cast("double"),
            **{
                f"p{pct}": lit(value).cast("double")
                for pct, value in zip(
                    QUARTILES,
                    quartiles.get(feature, [None] * len(QUARTILES)),
                    strict=True,
                )
            },
            "max_value": F.max(feature).cast("double"),
        }
        for feature in features
    ]
    return _aggregate_into_rows(customers, rows)


def approx_quartiles(
    customers: DataFrame, features: Sequence[str] = RFM_FEATURES
) -> DataFrame:
    """Estimate the quartiles of each feature in a single pass using fixed-size sketches."""
    estimates = approx_quantiles(customers, features, [pct / 100 for pct in QUARTILES])
    rows = [
        {
            "feature": lit(name),
            "pct": lit(pct),
            "customers": col("count"),
            "estimate": col(name)[index],
        }
        for name in features
        for index, pct in enumerate(QUARTILES)
    ]
    return estimates.select(inline(_to_struct_array(rows)))


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of customers, invoices and products for each month."""
    # Hash values first because the sketch would otherwise skip empty strings.
    sketches = [
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, column in SKETCHED_COLUMNS.items()
    ]
    by_month = lines.groupBy(month_end(col("invoice_date")).alias("month_end"))
    return by_month.agg(count("*").alias("line_count"), *sketches)


def approx_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each month in ``sketches``, and across all of them as period ``all``."""
    monthly_counts = sketches.select(
        format_string("%04d-%02d", year("month_end"), F.month("month_end")).alias(
            "period"
        ),
        "line_count",
        *[hll_sketch_estimate(name).alias(name) for name in SKETCHED_COLUMNS],
    )
    overall_counts = sketches.agg(
        lit("all").alias("period"),
        coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in SKETCHED_COLUMNS
        ],
    )
    return monthly_counts.unionByName(overall_counts)


def profile_cards(customers: DataFrame) -> DataFrame:
    """Return each customer's key metrics and a recommendation method based on their actual purchase history."""
    stage = col("stage")
    method = when(col("repeat_buyer") == 0, "Popularity").when(
        stage == stages.EARLY, "Apriori"
    )
    level = when(stage == stages.ESTABLISHED, "High").when(
        stage == stages.EARLY, "Medium"
    )
    return customers.withColumn("stage", stages.stage(col("invoices"))).select(
        "customer_id",
        "total_spend",
        "invoices",
        "unique_products",
        "recency_days",
        "country",
        "repeat_buyer",
        "stage",
        method.otherwise("Collaborative Filtering").alias("method"),
        level.otherwise("Low").alias("personalization"),
    )


def purchase_summary(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return each customer's top ``n`` items by quantity, grouped by description, with total units and spend."""
    item_totals = (
        lines.filter(col("description") != "")
        .groupBy("customer_id", "description")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("total_price").alias("total_price"),
        )
    )
    top_items = top_per_group(
        item_totals, ["customer_id"], [-col("quantity"), "description"], n, "item_rank"
    )
    return top_items.select(
        "customer_id", "item_rank", "description", "quantity", "total_price"
    )


def customer_lookup(
    ids: DataFrame, customers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the profile and top items for each ``customer_id`` in ``ids``; ``item_rank`` is 0 if there are no items."""
    requested_ids = materialize(ids.select("customer_id").dropna().distinct())
    profiles = profile_cards(
        lookup(
            customers, requested_ids, ["customer_id"], ["customer_id"], how="left_semi"
        )
    )
    top_items = purchase_summary(
        lookup(
            lines,
            requested_ids,
            ["customer_id"],
            ["invoice_no", "stock_code"],
            how="left_semi",
        )
    )
    matched = profiles.select(lit(True).alias("found"), "*").join(
        top_items, "customer_id", "left"
    )
    return requested_ids.join(matched, "customer_id", "left").fillna(
        {"found": False, "item_rank": 0}
    )


def compute_content_stats(name: str, df: DataFrame) -> DataFrame:
    """Return one row with the header, row count, null count and total string length, for reconciling a copy."""
    null_count = sum(isnull(column).cast("bigint") for column in df.columns)
    string_lengths = [
        coalesce(length(column), lit(0))
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.agg(
        lit(name).alias("output_name"),
        lit(",".join(df.columns)).alias("header"),
        count("*").alias("row_count"),
        coalesce(F.sum(null_count), lit(0)).alias("null_cells"),
        coalesce(F.sum(sum(string_lengths, lit(0))), lit(0)).alias("text_length"),
    )


def revenue_scenarios(
    customers: DataFrame, uplifts: Mapping[str, float] = SCENARIO_UPLIFTS
) -> DataFrame:
    """Project revenue by applying each scenario's uplift rate to current revenue."""
    base_revenue = coalesce(F.sum("total_spend"), lit(0.0))
    rows = [
        {
            "scenario": lit(name),
            "customers": count("*"),
            "avg_spend": avg("total_spend"),
            "uplift_rate": lit(float(rate)),
            "additional_revenue": base_revenue * rate,
            "total_revenue": base_revenue + base_revenue * rate,
        }
        for name, rate in uplifts.items()
    ]
    return _aggregate_into_rows(customers, rows)


def _to_struct_array(rows: Sequence[Mapping[str, Column]]) -> Column:
    return array(
        *[struct(*[value.alias(name) for name, value in row.items()]) for row in rows]
    )


def _aggregate_into_rows(
    df: DataFrame, rows: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Build a fixed set of report rows in one aggregation. Every row is returned even if ``df`` is empty."""
    return df.agg(_to_struct_array(rows).alias("rows")).select(inline("rows"))
