"""Clean raw invoice lines into the purchase records used by all downstream analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillwise.functions.text import strip
from tillwise.operators.quantiles import approx_quantiles, exact_quantiles
from tillwise.sources.scratch import materialize

OUTLIER_QUANTILE = 0.999

# Validation rules, in the order failures are attributed. No rule ever evaluates to null.
LINE_RULES = {
    "customer": "customer_id IS NOT NULL",
    "date": "invoice_date IS NOT NULL",
    "cancellation": "invoice_no IS NULL OR NOT startswith(invoice_no, 'C')",
    "quantity": "quantity IS NOT NULL AND quantity > 0",
    # Spark sorts NaN above every number, so it would pass the comparison.
    "price": "unit_price IS NOT NULL AND unit_price > 0 AND NOT isnan(unit_price)",
}


def first_failed_rule() -> Column:
    """Return the name of the first rule a line fails, or null if the line is valid."""
    return coalesce(*[when(~expr(rule), name) for name, rule in LINE_RULES.items()])


def line_total() -> Column:
    """Return the unrounded line total."""
    return expr("quantity * unit_price")


def is_outlier(threshold: float | None) -> Column:
    """Return whether the line total is at or above the threshold. Always false if the threshold is ``None``."""
    return lit(False) if threshold is None else line_total() >= threshold


def valid_lines(raw_df: DataFrame) -> DataFrame:
    """Keep lines that pass every rule, trim the description and add ``total_price``."""
    valid_df = raw_df.filter(" AND ".join(f"({rule})" for rule in LINE_RULES.values()))
    return valid_df.withColumns(
        {"description": strip("description"), "total_price": line_total()}
    )


def deduplicate_valid_messages(messages_df: DataFrame) -> DataFrame:
    """Keep valid lines and drop the exact duplicates caused by at-least-once delivery."""
    return valid_lines(messages_df).distinct()


def compute_outlier_threshold(
    valid_df: DataFrame, quantile: float = OUTLIER_QUANTILE
) -> float | None:
    """Return the exact quantile of the line totals from ``valid_lines``, or ``None`` for empty input.

    Totals have low cardinality, so one scan aggregates the lines into a much smaller frequency table to search.
    """
    total_counts = materialize(valid_df.groupBy("total_price").count())
    quantiles = exact_quantiles(
        total_counts, col("total_price"), [quantile], copies=col("count")
    )
    return quantiles[None][0] if quantiles else None


def clean_lines(raw_df: DataFrame, quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """Return the valid lines whose total is strictly below the outlier threshold.

    Computing the threshold eagerly scans the input once. The result is a plain filter on the input.
    """
    valid_df = valid_lines(raw_df)
    return valid_df.filter(~is_outlier(compute_outlier_threshold(valid_df, quantile)))


def cleaning_funnel(raw_df: DataFrame, quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """Count the lines removed and remaining after each rule. A line counts only against the first rule it fails."""
    threshold = compute_outlier_threshold(valid_lines(raw_df), quantile)
    failed_rule = coalesce(first_failed_rule(), when(is_outlier(threshold), "outlier"))
    step_names = ["raw", *LINE_RULES, "outlier"]
    counts = raw_df.select(failed_rule.alias("fault")).agg(
        count("*").alias("lines"),
        *[count_if(col("fault") == name).alias(name) for name in step_names],
    )
    steps, remaining = [], col("lines")
    for step, name in enumerate(step_names):
        remaining = remaining - col(name)
        steps.append(
            struct(
                lit(step).alias("step"),
                lit(name).alias("rule_name"),
                col(name).alias("rows_removed"),
                remaining.alias("rows_left"),
            )
        )
    return counts.select(inline(array(*steps)))


def estimate_outlier_cutoff(
    raw_df: DataFrame, quantile: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Estimate the threshold with a fixed-size sketch and report the exact line count and revenue it retains."""
    valid_df = valid_lines(raw_df)
    quantile_row = approx_quantiles(valid_df, ["total_price"], [quantile]).first()
    threshold = quantile_row and quantile_row["total_price"][0]
    is_inlier = ~is_outlier(threshold)
    return valid_df.agg(
        count("*").alias("lines_before"),
        lit(threshold).cast("double").alias("threshold"),
        count_if(is_inlier).alias("lines_kept"),
        coalesce(F.sum(when(is_inlier, col("total_price"))), lit(0.0)).alias(
            "revenue_kept"
        ),
    )
