"""Association rule generation and rule-based product recommendations.

Antecedents and consequents are sorted arrays of stock codes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    bit_get,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tillwise.functions.numbers import descending_score_key
from tillwise.functions.text import join_codes, strip
from tillwise.operators.itemsets import Itemsets
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import DEFAULT_TOP_N, top_per_group, top_rows
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import literal_table

MIN_CONFIDENCE = 0.5
RULE_METRICS = (
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
)


def association_rules(
    itemsets: Itemsets, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return every split of a frequent itemset into ``antecedents`` and ``consequents`` that meets ``min_confidence``.

    Spark's built-in rule generator only supports single-item consequents. Here a bitmask selects the
    antecedents. Counts for both sides come from ``itemsets``, since every subset of a frequent itemset is frequent.
    """

    def get_basket_counts(side: str) -> DataFrame:
        return itemsets.table.select(
            col("items").alias(f"{side}s"), col("baskets").alias(f"{side}_baskets")
        )

    max_mask = F.pow(2, size("items")).cast("bigint") - 2
    candidate_rules = (
        itemsets.table.filter(size("items") > 1)
        .withColumn("mask", explode(sequence(lit(1), max_mask)))
        .withColumn(
            "antecedents",
            F.filter("items", lambda _, index: bit_get("mask", index) == 1),
        )
        .withColumn("consequents", array_except("items", "antecedents"))
    )
    rules = (
        candidate_rules.join(get_basket_counts("antecedent"), "antecedents")
        .filter(_meets_min_confidence(min_confidence))
        .join(get_basket_counts("consequent"), "consequents")
    )
    antecedent_support = itemsets.support("antecedent_baskets")
    consequent_support = itemsets.support("consequent_baskets")
    confidence = col("baskets") / col("antecedent_baskets")
    return rules.select(
        "antecedents",
        "consequents",
        "baskets",
        "antecedent_baskets",
        antecedent_support.alias("antecedent_support"),
        consequent_support.alias("consequent_support"),
        itemsets.support().alias("support"),
        confidence.alias("confidence"),
        (confidence / consequent_support).alias("lift"),
        (itemsets.support() - antecedent_support * consequent_support).alias(
            "leverage"
        ),
        try_divide(1 - consequent_support, 1 - confidence).alias("conviction"),
    )


def format_rules_as_text(rules: DataFrame) -> DataFrame:
    """Format antecedents and consequents as pipe-delimited strings, such as ``a|b``."""
    return rules.withColumns(
        {side: join_codes(side) for side in ("antecedents", "consequents")}
    )


def top_rules(rules: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` rules by confidence, then lift, ranked in ``rule_rank``."""
    return top_rows(rules, _rule_sort_keys(), n, "rule_rank")


def rule_recommendations(rules: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """For each antecedent product, return the first ``top_n`` consequents of its ``top_n`` highest-ranked rules.

    A smaller ``top_n`` also uses fewer rules. ``min_length`` is the smallest ``top_n`` that includes the
    entry, so one table can serve every list length up to the requested one.
    """
    exploded_rules = rules.withColumn("stock_code", explode("antecedents"))
    top_product_rules = top_per_group(
        exploded_rules, ["stock_code"], _rule_sort_keys(), top_n, "rule_rank"
    )
    candidates = (
        top_product_rules.withColumn("recommended", explode("consequents"))
        .groupBy("stock_code", "recommended")
        .agg(
            F.min("rule_rank").alias("rule_rank"),
            min_by("confidence", "rule_rank").alias("confidence"),
        )
    )
    ranked = top_per_group(
        candidates, ["stock_code"], ["rule_rank", "recommended"], top_n
    )
    return ranked.select(
        "stock_code",
        "rec_rank",
        "recommended",
        "confidence",
        greatest("rec_rank", "rule_rank").alias("min_length"),
    )


def cart_recommendations(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each request's ``top_n`` recommendations by confidence, from the rules that match its ``cart``.

    Carts are equi-joined to rules on individual products. A rule matches if the cart contains all its
    antecedents but not its consequent. Multi-consequent rules are skipped because each corresponding
    single-consequent rule has at least the same confidence. ``requests`` must have one row per ``request_id``.
    """
    cart_codes = array_distinct(transform("cart", lambda code: strip(code)))
    cart_items = requests.select(
        "request_id", "top_n", explode(cart_codes).alias("in_cart")
    )
    rule_items = rules.filter("size(consequents) = 1").selectExpr(
        "antecedents",
        "consequents[0] AS stock_code",
        "confidence",
        "explode(antecedents || consequents) AS in_cart",
    )
    # Matches per cart are bounded by the rule table, so both aggregations and the window can share one shuffle.
    matches = lookup(
        cart_items, rule_items, ["in_cart"], spread_by=["request_id"], how="inner"
    ).repartition("request_id")
    rank_window = Window.partitionBy("request_id").orderBy(
        descending_score_key("confidence"), "stock_code"
    )
    return (
        matches.groupBy(
            "request_id", "top_n", "antecedents", "stock_code", "confidence"
        )
        .agg(
            expr(
                "count(*) = size(antecedents) AND bool_and(in_cart != stock_code) AS applies"
            )
        )
        .filter("applies")
        .groupBy("request_id", "top_n", "stock_code")
        .agg(F.max("confidence").alias("confidence"))
        .withColumn("rec_rank", row_number().over(rank_window))
        .filter("rec_rank <= top_n")
        .select("request_id", "rec_rank", "stock_code", "confidence")
    )


def threshold_sweep(
    itemsets: Itemsets,
    first_products: DataFrame,
    supports: Sequence[float],
    confidences: Sequence[float],
) -> DataFrame:
    """Count itemsets, rules, trigger products and covered customers for each support and confidence pair.

    ``itemsets`` must be mined once at the lowest support; stricter thresholds are applied as filters.
    """
    threshold_columns = ["min_support", "min_confidence"]
    threshold_grid = list(product(supports, confidences))

    def explode_met_thresholds(df: DataFrame, is_rule: bool) -> DataFrame:
        met_thresholds = [
            when(
                itemsets.reaches(support)
                & (_meets_min_confidence(confidence) if is_rule else lit(True)),
                struct(
                    lit(support).alias("min_support"),
                    lit(confidence).alias("min_confidence"),
                ),
            )
            for support, confidence in threshold_grid
        ]
        return df.select("*", inline(array_compact(array(*met_thresholds))))

    rules = explode_met_thresholds(
        materialize(association_rules(itemsets, min(confidences))), is_rule=True
    )
    first_product_counts = first_products.groupBy("stock_code").agg(
        count("*").alias("covered_customers")
    )
    trigger_products = rules.select(
        *threshold_columns, explode("antecedents").alias("stock_code")
    ).distinct()
    partial_counts = literal_table(
        rules.sparkSession, threshold_grid, "min_support double, min_confidence double"
    )
    for metric_df in (
        explode_met_thresholds(itemsets.table, is_rule=False).select(
            *threshold_columns, lit(1).alias("itemsets")
        ),
        rules.select(*threshold_columns, lit(1).alias("rule_count")),
        trigger_products.join(first_product_counts, "stock_code", "left").withColumn(
            "trigger_products", lit(1)
        ),
    ):
        partial_counts = partial_counts.unionByName(metric_df, allowMissingColumns=True)
    count_columns = ("itemsets", "rule_count", "trigger_products", "covered_customers")
    return partial_counts.groupBy(*threshold_columns).agg(
        *[coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns]
    )


def _meets_min_confidence(min_confidence: float) -> Column:
    # Floating-point division is correctly rounded, so a ratio exactly at the threshold yields the same double.
    return col("baskets") / col("antecedent_baskets") >= min_confidence


def _rule_sort_keys() -> list[Column]:
    return [
        descending_score_key("confidence"),
        descending_score_key("lift"),
        join_codes("antecedents"),
        join_codes("consequents"),
    ]
