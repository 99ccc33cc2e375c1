"""Precompute recommendation lists and join them to requests.

A recommender produces *entries* with ``source``, ``list_key``, ``rec_rank``, ``recommended`` and
``min_length``, the minimum list length that includes the entry. Entries are aggregated into a lookup table
with one row per list. Requests join to it on ``source`` and ``list_key``, and each list is truncated to ``top_n``.

A *depth* is either a single length for all lists or the table returned by ``get_required_depths``. With a
table, only requested lists are built, each to its maximum requested length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, isnull, lit, when

from tillwise.operators import popularity
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import DEFAULT_TOP_N, UNLIMITED, top_per_group
from tillwise.operators.rules import rule_recommendations
from tillwise.sources.scratch import materialize

OVERALL = "global"
COUNTRY = "country"
RULES = "rules"
SIMILARITY = "similarity"

Depth = int | DataFrame

_LIST_KEY_COLUMNS = ["source", "list_key"]


def get_required_depths(requests: DataFrame) -> DataFrame:
    """Return the maximum requested ``top_n`` as ``depth`` for each ``source`` and ``list_key``."""
    return materialize(
        requests.groupBy(*_LIST_KEY_COLUMNS).agg(F.max("top_n").alias("depth"))
    )


def overall_entries(sales: DataFrame, longest: int) -> DataFrame:
    """Build entries for the global best-seller list, whose key is the empty string."""
    return _to_list_entries(
        popularity.best_sellers(sales, longest), OVERALL, lit(""), "stock_code"
    )


def country_entries(unit_sales: DataFrame, depth: Depth) -> DataFrame:
    """Build entries for each country's best sellers from unit sales per country and product."""
    if isinstance(depth, int):
        best_sellers = popularity.best_sellers_by_country(unit_sales, depth)
    else:
        keyed = unit_sales.withColumns(
            {"source": lit(COUNTRY), "list_key": col("country")}
        )
        requested = lookup(
            keyed, depth, _LIST_KEY_COLUMNS, spread_by=["stock_code"], how="inner"
        )
        best_sellers = top_per_group(
            requested, ["country"], popularity.best_seller_sort_keys(), col("depth")
        )
    return _to_list_entries(best_sellers, COUNTRY, col("country"), "stock_code")


def rule_entries(rules: DataFrame, depth: Depth) -> DataFrame:
    """Build entries for each product's association rule recommendations."""
    if not isinstance(depth, int):
        return limit_to_depths(rule_entries(rules, UNLIMITED), depth)
    return _to_list_entries(
        rule_recommendations(rules, depth),
        RULES,
        col("stock_code"),
        "recommended",
        "min_length",
    )


def similarity_entries(similar_items: DataFrame) -> DataFrame:
    """Build entries for each product's most similar products."""
    return _to_list_entries(similar_items, SIMILARITY, col("stock_code"), "recommended")


def limit_to_depths(entries: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter entries to the lists and depths in ``wanted``, as returned by ``get_required_depths``."""
    requested = lookup(
        entries, wanted, _LIST_KEY_COLUMNS, spread_by=["rec_rank"], how="inner"
    )
    return requested.filter("min_length <= depth").drop("depth")


def gather(*entries: DataFrame) -> DataFrame:
    """Aggregate entries into one row per list. Materialize the result if it is used more than once."""
    sorted_entries = expr(
        "sort_array(collect_list(struct(rec_rank, recommended, min_length))) AS entries"
    )
    return (
        reduce(DataFrame.unionByName, entries)
        .groupBy(*_LIST_KEY_COLUMNS)
        .agg(sorted_entries)
    )


def build_lists_with_fallback(
    unit_sales: DataFrame, depth: Depth, *entries: DataFrame
) -> DataFrame:
    """Build and materialize the lists, adding a global fallback list sized for the longest unmatched request."""
    if isinstance(depth, int):
        return materialize(gather(*entries, overall_entries(unit_sales, depth)))
    lists = materialize(gather(*entries))
    fallback_depth = (
        depth.join(lists, _LIST_KEY_COLUMNS, "left_anti").agg(F.max("depth")).first()[0]
    )
    return (
        materialize(
            lists.unionByName(gather(overall_entries(unit_sales, fallback_depth)))
        )
        if fallback_depth
        else lists
    )


def join_lists(
    requests: DataFrame,
    lists: DataFrame,
    source: Column,
    key: Column,
    ids: Sequence[str],
) -> DataFrame:
    """Add ``source`` and the ``products`` array (null if no list matches). The ``ids`` columns identify a request."""
    joined = lookup(
        requests.withColumns({"source": source, "list_key": key}),
        lists,
        _LIST_KEY_COLUMNS,
        spread_by=ids,
    )
    top_entries = F.filter(
        F.slice("entries", 1, col("top_n")),
        lambda entry: entry["min_length"] <= col("top_n"),
    )
    return joined.withColumn("products", top_entries["recommended"]).drop(
        "list_key", "entries"
    )


def serve_lists(requests: DataFrame, lists: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Add the requested ``products``, using the global list and setting ``is_fallback`` if no list matches.

    The fallback is an empty array if there are no sales.
    """
    primary = join_lists(requests, lists, col("source"), col("list_key"), ids)
    primary = primary.withColumnsRenamed(
        {"source": "own_source", "products": "own"}
    ).withColumn("is_fallback", isnull("own"))
    joined = join_lists(
        primary,
        lists.filter(col("source") == OVERALL),
        lit(OVERALL),
        when(col("is_fallback"), ""),
        ids,
    )
    output_columns = {
        "source": col("own_source"),
        "products": coalesce("own", "products", array()),
    }
    return joined.withColumns(output_columns).drop("own_source", "own")


def filter_valid_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id``, ``top_n`` (defaulted if null) and ``columns`` for requests with a positive ``top_n``."""
    top_n = coalesce("top_n", lit(DEFAULT_TOP_N)).alias("top_n")
    return requests.select("request_id", top_n, *columns).filter("top_n >= 1")


def deduplicate_valid_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Apply ``filter_valid_requests`` and drop duplicates caused by retries."""
    return filter_valid_requests(requests, *columns).distinct()


def _to_list_entries(
    ranked: DataFrame,
    source: str,
    key: Column,
    product_col: str,
    min_length_col: str = "rec_rank",
) -> DataFrame:
    entries = ranked.select(lit(source), key, "rec_rank", product_col, min_length_col)
    return entries.toDF(*_LIST_KEY_COLUMNS, "rec_rank", "recommended", "min_length")
