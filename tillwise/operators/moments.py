"""Timestamp bounds of a DataFrame, computed eagerly and returned as literals for predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def min_timestamp(df: DataFrame, column: str) -> Column:
    """Return the earliest timestamp in ``column``, or null if there is none."""
    return _collect_timestamp_literal(df, F.min(column))


def max_timestamp(df: DataFrame, column: str) -> Column:
    """Return the latest timestamp in ``column``, or null if there is none."""
    return _collect_timestamp_literal(df, F.max(column))


def _collect_timestamp_literal(df: DataFrame, agg_expr: Column) -> Column:
    # Collect as a string, because a Python datetime would be converted to a timestamp in the session time zone.
    return lit(df.agg(agg_expr.cast("string")).first()[0]).cast("timestamp_ntz")
