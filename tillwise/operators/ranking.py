"""Top-N selection over a whole DataFrame or per group.

``order_by`` is a list of ascending sort keys; negate a numeric key to sort descending. It should end
with a unique tie-breaker column, so that the result does not depend on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from tillwise.functions.numbers import hash_bucket

DEFAULT_TOP_N = 5
UNLIMITED = 2**31 - 1
PRERANK_BUCKETS = 256

SortKeys = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKeys,
    n: int | Column,
    rank_column: str = "rec_rank",
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in ``rank_column``. ``n`` may vary by group.

    A skewed group is never sent to a single task in full. For small ``n``, Spark applies a map-side
    group limit before the shuffle; for large or per-group ``n``, rows are first limited within hash buckets.
    """

    def rank_and_limit(input_df: DataFrame, *partition_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn(rank_column, row_number).filter(
            col(rank_column) <= n
        )

    if isinstance(n, Column) or not _fits_window_group_limit(df, n):
        df = rank_and_limit(df, *keys, hash_bucket(PRERANK_BUCKETS, *order_by)).drop(
            rank_column
        )
    return rank_and_limit(df, *keys)


def top_rows(
    df: DataFrame, order_by: SortKeys, n: int, rank_column: str = "rec_rank"
) -> DataFrame:
    """Return the top ``n`` rows overall, with the one-based ``rank_column`` as the first column."""
    if not _fits_window_group_limit(df, n):
        # A top-N sort allocates a buffer for n rows in every task, regardless of the actual row count.
        n = min(n, df.count())
    keyed_row = struct(
        struct(*order_by).alias("sort_key"), struct(*df.columns).alias("row")
    )
    top_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(keyed_row)).alias("best"))
    )
    return top_df.select(posexplode("best")).select(
        (col("pos") + 1).alias(rank_column), "col.row.*"
    )


def latest_per_group(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``by`` values in each group, using partial aggregation before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*by)).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def _fits_window_group_limit(df: DataFrame, n: int) -> bool:
    return n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
