"""Join helpers for skewed keys and for matching a large history table against a small batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwise.sources.scratch import is_stored, materialize, stored_bytes

BROADCAST_BYTES = 8 * 1024**2
BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 100_000
FILTER_WORDS = 1 << 20


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per join key.

    The lookup table is materialized eagerly and broadcast if it is within both the byte and row limits.
    Otherwise hot keys are salted with a hash of ``spread_by``, columns that vary within a key. Salting
    requires per-key row ``counts``, unless ``df`` is materialized and they can be computed by scanning
    its key columns. An unmaterialized ``df`` is not recomputed just to count keys; adaptive query
    execution splits its skewed partitions instead.
    """
    lookup_df = materialize(lookup_df)
    keys = list(keys)
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    if counts is None and not is_stored(df):
        return df.join(lookup_df, keys, how)
    return salted_join(
        df,
        lookup_df,
        df.groupBy(*keys).count() if counts is None else counts,
        keys,
        spread_by,
        how,
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    counts: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join with each key salted in proportion to its row ``count``, replicating lookup rows only for hot keys.

    ``MAX_HOT_KEYS`` caps the hot key list and does not affect the result. Any key beyond the cap is
    joined unsalted and accounts for less than 1 / ``MAX_HOT_KEYS`` of the rows.
    """
    salt_counts = counts.select(
        *keys, ceil(col("count") / ROWS_PER_SALT).alias("salts")
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.filter("salts > 1").orderBy(desc("salts")).limit(MAX_HOT_KEYS)
        )
    )
    num_salts = coalesce("salts", lit(1))
    row_hash = xxhash64(*spread_by)
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = reduce(or_, [isnull(key) for key in keys])
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    salted_df = df.join(hot_keys, keys, "left").withColumn("salt", salt)
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``history`` whose keys are in ``batch``, prefiltering to avoid shuffling the full history."""
    return bloom_filter_by_keys(history, batch, keys).join(
        batch.select(*keys).distinct(), list(keys), "left_semi"
    )


def bloom_filter_by_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``history`` map-side with a Bloom filter of the keys in ``batch``. May return false positives.

    The filter is capped at ``FILTER_WORDS`` words, so a larger batch only raises the
    false positive rate.
    """
    typed_keys = ", ".join(
        f"CAST({key} AS {dict(history.dtypes)[key]})" for key in keys
    )
    key_hash = f"xxhash64({typed_keys})"
    word_index = expr(f"pmod({key_hash}, {FILTER_WORDS})")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = broadcast(
        batch.groupBy(word_index.alias("filter_word")).agg(
            bit_or(bit_mask).alias("filter_bits")
        )
    )
    may_match = (word_index == col("filter_word")) & (
        bit_mask.bitwiseAND(col("filter_bits")) == bit_mask
    )
    return history.join(bloom_filter, may_match, "left_semi")


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is within the broadcast byte and row limits.

    Each distinct key takes a sizable fraction of a byte even when compressed, so tiny files skip the row count.
    """
    size_bytes = stored_bytes(df)
    return size_bytes <= BROADCAST_BYTES and (
        size_bytes <= BROADCAST_ROWS or df.count() <= BROADCAST_ROWS
    )
