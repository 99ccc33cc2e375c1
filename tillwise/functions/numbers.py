"""Safe division, stable score ordering and deterministic hashing."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

SEED = 42
SCORE_SCALE = 1e9


def to_fraction(value: float) -> Fraction:
    """Convert a float's decimal representation to an exact fraction, so 7% of 100 is 7, not 7.000000000000001."""
    return Fraction(str(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def descending_score_key(score_col: str) -> Column:
    """Return an ascending sort key that puts the highest score first, rounded to nine decimal places.

    Floating-point sums vary in their last bits with the order of addition. Without rounding, that
    error would determine the order of equal scores instead of the tie-breaker that follows.
    """
    return -floor(col(score_col) * SCORE_SCALE + 0.5)


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Return a deterministic bucket from 0 to ``num_buckets - 1``, so assignments are stable across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in (0, 1]."""
    return (shiftrightunsigned(xxhash64(*columns), 11) + 1) / 2.0**53


def customer_sampling_key(customer_id: Column, seed: int = SEED) -> Column:
    """Return a customer's seeded sampling key, reproducible across runs and in any tool that supports MD5."""
    return md5(concat(lit(f"{seed}:"), customer_id.cast("string")))
