"""Building blocks for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_SUM_BLOCK_SIZE = 128


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` and the lambdas inside it refer to it."""
    return transform(array(value), body)[0]


def indices(start: Column | int, stop: Column, step: int = 1) -> Column:
    """Build an index array like Python's ``range``. It is empty rather than descending when ``stop <= start``."""
    return when(stop > start, sequence(lit(start), stop - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def between(values: Column, start: Column, stop: Column) -> Column:
    """Return the slice ``values[start:stop]``, at a cost that depends only on the slice length."""
    return transform(indices(start, least(stop, size(values))), lambda i: values[i])


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, computed in blocks because each append copies the array."""

    def prefix_sums(initial: Column, terms: Column) -> Column:
        initial_acc = array(initial).cast("array<int>")
        return aggregate(
            terms,
            initial_acc,
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        block_offsets = F.slice(prefix_sums(lit(0), totals), 1, size(blocks))
        return flatten(
            zip_with(
                block_offsets,
                blocks,
                lambda offset, block: F.slice(
                    prefix_sums(offset, block), 2, _SUM_BLOCK_SIZE
                ),
            )
        )

    def split_into_blocks(terms: Column) -> Column:
        return transform(
            indices(0, size(terms), _SUM_BLOCK_SIZE),
            lambda start: between(terms, start, start + _SUM_BLOCK_SIZE),
        )

    return let(let(values, split_into_blocks), scan_blocks)
