"""Customer lifecycle stages and the repeat-buyer label, derived from invoice counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, when

NEW = "new"
EARLY = "early"
ESTABLISHED = "established"

# Minimum invoice count for each stage.
STAGE_MIN_INVOICES = {NEW: 1, EARLY: 2, ESTABLISHED: 4}


def stage_order(invoice_count: Column) -> Column:
    """Return 1, 2 or 3 for new, early or established, or null if there are no invoices."""
    reached_stages = [
        when(invoice_count >= threshold, order)
        for order, threshold in enumerate(STAGE_MIN_INVOICES.values(), 1)
    ]
    return greatest(*reached_stages)


def stage(invoice_count: Column) -> Column:
    """Return the lifecycle stage name, or null if there are no invoices."""
    return coalesce(
        *[
            when(invoice_count >= threshold, name)
            for name, threshold in reversed(STAGE_MIN_INVOICES.items())
        ]
    )


def repeat_buyer(invoice_count: Column) -> Column:
    """Return the classifiers' target label: 1 for more than one invoice, otherwise 0."""
    return (invoice_count > 1).cast("int")
