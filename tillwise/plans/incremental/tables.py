"""Stored tables initialized from the ledger and incrementally updated with feed messages, exactly once."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    lit,
    trunc,
    unix_date,
    when,
)

from tillwise.functions.dates import month_end
from tillwise.functions.numbers import hash_uniform
from tillwise.operators import cleaning, collaborative, customers, reports
from tillwise.operators.collaborative import MATRIX_KEYS
from tillwise.operators.joins import lookup, bloom_filter_by_keys
from tillwise.sources import scratch
from tillwise.sources.batched import AppendTable, KeyedTable
from tillwise.sources.schemas import CLEAN_TRANSACTIONS
from tillwise.sources.scratch import materialize
from tillwise.sources.store import MissingOutputError, Store
from tillwise.sources.tables import literal_table

LINES_PER_WRITER = 500_000


class IncrementalTable(ABC):
    """Base class that tracks batches so that merges are idempotent and safe to interrupt.

    Batch 0 is the initial load from the ledger. Each later batch holds the messages not in any earlier
    batch and is appended to a log. A batch is committed once it is in ``result``, which is written last;
    an uncommitted batch is invisible to readers and is overwritten by the next merge.
    """

    def __init__(self, result: KeyedTable, log_name: str):
        self.result, self.store = result, result.store
        self.log = AppendTable(
            self.store, log_name, f"message_id bigint, {CLEAN_TRANSACTIONS.toDDL()}"
        )

    def start(self, load_clean_lines: Callable[[], DataFrame]) -> None:
        """Initialize the table from the cleaned ledger lines, unless it is already initialized."""
        if self.result.next_batch() == 0:
            with scratch.scope(self.store.spark):
                self.result.upsert(self._from_ledger(load_clean_lines()), 0)

    def catch_up(
        self, load_clean_lines: Callable[[], DataFrame], feed: DataFrame
    ) -> None:
        """Initialize the table if needed, then merge all new messages in a single batch."""
        self.start(load_clean_lines)
        self.merge(feed)

    def merged_lines(self) -> DataFrame:
        """Return the invoice lines of all committed messages."""
        return self.log.read(self._committed()).drop("message_id")

    def merge(self, feed: DataFrame) -> None:
        """Merge the valid messages that have not been processed yet."""
        batch_id = self._committed()
        lines = self.log.append(self._unseen(feed), batch_id)
        if not lines.isEmpty():
            with scratch.scope(self.store.spark):
                self.result.upsert(self._changed_by(lines, batch_id), batch_id)

    def _unseen(self, feed: DataFrame) -> DataFrame:
        processed = bloom_filter_by_keys(
            self.log.read(self._committed()), feed, ["message_id"]
        )
        return cleaning.deduplicate_valid_messages(feed).join(
            processed, "message_id", "left_anti"
        )

    def _committed(self) -> int:
        num_batches = self.result.next_batch()
        if num_batches == 0:
            raise MissingOutputError(
                f"'{self.result.name}' in {self.store.folder} has not been started from a ledger"
            )
        return num_batches

    @abstractmethod
    def _from_ledger(self, lines: DataFrame) -> DataFrame:
        """Write batch 0 of any supporting tables and return the initial rows of ``result``."""

    @abstractmethod
    def _changed_by(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch of any supporting tables and return the rows to upsert into ``result``."""


class CustomerTable(IncrementalTable):
    """Incremental customer table. A merge touches only the batch's customers and their overlapping facts."""

    _SUMS = "line_count bigint, items bigint, total_spend double"
    _SPAN = "first_purchase timestamp_ntz, last_purchase timestamp_ntz"

    def __init__(self, store: Store):
        common_schema = (
            f"customer_id bigint, country string, {self._SUMS}, {self._SPAN}"
        )
        totals_schema = f"{common_schema}, invoices bigint, unique_products bigint, merge_status string"
        facts_schema = (
            f"{common_schema}, invoice_no string, stock_code string, by_country boolean"
        )
        super().__init__(
            KeyedTable(store, "customer_totals", totals_schema, ["customer_id"]),
            "customer_messages",
        )
        self.facts = AppendTable(store, "customer_facts", facts_schema)

    def catch_up_by_month(
        self, load_clean_lines: Callable[[], DataFrame], feed: DataFrame
    ) -> None:
        """Initialize the table if needed, then merge the feed in one batch per calendar month of ``sent_at``."""
        self.start(load_clean_lines)
        sent_at = col("sent_at")
        for (month,) in sorted(
            self._unseen(feed)
            .select(trunc(sent_at.cast("date"), "month"))
            .distinct()
            .collect()
        ):
            start, end = (
                add_months(lit(month), offset).cast("timestamp_ntz")
                for offset in (0, 1)
            )
            self.merge(feed.filter((sent_at >= start) & (sent_at < end)))

    def read(self) -> DataFrame:
        """Return the current features and ``merge_status``. Recency is computed on read to avoid rewriting rows."""
        totals = materialize(self.result.read(self._committed()))
        return customers.features_from_totals(totals, keep=["merge_status"])

    def _from_ledger(self, lines: DataFrame) -> DataFrame:
        facts = self.facts.append(customers.customer_facts(lines), 0)
        return customers.customer_totals(facts).withColumn("merge_status", lit("kept"))

    def _changed_by(self, lines: DataFrame, batch_id: int) -> DataFrame:
        facts = self.facts.append(customers.customer_facts(lines), batch_id)
        old_totals = self.result.read(
            batch_id, only=facts.filter("by_country").select("customer_id")
        )
        totals = customers.update_customer_totals(
            old_totals, self.facts.read(batch_id), facts, keep=["merge_status"]
        )
        was_in_ledger = col("merge_status").isin("kept", "updated")
        return totals.withColumn(
            "merge_status", when(was_in_ledger, "updated").otherwise("inserted")
        )


class MonthlyTable(IncrementalTable):
    """Invoice lines partitioned by month and source, plus monthly revenue. A merge rewrites only affected months."""

    LINES = "monthly_lines"
    _PARTITIONS = ("month_end", "source")

    def __init__(self, store: Store):
        schema = "month_end date, ledger_lines bigint, ledger_revenue double, feed_lines bigint, feed_revenue double"
        super().__init__(
            KeyedTable(store, "monthly_report", schema, ["month_end"]),
            "monthly_messages",
        )

    def read(self) -> DataFrame:
        """Return monthly revenue by source; ``restated`` flags months with both ledger and feed lines."""
        return reports.fill_missing_months(
            self.result.read(self._committed())
        ).selectExpr(
            "month_end",
            "ledger_revenue",
            "feed_revenue",
            "ledger_revenue + feed_revenue AS revenue",
            "ledger_lines > 0 AND feed_lines > 0 AS restated",
        )

    def _from_ledger(self, lines: DataFrame) -> DataFrame:
        ledger_lines = self._placed(
            lines.withColumn("message_id", lit(None).cast("bigint")), "ledger"
        )
        totals = self._per_month(
            self.store.write(
                self.LINES, self._in_portions(ledger_lines), self._PARTITIONS
            ),
            "ledger",
        )
        return totals.withColumns({"feed_lines": lit(0), "feed_revenue": lit(0.0)})

    def _changed_by(self, lines: DataFrame, batch_id: int) -> DataFrame:
        # Safe to broadcast: there is at most one row per calendar month.
        affected_months = broadcast(
            self._placed(lines, "feed").select("month_end").distinct()
        )
        feed_lines = self._placed(self.log.read(batch_id + 1), "feed").join(
            affected_months, "month_end", "left_semi"
        )
        self.store.replace_partitions(
            self.LINES, self._in_portions(feed_lines), self._PARTITIONS
        )
        ledger_totals = self.result.read(batch_id).drop("feed_lines", "feed_revenue")
        return self._per_month(feed_lines, "feed").join(
            ledger_totals, "month_end", "left"
        )

    @staticmethod
    def _placed(lines: DataFrame, source: str) -> DataFrame:
        return lines.withColumns(
            {"month_end": month_end(col("invoice_date")), "source": lit(source)}
        )

    @staticmethod
    def _in_portions(lines: DataFrame) -> DataFrame:
        """Repartition into evenly sized ranges ordered by month to avoid skew, since each task sorts all it writes."""
        epoch_day = unix_date("month_end")
        month_ranges = []
        total = 0
        for month, count in sorted(lines.groupBy(epoch_day).count().collect()):
            month_ranges.append((month, total, count))
            total += count
        num_partitions = math.ceil(total / LINES_PER_WRITER)
        if num_partitions <= 1:
            return lines
        months = literal_table(
            lines.sparkSession,
            month_ranges,
            "last_day int, lines_before bigint, own_lines bigint",
        )
        salt = 1 - hash_uniform(
            "message_id", "invoice_no", "invoice_date", "customer_id", "stock_code"
        )
        partition_id = (
            (col("lines_before") + salt * col("own_lines")) * num_partitions / total
        ).cast("int")
        joined = lines.join(broadcast(months), epoch_day == col("last_day"), "left")
        return (
            joined.select(*lines.columns, partition_id.alias("writer"))
            .repartitionById(num_partitions, "writer")
            .drop("writer")
        )

    @staticmethod
    def _per_month(lines: DataFrame, source: str) -> DataFrame:
        totals = lines.groupBy("month_end").agg(F.count("*"), F.sum("total_price"))
        return totals.toDF("month_end", f"{source}_lines", f"{source}_revenue")


class NeighbourTable(IncrementalTable):
    """Incremental purchase matrix, product norms and nearest neighbours of each product.

    A merge upserts only the changed cells and norms. The matrix multiplication is limited to
    customers who bought a product whose neighbour list may have changed.
    """

    def __init__(self, store: Store):
        schema = (
            "stock_code string, rec_rank int, recommended string, similarity double"
        )
        super().__init__(
            KeyedTable(store, "neighbour_lists", schema, ["stock_code"]),
            "matrix_messages",
        )
        self.cells = KeyedTable(
            store,
            "matrix_cells",
            "customer_id bigint, stock_code string, quantity bigint",
            MATRIX_KEYS,
        )
        norms_schema = "stock_code string, buyers bigint, squares decimal(38, 0)"
        self.norms = KeyedTable(store, "product_norms", norms_schema, ["stock_code"])

    def read(self) -> DataFrame:
        """Return the current neighbour lists, with each entry's ``previous_rank`` from before the latest merge."""
        num_batches = self._committed()
        current = self.result.read(num_batches)
        join_keys = ["stock_code", "recommended"]
        previous = self.result.read(max(num_batches - 1, 1)).select(
            *join_keys, col("rec_rank").alias("previous_rank")
        )
        return current.join(previous, join_keys, "left").select(
            *current.columns, "previous_rank"
        )

    def _from_ledger(self, lines: DataFrame) -> DataFrame:
        matrix = self.cells.upsert(collaborative.build_purchase_matrix(lines), 0)
        return collaborative.similar_items(
            matrix, norms=self.norms.upsert(collaborative.product_norms(matrix), 0)
        )

    def _changed_by(self, lines: DataFrame, batch_id: int) -> DataFrame:
        batch_cells = materialize(collaborative.build_purchase_matrix(lines))
        old_cells = materialize(
            self.cells.read(batch_id, only=batch_cells.select(*MATRIX_KEYS))
        )
        updated_cells = self.cells.upsert(
            collaborative.build_purchase_matrix(old_cells.unionByName(batch_cells)),
            batch_id,
        )
        batch_products = materialize(batch_cells.select("stock_code").distinct())
        retractions = collaborative.product_norms(old_cells).select(
            "stock_code", -col("buyers"), -col("squares")
        )
        norm_terms = (
            self.norms.read(batch_id, only=batch_products)
            .union(retractions)
            .union(collaborative.product_norms(updated_cells))
        )
        self.norms.upsert(
            norm_terms.groupBy("stock_code").sum().toDF(*norm_terms.columns), batch_id
        )

        def read_matching_cells(df: DataFrame, key: str) -> DataFrame:
            return self.cells.read(
                batch_id + 1, only=materialize(df.select(key).distinct())
            )

        # Cosine similarity can increase only for pairs bought by a customer in this batch. It can decrease
        # whenever either product has new sales, but that only affects lists that already contain the product.
        may_increase = read_matching_cells(batch_cells, "customer_id")
        old_neighbours = self.result.read(batch_id)
        may_decrease = lookup(
            old_neighbours,
            batch_products.toDF("recommended"),
            ["recommended"],
            ["stock_code"],
            how="left_semi",
        )
        affected_products = materialize(
            may_increase.select("stock_code")
            .union(may_decrease.select("stock_code"))
            .distinct()
        )
        matrix = materialize(
            read_matching_cells(
                read_matching_cells(affected_products, "stock_code"), "customer_id"
            )
        )
        norms = self.norms.read(
            batch_id + 1, only=matrix.select("stock_code").distinct()
        )
        return collaborative.similar_items(
            matrix, products=affected_products, norms=norms
        )
