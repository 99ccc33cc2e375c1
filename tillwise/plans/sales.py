"""Lazily computed tables shared across the steps of a job."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, collaborative, customers, popularity, splits
from tillwise.operators.classifiers import Experiment
from tillwise.operators.itemsets import MIN_SUPPORT, Itemsets, frequent_itemsets
from tillwise.operators.rules import MIN_CONFIDENCE, association_rules
from tillwise.session import run_concurrently
from tillwise.sources.schemas import CLEAN_TRANSACTIONS
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import read_invoice_lines

T = TypeVar("T")


class Sales:
    """Cleaned invoice lines and the tables derived from them.

    Each table is built on first access and memoised, so it is built only once even under concurrent access.
    Set ``needs_matrix`` if the job needs the purchase matrix anyway, so that the customer features
    reuse it to count distinct products.
    """

    def __init__(self, lines: DataFrame, needs_matrix: bool = False):
        self.lines = lines
        self.spark = lines.sparkSession
        self._needs_matrix = needs_matrix
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, Any] = {}
        self._lowest_support = 1.0

    @classmethod
    def from_ledger(cls, spark: SparkSession, data_dir: str) -> Sales:
        """Read and clean raw invoice lines. Skip cleaning if ``data_dir`` is a stored ``clean_transactions`` table."""
        if str(data_dir).rstrip("/").rpartition("/")[2] == "clean_transactions":
            store, name = Store.around(spark, data_dir)
            return cls(store.read(name, CLEAN_TRANSACTIONS))
        return cls(cleaning.clean_lines(read_invoice_lines(spark, data_dir)))

    @property
    def dated_customers(self) -> DataFrame:
        """Customer features, including ``last_purchase``."""

        def build() -> DataFrame:
            matrix = self.matrix if self._needs_matrix else None
            return customers.customer_features(self.lines, ["last_purchase"], matrix)

        return self._once("customers", build)

    @property
    def customers(self) -> DataFrame:
        """Customer features."""
        return self.dated_customers.drop("last_purchase")

    @property
    def activity(self) -> DataFrame:
        """Customer features without ``unique_products``; much cheaper to compute than the full table."""
        return self._once("activity", lambda: customers.customer_activity(self.lines))

    @property
    def experiment(self) -> Experiment:
        """An 80/20 customer split stratified by label, with model inputs fitted on the training set."""
        return self._once(
            "experiment", lambda: Experiment(splits.stratified_split(self.customers))
        )

    @property
    def first_products(self) -> DataFrame:
        """Each customer's first purchased product."""
        return self._once(
            "first_products", lambda: materialize(customers.first_products(self.lines))
        )

    @property
    def matrix(self) -> DataFrame:
        """The purchase matrix: units per customer and product."""
        return self._once(
            "matrix",
            lambda: materialize(collaborative.build_purchase_matrix(self.lines)),
        )

    @property
    def units(self) -> DataFrame:
        """Units sold per country and product."""
        return self._once(
            "units", lambda: materialize(popularity.units_sold(self.lines))
        )

    def first_product_neighbours(
        self, top_n: int, similarities: DataFrame | None = None
    ) -> DataFrame:
        """Return the nearest neighbours of each customer's first product, reusing ``similarities`` if provided."""

        def build() -> DataFrame:
            if similarities is not None:
                return collaborative.rank_similarities(
                    similarities, top_n, self.first_products
                )
            matrix, seed_products = run_concurrently(
                self.spark, lambda: self.matrix, lambda: self.first_products
            )
            return collaborative.similar_items(matrix, top_n, seed_products)

        return self._once(("neighbours", top_n), lambda: materialize(build()))

    def itemsets(self, min_support: float = MIN_SUPPORT) -> Itemsets:
        """Return the frequent itemsets. Results already mined at a lower support are filtered, not recomputed."""
        support = self._lowest_support = min(self._lowest_support, min_support)
        return self._once(
            ("itemsets", support), lambda: frequent_itemsets(self.lines, support)
        ).at_least(min_support)

    def rules(
        self, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Return the association rules that meet the support and confidence thresholds."""
        return association_rules(self.itemsets(min_support), min_confidence)

    def _once(self, key: Hashable, build: Callable[[], T]) -> T:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = build()
            return self._results[key]
