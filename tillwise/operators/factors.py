"""Latent-factor recommendations for matrices where pairwise similarity is too expensive.

Factors are fitted by alternating least squares on implicit feedback (Hu, Koren and Volinsky, 2008).
MLlib's implementation collects all buyers of a product in one task. Here customers are partitioned once
into bounded-size *tiles*. In each iteration a tile receives its products' factors, solves for its
customers' factors, and emits partial normal equations for each product. Factors are therefore shuffled
once per tile rather than once per purchase. Heavy customers, with too many cells for a tile, are split
across several blocks whose partial equations are summed in the same way, so the model does not depend
on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log1p,
    posexplode,
)

from tillwise.functions.numbers import SEED, hash_bucket, hash_uniform
from tillwise.operators import factor_kernels, inner_products, kernels
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import DEFAULT_TOP_N, top_per_group
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import literal_table

RANK = 16
ITERATIONS = 5
REGULARIZATION = 0.1
CONFIDENCE_PER_PURCHASE = 4.0
# Customers with more cells than this are excluded from the tiles and processed in blocks.
CELLS_PER_BLOCK = 100_000
CELLS_PER_TILE = 1_000_000
PARTS_PER_SOLVER_TASK = 20_000


def recommend_from_factors(matrix: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each customer's highest-scoring products, excluding those already purchased."""
    if matrix.isEmpty():
        schema = "customer_id bigint, rec_rank int, stock_code string, score double"
        return literal_table(matrix.sparkSession, [], schema)
    return top_products_by_factors(*fit_als_factors(matrix), matrix, top_n)


def fit_als_factors(
    matrix: DataFrame, rank: int = RANK, iterations: int = ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the customer and product factors, each in a ``features`` column.

    Confidence scales with the logarithm of the quantity so that bulk orders do not dominate.
    """
    cells = matrix.withColumn(
        "confidence", CONFIDENCE_PER_PURCHASE * log1p("quantity")
    ).drop("quantity")
    cell_counts = materialize(matrix.groupBy("customer_id").count())
    is_heavy = col("count") > CELLS_PER_BLOCK
    initial_features = array(
        *[hash_uniform("customer_id", lit(SEED + i)) - 0.5 for i in range(rank)]
    ).alias("features")
    heavy_customers = materialize(
        cell_counts.filter(is_heavy).select("customer_id", initial_features)
    )
    heavy_cells = materialize(
        lookup(cells, heavy_customers, ["customer_id"], ["stock_code"], "left_semi")
    )
    num_blocks = math.ceil(heavy_cells.count() / CELLS_PER_BLOCK)
    regular_cells = lookup(
        cells, heavy_customers, ["customer_id"], ["stock_code"], "left_anti"
    )
    tiles = _TiledMatrix(
        regular_cells,
        matrix.count(),
        cell_counts.filter(~is_heavy).select("customer_id", initial_features),
    )
    num_solvers = _tasks(
        matrix,
        (tiles.routes.count() + num_blocks * CELLS_PER_BLOCK) / PARTS_PER_SOLVER_TASK,
    )
    for _ in range(iterations):
        partials = tiles.product_parts(num_solvers)
        gram = np.zeros((rank, rank))
        if num_blocks:
            partials = partials.unionByName(
                _build_normal_equations(
                    heavy_cells, "stock_code", heavy_customers, num_blocks
                ),
                allowMissingColumns=True,
            )
            gram = _gram_matrix(heavy_customers, rank)
        products = materialize(_solve_product_factors(partials, gram, num_solvers))
        gram = _gram_matrix(products, rank)
        tiles.refit(products, gram)
        if num_blocks:
            heavy_customers = materialize(
                _solve_customer_factors(
                    _build_normal_equations(
                        heavy_cells, "customer_id", products, num_blocks
                    ),
                    gram,
                )
            )
    return materialize(tiles.customers().union(heavy_customers)), products


def top_products_by_factors(
    customers: DataFrame,
    products: DataFrame,
    matrix: DataFrame,
    top_n: int,
    rank: int = RANK,
) -> DataFrame:
    """Return each customer's exact top unpurchased products, ranked by the dot product of ``features``."""
    queries = customers.selectExpr(
        "customer_id AS query", "features", f"{top_n:d} AS depth", "double(NULL) AS bar"
    )
    purchased = matrix.selectExpr("customer_id AS query", "stock_code AS item")
    scores = inner_products.find_top_item_candidates(
        queries, products.selectExpr("stock_code AS item", "features"), purchased, rank
    )
    top_items = top_per_group(scores, ["query"], [-col("score"), "item"], top_n)
    return top_items.selectExpr(
        "query AS customer_id", "rec_rank", "item AS stock_code", "score"
    )


class _TiledMatrix:
    """Matrix cells of non-heavy customers, stored as one row per tile, with lazily computed customer factors."""

    def __init__(self, cells: DataFrame, size: int, customers: DataFrame):
        self._types = dict(cells.dtypes)
        self._count = _tasks(cells, size / CELLS_PER_TILE)
        tile_id = hash_bucket(self._count, "customer_id")
        pack = factor_kernels.packed_tile
        schema = f"tile int, cells binary, products array<{self._types['stock_code']}>"
        by_tile = self._by_tile(cells.withColumn("tile", tile_id))
        self._packed = materialize(
            by_tile.applyInArrow(lambda group: pack(group), schema)
        )
        self.routes = materialize(
            self._packed.select("tile", explode("products").alias("stock_code"))
        )
        self._given = customers.withColumn("tile", tile_id)
        self._customers_of = lambda _, factors: factors

    def refit(self, products: DataFrame, gram: np.ndarray) -> None:
        """Set the product factors. Customer factors are solved from them lazily, in the task that needs them."""
        self._given = lookup(
            self.routes, products, ["stock_code"], spread_by=["tile"], how="inner"
        )
        self._customers_of = partial(
            factor_kernels.solved_customers, gram=gram, penalty=REGULARIZATION
        )

    def customers(self) -> DataFrame:
        """Return each customer's current ``features``."""
        return self._mapped(
            lambda _, factors: factors,
            f"customer_id {self._types['customer_id']}, features array<double>",
        )

    def product_parts(self, solvers: int) -> DataFrame:
        """Return each tile's contribution to the products' normal equations."""
        value_schema = (
            "equations binary, confidence double, features array<double>, solver int"
        )
        build_partials = partial(factor_kernels.product_parts, solvers=solvers)
        return self._mapped(
            build_partials, f"key {self._types['stock_code']}, {value_schema}"
        )

    def _mapped(
        self, func: Callable[[pa.RecordBatch, pa.Table], pa.Table], columns: str
    ) -> DataFrame:
        unpack = factor_kernels.unpacked_tile
        get_customer_factors = self._customers_of

        def process_tile(tile: pa.Table, factors: pa.Table) -> pa.Table:
            cells = unpack(tile)
            return func(cells, get_customer_factors(cells, factors))

        tiles = self._by_tile(self._packed.drop("products"))
        return tiles.cogroup(self._by_tile(self._given)).applyInArrow(
            process_tile, columns
        )

    def _by_tile(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._count, "tile").groupBy("tile")


def _tasks(df: DataFrame, min_tasks: float) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(min_tasks))


def _build_normal_equations(
    cells: DataFrame, key: str, fixed_factors: DataFrame, num_blocks: int
) -> DataFrame:
    """Build partial normal equations per ``key`` and block, holding the other side's ``features`` fixed."""
    other_key = fixed_factors.columns[0]
    build_equations = kernels.normal_equations
    return (
        lookup(cells, fixed_factors, [other_key], spread_by=[key], how="inner")
        .select(
            col(key).alias("key"),
            hash_bucket(num_blocks, key, other_key).alias("block"),
            "confidence",
            "features",
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: build_equations(block),
            f"key {dict(cells.dtypes)[key]}, equations binary",
        )
    )


def _solve_customer_factors(partials: DataFrame, gram: np.ndarray) -> DataFrame:
    solve = kernels.solved_factors
    penalty = REGULARIZATION
    schema = f"key {dict(partials.dtypes)['key']}, features array<double>"
    factors = partials.groupBy("key").applyInArrow(
        lambda group: solve(group, gram, penalty), schema
    )
    return factors.toDF("customer_id", "features")


def _solve_product_factors(
    partials: DataFrame, gram: np.ndarray, solvers: int
) -> DataFrame:
    solve = factor_kernels.solved_products
    penalty = REGULARIZATION
    key_type = dict(partials.dtypes)["key"]
    return (
        partials.withColumn("solver", coalesce("solver", hash_bucket(solvers, "key")))
        .repartitionById(solvers, "solver")
        .groupBy("solver")
        .applyInArrow(
            lambda group: solve(group, gram, penalty),
            f"key {key_type}, features array<double>",
        )
        .toDF("stock_code", "features")
    )


def _gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Sum the outer products of all factor vectors. This term accounts for the cells with no purchase."""
    entries = factors.select("features", posexplode("features").alias("row", "value"))
    gram = np.zeros((rank, rank))
    sums = [expr(f"sum(value * features[{column}])") for column in range(rank)]
    for row, *values in entries.groupBy("row").agg(*sums).collect():
        gram[row] = values
    return gram
