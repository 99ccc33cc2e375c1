"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwise.operators.joins import lookup
from tillwise.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    Each iteration merges every node into the minimum of its neighbourhood, until no edges remain. The
    first orders by node id, which immediately collapses cliques and stars centred on their lowest node.
    Later iterations order by a reseeded hash, so any graph shrinks by a constant factor and even a path
    takes a logarithmic number of iterations. Each iteration starts from a materialized table.
    """
    merge_maps, edges = [], materialize(edges)
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_maps)))
        )
        edges = materialize(_contract_edges(edges, merge_maps[-1]))
    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        resolved = lookup(
            merge_map, labels.toDF("target", "final"), ["target"], spread_by=["node"]
        )
        labels = resolved.select("node", coalesce("final", "target"))
    return labels.toDF("node", "component")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        priority = xxhash64(node_col, lit(seed)) if seed else lit(0)
        return struct(priority.alias("lot"), col(node_col).alias("node"))

    min_endpoint = least(build_sort_key("a"), build_sort_key("b")).alias("best")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("target"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for _ in ("a", "b"):
        # Relabel the first endpoint and swap the columns, so the next iteration relabels the other.
        edges = lookup(
            edges.toDF("node", "other"), merge_map, ["node"], spread_by=["other"]
        ).select("other", "target")
    non_loop_edges = edges.filter("other != target")
    return non_loop_edges.selectExpr(
        "least(other, target) AS a", "greatest(other, target) AS b"
    ).distinct()
