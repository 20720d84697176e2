"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2018 preprint, published 2020):
every node merges into its neighbour with the smallest hash, using a new hash in each iteration. An iteration removes
at least a quarter of the nodes in expectation and never adds edges, so even a long chain converges quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from watchmart.operators.joins import lookup_join
from watchmart.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph, given as edge columns `a` and `b`, with its component's representative.

    Returns `node` and `component` for every node that has a neighbour other than itself.
    """
    merge_history: list[DataFrame] = []
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        merges = materialize(_choose_merges(edges, len(merge_history)), "merges")
        edges = _materialize_distinct_edges(
            relabel(relabel(edges, "a", merges), "b", merges)
        )
        merge_history.append(merges)

    labels = merge_history.pop() if merge_history else edges.toDF("node", "component")
    for merges in reversed(merge_history):
        labels = materialize(relabel(merges, "component", labels), "components")
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their component labels. Nodes without a label are unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    return (
        lookup_join(df, lookup, [column], "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return materialize(
        without_self_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct(),
        "edges",
    )


def _choose_merges(edges: DataFrame, iteration: int) -> DataFrame:
    a, b = (
        struct(
            xxhash64(lit(iteration), endpoint).alias("lot"), col(endpoint).alias("node")
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
