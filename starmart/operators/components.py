"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every non-isolated node in a two-column edge list.

    Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each node merges into the member of its neighbourhood with the smallest hash, and the
    merged graph is contracted again with a new hash until no edges remain. The graph shrinks by a
    constant factor per pass regardless of topology, so even a long chain takes O(log n) passes.
    Each component is labelled with an arbitrary one of its nodes.

    Edges and labels share one table, so each pass is a single job. A label row (a, b) records that
    node a is currently merged into b; it is treated as an edge where only endpoint b is updated.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    entries = [_entry("a", "b", True), _entry("a", "a", False), _entry("b", "b", False)]
    with temporary_tables(edges.sparkSession) as persist:
        graph = materialize(
            valid_edges.select(inline(array(*entries))).distinct(), "graph"
        )
        for seed in count():
            if graph.filter("is_edge").isEmpty():
                break
            graph = materialize(_contract_graph(graph, seed), "graph")
        return persist(
            graph.select(graph.a.alias("node"), graph.b.alias("component")),
            "components",
        )


def _entry(a: str, b: str, is_edge: bool) -> Column:
    return struct(
        F.col(a).alias("a"), F.col(b).alias("b"), lit(is_edge).alias("is_edge")
    )


def _contract_graph(graph: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        f"struct(xxhash64({seed}, {col}) AS rank, {col} AS node)" for col in ("a", "b")
    ]
    targets = (
        graph.filter("is_edge")
        .selectExpr(
            "explode(array(a, b)) AS node", f"least({', '.join(endpoints)}) AS offer"
        )
        .groupBy("node")
        .agg(expr("min(offer).node"))
    )
    joined = graph
    for col in ("a", "b"):
        joined = lookup_join(
            joined, targets.toDF(col, f"new_{col}"), [col], "left", profile=graph
        )
    contracted = joined.selectExpr(
        "if(is_edge, least(new_a, new_b), a) AS a",
        "if(is_edge, greatest(new_a, new_b), coalesce(new_b, b)) AS b",
        "is_edge",
    )
    return contracted.filter("NOT is_edge OR a != b").distinct()
