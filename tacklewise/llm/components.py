"""Distributed connected components for graphs that may not fit on a single machine.

Large-star and small-star steps alternate until each component is a star around its minimum node, as
in Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each step is a partial
aggregation and a join whose skewed keys can be split, so no task collects all of a node's
neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacklewise.operators.joins import aggregate_by_key
from tacklewise.session import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node id it is connected to.

    ``input_edges`` has two columns of node ids. The minimum node of each component gets no row.
    """
    ordered = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = scratch.store(ordered.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(scratch.store(_large_star(edges))).distinct())
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["high"], "min(low) AS least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    parents = _min_neighbours(edges).toDF("low", "least")
    return edges.join(parents, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    not_converged = expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()
