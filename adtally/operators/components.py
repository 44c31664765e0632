"""Connected components for graphs with arbitrarily long paths and high-degree nodes."""

from pyspark.sql import DataFrame

from adtally.operators.frames import aggregate, explode_rows_sql
from adtally.operators.joins import lookup_join
from adtally.sources.scratch import pin


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node that has a smaller neighbour, with its minimum neighbour (``lowest``) and a leaf flag."""
    adjacency = edges.selectExpr(
        explode_rows_sql(["node", "neighbour"], [["high", "low"], ["low", "high"]])
    )
    return aggregate(
        adjacency, ["node"], "min(neighbour) AS lowest", "count(*) = 1 AS is_leaf"
    ).filter("lowest < node")


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = lookup_join(
        edges, min_neighbours.selectExpr("node AS low", "lowest"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = pin(aggregate(edges, ["high"], "min(low) AS lowest"))
    return lookup_join(edges, min_neighbours, ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``a, b`` with its ``component``: the smallest node reachable from it.

    Nodes may have any orderable type. Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    component is a star. No step increases the edge count, and the number of steps is logarithmic in the path length.
    """
    canonical_edges = pin(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    current_edges = canonical_edges.filter("high > low")
    while (
        not (min_neighbours := pin(_find_min_neighbours(current_edges)))
        .filter("NOT is_leaf")
        .isEmpty()
    ):
        current_edges = pin(
            _small_star(_large_star(current_edges, min_neighbours)).distinct()
        )
    with_roots = min_neighbours.select("node", "lowest").union(
        canonical_edges.select("low", "low")
    )
    return aggregate(with_roots, ["node"], "min(lowest) AS component")
