"""Connected components on DataFrames, using alternating large-star and small-star steps.

Each step reconnects some of a node's neighbours to the minimum node in its neighbourhood (Kiveris
et al., 2014). The edge count never grows, long chains halve in each iteration, and the graph
converges to one star per component, centred on its minimum node. Joins are salted to handle skew
from high-degree nodes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.skew import join_summary, collect_salts, with_salt
from fondsmith.operators.staging import stage_iteration


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of ``node`` and its neighbours, to each directed edge."""
    salted = with_salt(edges, "other")
    min_node = F.least(F.min("other"), "node").alias("lowest")
    return join_summary(
        salted, salted.groupBy("node").agg(min_node, collect_salts()), ["node"]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "array(struct(node, other), struct(other AS node, node AS other))"
    return edges.selectExpr(f"inline({both_directions})")


def _large_star(edges: DataFrame) -> DataFrame:
    edges_with_min = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return edges_with_min.selectExpr("other AS node", "lowest AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    smaller_count = F.count_if(F.col("other") < F.col("node")).alias("smaller")
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(smaller_count, F.count("*").alias("all"))
    )
    return (
        degrees.agg(F.count_if((F.col("smaller") > 0) & (F.col("all") > 1))).first()[0]
        == 0
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node reachable from it.

    ``input_edges`` has two columns of the same orderable type. Direction, duplicates, self-loops
    and edges with a null endpoint are ignored. A component's minimum node has no output row.
    """
    edges = (
        input_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    for iteration in count(1):
        edges, metrics = stage_iteration(iteration, edges, edges=F.count("*"))
        if not metrics["edges"] or _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))
