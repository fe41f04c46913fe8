"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from storepanel.operators.joins import skew_aware_join
from storepanel.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node id reachable from it.

    ``edge_list`` has two columns of node ids. The smallest node of each component is omitted from
    the result.

    In each iteration, every node selects its smallest neighbour as its parent and shortcuts to its
    grandparent, and all other edges are rewired to the parents of their endpoints (Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Path lengths halve per
    iteration, the edge count never grows, and no adjacency list is collected in a single task.
    """
    endpoint_cols = edge_list.columns
    oriented = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(oriented.filter("high > low").distinct())
    changed = not edges.isEmpty()
    while changed:
        parents = edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        joined = skew_aware_join(edges, parents, ["high"])
        joined = skew_aware_join(
            joined, parents.toDF("low", "low_parent"), ["low"], "left"
        )

        is_parent_edge = col("low") == col("high_parent")
        new_src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        new_dst = coalesce("low_parent", "low")
        rewired = joined.select(
            greatest(new_src, new_dst).alias("high"),
            least(new_src, new_dst).alias("low"),
            (~is_parent_edge | isnotnull("low_parent")).alias("moved"),
        )
        edges = materialize(
            rewired.filter("high > low")
            .groupBy("high", "low")
            .agg(F.min("moved").alias("moved"))
        )
        # A rewired edge that duplicates an unchanged one is redundant, so only new edges require
        # another iteration.
        changed = not edges.filter("moved").isEmpty()
        edges = edges.drop("moved")
    return edges.toDF("node", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``, defaulting to the node's own id."""
    joined = skew_aware_join(
        df, components.toDF(node_col, output_col), [node_col], "left"
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))
