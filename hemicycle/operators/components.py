"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path of n nodes converges in about log n iterations. Neighbours are only aggregated
and joined, so the edges of a high-degree node are distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.sources.scratch import IterationMaterializer


def connected_components(df: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's minimum node.

    `df` is an edge list with two columns of the same orderable type. The minimum node of each
    component is omitted from the result.
    """
    edges_df = df.toDF("a", "b").filter("a != b")
    edges_df = edges_df.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).distinct()
    materializer = IterationMaterializer()
    edges_df = materializer.store(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = materializer.store(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return lookup_join(edges_df, min_neighbour_df, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = lookup_join(edges_df, min_neighbour_df, "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
