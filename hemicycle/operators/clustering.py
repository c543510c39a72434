"""K-means clustering of sparse voter vectors, for all groups at once.

MLlib would need each vector in one row and every centroid in each task, and both grow with the
number of items. Instead, Lloyd's algorithm runs as joins and aggregations over the vector entries.
Initial clusters are assigned by hash, and iteration stops when no assignment changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.sources.scratch import IterationMaterializer, materialize


def cluster_voters(vectors_df: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return each `voter` with their `votes`, `cluster` and `distance` from its centroid.

    Each group gets `k` clusters, or one per distinct vector if there are fewer. Clusters are
    numbered from 0 in order of their minimum `voter`. Every voter is assigned to a nearest
    centroid, and the result is deterministic.
    """
    vectors_df = materialize(vectors_df)
    fit_materializer = IterationMaterializer()
    stats_materializer = IterationMaterializer()
    voters_df = vectors_df.select(group_col, "voter").distinct()
    assignments_df = voters_df.withColumn("cluster", F.pmod(F.hash("voter"), F.lit(k)))
    while True:
        fit_df = fit_materializer.store(
            _lloyd_step(vectors_df, assignments_df, group_col, k, stats_materializer)
        )
        if fit_df.filter("cluster != next").isEmpty():
            break
        assignments_df = fit_df.selectExpr(group_col, "voter", "next AS cluster")
    window = Window.partitionBy(group_col).orderBy(F.min("voter"))
    labels_df = fit_df.groupBy(group_col, "cluster").agg(
        F.row_number().over(window).alias("number")
    )
    return fit_df.join(labels_df, [group_col, "cluster"]).selectExpr(
        group_col,
        "voter",
        "votes",
        "number - 1L AS cluster",
        "sqrt(least_square) AS distance",
    )


def _lloyd_step(
    vectors_df: DataFrame,
    assignments_df: DataFrame,
    group_col: str,
    k: int,
    materializer: IterationMaterializer,
) -> DataFrame:
    """Return each voter's current `cluster`, `next` cluster and minimum squared centroid distance."""

    def build_cluster_array(template: str) -> str:
        return f"array({', '.join(template.format(j=j) for j in range(k))})"

    assigned_df = lookup_join(vectors_df, assignments_df, [group_col, "voter"])
    item_sums_df = assigned_df.groupBy(group_col, "item").agg(
        F.expr(build_cluster_array("sum(if(cluster = {j}, side, 0))")).alias("sums")
    )
    voter_stats = lookup_join(assigned_df, item_sums_df, [group_col, "item"]).groupBy(
        group_col, "voter", "cluster"
    )
    voter_stats = materializer.store(
        voter_stats.agg(
            F.expr("sum(votes) AS votes"),
            F.expr("CAST(sum(side * side) AS decimal(19, 0)) AS square"),
            F.expr(
                build_cluster_array("CAST(sum(side * sums[{j}]) AS decimal(19, 0))")
            ).alias("dots"),
        )
    )
    cluster_stats_df = voter_stats.groupBy(group_col).agg(
        F.expr(build_cluster_array("count_if(cluster = {j})")).alias("sizes"),
        F.expr(build_cluster_array("sum(if(cluster = {j}, dots[{j}], 0))")).alias(
            "norms"
        ),
    )
    # |v - s/n|^2 for a cluster of n vectors with sum s. Rounding is deferred to the final division.
    squared_distance = """try_divide(
        double((square * sizes[{j}] - 2 * dots[{j}]) * sizes[{j}] + norms[{j}]),
        sizes[{j}] * sizes[{j}])"""
    nearest_df = lookup_join(voter_stats, cluster_stats_df, group_col).selectExpr(
        "*",
        f"{build_cluster_array(squared_distance)} AS squares",
        "array_min(squares) AS least_square",
        "int(array_position(squares, least_square) - 1) AS nearest",
    )
    # Reseed an empty cluster with the group's farthest voter, which also lowers the cost.
    seeds_df = nearest_df.groupBy(group_col).agg(
        F.expr("max_by(voter, struct(least_square, voter)) AS founder"),
        F.expr("max(least_square) > 0 AS divisible"),
    )
    should_reseed = "divisible AND voter = founder AND array_contains(sizes, 0)"
    return lookup_join(nearest_df, seeds_df, group_col).selectExpr(
        group_col,
        "voter",
        "votes",
        "cluster",
        f"if({should_reseed}, int(array_position(sizes, 0) - 1), nearest) AS next",
        "least_square",
    )
