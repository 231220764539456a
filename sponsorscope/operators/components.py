"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves every path length and never increases the edge count. Neighbors are only aggregated or
joined, never collected into a list, so the cost of a high-degree node is proportional to its edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.storage.scratch import materialize


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. These root nodes are omitted."""
    edges_df = materialize(
        df.filter(f"{src_column} <> {dst_column}")
        .selectExpr(
            f"greatest({src_column}, {dst_column}) AS node",
            f"least({src_column}, {dst_column}) AS parent",
        )
        .distinct()
    )
    while True:
        neighborhoods_df = materialize(_neighborhoods(edges_df))
        if neighborhoods_df.filter(
            "parents > 1 OR (parents = 1 AND degree > 1)"
        ).isEmpty():
            return edges_df.withColumnRenamed("parent", "component")
        edges_df = materialize(_small_star(_large_star(edges_df, neighborhoods_df)))


def _neighborhoods(edges_df: DataFrame) -> DataFrame:
    """Aggregate each node's neighborhood. The algorithm has converged when every node with a parent has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "explode(array(node, parent)) AS center", "parent"
    )
    return endpoints_df.groupBy("center").agg(
        F.expr("min(parent) AS smallest"),
        F.expr("count_if(parent < center) AS parents"),
        F.expr("count(*) AS degree"),
    )


def _large_star(edges_df: DataFrame, neighborhoods_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with the smallest node in that parent's neighborhood."""
    targets_df = neighborhoods_df.selectExpr("center AS parent", "smallest")
    return edges_df.join(targets_df, "parent").selectExpr("node", "smallest AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one.

    The minimum parents are materialized before the join because Spark splits a skewed join partition
    only when both sides come directly from a shuffle.
    """
    min_parents_df = materialize(
        edges_df.groupBy("node").agg(F.expr("min(parent) AS smallest"))
    )
    joined_df = edges_df.join(min_parents_df, "node")
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()
