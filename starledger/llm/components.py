"""Connected components of an edge list, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.sources.scratch import Workspace


def component_roots(input_edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its connected component.

    Input edges ``a``, ``b`` are directed from the larger node to the smaller, and a node's smallest
    target is its parent. Each iteration redirects the parent edge to the grandparent (pointer
    jumping) and moves all remaining edges to the parents of their endpoints. The edge count never
    grows, and path lengths halve with each iteration. Parents are computed by partial aggregation
    and materialized, so that adaptive query execution can split joins skewed by high-degree nodes.
    """
    materialize = workspace.store_narrow
    edge_cols = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")]
    edges_df = materialize(input_edges_df.where("a <> b").select(*edge_cols))
    while not _is_star_forest(edges_df):
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        rewired_df = (
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("root", "above_root"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS a",
                "coalesce(above_root, root) AS b",
            )
        )
        previous_df = edges_df
        edges_df = materialize(rewired_df.where("a <> b").select(*edge_cols).distinct())
        workspace.release(previous_df, parents_df)
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, points)"
    )
    nodes_df = endpoints_df.groupBy("end").agg(
        F.expr("bool_or(points) AND count(*) > 1").alias("inner")
    )
    return not nodes_df.where(F.col("inner")).count()


def replace_with_root(df: DataFrame, node_col: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root from ``component_roots``."""
    joined_df = df.join(roots_df.toDF(node_col, "_root"), node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("_root", node_col)).drop("_root")
