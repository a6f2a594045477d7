"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from staycast.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in the two-column `edges` to its `root`, the smallest node in its component.

    Each step preserves connectivity and never increases the edge count. A node's smallest neighbour is computed by
    partial aggregation and materialized before it is joined back, which lets Spark split the skewed edges of a
    high-degree node across several tasks.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    stars = materialize(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _has_converged(stars):
        stars = materialize(_small_star(materialize(_large_star(stars))))
    return stars


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node with a root has exactly one and is not itself a root."""
    roles = edges.selectExpr("stack(2, node, true, root, false) AS (node, has_root)")
    return (
        roles.groupBy("node")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _min_root_per_node(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_root_per_node(edges), "node")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
