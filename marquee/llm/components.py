"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from marquee.plans.joins import join_dimensions
from marquee.plans.workspace import Scratch

EDGES_PER_TASK = 1_000_000


def connected_components(
    graph_df: DataFrame, scratch: Scratch, initial_roots_df: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` of an edge list (columns ``a`` and ``b``) to its ``root``, the lowest node in its component.

    Roots themselves have no row. ``initial_roots_df`` is a previous result to update incrementally with the edges.

    Each iteration hooks every node to its lowest neighbour, flattens the resulting trees by pointer jumping and
    contracts them. Two iterations at least halve the node count, so even a long chain converges in logarithmic time.
    High-degree nodes are pre-aggregated before each shuffle and salted in each join.
    """
    roots_df = initial_roots_df
    edges_df = scratch.store(_contract_edges(graph_df, initial_roots_df))
    while num_edges := edges_df.count():
        num_partitions = num_edges // EDGES_PER_TASK + 1
        parents_df = edges_df.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        trees_df = _compress_paths(
            scratch.store(parents_df.coalesce(num_partitions)), scratch, num_partitions
        )
        roots_df = (
            trees_df
            if roots_df is None
            else scratch.store(
                relabel(roots_df, "root", trees_df).unionByName(trees_df)
            )
        )
        edges_df = scratch.store(
            _contract_edges(edges_df, trees_df).coalesce(num_partitions)
        )
    return edges_df.toDF("node", "root") if roots_df is None else roots_df


def relabel(df: DataFrame, node_col: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots."""
    joined_df = join_dimensions(
        df, {node_col: roots_df.toDF(node_col, "_root")}, "left"
    )
    return joined_df.withColumn(node_col, coalesce("_root", node_col)).select(
        *df.columns
    )


def _contract_edges(edges_df: DataFrame, roots_df: DataFrame | None) -> DataFrame:
    """Return the distinct edges between different roots, with the lower endpoint in ``a``."""
    endpoints_df = edges_df.select("a", "b")
    if roots_df is not None:
        endpoints_df = relabel(relabel(endpoints_df, "a", roots_df), "b", roots_df)
    return (
        endpoints_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compress_paths(
    parents_df: DataFrame, scratch: Scratch, num_partitions: int
) -> DataFrame:
    while True:
        joined_df = join_dimensions(
            parents_df, {"root": parents_df.toDF("root", "next")}, "left"
        )
        updated_df = scratch.store(
            joined_df.selectExpr(
                "node", "coalesce(next, root) AS root", "next"
            ).coalesce(num_partitions)
        )
        parents_df = updated_df.select("node", "root")
        if updated_df.filter("next IS NOT NULL").isEmpty():
            return parents_df
