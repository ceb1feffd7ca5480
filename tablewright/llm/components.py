"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import salted_join
from tablewright.workspace import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no output row of their own. The algorithm takes O(log^2 n) iterations, where n is the size of the
    largest component, and no task collects an entire component or all neighbours of a node.
    """
    edges_df = _checkpoint_edges(pairs_df)
    while not _is_forest_of_stars(edges_df):
        bidirectional_df = _with_min_neighbour(
            edges_df.union(edges_df.select("root", "node"))
        )
        edges_df = _checkpoint_edges(
            bidirectional_df.filter("root > node").select(
                "root", F.least("least", "node")
            )
        )
        directed_df = _with_min_neighbour(edges_df)
        edges_df = _checkpoint_edges(
            directed_df.select(F.explode(F.array("node", "root")), "least")
        )
    return edges_df


def _checkpoint_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.toDF("one", "other").filter("one != other")
    directed_df = edges_df.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    return checkpoint(directed_df.distinct())


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return salted_join(
        edges_df, edges_df.groupBy("node").agg(F.min("root").alias("least")), "node"
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes_df.filter("is_leaf = 1 AND degree > 1").isEmpty()
