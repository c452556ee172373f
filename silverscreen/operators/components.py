"""Connected components by alternating star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, and the number of edges never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverscreen.operators.joins import join_lookup
from silverscreen.staging import Stage, scratch_tables, written


def find_connected_components(
    edges: DataFrame, persist_result: Stage = written
) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node of its component. Roots themselves get no row.

    `edges` has two columns, the endpoints of each edge, in any order. `persist_result` stores the result; the
    intermediate graphs are deleted.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    with scratch_tables(edges.sparkSession) as stage:
        graph = stage(oriented_edges.filter(F.col("high") != F.col("low")).distinct())
        while not _is_forest_of_stars(graph):
            graph = stage(_small_star(_large_star(graph)))
        return persist_result(
            graph.select(F.col("high").alias("node"), F.col("low").alias("root"))
        )


def _lowest_neighbours(graph: DataFrame, node_col: str) -> DataFrame:
    return graph.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect the higher neighbours of each node to its lowest neighbour."""
    joined = join_lookup(graph, _lowest_neighbours(graph, "low"), ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    joined = join_lookup(graph, _lowest_neighbours(graph, "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_forest_of_stars(graph: DataFrame) -> bool:
    """Check whether every node that has a lower neighbour has no other neighbour."""

    def build_endpoint(name: str) -> Column:
        return F.struct(
            F.col(name).alias("node"), F.lit(name == "high").alias("is_high")
        )

    nodes = graph.select(
        F.inline(F.array(build_endpoint("high"), build_endpoint("low")))
    ).groupBy("node")
    return (
        nodes.agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("inner"))
        .filter(F.col("inner"))
        .isEmpty()
    )
