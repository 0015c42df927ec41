"""Graph algorithms on edge-list DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.operators.joins import join_aggregated
from gradeloom.workspace import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, returned as ``parent``.

    ``edges`` has the same two columns, with ``parent`` less than ``node``. Component roots get no
    row. Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the edge count never grows, and the iteration count
    is logarithmic in the longest chain. Neighbours are aggregated and never collected.
    """
    node, parent, min_neighbour, changed = map(
        F.col, ("node", "parent", "lowest", "moved")
    )

    def add_min_neighbour(df: DataFrame, join_key: str) -> DataFrame:
        neighbours = df.groupBy(node.alias(join_key)).agg(F.min(parent).alias("lowest"))
        return join_aggregated(df, neighbours, [join_key], "left")

    edges = materialize(edges)
    while True:
        large_star_edges = add_min_neighbour(edges, join_key="parent").select(
            node,
            F.coalesce(min_neighbour, parent).alias("parent"),
            min_neighbour.isNotNull().alias("moved"),
        )
        small_star_node = F.when(parent == min_neighbour, node).otherwise(parent)
        previous_edges = edges
        edges = materialize(
            add_min_neighbour(large_star_edges, join_key="node")
            .groupBy(small_star_node.alias("node"), min_neighbour.alias("parent"))
            .agg(F.max(changed | (parent != min_neighbour)).alias("moved"))
        )
        release(previous_edges)
        if edges.where(changed).isEmpty():
            return edges.drop("moved")
