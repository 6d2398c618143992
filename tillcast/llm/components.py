"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The steps never increase the edge count, and the number of iterations is logarithmic in component size.
Each node's minimum neighbour is computed by aggregation and joined back with `join_skewed_lookup`, so
the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.movement import join_skewed_lookup
from tillcast.sources.scratch import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given distinct edges ``low < high``, return each ``node`` with ``root``, the minimum node in its component."""
    low = F.col("low")
    high = F.col("high")
    min_node = F.col("smallest")
    aggs = [F.min(low).alias("smallest"), F.count("*").alias("links")]
    while True:
        edges = checkpoint(edges)
        nodes = checkpoint(
            edges.select(low, F.explode(F.array(low, high)).alias("node"))
            .groupBy("node")
            .agg(*aggs)
        )
        # At convergence the graph is a forest of stars, where every non-root node has degree 1.
        is_unconverged = (min_node < F.col("node")) & (F.col("links") > 1)
        num_nodes, num_unconverged = nodes.agg(
            F.count("*"), F.count_if(is_unconverged)
        ).first()
        if not num_unconverged:
            return nodes.select("node", min_node.alias("root"))

        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star = join_skewed_lookup(
            edges, nodes.withColumnRenamed("node", "low"), ["low"], "links", num_nodes
        )
        large_star = checkpoint(
            large_star.select(min_node.alias("low"), "high").distinct()
        )

        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        joined = join_skewed_lookup(
            large_star,
            large_star.groupBy("high").agg(*aggs),
            ["high"],
            "links",
            num_nodes,
        )
        edges = joined.select(
            min_node.alias("low"),
            F.when(low == min_node, high).otherwise(low).alias("high"),
        )
        edges = edges.distinct()
