"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. Neither step collects adjacency lists:
the minimum neighbour is aggregated map-side and joined back in a way that lets adaptive query execution split the
skewed partitions of high-degree nodes. The edge count never grows, and each step is materialized to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.tasks import materialize_and_clean_shuffle
from carryover.operators.groups import aggregate_per_key


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``neighbour``), map each ``node`` to its ``component``, the smallest reachable node.

    The smallest node of each component is omitted from the result.
    """
    oriented_edges = edges.where("node <> neighbour").selectExpr(
        "greatest(node, neighbour) AS high", "least(node, neighbour) AS low"
    )
    graph = materialize_and_clean_shuffle(oriented_edges.distinct())
    num_changed = graph.count
    while num_changed:
        large_star_edges = materialize_and_clean_shuffle(_large_star(graph.rows)).rows
        graph = materialize_and_clean_shuffle(
            _small_star(large_star_edges), moved=F.count_if("moved")
        )
        num_changed = graph.metrics["moved"]
    return graph.rows.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_per_key(edges, ["high"], F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "high")
    rewired = joined.selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
