"""Connected components using alternating large-star and small-star steps.

The number of steps is logarithmic in the length of the longest path, and the number of edges never
grows (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Neighbours are only
aggregated to their minimum, so a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from shelfspark.scratch import (
    prepare_lookup,
    broadcast_if_small,
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    estimate_size_bytes,
)


def find_connected_components(
    memberships: DataFrame, member: str, link: str
) -> DataFrame:
    """Label each distinct ``member`` with a ``group_id``: the minimum member of its component.

    Members are connected if they share a non-null ``link``, directly or transitively.
    ``memberships`` is read several times, so pass stored or materialized rows.
    """
    linked = memberships.where(col(link).isNotNull())
    link_bounds = linked.groupBy(link).agg(
        F.min(member).alias("low"), F.max(member).alias("last")
    )
    shared_links = prepare_lookup(
        link_bounds.where(col("low") != col("last")).drop("last")
    )
    edges = linked.join(shared_links, link).select(col(member).alias("high"), "low")
    roots = component_roots(edges).select(col("node").alias(member), "least")
    self_loops = memberships.select(member, col(member).alias("least"))
    return materialize(
        roots.union(self_loops).groupBy(member).agg(F.min("least").alias("group_id"))
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to the minimum node of its component (``least``).

    Every edge goes from a ``high`` to a ``low`` node. Edges are rewired until each component is a
    star. The result is materialized and broadcast if small, ready for the lookup side of a join.
    """
    while True:
        edges = materialize_as_table(edges.where(col("high") != col("low")).distinct())
        nodes = _neighbourhoods(edges)
        nodes, metrics = materialize_with_metrics(
            nodes, size=estimate_size_bytes(nodes), unsettled=count_if(~col("settled"))
        )
        nodes = broadcast_if_small(nodes.drop("settled"), metrics["size"])
        if not metrics["unsettled"]:
            return nodes
        edges = _small_star(_large_star(edges, nodes))


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Find the minimum of each node and its neighbours, and flag star centres and leaves."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    is_centre_or_leaf = (F.min("low") == col("node")) | (count("*") == 1)
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), is_centre_or_leaf.alias("settled")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(nodes, col("low") == col("node"))
    return joined.select("high", col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = prepare_lookup(
        edges.groupBy("high").agg(F.min("low").alias("least"))
    )
    source = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges.join(min_neighbours, "high").select(
        source.alias("high"), col("least").alias("low")
    )
