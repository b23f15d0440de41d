"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges point from a ``node`` to a smaller ``root``. Both steps preserve the components and never
increase the edge count, and neither requires all neighbours of a node in one partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.frames import materialize, with_group_aggregates


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest id in its component as ``root``.

    ``links`` is a two-column edge list. Roots have no row of their own in the result.
    """
    id_columns = links.columns
    oriented = links.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    edges = materialize(
        oriented.filter(F.col("node") != F.col("root")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.select("node", "root").union(edges.select("root", "node"))
    return (
        _with_least_neighbour(symmetric_edges)
        .filter(F.col("neighbour") > F.col("centre"))
        .select(
            F.col("neighbour").alias("node"), F.least("centre", "least").alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_neighbour = F.col("neighbour") == F.col("least")
    source_node = F.when(is_min_neighbour, F.col("centre")).otherwise(
        F.col("neighbour")
    )
    stars = _with_least_neighbour(edges.select("node", "root"))
    return stars.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbour = F.min("neighbour").alias("least")
    return with_group_aggregates(
        edges.toDF("centre", "neighbour"), ["centre"], [min_neighbour], "neighbour"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has an outgoing edge."""
    roles = edges.select("node", F.lit(True).alias("hangs")).union(
        edges.select("root", F.lit(False))
    )
    n_roles = F.count_if("hangs") + F.bool_or(~F.col("hangs")).cast("int")
    return (
        roles.groupBy("node").agg(n_roles.alias("n")).filter(F.col("n") > 1).isEmpty()
    )
