"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in path length, and the edge count never grows. Neighbours
are only ever aggregated to their minimum, so high-degree nodes do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.scratch import materialize, coalesce_to_cores


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node in its ``component``.

    The smallest nodes themselves are omitted; ``with_component`` fills them in.
    """
    endpoints = F.greatest(*edge_list.columns).alias("high"), F.least(
        *edge_list.columns
    ).alias("low")
    edges = materialize(
        coalesce_to_cores(edge_list.select(*endpoints).filter("high <> low").distinct())
    )
    while not _is_star_forest(edges):
        edges = materialize(
            coalesce_to_cores(_small_star(coalesce_to_cores(_large_star(edges))))
        )
    return edges.toDF("node", "component")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``output_col``. An isolated node is its own component."""
    joined = lookup_join(df, components.toDF(node_col, output_col), [node_col], "left")
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    min_neighbour = F.min(edges["low"]).alias("lowest")
    return coalesce_to_cores(
        edges.groupBy(F.col("high").alias(key_col)).agg(min_neighbour)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("hangs") & (F.count("*") > 1)).alias("open")
    )
    return coalesce_to_cores(nodes.filter("open")).isEmpty()
