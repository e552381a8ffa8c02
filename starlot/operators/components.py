"""Find connected components of members that share links, directly or transitively.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Each iteration relabels every node with a nearby node chosen by hash and drops the resulting self-loops. The graph
shrinks by a constant factor per iteration, so even a long path converges in O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.operators.joins import lookup, lookup_each
from starlot.storage.scratch import materialize


def find_linked_components(
    pairs: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Return one row per non-null member, with a representative member as its ``component``.

    Null links create no edges. ``pairs`` is read several times, so it should be materialized.
    """
    # Connect each member to its link's minimum member, which takes one edge per member instead of one per pair.
    linked = pairs.filter(F.isnotnull(link_col)).select(
        F.col(member_col).alias("node"), link_col
    )
    min_nodes = linked.groupBy(link_col).agg(F.min("node").alias("other"))
    edges = _distinct_edges(lookup(linked, min_nodes, [link_col]))

    label_maps = []
    while not edges.isEmpty():
        label_maps.append(
            materialize(_label_by_neighbours(edges, seed=len(label_maps)))
        )
        edges = _distinct_edges(_relabel_nodes(edges, label_maps[-1], "node", "other"))

    # Compose the label maps in reverse order, smallest first, so each member is joined only once.
    members = (
        pairs.select(member_col).distinct().withColumn("component", F.col(member_col))
    )
    if label_maps:
        final_labels = label_maps.pop()
        for label_map in reversed(label_maps):
            final_labels = materialize(_relabel_nodes(label_map, final_labels, "name"))
        members = materialize(_relabel_nodes(members, final_labels, "component"))
    return members


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("node") != F.col("other"))
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize(non_loop_edges.select(*endpoints).distinct())


def _label_by_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever hashes lower.

    Looking two hops ahead gives all nodes of a star the same label, regardless of the central node's hash.
    """

    def sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )

    symmetric_edges = edges.unionByName(
        edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
    )
    first_hop = symmetric_edges.groupBy("node").agg(
        F.min(sort_key("other"))["node"].alias("neighbour")
    )
    second_hop = first_hop.select(
        F.col("node").alias("neighbour"), F.col("neighbour").alias("beyond")
    )
    label = F.least(sort_key("neighbour"), sort_key("beyond"))["node"]
    return lookup(first_hop, second_hop, ["neighbour"]).select(
        "node", label.alias("name")
    )


def _relabel_nodes(df: DataFrame, label_map: DataFrame, *columns: str) -> DataFrame:
    lookup_tables = {
        column: label_map.selectExpr(f"node AS {column}", f"name AS new_{column}")
        for column in columns
    }
    new_labels = {column: F.coalesce(f"new_{column}", column) for column in columns}
    return lookup_each(df, lookup_tables).withColumns(new_labels).select(df.columns)
