"""Resolve link chains and find connected components in a logarithmic number of joins.

Each iteration is staged, which truncates the lineage and lets a job survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from sheetfold.operators.joins import join_lookup
from sheetfold.scratch import stage


def resolve_terminal_nodes(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` link until reaching a node with no outgoing link.

    Returns ``node``, its terminal ``target`` and the number of ``hops``. Nodes that are in a cycle
    or lead into one have no terminal node and are dropped.

    Uses pointer jumping, so each iteration doubles the distance covered. A path contains subpaths
    of every shorter length, so once an iteration resolves no new node, no later iteration will.
    """
    paths = links.withColumns({"hops": lit(1).cast("long"), "ended": lit(False)})
    n_resolved = 0
    while True:
        next_hops = paths.select("node", struct("target", "hops", "ended")).toDF(
            "target", "next"
        )
        paths = stage(
            join_lookup(paths, next_hops, ["target"], "left").select(
                "node",
                coalesce("next.target", "target").alias("target"),
                (col("hops") + zeroifnull("next.hops")).alias("hops"),
                coalesce("next.ended", lit(True)).alias("ended"),
            )
        )
        prev_n_resolved = n_resolved
        n_nodes, n_resolved = paths.agg(count("*"), count_if("ended")).first()
        if n_resolved in (prev_n_resolved, n_nodes):
            return paths.filter("ended").drop("ended")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``root``.

    Edges must satisfy ``high > low``. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the
    number of edges. Neighbours are aggregated with a minimum and never collected into a list, so
    high-degree nodes are not a bottleneck.
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    leaves = edges.select(col("high").alias("node"), col("low").alias("root"))
    return leaves.union(edges.select("low", "low").distinct())


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_lower")
    )
    return degrees.filter(col("has_lower") & (col("degree") > 1)).isEmpty()
