"""Algorithms on a bipartite graph of distinct ``(member, hub)`` rows, where a hub connects all its members.

Hubs are never expanded into member pairs, so cost stays linear in a hub's rows even if a third of all
members share it. Every step is a partial aggregation or a skew-safe lookup join, and each iteration
is materialized to shared storage, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tillwatch.operators.keyed import lookup_join
from tillwatch.sources.scratch import materialize, union_materialized


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Return ``(member, root)`` for each non-root member, where ``root`` is the smallest member of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a chain of length n converges in
    O(log n) iterations.
    """
    hub_roots_df = memberships_df.groupBy("hub").agg(
        F.min("member").alias("root"), count("*").alias("members")
    )
    stars_df = lookup_join(
        memberships_df, hub_roots_df.filter("members > 1"), "hub", "inner"
    )
    edges_df = materialize(
        stars_df.filter("member != root").select("member", "root").distinct()
    )
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)))
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    next_roots_df = (
        edges_df.groupBy("member")
        .agg(F.min("root").alias("onward"))
        .withColumnRenamed("member", "root")
    )
    return lookup_join(edges_df, next_roots_df, "root").select(
        "member",
        coalesce("onward", "root").alias("root"),
        col("onward").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each member's edge to its smallest root, and connect its other roots to that root."""
    min_roots_df = edges_df.groupBy("member").agg(F.min("root").alias("best"))
    needs_rewiring = col("root") != col("best")
    rewired_df = lookup_join(edges_df, min_roots_df, "member").select(
        when(needs_rewiring, col("root")).otherwise(col("member")).alias("member"),
        col("best").alias("root"),
        (col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired_df.groupBy("member", "root").agg(bool_or("moved").alias("moved"))


def find_nearest_sources(memberships_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return ``(member, hops, source)`` for the members in ``sources_df`` and all members reachable from them.

    Runs a multi-source breadth-first search until the frontier is empty. Ties in distance go to the
    smallest source. Edges of visited members are pruned each time the hop count doubles, so late
    iterations scan little data and rewriting the edges never costs more than reading them.
    """
    shared_hubs_df = (
        memberships_df.groupBy("hub").count().filter("count > 1").select("hub")
    )
    edges_df = materialize(
        lookup_join(memberships_df, shared_hubs_df, "hub", "left_semi")
    )
    levels = [
        materialize(
            sources_df.select(
                "member", lit(0).alias("hops"), col("member").alias("source")
            )
        )
    ]
    while not levels[-1].isEmpty():
        frontier_hubs_df = (
            edges_df.join(levels[-1], "member")
            .groupBy("hub")
            .agg(F.min("source").alias("source"))
        )
        neighbours_df = (
            lookup_join(edges_df, frontier_hubs_df, "hub", "inner")
            .groupBy("member")
            .agg(lit(len(levels)).alias("hops"), F.min("source").alias("source"))
        )
        # A neighbour of the frontier is either unvisited or in one of the last two levels.
        levels.append(
            materialize(
                neighbours_df.join(
                    union_materialized(levels[-2:]), "member", "left_anti"
                )
            )
        )
        if len(levels) > 2 and (len(levels) - 1).bit_count() == 1:
            edges_df = materialize(
                edges_df.join(union_materialized(levels[:-1]), "member", "left_anti")
            )
    return union_materialized(levels)
