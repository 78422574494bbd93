"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.runtime import materialize


def _stars(pairs: DataFrame, larger: bool) -> DataFrame:
    """One star operation on edges (a > b).

    The large star links the larger neighbours of every node to its smallest
    neighbour or itself; the small star does so with the smaller ones. Minima
    are partial aggregates, so a node with very many neighbours is no hot spot.
    """
    if larger:
        around = pairs.select(F.col("a").alias("node"), F.col("b").alias("near")).union(pairs.select("b", "a"))
    else:
        around = pairs.select(F.col("a").alias("node"), F.col("b").alias("near"))
    least = around.groupBy("node").agg(F.least(F.min("near"), F.min("node")).alias("least"))
    linked = around.join(least, "node")
    if larger:
        out = linked.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        out = linked.select(F.col("near").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), both of one orderable type.

    The component is the smallest node reachable. Alternating large and small
    stars (Kiveris et al. 2014) need about log(n) turns. Every turn is written
    to the checkpoint folder, so lost executors cost one turn at most. Nulls
    and loops are ignored; an empty table gives an empty result. Known groups can
    be passed as links (node, component) beside new ones, which takes few turns.
    """
    edges = materialize(
        links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    content = lambda: edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, after = None, content()
    while before != after:
        edges = materialize(_stars(_stars(edges, True), False))
        before, after = after, content()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
