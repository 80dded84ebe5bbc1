"""Connected components of a graph held as a table of links (distributed union-find)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteprint.session import checkpoint_root

#: Links that one task closes faster than a cluster: a few MB.
ONE_TASK = 1 << 18


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Links are re-hung on ever smaller nodes until each component is a star
    around its smallest one (alternating large-star and small-star steps), which
    takes about log(n) passes.  A pass only aggregates minima and joins them
    back, so a node with very many links is never gathered in one place.  The
    joins are sort-merge joins: no pass sends links through the driver.
    Once few links are left, a pass is one task without a shuffle.
    Self-links, repeated links and links with a null end add nothing; without
    links the result is empty.
    """
    checkpoint_root(links.sparkSession)
    down = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while (state := _state(down)) != seen:
        seen = state
        if state[0] <= ONE_TASK:
            down = down.coalesce(1)
        down = _small_star(_large_star(down)).checkpoint()
    members = down.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.unionByName(down.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _state(down: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(down: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest of the node and its neighbours."""
    # A node's smallest neighbour is below it; without one the node itself is the smallest.
    below = down.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("root"))
    return down.join(below.hint("merge"), "lo", "left").select("hi", F.coalesce("root", "lo").alias("lo")).distinct()


def _small_star(down: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    roots = down.groupBy("hi").agg(F.min("lo").alias("root"))
    rehung = down.join(roots.hint("merge"), "hi").where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return rehung.unionByName(roots.select("hi", F.col("root").alias("lo"))).distinct()
