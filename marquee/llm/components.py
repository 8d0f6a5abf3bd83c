"""Connected components of a link table by randomised contraction.

Every round maps each node to the smallest node among itself and its neighbours, under an
order drawn anew for the round, and contracts the links to those nodes. A constant share
of the nodes goes in each round whatever the shape of the graph, so the number of rounds
is logarithmic and the link table shrinks geometrically. A round is one grouped minimum,
which combines map-side, and two joins; no group is ever gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import discard, durable


def _order(node: Column, turn: int) -> Column:
    """The rank of a node in one round: the node itself at first, then random."""
    return F.struct((F.xxhash64(node, F.lit(turn)) if turn else node).alias("rank"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has the long columns ``a`` and ``b``; nulls, self links and repeated links
    are allowed and add nothing. Returns one row per node that has a link to another:
    ``node`` and ``component``, the smallest node reachable from it. An empty link table
    gives an empty result.
    """
    edge = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    known = F.col("a").isNotNull() & F.col("b").isNotNull()
    edges = durable(links.where(known & (F.col("a") != F.col("b"))).select(*edge).distinct(), "links")
    steps: list[DataFrame] = []
    while not steps or not edges.isEmpty():
        turn = len(steps)
        ends = edges.select(F.col("a").alias("v"), F.col("b").alias("w"))
        ends = ends.union(ends.select("w", "v"))
        nearest = ends.groupBy("v").agg(F.min(_order(F.col("w"), turn)).alias("near"))
        step = durable(nearest.select("v", F.least(_order(F.col("v"), turn), "near")["node"].alias("r")), "contraction")
        steps.append(step)
        before, edges = edges, durable(
            edges.join(step.select(F.col("v").alias("a"), F.col("r").alias("ra")), "a")
            .join(step.select(F.col("v").alias("b"), F.col("r").alias("rb")), "b")
            .where("ra != rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct(),
            "links",
        )
        discard(before)
    discard(edges)

    def through(later: DataFrame, step: DataFrame) -> DataFrame:
        onward = later.select(F.col("v").alias("r"), F.col("r").alias("last"))
        return step.join(onward, "r", "left").select("v", F.coalesce("last", "r").alias("r"))

    ends = reduce(through, reversed(steps))
    if len(steps) == 1:
        return ends.select(F.col("v").alias("node"), F.col("r").alias("component"))
    ends = durable(ends, "components")
    discard(*steps)
    smallest = ends.groupBy("r").agg(F.min("v").alias("component"))
    return ends.join(smallest, "r").select(F.col("v").alias("node"), "component")
