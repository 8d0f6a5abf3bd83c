"""Links between similar items that share a bucket, without comparing all pairs of a bucket.

A bucket may hold a third of all rows when many items are near copies of each other. Two
passes find its links:

1. every item is compared with the one pivot that it shares most buckets with, which joins a
   group of near copies into few components with as many comparisons as items;
2. members outside the largest component of their bucket are compared with all members of
   other components. Every remaining pair of different components is among these, so the
   components come out as if all pairs had been compared.

Many items that are all just short of similar share buckets without being linked. Where such a
crowd fills a bucket, the second pass can hand it to a comparison in blocks, which makes rows
for links only, not for candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.session import discard, durable

#: Buckets with more members than this outside their largest component are compared in blocks.
CROWD = 20
#: Members of the largest component that others are compared with in a round.
PIVOTS = 4


def components_in_buckets(
    keys: DataFrame,
    payload: DataFrame,
    close: Callable[[str, str], Column],
    verify: Callable[[DataFrame], DataFrame],
    link_crowds: Callable[[DataFrame], DataFrame] | None = None,
    rounds: int = 0,
) -> DataFrame:
    """Components of the items that are linked through shared buckets.

    ``keys`` has the long columns ``key`` and ``node``, a row for each bucket of an item;
    ``payload`` has one row for each node with what ``close(left, right)`` compares, a cheap
    necessary condition over two struct columns of those names. ``verify(pairs)`` returns
    those of the distinct ``pairs`` (``a``, ``b``) that are links. ``link_crowds(members)`` takes
    the members of crowded buckets (``node``, ``component``, ``crowd``) and returns links that join
    every two components of a crowd between which there is one; without it, crowded buckets are
    treated like the others. In each of ``rounds``, members outside the largest component of a bucket
    are first compared with a few members of it, which keeps groups in which only some pairs are links
    from being compared pair by pair. Returns ``node`` and ``component`` for the linked nodes.
    """
    shared = keys.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("other")).where("pivot != other")
    fields = [c for c in payload.columns if c != "node"]
    packed = payload.select("node", F.struct(*fields).alias("data"))
    shared = durable(shared.select("key", "pivot"), "shared-keys")
    members = durable(keys.join(shared, "key"), "buckets")

    spokes = members.where("node != pivot").groupBy("node", "pivot").agg(F.count("*").alias("n"))
    spokes = spokes.groupBy("node").agg(F.max(F.struct("n", "pivot"))["pivot"].alias("a")).withColumnRenamed("node", "b")
    spokes = (
        spokes.join(packed.select(F.col("node").alias("a"), F.col("data").alias("left")), "a")
        .join(packed.select(F.col("node").alias("b"), F.col("data").alias("right")), "b")
        .where(close("left", "right"))
        .select("a", "b")
    )
    spokes = durable(spokes, "pairs")
    links = durable(verify(spokes), "links")
    discard(spokes)
    found = connected_components(links)

    for turn in range(rounds):
        labelled, mixed = _open_buckets(members, found)
        near = durable(_pivot_pairs(labelled, mixed, packed, close, turn), "pairs")
        discard(labelled, mixed)
        if near.isEmpty():
            break
        links = durable(links.select("a", "b").union(verify(near).select("a", "b")), "links")
        found = connected_components(links)

    labelled, mixed = _open_buckets(members, found)
    more = []
    if link_crowds:
        crowded = labelled.join(mixed.where(F.col("outside") > CROWD).select("key"), "key")
        more.append(durable(link_crowds(_crowds(durable(crowded, "crowded-buckets"))), "links"))
        mixed = mixed.where(F.col("outside") <= CROWD)
    open_members = durable(labelled.join(mixed.select("key", "main"), "key").join(packed, "node"), "buckets")
    left = open_members.where("component != main").select(
        "key", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("data").alias("left")
    )
    right = open_members.select(
        "key", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("data").alias("right"),
        (F.col("component") == F.col("main")).alias("in_main"),
    )
    once = F.col("in_main") | (F.col("ca") < F.col("cb"))
    across = (
        left.join(right, "key")
        .where((F.col("ca") != F.col("cb")) & once & close("left", "right"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    across = durable(across, "pairs")
    discard(open_members, labelled, members, shared)
    if not across.isEmpty():
        more.append(durable(verify(across), "links"))
    more = [m for m in more if not m.isEmpty()]
    if not more:
        return found
    for m in more:
        links = links.select("a", "b").union(m.select("a", "b"))
    return connected_components(links)


def _open_buckets(members: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of buckets with their components, and the buckets that hold more than one.

    Those have ``main``, their largest component, and ``outside``, the number of other members.
    """
    labelled = members.select("key", "node").join(found, "node", "left")
    labelled = durable(labelled.withColumn("component", F.coalesce("component", "node")), "buckets")
    mixed = labelled.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = mixed.groupBy("key").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), (F.sum("n") - F.max("n")).alias("outside")
    )
    return labelled, durable(mixed.where("outside > 0"), "open-buckets")


def _pivot_pairs(
    labelled: DataFrame, mixed: DataFrame, packed: DataFrame, close: Callable[[str, str], Column], turn: int
) -> DataFrame:
    """Pairs of each member outside the main component of a crowded bucket with some members inside."""
    crowded = labelled.join(mixed.where(F.col("outside") > CROWD).select("key", "main"), "key")
    part = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(PIVOTS))
    pivots = crowded.where("component = main").groupBy("key", part.alias("part")).agg(F.min("node").alias("a"))
    pairs = crowded.where("component != main").select("key", F.col("node").alias("b")).join(pivots, "key")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return (
        pairs.join(packed.select(F.col("node").alias("a"), F.col("data").alias("left")), "a")
        .join(packed.select(F.col("node").alias("b"), F.col("data").alias("right")), "b")
        .where(close("left", "right"))
        .select("a", "b")
    )


def _crowds(members: DataFrame) -> DataFrame:
    """``node``, ``component`` and ``crowd`` of the members of crowded buckets.

    Crowds are buckets joined by common members, so that a pair which shares many buckets is
    compared once.
    """
    hubs = members.groupBy("key").agg(F.min("node").alias("a"))
    joined = connected_components(members.join(hubs, "key").select("a", F.col("node").alias("b")))
    return members.select("node", "component").distinct().join(joined.withColumnRenamed("component", "crowd"), "node")
