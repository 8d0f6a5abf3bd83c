"""Near-duplicate embeddings by NN-descent.

Each vector keeps a short list of its nearest neighbours. The lists start from vectors that
lie next to each other in a few random orders, in which near vectors tend to be close.
In each round the neighbours of a vector, in both directions, are compared with each other,
for a neighbour of a neighbour is likely to be a neighbour; better ones enter the lists.

A list full of links may be missing some: its vector sits in a dense group. Such lists are
enlarged to their whole connected group, which is compared block by block, so that links
are counted in full without a row for each pair. At last bounded sets of vectors, inside and
outside large groups, are compared with all others; where too few of their links were found, the
search goes on with new orders, and in the end all vectors are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.session import durable

#: Neighbours in a list, and as many vectors at most that have it in theirs take part in a round.
LIST = 8
ORDERS = 4
REACH = 12
ROUNDS = 5
#: Rounds end when less than this share of the lists' entries is new.
SETTLED = 0.02
BLOCK = 1_000
#: Vectors of the audit (documented bound) in groups larger than a list and outside them, and the
#: share of a vector's links that must be found on average.
AUDIT_LARGE, AUDIT = 200, 2_000
RECALL = 0.98
#: Searches before all vectors are compared.
SEARCHES = 3

_EDGES = "node long, near long, cosine double"


def unit_rows(vectors) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    x = np.stack([np.asarray(v, float) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _order(seed: int):
    """Adds a sort key of random hyperplane sides, one character each."""

    def order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for frame in frames:
            codes = []
            for v in frame["vector"]:
                x = np.asarray(v, float)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([seed, len(x)]).normal(size=(len(x), 40))
                codes.append("".join("01"[int(side)] for side in x @ planes[len(x)] > 0))
            yield frame.assign(code=codes)

    return order


def _adjacent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best neighbours of each row among the rows around it, in sorted batches."""
    tail = None
    for frame in frames:
        if tail is not None:
            frame = pd.concat([tail, frame], ignore_index=True)
        tail = frame.iloc[-REACH:]
        for _, own in frame.groupby(["label", "size"], sort=False):
            x, node = unit_rows(own["vector"]), own["node"].to_numpy()
            near = []
            for step in range(1, min(REACH, len(own) - 1) + 1):
                cosine = np.einsum("ij,ij->i", x[:-step], x[step:])
                near += [(node[:-step], node[step:], cosine), (node[step:], node[:-step], cosine)]
            if near:
                edges = pd.DataFrame({c: np.concatenate([n[i] for n in near]) for i, c in enumerate(("node", "near", "cosine"))})
                yield edges.sort_values("cosine", ascending=False).groupby("node").head(LIST)


def _compare_neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the members of each list with each other; each keeps its best few."""
    for frame in frames:
        out = []
        for node, flat in zip(frame["members"], frame["vectors"]):
            node = np.asarray(node)
            if len(node) < 2:
                continue
            x = unit_rows(np.asarray(flat).reshape(len(node), -1))
            cosine = x @ x.T
            np.fill_diagonal(cosine, -2)
            best = np.argsort(-cosine, axis=1)[:, : min(LIST // 2, len(node) - 1)]
            rows = np.repeat(np.arange(len(node)), best.shape[1])
            out.append((node[rows], node[best.ravel()], cosine[rows, best.ravel()]))
        yield pd.DataFrame({c: np.concatenate([o[i] for o in out]) if out else [] for i, c in enumerate(("node", "near", "cosine"))})


def _best(edges: DataFrame) -> DataFrame:
    """The lists: for each node its nearest neighbours."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("cosine"), "near"))
    edges = edges.groupBy("node", "near").agg(F.max("cosine").alias("cosine"))
    return edges.withColumn("_rank", rank).where(F.col("_rank") <= LIST).drop("_rank")


def _descend(vectors: DataFrame, lists: DataFrame) -> DataFrame:
    """One round: the lists after comparing neighbours of neighbours."""
    turned = lists.select(F.col("near").alias("pivot"), F.col("node").alias("member"))
    some = F.row_number().over(Window.partitionBy("pivot").orderBy(F.xxhash64("member", "pivot")))
    turned = turned.withColumn("_rank", some).where(F.col("_rank") <= LIST).drop("_rank")
    members = lists.select(F.col("node").alias("pivot"), F.col("near").alias("member")).union(turned).distinct()
    packed = (
        members.join(vectors.select(F.col("node").alias("member"), "vector"), "member")
        .groupBy("pivot").agg(F.collect_list(F.struct("member", "vector")).alias("all"))
        .select(F.col("all.member").alias("members"), F.flatten("all.vector").alias("vectors"))
    )
    return durable(_best(lists.union(packed.mapInPandas(_compare_neighbours, _EDGES))), "lists")


def search(vectors: DataFrame, least: float, seed: int, lists: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Lists after a whole search, and the links seen; earlier ``lists`` are carried on."""
    starts = []
    for order in range(ORDERS):
        coded = vectors.mapInPandas(_order(seed * ORDERS + order), "node long, label int, vector array<float>, size int, n long, code string")
        place = ["label", "size", "code", "node"]
        parts = max(1, vectors.count() // 5_000)
        starts.append(coded.repartitionByRange(parts, *place).sortWithinPartitions(*place).mapInPandas(_adjacent, _EDGES))
    edges = starts[0]
    for more in starts[1:]:
        edges = edges.union(more)
    edges = durable(edges, "adjacent")
    lists = durable(_best(edges if lists is None else edges.union(lists)), "lists")
    for _ in range(ROUNDS):
        better = _descend(vectors, lists)
        new = better.join(lists, ["node", "near"], "left_anti").count()
        lists = better
        if new <= SETTLED * lists.count():
            break
    return lists, edges.union(lists).where(F.col("cosine") >= least).select(F.col("node").alias("a"), F.col("near").alias("b"))


def _count_links(least: float):
    """Links of the vectors of one block to those of another in the same group."""

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in frame.groupby("size"):
            left, right = own[own["left"]], own[own["right"]]
            if len(left) and len(right):
                close = unit_rows(left["vector"]) @ unit_rows(right["vector"]).T >= least
                close &= left["component"].to_numpy()[:, None] == right["component"].to_numpy()
                close &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
                out.append(pd.DataFrame({"node": left["node"], "links": close @ right["n"].to_numpy()}))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "links": []})

    return count


def _join_components(least: float):
    """Links between the vectors of two blocks, one for each vector and other group found so far."""

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int]] = []
        for _, own in frame.groupby("component"):
            left, right = own[own["left"]], own[own["right"]]
            if len(left) and len(right):
                nodes, found = right["node"].to_numpy(), right["found"].to_numpy()
                close = unit_rows(left["vector"]) @ unit_rows(right["vector"]).T >= least
                close &= left["found"].to_numpy()[:, None] != found
                for i in np.flatnonzero(close.any(axis=1)):
                    _, first = np.unique(found[close[i]], return_index=True)
                    out += [(left["node"].iloc[i], other) for other in nodes[close[i]][first]]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return join


def missing_links(vectors: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Links that join all ``groups`` between which there is one, from a comparison of all vectors."""
    found = vectors.join(groups.withColumnRenamed("component", "found"), "node", "left")
    found = found.withColumn("found", F.coalesce("found", "node"))
    kinds = vectors.select("node", F.xxhash64("label", "size").alias("component"))
    return _block_pairs(found, kinds).groupBy("batch", "i", "j").applyInPandas(_join_components(least), "a long, b long")


def count_links(vectors: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """For each grouped vector the number of rows it is linked with in its group."""
    counted = _block_pairs(vectors, groups).groupBy("batch", "i", "j").applyInPandas(_count_links(least), "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def _block_pairs(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """Deal the vectors of each group into blocks, with a row for each pair of blocks they are part of.

    Small groups share a task by hash; a large one is dealt into blocks, and every pair of
    blocks is compared in a task of its own. No task holds more than a few blocks.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("m"))
    shared = int(groups.count() // BLOCK + 1)
    rows = groups.join(sizes, "component").join(vectors, "node")
    blocks = F.floor(F.col("m") / BLOCK).cast("int") + 1
    rows = rows.withColumns({
        "batch": F.when(blocks > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(shared))),
        "block": F.pmod(F.xxhash64("node"), blocks).cast("int"), "blocks": blocks,
    })
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    as_left = F.struct(F.col("block").alias("i"), F.col("other").alias("j"), F.lit(True).alias("left"), (F.col("block") == F.col("other")).alias("right"))
    as_right = F.struct(F.col("other").alias("i"), F.col("block").alias("j"), F.lit(False).alias("left"), F.lit(True).alias("right"))
    sides = F.when(F.col("block") == F.col("other"), F.array(as_left)).otherwise(F.array(as_left, as_right))
    return rows.select("batch", "component", *[c for c in vectors.columns if c != "label"], F.inline(sides))


def recall(vectors: DataFrame, groups: DataFrame, least: float) -> float:
    """The share of a vector's links that lie within the groups found, on average.

    Each vector counts once, however many links it has. Vectors of large groups and all others
    are averaged apart, and the lower share is returned.
    """
    large = groups.groupBy("component").count().where(F.col("count") > LIST)
    large = groups.join(large, "component").select("node", F.lit(True).alias("large"))
    rows = durable(vectors.select("node").join(large, "node", "left").select("node", F.coalesce("large", F.lit(False)).alias("large")), "audit")
    totals = {r["large"]: r["count"] for r in rows.groupBy("large").count().collect()}
    place = F.xxhash64(F.lit("audit"), "node")
    chosen = F.when(F.col("large"), F.pmod(place, F.lit(totals.get(True, 1))) < AUDIT_LARGE)
    chosen = rows.where(chosen.otherwise(F.pmod(place, F.lit(totals.get(False, 1))) < AUDIT))
    asked = vectors.join(chosen, "node").select("node", "label", "size", "vector").collect()
    by_kind: dict[tuple, list] = {}
    for r in asked:
        by_kind.setdefault((r["label"], r["size"]), []).append(r)
    tables = {k: (np.array([r["node"] for r in rows]), unit_rows([r["vector"] for r in rows])) for k, rows in by_kind.items()}

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for kind, own in frame.groupby(["label", "size"]):
                if kind in tables:
                    nodes, x = tables[kind]
                    i, j = np.nonzero(unit_rows(own["vector"]) @ x.T >= least)
                    yield pd.DataFrame({"a": own["node"].to_numpy()[i], "b": nodes[j]})

    true = vectors.mapInPandas(compare, "a long, b long").where("a != b")
    of = [groups.select(F.col("node").alias(end), F.col("component").alias(f"c{end}")) for end in "ab"]
    found = true.join(of[0], "a", "left").join(of[1], "b", "left")
    shares = found.groupBy("b").agg(F.avg(F.coalesce(F.col("ca") == F.col("cb"), F.lit(False)).cast("double")).alias("share"))
    shares = shares.join(rows.withColumnRenamed("node", "b"), "b").groupBy("large").agg(F.avg("share").alias("share"))
    share = shares.agg(F.min("share")).first()[0]
    return 1.0 if share is None else share


def link_embeddings(rows: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (whether that
    is its own id). Cosines are taken in double precision.

    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, and so do rows without a label or an id; vectors of different length never
    link. Equal vectors are linked with each other. Other columns are ignored.
    """
    own = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"), F.col(vector_col).cast("array<float>").alias("vector"))
    sound = F.expr("""id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0
        AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)""")
    classes = own.where(sound).groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("n"))
    classes = durable(classes.select("node", "label", "vector", F.size("vector").alias("size"), "n"), "vectors")
    lists, links, groups = None, None, None
    for seed in range(SEARCHES):
        lists, seen = search(classes, least, seed, lists)
        links = seen if links is None else links.union(seen)
        groups = connected_components(links)
        if recall(classes, groups, least) >= RECALL:
            break
    else:
        groups = connected_components(links.union(durable(missing_links(classes, groups, least), "links")))
    counted = count_links(classes, groups, least)
    found = classes.join(groups, "node", "left").join(counted, "node", "left").select(
        "label", "vector", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links")
    )
    component = F.coalesce("component", "id")
    return own.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce(F.when(F.col("id").isNotNull(), F.col("links")), F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
