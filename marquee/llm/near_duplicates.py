"""Near-duplicate documents by minimum hashes and a multi-index Hamming join.

A document is its set of distinct word shingles. Its signature holds ``CHUNKS * CHUNK``
minimum hashes of ``BITS`` bits. Two documents of similarity s agree at each position with
a probability of about s, so the signature distance (the number of differing positions)
is an estimate of 1 - s.

The signature is split into chunks. By the pigeonhole principle two signatures that differ
at no more than ``2 * CHUNKS - 1`` positions have a chunk with one difference at most. Each
chunk is indexed once for each position that may differ, without that position, so every
such pair shares a key. At a similarity of 0.8 a pair shares none in 2 of 100,000 cases.

Pairs that share a key are confirmed on their full sets of 64-bit shingle hashes. Crowds of
documents that share keys are compared in blocks of bounded size, each pair of blocks in a
task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.buckets import components_in_buckets
from marquee.llm.exact import map_in_pandas
from marquee.llm.hashing import SPACE_SEPARATED, WordHasher, chunks, mix
from marquee.llm.membership import Membership
from marquee.session import durable

CHUNKS = 10
CHUNK = 6
BITS = 16
#: Signatures are also packed as four bits a position; at a similarity of 0.8 they differ at
#: 11 positions on average, and at more than this in 1 of 100,000 pairs.
PACKED_DISTANCE = 26
#: Shingles in a block of a crowd.
BLOCK = 100_000
_NIBBLES = 0x0111111111111111

_SIGNED = "doc long, n_shingles long, set_a long, set_b long, packed array<long>, keys array<long>"


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    A text of fewer words than ``size`` has its whole word sequence as its only shingle; one
    without words has none.
    """
    hasher = WordHasher(SPACE_SEPARATED)
    for part in chunks(texts):
        words = hasher(texts[part])
        windows = words.windows(size)
        for begin, end in zip(words.first[:-1], words.first[1:]):
            if end - begin >= size:
                yield np.unique(windows[begin : end - size + 1])
            elif end > begin:
                whole = np.uint64(end - begin)
                for h in words.hashes[begin:end]:
                    whole = mix(np.array([whole ^ h]))[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum hashes of non-empty sets, a row for each."""
    values = np.concatenate(sets)
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    seeds = mix(np.arange(1, 2 * CHUNKS * CHUNK + 1, dtype=np.uint64)).reshape(2, -1)
    out = np.empty((len(sets), CHUNKS * CHUNK), np.uint64)
    for i, (mask, factor) in enumerate(seeds.T):
        out[:, i] = np.minimum.reduceat((values ^ mask) * (factor | np.uint64(1)), first)
    return mix(out) & np.uint64((1 << BITS) - 1)


def _keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature the keys of its chunks, each with one position left out."""
    parts = signatures.reshape(len(signatures), CHUNKS, CHUNK)
    out = np.empty((len(signatures), CHUNKS, CHUNK), np.uint64)
    for skip in range(CHUNK):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(skip + 1)
        key = np.broadcast_to(mix(key), parts.shape[:2]).copy()
        for i in range(CHUNK):
            if i != skip:
                key = mix(key ^ parts[:, :, i]) + np.uint64(i)
        out[:, :, skip] = key
    return out.reshape(len(signatures), -1).view(np.int64)


def _packed(signatures: np.ndarray) -> np.ndarray:
    """Four bits of each position, fifteen positions to a long."""
    nibbles = (signatures & np.uint64(15)).reshape(len(signatures), -1, 15)
    return (nibbles << (np.arange(15, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64).view(np.int64)


def _sign(size: int):
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].where(frame["text"].notna(), None).tolist()
            for part in chunks(texts, 1 << 22):
                sets = list(shingle_sets(texts[part], size))
                counts = np.array([len(s) for s in sets])
                full = np.flatnonzero(counts)
                digests = np.zeros((2, len(sets)), np.int64)
                packed: list = [None] * len(sets)
                keys: list = [None] * len(sets)
                if len(full):
                    signatures = _signatures([sets[i] for i in full])
                    for i, row, chunk_keys in zip(full, _packed(signatures), _keys(signatures)):
                        packed[i], keys[i] = row, chunk_keys
                        digests[0, i] = sets[i].sum(dtype=np.uint64).view(np.int64)
                        digests[1, i] = np.bitwise_xor.reduce(mix(sets[i])).view(np.int64)
                yield pd.DataFrame({
                    "doc": frame["doc"].iloc[part].to_numpy(), "n_shingles": counts,
                    "set_a": digests[0], "set_b": digests[1], "packed": packed, "keys": keys,
                })

    return sign


def _hashes(size: int):
    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].where(frame["text"].notna(), None).tolist()
            for part in chunks(texts, 1 << 22):
                sets = [s.view(np.int64) for s in shingle_sets(texts[part], size)]
                yield pd.DataFrame({"node": frame["node"].iloc[part].to_numpy(), "shingles": sets})

    return hashes


def _link_blocks(percent: int):
    """Links between the documents of two blocks, one for each document and other component."""

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        left, right = frame[frame["left"]], frame[frame["right"]]
        out: list[tuple[int, int]] = []
        if len(left) and len(right):
            nodes, components = right["node"].to_numpy(), right["component"].to_numpy()
            sizes = right["shingles"].str.len().to_numpy()
            values = np.concatenate(right["shingles"].tolist())
            order = np.argsort(values)
            values, owners = values[order], np.repeat(np.arange(len(right)), sizes)[order]
            for node, component, own in zip(left["node"], left["component"], left["shingles"]):
                begin = np.searchsorted(values, own)
                n = np.searchsorted(values, own, "right") - begin
                at = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
                common = np.bincount(owners[at], minlength=len(right))
                near = (common * 100 >= (len(own) + sizes - common) * percent) & (components != component)
                _, first = np.unique(components[near], return_index=True)
                out += [(node, other) for other in nodes[near][first]]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return link


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deal the members of crowds into blocks, with a row for each pair of blocks they are part of.

    ``members`` has ``node``, ``component``, ``crowd`` and ``n_shingles``. The largest component of a
    crowd has blocks of its own, which are compared with those of the rest only.
    """
    parts = members.groupBy("crowd", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("crowd").agg(F.max(F.struct("n", "component"))["component"].alias("main"))
    rows = members.join(main, "crowd").withColumn("in_main", F.col("component") == F.col("main"))

    def blocks(side: Column) -> Column:
        return (F.sum(F.when(side, F.col("n_shingles")).otherwise(0)) / BLOCK).cast("int") + 1

    sizes = rows.groupBy("crowd").agg(blocks(F.col("in_main")).alias("mains"), blocks(~F.col("in_main")).alias("rests"))
    own = F.when(F.col("in_main"), F.col("mains")).otherwise(F.col("rests"))
    rows = rows.join(sizes, "crowd").withColumn("block", F.pmod(F.xxhash64("node"), own).cast("int"))
    # Blocks of the largest component are numbered -1, -2 and so on.
    sides = F.expr("""CASE WHEN in_main
        THEN transform(sequence(0, rests - 1), i -> struct(i AS i, -1 - block AS j, false AS left, true AS right))
        ELSE concat(
            transform(sequence(0, rests - 1), o -> struct(
                least(o, block) AS i, greatest(o, block) AS j, block <= o AS left, block >= o AS right)),
            transform(sequence(1, mains), m -> struct(block AS i, -m AS j, true AS left, false AS right)))
        END""")
    return rows.select("crowd", "node", "component", F.inline(sides))


def _close(percent: int):
    """Sizes and packed signatures that a pair of the wanted similarity can have."""

    def close(left: str, right: str) -> Column:
        differing = F.lit(0)
        for i in range(CHUNKS * CHUNK // 15):
            x = F.col(left)["packed"][i].bitwiseXOR(F.col(right)["packed"][i])
            x = x.bitwiseOR(F.shiftright(x, 1))
            x = x.bitwiseOR(F.shiftright(x, 2))
            differing = differing + F.bit_count(x.bitwiseAND(F.lit(_NIBBLES)))
        a, b = F.col(left)["n_shingles"], F.col(right)["n_shingles"]
        return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (differing <= PACKED_DISTANCE)

    return close


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are the runs between white space with A-Z lower-cased. Returns one row per input
    row: the id column, ``n_shingles`` (size of its set), ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (whether that is its own id).

    Null, empty and blank texts have no shingles, link with nothing and are kept. Repeated
    rows get equal results. Where one id has several texts, they count as linked. Rows with
    a null id stay with a null component and are kept. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = durable(map_in_pandas(rows, _sign(shingle_words), _SIGNED), "signatures")
    filled = signed.where("n_shingles > 0 AND doc IS NOT NULL")
    same = ["n_shingles", "set_a", "set_b"]
    classes = durable(filled.groupBy(*same).agg(F.min("doc").alias("node")), "classes")

    firsts = filled.join(classes.select(*same, F.col("node").alias("doc")), [*same, "doc"]).dropDuplicates(["doc"])
    firsts = durable(firsts.select(F.col("doc").alias("node"), "n_shingles", "packed", "keys"), "classes")
    keys = firsts.select(F.explode("keys").alias("key"), "node")

    def sets_of(nodes: DataFrame) -> DataFrame:
        concerned = Membership(nodes.select(F.xxhash64("node").alias("key")), "key")
        texts = rows.select(F.col("doc").alias("node"), "text", F.xxhash64("doc").alias("key")).where(concerned.possible("key"))
        texts = texts.drop("key").join(nodes, "node", "left_semi")
        return durable(texts.mapInPandas(_hashes(shingle_words), "node long, shingles array<long>"), "sets")

    def link_crowds(members: DataFrame) -> DataFrame:
        members = durable(members.join(firsts.select("node", "n_shingles"), "node"), "crowds")
        dealt = _block_pairs(members).join(sets_of(members.select("node")), "node")
        return dealt.groupBy("crowd", "i", "j").applyInPandas(_link_blocks(percent), "a long, b long")

    def verify(pairs: DataFrame) -> DataFrame:
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        shared = F.size(F.array_intersect("left", "right")).cast("long")
        union = F.size("left") + F.size("right") - shared
        return (
            pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .where(shared * 100 >= union * percent)
            .select("a", "b")
        )

    found = components_in_buckets(keys, firsts.select("node", "n_shingles", "packed"), _close(percent), verify, link_crowds)
    labels = classes.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("label"))
    own = F.col("doc").alias(id_col)
    component = F.when(F.col("doc").isNotNull(), F.coalesce("label", "doc")).alias("component_id")
    return (
        signed.select("doc", *same)
        .join(labels, same, "left")
        .select(own, "n_shingles", component, F.coalesce(F.col("doc") == F.coalesce("label", "doc"), F.lit(True)).alias("kept"))
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the near duplicates of another document; the smallest id of each group stays."""
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    return docs.join(groups.where("NOT kept").select(id_col), id_col, "left_anti").select(docs.columns)
