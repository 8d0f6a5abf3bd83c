"""Removes long passages that occur more than once, by prefix doubling over sampled positions.

A passage is repeated if a string of ``length`` bytes in it also starts anywhere else. Sorting
every byte position of a corpus would need many times its size, so positions are sampled: each
string of ``length`` bytes is represented by the position of its smallest short hash. Equal
strings choose the same position in themselves, so a repeated string always has its position
in common with another, at the same offset.

Positions start with the rank of the short text they were chosen by. In each turn they are
sorted by rank, and the offsets at which strings may start around a position are divided, so
that the text compared grows towards the full length. Ranks are fingerprints: equal for equal
text. Positions with a rank of their own leave, those whose whole surroundings are equal are
past the threshold and repeated, and only the undecided ones, at the borders of repeated
passages, are ranked again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import mix
from marquee.llm.membership import Membership
from marquee.session import durable

#: Bytes by which a position is chosen and first ranked.
SEED = 128
#: Offsets that share a rank, turn by turn; after the last turn each offset has had its own.
WIDTHS = (64, 8, 1)
#: Bytes of text that are searched for positions at a time.
TILE = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_TEXT = ["text_a", "text_b"]

_POSITIONS = """text_a long, text_b long, doc long, spans array<struct<begin:int, end:int>>,
    found array<struct<at:int, low:int, high:int, known:int, seed:long, rank_a:long, rank_b:long>>"""


class Fingerprints:
    """Fingerprints of any stretch of up to ``size`` bytes of a text, from sums over its prefixes."""

    def __init__(self, size: int):
        self.tables = []
        for base in _BASES:
            powers = []
            for b in (base, pow(base, -1, 1 << 64)):
                table = np.full(size + 1, b, np.uint64)
                table[0] = 1
                powers.append(np.multiply.accumulate(table))
            self.tables.append((mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)), *powers))

    def __call__(self, data: np.ndarray, which: int):
        values, power, inverse = self.tables[which]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[: len(data)], out=sums[1:])
        return lambda begin, end: mix((sums[end] - sums[begin]) * inverse[begin])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def joined(spans: np.ndarray) -> np.ndarray:
    """Spans sorted by their begin, with those that overlap or touch made one."""
    if not len(spans):
        return spans
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate(([True], spans[1:, 0] > reach[:-1])))
    return np.column_stack([spans[new, 0], np.maximum.reduceat(spans[:, 1], new)])


def positions(text: bytes, length: int, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray]:
    """The sampled positions of a text, and spans that repeat within a tile of it.

    A position's row has ``at``, ``low``, ``high``, ``known``, its seed and its rank. Strings that
    start ``low`` to ``high`` bytes before ``at`` are represented by it, and the rank covers them
    all. Of positions with the same rank in one tile, one row is kept, ``known`` to be repeated.
    """
    out, spans = [np.zeros((0, 7), np.int64)], [np.zeros((0, 2), np.int64)]
    for start in range(0, len(text) - length + 1, TILE):
        data = np.frombuffer(text, np.uint8)[start : start + TILE + length - 1]
        first = prints(data, 0)
        begin = np.arange(len(data) - SEED + 1)
        seeds = first(begin, begin + SEED)
        # Of equal hashes the leftmost is taken, wherever the text lies in the tile.
        chosen = _smallest((seeds & np.uint64(0xFFFFFFFF00000000)) | begin.astype(np.uint64), length - SEED + 1)
        chosen = (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
        turns = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        at = chosen[turns]
        high, low = at - turns, at + 1 - np.append(turns[1:], len(chosen))
        shape = mix((low * length + high + 1).astype(np.uint64))
        ranks = [mix(p(at - high, at - low + length) ^ shape) for p in (first, prints(data, 1))]
        _, one, same, n = np.unique(ranks[0], return_index=True, return_inverse=True, return_counts=True)
        again = n[same] > 1
        spans.append(np.column_stack([at - high, at - low + length])[again] + start)
        rows = np.column_stack([at + start, low, high, again, *(v.view(np.int64) for v in (seeds[at], *ranks))])
        out.append(rows[one])
    return np.concatenate(out), joined(np.concatenate(spans))


def _structs(parts: list[np.ndarray], fields: list[tuple[str, pa.DataType]]) -> pa.Array:
    """One list of structs for each array of rows."""
    rows = np.concatenate(parts)
    structs = pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(rows.T, fields)], [f for f, _ in fields])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), structs)


def _sample(length: int):
    """The sampled positions of every text."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(TILE + length)
        small, large = pa.int32(), pa.int64()
        span = [("begin", small), ("end", small)]
        position = [("at", small), ("low", small), ("high", small), ("known", small), ("seed", large), ("rank_a", large), ("rank_b", large)]
        for batch in batches:
            if batch.num_rows:
                found, spans = zip(*(positions(t.as_py(), length, prints) for t in batch.column("text")))
                columns = [batch.column(c) for c in (*_TEXT, "doc")]
                yield pa.RecordBatch.from_arrays([*columns, _structs(spans, span), _structs(found, position)], [*_TEXT, "doc", "spans", "found"])

    return sample


def _cut(length: int):
    """The bytes of each text outside its repeated spans."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, count, kept = [], [], []
            for text, copies, spans in zip(batch.column("text"), batch.column("copies").to_pylist(), batch.column("spans")):
                text = text.as_py()
                if copies > 1 and len(text) >= length:
                    gone = np.array([[0, len(text)]])
                elif spans.is_valid and len(spans):
                    gone = np.column_stack([spans.values.field(f).to_numpy() for f in ("begin", "end")])
                    gone = joined(gone[np.argsort(gone[:, 0])])
                else:
                    gone = np.zeros((0, 2), np.int64)
                borders = [0, *gone.ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
                removed.append(len(text) - len(kept[-1]))
                count.append(len(gone))
            names = [f for f in batch.schema.names if f not in ("text", "copies", "spans")]
            columns = [batch.column(f) for f in names]
            columns += [pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_removed", "n_spans", "kept"])

    return cut


def _covered(rows: DataFrame, length: int) -> DataFrame:
    """The bytes of the strings that sampled positions stand for."""
    begin, end = F.col("at") - F.col("high"), F.col("at") - F.col("low") + length
    return rows.select(*_TEXT, begin.alias("begin"), end.alias("end"))


def _repeated_spans(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The distinct ones among ``texts`` with their ``copies``, and ``begin`` and ``end`` of repeated spans.

    Texts that have copies get no spans; they are repeated as a whole.
    """
    rank = ["seed", "rank_a", "rank_b"]
    place = [*_TEXT, "at"]

    def classes(rows: DataFrame) -> DataFrame:
        """One position for each rank, and whether the text that the rank covers is repeated."""
        one = [F.first(c).alias(c) for c in place]
        return durable(rows.groupBy(*rank).agg(((F.count("*") > 1) | F.max("known")).alias("repeated"), *one), "ranks")

    def newly_covered(rows: DataFrame, ranks: DataFrame) -> DataFrame:
        """The bytes of the strings that repeated positions stand for."""
        again = rows.where("NOT known").join(ranks.where("repeated").select(*rank), rank, "left_semi")
        begin, end = F.col("at") - F.col("high"), F.col("at") - F.col("low") + length
        return durable(again.select(*_TEXT, begin.alias("begin"), end.alias("end")), "spans")

    def undecided(rows: DataFrame, ranks: DataFrame) -> DataFrame:
        """One position of each rank whose seed others have too: part of the text around it may be repeated."""
        shared = ranks.groupBy("seed").count().where("count > 1").select("seed")
        chosen = ranks.join(shared, "seed", "left_semi").select(*rank, *place, "repeated")
        return rows.join(chosen, [*rank, *place]).withColumn("known", F.col("repeated")).drop("repeated", *rank)

    sampled = texts.mapInArrow(_sample(length), _POSITIONS)
    one = [F.first(c).alias(c) for c in ("spans", "found")]
    distinct = durable(sampled.groupBy(*_TEXT).agg(F.count("*").alias("copies"), F.min("doc").alias("doc"), *one), "distinct-texts")
    rows = distinct.select(*_TEXT, "doc", "copies", F.inline("found"))
    rows = rows.withColumn("known", (F.col("known") == 1) | (F.col("copies") > 1)).drop("copies")
    recurring = rows.groupBy("seed").agg(F.count("*").alias("n"), F.max("known").alias("known")).where("n > 1 OR known")
    rows = durable(rows.where(Membership(recurring, "seed").possible("seed")), "recurring")
    ranks = classes(rows)
    spans = distinct.where("copies = 1").select(*_TEXT, F.inline("spans")).union(newly_covered(rows, ranks))

    # The surroundings of undecided positions are cut out of the texts once.
    rows = durable(undecided(rows, ranks), "undecided")
    around = F.substring("text", F.col("at") - F.col("high") + 1, F.col("high") - F.col("low") + length)
    sources = texts.select(*_TEXT, "doc", "text").where(Membership(rows, "text_a").possible("text_a"))
    rows = rows.join(sources, [*_TEXT, "doc"]).select(*place, "low", "high", "known", around.alias("around"))
    for width in WIDTHS:
        share = F.explode(F.sequence((F.col("low") / width).cast("int"), (F.col("high") / width).cast("int")))
        rows = rows.select("*", share.alias("share")).withColumn("least", F.col("share") * width)
        low, high = F.greatest("low", "least"), F.least(F.col("high"), F.col("least") + width - 1)
        common = F.substring("around", F.col("high") - F.col("least") + 1, F.lit(length - width + 1))
        own = F.substring("around", F.col("high") - high + 1, high - low + length)
        seed = F.xxhash64("share", common).alias("seed")
        rows = rows.select(*place, "known", low.alias("low"), high.alias("high"), seed, own.alias("around"))
        rows = rows.withColumns({"rank_a": F.xxhash64("low", "high", "around"), "rank_b": F.xxhash64("around", "low", "high")})
        rows = durable(rows, "ranked")
        ranks = classes(rows)
        spans = spans.union(newly_covered(rows, ranks))
        rows = undecided(rows, ranks)
    return distinct.select(*_TEXT, "copies"), spans


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes of strings of ``length`` bytes that also start elsewhere.

    Texts are compared as UTF-8, within and across rows, and all occurrences go. Returns one
    row per input row: the id column, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of bytes)
    and ``kept``, the remaining bytes, which may begin or end inside a character.

    A null text counts as empty. Shorter texts stay whole. Repeated rows are copies of each
    other and lose their whole text, whatever their ids. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"), text.alias("text"))
    key = {"text_a": F.xxhash64("text"), "text_b": F.xxhash64(F.lit(1), "text")}
    copies, spans = _repeated_spans(texts.withColumns(key), length)
    spans = spans.groupBy(*_TEXT).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    found = durable(copies.join(spans, _TEXT, "left").where("copies > 1 OR spans IS NOT NULL"), "repeated")
    rows = docs.select(F.col(id_col).alias("_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).withColumns(key)
    concerned = Membership(found, "text_a").possible("text_a")
    whole = rows.where(~concerned).select(
        "_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept")
    )
    rows = rows.where(concerned).join(found, _TEXT, "left").select("_id", "n_bytes", "text", F.coalesce("copies", F.lit(1)).alias("copies"), "spans")
    kind = docs.schema[id_col].dataType.simpleString()
    cut = rows.mapInArrow(_cut(length), f"_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return whole.union(cut).withColumnRenamed("_id", id_col)
