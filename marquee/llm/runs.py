"""Finds passages in which the same words come again and again at a fixed distance.

Periods are handled by octaves. For each octave a text is dealt into overlapping tiles whose
size goes with the period, and each tile is solved on its own: words at regular places are
compared with those one period on, for all periods of the octave at once, and what agrees is
followed to both sides up to the border of the tile. The fragments found are shuffled by text
and period and stitched where they overlap, so a run may be as long as the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.hashing import SPACE_SEPARATED, WordHasher, chunks, mix
from marquee.llm.membership import Membership
from marquee.session import durable

#: Words of a run at least, and how often its period must fit into it.
LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Words in a tile at least, without its overlap with the next.
TILE = 1 << 16
#: Bytes of text that a task handles at a time.
SLICE = 4 << 20
#: Distance of the places that are compared, for the shortest periods.
_STEP = LEAST_WORDS // 3
_BASE = 0x9E3779B97F4A7C15
_TEXT = ["text_a", "text_b"]


class Sequence:
    """Word hashes with fingerprints of all their stretches."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        power, inverse = (np.full(self.size + 1, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        power[0] = inverse[0] = 1
        np.multiply.accumulate(power, out=power)
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(words * power[:-1], out=self.sums[1:])

    def prints(self, begin: np.ndarray, size: int) -> np.ndarray:
        return (self.sums[begin + size] - self.sums[begin]) * self.inverse[begin]

    def agreement(self, left: np.ndarray, right: np.ndarray, limit: int, direction: int) -> np.ndarray:
        """How many words from ``left`` on equal those from ``right`` on, below ``limit``.

        With ``direction`` -1 the words before both places are counted backwards.
        """
        found = np.zeros(len(left), np.int64)
        step = 1 << max(0, limit - 1).bit_length()
        while step := step >> 1:
            a, b = (side + found if direction > 0 else side - found - step for side in (left, right))
            fits = (a >= 0) & (b + step <= self.size)
            a, b = np.where(fits, a, 0), np.where(fits, b, 0)
            if step <= self.size:
                found += step * (fits & (self.prints(a, step) == self.prints(b, step)))
        return found


def fragments(words: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """``period``, ``begin`` and ``end`` of stretches whose words recur one period later.

    Covers the periods from ``shortest`` up to ``longest``, and every stretch that is long enough to
    hold two places a step apart, ``step`` being the larger of ``shortest`` and a fixed one.
    """
    step = max(_STEP, shortest)
    if len(words) < step + shortest:
        return np.zeros((0, 3), np.int64)
    text = Sequence(words)
    prints = mix(text.prints(np.arange(len(words) - step + 1), step))
    places = np.arange(0, len(prints) - shortest, step)
    later = np.lib.stride_tricks.sliding_window_view(np.append(prints, np.zeros(longest, np.uint64)), longest - shortest)
    place, period = np.nonzero(later[places + shortest] == prints[places][:, None])
    period += shortest
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    new = np.concatenate(([True], (period[1:] != period[:-1]) | (place[1:] != place[:-1] + 1)))[: len(place)]
    last = np.append(new[1:], True)[: len(place)]
    begin, end, period = place[new] * step, (place[last] + 1) * step, period[new]
    begin = begin - text.agreement(begin, begin + period, step, -1)
    end = end + text.agreement(end, end + period, step, 1)
    return np.column_stack([period, begin, end])


def tiled_fragments(texts: list[np.ndarray]) -> np.ndarray:
    """``text``, ``period``, ``begin`` and ``end`` of the fragments of all texts, tile by tile.

    Fragments too short for a run are left out, unless they reach the border of a tile.
    """
    out = [np.zeros((0, 4), np.int64)]
    most = max(map(len, texts), default=0)
    shortest, longest = 1, _STEP
    while max(LEAST_WORDS, LEAST_REPEATS * shortest) <= most:
        size, overlap = max(TILE, 16 * longest), 2 * max(longest, 2 * _STEP)
        long_enough = [i for i, t in enumerate(texts) if len(t) >= max(LEAST_WORDS, LEAST_REPEATS * shortest)]
        tiles = [(i, b) for i in long_enough for b in range(0, len(texts[i]), size)]
        while tiles:
            # Small tiles are solved together, parted by words that occur nowhere else.
            parts, firsts, taken = [], [0], 0
            while taken < len(tiles) and (not taken or firsts[-1] < size):
                text, base = tiles[taken]
                words = texts[text][base : base + size + overlap + longest]
                parts += [words, mix(np.array([taken + 1], np.uint64) * np.uint64(_BASE))]
                firsts.append(firsts[-1] + len(words) + 1)
                taken += 1
            found = fragments(np.concatenate(parts), shortest, longest)
            owner = np.searchsorted(firsts, found[:, 1], "right") - 1
            first, past = np.array(firsts)[owner], np.array(firsts)[owner + 1] - 1
            text, base = np.array(tiles[:taken])[owner].T
            sizes = np.array([len(t) for t in texts])[text]
            period, begin, end = found.T
            open_left = (begin == first) & (base > 0)
            open_right = (end + period >= past) & (base + past - first < sizes)
            long = end - begin + period >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
            keep = (long | open_left | open_right) & (end <= past)
            shift = base - first
            out.append(np.column_stack([text, period, begin + shift, end + shift])[keep])
            tiles = tiles[taken:]
        shortest, longest = longest, 2 * longest
    return np.concatenate(out)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with a bounded number of text bytes, or a single longer text."""
    for batch in batches:
        reach = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            past = reach[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(reach, past + SLICE, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(SPACE_SEPARATED)
    # Here capital letters differ from small ones.
    hasher.values[65:91] = mix(np.arange(300, 326, dtype=np.uint64))
    for batch in _slices(batches):
        texts = batch.column("text").to_pylist()
        keys = [batch.column(c).to_numpy() for c in _TEXT]
        for part in chunks(texts):
            words = hasher(texts[part])
            found = tiled_fragments(np.split(words.hashes, words.first[1:-1]))
            columns = [k[part][found[:, 0]] for k in keys] + [found[:, 1], found[:, 2], found[:, 3]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*_TEXT, "period", "begin", "end"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """The runs of each text: ``start``, ``length`` and ``period`` in an array by start and period."""
    before = Window.partitionBy(*_TEXT, "period").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*_TEXT, "period").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("begin") > F.max("end").over(before), F.lit(True))
    islands = fragments.distinct().withColumn("apart", apart.cast("int")).withColumn("island", F.sum("apart").over(upto))
    length = (F.max("end") - F.min("begin") + F.col("period")).alias("length")
    found = islands.groupBy(*_TEXT, "period", "island").agg(F.min("begin").alias("start"), length)
    found = found.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period")))
    # A stretch with a period also has its multiples; the smallest one counts.
    found = found.groupBy(*_TEXT, "start", "length").agg(F.min("period").alias("period"))
    run = F.struct("start", "period", "length")
    ordered = F.transform(F.sort_array(F.collect_list(run)), lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    return found.groupBy(*_TEXT).agg(ordered.alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text between single spaces, without the repeats in its runs."""
    for batch in _slices(batches):
        out = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            words = text.encode("utf-8").split()
            if runs:
                kept = np.ones(len(words), bool)
                for run in runs:
                    kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            out.append(b" ".join(words).decode("utf-8"))
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(out, pa.string())], [*names, "collapsed"])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text without their repeats.

    Words are the characters between ASCII white space, compared exactly. A run is a stretch of
    words with smallest period p, at least 24 words and 3 p long, that no word next to it
    continues. Returns one row per input row: the id column, ``runs`` (an array of ``start``,
    ``length`` and ``period`` in words, by start and period) and ``collapsed``, the words outside
    all repeats with single spaces between them. Runs keep their first period.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Repeated rows and equal
    texts get equal results. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumns({"text_a": F.xxhash64("text"), "text_b": F.xxhash64(F.lit(1), "text")})
    found = rows.select(*_TEXT, "text").mapInArrow(_find, "text_a long, text_b long, period long, begin long, end long")
    runs = durable(_stitched(found), "runs")
    kind = docs.schema[id_col].dataType.simpleString()
    none = F.array().cast(runs.schema["runs"].dataType).alias("runs")
    concerned = Membership(runs, "text_a").possible("text_a")
    held = rows.where(concerned).join(runs, _TEXT, "left").select("_id", "text", F.coalesce("runs", none).alias("runs"))
    out = rows.where(~concerned).select("_id", "text", none).union(held)
    schema = f"_id {kind}, runs array<struct<start:long, length:long, period:long>>, collapsed string"
    return out.mapInArrow(_collapse, schema).withColumnRenamed("_id", id_col)
