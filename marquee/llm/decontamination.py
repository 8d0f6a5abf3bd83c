"""Finds passages of benchmark items in training documents.

Every window of ten item words is hashed; the sorted hashes are small and go to all tasks.
A task hashes the windows of its documents, looks them up, and compares the words of every
hit, so equal hashes of different words never count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.exact import map_in_pandas
from marquee.llm.hashing import ALPHANUMERIC, WordHasher, chunks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})

#: Most characters of benchmark text that one pass sends to the tasks (documented bound on
#: what is broadcast). A larger benchmark is split, and each part gets a pass of its own.
PART_CHARS = 50_000_000

_SPANS = "array<struct<first:int,past:int>>"
_FILTER_BITS = 22


def words_of(text: str | None) -> list[str]:
    """The words of a text: letters, digits and non-ASCII characters, A-Z lower-cased."""
    return WORD.findall((text or "").translate(_LOWER))


class WindowIndex:
    """The windows of benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        by_words: dict[tuple[str, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                by_words[tuple(words[i : i + size])].add("" if item_id is None else str(item_id))
        hasher = WordHasher(ALPHANUMERIC)
        self.by_size: dict[int, dict[int, list[tuple[str, list[str]]]]] = {}
        self.hashes: dict[int, np.ndarray] = {}
        self.maybe: dict[int, np.ndarray] = {}
        for size in sorted({len(w) for w in by_words}):
            own = [w for w in by_words if len(w) == size]
            found: dict[int, list[tuple[str, list[str]]]] = defaultdict(list)
            words = hasher([" ".join(w) for w in own])
            for w, h in zip(own, words.windows(size)[words.first[:-1]].tolist()):
                found[h].append((" ".join(w), sorted(by_words[w] - {""})))
            self.by_size[size] = dict(found)
            self.hashes[size] = np.sort(np.fromiter(found, np.uint64, len(found)))
            self.maybe[size] = np.zeros(1 << _FILTER_BITS, bool)
            self.maybe[size][self.hashes[size] >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Positions in ``hashes`` of windows that the index holds."""
        at = np.flatnonzero(self.maybe[size][hashes >> np.uint64(64 - _FILTER_BITS)])
        known = self.hashes[size]
        where = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
        return at[known[where] == hashes[at]]


def _scan(index: WindowIndex, columns: list[str]):
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(ALPHANUMERIC)
        for frame in frames:
            texts = frame["_text"].where(frame["_text"].notna(), None).tolist()
            for part in chunks(texts):
                words = hasher(texts[part])
                spans: list[list[tuple[int, int]]] = [[] for _ in texts[part]]
                items: list[set[str]] = [set() for _ in texts[part]]
                for size, by_hash in index.by_size.items():
                    hashes = words.windows(size)
                    at = index.hits(hashes, size)
                    doc = np.searchsorted(words.first, at, "right") - 1
                    inside = at + size <= words.first[doc + 1]
                    for d, i in zip(doc[inside].tolist(), at[inside].tolist()):
                        end = words.starts[i + size] if i + size < len(words.starts) else len(words.data)
                        text = " ".join(words_of(bytes(words.data[words.starts[i] : end]).decode("utf-8", "replace")))
                        for known, ids in by_hash[int(hashes[i])]:
                            if text == known:
                                spans[d].append((int(i - words.first[d]), int(i - words.first[d] + size)))
                                items[d].update(ids)
                out = frame[columns].iloc[part].copy()
                out["n_words"] = words.counts()
                out["hits"] = [
                    _merged([*(tuple(s.values()) if isinstance(s, dict) else tuple(s) for s in old), *new])
                    for old, new in zip(frame["hits"].iloc[part], spans)
                ]
                out["items"] = [sorted({*old, *new}) for old, new in zip(frame["items"].iloc[part], items)]
                yield out

    return scan


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Sorted word ranges in which overlapping and touching ones are joined."""
    out: list[dict[str, int]] = []
    for first, past in sorted(spans):
        if out and first <= out[-1]["past"]:
            out[-1]["past"] = max(out[-1]["past"], past)
        else:
            out.append({"first": first, "past": past})
    return out


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = 10,
) -> DataFrame:
    """``docs`` with the columns ``n_words``, ``hits`` and ``items``.

    ``hits`` are the ranges of document words (``first`` to before ``past``) that lie inside an
    occurrence of a benchmark window; ``items`` are the ids, as sorted strings, of the items
    whose windows occur. A window is ``window`` consecutive words of an item; an item of
    fewer words is one window. Columns of ``docs`` with these names are replaced.

    Null and empty texts have no words and no hits; benchmark items without words match
    nothing. Items without an id mark words but are not listed. An empty benchmark marks
    nothing. Repeated rows, of documents or items, change nothing for others.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // PART_CHARS + 1
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "hits", "items", "_text")]
    out = docs.select(*kept, F.col(text_col).alias("_text"))
    out = out.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast(_SPANS), "items": F.array().cast("array<string>")})
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        index = WindowIndex([tuple(r) for r in own.collect()], window)
        out = map_in_pandas(out, _scan(index, [*kept, "_text"]), out.schema, numeric=("n_words",))
    return out.drop("_text")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    return find_contamination(docs, benchmark, **settings).where(F.size("hits") == 0).select(docs.columns)


def remove_spans(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with the passages of the benchmark cut out of the text.

    A cut reaches from the first to the last character of the marked words; the rest of the
    text, with its spacing, stays as it is.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for text, hits in zip(frame[text_col], frame["hits"]):
                if len(hits):
                    at = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
                    for span in sorted((tuple(h.values()) if isinstance(h, dict) else tuple(h) for h in hits), reverse=True):
                        text = text[: at[span[0]][0]] + text[at[span[1] - 1][1] :]
                texts.append(text)
            frame[text_col] = texts
            yield frame.drop(columns="hits")

    found = find_contamination(docs, benchmark, text_col=text_col, **settings).select(*docs.columns, "hits")
    return map_in_pandas(found, cut, docs.schema)
