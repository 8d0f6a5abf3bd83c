"""Ranked lexical search by sequential reads of impact-sorted lists (no random access).

An index row holds a document's length and the query terms in it with their counts. Each
task reads index rows in segments and turns a segment into one list per term, sorted by
falling impact. For every item the lists are read from the top, some further in each turn.
What has been read gives a document a lower bound of its score, and the next unread impact of
each list an upper bound. Reading goes on until every document whose upper bound reaches the
k-th best lower bound has both bounds equal: membership, ties and scores are then final.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.hashing import ALPHANUMERIC, WordHasher, chunks
from marquee.session import durable

#: Characters of item texts that are searched for in one pass over the index.
ITEM_CHARACTERS = 4_000_000
#: Documents in a segment, and entries of each list that the first turn reads.
SEGMENT = 8_192
FIRST_READ = 64


def _index(terms: np.ndarray):
    """Length of each text and its counts of the sorted term hashes ``terms``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            lengths, found, counts = [], [], []
            for part in chunks(texts):
                words = hasher(texts[part])
                at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                text = np.repeat(np.arange(len(words.first) - 1), words.counts())
                hit = terms[at] == words.hashes
                pairs, n = np.unique(text[hit] * len(terms) + at[hit], return_counts=True)
                split = np.searchsorted(pairs, np.arange(1, len(words.first) - 1) * len(terms))
                lengths.append(words.counts())
                found += np.split(pairs % len(terms), split)
                counts += np.split(n, split)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"), pa.array(np.concatenate(lengths), pa.int64()),
                    pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64())),
                ],
                ["doc", "length", "terms", "counts"],
            )

    return index


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best, ties included, with their final scores.

    ``lists`` holds documents and impacts of each term by falling impact. Documents that score
    less than ``floor`` or nothing are left out.
    """
    lower = np.zeros(n_docs)
    seen = np.zeros((len(lists), n_docs))
    unread = np.zeros(len(lists))
    begin, end = 0, FIRST_READ
    while True:
        for i, (docs, impacts) in enumerate(lists):
            lower[docs[begin:end]] += impacts[begin:end]
            seen[i, docs[begin:end]] = 1
            unread[i] = impacts[end] if end < len(impacts) else 0
        upper = lower + (unread.sum() - unread @ seen)
        least = max(floor, 1, np.partition(lower, -k)[-k] if n_docs > k else 1)
        open_docs = np.flatnonzero(upper >= least)
        if (upper[open_docs] == lower[open_docs]).all():
            return open_docs, lower[open_docs].astype(np.int64)
        begin, end = end, end * 4


def _segment_lists(lengths, terms, counts, total: int, words: int, n_terms: int):
    """The documents and impacts of each term in a segment, by falling impact."""
    docs = np.repeat(np.arange(len(lengths)), [len(t) for t in terms])
    term, tf = np.concatenate(terms), np.concatenate(counts)
    # Python integers keep the product exact for corpora of any size.
    spread = np.array([75 + 25 * int(n) * total // words for n in lengths], np.int64)
    impact = 1_000_000_000 * tf // (1000 * tf + 12 * spread[docs])
    order = np.lexsort((-impact, term))
    first = np.searchsorted(term[order], np.arange(n_terms + 1))
    return docs[order], impact[order], first


def _best(queries: list[dict[int, int]], n_terms: int, total: int, words: int, k: int):
    """The ``k`` best documents of a task for each query, a map of terms to weights."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[tuple[int, bool, int]]] = [[] for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, SEGMENT):
                rows = batch.slice(start, SEGMENT)
                ids = rows.column("doc").to_pylist()
                lengths = rows.column("length").to_numpy()
                parts = [[np.asarray(v) for v in rows.column(c).to_numpy(zero_copy_only=False)] for c in ("terms", "counts")]
                docs, impact, first = _segment_lists(lengths, *parts, total, words, n_terms)
                for query, top in zip(queries, kept):
                    lists = [
                        (docs[first[t] : first[t + 1]], weight * impact[first[t] : first[t + 1]].astype(float))
                        for t, weight in query.items()
                        if first[t] < first[t + 1]
                    ]
                    if lists:
                        found, scores = read_lists(lists, len(ids), k, -top[-1][0] if len(top) == k else 0)
                        top += [(-s, ids[d] is None, ids[d] or 0) for d, s in zip(found.tolist(), scores.tolist())]
                        top.sort()
                        del top[k:]
        rows = [(q, None if missing else doc, -score) for q, top in enumerate(kept) for score, missing, doc in top]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            ["query", "doc_id", "score"],
        )

    return best


def _search_part(docs: DataFrame, items: list[tuple], item_type: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    words = WordHasher(ALPHANUMERIC)([text for _, text in items])
    terms, at = np.unique(words.hashes, return_inverse=True)
    terms = terms if len(terms) else np.zeros(1, np.uint64)
    index = "doc long, length long, terms array<int>, counts array<long>"
    rows = durable(docs.mapInArrow(_index(terms), index).where("length > 0"), "search-index")
    total, length = rows.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in holding.items()}
    queries = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        own, repeats = np.unique(at[begin:end], return_counts=True)
        queries.append({t: weight[t] * n for t, n in zip(own.tolist(), repeats.tolist()) if weight.get(t, 0) > 0})
    found = rows.mapInArrow(_best(queries, len(terms), total, length, k), "query int, doc_id long, score long")
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"query int, item_id {item_type}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased. A term
    weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` among ``N`` documents with a term, ``df`` of
    which hold it, and counts for less the longer the document is against the mean.

    Equal scores rank by ascending id, null ids last. Documents that score nothing are not
    returned, so an item without terms has no rows. Repeated document rows are documents of
    their own; repeated item rows count once, and several texts of one item are separate
    queries under one id. Other columns are ignored.

    Items are the searches asked for; they pass the driver in parts of a bounded number of
    characters, each of which reads all documents.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + characters // ITEM_CHARACTERS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    kind = items.schema["item_id"].dataType.simpleString()
    out = None
    for i in range(parts):
        asked = [tuple(r) for r in items.where(part == i).orderBy("item_id", "text").collect()]
        found = _search_part(rows, asked, kind, k)
        out = found if out is None else out.union(found)
    return out
