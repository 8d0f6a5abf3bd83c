"""Ranked search against scores of all pairs of small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from marquee.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def ranked(docs, items, k):
    counted = [(i, terms(t)) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    total, words = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            spread = 75 + 25 * n * total // words
            parts = (
                repeats * math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * spread))
                for t, repeats in terms(text).items()
                if t in c
            )
            scores.append((-sum(parts), doc is None, doc or 0, doc))
        out += [(item, r, doc, -s) for r, (s, _, _, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return out


@pytest.mark.parametrize("first_read", [1, 64])
def test_best_documents_equal_scores_of_all_pairs(spark, monkeypatch, first_read):
    monkeypatch.setattr(search, "FIRST_READ", first_read)
    monkeypatch.setattr(search, "SEGMENT", 50)
    rng = random.Random(3)
    words = ["Ärger", "été", "x1", "日本", *(f"w{i}" for i in range(60))]

    def text(most):
        return " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randrange(most)))

    docs = [(i, text(40)) for i in range(400)] + [(400, None), (401, ""), (402, "!?"), (None, "w1 W7 w7"), ((1 << 60) + 1, "w1,W7-w7")]
    docs += docs[:30]
    items = [(f"item{i}", text(12)) for i in range(25)] + [("none", None), ("blank", " ."), ("twice", "w3 w3 W40"), ("absent", "nowhere")]
    table = spark.createDataFrame([(i, t, 9) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in [*items, items[0]]], "item_id string, text string, rank int")
    found = [tuple(r) for r in search.search(table, asked, k=7).collect()]
    assert sorted(found) == sorted(ranked(docs, items, 7))


def test_items_in_parts_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "alpha beta"), (2, "beta"), (3, "gamma")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "alpha"), ("b", "beta"), ("c", "gamma")], "item_id string, text string")
    whole = sorted(map(tuple, search.search(docs, items).collect()))
    monkeypatch.setattr(search, "ITEM_CHARACTERS", 5)
    assert sorted(map(tuple, search.search(docs, items).collect())) == whole and len(whole) == 4
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
