"""Repeated passages and periodic runs against plain searches of small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marquee.llm import repeats, runs


def without_repeats(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)


@pytest.mark.parametrize("tile", [300, 1 << 20])
def test_repeated_passages_equal_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(repeats, "TILE", tile)
    rng = random.Random(9)
    shared = ["".join(rng.choices("abcdefgh ", k=900)) for _ in range(6)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(4)):
            source, begin = rng.choice(shared), rng.randrange(800)
            parts += ["".join(rng.choices("abé語 ", k=rng.randrange(200))), source[begin : begin + rng.randrange(700)]]
        texts.append("".join(parts))
    texts += [None, "", "a" * 399, "a" * 1500, "ab" * 700, "xyz" * 134, texts[1], shared[0], shared[0]]
    docs = spark.createDataFrame([(i if i != 4 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = repeats.remove_repeats(docs.repartition(4)).collect()
    expected = dict(zip([i if i != 4 else None for i in range(len(texts))], without_repeats([(t or "").encode() for t in texts], 400)))
    assert {r["doc_id"]: tuple(r)[1:4] + (bytes(r["kept"]),) for r in found} == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("tile", [32, 1 << 16])
def test_periodic_runs_equal_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(runs, "TILE", tile)
    rng = random.Random(tile)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(6)):
            period = [rng.choice("abAB") for _ in range(rng.choice((1, 2, 3, 5, 8, 9, 20, 40)))]
            words += (period * 12)[: rng.randrange(1, 400)]
        texts.append("\t ".join(words))
    texts += [None, "", " \n", "one " * 2000, texts[0], "same word " * 30]
    docs = spark.createDataFrame([((1 << 60) + i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r["doc_id"]: r for r in runs.find_runs(docs).collect()}
    for i, text in enumerate(texts):
        row = found[(1 << 60) + i if i else None]
        words = [w.decode() for w in (text or "").encode().split()]
        expected = runs_of(words)
        repeated = {n for start, length, period in expected for n in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == expected
        assert row["collapsed"] == " ".join(w for n, w in enumerate(words) if n not in repeated)
    assert runs.find_runs(docs.limit(0)).count() == 0
