"""Operators that link rows, against comparisons of all pairs on small made-up tables."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import lines, near_duplicates, neighbours, urls
from marquee.llm.components import connected_components
from marquee.session import checkpoint_root


def smallest_reachable(nodes, linked):
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3), (7, 8), (8, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(rng.choice((3, 40, 200)))] for _ in range(20)]
    texts = [" ".join(w if rng.random() > 0.02 else "new" for w in rng.choice(base)) for _ in range(150)]
    texts += [None, "", " \n", "One", "one", "one two", texts[0], texts[0].upper()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()) for w in words]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    expected = smallest_reachable(range(len(texts)), linked)
    rows = near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == expected[r["doc_id"]]) for r in rows)


def test_crowds_just_short_of_similar_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3_000)
    rng = random.Random(8)
    texts = []
    for i in range(160):
        words = [f"w{n}" for n in range(100)]
        for at in rng.sample(range(100), rng.choice((3, 4, 5))):
            words[at] = f"own{i}"
        texts.append(words)
    sets = [set(zip(w, w[1:])) for w in texts]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    expected = smallest_reachable(range(len(texts)), linked)
    assert 20 < len(set(expected.values())) < 160
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    vectors = [(base[i % 30] + rng.normal(scale=0.05 * (i % 4), size=16)).astype(np.float32).tolist() for i in range(300)]
    labels = [i % 30 % 3 for i in range(300)]
    vectors += [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, vectors[0], vectors[0][:8]]
    labels += [0, 0, 0, 0, None, 0]
    rows = spark.createDataFrame(list(zip(range(306), vectors, labels)), "vec_id long, embedding array<float>, label int")
    unit = np.array(vectors[:300], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.array(labels[:300])[:, None] == np.array(labels[:300]))
    np.fill_diagonal(close, False)
    expected = smallest_reachable(range(306), zip(*np.nonzero(close)))
    found = {r["vec_id"]: r for r in neighbours.link_embeddings(rows).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert [found[i]["n_links"] for i in range(306)] == [*close.sum(axis=1), 0, 0, 0, 0, 0, 0]


def test_isolated_pairs_count_beside_a_large_group(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = np.concatenate([np.repeat(rng.normal(size=(1, 32)), 300, axis=0), np.repeat(rng.normal(size=(40, 32)), 2, axis=0)])
    vectors = (base + rng.normal(scale=0.02, size=base.shape)).astype(np.float32).tolist()
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    large = spark.createDataFrame([(0, i) for i in range(1, 300)], "a long, b long")
    monkeypatch.setattr(neighbours, "search", lambda *_: (None, large))
    found = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in neighbours.link_embeddings(rows).collect()}
    assert found == {i: (0, 299) if i < 300 else (i - i % 2, 1) for i in range(380)}


def test_repeated_lines_go_but_the_first(spark):
    long_line = " ".join(f"word{i}" for i in range(120))
    docs = [
        (1, f"{long_line}\nOf."), (2, f"own line of document two\n{long_line.replace('word60', 'other60')}\nOf."),
        (3, f"{long_line.upper()}!"), (4, None), (5, ""), (6, "own line of document two"),
    ]
    rows = lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in rows}
    assert got[1] == (docs[0][1], 0) and got[3] == ("", 1) and got[4] == (None, 0) and got[5] == ("", 0) and got[6] == ("", 1)
    assert got[2] == ("own line of document two", 2)


def test_lines_of_repeated_rows_are_compared_too(spark):
    line = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, line), (1, line), (2, line.replace("word7", "other"))], "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_removed"]) for r in lines.remove_repeated_lines(docs).collect())
    assert got == [(1, 0), (1, 0), (2, 1)]


def test_keys_of_lines_are_made_without_a_shuffle(spark, capsys):
    docs = spark.createDataFrame([(1, "a line of more than a few words\nanother")], "doc_id long, text string")
    lines._lines(docs, "doc_id", "text").explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Exchange" not in plan


def test_working_tables_go_when_they_are_read(spark):
    folder = Path(checkpoint_root(spark).removeprefix("file:"), "marquee")
    before = set(folder.glob("*"))
    links = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    assert {r["component"] for r in connected_components(links).collect()} == {0}
    assert len(set(folder.glob("*")) - before) == 1


def test_short_and_unspaced_lines_that_repeat_go(spark):
    texts = ["Of.\n\n* * *\n同じ行が何度も繰り返されています。", "* * *\nOf!\n\n同じ行が何度も繰り返されています。", "of"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in lines.remove_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("", 3), 2: ("", 1)}


def test_similar_lines_of_any_length_equal_edit_distance(spark):
    # Made-up words; in every second line one word is altered by as many characters as may differ.
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 10))) for _ in range(rng.choice((5, 7, 10, 20, 50)))]
        rows.append((2 * i, " ".join(words)))
        at = rng.randrange(len(words))
        edits = min(len(words[at]), int(len(rows[-1][1]) * lines.EDITS))
        words[at] = "x" * edits + words[at][edits:]
        rows.append((2 * i + 1, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left, right = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("l")), docs.select(F.col("doc_id").alias("b"), F.col("text").alias("r"))
    near = left.join(right, F.expr(f"a < b AND levenshtein(l, r, cast(greatest(length(l), length(r)) * {lines.EDITS} AS int)) >= 0"))
    expected = {r["b"] for r in near.select("b").distinct().collect()}
    assert len(expected) >= 400
    assert {r["doc_id"] for r in lines.remove_repeated_lines(docs).where("n_removed > 0").collect()} == expected


def test_rules_decide_before_the_classifier(spark):
    pages = [
        (1, "https://A.Example.NET/en/x?q#f", "example.net/en/", "allow"), (2, "http://example.net/de", "net/", "block"),
        (3, "http://www.example.com/de/1", "example.com/de/", "block"), (4, "http://a.org/fr/", "org/fr/", "allow"),
        (5, "http://notexample.com/de/", None, "allow"), (6, "no url", None, "allow"), (7, None, None, "allow"), (8, "x://a.net?b", None, "allow"),
    ]
    rows = spark.createDataFrame([p[:2] for p in pages], "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge(rows, urls.RULES, None).collect()}
    assert found == {p[0]: p[2:] for p in pages}


def test_classifier_learns_host_names(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    judged = urls.judge(pages, [], urls.train(urls.label_by_host_words(pages)))
    wrong = judged.where((judged["verdict"] == "block") != judged["host"].rlike("|".join(urls.UNWANTED)))
    assert wrong.count() < 0.02 * pages.count()
