"""Operators on single documents, against brute-force versions on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from marquee.llm import credentials, decontamination, language, near_duplicates, pieces, quality, toxicity
from marquee.llm.sampling import held_out

#: Made up for the tests: nulls, blanks, repeated rows, a long text and awkward characters.
ODD_TEXTS = [None, "", "   \n\t ", "A b.", "A b.", "12 34", "é́ 日本 \x00 ▁x  y", "word " * 30_000, "x" * 5_000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i else None, t, None, None, None, "clash") for i, t in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, odd, model_path, tiny):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = odd.select("text").union(spark.read.parquet(f"{tiny}/documents.parquet").select("text"))
    rows = pieces.decode(pieces.encode(docs, model_path), model_path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(r["text"] or "")
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)
    at_once = pieces.encode(docs, model_path, round_trip=True).select("ids", "decoded")
    assert at_once.exceptAll(pieces.decode(pieces.encode(docs, model_path), model_path).select("ids", "decoded")).isEmpty()


def test_contamination_equals_brute_force(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"x {item.upper()}! y"), (2, item[:40]), (3, "a Short, item b short item"), (4, None), (5, ""), (5, "")]
    benchmark = [(7, item), (8, "short item"), (9, None), (10, "?!"), (None, "x one")]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    ).collect()
    got = {r["doc_id"]: (r["n_words"], [tuple(h) for h in r["hits"]], r["items"]) for r in found}
    assert got == {1: (13, [(0, 12)], ["7"]), 2: (8, [], []), 3: (6, [(1, 3), (4, 6)], ["8"]), 4: (0, [], []), 5: (0, [], [])}


def test_spans_are_cut_out_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(3, "a Short, item b short item."), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, "short item")], "item_id long, text string")
    assert {r["text"] for r in decontamination.remove_spans(docs, benchmark).collect()} == {"a  b .", None}
    assert [r["doc_id"] for r in decontamination.remove_contaminated(docs, benchmark).collect()] == [4]
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == 2
    assert decontamination.remove_contaminated(docs.limit(0), benchmark).count() == 0


def test_secrets_equal_plain_patterns(spark, odd):
    # Made-up credentials.
    value = "0123456789abcdef" * 2
    texts = [f'a password = "{value}" z', f"é api_key:{value}", "token=abc", "AKIA" + "A1" * 8 + " AKIA12", None]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = {r["doc_id"]: r for r in credentials.report(docs).collect()}
    patterns = [("assign", r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{6,}"""), ("access", "AKIA[A-Z0-9]{16,}"), ("hex", "[0-9a-f]{24,}")]
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p) in enumerate(patterns) for m in re.finditer(p, text or ""))
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()
    assert credentials.report(odd).count() == len(ODD_TEXTS)


def test_values_of_many_owners_are_examples(spark):
    # Made-up credentials: one copied by many owners, one held by a single owner.
    rows = [(i, "token=copied1234", f"owner{i}") for i in range(5)] + [(9, "token=single1234", "owner9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    live = {r["doc_id"]: r["n_live"] for r in credentials.scan(docs).collect()}
    assert live == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 9: 1}


def test_values_in_many_documents_of_one_owner_are_examples(spark):
    # Made-up credentials: one copied into many documents of one owner, one held by two of them.
    rows = [(i, "token=copied1234", "owner") for i in range(40)] + [(i, "token=single1234", "owner") for i in (50, 51)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    live = {r["doc_id"]: r["n_live"] for r in credentials.scan(docs).collect()}
    assert live == {**dict.fromkeys(range(40), 0), 50: 1, 51: 1}


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").withColumnRenamed("doc_id", "id")
    found = language.identify_documents(docs).join(docs.select("doc_id", "lang"), "doc_id")
    seen = found.where("held_out AND lang IS NOT NULL AND lang_pred != 'und'").toPandas()
    assert (seen["lang"] == seen["lang_pred"]).mean() > 0.98
    given = labels.withColumnRenamed("id", "doc_id")
    for scored, label in ((toxicity.score_documents(docs, given), "toxic"), (quality.score_documents(docs, given), "quality")):
        seen = scored.where("held_out").join(given, "doc_id").toPandas()
        assert ((seen["score"] >= 0.5) == (seen[label] == 1)).mean() > 0.95


def test_classifiers_take_odd_rows_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 0, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    rows = {r["doc_id"]: r for r in language.identify_documents(odd).collect()}
    assert {r["lang_pred"] for r in rows.values()} == {"und"}
    for score in (toxicity.score_documents, quality.score_documents):
        assert score(odd, labels).count() == len(ODD_TEXTS)
        assert score(odd, labels.limit(0)).count() == len(ODD_TEXTS)
        assert score(odd.limit(0), labels).count() == 0


def test_ids_beside_null_ids_stay_exact(spark, model_path):
    large = (1 << 60) + 1
    rows = [(large, "one two three", "en", "s", 13), (None, "token=single1234", "en", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    results = [
        language.identify_documents(docs), pieces.encode(docs, model_path), decontamination.find_contamination(docs, benchmark),
        decontamination.remove_spans(docs, benchmark), quality.score_documents(docs, labels), credentials.report(docs),
        toxicity.score_documents(docs, labels), near_duplicates.near_duplicate_groups(docs),
    ]
    for found in results:
        assert {r["doc_id"] for r in found.collect()} == {large, None}


@pytest.fixture(scope="module")
def rated(spark):
    # Made-up texts; "blorf" stands for a toxic word.
    texts = [f"some {w} words {i}" for i in range(120) for w in ("blorf", "plain")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int("blorf" in t)) for i, t in enumerate(texts)], "doc_id long, toxic int")


def test_held_out_labels_change_no_score(rated):
    docs, labels = rated
    turned = labels.withColumn("toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    scores = [{r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, given).collect()} for given in (labels, turned)]
    assert scores[0] == scores[1]
    assert all((score >= 0.5) == (i % 2 == 0) for i, score in scores[0].items())


def test_only_known_toxicity_removes_documents(rated):
    docs, labels = rated
    assert {r["doc_id"] % 2 for r in toxicity.remove_toxic(docs, labels).collect()} == {1}
    for given in (labels.limit(0), labels.where("toxic = 1"), labels.where("toxic = 0")):
        assert toxicity.remove_toxic(docs, given).count() == docs.count()
