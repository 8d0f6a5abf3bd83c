"""The corpus operators applied to a folder of Parquet tables.

Each function takes ``(spark, folder)`` and reads whole tables named ``<folder>/<table>.parquet``:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    credentials, decontamination, language, lines, near_duplicates, neighbours, pieces, quality, repeats, runs, search,
    toxicity, urls,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    return language.identify_documents(read(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    docs = read(spark, folder, "documents")
    encoded = pieces.encode(docs.select("doc_id", "text"), piece_model(), round_trip=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from its text and metadata."""
    return quality.score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return neighbours.link_embeddings(read(spark, folder, "embeddings"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_pages(read(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"), shingle_words=2)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that occur before, exactly or nearly."""
    return lines.remove_repeated_lines(read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with the number that look live."""
    return credentials.report(read(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=20)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, and a digest of the rest."""
    found = repeats.remove_repeats(read(spark, folder, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the one with most repeats, and digests of all."""
    found = runs.find_runs(docs)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    best = F.element_at(
        F.sort_array(F.transform("runs", lambda r: F.struct(-(r["length"] / r["period"]), r["start"], r["period"], r["length"]))), 1
    )
    best = F.when(F.size("runs") > 0, best)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), listed.alias("listed"), "collapsed").select(
        "doc_id", "n_runs", F.col("best.start").alias("start"), F.col("best.length").alias("length"), F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.col("n_runs") > 0, F.concat("listed", F.lit("\n"))).otherwise(F.lit("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
