"""Cleans a document table and turns it into token ids, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)`` and returns the
documents it keeps, with the columns of ``docs``; the last returns token ids. ``run`` applies
them to ``<folder>/documents.parquet`` and writes each stage's result to the shared
checkpoint folder, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, jobs, lines, near_duplicates, pieces, toxicity
from marquee.session import durable


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    return toxicity.remove_toxic(docs, jobs.read(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that occur before; those left without any text go."""
    cleaned = lines.remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim(F.translate("text", "\n\r\t", "   ")) == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, jobs.read(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    encoded = pieces.encode(docs.select("doc_id", "text"), jobs.piece_model())
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the whole document table."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = durable(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
