"""Document quality by co-training on two views: the text and the page's metadata.

Each view has a logistic classifier. Starting from a few labelled documents, both score a
pool of unlabelled ones for some rounds, and each hands its most confident pseudo-labels to
the other. Only a view that is right on its own labelled check set where it is that sure may
teach. In the end both views are calibrated and combined on the check set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.exact import map_in_pandas
from marquee.llm.hashing import SPACE_SEPARATED, WordHasher, chunks, mix
from marquee.llm.sampling import fit_logistic, held_out, labelled_texts, sample_by_label, sigmoid

#: Labelled documents of each class, and unlabelled ones (documented bounds of the samples).
PER_LABEL = 3_000
POOL = 6_000
ROUNDS = 4
#: Documents of each class that a view hands over in a round, and the precision it needs.
TAUGHT = 200
PRECISION = 0.95

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\r", ".,;:", "!?", "'\"()-", "|", "#$%&*+/<=>@[\\]^_`{}~")
_CLASS_OF = np.array([next((i for i, c in enumerate(_CLASSES) if chr(b) in c), len(_CLASSES)) for b in range(256)])
_TEXT_WIDTH = len(_CLASSES) + 6
_SOURCES, _LANGUAGES = 32, 8


def text_view(texts: list[str | None]) -> np.ndarray:
    """For each text the shares of character classes, and how varied its words are."""
    out = np.zeros((len(texts), _TEXT_WIDTH))
    hasher = WordHasher(SPACE_SEPARATED)
    for part in chunks(texts):
        words = hasher(texts[part])
        size = np.array([len((t or "").encode("utf-8", "replace")) for t in texts[part]])
        first = np.concatenate(([0], np.cumsum(size + 1)))
        kind = _CLASS_OF[words.data]
        for i, (begin, n) in enumerate(zip(first, size)):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            if not len(own):
                continue
            row = out[part.start + i]
            row[: len(_CLASSES) + 1] = np.sqrt(np.bincount(kind[begin : begin + n], minlength=len(_CLASSES) + 1) / n)
            row[-5] = np.log1p(len(own)) / 5
            row[-4] = np.log(len(np.unique(own))) / max(np.log(len(own)), 1)
            row[-3] = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
            row[-2] = min(n / len(own), 50) / 10
            row[-1] = 1
    return out


def metadata_view(frame: pd.DataFrame) -> np.ndarray:
    """Source, language and stated length of each page, as hashed indicators."""
    out = np.zeros((len(frame), _SOURCES + _LANGUAGES + 2))
    rows = np.arange(len(frame))
    for column, offset, width in (("source", 0, _SOURCES), ("lang", _SOURCES, _LANGUAGES)):
        codes = pd.util.hash_array(frame[column].fillna("").astype(str).to_numpy(object))
        out[rows, offset + (mix(codes) % np.uint64(width)).astype(int)] = 1
    length = pd.to_numeric(frame["n_chars"]).astype(float)
    out[:, -2] = np.log1p(length.clip(lower=0).fillna(0)) / 5
    out[:, -1] = length.isna()
    return out


@dataclass
class TwoViews:
    """Coefficients of both views and of their combination."""

    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        logits = np.column_stack([_logit(text, self.text), _logit(metadata, self.metadata)])
        return sigmoid(_logit(logits, self.combined))


def _logit(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return np.clip(x @ beta[:-1] + beta[-1], -12, 12)


def _measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = frame["text"].where(frame["text"].notna(), None).tolist()
        yield pd.DataFrame({"text": list(text_view(texts)), "metadata": list(metadata_view(frame)), "label": frame["label"]})


def co_train(views: list[np.ndarray], label: np.ndarray, pool: list[np.ndarray]) -> TwoViews:
    """Train both views on labelled rows and on what each teaches the other from the pool."""
    check = np.random.default_rng(11).random(len(label)) < 0.3
    x = [v[~check] for v in views]
    y = [label[~check], label[~check]]
    free = np.ones(len(pool[0]), bool)
    models = [fit_logistic(a, b) for a, b in zip(x, y)]
    for _ in range(ROUNDS if check.any() else 0):
        for teacher, learner in ((0, 1), (1, 0)):
            logits, known = _logit(pool[teacher], models[teacher]), _logit(views[teacher][check], models[teacher])
            for value, sign in ((1.0, 1), (0.0, -1)):
                order = np.argsort(-sign * logits, kind="stable")
                best = order[free[order]][:TAUGHT]
                if not len(best):
                    continue
                sure = sign * known >= (sign * logits[best]).min()
                if sure.sum() < 20 or (label[check][sure] == value).mean() < PRECISION:
                    continue
                free[best] = False
                x[learner] = np.vstack([x[learner], pool[learner][best]])
                y[learner] = np.concatenate([y[learner], np.full(len(best), value)])
        models = [fit_logistic(a, b) for a, b in zip(x, y)]
    seen = check if check.any() else np.ones(len(label), bool)
    logits = np.column_stack([_logit(v[seen], m) for v, m in zip(views, models)])
    return TwoViews(*models, fit_logistic(logits, label[seen]))


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> TwoViews:
    """Learn from labelled documents outside the held-out fold and an unlabelled pool.

    Without labels every document gets a score of one half.
    """
    columns = ["text", "source", "lang", "n_chars"]
    schema = "text array<double>, metadata array<double>, label double"
    rows = labelled_texts(docs, labels, label_col, "doc_id", columns, PER_LABEL)
    seen = rows.withColumn("label", F.col("label").cast("double")).mapInPandas(_measure, schema).toPandas()
    pool = sample_by_label(docs.where(~held_out()).withColumn("label", F.lit(0.0)), "label", "doc_id", POOL)
    free = pool.mapInPandas(_measure, schema).toPandas()
    widths = {"text": _TEXT_WIDTH, "metadata": _SOURCES + _LANGUAGES + 2}
    views, pools = ([np.array(f[c].tolist(), float).reshape(-1, w) for c, w in widths.items()] for f in (seen, free))
    return co_train(views, seen["label"].to_numpy(float), pools)


def score(docs: DataFrame, model: TwoViews) -> DataFrame:
    """``docs`` with ``score``, the probability that a document is of good quality.

    Needs the columns ``text``, ``source``, ``lang`` and ``n_chars``; nulls in any of them are values
    of their own, and null and empty texts count as texts without words. An existing column
    ``score`` is replaced; repeated rows get equal scores.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].where(frame["text"].notna(), None).tolist()
            yield frame.assign(score=model.score(text_view(texts), metadata_view(frame)))

    rows = docs.select(*[c for c in docs.columns if c.lower() != "score"])
    return map_in_pandas(rows, run, rows.withColumn("score", F.lit(0.0)).schema, numeric=("n_chars",))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``kept`` (a score of one half or more) of every document."""
    scored = score(docs.withColumn("held_out", held_out()), learn(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).alias("kept"))
