"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text is the mean embedding of its letter sequences of two to four bytes. The embeddings
and the softmax are trained by stochastic gradient descent on a bounded labelled sample.
For prediction both are folded into one table of class scores for each hashed subword.
Probabilities are tempered on a part of the sample that training does not see, and a
prediction below the calibrated confidence is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.exact import map_in_pandas
from marquee.llm.hashing import chunks
from marquee.llm.sampling import held_out, sample_by_label

BUCKET_BITS = 15
SIZES = (2, 3, 4)
WIDTH = 16
#: Training documents for each language (documented bound of the sample).
PER_LANGUAGE = 400
UNKNOWN = "und"

_LETTERS = np.array([b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def subwords(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each subword size the bucket at every byte, and the first byte of each text."""
    encoded = [b" " + t.lower().encode("utf-8", "replace") + b"    " for t in texts]
    data = _LETTERS[np.frombuffer(b"".join(encoded), np.uint8)]
    starts = np.concatenate(([0], np.cumsum([len(e) for e in encoded])[:-1]))
    out, code = [], data
    for size in range(2, max(SIZES) + 1):
        code = code * np.uint32(0x01000193) + np.roll(data, 1 - size)
        if size in SIZES:
            out.append(((code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return out, starts


@dataclass
class LanguageModel:
    """Class scores of each hashed subword, with calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accepted: float = 0.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        buckets, starts = subwords(texts)
        total = sum(np.add.reduceat(self.scores[b], starts, axis=0) for b in buckets)
        lengths = np.diff(np.concatenate((starts, [len(buckets[0])]))) * len(SIZES)
        return softmax((total / lengths[:, None] + self.bias) / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _bags(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct buckets of each text with their shares."""
    for frame in frames:
        rows = []
        for label, text in zip(frame["label"], frame["text"]):
            buckets, _ = subwords([text])
            ids, counts = np.unique(np.concatenate(buckets), return_counts=True)
            rows.append((label, ids.astype(np.int32), (counts / counts.sum()).astype(np.float32)))
        yield pd.DataFrame(rows, columns=["label", "ids", "shares"])


def train(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE, epochs: int = 12) -> LanguageModel:
    """Learn from rows with a language and a text; at most about ``per_language`` of each.

    Without such rows the model knows no language and rejects every text.
    """
    known = rows.where(F.col(text_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample = sample_by_label(known, "label", "id", per_language).drop("id")
    bags = sample.mapInPandas(_bags, "label string, ids array<int>, shares array<float>").toPandas()
    bags = bags.sort_values("label", kind="stable").reset_index(drop=True)
    ids_of, shares_of = [np.asarray(i) for i in bags["ids"]], [np.asarray(x, np.float32) for x in bags["shares"]]
    languages = sorted(bags["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    target = np.searchsorted(languages, bags["label"])
    rng = np.random.default_rng(7)
    tuned = rng.random(len(bags)) < 0.2
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    head = np.zeros((WIDTH, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    learn = np.flatnonzero(~tuned) if not tuned.all() else np.arange(len(bags))
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            ids, shares = ids_of[i], shares_of[i]
            mean = shares @ embeddings[ids]
            error = softmax((mean @ head + bias)[None])[0]
            error[target[i]] -= 1
            step = head @ error
            head -= rate * np.outer(mean, error)
            bias -= 0.05 * rate * error
            embeddings[ids] -= (20 * rate * shares)[:, None] * step
    model = LanguageModel(languages, embeddings @ head, bias)
    check = np.flatnonzero(tuned)
    if len(check):
        logits = np.stack([shares_of[i] @ model.scores[ids_of[i]] + bias for i in check])
        choices = np.geomspace(0.05, 20, 60)
        doubt = 1 / (len(check) + 2)  # as if one text more had been taken for another language
        loss = []
        for t in choices:
            p = np.log(softmax(logits / t) + 1e-12)
            loss.append(-((1 - doubt) * p[np.arange(len(check)), target[check]] + doubt * p.mean(axis=1)).mean())
        model.temperature = float(choices[int(np.argmin(loss))])
        best = softmax(logits / model.temperature)
        sure, right = best.max(axis=1), best.argmax(axis=1) == target[check]
        model.accepted = float(max([0.5, *sure[~right]]))
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the calibrated probability of the predicted language; ``accepted`` is false
    where it does not exceed that of the surest error seen in calibration. A null text, or
    one without a letter, is ``und`` with score 0 and not accepted. Existing columns of
    these names are replaced; repeated rows get equal predictions.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t if isinstance(t, str) and any(map(str.isalpha, t)) else "" for t in frame.pop("_text")]
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            for part in chunks(texts) if model.languages else ():
                p = model.probabilities(texts[part])
                best[part], score[part] = p.argmax(axis=1), p.max(axis=1)
            read = np.array([bool(t) for t in texts], bool) & bool(model.languages)
            frame["lang_pred"] = [model.languages[b] if r else UNKNOWN for b, r in zip(best, read)]
            frame["score"] = np.where(read, score, 0.0)
            frame["accepted"] = read & (score > model.accepted)
            yield frame

    own = ("lang_pred", "score", "accepted", "_text")
    rows = docs.select(*[c for c in docs.columns if c.lower() not in own], F.col(text_col).alias("_text"))
    schema = rows.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema
    return map_in_pandas(rows, run, schema)


def identify_documents(docs: DataFrame) -> DataFrame:
    """Train outside the held-out fold of ``docs`` and predict the language of every text.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted``.
    """
    model = train(docs.where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify(rows, model).drop("text")
