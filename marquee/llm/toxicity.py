"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digit substitutions read as the
letters they stand for, punctuation as spaces. The lexicon holds words that labelled toxic
documents use far more than others, with their log odds as weights. A phrase in which a
lexicon word is harmless takes the word's weight back. The weights found in a text, as a
sum and relative to its length, give a calibrated probability.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.exact import map_in_pandas
from marquee.llm.sampling import fit_logistic, held_out, labelled_texts, sigmoid
from marquee.session import durable

#: Labelled documents of each class that the lexicon is learned from (documented bound).
PER_LABEL = 8_000
#: A lexicon word occurs in this many labelled toxic documents at least.
SUPPORT = 4
#: Documents whose texts a task holds at a time when it removes toxic ones.
ROWS = 500
#: Log odds from which a word or a phrase enters the lexicon.
LOG_ODDS = 2.5

#: Cyrillic and Greek letters, digits and signs, with the Latin letters they are read as.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕ" "αεικνορτυχ" "013457@$", "abekmhopctyxijs" "aeikvoptux" "oieastas", strict=True))
_FOLD = str.maketrans(
    {c: " " for c in string.punctuation + string.whitespace if c not in LOOK_ALIKES}
    | {c.upper(): c.lower() for c in string.ascii_lowercase}
    | LOOK_ALIKES
)


def fold(text: str) -> list[str]:
    """The folded words of a text."""
    return text.lower().translate(_FOLD).split()


@dataclass
class Lexicon:
    """Weighted words, phrases in which they are harmless, and the calibration."""

    words: dict[str, float]
    exceptions: dict[str, float]
    calibration: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        """Words and phrases between spaces; an exception carries its word's weight negated."""
        out = ahocorasick.Automaton()
        out.add_word("\0", 0.0)
        for term, weight in [*self.words.items(), *((p, -w) for p, w in self.exceptions.items())]:
            out.add_word(f" {term} ", weight)
        out.make_automaton()
        return out


def features(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float, float]:
    """Weight found in a text: relative to its length, on a log scale, and whether any is."""
    words = fold(text or "")
    found = max(0.0, sum(weight for _, weight in automaton.iter(f" {' '.join(words)} ")))
    return 10 * found / (len(words) + 20), float(np.log1p(found)), float(found > 0)


def _terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of a batch each word occurs, by label."""
    for frame in frames:
        counts: Counter = Counter()
        for text, label in zip(frame["text"], frame["label"]):
            counts.update((w, label) for w in set(fold(text)))
        yield pd.DataFrame([(w, label, n) for (w, label), n in counts.items()], columns=["term", "label", "n"])


def _phrases(words: dict[str, float]):
    def phrases(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: Counter = Counter()
            for text, label in zip(frame["text"], frame["label"]):
                all_words = fold(text)
                pairs = {(a, b) for a, b in zip(all_words, all_words[1:]) if a in words or b in words}
                counts.update((f"{a} {b}", label) for a, b in pairs)
            yield pd.DataFrame([(w, label, n) for (w, label), n in counts.items()], columns=["term", "label", "n"])

    return phrases


def _by_term(counts: DataFrame) -> DataFrame:
    toxic = F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic")
    return counts.groupBy("term").agg(toxic, F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("other"))


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", exceptions: list[str] = ()) -> Lexicon:
    """Learn the lexicon and its calibration from labelled documents outside the held-out fold.

    Repeated texts count once. Given ``exceptions`` are phrases of two words that always take
    back the weight of the lexicon words in them. Without labelled documents of both classes
    the lexicon is empty and every score is the class share, or one half without any.
    """
    rows = labelled_texts(docs, labels, label_col, id_col, [text_col], PER_LABEL)
    rows = rows.select(F.col(text_col).alias("text"), F.col("label").cast("int").alias("label"))
    rows = durable(rows.where("text IS NOT NULL").dropDuplicates(["text", "label"]), "labelled")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return Lexicon({}, {}, fit_logistic(np.zeros((toxic + other, 3)), np.repeat([1.0, 0.0], [toxic, other])))
    counts = "term string, label int, n long"
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    terms = _by_term(rows.mapInPandas(_terms, counts)).withColumn("odds", odds)
    words = {r["term"]: r["odds"] for r in terms.where((F.col("toxic") >= SUPPORT) & (F.col("odds") >= LOG_ODDS)).collect()}
    phrases = _by_term(rows.mapInPandas(_phrases(words), counts)).withColumn("odds", odds)
    harmless = [r["term"] for r in phrases.where((F.col("other") >= SUPPORT) & (F.col("odds") <= -LOG_ODDS)).collect()]
    back = {p: sum(words.get(w, 0.0) for w in p.split()) for p in [*harmless, *(" ".join(fold(e)) for e in exceptions)]}
    lexicon = Lexicon(words, back, np.zeros(4))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for frame in frames:
            out = pd.DataFrame([features(t, automaton) for t in frame["text"]], columns=["a", "b", "c"], dtype=float)
            yield out.assign(label=frame["label"].to_numpy())

    seen = rows.mapInPandas(measure, "a double, b double, c double, label int").toPandas()
    label = seen["label"].to_numpy(float)
    prior = labels.where(F.col(label_col).isNotNull() & ~held_out(id_col)).agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    weights = np.where(label == 1, prior / toxic, (1 - prior) / other) * len(seen)
    lexicon.calibration = fit_logistic(seen[["a", "b", "c"]].to_numpy(float), label, weights)
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of toxicity of each whole text.

    Null, empty and wordless texts hold no lexicon words and get the score of a clean text.
    An existing column ``score`` is replaced; repeated rows get equal scores.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for frame in frames:
            texts = [t if isinstance(t, str) else None for t in frame.pop("_text")]
            x = np.array([features(t, automaton) for t in texts], float).reshape(-1, 3)
            frame["score"] = sigmoid(x @ lexicon.calibration[:-1] + lexicon.calibration[-1])
            yield frame

    rows = docs.select(*[c for c in docs.columns if c.lower() not in ("score", "_text")], F.col(text_col).alias("_text"))
    return map_in_pandas(rows, run, rows.drop("_text").withColumn("score", F.lit(0.0)).schema)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document."""
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = score(rows, learn(docs, labels)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those in which the lexicon finds toxicity of one half or more.

    Without labelled documents of both classes the lexicon is empty and all documents stay.
    """
    lexicon = learn(docs, labels)
    if not lexicon.words:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                x = np.array([features(t, automaton) for t in rows.column("text").to_pylist()])
                chance = sigmoid(x @ lexicon.calibration[:-1] + lexicon.calibration[-1])
                yield rows.filter(pa.array(chance < 0.5))

    return docs.mapInArrow(keep, docs.schema)
