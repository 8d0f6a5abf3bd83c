"""Secrets in texts, told apart from copied examples by how widely they are spread.

Patterns find the candidates in each text. Their hashes are counted over the corpus by
distinct documents and distinct owners: a value that many owners carry is an example from
some manual, and so is one that fills many documents of a single owner; a value in a few
documents of one owner looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.exact import map_in_pandas
from marquee.session import durable

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_KEY_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PRIVATE = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+(?:-----END [A-Z ]*PRIVATE KEY-----)?")
_BEARER = re.compile(r"\b[Bb]earer\x20+([A-Za-z0-9+/_.=-]{16,})")

#: The kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private", "bearer")
BASE_KINDS = KINDS[:3]
#: A value found with at least this many owners is a copied example.
EXAMPLE_OWNERS = 3
#: So is one found in at least this many repositories, whoever owns them: a credential in use is
#: repeated in a few places, not in dozens.
EXAMPLE_REPOSITORIES = 20

_FOUND = "array<struct<kind:string,first:int,past:int,value:string>>"


def find(text: str | None) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value hash of every candidate, by start and kind.

    Positions count characters, the end excluded. The value is hashed, so that no secret
    leaves the document's task.
    """
    if not text:
        return []
    lower = text.lower()
    out = []
    if any(word in lower for word in _KEY_WORDS):
        out += [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    out += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    if "PRIVATE KEY" in text:
        out += [("private", *m.span(), m[0]) for m in _PRIVATE.finditer(text)]
    if "bearer" in lower:
        out += [("bearer", *m.span(), m[1]) for m in _BEARER.finditer(text)]
    out.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(kind, first, past, hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()[:32]) for kind, first, past, value in out]


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [find(t if isinstance(t, str) else None) for t in frame.pop("_text")]
        frame["found"] = [[dict(zip(("kind", "first", "past", "value"), s)) for s in spans] for spans in found]
        yield frame


def ownership(found: DataFrame, owner_col: str, repository_col: str) -> DataFrame:
    """For each candidate value the number of distinct ``owners`` and ``repositories``.

    The pairs are made distinct before they are counted, so a value that a third of all
    documents hold reaches the count as one row for each owner and task.
    """
    pairs = found.select(F.explode("found.value").alias("value"), F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"))
    owners = pairs.select("value", "owner").distinct().groupBy("value").agg(F.count("owner").alias("owners"))
    repositories = pairs.distinct().groupBy("value").agg(F.count("repository").alias("repositories"))
    return owners.join(repositories, "value")


def scan(docs: DataFrame, owner_col: str = "source", repository_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``found`` and ``n_live``.

    ``found`` lists the candidates of each whole text with ``kind``, ``first``, ``past``,
    ``value`` (a hash) and ``live``: whether fewer than ``EXAMPLE_OWNERS`` owners and fewer than
    ``EXAMPLE_REPOSITORIES`` repositories hold the value.
    ``n_live`` counts the live ones. Null and empty texts hold none. Rows without an owner
    count for no owner. Repeated rows of a document do not add to the counts. Existing
    columns of these names are replaced, and the text is not returned.
    """
    own = ("found", "n_live", "_text", "_row", "_copied", text_col.lower())
    rows = docs.select(*[c for c in docs.columns if c.lower() not in own], F.col(text_col).alias("_text"))
    schema = rows.drop("_text").withColumn("found", F.array().cast(_FOUND)).schema
    found = map_in_pandas(rows, _scan, schema).withColumn("_row", F.monotonically_increasing_id())
    found = durable(found, "candidates")
    filled = found.where(F.size("found") > 0)
    examples = ownership(filled, owner_col, repository_col)
    examples = examples.where((F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES))
    spans = filled.select("_row", F.posexplode("found.value").alias("at", "value"))
    copied = spans.join(examples.select("value"), "value").groupBy("_row").agg(F.collect_list("at").alias("_copied"))
    live = F.expr("""transform(found, (s, i) -> named_struct('kind', s.kind, 'first', s.first, 'past', s.past,
        'value', s.value, 'live', NOT coalesce(array_contains(_copied, i), false)))""")
    return (
        found.join(copied, "_row", "left")
        .withColumn("found", live)
        .withColumn("n_live", F.size(F.filter("found", lambda s: s["live"])).cast("long"))
        .drop("_row", "_copied")
    )


def _listed(kinds: tuple[str, ...]) -> str:
    """SQL for the spans of some kinds as ``kind:first:past``, comma-joined."""
    names = ", ".join(f"'{k}'" for k in kinds)
    return f"""array_join(transform(filter(found, s -> s.kind IN ({names})),
        s -> concat_ws(':', s.kind, s.first, s.past)), ',')"""


def report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the three base kinds, all spans, and a digest.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the base spans as
    listed text), ``spans`` (all spans, listed likewise) and ``n_live``.
    """
    found = scan(docs.select("doc_id", "source", "text"))
    counts = [
        F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    digest = F.sha2(F.expr(_listed(BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, F.expr(_listed(KINDS)).alias("spans"), "n_live")
