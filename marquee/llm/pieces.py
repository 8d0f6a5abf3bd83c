"""Byte-fallback BPE encoding in linear time, and decoding, with SentencePiece models.

The encoding of a text is found from its prefixes. Each prefix ends in one unique token;
a token that ends there is the right one if it is compatible with the last token of the
prefix before it, that is, if merging the two tokens' characters from scratch gives back
these two tokens. An automaton over all pieces lists the tokens that end at each position,
the table of last tokens fills from left to right, and the ids are read from its end.

Merging picks the best-scored pair of neighbours that forms a piece, the leftmost among
equals. No merge crosses from another character to a space, so texts are encoded word by
word, and the results for frequent words are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.exact import map_in_pandas

SPACE = "▁"
#: Words in each of the two generations whose encoding a Python worker keeps.
KEPT_WORDS = 300_000
_NEVER = float("-inf")


class PieceModel:
    """The pieces and scores of a model file, with its encoding rules."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.piece_of = [model.id_to_piece(i) for i in range(model.vocab_size())]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(model.vocab_size())]
        self.id_of = {p: i for i, (p, s) in enumerate(zip(self.piece_of, special)) if not s}
        self.score = {p: model.get_score(i) for p, i in self.id_of.items()}
        self.byte_id = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte_id)}
        self.unknown = model.unk_id()
        self.control = {i for i in range(model.vocab_size()) if model.is_control(i)}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.id_of):
            raise ValueError("a piece spans words; this encoder works word by word")
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.histories: dict[str, tuple[list[float], list[str], list[str]] | None] = {}

    def history(self, token: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging builds a token from its characters: the score of each merge, and the
        first and last part before each merge and after all. None if it builds other parts."""
        if token not in self.histories:
            parts, scores, firsts, lasts = list(token), [], [token[0]], [token[-1]]
            while len(parts) > 1:
                pairs = [self.score.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                best = max(pairs)
                if best == _NEVER:
                    break
                i = pairs.index(best)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                scores.append(best)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            self.histories[token] = (scores + [_NEVER], firsts, lasts) if len(parts) == 1 else None
        return self.histories[token]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbouring tokens keeps both: at no time
        may the pair across their border be the best. Among equal scores the leftmost wins."""
        a, b = self.history(left), self.history(right)
        if a is None or b is None:
            return False
        i = j = 0
        while True:
            across = self.score.get(a[2][i] + b[1][j], _NEVER)
            in_left, in_right = a[0][i], b[0][j]
            if in_left == in_right == _NEVER:
                return across == _NEVER
            if in_left >= in_right:
                if across > in_left:
                    return False
                i += 1
            else:
                if across >= in_right:
                    return False
                j += 1

    def pieces(self, word: str) -> list[str]:
        """The tokens of a word in which spaces are already marked."""
        last: list[str] = []
        compatible = self.compatible
        for end, token in self.automaton.iter(word):
            filled = len(last)
            if filled > end:
                continue
            if filled < end:
                last += word[filled:end]
            before = end - len(token)
            if before < 0:
                fits = self.history(token) is not None
            else:
                pair = (last[before], token)
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self.fits(*pair)
            if fits:
                last.append(token)
        last += word[len(last) :]
        out, i = [], len(word) - 1
        while i >= 0:
            token = last[i]
            out.append(token)
            i -= len(token)
        out.reverse()
        if len(compatible) > 4 * KEPT_WORDS:
            compatible.clear()
        return out

    def ids(self, word: str) -> list[int]:
        """The ids of a word; characters without a piece become the ids of their bytes."""
        out = []
        for token in self.pieces(word):
            own = self.id_of.get(token)
            out += [own] if own is not None else [self.byte_id[b] for b in token.encode("utf-8", "replace")]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids: control ids vanish, runs of byte ids are read as UTF-8 with one
        replacement character for each byte that fits nowhere, and the first space goes."""
        out, run = [], bytearray()
        for i in [*ids, None]:
            if i in self.byte_of:
                run.append(self.byte_of[i])
                continue
            if run:
                out.append(_utf8(bytes(run)))
                run.clear()
            if i is not None and i not in self.control:
                out.append(" ⁇ " if i == self.unknown else self.piece_of[i])
        return "".join(out).replace(SPACE, " ").removeprefix(" ")


def _utf8(data: bytes) -> str:
    out = []
    while data:
        try:
            out.append(data.decode())
            break
        except UnicodeDecodeError as e:
            out.append(data[: e.start].decode() + "�")
            data = data[e.start + 1 :]
    return "".join(out)


class WordTable(dict):
    """The ids of words seen lately. A full table becomes the older generation, from which
    words that occur again return, so frequent words stay and rare ones go."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.older: dict[str, list[int]] = {}

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self.model.ids(word.replace(" ", SPACE))
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_table(model_path: str) -> WordTable:
    """The table of a model, kept by a Python worker from one task to the next."""
    return WordTable(PieceModel(model_path))


_WORDS = re.compile(r" +[^ \n]*|\n+|[^ \n]+")


def encode_text(table: WordTable, text: str | None) -> list[int]:
    """The ids of a whole text; null and empty texts have none."""
    if not text:
        return []
    out: list[int] = []
    for word in _WORDS.findall(" " + text.replace(SPACE, " ")):
        out += table[word]
    return out


def encode(docs: DataFrame, model_path: str, text_col: str = "text", round_trip: bool = False) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of each whole text.

    The model file must be readable under ``model_path`` on every executor. No begin or end
    ids are added. Null and empty texts get an empty array; an existing column ``ids`` is
    replaced; repeated rows get equal ids. With ``round_trip`` the column ``decoded`` holds
    the text that the ids give back, as ``decode`` returns it, without a second pass.
    """
    added = ("ids", "decoded") if round_trip else ("ids",)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_table(model_path)
        for frame in frames:
            for i in range(0, len(frame), 500):
                part = frame.iloc[i : i + 500].copy()
                part["ids"] = [encode_text(table, t if isinstance(t, str) else None) for t in part[text_col]]
                if round_trip:
                    part["decoded"] = [table.model.decode(ids) for ids in part["ids"]]
                yield part

    kept = [text_col if c.lower() == text_col.lower() else c for c in docs.columns if c.lower() not in added]
    rows = docs.select(*[F.col(c).alias(c) for c in kept])
    schema = rows.withColumn("ids", F.array().cast("array<int>"))
    schema = schema.withColumn("decoded", F.lit("")).schema if round_trip else schema.schema
    return map_in_pandas(rows, run, schema)


def decode(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of each array of ids.

    A null or empty array gives an empty text; an existing column ``decoded`` is replaced.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = word_table(model_path).model
        for frame in frames:
            ids = frame.pop("_ids")
            frame["decoded"] = [model.decode([] if i is None else i.tolist()) for i in ids]
            yield frame

    rows = encoded.select(*[c for c in encoded.columns if c.lower() not in ("decoded", "_ids")], F.col(ids_col).alias("_ids"))
    schema = rows.drop("_ids").withColumn("decoded", F.lit("")).schema
    return map_in_pandas(rows, run, schema)
