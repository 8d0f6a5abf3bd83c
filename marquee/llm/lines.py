"""Removes lines that repeat, exactly or nearly, within and across documents.

Lines are compared in a normal form: lower case, punctuation and spacing unified. Equal
lines are collapsed first, whatever their length. To find similar ones, the words of each line
are dealt into blocks by their hashes. A changed word touches two blocks at most, so by the
pigeonhole principle lines with few changed words have a block in common; short lines are
compared without one word at a time instead. Pairs that share a block and have similar SimHashes
are compared by edit distance. One occurrence of each connected group of lines stays, the first
by document id and position.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.buckets import components_in_buckets
from marquee.llm.membership import Membership
from marquee.session import discard, durable

#: Edits between two similar lines, as a share of the longer one.
EDITS = 0.1
#: Blocks that the words of a line are dealt into.
BLOCKS = 8
#: Words up to which lines are compared by pairs of larger blocks; longer ones by single blocks.
MIDDLE = 60
#: Bits of 64 in which the SimHashes of similar lines may differ.
DISTANCE = 26
#: Characters from which edits are counted in words.
LONG = 1_000
#: Four counters in a long, and the most that each can hold.
_LANES, _FULL = 0x0001000100010001, 0x3FFF
#: Characters that are counted in lines.
_LETTERS = " abcdefghijklmnopqrstuvwxyz"
_BLOCKS = [f"block{i}" for i in range(BLOCKS)]


def normal_form(line: Column) -> Column:
    """Letters and digits in lower case with single spaces between words.

    A line without any keeps its other characters.
    """
    plain = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    return F.when(line.rlike(r"[\p{L}\p{N}]"), plain).otherwise(F.trim(F.regexp_replace(line, r"\s+", " ")))


def _normal_lines(text_col: str) -> Column:
    """The lines of a text in normal form, as an array that is to be exploded before any other use."""
    return F.transform(F.split(text_col, "\n"), normal_form)


def _words(line: Column) -> Column:
    """Words; of scripts with three bytes a character, mostly written without spaces, the characters."""
    return F.split(line, F.when(F.octet_length(line) > 2 * F.length(line), "").otherwise(" "))


def _simhashes(texts: DataFrame) -> DataFrame:
    """``node``, ``length`` and ``simhash`` of lines: the bits that more than half of a line's words have.

    The words are counted in sixteen longs of four counters each; ``simhash`` is null for lines of
    more words than a counter holds.
    """
    each = texts.select("node", F.length("line").alias("length"), F.explode(_words(F.col("line"))).alias("word"))
    each = each.select("node", "length", F.xxhash64("word").alias("hash"))
    lanes = [F.try_sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(_LANES))).alias(f"lane{i}") for i in range(16)]
    found = each.groupBy("node", "length").agg(F.count("*").alias("words"), *lanes)
    most = (F.lit(_FULL) - F.floor(F.col("words") / 2)) * F.lit(_LANES)
    bits = [
        F.shiftleft(F.shiftright(F.col(f"lane{i}") + most, 14).bitwiseAND(F.lit(_LANES)), i) for i in range(16)
    ]
    simhash = F.when(F.col("words") <= _FULL, reduce(lambda x, y: x.bitwiseOR(y), bits))
    return found.select("node", "length", simhash.alias("simhash"))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with its place, ``node`` (the hash of its normal form) and the ``keys`` it may share with similar lines."""
    row = F.xxhash64(id_col, text_col).alias("row")
    place = ["row", "doc", "at"]
    lines = docs.select(row, F.col(id_col).alias("doc"), F.posexplode(_normal_lines(text_col)).alias("at", "line")).where("line != ''")
    hashes = F.transform(_words(F.col("line")), lambda word: F.xxhash64(word))
    compared = F.length("line") * EDITS >= 1
    lines = lines.select(*place, F.xxhash64("line").alias("node"), F.when(compared, hashes).alias("hashes"))
    # A block holds the words whose hashes lie between two borders; sorted, they are next to each other.
    borders = [F.lit((i << 61) - (1 << 63)) for i in range(1, BLOCKS)]
    lines = lines.select(*place, "node", "hashes", F.sort_array(F.concat("hashes", F.array(*borders))).alias("sorted"))
    ends = [F.lit(0), *[F.array_position("sorted", b).cast("int") for b in borders], F.size("sorted") + 1]
    lines = lines.select(*place, "node", "hashes", "sorted", *[end.alias(f"end{i}") for i, end in enumerate(ends)])
    sizes = [F.col(f"end{i + 1}") - F.col(f"end{i}") - 1 for i in range(BLOCKS)]
    blocks = [F.when(n > 0, F.xxhash64(F.slice("sorted", F.col(f"end{i}") + 1, n))).otherwise(0) for i, n in enumerate(sizes)]
    lines = lines.select(*place, "node", "hashes", *[block.alias(name) for block, name in zip(blocks, _BLOCKS)])
    return lines.select(*place, "node", _keys().alias("keys"))


def _keys() -> Column:
    """What similar lines have in common: all words but one, two quarters of the words, or a block.

    Lines of about ``MIDDLE`` words have both of the last kinds. Keys may be null or repeat.
    """
    n, blocks = F.size("hashes"), [F.col(b) for b in _BLOCKS]
    pairs = [(*a, *b) for a, b in combinations(zip(blocks[::2], blocks[1::2]), 2)]
    two = F.array(*[F.when(F.greatest(*[b != 0 for b in four]), F.xxhash64(F.lit(i), *four)) for i, four in enumerate(pairs)])
    single = F.array(*[F.when(b != 0, F.xxhash64(F.lit(100 + i), b)) for i, b in enumerate(blocks)])
    others = F.transform("hashes", lambda _, i: F.concat(F.slice("hashes", 1, i), F.slice("hashes", i + 2, BLOCKS)))
    without_one = F.transform(others, lambda words: F.xxhash64(F.sort_array(words)))
    return (
        F.when(n.between(3, BLOCKS), without_one)
        .when(n.between(BLOCKS + 1, MIDDLE * (1 - EDITS) - 1), two)
        .when(n.between(MIDDLE * (1 - EDITS), MIDDLE * (1 + EDITS)), F.concat(two, single))
        .when(n > MIDDLE * (1 + EDITS), single)
    )


def _close(left: str, right: str) -> Column:
    a, b = F.col(left), F.col(right)
    differing = F.bit_count(a["simhash"].bitwiseXOR(b["simhash"]))
    longest = F.greatest(a["length"], b["length"])
    return (longest - F.least(a["length"], b["length"]) <= longest * EDITS) & (F.coalesce(differing, F.lit(0)) <= DISTANCE)


def _near(kind: str) -> Column:
    """Whether the edit distance of ``a_<kind>`` and ``b_<kind>`` is within the limit."""
    a, b = f"a_{kind}", f"b_{kind}"
    return F.expr(f"levenshtein({a}, {b}, cast(greatest(length({a}), length({b})) * {EDITS} AS int)) >= 0")


def _few_words_differ() -> Column:
    """Whether changing the words that differ, place by place, is within the limit of edits.

    Then the edit distance of the lines is as well, and need not be computed.
    """
    costs = F.zip_with(
        F.split("a_line", " "), F.split("b_line", " "),
        lambda x, y: F.when(x == y, 0).otherwise(F.coalesce(F.levenshtein(x, y), F.length(F.coalesce(x, y)) + 1)),
    )
    return F.aggregate(costs, F.lit(0), lambda n, cost: n + cost) <= F.greatest(F.length("a_line"), F.length("b_line")) * EDITS


def _letters_allow() -> Column:
    """Whether the letters that one line has more of than the other are within the limit of edits.

    Each of them takes an edit, so other pairs need no edit distance.
    """
    def surplus(x: str, y: str) -> Column:
        more = F.zip_with(f"{x}_letters", f"{y}_letters", lambda n, m: F.greatest(n - m, F.lit(0)))
        return F.aggregate(more, F.lit(0), lambda total, n: total + n)

    return F.greatest(surplus("a", "b"), surplus("b", "a")) <= F.greatest(F.length("a_line"), F.length("b_line")) * EDITS


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to remove: ``row`` (hash of id and text) and ``at``, an array of line positions."""
    lines = durable(_lines(docs, id_col, text_col), "lines")
    # Lines that share no key with another are left out before any text is read again.
    keys = lines.select(F.explode("keys").alias("key"), "node").where("key IS NOT NULL")
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("key")
    shared = durable(shared, "shared-keys")
    members = keys.where(Membership(shared, "key").possible("key")).distinct()
    members = durable(members.join(shared, "key", "left_semi"), "keys")
    discard(shared)

    wanted = members.select("node").distinct()
    wanted = lines.join(wanted, "node", "left_semi").groupBy("node").agg(F.min(F.struct("row", "at")).alias("place"))
    wanted = durable(wanted.select("node", "place.row", "place.at"), "wanted-lines")
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    texts = texts.where(Membership(wanted, "row").possible("row")).join(wanted, "row")
    line = normal_form(F.get(F.split("text", "\n"), F.col("at")))
    texts = texts.select("node", line.alias("line")).dropDuplicates(["node"])
    letters = F.array(*[F.length("line") - F.length(F.replace("line", F.lit(c), F.lit(""))) for c in _LETTERS])
    texts = durable(texts.withColumn("letters", letters), "line-texts")

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs within the edit limit; long lines are compared word by word, each read as one sign."""
        sign = F.transform(_words(F.col("line")), lambda w: F.char(F.pmod(F.xxhash64(w), F.lit(200)) + 33))
        signs = F.when(F.length("line") > LONG * (1 - EDITS), F.array_join(sign, ""))
        sides = [texts.select(F.col("node").alias(x), F.col("line").alias(f"{x}_line"), signs.alias(f"{x}_signs"), F.col("letters").alias(f"{x}_letters")) for x in "ab"]
        # Pairs are small and edit distances slow, so the pairs are spread over all tasks.
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        joined = pairs.repartition(tasks, "a", "b").join(sides[0], "a").join(sides[1], "b")
        long = F.greatest(F.length("a_line"), F.length("b_line")) > LONG
        return joined.where(F.when(long, _near("signs")).otherwise(_letters_allow() & (_few_words_differ() | _near("line")))).select("a", "b")

    groups = components_in_buckets(members, durable(_simhashes(texts), "simhashes"), _close, verify, rounds=2)
    # Of the lines that occur once, only those in a group are looked at again.
    several = lines.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    again = several.join(groups, "node", "full").select("node", F.coalesce("component", "node").alias("component"))
    found = durable(lines.select("row", "doc", "at", "node").join(again, "node").drop("node"), "repeated-lines")
    place = F.struct(F.col("doc").isNull().alias("last"), "doc", "row", "at")
    first = found.groupBy("component").agg(F.min(place).alias("first"))
    away = found.join(first, "component").where((F.col("row") != F.col("first.row")) | (F.col("at") != F.col("first.at")))
    away = durable(away.groupBy("row").agg(F.collect_set("at").alias("at")), "removed-lines")
    discard(lines, members, wanted, texts, found)
    return away


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``n_removed``, their number.

    Null and empty texts stay as they are; a text may end up empty. Repeated rows are one
    document and get equal texts. Rows with a null id come last when the first occurrence is
    chosen. An existing column ``n_removed`` is replaced.
    """
    gone = repeated_lines(docs, id_col, text_col).withColumnRenamed("at", "_gone").withColumnRenamed("row", "_row")
    rows = docs.select(*[c for c in docs.columns if c.lower() not in ("n_removed", "_row", "_gone")])
    left = F.array_join(
        F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains("_gone", at)), "\n"
    )
    return (
        rows.withColumn("_row", F.xxhash64(id_col, text_col))
        .join(gone, "_row", "left")
        .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(left))
        .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)))
        .withColumn("n_removed", F.greatest("n_removed", F.lit(0)))
        .drop("_row", "_gone")
    )
